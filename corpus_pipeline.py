"""Turns raw documents into a training mixture, stage by stage.

Every stage takes (spark, docs, folder) and returns a DataFrame, which is written
as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordgate.llm import decontamination, language, line_templates, mixture, near_duplicates
from recordgate.llm.common import stored
from recordgate.sources.tables import table

STAGES = [
    ("language identification", language.in_known_language),
    ("line deduplication", line_templates.boilerplate_removed),
    ("near-duplicate removal", near_duplicates.without_near_duplicates),
    ("benchmark decontamination", decontamination.without_contaminated),
    ("source mixture", mixture.sources_mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder`` after all stages."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus")
    return docs
