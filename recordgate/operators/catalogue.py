"""Pick datasets out of the dataset catalogue by name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def ids_named(catalogue: DataFrame, name: str) -> DataFrame:
    """Ids of every dataset with this name (names are not unique)."""
    return catalogue.where(F.col("dataset_name") == name).select("dataset_id")


def earliest_named(catalogue: DataFrame, name: str) -> DataFrame:
    """Id of the earliest-created dataset with this name (ties by id)."""
    named = catalogue.where(F.col("dataset_name") == name)
    return named.agg(F.min_by("dataset_id", F.struct("created_at", "dataset_id")).alias("dataset_id")).where(
        F.col("dataset_id").isNotNull()
    )


def records_in(records: DataFrame, dataset_ids: DataFrame) -> DataFrame:
    """Records whose ``dataset_id`` is in ``dataset_ids`` (a small, checked side)."""
    return records.join(dataset_ids, "dataset_id", "left_semi")


def records_named(records: DataFrame, catalogue: DataFrame, name: str) -> DataFrame:
    return records_in(records, ids_named(catalogue, name))
