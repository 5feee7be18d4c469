"""Read jobs: cursor batches, self-describing records and JSON export."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordgate.operators import access as A
from recordgate.operators import records as R
from recordgate.operators.catalogue import earliest_named, records_in, records_named
from recordgate.operators.ordering import row_number_in_group
from recordgate.session import run_folder
from recordgate.sinks.store import write_table
from recordgate.sources import tables as T

DEFAULT_READER = ("pa4242001", "pa4242002", "RESTRICTED")
READ_BATCH = 100_000


def _d0_visible(spark: SparkSession, folder: str, dataset_name: str, reader: Iterable[str]) -> DataFrame:
    d0 = earliest_named(T.datasets(spark, folder), dataset_name)
    return A.visible_records(records_in(T.film_credits(spark, folder), d0), reader)


def cursor_batched_read(
    spark: SparkSession,
    folder: str,
    start_after: str = "",
    batch_size: int = READ_BATCH,
    dataset_name: str = "Performer credits",
    reader: Iterable[str] = DEFAULT_READER,
) -> DataFrame:
    """Every visible record after a start record id, numbered into batches of
    ``batch_size`` in record id order; a report of rows and cells is written."""
    visible = _d0_visible(spark, folder, dataset_name, reader).select("record_id", *T.CREDIT_USER_FIELDS)
    batches = R.cursor_batches(visible, start_after, batch_size)
    out = write_table(spark, batches.select("record_id", "batch_no", *T.CREDIT_USER_FIELDS), "cursor-read")
    write_table(spark, R.cell_count(out, T.CREDIT_USER_FIELDS), "cursor-read-cells")
    return out


def read_records_to_table(spark: SparkSession, folder: str, dataset_name: str = "pet-count-records") -> DataFrame:
    """Read a pet dataset as self-describing JSON records (one object per line,
    null fields left out), then rebuild the table over the union of keys."""
    pets = records_named(T.pet_records(spark, folder), T.datasets(spark, folder), dataset_name)
    columns = ["record_id", *T.PET_USER_FIELDS]
    path = run_folder(spark, "records-as-json")
    R.scan_as_records(pets, columns).write.text(path)
    table = R.records_to_table(spark.read.text(path).withColumnRenamed("value", "json"), columns)
    return table.select(*[F.col(c) if c in table.columns else F.lit(None).alias(c) for c in columns])


def export_visible_records_json(
    spark: SparkSession,
    folder: str,
    dataset_name: str = "Performer credits",
    reader: Iterable[str] = DEFAULT_READER,
) -> DataFrame:
    """Write the records a reader may see as JSON text files, one object per
    line (record id and non-null user fields); returns (record_id, json)."""
    visible = _d0_visible(spark, folder, dataset_name, reader)
    path = run_folder(spark, "visible-records-json")
    R.scan_as_records(visible, ["record_id", *T.CREDIT_USER_FIELDS]).write.text(path)
    lines = spark.read.text(path)
    return lines.select(F.get_json_object("value", "$.record_id").alias("record_id"), F.col("value").alias("json"))


def _batch_receipt(batch: pd.DataFrame) -> pd.DataFrame:
    """Size and ends of one local batch."""
    ids = batch["record_id"]
    return pd.DataFrame(
        {
            "dataset_id": batch["dataset_id"].iloc[:1],
            "batch_no": batch["batch_no"].iloc[:1],
            "records": len(batch),
            "cells": batch[T.CREDIT_USER_FIELDS].size,
            "first_record_id": min(ids),
            "last_record_id": max(ids),
        }
    )


def dataset_batch_read(
    spark: SparkSession,
    folder: str,
    batch_size: int = READ_BATCH,
    deliver: Callable[[pd.DataFrame], pd.DataFrame] = _batch_receipt,
) -> DataFrame:
    """Hand every credit dataset to ``deliver`` as local pandas tables of
    ``batch_size`` records in record id order; by default reports each batch's
    size and the record id after which reading resumes."""
    credits = T.film_credits(spark, folder).select("dataset_id", "record_id", *T.CREDIT_USER_FIELDS)
    numbered = row_number_in_group(credits, ["dataset_id"], ["record_id"], "position")
    batches = numbered.withColumn("batch_no", F.floor((F.col("position") - 1) / F.lit(batch_size)).cast("bigint"))
    schema = "dataset_id string, batch_no bigint, records bigint, cells bigint, first_record_id string, last_record_id string"
    return batches.drop("position").groupBy("dataset_id", "batch_no").applyInPandas(deliver, schema)
