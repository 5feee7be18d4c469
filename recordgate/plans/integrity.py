"""Data integrity jobs: late writes, re-sent credits, repeated uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordgate.operators.ordering import prefix_max_before
from recordgate.sinks.store import write_table
from recordgate.sources import tables as T


def late_records(records: DataFrame) -> DataFrame:
    """Records written earlier than some record with a smaller id.

    ``lateness_seconds`` is the largest ``written_at`` among smaller ids
    minus the record's own, rounded down.  The running maximum over the
    whole id order is computed per range partition plus a carry from the
    partitions before it, so no single task sees the whole table.
    """
    with_prefix = prefix_max_before(records, order_col="record_id", value_col="written_at", out_col="_before")
    late = with_prefix.where(F.col("_before") > F.col("written_at"))
    seconds = F.floor(
        (F.unix_micros(F.col("_before").cast("timestamp")) - F.unix_micros(F.col("written_at").cast("timestamp"))) / 1_000_000
    )
    return late.select("record_id", "dataset_id", "written_at", seconds.cast("bigint").alias("lateness_seconds"))


def late_write_report(spark: SparkSession, folder: str) -> DataFrame:
    """Late records of the credit table and of the pet table, each on its own."""
    credits = T.film_credits(spark, folder).select("record_id", "dataset_id", "written_at")
    pets = T.pet_records(spark, folder).select("record_id", "dataset_id", "written_at")
    return late_records(credits).unionByName(late_records(pets))


def dedup_resent_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Collapse re-sent copies (same dataset and user fields, nulls equal) to the
    earliest written record; writes the deduplicated dataset and returns
    ``(record_id, copies)`` for each kept record."""
    credits = T.film_credits(spark, folder)
    key = ["dataset_id", *T.CREDIT_USER_FIELDS]
    rest = [c for c in credits.columns if c not in key]
    kept = credits.groupBy(*key).agg(
        F.min_by(F.struct(*rest), F.struct("written_at", "record_id")).alias("kept"),
        F.count(F.lit(1)).alias("copies"),
    )
    deduplicated = kept.select(*key, "kept.*", "copies")
    written = write_table(spark, deduplicated.select(*credits.columns, "copies"), "deduplicated-credits")
    return written.select("record_id", "copies")


def duplicate_upload_files(spark: SparkSession, folder: str) -> DataFrame:
    """Uploads whose body repeats another's, each pointed to the original
    (earliest upload, ties by smallest file id).

    Bodies are compared by SHA-256 digest and length, so whole file bodies
    are never shuffled.
    """
    files = T.upload_files(spark, folder).select(
        "file_id", "uploaded_at", F.sha2("body", 256).alias("digest"), F.length("body").alias("size")
    )
    groups = (
        files.groupBy("digest", "size")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min_by("file_id", F.struct("uploaded_at", "file_id")).alias("original_file_id"),
        )
        .where(F.col("n") >= 2)
    )
    return files.join(groups, ["digest", "size"]).select("file_id", "original_file_id")

