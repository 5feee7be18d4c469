"""Read the platform's stored tables from a folder of Parquet files.

Each table is one Parquet file or folder named ``<table>.parquet``.  Reads
are lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CREDIT_USER_FIELDS = ["actor", "actor_code", "film", "year", "votes", "rating", "film_code"]
PET_USER_FIELDS = ["event_date", "pet", "long_value", "label"]




def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-distribute ``df`` on its unique ``key`` when its scan has fewer
    splits than the cluster's default parallelism (one large row group, say).

    Jobs with heavy per-row work (tokenising, parsing) call this so that the
    work before the first shuffle is not left to a few tasks; with many input
    splits, as at cluster scale, it changes nothing.  Cheap aggregations do
    not need it: they combine map-side and shuffle little.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target, key)
    return df


def record_table(spark: SparkSession, folder: str, name: str, key: str, spread_rows: bool = False) -> DataFrame:
    df = table(spark, folder, name)
    return spread(df, key) if spread_rows else df


def film_credits(spark: SparkSession, folder: str, spread_rows: bool = False) -> DataFrame:
    return record_table(spark, folder, "film_credits", "record_id", spread_rows)


def pet_records(spark: SparkSession, folder: str, spread_rows: bool = False) -> DataFrame:
    return record_table(spark, folder, "pet_records", "record_id", spread_rows)


def datasets(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "datasets")


def principals(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "principals")


def group_grants(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "group_grants")


def record_updates(spark: SparkSession, folder: str, spread_rows: bool = False) -> DataFrame:
    return record_table(spark, folder, "record_updates", "update_id", spread_rows)


def upload_files(spark: SparkSession, folder: str, spread_rows: bool = False) -> DataFrame:
    return record_table(spark, folder, "upload_files", "file_id", spread_rows)


def query_requests(spark: SparkSession, folder: str, spread_rows: bool = False) -> DataFrame:
    return record_table(spark, folder, "query_requests", "request_id", spread_rows)
