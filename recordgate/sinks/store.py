"""Dataset store: create, append, replace and read labelled datasets.

A dataset version is a list of *parts*: folders of Parquet files written by
one job each.  A small catalogue table
(``<store>/datasets/_catalogue_by_dataset``, one folder per dataset, so a
lookup lists only its own dataset's entries) holds one row per part::

    dataset_id, dataset_name, workspace_id, version, path, written_at

* :meth:`DatasetStore.create` makes a dataset under a fresh UUID -- the
  same name twice gives two datasets;
* :meth:`DatasetStore.append` adds a part to the current version and
  returns a receipt: the files the write produced with their record counts;
* :meth:`DatasetStore.replace` starts a new version with one part (used by
  updates: Parquet files cannot change in place, and overwriting a folder
  that the same plan reads would destroy its input);
* :meth:`DatasetStore.append_many` / :meth:`create_many` write records of
  many datasets in one job, partitioned by ``dataset_id``; the catalogue
  rows are computed by Spark from the ids present, so no per-dataset loop
  runs on the driver.

One writer per dataset is assumed.  Label filtering done by readers of
this store is a convenience, not a security boundary: anyone who can read
the files can read every record.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordgate.operators.records import widened_types
from recordgate.session import absent, ensure_store_dir, run_folder

CATALOGUE_SCHEMA = T.StructType(
    [
        T.StructField("dataset_id", T.StringType(), False),
        T.StructField("dataset_name", T.StringType(), True),
        T.StructField("workspace_id", T.StringType(), True),
        T.StructField("version", T.LongType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("written_at", T.TimestampNTZType(), False),
    ]
)


def write_table(spark: SparkSession, df: DataFrame, job: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to a fresh folder for ``job`` and return it read back.

    Reading back cuts the lineage: later steps start from stored files.
    """
    path = run_folder(spark, job)
    df.write.mode("errorifexists").format(fmt).save(path)
    return spark.read.format(fmt).load(path)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def receipt_of(spark: SparkSession, path: str) -> DataFrame:
    """(dataset_id, partition, n_records): the files under one write folder."""
    written = spark.read.parquet(path)
    ds = F.col("dataset_id") if "dataset_id" in written.columns else F.lit(None).cast("string")
    return written.groupBy(ds.alias("dataset_id"), F.col("_metadata.file_name").alias("partition")).agg(
        F.count(F.lit(1)).alias("n_records")
    )


class DatasetStore:
    """Datasets kept as Parquet part folders under one root."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or ensure_store_dir(spark) + "/datasets").rstrip("/")
        self.last_write_path: str | None = None

    @property
    def catalogue_path(self) -> str:
        return f"{self.root}/_catalogue_by_dataset"

    def _parts(self) -> DataFrame:
        try:
            return self.spark.read.schema(CATALOGUE_SCHEMA).parquet(self.catalogue_path)
        except AnalysisException as error:
            if not absent(error):
                raise
            return self.spark.createDataFrame([], CATALOGUE_SCHEMA)

    def current_parts(self) -> DataFrame:
        """Parts of every dataset's current (highest) version."""
        parts = self._parts()
        latest = parts.groupBy("dataset_id").agg(F.max("version").alias("version"))
        return parts.join(latest, ["dataset_id", "version"])

    def catalogue(self) -> DataFrame:
        """One row per dataset: id, name, workspace, current version, parts."""
        return self.current_parts().groupBy("dataset_id", "version").agg(
            F.first("dataset_name", ignorenulls=True).alias("dataset_name"),
            F.first("workspace_id", ignorenulls=True).alias("workspace_id"),
            F.count(F.lit(1)).alias("parts"),
        )

    def _register(self, rows: DataFrame) -> None:
        """Append catalogue rows, one folder per dataset so a lookup lists only its own."""
        typed = rows.select(*[F.col(f.name).cast(f.dataType) for f in CATALOGUE_SCHEMA.fields])
        typed.repartition("dataset_id").write.mode("append").partitionBy("dataset_id").parquet(self.catalogue_path)

    def _register_one(self, dataset_id: str, name: str | None, workspace_id: str | None, version: int, path: str):
        self._register(self.spark.createDataFrame([(dataset_id, name, workspace_id, version, path, _now())], CATALOGUE_SCHEMA))

    def _current(self, dataset_id: str):
        """Parts of one dataset's current version, reading only that dataset's catalogue folder."""
        folder = f"{self.catalogue_path}/dataset_id={dataset_id}"
        try:
            parts = (
                self.spark.read.option("basePath", self.catalogue_path)
                .schema(CATALOGUE_SCHEMA)
                .parquet(folder)
                .collect()
            )
        except AnalysisException as error:
            if not absent(error):
                raise
            return []
        if not parts:
            return []
        latest = max(p["version"] for p in parts)
        return [p for p in parts if p["version"] == latest]

    def exists(self, dataset_id: str) -> bool:
        return bool(self._current(dataset_id))

    def _write(self, df: DataFrame, job: str, batch_size: int | None = None, partition_by: str | None = None) -> str:
        path = run_folder(self.spark, job)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        if batch_size:
            writer = writer.option("maxRecordsPerFile", int(batch_size))
        writer.parquet(path)
        self.last_write_path = path
        return path

    def create(self, df: DataFrame, name: str, workspace_id: str | None = None, batch_size: int | None = None) -> str:
        """Write ``df`` as a new dataset; returns its fresh id."""
        dataset_id = str(uuid.uuid4())
        path = self._write(df, "datasets-parts", batch_size)
        self._register_one(dataset_id, name, workspace_id, 1, path)
        return dataset_id

    def append(self, df: DataFrame, dataset_id: str, batch_size: int | None = None) -> DataFrame:
        """Append records to an existing dataset; returns the write receipt.

        Integers that meet decimals become double, for which stored integers are
        written anew; other conflicts of types raise before anything is written.
        """
        stored = self.read(dataset_id)
        casts = {name: F.col(name).cast(t) for name, t in widened_types(stored, df).items()}
        df = df.withColumns(casts)
        if any(stored.schema[name].dataType != T.DoubleType() for name in casts):
            self.replace(stored.withColumns(casts), dataset_id)
        current = self._current(dataset_id)
        path = self._write(df, "datasets-parts", batch_size)
        self._register_one(dataset_id, current[0]["dataset_name"], current[0]["workspace_id"], current[0]["version"], path)
        return receipt_of(self.spark, path).drop("dataset_id")

    def replace(self, df: DataFrame, dataset_id: str) -> int:
        """Write ``df`` as the dataset's next version; returns the version number."""
        current = self._current(dataset_id)
        version = 1 if not current else int(current[0]["version"]) + 1
        name = current[0]["dataset_name"] if current else None
        workspace = current[0]["workspace_id"] if current else None
        path = self._write(df, "datasets-parts")
        self._register_one(dataset_id, name, workspace, version, path)
        return version

    def read(self, dataset_id: str) -> DataFrame:
        parts = self._current(dataset_id)
        if not parts:
            raise KeyError(f"unknown dataset {dataset_id}")
        return self.spark.read.option("mergeSchema", "true").parquet(*[p["path"] for p in parts])

    def append_many(self, df: DataFrame, names: DataFrame | None = None, batch_size: int | None = None) -> DataFrame:
        """Write records of many datasets (column ``dataset_id``) in one job.

        Each dataset present gets one new part in its current version (or
        version 1 when the store does not know it yet).  ``names`` may give
        ``(dataset_id, dataset_name, workspace_id)`` for datasets new to the
        store.  Returns the receipt ``(dataset_id, partition, n_records)``.
        """
        path = self._write(df, "datasets-parts", batch_size, partition_by="dataset_id")
        receipt = receipt_of(self.spark, path)
        present = receipt.select("dataset_id").distinct()
        known = self.catalogue().select("dataset_id", "dataset_name", "workspace_id", "version")
        rows = present.join(known, "dataset_id", "left")
        if names is not None:
            given = names.select(
                "dataset_id", F.col("dataset_name").alias("_name"), F.col("workspace_id").alias("_ws")
            )
            rows = rows.join(given, "dataset_id", "left").select(
                "dataset_id",
                F.coalesce("dataset_name", "_name").alias("dataset_name"),
                F.coalesce("workspace_id", "_ws").alias("workspace_id"),
                "version",
            )
        self._register(
            rows.select(
                "dataset_id",
                "dataset_name",
                "workspace_id",
                F.coalesce("version", F.lit(1)).alias("version"),
                F.concat(F.lit(path + "/dataset_id="), F.col("dataset_id")).alias("path"),
                F.lit(_now()).alias("written_at"),
            )
        )
        return receipt

    def read_last_write(self) -> DataFrame:
        """Everything the last write of this store object produced (with ``dataset_id``)."""
        if self.last_write_path is None:
            raise ValueError("nothing written yet")
        return self.spark.read.parquet(self.last_write_path)

    def create_many(self, df: DataFrame, names: DataFrame, batch_size: int | None = None) -> DataFrame:
        """Like :meth:`append_many` for datasets the caller has just given fresh ids."""
        return self.append_many(df, names, batch_size)
