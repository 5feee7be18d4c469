"""Run a Structured Streaming query whose micro-batches write partial results.

Each micro-batch's result is written to ``<output>/batch=<id>`` with
overwrite, so a batch replayed after a failure or restart replaces its own
earlier output instead of adding to it; progress (which input files are
done) lives in the checkpoint folder.  Readers combine the batch folders
with an ordinary aggregation, which is how late rows of any age still land
in their window: nothing is ever dropped by a watermark.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from recordgate.session import absent


def file_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of one table: ``<folder>/<table>.parquet``, a file
    or a folder of files; new files added there are picked up by later runs."""
    name = f"{table}.parquet"
    path = f"{folder.rstrip('/')}/{name}"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        # A file source streams a folder: take the table's folder, this file only.
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, asked of the path's Hadoop file system
    (local, HDFS, object stores); a local check when that is not reachable."""
    try:
        jvm = spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.getFileStatus(hadoop_path).isFile())
    except Exception:
        local = path[len("file:"):] if path.startswith("file:") else path
        return "://" not in local and os.path.isfile(local)


def run_batches(
    stream: DataFrame,
    batch_fn: Callable[[DataFrame, int], DataFrame | None],
    output: str,
    checkpoint: str,
    output_mode: str = "append",
) -> None:
    """Process everything available now, writing ``batch_fn``'s result per batch.

    ``batch_fn`` may return None when a batch writes its own outputs. With
    ``output_mode="update"`` an aggregated stream hands on only the groups that a batch changed.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        result = batch_fn(batch, batch_id)
        if result is not None:
            result.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    query = (
        stream.writeStream.foreachBatch(each)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_batches(spark: SparkSession, output: str, schema: str, as_given: bool = False) -> DataFrame:
    """All batch outputs written so far (empty with ``schema`` when none).

    ``as_given`` reads the columns of ``schema``, null where a batch lacks them.
    """
    try:
        return (spark.read.schema(schema) if as_given else spark.read).parquet(output)
    except AnalysisException as error:
        if not absent(error):
            raise
        return spark.createDataFrame([], schema)
