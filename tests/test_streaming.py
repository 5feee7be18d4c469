"""Streaming jobs resume after a stop: rows that arrive later are added once,
and the final result equals a batch run over all rows."""

from __future__ import annotations

import tempfile

from oracle import normalise
from recordgate.streaming import jobs as streams


def _split_table(spark, source_folder: str, table: str, target: str) -> None:
    """Copy one table into ``target/<table>.parquet`` in two files: older half first."""
    df = spark.read.parquet(f"{source_folder}/{table}.parquet")
    first = df.where("record_id < '000c00000005000'") if "record_id" in df.columns else df.limit(0)
    rest = df.subtract(first)
    first.coalesce(1).write.parquet(f"{target}/{table}.parquet", mode="append")
    return rest


def test_hourly_counts_stream_equals_batch_after_restart(spark, odd):
    work = tempfile.mkdtemp(prefix="stream-test-")
    tables = f"{work}/tables"
    state = f"{work}/state"
    rest = _split_table(spark, odd, "film_credits", tables)
    streams.stream_hourly_write_counts(spark, tables, state).count()
    rest.coalesce(1).write.parquet(f"{tables}/film_credits.parquet", mode="append")
    again = streams.stream_hourly_write_counts(spark, tables, state)
    once = streams.stream_hourly_write_counts(spark, odd)
    assert normalise(again.collect()) == normalise(once.collect())
    # A third run with nothing new changes nothing.
    assert normalise(streams.stream_hourly_write_counts(spark, tables, state).collect()) == normalise(once.collect())


def _split_by(spark, source_folder, table, target, condition):
    df = spark.read.parquet(f"{source_folder}/{table}.parquet")
    df.where(condition).coalesce(1).write.parquet(f"{target}/{table}.parquet", mode="append")
    return df.where(f"NOT ({condition})")


def test_upload_stream_loads_each_file_once_across_restarts(spark, odd):
    work = tempfile.mkdtemp(prefix="stream-test-")
    tables, state = f"{work}/tables", f"{work}/state"
    rest = _split_by(spark, odd, "upload_files", tables, "file_id <= 7")
    streams.stream_upload_ingest(spark, tables, state).count()
    rest.coalesce(1).write.parquet(f"{tables}/upload_files.parquet", mode="append")
    again = streams.stream_upload_ingest(spark, tables, state)
    once = streams.stream_upload_ingest(spark, odd)
    assert normalise(again.collect()) == normalise(once.collect())
    assert again.select("file_id").distinct().count() == again.count()


def test_upserts_stream_ignores_messages_sent_again_after_a_restart(spark, odd):
    work = tempfile.mkdtemp(prefix="stream-test-")
    tables, state = f"{work}/tables", f"{work}/state"
    spark.read.parquet(f"{odd}/film_credits.parquet").write.parquet(f"{tables}/film_credits.parquet")
    updates = spark.read.parquet(f"{odd}/record_updates.parquet")
    updates.where("update_id % 2 = 0").coalesce(1).write.parquet(f"{tables}/record_updates.parquet", mode="append")
    streams.stream_record_upserts(spark, tables, state).count()
    # The second delivery repeats every message, including those already applied.
    updates.coalesce(1).write.parquet(f"{tables}/record_updates.parquet", mode="append")
    again = streams.stream_record_upserts(spark, tables, state)
    once = streams.stream_record_upserts(spark, odd)
    assert normalise(again.collect()) == normalise(once.collect())
