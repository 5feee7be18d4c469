"""Incremental jobs on Structured Streaming.

Every job reads a table as a file stream, processes what is available in
micro-batches (``trigger(availableNow=True)``), and keeps its progress in
a checkpoint folder; run it again with the same ``state`` folder and it
resumes where it stopped, reading only new files.  Batch outputs are keyed
by batch id, so a replayed batch never adds its rows twice.  The returned
DataFrame is the final result over everything processed so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordgate.functions import labels as L
from recordgate.functions.terms import record_terms
from recordgate.operators import access as A
from recordgate.operators import changes as C
from recordgate.operators import search as S
from recordgate.operators import uploads as U
from recordgate.operators.ordering import sessions
from recordgate.session import run_folder
from recordgate.sinks.store import write_table
from recordgate.sources import tables as T
from recordgate.streaming.runner import file_stream, read_batches, run_batches


def _state(spark: SparkSession, job: str, state: str | None) -> tuple[str, str]:
    base = (state or run_folder(spark, job)).rstrip("/")
    return f"{base}/output", f"{base}/checkpoint"


def stream_hourly_write_counts(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Credit records per dataset in tumbling hourly windows of write time, late rows included."""
    output, checkpoint = _state(spark, "stream-hourly-writes", state)

    def batch(df: DataFrame, _: int) -> DataFrame:
        w = F.window("written_at", "1 hour")
        return df.groupBy("dataset_id", w.alias("w")).agg(F.count(F.lit(1)).alias("n")).select(
            "dataset_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n"
        )

    run_batches(file_stream(spark, folder, "film_credits"), batch, output, checkpoint)
    partial = read_batches(spark, output, "dataset_id string, window_start timestamp_ntz, window_end timestamp_ntz, n bigint")
    return partial.groupBy("dataset_id", "window_start", "window_end").agg(F.sum("n").cast("bigint").alias("records"))


def stream_request_bursts(spark: SparkSession, folder: str, state: str | None = None, min_requests: int = 2) -> DataFrame:
    """Principals with at least ``min_requests`` requests in a sliding hour (windows every 15 minutes)."""
    output, checkpoint = _state(spark, "stream-request-bursts", state)

    def batch(df: DataFrame, _: int) -> DataFrame:
        w = F.window("requested_at", "1 hour", "15 minutes")
        return df.groupBy("principal_id", w.alias("w")).agg(F.count(F.lit(1)).alias("n")).select(
            "principal_id", F.col("w.start").alias("window_start"), "n"
        )

    run_batches(file_stream(spark, folder, "query_requests"), batch, output, checkpoint)
    partial = read_batches(spark, output, "principal_id bigint, window_start timestamp_ntz, n bigint")
    return (
        partial.groupBy("principal_id", "window_start")
        .agg(F.sum("n").cast("bigint").alias("requests"))
        .where(F.col("requests") >= min_requests)
    )


def stream_principal_sessions(spark: SparkSession, folder: str, state: str | None = None, gap_minutes: int = 30) -> DataFrame:
    """Each principal's requests grouped into sessions split by ``gap_minutes`` of silence.

    Batches store the requests; sessions are formed over all stored requests,
    so a late request that bridges two sessions merges them.  Sessions are
    cut with range-partitioned running values, so a principal sending a
    large share of all requests is not sorted in one task.
    """
    output, checkpoint = _state(spark, "stream-principal-sessions", state)

    def batch(df: DataFrame, _: int) -> DataFrame:
        return df.select("principal_id", "requested_at", "request_id")

    run_batches(file_stream(spark, folder, "query_requests"), batch, output, checkpoint)
    events = read_batches(spark, output, "principal_id bigint, requested_at timestamp_ntz, request_id bigint")
    events = events.dropDuplicates(["request_id"]).select("principal_id", "requested_at", "request_id")
    cut = sessions(events, "principal_id", "requested_at", "request_id", gap_minutes)
    return cut.select(
        "principal_id", "session_start", "session_end", F.col("events").cast("bigint").alias("requests")
    )


def stream_new_attribute_alerts(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """First record (earliest write, ties by id) using each attribute no principal holds."""
    output, checkpoint = _state(spark, "stream-attribute-alerts", state)
    held = A.principal_attributes(T.principals(spark, folder)).select("attribute").distinct()

    def first_use(df: DataFrame) -> DataFrame:
        return df.groupBy("attribute").agg(
            F.min_by(F.struct("first_record_id", "first_written_at"), F.struct("first_written_at", "first_record_id")).alias("f")
        ).select("attribute", "f.first_record_id", "f.first_written_at")

    def batch(df: DataFrame, _: int) -> DataFrame:
        used = T.spread(df, "record_id").select(
            F.explode(L.attributes("security_label")).alias("attribute"),
            F.col("record_id").alias("first_record_id"),
            F.col("written_at").alias("first_written_at"),
        )
        return first_use(used.join(held, "attribute", "left_anti"))

    run_batches(file_stream(spark, folder, "film_credits"), batch, output, checkpoint)
    partial = read_batches(spark, output, "attribute string, first_record_id string, first_written_at timestamp_ntz")
    return first_use(partial.drop("batch"))


def stream_term_index_refresh(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Postings of new credit records appended batch by batch; equals a full rebuild.

    Batches store the terms of each record in one row. Only records that were
    delivered more than once have postings to compare; those of all others are new.
    """
    output, checkpoint = _state(spark, "stream-term-index", state)

    def batch(df: DataFrame, _: int) -> DataFrame:
        return T.spread(df, "record_id").select("record_id", record_terms(S.INDEXED_CREDIT_FIELDS).alias("terms"))

    run_batches(file_stream(spark, folder, "film_credits"), batch, output, checkpoint)
    # Batches of older state folders hold single terms.
    stored = read_batches(spark, output, "record_id string, terms array<string>, term string", as_given=True)
    found = stored.select("record_id", F.coalesce("terms", F.array("term")).alias("terms"))
    repeated = found.groupBy(F.col("record_id").alias("_id")).agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    # Stored, so that their number is known: few as a rule, they then go to the records.
    again = write_table(spark, repeated, "repeated-records")
    is_again = F.col("record_id").eqNullSafe(F.col("_id"))

    def unfolded(records: DataFrame) -> DataFrame:
        return records.select(F.explode("terms").alias("term"), "record_id")

    return unfolded(found.join(again, is_again, "left_anti")).unionByName(unfolded(found.join(again, is_again, "left_semi")).distinct())


def stream_upload_ingest(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Each upload parsed once as it arrives: CSV good lines or JSON objects are
    appended as records; files that fail are quarantined; per file: status
    and records loaded."""
    output, checkpoint = _state(spark, "stream-upload-ingest", state)
    base = output.rsplit("/", 1)[0]

    def batch(df: DataFrame, batch_id: int) -> DataFrame:
        csv = U.parse_csv_uploads(df.where(F.col("format") == "csv")).where(~F.col("bad"))
        csv.select("file_id", "line_no", *[n for n, _ in U.CREDIT_UPLOAD_FIELDS]).write.mode("overwrite").parquet(
            f"{base}/csv_records/batch={batch_id}"
        )
        objects = U.json_objects(df.where(F.col("format") == "json"))
        objects.select("file_id", "position", F.to_json("obj").alias("json")).write.mode("overwrite").parquet(
            f"{base}/json_records/batch={batch_id}"
        )
        failed = (F.col("format") == "json") & U.json_array(F.col("body")).isNull()
        failed = failed | ~F.col("format").isin("csv", "json")
        df.where(failed).select("file_id", "url").write.mode("overwrite").parquet(f"{base}/quarantine/batch={batch_id}")
        csv_n = csv.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_csv"))
        json_n = objects.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_json"))
        return (
            df.select("file_id", failed.alias("_failed"))
            .join(csv_n, "file_id", "left")
            .join(json_n, "file_id", "left")
            .select(
                "file_id",
                F.when(F.col("_failed"), F.lit("failed")).otherwise(F.lit("loaded")).alias("status"),
                F.coalesce("n_csv", "n_json", F.lit(0)).cast("bigint").alias("records"),
            )
        )

    run_batches(file_stream(spark, folder, "upload_files"), batch, output, checkpoint)
    return read_batches(spark, output, "file_id bigint, status string, records bigint").select("file_id", "status", "records")


UPSERTED_FIELDS = {"votes": "double", "rating": "double", "updated": "boolean"}


def stream_record_upserts(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Change messages applied to the stored credits as they arrive.

    The stream keeps one state per changed record: the last value of each field and
    the last label, with the time of the message that set them. A batch reads and writes
    the state of its own records only, whatever came before; repeated and late messages
    change nothing that is newer. Rejected messages are kept apart. With many
    changed records, let the session keep stream state in RocksDB.
    """
    output, checkpoint = _state(spark, "stream-record-upserts", state)
    base = output.rsplit("/", 1)[0]
    credits = T.film_credits(spark, folder)

    def rejected(df: DataFrame, _: int) -> DataFrame:
        checked = C.with_rejection(C.parsed(df), credits.select("record_id"))
        return checked.where(F.col("reason").isNotNull()).select("update_id", "reason")

    run_batches(file_stream(spark, folder, "record_updates"), rejected, f"{base}/rejected", f"{base}/rejected-checkpoint")

    parsed = file_stream(spark, folder, "record_updates").withColumn("_v", F.try_parse_json("changes"))
    messages = parsed.where(C.is_object(F.col("_v"))).join(credits.select("record_id"), "record_id", "left_semi")
    order, keys = F.struct(*C.ORDER), F.map_keys(F.try_variant_get("_v", "$", "map<string,variant>"))

    def last(field: str, kind: str) -> F.Column:
        """A struct with the last value of ``field``, which may be null; null if no message sets it."""
        value = F.struct(F.try_variant_get("_v", f"$.{field}", kind).alias("value"))
        return F.max_by(value, F.when(F.array_contains(keys, field), order)).alias(field)

    latest = messages.groupBy("record_id").agg(
        *(last(field, kind) for field, kind in UPSERTED_FIELDS.items()),
        F.max_by("new_label", F.when(F.col("new_label").isNotNull(), order)).alias("new_label"),
        F.max_by("update_id", order).alias("last_update_id"),
    )
    run_batches(latest, lambda df, _: df, output, checkpoint, output_mode="update")

    fields = ", ".join(f"{field} struct<value: {kind}>" for field, kind in UPSERTED_FIELDS.items())
    written = read_batches(spark, output, f"record_id string, {fields}, new_label string, last_update_id bigint, batch int")
    now = written.groupBy("record_id").agg(F.max_by(F.struct(*(c for c in written.columns if c != "record_id")), "batch").alias("now"))
    changed = credits.join(now, "record_id")

    def merged(field: str, kind: str) -> F.Column:
        before = F.col(field) if field in credits.columns else F.lit(None)
        return F.when(F.col("now")[field].isNotNull(), F.col("now")[field]["value"]).otherwise(before.cast(kind)).alias(field)

    return changed.select(
        "record_id",
        F.coalesce("now.new_label", "security_label").alias("security_label"),
        *(merged(field, kind) for field, kind in UPSERTED_FIELDS.items()),
        "now.last_update_id",
    )
