"""Change messages: validate them and merge them into stored records.

A change message names a record id and carries a JSON object from field
name to new value, plus an optional replacement security label.  Messages
are parsed once into Spark's VARIANT type, so values keep their JSON type
(boolean, integer, decimal, text, null) without a schema up front.

Merging is a last-writer-wins aggregation per ``(record, field)`` ordered
by ``(submitted_at, update_id)``: a late, older message never overwrites a
newer value, and applying the same messages twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = ["submitted_at", "update_id"]
# Fields that only the platform sets.
INTERNAL_FIELDS = ("record_id", "dataset_id", "security_label", "written_at")

# Spark type names for JSON values, by the variant's own type.
NUMERIC_RANK = {"bigint": 0, "double": 1}


def parsed(updates: DataFrame) -> DataFrame:
    """Distinct messages (repeats of an update id count once) with ``_v``, the parsed changes."""
    return updates.dropDuplicates(["update_id"]).withColumn("_v", F.try_parse_json("changes"))


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def with_rejection(messages: DataFrame, record_ids: DataFrame) -> DataFrame:
    """Add ``reason``: ``null_id``, ``unknown_id`` or ``bad_json`` (first that applies), null when valid.

    ``record_ids`` holds the stored ``record_id`` values; ids are compared exactly.
    """
    known = record_ids.select("record_id").distinct().withColumn("_known", F.lit(True))
    joined = messages.join(known, "record_id", "left")
    reason = (
        F.when(F.col("record_id").isNull(), F.lit("null_id"))
        .when(F.col("_known").isNull(), F.lit("unknown_id"))
        .when(~is_object(F.col("_v")), F.lit("bad_json"))
    )
    return joined.withColumn("reason", reason).drop("_known")


def valid_messages(updates: DataFrame, records: DataFrame) -> DataFrame:
    """Messages that can be applied: known id and a JSON object."""
    return with_rejection(parsed(updates), records).where(F.col("reason").isNull()).drop("reason")


def value_type(v: Column) -> Column:
    """Spark type name of a JSON value: boolean, bigint, double, string; null for JSON null.

    Numbers written with a fraction, ``7.0`` too, and integers beyond bigint are double.
    """
    s = F.schema_of_variant(v)
    return (
        F.when(s.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("bigint"))
        .when(s.startswith("DECIMAL") | s.isin("DOUBLE", "FLOAT"), F.lit("double"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s == "VOID", F.lit(None).cast("string"))
        .otherwise(F.lit("string"))
    )


def plain_text(v: Column) -> Column:
    """A JSON value as text; whole numbers as plain digits, ``7.0`` as ``7``."""
    number = F.try_variant_get(v, "$", "double")
    whole = (value_type(v) == "double") & (number == F.floor(number))
    return F.when(whole, number.cast("decimal(38,0)").cast("string")).otherwise(F.try_variant_get(v, "$", "string"))


def field_values(messages: DataFrame) -> DataFrame:
    """One row per (message, field): ``field``, ``value`` (variant) and ``value_type``."""
    entries = messages.select(
        "update_id",
        "record_id",
        *ORDER[:1],
        F.explode(F.try_variant_get("_v", "$", "map<string,variant>")).alias("field", "value"),
    )
    return entries.withColumn("value_type", value_type(F.col("value")))


def join_types(types: list[str | None]) -> str:
    """Type a field needs to hold all these value types."""
    present = sorted({t for t in types if t})
    if not present:
        return "void"
    if len(present) == 1:
        return present[0]
    if set(present) <= set(NUMERIC_RANK):
        return "double"
    return "string"


def field_types(values: DataFrame) -> DataFrame:
    """(field, types): the distinct non-null value types seen per field (a small table)."""
    return values.groupBy("field").agg(F.array_sort(F.collect_set("value_type")).alias("types"))


def joined_type_column(types: Column) -> Column:
    """Column version of :func:`join_types` over an array of type names."""
    numeric = F.forall(types, lambda t: t.isin(*NUMERIC_RANK))
    return (
        F.when(F.size(types) == 0, F.lit("void"))
        .when(F.size(types) == 1, types[0])
        .when(numeric, F.lit("double"))
        .otherwise(F.lit("string"))
    )


def latest_values(values: DataFrame) -> DataFrame:
    """(record_id, field, value, update_id): the last value each field received."""
    return values.groupBy("record_id", "field").agg(
        F.max_by(F.struct("value", "update_id"), F.struct(*ORDER)).alias("last")
    ).select("record_id", "field", "last.value", "last.update_id")


def latest_labels(messages: DataFrame) -> DataFrame:
    """(record_id, new_label): the last non-null replacement label per record."""
    return (
        messages.where(F.col("new_label").isNotNull())
        .groupBy("record_id")
        .agg(F.max_by("new_label", F.struct(*ORDER)).alias("new_label"))
    )


def merge(
    records: DataFrame,
    messages: DataFrame,
    types: Mapping[str, str],
    label_col: str = "security_label",
) -> DataFrame:
    """Apply valid ``messages`` to ``records`` by ``record_id``.

    ``types`` gives the Spark type of every field a message may set
    (existing columns are cast to it when it is wider).  Fields no message
    sets keep their values; fields a message sets to null become null.
    Keys without an entry in ``types`` are passed over.
    """
    last = latest_values(field_values(messages))
    fields = sorted(types)
    pivoted = (
        last.groupBy("record_id")
        .pivot("field", fields)
        .agg(F.first(F.struct(F.lit(True).alias("set"), F.col("value"))))
    ) if fields else last.select("record_id").distinct()
    new_values = {f: f"_chg_{i}" for i, f in enumerate(fields)}
    changed = pivoted.toDF("record_id", *new_values.values()).join(latest_labels(messages), "record_id", "full")
    joined = records.join(changed, "record_id", "left")

    def merged(field: str) -> Column:
        target = "string" if types[field] == "void" else types[field]
        change = F.col(new_values[field])
        old_value = F.col(quoted(field)) if field in records.columns else F.lit(None)
        return F.when(change.isNotNull(), F.try_variant_get(change["value"], "$", target)).otherwise(old_value.cast(target))

    kept = [F.col(quoted(c)) for c in records.columns if c not in types and c != label_col]
    label = F.coalesce("new_label", F.col(label_col)).alias(label_col)
    return joined.select(*kept, label, *[merged(f).alias(f) for f in fields])


def quoted(name: str) -> str:
    """A column name that holds dots or other signs, as Spark reads it."""
    return "`" + name.replace("`", "``") + "`"


def settable(observed: Mapping[str, str], columns: Iterable[str]) -> dict[str, str]:
    """The fields of ``observed`` that a change message may set.

    Internal fields cannot be set, nor can a field whose name differs only by
    case from a column or from another field (the first in order counts).
    """
    taken = {c.lower(): c for c in columns}
    out = {}
    for field in sorted(observed):
        if field.lower() not in INTERNAL_FIELDS and taken.setdefault(field.lower(), field) == field:
            out[field] = observed[field]
    return out


def merged_types(records: DataFrame, observed: Mapping[str, str], declared: Iterable[str] = ()) -> dict[str, str]:
    """Field types for :func:`merge`: each observed type joined with the column's current type.

    ``declared`` names further columns that the merged table will have.
    """
    current = {f.name: f.dataType.simpleString() for f in records.schema.fields}
    out = {}
    for field, t in settable(observed, [*current, *declared]).items():
        existing = current.get(field)
        if existing is None or t == "void":
            out[field] = existing or t
        else:
            out[field] = join_types([existing, t])
    return out
