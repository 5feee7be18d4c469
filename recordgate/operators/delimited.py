"""CSV texts that each name their own fields.

Commas and line breaks within double quotes belong to the field. They are masked
before a text is split, so that plain splits on line breaks and commas find the
records and fields, and unmasked in the fields. Everything is a built-in
expression; a text is split by the task that reads it, its records are typed by
any.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_TEXTS = ("", "NA")
# A private character followed by a digit stands for a masked sign; "0" for the private character itself.
MASK = "\ue000"
MASKED = {"\n": "1", "\r": "2", ",": "3"}
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _masked(text: Column) -> Column:
    """``text`` with the separators inside double quotes masked."""
    parts = F.split(F.replace(text, F.lit(MASK), F.lit(MASK + "0")), '"', -1)

    def quoted(part: Column) -> Column:
        for sign, digit in MASKED.items():
            part = F.replace(part, F.lit(sign), F.lit(MASK + digit))
        return part

    # Every other part stands between two quotes; a doubled quote leaves an empty part outside.
    return F.array_join(F.transform(parts, lambda part, i: F.when(i % 2 == 1, quoted(part)).otherwise(part)), '"')


def _field(raw: Column) -> Column:
    """The value of one masked field: outer quotes taken off, doubled quotes made single."""
    inner = F.replace(F.regexp_replace(raw, '^"|"$', ""), F.lit('""'), F.lit('"'))
    value = F.when(raw.startswith('"'), inner).otherwise(raw)
    for sign, digit in MASKED.items():
        value = F.replace(value, F.lit(MASK + digit), F.lit(sign))
    return F.replace(value, F.lit(MASK + "0"), F.lit(MASK))


def csv_records(files: DataFrame, keep: Sequence[str] = ("file_id",), body: str = "body") -> DataFrame:
    """(*keep, record_no, header, fields): the records of each CSV text, numbered from 1.

    ``header`` names the ``fields``, in the order of that text. Records end in LF or
    CR LF; empty lines do not count.
    """
    lines = F.filter(F.split(_masked(F.col(body)), "\r?\n", -1), lambda line: line != "")
    split = files.select(*keep, lines.alias("lines")).select(
        *keep, F.transform(F.split(F.get("lines", F.lit(0)), ","), _field).alias("header"), F.posexplode("lines").alias("record_no", "line")
    )
    records = split.where("record_no > 0").repartition(*keep, "record_no")
    return records.select(*keep, F.col("record_no").cast("bigint").alias("record_no"), "header", F.transform(F.split("line", ",", -1), _field).alias("fields"))


def typed_records(records: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """``records`` with a column for each of ``types``, by the header's names, and ``bad``.

    Empty fields and ``NA`` are null, and so is what a text has no field for. A
    record is bad if its number of fields differs from the header's or a number does not parse.
    """
    bad = F.size("fields") != F.size("header")
    columns = {}
    for name, kind in types.items():
        # Both lookups give null where there is nothing at that place.
        at = F.array_position("header", F.lit(name)).cast("int")
        text = F.get("fields", at - 1)
        text = F.when(~text.isin(*NULL_TEXTS), text)
        if kind != "string":
            number = F.when(text.rlike(NUMBER), text.try_cast(kind))
            bad = bad | (text.isNotNull() & number.isNull())
            text = number
        columns[name] = text
    return records.withColumns({**columns, "bad": bad})
