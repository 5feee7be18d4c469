"""CSV texts with fields of their own, against Python's csv module on texts made up for the test."""

from __future__ import annotations

import csv
import io

from recordgate.operators.delimited import csv_records, typed_records
from recordgate.sources import tables as T

TYPES = {"Make": "string", "Year": "bigint", "Price": "double", "Notes": "string"}


def _number(text, kind):
    try:
        return kind(text)
    except ValueError:
        return None


def expected(body: str):
    rows = [r for r in csv.reader(io.StringIO(body, newline="")) if r]
    for no, row in enumerate(rows[1:], 1):
        values = dict(zip(rows[0], row))
        values = {k: None if v in ("", "NA") else v for k, v in values.items()}
        typed = [values.get("Make"), values.get("Year") and _number(values["Year"], int), values.get("Price") and _number(values["Price"], float), values.get("Notes")]
        unparsed = (values.get("Year") and typed[1] is None) or (values.get("Price") and typed[2] is None)
        yield (no, *typed, bool(len(row) != len(rows[0]) or unparsed))


def test_records_of_differing_layouts(spark):
    bodies = [
        'Make,Year,Price,Notes\nVelora,1999,12.5,"two\nlines, and ""quotes"""\r\n\r\n"NA",NA,,x\n"",1,2,\n',
        'Notes,Make\r\n"a\r\nb",K\r\n1,","\r\nextra,field,here\r\n"""",last',
        "Price,Year\ncheap,2000\n12,two\n1e3,2001\n-1.,7\n12d,3\n", "Make,Year", "", "\n\nMake\nafter empty lines\n",
    ]
    files = spark.createDataFrame([*enumerate(bodies), (99, None)], "file_id bigint, body string")
    got = {}
    for r in typed_records(csv_records(files), TYPES).collect():
        got.setdefault(r.file_id, []).append((r.record_no, r.Make, r.Year, r.Price, r.Notes, r.bad))
    assert {i: sorted(rows) for i, rows in got.items()} == {i: list(expected(b)) for i, b in enumerate(bodies) if list(expected(b))}
