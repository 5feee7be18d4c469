"""Odd keys in change messages, and appends of CSV uploads to existing datasets."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from recordgate.operators.ordering import row_number_in_group

WHEN = dt.datetime(2024, 1, 1)


def test_positions_within_groups_that_span_ranges(spark):
    rows = [("big", i) for i in range(500)] + [(g, i) for g in ("a", "z") for i in range(3)]
    df = spark.createDataFrame(rows, "g string, i int").repartition(5)
    numbered = row_number_in_group(df, ["g"], ["i"], ranges=7).collect()
    assert len(numbered) == len(rows)
    assert all(r.position == r.i + 1 for r in numbered)


@pytest.fixture(scope="module")
def upload_tables(spark, tmp_path_factory):
    """CSV uploads made up for the test: good, partly bad, without good lines, with a malformed label, to no dataset."""
    folder = str(tmp_path_factory.mktemp("uploads"))
    header = "Actor,ActorID,Film,Year,Votes,Rating,FilmID\n"
    bodies = {
        1: ("d1", header + "A, pa1 ,F,2000,1,1.5,f1\nB,NA,F,2001,2,2.5,f2\n"),
        2: ("d1", header + "C,pa2|pa3,F,x,1,1.5,f1\nC,pa2|pa3,F,2002,1,1.5,f1\n"),
        3: ("d2", header + "D,pa1,F\n"),
        4: ("d2", header + "E,pa1&,F,2000,1,1.5,f1\nE,pa1,F,2000,1,1.5,f1\n"),
        5: ("elsewhere", header + "G,pa1,F,2000,1,1.5,f1\n"),
    }
    files = [(i, f"u{i}", f"f{i}.csv", "csv", d, WHEN, body) for i, (d, body) in bodies.items()]
    tables = {
        "upload_files": (files, "file_id bigint, url string, file_name string, format string, dataset_id string, uploaded_at timestamp_ntz, body string"),
        "datasets": ([("d1",), ("d2",)], "dataset_id string"),
        "principals": ([(1, ["pa1"])], "principal_id bigint, attribute_names array<string>"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder
