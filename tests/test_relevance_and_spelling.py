"""Ranked searches, near spellings and label products against plain Python, on small rows made up for the test."""

from __future__ import annotations

import math
from itertools import combinations

import pytest
import regex
from pyspark.sql import functions as F

from recordgate.functions import labels as L
from recordgate.plans import labelling
from recordgate.operators.relevance import near_spellings

CREDITS = [
    ("r1", "d", "", "café house", "x"), ("r2", "d", "k", "house house garden", "y"), ("r3", "d", "k|z", "a long title with one house in it", None),
    ("r4", "d", "q", "cafe house", "x"), ("r5", "d", None, "horse", "x"), ("r6", "e", "", "house", "x"), ("r7", "d", "k&z", "garden hose", "x"),
    ("r8", "d", "", "caf", "house"), ("r9", "d", "(k)", "hous", "x"), ("s1", "d", "", "café house", "x"),
]
HELD = {1: {"k"}, 2: {"k", "z"}, 3: set(), 4: set()}
REQUESTS = [
    (p * 10 + i, p, "d", "search", e, limit, offset)
    for p in HELD
    for i, (e, limit, offset) in enumerate([("house", None, None), ("House café", 100, 0), ("house", 2, 1), ("huose", None, None), ("cafe HOUSE", 5, None), ("...", None, None), ("gardeb", None, None)])
]


@pytest.fixture(scope="module")
def platform(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("platform"))
    credits = spark.createDataFrame(CREDITS, "record_id string, dataset_id string, security_label string, film string, actor string")
    rest = {"actor_code": F.lit(None).cast("string"), "film_code": F.lit(None).cast("string"), "year": F.lit(1999), "votes": F.lit(None).cast("bigint")}
    credits.withColumns(rest).write.parquet(f"{folder}/film_credits.parquet")
    spark.createDataFrame([(p, sorted(a)) for p, a in HELD.items() if p != 4], "principal_id bigint, attribute_names array<string>").write.parquet(f"{folder}/principals.parquet")
    schema = "request_id bigint, principal_id bigint, dataset_id string, kind string, expression string, page_limit bigint, page_offset bigint"
    spark.createDataFrame(REQUESTS, schema).write.parquet(f"{folder}/query_requests.parquet")
    return folder


def cut(text):
    return [t.lower() for t in regex.findall(r"[\p{L}\p{N}]+", text or "")]


def visible(principal):
    def admits(label):
        if label is None or "(" in label:
            return False
        return not label or any(set(c.split("&")) <= HELD[principal] for c in label.split("|"))

    return {r: cut(f"{actor or ''} {film} 1999") for r, d, label, film, actor in CREDITS if d == "d" and admits(label)}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[j - 1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_near_spellings_equal_all_comparisons(spark):
    words = ["a", "ab", "b", "abc", "abcd", "bcde", "abxd", "house", "hose", "horse", "mouse", "ouse", "houses", "greenhouse", "greenhuose", "grenhouses", "é", "éa", "00012", "00021", "10012"]
    table = spark.createDataFrame([("d", w) for w in words], "dataset_id string, term string")
    got = {(r.term, r.suggestion): r.distance for r in near_spellings(table, table).collect()}
    assert got == {(a, b): edits(a, b) for a in words for b in words if 0 < edits(a, b) <= 2}


@pytest.mark.parametrize(
    ("labels", "product"),
    [
        (["a|b", "c"], "a&c|b&c"), (["a", "a|b"], "a"), (["", ""], ""), (["", "b & a"], "a&b"), (["a|b", "a|b"], "a|b"), (["a&b|c", "b|c&d", "a|d"], None),
        (["a|R", "b|R", "c|R"], "R|a&b&c"), (["a|a&b"], "a"), (["a|b", "c|d", "a&d|b&c"], None),
    ],
)
def test_product_admits_who_satisfies_every_label(spark, labels, product):
    found = spark.createDataFrame([(labels,)], "labels array<string>").select(L.product("labels")).first()[0]
    assert product is None or found == product

    def admits(label, held):
        return not label.strip() or any({a.strip() for a in c.split("&")} <= held for c in label.split("|"))

    for n in range(6):
        for held in map(set, combinations("abcdR", n)):
            assert admits(found, held) == all(admits(label, held) for label in labels)
    clauses = [set(c.split("&")) for c in found.split("|")]
    assert not any(a < b for a in clauses for b in clauses)


def test_film_records_count_credits_and_combine_labels(spark, tmp_path):
    rows = [("d", "f", "a|b", "p1"), ("d", "f", "a|b", "p1"), ("d", "f", "c", None), ("d", "g", "", "p1"), ("d", "h", "(x)", "p1"), ("d", "h", "a", "p2"), ("d", "i", None, "p1"), ("d", None, "a", "p1"), ("e", "f", " ", "p")]
    spark.createDataFrame(rows, "dataset_id string, film_code string, security_label string, actor_code string").write.parquet(f"{tmp_path}/film_credits.parquet")
    got = {tuple(r) for r in labelling.label_expression_product(spark, str(tmp_path)).collect()}
    assert got == {("d", "f", 3, 1, "a&c|b&c"), ("d", "g", 1, 1, ""), ("d", "h", 2, 2, None), ("d", "i", 1, 1, None), ("e", "f", 1, 1, "")}
