"""The label rule: which readers see which records, canonical forms, and
label settings applied to records."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recordgate.functions import labels as L
from recordgate.operators import access as A

# Small labelled records made up for the test, with the readers and the ids
# each reader should see.
RULES = [(1, "red"), (2, "red&blue"), (3, "red|blue"), (4, "red&blue|Z 9"), (5, "q:1&v.2"), (6, ""), (7, None)]
CASES = [
    ([], {6}),
    (["RED"], {6}),
    (["red"], {1, 3, 6}),
    (["red", "blue"], {1, 2, 3, 4, 6}),
    (["Z 9"], {4, 6}),
    (["q:1", "v.2"], {5, 6}),
    ([" red ", "blue", ""], {1, 2, 3, 4, 6}),
]


@pytest.fixture(scope="module")
def rules(spark):
    return spark.createDataFrame(RULES, "id long, rule string")


@pytest.mark.parametrize("reader,expected", CASES)
def test_visible_ids(rules, reader, expected):
    got = {r.id for r in A.visible_records(rules, reader, "rule").collect()}
    assert got == expected


@pytest.mark.parametrize("rule", ["red&", "|red", "red||blue", "(red)", "a&(b)", " & "])
def test_malformed_rules_admit_nobody(spark, rule):
    df = spark.createDataFrame([(1, rule)], "id long, rule string")
    row = df.select(L.is_malformed("rule").alias("bad"), L.visible_to("rule", ["red", "blue", "a", "b"]).alias("v")).first()
    assert row.bad is True and row.v is False


def test_blank_and_null_labels(spark):
    df = spark.createDataFrame([("",), ("   ",), (None,)], "rule string")
    rows = df.select(L.is_malformed("rule").alias("bad"), L.visible_to("rule", []).alias("v")).collect()
    assert [(r.bad, r.v) for r in rows] == [(False, True), (False, True), (None, False)]


def test_canonical_form(spark):
    df = spark.createDataFrame([(" b & a | a&b |c ",), ("x&x",), ("",), ("red&",)], "rule string")
    got = [r[0] for r in df.select(L.canonical("rule")).collect()]
    assert got[:3] == ["a&b|c", "x", ""]


attribute = st.sampled_from(["a", "b", "c", "Z 9", "q:1", "v.2"])
clause = st.lists(attribute, min_size=1, max_size=3).map(lambda xs: "&".join(xs))
label = st.lists(clause, min_size=1, max_size=3).map(lambda xs: "|".join(xs))
readers = st.lists(attribute, max_size=4)


@settings(max_examples=25, deadline=None)
@given(label=label, reader=readers, extra=attribute)
def test_more_attributes_never_hide_and_canonical_keeps_meaning(spark, label, reader, extra):
    df = spark.createDataFrame([(label,)], "rule string").withColumn("canon", L.canonical("rule"))
    row = df.select(
        L.visible_to("rule", reader).alias("v"),
        L.visible_to("rule", reader + [extra]).alias("v_more"),
        L.visible_to("canon", reader).alias("v_canon"),
    ).first()
    assert row.v_canon == row.v
    assert (not row.v) or row.v_more


def test_principal_visibility_matches_single_reader_filter(spark, odd):
    from recordgate.sources import tables as T

    credits = T.film_credits(spark, odd).select("dataset_id", "security_label")
    principals = A.active_principals(T.principals(spark, odd)).limit(25)
    labelled, open_ = A.visible_counts_by_principal(credits, A.principal_attributes(principals), ["dataset_id"])
    got = {(r.principal_id, r.dataset_id): r.visible for r in labelled.collect()}
    opened = {r.dataset_id: r.open_records for r in open_.collect()}
    for p in principals.collect():
        attrs = p.attribute_names or []
        rows = (
            A.visible_records(credits, attrs)
            .where(~L.is_blank("security_label"))
            .groupBy("dataset_id")
            .agg(F.count(F.lit(1)).alias("n"))
            .collect()
        )
        for r in rows:
            assert got.get((p.principal_id, r.dataset_id)) == r.n
    assert sum(opened.values()) == credits.where(L.is_blank("security_label")).count()
