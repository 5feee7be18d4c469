"""Matches of logged searches: found in the records, and cut to what pages and principals can reach."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from recordgate.plans import disclosure as D

FIELDS = ["actor", "film"]
RECORDS = [
    ("r1", "d", "", "Ivo Stone", "The Glass House"),
    ("r2", "d", "a", "Ivo Glass", "House"),
    ("r3", "d", "b", None, "Glass the House"),
    ("r4", "e", "", "Ivo Stone", "The Glass House"),
]


def credits(spark):
    return spark.createDataFrame(RECORDS, "record_id string, dataset_id string, label string, actor string, film string")


def test_labels_of_unheld_attributes_are_told_apart(spark):
    labels = spark.createDataFrame([("a",), ("b",), ("b|c",), ("c&b",), ("",), ("b&",)], "label string")
    principals = spark.createDataFrame([(1, ["a"]), (2, None)], "principal_id bigint, attribute_names array<string>")
    assert [tuple(r) for r in D.unheld_labels(labels, principals).select("label", "attribute").collect()] == [("b", "b")]


def test_labels_that_differ_only_in_unheld_attributes_are_alike(spark):
    labels = ["x|a", "y | a", "x|b", "x&y|a", "y&x|a", "x&x|a", "a", "", None, "a||x"]
    principals = spark.createDataFrame([(1, ["a"]), (2, ["b", None])], "principal_id bigint, attribute_names array<string>")
    got = {r.label: r.like for r in D.alike_labels(spark.createDataFrame([(t,) for t in labels], "label string"), principals).collect()}
    assert got == {"x|a": "x|a", "y | a": "x|a", "x|b": "x|b", "x&y|a": "x&y|a", "y&x|a": "x&y|a", "x&x|a": "x&x|a", "a": "a"}


def test_demand_equals_a_look_at_every_record_and_search(spark, tmp_path):
    labels = ["x", "y", "x|a", "y|a", "x&b", "a&b|z", "y&b|x&a", "x&y", "a", "a|b", "x|y", "", None, "(a)", " x ", "x|a"]
    records = [(f"r{i}", "d", label, f"all w{i % 5}") for i, label in enumerate(labels)] + [("r0", "d", "x", "all w0"), ("o", "other", "q", "all")]
    rest = {c: F.lit(None).cast("string") for c in ("actor_code", "film", "film_code", "year", "votes")}
    holders = {1: ["a"], 2: ["b", " a "], 3: None, 4: ["b", None], **{i: ["c"] for i in range(6, 80)}}
    asked = [(p, text) for p in (*holders, 5) for text in ("all", "ALL w1", "w2", "w3 w4", "--") if (p + len(text)) % 3] + [(1, "all"), (None, "w1")]
    spark.createDataFrame(records, "record_id string, dataset_id string, security_label string, actor string").withColumns(rest).write.parquet(f"{tmp_path}/film_credits.parquet")
    spark.createDataFrame([*holders.items()], "principal_id bigint, attribute_names array<string>").write.parquet(f"{tmp_path}/principals.parquet")
    spark.createDataFrame([(p, "d", "search", text) for p, text in asked], "principal_id bigint, dataset_id string, kind string, expression string").write.parquet(f"{tmp_path}/query_requests.parquet")

    lacking = {}
    for i, (principal, text) in enumerate(asked):
        terms, held = set(text.lower().split()), {(a or "").strip() for a in holders.get(principal) or []}
        found = [label for _, dataset, label, actor in records if dataset == "d" and terms <= set(actor.split()) and label and "(" not in label]
        left = [[{a.strip() for a in clause.split("&")} - held for clause in label.split("|")] for label in found]
        # Searches without a principal count for nobody.
        for attribute in {a for label in left if all(label) and principal for clause in label if len(clause) == 1 for a in clause}:
            lacking.setdefault(attribute, []).append((i, principal))
    expected = {a: (len(by), len({p for _, p in by})) for a, by in lacking.items()}
    assert {r.attribute: (r.requests, r.principals) for r in D.attribute_demand(spark, str(tmp_path)).collect()} == expected


def test_periods_of_a_label(spark):
    day = lambda d: dt.datetime(2024, 1, d)
    records = spark.createDataFrame([("r", day(2), "a")], "record_id string, written_at timestamp_ntz, security_label string")
    updates = [("r", day(1), 1, "early"), ("r", day(4), 2, "x"), ("r", day(4), 3, "b"), ("r", day(6), 4, "c")]
    relabels = spark.createDataFrame(updates, "record_id string, submitted_at timestamp_ntz, update_id bigint, new_label string")
    got = D.label_periods(records, relabels).orderBy(F.col("since")).collect()
    assert [(r.then, r.since, r.until) for r in got] == [("early", day(2), day(4)), ("b", day(4), day(6)), ("c", day(6), None)]
    assert {r.last_label for r in got} == {"c"}
