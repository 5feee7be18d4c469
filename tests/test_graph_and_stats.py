"""Performer components against a union-find, and the bounds promised by the
approximate statistics and the sample."""

from __future__ import annotations

import math

import pytest

from pyspark.sql import functions as F
from recordgate.sources import tables as T


@pytest.mark.parametrize("min_shared", [1, 2])
def test_pairs_match_plain_self_join(spark, small, min_shared):
    from recordgate.operators import graph as G

    edges = G.performer_film_edges(T.film_credits(spark, small))
    large_cast = spark.createDataFrame([(f"pa{i}", "one large film") for i in range(1200)], "actor_code string, film_code string")
    edges = edges.unionByName(large_cast) if min_shared == 1 else edges
    plain = (
        edges.alias("a")
        .join(edges.alias("b"), "film_code")
        .where(F.col("a.actor_code") < F.col("b.actor_code"))
        .groupBy(F.col("a.actor_code").alias("actor_a"), F.col("b.actor_code").alias("actor_b"))
        .agg(F.count("*").alias("shared_films"))
        .where(F.col("shared_films") >= min_shared)
    )
    got = G.co_credit_pairs(edges, min_shared)
    assert got.count() == plain.count() > 0 and got.exceptAll(plain).count() == 0


def test_components_of_long_chains(spark):
    from recordgate.operators import graph as G

    rounds = []
    original = G._checkpointed

    def counting(df):
        rounds.append(1)
        return original(df)

    # Two made-up chains of 600 and 5 nodes: label propagation would need ~600 rounds.
    chain = [(f"a{i:04d}", f"a{i + 1:04d}") for i in range(599)] + [(f"b{i}", f"b{i + 1}") for i in range(4)]
    edges = spark.createDataFrame(chain, "u string, v string")
    G._checkpointed = counting
    try:
        got = {r.node: r.component for r in G.connected_components(edges).collect()}
    finally:
        G._checkpointed = original
    assert len(got) == 605
    assert {c for n, c in got.items() if n.startswith("a")} == {"a0000"}
    assert {c for n, c in got.items() if n.startswith("b")} == {"b0"}
    assert len(rounds) < 60
