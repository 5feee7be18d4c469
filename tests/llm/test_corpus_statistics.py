"""Whitening, source divergence and n-gram joins against plain calculations on small rows made up for the test."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest

from recordgate.llm import similar_sets, source_divergence, whitening


@pytest.mark.parametrize("values", [np.arange(1.0, 41), np.ones(40), np.repeat([0.0, 1.0, 1e-6, 5.0], 10), 10.0 ** -np.linspace(0, 8, 40), np.zeros(40)])
def test_contour_integration_finds_every_leading_eigenvalue(values):
    axes = np.linalg.qr(np.random.default_rng(0).standard_normal((40, 40)))[0]
    matrix = (axes * values) @ axes.T
    found, vectors = whitening.leading_eigenpairs((matrix + matrix.T) / 2, 32)
    expected = sorted((v for v in values if v > 0), reverse=True)[:32]
    assert found == pytest.approx(expected, rel=1e-6)
    assert np.abs(vectors.T @ vectors - np.eye(len(expected))).max(initial=0) < 1e-13
    assert np.abs(matrix @ vectors - vectors * found).max(initial=0) < 1e-12 * max(values.max(), 1)


def test_inertia_counts_eigenvalues():
    matrix = np.random.default_rng(1).standard_normal((30, 30))
    matrix += matrix.T
    for shift in (-5.0, 0.0, 2.5):
        assert whitening.eigenvalues_above(matrix, shift) == (np.linalg.eigvalsh(matrix) > shift).sum()
    assert whitening.eigenvalues_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0) == 1


def test_whitened_vectors_equal_a_plain_eigendecomposition(spark):
    random = np.random.default_rng(2)
    vectors = (random.standard_normal((60, 5)) @ random.standard_normal((5, 5)) + 1000).tolist()
    odd = [(None, vectors[0]), (1, vectors[1]), (61, None), (62, []), (63, [1.0, None, 1.0, 1.0, 1.0]), (64, [float("nan")] * 5), (65, [float("inf")] * 5), (66, [1.0, 2.0])]
    rows = [(i, v, 7, 7) for i, v in [*enumerate(vectors), *odd]]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, n int, x int")
    got = whitening.whitened(table, components=3).collect()
    x = np.floor(64 * np.array([*vectors, vectors[0], vectors[1]])).astype(np.int64) + 1_000_000
    n, centred = len(x), x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    expected = (centred @ axes / np.sqrt(values))[:, ::-1]
    assert len(got) == 3 * n and {r.component for r in got} == {1, 2, 3}
    for r in got:
        at = n - 2 if r.vec_id is None else r.vec_id
        assert (r.n, r.deviation) == (n, int(((n * x[at] - x.sum(0)) ** 2).sum()))
        assert abs(r.whitened) == pytest.approx(abs(expected[at, r.component - 1]), abs=1e-8)
        assert r.explained == pytest.approx(values[-r.component] / values.sum()) and r.identity_error < 1e-8


def test_vectors_without_variance_have_no_components(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(3)], "vec_id bigint, embedding array<float>")
    assert whitening.whitened(same).count() == 0 and whitening.whitened(same.limit(0)).count() == 0


TEXTS = [
    ("The cat, the Dog; été ÉTÉ", "en", "a"), ("the cat", "en", "b"), ("the dog 12the", "en", "b"), ("cat cat dog", "en", None), ("the", "en", "c"),
    (None, "en", "empty"), ("", None, "a"), ("le chat", "fr", "a"), ("le chat", "fr", "b"), ("x" * 3000 + " été", "en", "a"), ("the cat", "en", "b"), ("été", "en", "c"),
]


def test_divergence_equals_exact_integers(spark):
    rows = [(t, lang, s, "extra") for t, lang, s in TEXTS]
    found = source_divergence.divergence(spark.createDataFrame(rows, "text string, lang string, source string, term string"), top_terms=2)
    held, documents, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in ((t or "", lang or "", s or "") for t, lang, s in TEXTS):
        # Letters beyond ASCII keep their case.
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        held[lang, source].update(terms)
        documents[lang].update(set(terms))
        sources[lang].add(source)
    expected = set()
    for lang, named in sources.items():
        kept = [t for t, n in documents[lang].items() if n >= 3]

        def shares(counts):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

        own, whole = {s: shares(held[lang, s]) for s in named}, shares(sum((held[lang, s] for s in named), Counter()))
        values = {(s, "pair", o): sum((own[s][t] - own[o][t]) ** 2 // own[o][t] for t in kept) for s, o in permutations(named, 2)}
        values |= {(s, "term", t): (own[s][t] - whole[t]) ** 2 // whole[t] for s in named for t in kept if held[lang, s][t] and own[s][t] > whole[t]}
        for (s, part, item), value in values.items():
            before = [i for (s2, p2, i), v in values.items() if (s2, p2) == (s, part) and (-v, i.encode()) < (-value, item.encode())]
            if part == "pair" or len(before) < 2:
                expected.add((lang, s, part, item, value, len(before) + 1))
    got = [tuple(r) for r in found.collect()]
    assert set(got) == expected and len(got) == len(expected)


def test_no_documents_have_no_sources(spark):
    assert source_divergence.divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def _shingles(text):
    words = (text or "").lower().split()
    return set(zip(*(words[i:] for i in range(4)))) if len(words) > 3 else {tuple(words)} if words else set()


@pytest.mark.parametrize("cell", [similar_sets.CELL, 300])
def test_groups_of_similar_documents_equal_all_pairs(spark, cell):
    base = [f"w{i}" for i in range(200)]
    # Copies with one or two changed places, in a chain and around the first; a passage that unlike texts share.
    texts = [" ".join(base[:i] + ["new"] + base[i + 1 :]) for i in range(0, 60, 3)]
    texts += [" ".join(base[i : i + 100]) for i in range(0, 100, 4)]
    texts += [" ".join([f"{c}{i}" for i in range(60)] + base[:50]) for c in "abcdefgh"] + ["a b c", "A b  c", "a b", None, "", "one two three four five six seven eight nine ten"] * 2
    rows = [(i, t, 1, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, size int, node int")
    sets = [_shingles(t) for t in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] | sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets.similar_documents(docs, cell=cell).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_rows_without_an_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d e"), (None, "x"), (3, "a b c d e"), (3, "other text"), (3, "other text")], "doc_id bigint, text string")
    got = sorted(similar_sets.similar_documents(docs).collect(), key=str)
    assert [tuple(r) for r in got] == sorted([(None, 2, 3), (None, 1, None), (3, 2, 3), (3, 1, 3), (3, 1, 3)], key=lambda r: f"Row(doc_id={r[0]}, n_shingles={r[1]}, component_id={r[2]})")
    assert similar_sets.similar_documents(docs.limit(0)).count() == 0


def test_rows_with_a_key_are_kept_and_most_others_dropped(spark):
    rows = spark.range(20_000).selectExpr("id AS node", "concat('text ', id) AS text")
    keys = rows.where("node % 10 = 3").select("node")
    kept = similar_sets._mostly_in(rows, keys, "node")
    found = {r.node for r in kept.collect()}
    assert kept.columns == rows.columns and found >= set(range(3, 20_000, 10)) and len(found) < 3_000
    assert similar_sets._mostly_in(rows, keys.limit(0), "node").count() == 0


def test_texts_without_likely_partners_are_not_shuffled(spark, monkeypatch):
    plans, stored = {}, similar_sets.stored

    def planned(df, job):
        plans[job] = df._jdf.queryExecution().executedPlan().toString()
        return stored(df, job)

    monkeypatch.setattr(similar_sets, "stored", planned)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As with tables too large for Spark to broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        docs = spark.createDataFrame([(1, "a b c d e"), (2, "A b c d e"), (3, "other text")], "doc_id bigint, text string")
        assert {r.doc_id: r.component_id for r in similar_sets.similar_documents(docs).collect()} == {1: 1, 2: 1, 3: 3}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plans["likely_texts"] and "SortMergeJoin" not in plans["likely_texts"]
