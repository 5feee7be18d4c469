"""Operators over documents, against plain Python on small rows made up for the test."""

from __future__ import annotations

import hashlib
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from recordgate.llm import decontamination, line_templates, match_fingerprints, mixture, near_duplicates

PASSAGE = [f"w{i}" for i in range(40)]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, term string, `odd.name` int"


@pytest.fixture(scope="module")
def docs(spark):
    copied = " ".join(f"alpha{i} beta{i % 7}" for i in range(60))
    texts = [
        (1, None), (2, ""), (3, "one"), (4, copied), (5, copied), (6, copied.upper()), (7, copied.replace("alpha30", "other")),
        (8, "x " + " ".join(PASSAGE[5:25]) + " y"), (9, " ".join(PASSAGE[5:17])), (10, "tail " + " ".join(PASSAGE[28:])),
        (11, "be " * 3000 + " ".join(PASSAGE)), (12, "!!! ???"), (12, "!!! ???"),
    ]
    return spark.createDataFrame([(i, t, "en", f"s{i % 4}" if i % 5 else None, 0, "t", 1) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, " ".join(PASSAGE)), (2, "One!"), (3, None), (4, ""), (10, " ".join(PASSAGE[:20]))], "item_id bigint, text string")


def test_contamination_counts_words_in_benchmark_windows(docs, benchmark):
    items = {r.item_id: (r.text or "").lower().replace("!", "").split() for r in benchmark.collect()}
    got = {r.doc_id: r for r in decontamination.contamination(docs, benchmark).collect()}
    assert decontamination.contamination(docs, benchmark).count() == docs.count()
    for row in docs.collect():
        words = [w for w in (row.text or "").lower().replace("!", " ").replace("?", " ").split()]
        hit, found = set(), set()
        for item, wanted in items.items():
            n = min(13, len(wanted))
            windows = {tuple(wanted[i : i + n]) for i in range(len(wanted) - n + 1)} if n else set()
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found.add(str(item))
        r = got[row.doc_id]
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256) == (len(words), len(hit), len(found), digest)
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_proximity_matches_allow_an_inserted_word(spark, benchmark):
    text = " ".join([*PASSAGE[:6], "new", *PASSAGE[6:12]])
    row = decontamination.benchmark_matches(spark.createDataFrame([(1, text + " " + " ".join(PASSAGE[12:20]))], "doc_id int, text string"), benchmark).first()
    assert 1 in row.near_items


def test_no_benchmark_items_match_nothing(docs, benchmark):
    assert decontamination.contamination(docs, benchmark.limit(0)).where("n_hit > 0 or contaminated").count() == 0
    assert decontamination.contamination(docs.limit(0), benchmark).count() == 0


def test_any_four_byte_positions_hold_a_listed_triple():
    triples = [set(t) for t in near_duplicates._byte_triples()]
    assert all(any(t <= set(four) for t in triples) for four in combinations(range(8), 4))


def test_near_duplicate_components_equal_all_pairs(docs):
    rows = near_duplicates.near_duplicate_components(docs).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    assert len(rows) == docs.count() and prints[1] == prints[2] == 0
    group = {i: i for i in prints}
    for _ in prints:
        for a, b in combinations(sorted(prints), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                group[a] = group[b] = min(group[a], group[b])
    assert {r.doc_id: r.component_id for r in rows} == group
    assert group[5] == group[6] == 4


def test_one_of_each_group_of_copies_stays(spark, docs):
    kept = near_duplicates.without_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and {4} == {4, 5, 6} & set(ids)


def test_recurring_lines_stay_in_the_first_document(spark):
    footer, page = "Copyright by the same old company", "Printed on day {} of the long year"
    long_line = " ".join(f"passage{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))
    rows = [(i, f"own text of number {chr(97 + i) * 5} here\n{footer}\n{page.format(i)}\n{long_line}", 7) for i in range(6)]
    rows += [(10, None, 7), (11, "", 7), (12, "short", 7), (13, "short", 7), (14, "short", 7)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint")
    got = {r.doc_id: r for r in line_templates.without_recurring_lines(docs).collect()}
    assert got[0].text == rows[0][1] and got[0].n_dropped == 0 and got[0].n_chars == 7
    for i in range(1, 6):
        assert got[i].text == rows[i][1].split("\n")[0] and got[i].n_dropped == 3 and got[i].n_chars == len(got[i].text)
    assert got[10].text is None and got[11].text == "" and {got[i].text for i in (12, 13, 14)} == {"short"}
    assert line_templates.without_recurring_lines(docs.limit(0)).count() == 0


def test_mixture_reaches_each_sources_target(spark):
    rows = [(i, "word " * (i % 9 + 1), ["a", "b", "c", None][min(i % 8, 3)]) for i in range(4000)]
    docs = spark.createDataFrame([*rows, (5000, None, "a"), (5001, "", "empty source")], "doc_id bigint, text string, source string")
    got = mixture.mixed(docs)
    assert sorted(got.collect()) == sorted(mixture.mixed(docs).collect()) and got.count() == docs.count()
    by_source = got.join(docs, "doc_id").groupBy("source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size"), F.sum("size").alias("words")
    ).collect()
    assert got.where("taken > 2 * size").count() == 0
    for s in by_source:
        assert s.size == s.words and s.target <= 2 * s.size + 1e-6 and abs(s.taken - s.target) <= 5
    assert sum(s.target for s in by_source) == pytest.approx(1.5 * sum(s.words for s in by_source))


def test_mixture_repeats_rows_and_keeps_columns(spark, docs):
    out = mixture.sources_mixed(spark, docs, "")
    assert out.columns == docs.columns and out.groupBy("doc_id").count().where("count > 4").count() == 0
    assert mixture.sources_mixed(spark, docs.limit(0), "").count() == 0


def test_fingerprints_follow_the_edit(docs):
    rows = {r.doc_id: r for r in match_fingerprints.edited_fingerprints(docs).collect()}
    texts = [(r.doc_id, r.text or "") for r in docs.orderBy("doc_id").collect()]
    for i, (doc_id, text) in enumerate(texts[:-2]):
        quarter, following = len(text) // 4, texts[(i + 1) % len(texts)][1]
        edited = text[: len(text) - quarter] + following[:quarter]
        assert rows[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and rows[doc_id].n_chars == len(text)
    assert rows[4].fingerprint == rows[5].fingerprint and rows[4].near_next == 1.0
    assert rows[7].near_edited > rows[7].near_next
    assert match_fingerprints.edited_fingerprints(docs.limit(0)).count() == 0


@pytest.mark.parametrize("n", [200, 20000])
def test_variable_fields_recur_however_many_lines_there_are(spark, n):
    # Made-up lines with two fields of 300 values each.
    values = [f"{a}{b}" for a in "abcdefghijklmnopqrst" for b in "abcdefghijklmno"]
    rows = [(i, f"Our library has lent {values[i * 7 % 300]} the book {values[i * i % 300]} until next week") for i in range(n)]
    got = line_templates.recurring_lines(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert got.select("doc_id").distinct().count() == n - 1


def test_changed_copies_follow_the_frequent_line(spark):
    line = [f"w{chr(97 + i)}" for i in range(20)]
    changed = [" ".join([*line[:i], "other" + "abcdef"[i - 10], *line[i + 1 :]]) for i in range(10, 16)]
    docs = spark.createDataFrame(list(enumerate([" ".join(line)] * 5 + changed)), "doc_id bigint, text string")
    assert {r.doc_id for r in line_templates.recurring_lines(docs).collect()} == set(range(1, 11))


def test_long_lines_recur_from_two_documents_on(spark):
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(51)]
    texts = [" ".join(words), " ".join(words), " ".join(words[:50]), " ".join(words[:50])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert [r.doc_id for r in line_templates.recurring_lines(docs).collect()] == [1]


def test_fingerprint_covers_every_word_of_a_long_text():
    words = [f"0x{i}" for i in range(70000)]
    hashes = np.array([xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(len(words) - 3)], np.uint64)
    ones = [int((hashes >> np.uint64(b) & np.uint64(1)).sum()) for b in range(64)]
    assert near_duplicates.simhash(" ".join(words)) % 2**64 == sum(1 << b for b in range(64) if 2 * ones[b] > len(hashes))


def test_the_fourth_word_can_be_a_variable_field(spark):
    rows = [(i, f"This page was {w} by our own friendly staff") for i, w in enumerate(["written", "checked", "printed", "sent"])]
    got = line_templates.recurring_lines(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r.doc_id for r in got.collect()} == {1, 2, 3}


def test_null_and_repeated_ids_lose_only_copies(spark):
    one, two, three, four = (" ".join(f"{c}{i}" for i in range(50)) for c in "abcd")
    rows = [(None, one), (None, one), (None, two), (5, two), (7, three), (7, four), (7, four), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = [tuple(r) for r in near_duplicates.without_near_duplicates(spark, docs, "").collect()]
    assert len(kept) == 5 and set(kept) == {(None, one), (5, two), (7, three), (7, four), (None, None)}


def test_long_lines_without_spaces_recur_by_their_text(spark):
    notice = "本网站所有内容均受版权保护，未经许可不得转载或复制，违者必究。"
    rows = [(i, f"{notice}\n短句\n第{i}章介绍了许多不同的主题，并且给出了详细的说明和例子。") for i in range(4)]
    got = line_templates.without_recurring_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {i: t if i == 0 else t.split("\n", 1)[1] for i, t in rows}
