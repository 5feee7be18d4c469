"""The whole pipeline, and line templates, on small documents made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from recordgate.llm import line_templates, mixture

TOPICS = ["harbour", "garden", "music", "winter", "kitchen", "travel", "weather", "history"]


def english(i: int) -> str:
    """Text of its own for each ``i``."""
    return "\n".join(
        f"The {TOPICS[(i + k) % 8]} of the {w}{i % 7} was {w}{chr(97 + i % 26)}{chr(97 + k)} and they said that it is not {w}{chr(98 + i // 26)} for the {TOPICS[(i * k) % 8]}"
        for k, w in enumerate(["old", "town", "ship", "letter", "street", "book"])
    )


def test_all_stages_keep_clean_documents_and_every_column(spark, tmp_path):
    footer = " ".join(f"notice{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))
    passage = " ".join(f"exam{i}" for i in range(40))
    rows = [(i, english(i) + (f"\n{footer}" if i < 5 else ""), "en", f"s{i % 2}") for i in range(60)]
    rows += [(100, english(7), "en", "s1"), (101, passage, "en", "s0"), (102, None, None, None), (103, "", "en", None), (104, "123 456", "en", "s0"), (None, english(200), "en", "s1")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    # Columns that share their names with those that the stages work with.
    clashing = ["_hash", "_left", "n_dropped", "line_hash", "row", "first_doc", "size", "odd.name", "group", "bits"]
    docs = docs.select("*", F.lit(0).alias("n_chars"), *(F.concat(F.lit(f"{c}-"), F.coalesce("doc_id", F.lit(-1))).alias(c) for c in clashing))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert out and set(out[0].asDict()) == set(docs.columns)
    for r in out:
        assert [r[c] for c in clashing] == [f"{c}-{-1 if r.doc_id is None else r.doc_id}" for c in clashing]
    kept = {r.doc_id for r in out}
    assert not {101, 102, 103, 104} & kept and len({7, 100} & kept) <= 1
    with_footer = {r.doc_id for r in out if footer in (r.text or "")}
    assert with_footer <= {0}


def dropped(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    return {r.doc_id for r in line_templates.recurring_lines(docs).collect()}


def test_rows_of_numbers_are_no_template(spark):
    assert dropped(spark, ["12 40 7", "99 15 3", "1 0 2", "8 8 8"]) == set()
    assert dropped(spark, ["12 40 7"] * 3) == {1, 2}
    assert dropped(spark, [f"total {i} {i * i} {i + 7}" for i in range(5)]) == set()


def test_what_goes_agrees_with_what_stays(spark):
    line, texts = [f"w{chr(97 + i)}" for i in range(20)], []
    for step in range(5):
        texts.append(" ".join(line))
        line = [*line[: 3 + 4 * step], *(f"new{chr(97 + step)}{chr(97 + i)}" for i in range(4)), *line[7 + 4 * step :]][:20]
    gone = dropped(spark, [t for t in texts for _ in range(1)])
    for i in gone:
        assert any(sum(a == b for a, b in zip(texts[i].split(), texts[j].split())) >= 14 for j in range(i) if j not in gone)
    assert 4 not in gone


def test_columns_of_any_name_stay_as_they_are(spark):
    docs = spark.createDataFrame([(i, "the same line of text\nown" + "abc"[i], i) for i in range(3)], "doc_id bigint, text string, _left int")
    docs = docs.withColumns({"hashes": F.lit("h"), "n_dropped": F.lit("n"), "odd.name": F.lit(2)})
    out = line_templates.boilerplate_removed(spark, docs, "").collect()
    assert {(r.doc_id, r.text, r._left, r.hashes, r.n_dropped, r["odd.name"]) for r in out} == {(0, "the same line of text\nowna", 0, "h", "n", 2), (1, "ownb", 1, "h", "n", 2), (2, "ownc", 2, "h", "n", 2)}
    counted = line_templates.without_recurring_lines(docs)
    assert {r.doc_id: r.n_dropped for r in counted.collect()} == {0: 0, 1: 1, 2: 1}


def test_longer_documents_are_likelier_to_be_sampled(spark):
    docs = spark.createDataFrame([(i, "word " * (1 if i % 2 else 64), "abc"[i % 3]) for i in range(9000)], "doc_id bigint, text string, source string")
    got = mixture.mixed(docs).join(docs, "doc_id").where("source = 'c'")
    copies = {r["size"]: r.copies for r in got.groupBy("size").agg(F.avg("copies").alias("copies")).collect()}
    total = got.agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).first()
    assert copies[1] < 0.6 < 0.8 < copies[64] and total.taken == pytest.approx(total.target, abs=64)
