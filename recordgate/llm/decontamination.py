"""Benchmark decontamination with a distributed positional inverted index.

The postings (term, document, position) of every benchmark term are stored
once for all documents. Each benchmark window of thirteen words is then looked
up by its rarest terms only: their postings, shifted by the term's place in the
benchmark item, meet on one alignment of item and document. Alignments are few,
and an exact comparison of the words settles them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordgate.llm.common import ascii_lower, only_columns_of, stored, words
from recordgate.sources.tables import table

#: Everything in ASCII but letters and digits separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    return words(ascii_lower(text), SEPARATORS)


def _items(benchmark: DataFrame, window: int) -> DataFrame:
    """(item, item_id, item_words, span): items with words; ``span`` is the length of their windows."""
    found = benchmark.select(
        F.xxhash64("item_id", "text").alias("item"), "item_id", _words(F.col("text")).alias("item_words")
    ).where(F.size("item_words") > 0)
    return found.distinct().withColumn("span", F.least(F.size("item_words"), F.lit(window)))


def positional_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Stored postings (doc_id, position, term) of all ``terms`` in the whole texts of ``docs``."""
    tokens = docs.select("doc_id", F.posexplode(_words(F.col("text"))).alias("position", "term"))
    return stored(tokens.join(terms, "term", "left_semi"), "postings")


def _anchored(items: DataFrame, index: DataFrame, anchors: int) -> DataFrame:
    """Items with ``windows``: per window the places of its ``anchors`` rarest terms.

    Windows holding a term that no document has are left out.
    """
    frequency = index.groupBy("term").agg(F.count(F.lit(1)).alias("postings"))
    places = items.select("item", F.posexplode("item_words").alias("place", "term")).distinct()
    ranked = places.join(frequency, "term", "left").groupBy("item").agg(
        F.array_sort(F.collect_list(F.struct("place", F.coalesce("postings", F.lit(0)).alias("postings"), "term"))).alias("terms")
    )
    by_rarity = F.transform("terms", lambda t: F.struct(t["postings"], t["place"], t["term"]))
    windows = F.transform(
        F.sequence(F.lit(1), F.size("terms") - F.col("span") + 1),
        lambda start: F.array_sort(F.slice(by_rarity, start, F.col("span"))),
    )
    possible = F.filter(windows, lambda w: w[0]["postings"] > 0)
    return (
        items.join(ranked, "item")
        .withColumn("windows", F.array_distinct(F.transform(possible, lambda w: F.slice(w, 1, anchors))))
        .where(F.size("windows") > 0)
        .drop("terms")
    )


def _alignments(items: DataFrame, index: DataFrame, slop: int) -> DataFrame:
    """(doc_id, found): per document the items whose anchors meet there.

    ``shift`` is the document position of the item's first word; ``exact`` tells
    that all anchors of one window share the shift, otherwise their shifts lie
    within ``slop`` words.
    """
    anchors = items.select("item", F.explode(F.flatten("windows")).alias("a")).select("item", "a.place", "a.term").distinct()
    met = (
        index.join(anchors, "term")
        .groupBy("doc_id", "item", (F.col("position") - F.col("place")).alias("shift"))
        .agg(F.collect_set("place").alias("places"))
    )
    around = Window.partitionBy("doc_id", "item").orderBy("shift").rangeBetween(0, slop)
    near = met.withColumn("around", F.flatten(F.collect_list("places").over(around)))

    def complete(places: str) -> Column:
        return F.exists("windows", lambda w: F.forall(w, lambda a: F.array_contains(places, a["place"])))

    return (
        near.join(items, "item")
        .withColumn("exact", complete("places"))
        .where(F.col("exact") | complete("around"))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("item_id", "item_words", "span", "shift", "exact")).alias("found"))
    )


def _occurrences(found: Column, text_words: Column) -> Column:
    """(item_id, start, length) of every window that stands word for word in the text."""

    def standing(a: Column) -> Column:
        starts = F.filter(
            F.sequence(F.lit(0), F.size(a["item_words"]) - a["span"]),
            lambda s: (a["shift"] + s >= 0)
            & (F.slice(text_words, F.greatest(a["shift"] + s, F.lit(0)) + 1, a["span"]) == F.slice(a["item_words"], s + 1, a["span"])),
        )
        return F.transform(starts, lambda s: F.struct(a["item_id"].alias("item_id"), (a["shift"] + s).alias("start"), a["span"].alias("length")))

    return F.flatten(F.transform(F.filter(found, lambda a: a["exact"]), standing))


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, anchors: int = 2, slop: int = 3
) -> DataFrame:
    """(doc_id, n_words, phrases, near_items) for each row of ``docs``.

    ``phrases`` lists the benchmark windows found word for word as (item_id,
    start, length); ``near_items`` the items of which one window has its
    ``anchors`` rarest terms within ``slop`` words of their places. Items
    shorter than ``window`` words are one window.

    Null and empty texts have no words and no matches; without benchmark items
    nothing matches. A repeated row is judged again. Other columns are ignored.
    """
    items = stored(_items(benchmark.select("item_id", "text"), window), "benchmark_items")
    terms = stored(items.select(F.explode("item_words").alias("term")).distinct().coalesce(1), "benchmark_terms")
    index = positional_index(docs, terms)
    anchored = stored(_anchored(items, index, anchors), "benchmark_windows")
    found = _alignments(anchored, index, slop)
    judged = docs.select("doc_id", "text").join(found, "doc_id", "left").select(
        "doc_id", _words(F.col("text")).alias("text_words"), "found"
    )
    return judged.select(
        "doc_id",
        F.size("text_words").cast("bigint").alias("n_words"),
        F.when(F.col("found").isNotNull(), _occurrences(F.col("found"), F.col("text_words"))).alias("phrases"),
        F.array_distinct(F.transform("found", lambda a: a["item_id"])).alias("near_items"),
    )


def contamination(docs: DataFrame, benchmark: DataFrame, share: float = 0.05) -> DataFrame:
    """Per document how many of its words lie in benchmark windows, and of which items.

    A document is contaminated if at least ``share`` of its words, and at least
    one, lie in such windows. Items without an id count as hits but are not listed.
    """
    matches = benchmark_matches(docs, benchmark)
    hit = F.array_distinct(F.flatten(F.transform("phrases", lambda p: F.sequence(p["start"], p["start"] + p["length"] - 1))))
    listed = F.array_sort(F.array_distinct(F.array_compact(F.transform("phrases", lambda p: p["item_id"].cast("string")))))
    counted = matches.select(
        "doc_id", "n_words",
        F.coalesce(F.size(F.when(F.col("phrases").isNotNull(), hit)), F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce(listed, F.array().cast("array<string>")).alias("items"),
        F.coalesce(F.when(F.col("near_items").isNotNull(), F.size("near_items")), F.lit(0)).cast("bigint").alias("n_near_items"),
    )
    return counted.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * share)).alias("contaminated"),
        "n_near_items",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in the benchmark."""
    return contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def without_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without the documents that the benchmark contaminates.

    Rows that share the id of a contaminated document go with it.
    """
    judged = contamination(docs, table(spark, folder, "benchmark"))
    return only_columns_of(docs, docs.join(judged.where("contaminated").select("doc_id"), "doc_id", "left_anti"))
