"""Relevance of search hits, and near spellings, as one principal sees them.

Everything that feeds a score or a suggestion (how many records there are, how long
they are, how many hold a term) is first counted per label and then added up over
the labels that a principal may see. Hidden records never matter, and the work
follows distinct labels and asked terms, not records times principals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordgate.functions.terms import tokens
from recordgate.operators import search as S


def visible_sums(asked: DataFrame, per_label: DataFrame, principals: DataFrame, sums: Sequence[str]) -> DataFrame:
    """(qkey, principal_id, *sums): columns of ``per_label`` (by qkey and label) over the labels that each asker sees.

    ``asked`` has ``qkey`` and ``principal_id``; pairs that see nothing have no row.
    """
    seen = S.visible_labels_by_key(asked, per_label, principals)
    return seen.groupBy("qkey", "principal_id").agg(*(F.sum(s).alias(s) for s in sums))


def key_of(*columns: str) -> Column:
    return F.concat_ws("\u0001", *columns)


def weight(records: Column, holding: Column) -> Column:
    """How much a term tells: the fewer of the ``records`` hold it, the more."""
    return F.log(1 + (records - holding + 0.5) / (holding + 0.5))


def saturation(times: Column, length: Column, mean_length: Column) -> Column:
    """What further occurrences of a term in a hit still add; less in long records."""
    return times / (times + 0.3 + 0.9 * length / mean_length)


def _words(fields: Sequence[str]) -> Column:
    return tokens(F.concat_ws(" ", *(F.col(f).cast("string") for f in fields)))


def term_weights(terms: DataFrame, records: DataFrame, principals: DataFrame) -> DataFrame:
    """(qkey, principal_id, weights, mean_length): what each asked term tells, as its asker sees the records.

    ``records`` has ``dataset_id``, ``label`` and ``words``.
    """
    sizes = S.stored_matches(
        records.groupBy(F.col("dataset_id").alias("qkey"), "label").agg(F.count(F.lit(1)).alias("records"), F.sum(F.size("words")).alias("words"))
    )
    by_dataset = terms.select(F.col("dataset_id").alias("qkey"), "principal_id").distinct()
    totals = visible_sums(by_dataset, sizes, principals, ["records", "words"]).withColumnRenamed("qkey", "dataset_id")

    term_key = key_of("dataset_id", "term")
    wanted = S.stored_matches(terms.select("dataset_id", "term").distinct())
    held = records.select("dataset_id", "label", F.explode(F.array_distinct("words")).alias("term")).join(wanted, ["dataset_id", "term"])
    holding = S.stored_matches(held.groupBy(term_key.alias("qkey"), "label").agg(F.count(F.lit(1)).alias("holding")))
    by_term = visible_sums(terms.select(term_key.alias("qkey"), "principal_id").distinct(), holding, principals, ["holding"])
    return terms.withColumn("_key", term_key).join(by_term.withColumnRenamed("qkey", "_key"), ["_key", "principal_id"]).join(
        totals, ["dataset_id", "principal_id"]
    ).groupBy("qkey", "principal_id").agg(
        F.map_from_entries(F.collect_list(F.struct("term", weight(F.col("records"), F.col("holding"))))).alias("weights"),
        F.first(F.col("words") / F.col("records")).alias("mean_length"),
    )


def scored_hits(requests: DataFrame, credits: DataFrame, fields: Sequence[str], principals: DataFrame, furthest: int) -> DataFrame:
    """(qkey, principal_id, record_id, score): the visible records that hold all terms of a
    request, as far as they can be among its ``furthest`` best.

    ``requests`` are those of :func:`recordgate.operators.search.search_keys`. Records of
    one length that hold the terms equally often score alike for any principal. So
    principals first rank such classes by their sizes, and then only the records of the best classes.
    """
    records = credits.select("dataset_id", "record_id", F.col("security_label").alias("label"), _words(fields).alias("words"))
    terms = S.stored_matches(requests.select("qkey", "principal_id", "dataset_id", F.explode("terms").alias("term")).distinct())
    weights = S.stored_matches(term_weights(terms, records, principals))

    keys = S.stored_matches(requests.select("qkey", "dataset_id", "terms").distinct().where(F.size("terms") > 0))
    looked_up = records.select("*", F.explode(F.array_distinct("words")).alias("term")).join(
        keys.withColumn("term", S.longest("terms")), ["dataset_id", "term"]
    )
    found = F.transform("terms", lambda t: F.struct(t.alias("term"), F.size(F.filter("words", lambda w: w == t)).alias("times")))
    whole = looked_up.where(F.size(F.array_except("terms", "words")) == 0)
    matches = S.stored_matches(whole.select("qkey", "record_id", "label", F.size("words").alias("length"), found.alias("found")))

    score = F.aggregate(
        "found",
        F.lit(0.0),
        lambda total, f: total + F.element_at("weights", f["term"]) * saturation(f["times"], F.col("length"), F.col("mean_length")),
    )
    alike = ["length", "found"]
    sizes = S.stored_matches(matches.groupBy("qkey", "label", *alike).agg(F.count(F.lit(1)).alias("n")))
    seen = S.visible_labels_by_key(requests, sizes, principals).groupBy("qkey", "principal_id", *alike).agg(F.sum("n").alias("n"))
    classes = seen.join(weights, ["qkey", "principal_id"]).select("qkey", "principal_id", *alike, "n", score.alias("score"))
    better = Window.partitionBy("qkey", "principal_id").orderBy(F.desc(F.round("score", 9))).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    level = Window.partitionBy("qkey", "principal_id", F.round("score", 9))
    before = F.sum("n").over(better) - F.sum("n").over(level)
    best = S.stored_matches(classes.withColumn("_before", before).where(F.col("_before") < furthest).drop("_before", "n"))
    hits = S.visible_matches(requests, S.within_reach(matches, furthest, alike), principals, best, alike)
    return hits.select("qkey", "principal_id", "record_id", "score")


def _pieces(term: Column, length: Column, shift: Column) -> Column:
    """(length, piece, text): the three pieces of a word of ``length``, taken from ``term`` moved by ``shift``."""
    third = F.floor(length / 3).cast("int")
    starts = [F.lit(0), third, 2 * third]
    ends = [third, 2 * third, length]
    return F.array(
        *(
            F.struct(length.alias("length"), F.lit(i).alias("piece"), F.substring(term, s + shift + 1, e - s).alias("text"), (s + shift).alias("start"))
            for i, (s, e) in enumerate(zip(starts, ends))
        )
    )


def near_spellings(unknown: DataFrame, dictionary: DataFrame, distance: int = 2) -> DataFrame:
    """(dataset_id, term, suggestion, distance): words of ``dictionary`` at most ``distance`` (1 or 2) edits away.

    Both have ``dataset_id`` and ``term``. Two edits leave one of three pieces of a
    word intact, moved by two places at most. So each word of the dictionary is
    listed by its three pieces only, and the few unknown terms are looked up by all places where a piece can stand.
    """
    listed = dictionary.select("dataset_id", F.col("term").alias("suggestion"), F.inline(_pieces(F.col("term"), F.length("term"), F.lit(0))).alias("length", "piece", "text", "start")).drop("start")
    near = F.sequence(F.greatest(F.length("term") - distance, F.lit(1)), F.length("term") + distance)
    moved = F.sequence(F.lit(-distance), F.lit(distance))
    tried = unknown.select("dataset_id", "term", F.explode(near).alias("of_length"), F.lit(0).alias("_")).select("*", F.explode(moved).alias("shift"))
    probes = tried.select("dataset_id", "term", F.inline(_pieces(F.col("term"), F.col("of_length"), F.col("shift"))).alias("length", "piece", "text", "start"))
    probes = probes.where("start >= 0").drop("start").distinct()
    met = probes.join(listed, ["dataset_id", "length", "piece", "text"]).select("dataset_id", "term", "suggestion")
    # Most words that share a piece are further away; they leave before anything is shuffled.
    near_ones = met.withColumn("distance", F.levenshtein("term", "suggestion", distance)).where(F.col("distance") > 0)
    return near_ones.distinct()
