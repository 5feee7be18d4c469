"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words. Every document of the source is taken
as many whole times as the target allows for certain; the rest of the target is a
sample. For it each document gets a random number's odds divided by its
inclusion odds, and the documents of the lowest ranks are taken until their words
reach the target. Where a source's ranks have to be cut is found by summing words
in ever finer cells of the rank scale, so no source is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordgate.llm.common import stored
from recordgate.operators.ordering import global_row_number
from recordgate.sources.tables import table

#: Cells that a stretch of the rank scale is divided into.
CELLS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def _draw(seed: int) -> Column:
    """(source_key, size, chance) of a row: its source, its words and its random number in (0, 1).

    A missing source has the key that sorts last.
    """
    chance = (F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(2**52)) + 0.5) / 2.0**52
    return F.struct(
        F.coalesce(F.concat(F.lit("s"), F.col("source").cast("string")), F.lit("t")).alias("source_key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        chance.alias("chance"),
    )


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """(source_key, source_size, mean_size, target) per source.

    ``weights`` go round over the sources in order and divide ``share`` times all
    words. No target exceeds ``most`` times its source; what is cut off goes to
    the other sources by weight, until all fit.
    """
    totals = stored(sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"), F.avg("size").alias("mean_size")), "source_sizes")
    turn = F.lit(1) + (F.col("_rank") - 1) % len(weights)
    weighed = stored(
        global_row_number(totals, "source_key", "_rank").select(
            "source_key", "source_size", "mean_size", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn.cast("int")).alias("weight")
        ),
        "source_weights",
    )
    cap, level, before = F.col("source_size") * most, 0.0, -1.0
    while level > before:
        full = cap <= F.col("weight") * level
        sums = weighed.agg(
            F.sum("source_size").alias("words"), F.sum(F.when(full, cap)).alias("fixed"), F.sum(F.when(~full, F.col("weight"))).alias("open")
        ).first()
        before = level
        if sums["open"]:
            level = max(level, (share * sums["words"] - (sums["fixed"] or 0)) / sums["open"])
    return weighed.select("source_key", "source_size", "mean_size", F.least(cap, F.col("weight") * level).alias("target"))


def _rank() -> Column:
    """A row's random odds divided by its inclusion odds, mapped to (0, 1].

    The inclusion odds of a source grow with the root of a document's length: very short
    texts say little, and very long ones should not be all there is.
    """
    longer = F.sqrt((F.col("size") + 1) / (F.col("mean_size") + 1))
    random, certain = F.col("chance") * (1 - F.col("inclusion")), (1 - F.col("chance")) * F.col("inclusion") * longer
    return random / (random + certain)


def sampling_plan(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with ``whole`` (certain copies), ``inclusion`` and ``cut``: ranks below it get one copy more."""
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = stored(targets.withColumn("whole", F.floor(times)).withColumn("inclusion", times - F.floor(times)), "source_shares")
    wanted = F.col("target") - F.col("whole") * F.col("source_size")
    rows = sizes.join(plan.where("inclusion > 0"), "source_key").select(
        "source_key", "size", _rank().alias("rank"), wanted.alias("wanted")
    )
    in_order = Window.partitionBy("source_key")
    for cells in (CELLS, CELLS**2):
        cell = F.floor(F.col("rank") * cells)
        sums = rows.groupBy("source_key", cell.alias("cell")).agg(F.sum("size").alias("words"), F.first("wanted").alias("left"))
        running = F.sum("words").over(in_order.orderBy("cell"))
        crossed = stored(
            sums.withColumn("until", running)
            .where((F.col("until") >= F.col("left")) & (F.col("until") - F.col("words") < F.col("left")))
            .select("source_key", "cell", (F.col("left") - F.col("until") + F.col("words")).alias("left")),
            "rank_cells",
        )
        rows = rows.withColumn("cell", cell).join(crossed, ["source_key", "cell"]).select("source_key", "size", "rank", F.col("left").alias("wanted"), "cell")
    reached = F.sum("size").over(in_order.orderBy("rank")) - F.col("size") / 2
    cuts = rows.withColumn("taken", reached <= F.col("wanted")).groupBy("source_key").agg(
        F.coalesce(F.min(F.when(~F.col("taken"), F.col("rank"))), (F.first("cell") + 1) / F.lit(float(CELLS**2))).alias("cut")
    )
    return stored(plan.join(cuts, "source_key", "left").withColumn("cut", F.coalesce("cut", F.lit(0.0))), "sampling_plan")


def _copies() -> Column:
    extra = (F.col("inclusion") > 0) & (_rank() < F.col("cut"))
    return F.col("whole") + F.coalesce(extra, F.lit(False)).cast("bigint")


def mixed(docs: DataFrame, seed: int = 11) -> DataFrame:
    """(doc_id, size, source_size, target, taken, copies) for each row of ``docs``.

    ``size`` is the number of words, ``taken`` the words that the mixture has of
    the row, repeats counted. Targets are those of :func:`source_targets`.

    Null and empty texts have no words and follow their source. Rows without a
    source form one. Rows equal in id and text are drawn alike. The same input
    always gives the same mixture. Other columns are ignored.
    """
    sizes = stored(docs.select("doc_id", _draw(seed).alias("d")).select("doc_id", "d.*"), "document_sizes")
    plan = sampling_plan(sizes, source_targets(sizes))
    return sizes.join(plan, "source_key").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _copies()).alias("taken"), _copies().alias("copies")
    )


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document enters the mixture of sources."""
    return mixed(table(spark, folder, "documents"))


def sources_mixed(spark: SparkSession, docs: DataFrame, folder: str, seed: int = 11) -> DataFrame:
    """``docs`` with each row as many times as the mixture takes it."""
    drawn = docs.select(F.struct("*").alias("row"), _draw(seed).alias("d"))
    sizes = stored(drawn.select("d.*"), "document_sizes")
    plan = sampling_plan(sizes, source_targets(sizes))
    joined = drawn.select("row", "d.*").join(plan, "source_key")
    return joined.select("row", F.explode(F.array_repeat(F.lit(1), _copies().cast("int")))).select("row.*")
