"""Near-duplicate documents by SimHash and a byte-position inverted index.

Fingerprints of 64 bits that differ in at most four bits agree in at least four
of their eight bytes. The index lists fingerprints by the values of three byte
positions, with position triples chosen so that any four agreeing bytes include
a listed triple. Fingerprints that meet in a list tally their agreeing bytes;
those with four or more are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordgate.llm.common import stored
from recordgate.operators.changes import quoted
from recordgate.operators.graph import connected_components
from recordgate.sources.tables import table

BYTES = 8
#: Shingle hashes whose bits are counted at a time.
BLOCK = 1 << 16


def simhash(text: str | None, shingle: int = 4) -> int:
    """The 64-bit fingerprint of ``text``, as a signed integer.

    Words are lower-cased in A-Z and split on ASCII white space. A bit is set if
    it is set in more than half the XXH64 hashes (seed 42) of the word shingles.
    Fewer words than a shingle are hashed as one; no words give zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else iter([words])
    total, ones = 0, np.zeros(64, np.int64)
    hashes = (xxhash.xxh64_intdigest(b" ".join(p), 42) for p in parts)
    while (block := np.fromiter(islice(hashes, BLOCK), ">u8")).size:
        total += block.size
        ones += np.unpackbits(block.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.uint32)
        if block.size < BLOCK:
            break
    return int(np.packbits(2 * ones > total).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, text_hash, bits): the fingerprint of each whole text."""

    @F.pandas_udf("bigint")
    def bits(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(lambda t: simhash(t, shingle)).astype("int64")

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), bits("text").alias("bits"))


def _byte_triples() -> list[tuple[int, ...]]:
    """Triples of byte positions, one of which lies within any four positions.

    Positions fall into three classes in a ring; a triple lies in one class, or
    has two in a class and one in the next. Of any four positions, three do.
    """
    ring = [0, 0, 0, 1, 1, 1, 2, 2]

    def listed(triple: tuple[int, ...]) -> bool:
        count = [sum(ring[p] == c for p in triple) for c in range(3)]
        return 3 in count or any(count[c] == 2 and count[(c + 1) % 3] == 1 for c in range(3))

    return [t for t in combinations(range(BYTES), 3) if listed(t)]


def _signed(mask: int) -> int:
    return mask - 2**64 if mask >= 2**63 else mask


def _masked(bits: Column, masks: list[int]) -> Column:
    """One row per mask: (slot, rest), the bits under the mask."""
    return F.inline(F.array(*(F.struct(F.lit(i).alias("slot"), bits.bitwiseAND(F.lit(_signed(m))).alias("rest")) for i, m in enumerate(masks))))


def _dense_links(nodes: DataFrame) -> DataFrame:
    """Links (u, v) among fingerprints that differ within one half-byte only.

    At most sixteen fingerprints share the other sixty bits; each is linked to
    the smallest. Groups of many small variations grow together by these links,
    without pairs.
    """
    half_bytes = [(2**64 - 1) ^ (15 << 4 * i) for i in range(2 * BYTES)]
    met = nodes.select("node", _masked(F.col("bits"), half_bytes)).groupBy("slot", "rest").agg(F.collect_list("node").alias("met"))
    return (
        met.where(F.size("met") > 1)
        .select(F.explode("met").alias("u"), F.array_min("met").alias("v"))
        .where(F.col("u") != F.col("v"))
    )


def _agreeing_bytes(difference: Column) -> Column:
    return sum((difference.bitwiseAND(F.lit(_signed(255 << 8 * i))) == 0).cast("int") for i in range(BYTES))


def _sparse_links(nodes: DataFrame, distance: int) -> DataFrame:
    """Links (u, v) between groups with fingerprints ``distance`` bits apart or less."""
    triples = [sum(255 << 8 * p for p in t) for t in _byte_triples()]
    index = nodes.select("group", "bits", _masked(F.col("bits"), triples))
    mixed = index.groupBy("slot", "rest").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least < most")
    lists = stored(index.join(mixed.select("slot", "rest"), ["slot", "rest"], "left_semi"), "byte_lists")
    difference = F.col("a.bits").bitwiseXOR(F.col("b.bits"))
    met = (
        (F.col("a.slot") == F.col("b.slot"))
        & (F.col("a.rest") == F.col("b.rest"))
        & (F.col("a.group") < F.col("b.group"))
        & (_agreeing_bytes(difference) >= BYTES - distance)
        & (F.bit_count(difference) <= distance)
    )
    return lists.alias("a").join(lists.alias("b"), met).select(F.col("a.group").alias("u"), F.col("b.group").alias("v")).distinct()


def _grouped(nodes: DataFrame, node: str, links: DataFrame) -> DataFrame:
    """``nodes`` with ``group``: the smallest node that ``links`` reach from column ``node``."""
    reached = connected_components(links).select(F.col("node").alias("_of"), F.col("component").alias("_to"))
    return nodes.join(reached, nodes[node] == reached["_of"], "left").withColumn("group", F.coalesce("_to", node)).drop("_of", "_to")


def _components(prints: DataFrame, distance: int) -> DataFrame:
    """(bits, group, first) for each distinct fingerprint of ``prints``.

    ``group`` is the same for all fingerprints that links join, and ``first`` the
    smallest (no_id, doc_id, text_hash) with these bits; null ids come last.
    """
    if not 0 <= distance <= 4:
        raise ValueError("the byte lists find fingerprints at most 4 bits apart")
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    nodes = stored(prints.groupBy("bits").agg(F.min(row).alias("first")).withColumn("node", F.col("bits")), "distinct_fingerprints")
    grouped = _grouped(nodes, "node", _dense_links(nodes)) if distance == 4 else nodes.withColumn("group", F.col("node"))
    grouped = stored(grouped, "fingerprint_groups")
    found = _grouped(grouped.withColumnRenamed("group", "dense"), "dense", _sparse_links(grouped, distance))
    return stored(found.select("bits", "group", "first"), "fingerprint_components")


def near_duplicate_components(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of ``docs``.

    Fingerprints link at ``distance`` (0 to 4) or fewer differing bits;
    ``component_id`` is the smallest doc_id reachable over links, the document's
    own included, and null if no document reached has an id. Equal fingerprints are
    compared once, however many documents have them.

    Null and empty texts have fingerprint zero and link like any other. Repeated
    rows get the same result; rows that share an id but not a text are told apart
    by their text. Other columns are ignored.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    found = _components(prints, distance)
    smallest = found.groupBy("group").agg(F.min("first")["doc_id"].alias("component_id"))
    named = stored(found.join(smallest, "group").select("bits", "component_id"), "named_components")
    return prints.join(named, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicate_components(table(spark, folder, "documents"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with one row of each group of near copies.

    It is the row with the smallest id; null ids come last, and of rows that share
    an id the one with the smallest text hash stays.
    """
    kept = _components(stored(fingerprints(docs), "fingerprints"), distance=4).groupBy("group").agg(F.min("first").alias("first")).select(
        F.col("first.doc_id").alias("_id"), F.col("first.text_hash").alias("_kept")
    )
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.struct(*(F.col(quoted(c)) for c in docs.columns)).alias("row"))
    found = rows.join(kept, (F.col("text_hash") == F.col("_kept")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    return found.dropDuplicates(["doc_id", "text_hash"]).select(*(F.col("row")[c].alias(c) for c in docs.columns))
