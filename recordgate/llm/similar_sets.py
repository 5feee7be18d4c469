"""Documents that share most of their word n-grams, joined exactly.

Two sets with a Jaccard similarity of s or more share at least s times the larger
one. So a document with too many n-grams that stand nowhere else has no partner;
most documents leave the join that way, first by a quarter of the n-grams and then
by all. The rest are split into cells that keep possible partners together, and each
cell is searched through its inverted lists for documents that occur often enough
(T-occurrence search by DivideSkip): a heap merges the short lists and skips what
cannot reach the required overlap; the long lists are only probed by binary search.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from math import log2

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordgate.llm.common import stored
from recordgate.operators.graph import connected_components
from recordgate.sources.tables import table

ODD = np.uint64(0x9E3779B97F4A7C15)
#: The n-grams that count towards the first cut: those whose hash leaves 0 by this divisor.
PART = 4
#: Texts whose n-grams a task holds at once.
TEXTS = 500
#: Weight of a probe against a step of the merge; more means fewer probes.
PROBING = 0.001
#: N-grams of all documents that one task searches at a time.
CELL = 1_500_000
#: Bits in one of Spark's bitmaps, the keys that share one, and the most bitmaps sent to all tasks (16 MB).
BITS, KEYS, BITMAPS = 32_768, 500, 4096


def ngrams(text: str | None, n: int = 4) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word ``n``-grams of ``text``.

    Words are lower-cased in A-Z and split on ASCII white space. Fewer words than
    ``n`` are one n-gram; no words give none.
    """
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    n = min(n, len(words))
    grams = np.zeros(len(words) - n + 1 if n else 0, np.uint64)
    for i in range(n):
        grams = grams * ODD + hashes[i : i + len(grams)]
    grams ^= grams >> np.uint64(29)
    grams *= ODD
    # np.unique hashes before it sorts, which takes several times as long for the few n-grams of a text.
    grams = np.sort(grams ^ grams >> np.uint64(32))
    first = np.ones(len(grams), bool)
    first[1:] = grams[1:] != grams[:-1]
    return grams[first]


def _hashed(docs: DataFrame, n: int, whole: bool) -> DataFrame:
    """``docs`` with ``g``: size, digest and hashes of the n-grams, all or a fixed quarter of them."""

    @F.arrow_udf("struct<size: int, digest: binary, grams: array<bigint>>")
    def grams(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), TEXTS):
                sets = [ngrams(t.as_py(), n) for t in batch[start : start + TEXTS]]
                kept = sets if whole else [s[s % PART == 0] for s in sets]
                ends = np.cumsum([0, *map(len, kept)])
                yield pa.StructArray.from_arrays(
                    [
                        pa.array([len(s) for s in sets], pa.int32()),
                        pa.array([xxhash.xxh3_128_digest(s) for s in sets], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(kept).view(np.int64))),
                    ],
                    ["size", "digest", "grams"],
                )

    return docs.withColumn("g", grams("text"))


def _spare(size: Column, percent: int) -> Column:
    """How many n-grams of a set of ``size`` a partner may lack."""
    return F.floor(size * (100 - percent) / 100)


def _without_partners(sets: DataFrame, key: str, percent: int) -> DataFrame:
    """The ``key`` of those ``sets`` of which more n-grams than a partner may lack stand in no other set.

    Rows of equal key are one set.
    """
    lone = sets.select(key, F.explode("grams").alias("gram")).groupBy("gram").agg(F.min(key).alias(key), F.max(key).alias("last"))
    lone = lone.where(F.col(key) == F.col("last")).groupBy(key).agg(F.count(F.lit(1)).alias("lone"))
    sizes = sets.groupBy(key).agg(F.first("size").alias("size"))
    return stored(lone.join(sizes, key).where(F.col("lone") > _spare(F.col("size"), percent)).select(key), "without_partners")


def _mostly_in(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """``rows`` whose ``column`` occurs in ``keys``, and a few others that a later join drops.

    The keys reach the tasks as bitmaps of bounded size, so long rows without a key
    are not shuffled, however many keys there are.
    """
    bitmaps = min(BITMAPS, keys.count() // KEYS + 1)
    place = F.pmod(F.xxhash64(column), F.lit(bitmaps * BITS)) + 1
    number, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    marked = keys.select(number.alias("bitmap"), bit.alias("bit")).groupBy("bitmap").agg(F.bitmap_construct_agg("bit").alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = rows.withColumn("bitmap", number).join(F.broadcast(marked), "bitmap")
    return found.where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(rows.columns)


def similar_pairs(sets: list[np.ndarray], percent: int = 85) -> Iterator[tuple[int, int]]:
    """Pairs of positions in ``sets`` that link all whose similarity is ``percent`` or more.

    Sets that links already join are not compared again, so the pairs span the
    groups of similar sets without listing each pair within them.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = [len(sets[i]) for i in order]
    grams, slots, counts = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True, return_counts=True)
    holders = np.repeat(np.arange(len(order)), sizes)[np.argsort(slots, kind="stable")].tolist()
    ends = np.cumsum(counts).tolist()
    group = np.arange(len(order))
    start = 0
    for own, size in enumerate(sizes):
        mine, start = slots[start : start + size], start + size
        needed = -(-size * percent // 100)
        first = bisect_left(sizes, needed)
        lists = []
        for slot in mine[counts[mine] > 1].tolist():
            low = ends[slot] - int(counts[slot])
            high = bisect_left(holders, own, low, ends[slot])
            low = bisect_left(holders, first, low, high)
            if low < high:
                lists.append((high - low, low, high))
        if len(lists) < needed:
            continue
        lists.sort()
        # The longer the lists, the fewer of them are left to probes; one occurrence must be in a short one.
        n_long = min(needed - 1, int(needed / (PROBING * log2(lists[-1][0]) + 1)))
        short, long = lists[: len(lists) - n_long], lists[len(lists) - n_long :]
        enough = needed - n_long
        heap = [(holders[low], low, high) for _, low, high in short]
        heapify(heap)
        while len(heap) >= enough:
            other, popped = heap[0][0], []
            while heap and heap[0][0] == other:
                popped.append(heappop(heap))
            following = other + 1
            if len(popped) >= enough and group[other] != group[own]:
                # Lists that may lack the other document; below zero it shares too little.
                spare = len(popped) + n_long - -(-percent * (size + sizes[other]) // (100 + percent))
                for _, low, high in long:
                    if spare < 0:
                        break
                    at = bisect_left(holders, other, low, high)
                    spare -= at == high or holders[at] != other
                if spare >= 0:
                    yield order[own], order[other]
                    group[group == group[other]] = group[own]
            if group[other] == group[own]:
                # Documents that links join with this one need no look.
                apart = np.flatnonzero(group[following:own] != group[own])
                following = following + int(apart[0]) if apart.size else own
            elif len(popped) < enough:
                while heap and len(popped) < enough - 1:
                    popped.append(heappop(heap))
                if not heap:
                    break
                following = max(following, heap[0][0])
            for _, low, high in popped:
                at = bisect_left(holders, following, low, high)
                if at < high:
                    heappush(heap, (holders[at], at, high))


def _links(sets: DataFrame, cells: DataFrame, percent: int) -> DataFrame:
    """(u, v): links between the ``sets`` of each cell; ``cells`` has (node, cell)."""

    def searched(cell: pd.DataFrame) -> pd.DataFrame:
        nodes, sets = cell.node.to_numpy(), [s.view(np.uint64) for s in cell.grams]
        return pd.DataFrame([(nodes[a], nodes[b]) for a, b in similar_pairs(sets, percent)], columns=["u", "v"], dtype="int64")

    return sets.select("node", "grams").join(cells, "node").groupBy("cell").applyInPandas(searched, "u bigint, v bigint")


def _rarest(sets: DataFrame, percent: int) -> DataFrame:
    """(gram, node): the n-grams of which partners share at least one.

    They are each set's rarest, one more than a partner may lack. A set has none if
    more of its n-grams than that stand in no other set.
    """
    grams = sets.select("node", "size", F.explode("grams").alias("gram"))
    counted = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    held = grams.join(counted, "gram").groupBy("node", "size").agg(F.sort_array(F.collect_list(F.struct("sets", "gram"))).alias("held"))
    rarest = F.slice("held", 1, F.greatest(_spare(F.col("size"), percent) + 1 - (F.col("size") - F.size("held")), F.lit(0)).cast("int"))
    return held.select("node", F.explode(rarest).alias("h")).select("h.gram", "node")


def _grouped(nodes: DataFrame, links: DataFrame, name: str) -> DataFrame:
    """``nodes`` with column ``name``: the smallest node that ``links`` reach."""
    reached = connected_components(links).select("node", F.col("component").alias(name))
    return nodes.join(reached, "node", "left").withColumn(name, F.coalesce(name, "node"))


def _all_links(sets: DataFrame, percent: int, cell: int) -> DataFrame:
    """(u, v) links that join all similar ``sets``.

    Sets that share rare n-grams, directly or through others, form a region. A
    region that fits is one cell. A larger one is cut into cells that all hold its
    first set, which joins most copies; what may then still be apart shares a rare
    n-gram, and the sets of such an n-gram meet block by block.
    """
    lists = stored(_rarest(sets, percent), "rare_ngrams")
    hubs = lists.groupBy("gram").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("sets")).where("sets > 1")
    shared = lists.join(hubs.select("gram", "hub"), "gram")
    near = shared.where("node != hub").select(F.col("node").alias("u"), F.col("hub").alias("v")).distinct()
    regions = stored(_grouped(sets.select("node", "size"), near, "region"), "ngram_regions")
    sizes = regions.groupBy("region").agg(F.sum("size").alias("grams"), F.count(F.lit(1)).alias("sets")).where("sets > 1")
    placed = regions.join(sizes.select("region", F.ceil(F.col("grams") / cell).cast("int").alias("parts")), "region")

    everywhere = F.when(F.col("node") == F.col("region"), F.sequence(F.lit(0), F.col("parts") - 1))
    part = F.explode(F.coalesce(everywhere, F.array(F.pmod(F.xxhash64("node"), "parts").cast("int"))))
    cells = stored(placed.select("node", "size", "region", "parts", part.alias("part")), "ngram_cells")
    sets = _mostly_in(sets, cells, "node")
    first = stored(_links(sets, cells.select("node", F.struct("region", "part").alias("cell")), percent), "ngram_links")
    large = cells.where("parts > 1").select("node", "size").distinct()
    return first if large.isEmpty() else first.unionByName(_links_left(sets, large, shared, first, percent, cell))


def _links_left(sets: DataFrame, nodes: DataFrame, lists: DataFrame, known: DataFrame, percent: int, cell: int) -> DataFrame:
    """Links within ``lists`` between those of ``nodes`` that ``known`` links do not join.

    The largest group of a list needs no comparison with itself: its blocks meet
    only those of the list's other sets.
    """
    grouped = _grouped(nodes, known, "joined")
    held = stored(lists.select("gram", "node").join(grouped, "node"), "ngram_lists")
    groups = held.groupBy("gram", "joined").agg(F.sum("size").alias("grams"))
    mixed = groups.groupBy("gram").agg(F.max(F.struct("grams", "joined")).alias("most"), F.sum("grams").alias("grams"), F.count(F.lit(1)).alias("groups"))
    blocks = mixed.where("groups > 1").select(
        "gram",
        F.col("most.joined").alias("largest"),
        F.ceil(F.col("most.grams") * 2 / cell).cast("int").alias("large"),
        F.ceil((F.col("grams") - F.col("most.grams")) * 2 / cell).cast("int").alias("others"),
    )
    # Blocks below ``large`` hold the largest group, the others follow.
    is_large, last = F.col("joined") == F.col("largest"), F.col("large") + F.col("others") - 1
    place = F.xxhash64("node")
    block = F.when(is_large, F.pmod(place, "large")).otherwise(F.col("large") + F.pmod(place, "others"))
    met = F.explode(F.sequence(F.when(is_large, F.col("large")).otherwise(0), last))
    meetings = held.join(blocks, "gram").select("gram", "node", block.alias("block"), met.alias("met"))
    cells = meetings.select("node", F.struct("gram", F.least("block", "met").alias("a"), F.greatest("block", "met").alias("b")).alias("cell"))
    return _links(sets, cells, percent)


def similar_documents(docs: DataFrame, n: int = 4, percent: int = 85, cell: int = CELL) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs``.

    Documents link if their sets of word ``n``-grams share ``percent`` of their
    union or more; ``component_id`` is the smallest doc_id that links reach, the
    document's own included. A task searches about ``cell`` n-grams at a time.

    Null and empty texts have no n-grams and link with nothing. Texts of any length
    count whole. Equal sets are compared once, however many documents have
    them. Repeated rows get the same result; a row without an id joins its group
    and has a null component if no document there has an id. Other columns are ignored.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    hashed = _hashed(texts, n, whole=False).select("doc_id", "text_hash", "g.*").withColumn("set_hash", F.xxhash64("digest"))
    found = stored(hashed, "document_ngrams")
    distinct = found.where("size > 0").groupBy("digest", "set_hash").agg(F.min("doc_id").alias("first"), F.min("text_hash").alias("text_hash"))
    nodes = stored(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct_ngram_sets")
    likely = stored(nodes.join(_without_partners(found, "set_hash", percent), "set_hash", "left_anti").select("node", "digest", "text_hash"), "likely_partners")
    # Written first, or all texts would be hashed again before the join.
    chosen = stored(_mostly_in(texts.select("text_hash", "text"), likely, "text_hash").distinct(), "likely_texts")
    whole = stored(_hashed(chosen, n, whole=True).select("text_hash", "g.*").join(likely, ["digest", "text_hash"]), "ngram_sets")
    joined = _grouped(nodes.select("node", "digest", "first"), _all_links(whole.select("node", "size", "grams"), percent, cell), "group")
    named = joined.join(joined.groupBy("group").agg(F.min("first").alias("component_id")), "group").select("digest", "component_id")
    result = found.select("doc_id", "size", "digest").join(named, "digest", "left")
    own = F.when(F.col("size") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return result.select("doc_id", F.col("size").cast("bigint").alias("n_shingles"), own.alias("component_id"))


def document_ngram_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return similar_documents(table(spark, folder, "documents"))
