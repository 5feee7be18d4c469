"""Document fingerprints by I-Match with randomised lexicons.

Of a text's distinct terms only those within a band of inverse document frequency
count. The lexicon is split at random into subsets, more of them for texts with
more terms, and the sorted terms that a text has in a subset are hashed together.
A text's fingerprint is the hashes of its first subsets; the share of equal hashes
tells how alike two texts are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordgate.sources.tables import table

#: Cells that document frequencies are counted in. A term shares its cell with
#: others, so its frequency is off by about the distinct terms of a document
#: divided by the cells, whatever the number of documents.
CELLS = 1 << 18
#: Lexicon subsets that a fingerprint holds at each of its levels.
SUBSETS = 64
#: Hexadecimal digits of a subset's hash; an empty subset has zeros.
DIGITS = 4
#: Length of one level's part of a fingerprint.
PART = 2 + SUBSETS * DIGITS


def _terms(text: str) -> tuple[list[bytes], np.ndarray]:
    """The distinct lower-cased words of a whole text and their hashes."""
    found = list(set(text.encode("utf-8", "replace").lower().split()))
    return found, np.fromiter(map(crc32, found), np.int64, len(found))


def rare_terms(docs: DataFrame, least_idf: float, most_idf: float) -> np.ndarray:
    """For each cell whether its terms lie within the band, by frequencies over all documents."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(CELLS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total[np.unique(_terms(text)[1] % CELLS)] += 1
        cells = np.flatnonzero(total)
        yield pd.DataFrame({"cell": cells, "documents": total[cells]})

    texts = docs.select("text").where(F.col("text").isNotNull())
    sums = texts.mapInPandas(counted, "cell int, documents bigint").groupBy("cell").agg(F.sum("documents").alias("documents")).toPandas()
    frequency = np.zeros(CELLS)
    frequency[sums["cell"]] = sums["documents"]
    idf = np.log(max(1, docs.count()) / np.maximum(frequency, 1))
    return (idf >= least_idf) & (idf <= most_idf)


def fingerprint(text: str, in_band: np.ndarray) -> str:
    """Subset hashes at two or three levels, each after its number of halvings of the lexicon.

    Two levels suit the number of terms, so that a subset has a term or none; the
    coarsest covers the whole lexicon and serves texts of very different size.
    A text without terms in the band uses all its terms, one without words itself.
    """
    terms, hashes = _terms(text)
    if not terms:
        terms, hashes = [text.encode("utf-8", "replace")], np.array([crc32(text.encode("utf-8", "replace"))])
    kept = np.flatnonzero(in_band[hashes % CELLS])
    if not len(kept):
        kept = np.arange(len(terms))
    spread = (hashes[kept] * 0x9E3779B1 >> 7) % (1 << 32)
    whole = SUBSETS.bit_length() - 1
    fitting = max(whole, round(float(np.log2(len(kept)))) + 1)
    levels = []
    for level in sorted({whole, fitting, fitting + 1}):
        subset = spread % (1 << level)
        members: dict[int, list[bytes]] = {}
        for i in np.flatnonzero(subset < SUBSETS):
            members.setdefault(int(subset[i]), []).append(terms[kept[i]])
        values = (crc32(b" ".join(sorted(members[s]))) % (16**DIGITS - 1) + 1 if s in members else 0 for s in range(SUBSETS))
        levels.append(f"{level:02x}" + "".join(f"{v:0{DIGITS}x}" for v in values))
    return "".join(levels)


def likeness(a: str, b: str) -> float:
    """The share of equal hashes among the subsets where either text has terms; 1 for equal fingerprints.

    Short texts compare over the whole lexicon, others at the level that suits both,
    if there is one.
    """
    if a == b:
        return 1.0
    ours, theirs = ({int(x[i : i + 2], 16): x[i + 2 : i + PART] for i in range(0, len(x), PART)} for x in (a, b))
    whole, *finer = sorted(ours.keys() & theirs.keys())
    level = finer[0] if finer and finer[0] > whole + 1 else whole
    pairs = [(ours[level][i : i + DIGITS], theirs[level][i : i + DIGITS]) for i in range(0, PART - 2, DIGITS)]
    filled = [x == y for x, y in pairs if x.strip("0") or y.strip("0")]
    return sum(filled) / len(filled) if filled else 0.0


def with_successors(docs: DataFrame) -> DataFrame:
    """(stretch, ahead, doc_id, text): documents in stretches of ascending id, sorted within partitions.

    Each stretch ends with a copy of the next one's first document, marked
    ``ahead``; the last ends with the first of all. So every document has its
    successor in the same partition after a single shuffle.
    """
    parts = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    steps = [i / parts for i in range(1, parts)] or [0.5]
    bounds = sorted(set(docs.agg(F.percentile_approx("doc_id", steps, 100 * parts)).first()[0] or []))
    stretch = F.size(F.filter(F.array(*(F.lit(b) for b in bounds)), lambda b: b < F.col("doc_id"))) if bounds else F.lit(0)
    placed = docs.select(stretch.alias("stretch"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    firsts = placed.groupBy("stretch").agg(F.min("doc_id").alias("first")).orderBy("stretch").collect()
    if not firsts:
        return placed.withColumn("ahead", F.lit(False))
    before = F.array(*(F.lit(firsts[i - 1]["stretch"]) for i in range(len(firsts))))
    place = F.array_position(F.array(*(F.lit(f["first"]) for f in firsts)), F.col("doc_id")).cast("int")
    own = F.struct("stretch", F.lit(False).alias("ahead"))
    copies = F.when(place > 0, F.array(own, F.struct(F.get(before, place - 1).alias("stretch"), F.lit(True).alias("ahead")))).otherwise(F.array(own))
    return (
        placed.select(F.inline(copies), "doc_id", "text")
        .repartition(parts, "stretch")
        .sortWithinPartitions("stretch", "ahead", "doc_id", F.xxhash64("text"))
    )


RESULT = (
    "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
)


def edited_fingerprints(docs: DataFrame, least_idf: float = 3.5, most_idf: float = 20.0) -> DataFrame:
    """(doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next) for each row of ``docs``.

    The edited text has its last quarter replaced by as many characters from the
    start of the next document by id, the first following the last. ``near_edited``
    and ``near_next`` are the likeness to the edited text and to the next document.

    Null texts are empty. Equal texts have equal fingerprints. Repeated rows follow
    one another. Other columns are ignored.
    """
    in_band = rare_terms(docs, least_idf, most_idf)

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                own = fingerprint(row.text, in_band)
                if held and held[0].stretch == row.stretch and not held[0].ahead:
                    doc, printed = held
                    moved = len(doc.text) // 4
                    edited = doc.text[: len(doc.text) - moved] + row.text[:moved]
                    changed = fingerprint(edited, in_band)
                    digest = hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest()
                    rows.append((doc.doc_id, len(doc.text), digest, printed, changed, likeness(printed, changed), likeness(printed, own)))
                held = row, own
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in RESULT.split(", ")])

    return with_successors(docs).mapInPandas(compared, RESULT)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint, and how it stands up to an edit."""
    return edited_fingerprints(table(spark, folder, "documents"))
