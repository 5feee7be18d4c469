"""Toxic text by compression distance.

Two zstandard dictionaries are trained, one on ordinary and one on toxic text.
Both hold the ordinary words seen most; the toxic one also holds the word
beginnings that are several times more frequent in toxic texts. A text is cut into
short windows, each is compressed with either dictionary, and the bytes that the
toxic dictionary saves tell how near the text is to the toxic side. Thresholds
on these savings are calibrated on labelled texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordgate.llm.common import bounded_sample, fold
from recordgate.sources.tables import table

#: Bytes of a window. Up to 63 bytes zstandard stores unmatched bytes as they
#: are, so lengths change with the matches alone.
WINDOW = 60
#: Bytes that each window ends with and both dictionaries hold: their match pays
#: for the block's header, so that one further match already shortens it.
ENDING = bytes(range(1, 32))
#: Bytes of a word beginning, its leading space included; also the shortest match.
BEGINNING = 6
#: ASCII bytes that are no letters become spaces.
LETTERS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


def plain(text: str | None) -> bytes:
    """Lower-cased words of a whole text, each after one space."""
    return b" " + b" ".join((text or "").encode("utf-8", "replace").lower().translate(LETTERS).split()) + b" "


def beginnings(text: bytes) -> set[bytes]:
    return {(b" " + w + b" ")[:BEGINNING] for w in text.split() if len(w) >= BEGINNING - 2}


def train_dictionaries(toxic: list[bytes], ordinary: list[bytes], share: float = 0.03, ratio: float = 6, common: int = 100) -> tuple[bytes, bytes]:
    """Contents of the toxic and the ordinary dictionary.

    A beginning counts as toxic if at least ``share`` of the toxic texts, and
    five, have it, ``ratio`` times the share of the ordinary ones.
    """
    seen, usual, frequent = Counter(), Counter(), Counter()
    for text in toxic:
        seen.update(beginnings(text))
    for text in ordinary:
        usual.update(beginnings(text))
        frequent.update(set(text.split()))
    marks = [
        b for b, n in seen.items()
        if n >= max(5, share * len(toxic)) and (usual[b] + 0.5) / max(1, len(ordinary)) < n / len(toxic) / ratio
    ]
    base = b" ".join(sorted(frequent, key=lambda w: (frequent[w], w))[-common:]) + ENDING + bytes(range(48, 58))
    return b"\n".join(sorted(marks, key=lambda b: (seen[b], b))) + b"\n" + base, base


@dataclass
class CompressionJudge:
    """Dictionaries and the weights that turn savings into a probability."""

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray | None = None

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        settings = zstandard.ZstdCompressionParameters(
            window_log=14, chain_log=13, hash_log=13, search_log=4, min_match=BEGINNING,
            strategy=zstandard.STRATEGY_GREEDY, write_content_size=0, write_dict_id=0, write_checksum=0,
        )
        contents = (self.ordinary, self.toxic)
        return [
            zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(c, dict_type=zstandard.DICT_TYPE_RAWCONTENT), compression_params=settings)
            for c in contents
        ]

    def __getstate__(self) -> dict:
        return {"toxic": self.toxic, "ordinary": self.ordinary, "weights": self.weights}

    def savings(self, text: bytes) -> list[float]:
        """Of all windows: the mean saving, the share that save two bytes or more, and the largest saving."""
        usual, toxic = (c.compress for c in self._compressors)
        windows = (text[i : i + WINDOW] + ENDING for i in range(0, len(text), WINDOW))
        saved = np.array([len(usual(w)) - len(toxic(w)) for w in windows])
        return [saved.mean(), (saved >= 2).mean(), saved.max()]

    def calibrate(self, savings: np.ndarray, labels: np.ndarray, rounds: int = 30) -> None:
        """Fit a logistic curve by Newton's method, with a slight pull to zero."""
        x = np.c_[np.ones(len(savings)), savings * [10, 10, 0.3]]
        w = np.zeros(x.shape[1])
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            slope = x.T @ (p - labels) + 0.1 * w
            w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), slope)
        self.weights = w

    def score(self, text: str | None) -> float:
        """The probability that a whole text is toxic."""
        x = np.r_[1, np.multiply(self.savings(plain(text)), [10, 10, 0.3])]
        return float(1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30))))


def train(texts: list[str | None], labels: list[int]) -> CompressionJudge:
    """Dictionaries from all texts; thresholds from savings of each half with the other half's dictionaries."""
    found, target = [plain(t) for t in texts], np.array(labels)
    half = np.arange(len(found)) % 2

    def judge(use: np.ndarray) -> CompressionJudge:
        sides = ([t for t, y, u in zip(found, target, use) if u and y == wanted] for wanted in (1, 0))
        return CompressionJudge(*train_dictionaries(*sides))

    savings = np.zeros((len(found), 3))
    for side in (0, 1):
        other = judge(half != side)
        for i in np.flatnonzero(half == side):
            savings[i] = other.savings(found[i])
    final = judge(half >= 0)
    final.calibrate(savings, target)
    return final


def toxicity_of(judge: CompressionJudge | None, text: Column) -> Column:
    """The toxicity score of each text; 0 without a judge."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(judge.score).astype("float64") if judge else pd.Series(np.zeros(len(texts)))

    return scored(text)


def scored_for_toxicity(docs: DataFrame, labels: DataFrame, bound: int = 2500, threshold: float = 0.5) -> DataFrame:
    """(doc_id, held_out, score, predicted) for each row of ``docs``.

    Learns from about ``bound`` toxic and as many ordinary documents at most, with
    a non-null ``toxic`` of 0 or 1, of four fifths of the ids by their hash;
    ``held_out`` marks the rest. ``predicted`` is 1 from ``threshold`` on.

    Null texts score like empty ones. Unless both labels occur every score is 0.
    Repeated rows get the same result; other columns are ignored.
    """
    held_out = fold(F.col("doc_id"), 5) == 0
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = bounded_sample(known.where("toxic = 1"), F.col("doc_id"), bound).unionByName(
        bounded_sample(known.where("toxic = 0"), F.col("doc_id"), bound)
    )
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").orderBy(F.xxhash64("doc_id"), "text").toPandas()
    judge = train(rows["text"].tolist(), rows["toxic"].tolist()) if rows["toxic"].nunique() == 2 else None
    return docs.select("doc_id", held_out.alias("held_out"), toxicity_of(judge, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of each document."""
    return scored_for_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))
