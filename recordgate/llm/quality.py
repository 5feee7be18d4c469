"""Text quality with a factorisation machine.

A text's features are its distinct words, hashed, and its structure and size:
shares of capitals, digits, symbols, repeated words and repeated lines, word
length, line length and text length, each in steps. The machine adds a weight
per feature and an interaction per pair of features, the product of two short
vectors. Half the square of the vectors' sum, less their own squares, is the sum
over all pairs, so a score takes one pass over the features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordgate.llm.common import bounded_sample, fold
from recordgate.sources.tables import table

WORD_SLOTS = 1 << 16
#: Steps that each structure statistic is cut into.
STEPS = 16
RANK = 8
#: Documents whose features are held at a time.
BATCH = 256

CAPITALS, DIGITS = slice(ord("A"), ord("Z") + 1), slice(ord("0"), ord("9") + 1)
SYMBOLS = [i for i in range(33, 127) if not chr(i).isalnum() and chr(i) not in ".,;:'\"-?"]


def structure(text: bytes, words: list[bytes], distinct: int) -> list[float]:
    """Structure statistics of a text, each from 0 to 1."""
    count = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    filled = max(1, len(text) - int(count[32] + count[9:14].sum()))
    lines = text.split(b"\n")
    return [
        count[CAPITALS].sum() / filled,
        count[DIGITS].sum() / filled,
        count[SYMBOLS].sum() / filled,
        1 - distinct / max(1, len(words)),
        1 - len(set(lines)) / len(lines),
        min(1.0, filled / max(1, len(words)) / 20),
        min(1.0, np.log1p(len(words) / len(lines)) / 8),
        min(1.0, np.log1p(len(words)) / 12),
    ]


STATISTICS = 8
SLOTS = WORD_SLOTS + STATISTICS * (STEPS + 1)


def features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots and values of the features of all texts, one text after the other, and where each text starts."""
    slots, values, starts, at = [], [], [], 0
    for text in texts:
        encoded = (text or "").encode("utf-8", "replace")
        words = encoded.lower().split()
        distinct = set(words)
        hashed = np.fromiter(map(crc32, distinct), np.int64, len(distinct)) % WORD_SLOTS
        steps = np.sqrt(structure(encoded, words, len(distinct))) * STEPS
        slots += [hashed, WORD_SLOTS + np.arange(STATISTICS) * (STEPS + 1) + steps.astype(np.int64)]
        values += [np.full(len(hashed), max(1, len(hashed)) ** -0.5), np.ones(STATISTICS)]
        starts.append(at)
        at += len(hashed) + STATISTICS
    return np.concatenate(slots), np.concatenate(values), np.array(starts)


@dataclass
class FactorisationMachine:
    """``weights`` has a row per feature slot: its own weight, then its vector."""

    weights: np.ndarray
    bias: float

    def _sums(self, slots: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scaled = self.weights[slots] * values[:, None]
        total = np.add.reduceat(scaled, starts)
        own = np.add.reduceat(np.square(scaled[:, 1:]).sum(1), starts)
        return scaled, total, self.bias + total[:, 0] + (np.square(total[:, 1:]).sum(1) - own) / 2

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The probability of label 1 for each whole text."""
        parts = (self._sums(*features(texts[i : i + BATCH]))[2] for i in range(0, len(texts), BATCH))
        return 1 / (1 + np.exp(-np.clip(np.concatenate([*parts, np.zeros(0)]), -30, 30)))


def train(texts: list[str | None], labels: list[int], updates: int = 240, rate: float = 0.08, decay: float = 1e-4, seed: int = 7) -> FactorisationMachine:
    """Fit weights and vectors to the labels by AdaGrad on the logistic loss."""
    rng = np.random.default_rng(seed)
    machine = FactorisationMachine(np.c_[np.zeros(SLOTS), rng.normal(0, 0.01, (SLOTS, RANK))], 0.0)
    target = np.array(labels, float)
    batches = [(features(texts[i : i + BATCH]), target[i : i + BATCH]) for i in range(0, len(texts), BATCH)]
    history, bias_history = np.full(machine.weights.shape, 1e-6), 1e-6
    for _ in range(-(-updates // len(batches))):
        for k in rng.permutation(len(batches)):
            (slots, values, starts), wanted = batches[k]
            scaled, total, raw = machine._sums(slots, values, starts)
            wrong = 1 / (1 + np.exp(-np.clip(raw, -30, 30))) - wanted
            of = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(slots))))
            slope = np.c_[np.ones(len(slots)), total[of, 1:] - scaled[:, 1:]] * (wrong[of] * values / len(starts))[:, None]
            summed = np.stack([np.bincount(slots, slope[:, j], SLOTS) for j in range(RANK + 1)], 1)
            touched = np.unique(slots)
            step = summed[touched] + decay * machine.weights[touched] / len(batches)
            history[touched] += step**2
            machine.weights[touched] -= rate * step / np.sqrt(history[touched])
            bias_history += wrong.mean() ** 2
            machine.bias -= rate * wrong.mean() / bias_history**0.5
    return machine


def quality_of(machine: FactorisationMachine | None, text: Column) -> Column:
    """The quality score of each text; 0.5 without a machine."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(machine.scores(texts.tolist()) if machine else np.full(len(texts), 0.5))

    return scored(text)


def scored_for_quality(docs: DataFrame, labels: DataFrame, bound: int = 4000, threshold: float = 0.3) -> DataFrame:
    """(doc_id, held_out, score, predicted) for each row of ``docs``.

    The machine learns from about ``bound`` documents at most with a non-null
    ``quality`` of 0 or 1, of four fifths of the ids by their hash; ``held_out``
    marks the rest. ``predicted`` is 1 from ``threshold`` on.

    Null texts score like empty ones. Without labels every score is 0.5. Repeated
    rows get the same result; other columns are ignored.
    """
    held_out = fold(F.col("doc_id"), 5) == 0
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = bounded_sample(known, F.col("doc_id"), bound)
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").orderBy("doc_id", "text").toPandas()
    machine = train(rows["text"].tolist(), rows["quality"].tolist()) if len(rows) else None
    return docs.select("doc_id", held_out.alias("held_out"), quality_of(machine, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of each document."""
    return scored_for_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))
