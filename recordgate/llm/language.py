"""Language identification with a convolutional network over bytes.

Texts are cut into windows of fixed length. Filters of several widths slide over
the byte embeddings of a window, their largest responses feed a softmax over the
languages, and a document's languages are averaged over all its windows. The
network is trained in numpy on labelled text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordgate.llm.common import bounded_sample, fold
from recordgate.sources.tables import table

WINDOW = 128
WIDTHS = (2, 3, 4)
#: Filters of each width, and numbers that stand for a byte.
FILTERS, EMBEDDING = 8, 8
#: Windows that go through the network at a time.
CHUNK = 256
UNDETERMINED = "und"
LETTER = re.compile(r"[^\W\d_]")


def windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of whole texts, A-Z lower-cased, in rows of ``WINDOW``.

    Also returns each row's text number and its share of filled bytes. Ends are
    padded with zero.
    """
    encoded = [t.encode("utf-8", "replace").lower() for t in texts]
    rows = np.array([-(-len(b) // WINDOW) for b in encoded], dtype=np.int64)
    padded = b"".join(b.ljust(n * WINDOW, b"\0") for b, n in zip(encoded, rows))
    cut = np.frombuffer(padded, np.uint8).reshape(-1, WINDOW)
    return cut, np.repeat(np.arange(len(texts)), rows), (cut != 0).mean(1)


@dataclass
class ByteNetwork:
    """``filters`` holds all widths in one matrix: narrow filters end in fixed zeros."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray

    def _patches(self, cut: np.ndarray) -> np.ndarray:
        """Every run of ``max(WIDTHS)`` bytes as one row of embeddings."""
        long = max(WIDTHS)
        flat = self.embedding[cut].reshape(len(cut), -1)
        runs = np.lib.stride_tricks.sliding_window_view(flat, long * EMBEDDING, axis=1)
        return runs[:, ::EMBEDDING]

    def _pooled(self, cut: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        patches = self._patches(cut)
        response = (patches.reshape(-1, patches.shape[2]) @ self.filters).reshape(*patches.shape[:2], -1)
        return patches, response

    def window_shares(self, cut: np.ndarray) -> np.ndarray:
        """For each window the probability of each language."""
        out = np.empty((len(cut), len(self.languages)), np.float32)
        for i in range(0, len(cut), CHUNK):
            _, response = self._pooled(cut[i : i + CHUNK])
            out[i : i + CHUNK] = self._softmax(np.maximum(response.max(1) + self.bias, 0))
        return out

    def _softmax(self, features: np.ndarray) -> np.ndarray:
        logits = features @ self.dense + self.dense_bias
        e = np.exp(logits - logits.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and probability of each whole text; text without a letter is undetermined at 0."""
        known = [t or "" for t in texts]
        cut, owner, filled = windows(known)
        total = np.zeros((len(known), len(self.languages)))
        np.add.at(total, owner, self.window_shares(cut) * filled[:, None])
        shares = total / np.maximum(total.sum(1, keepdims=True), 1e-9)
        letters = np.array([bool(LETTER.search(t)) for t in known], dtype=bool)
        best = shares.argmax(1)
        names = [self.languages[b] if ok else UNDETERMINED for b, ok in zip(best, letters)]
        return names, np.where(letters, shares.max(1), 0.0)


def train(texts: list[str], labels: list[str], epochs: int = 4, batch: int = 128, rate: float = 0.005, seed: int = 7) -> ByteNetwork:
    """Fit the network by Adam on all windows of ``texts``; each window has its text's label."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    cut, owner, filled = windows(texts)
    target = np.array([languages.index(x) for x in labels])[owner]
    long, n = max(WIDTHS), len(WIDTHS) * FILTERS
    shape = np.zeros((long * EMBEDDING, n), np.float32)
    for i, width in enumerate(WIDTHS):
        shape[: width * EMBEDDING, i * FILTERS : (i + 1) * FILTERS] = 1
    net = ByteNetwork(
        languages,
        rng.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
        (rng.normal(0, 0.25, shape.shape) * shape).astype(np.float32),
        np.zeros(n, np.float32),
        rng.normal(0, 0.2, (n, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    weights = [net.embedding, net.filters, net.bias, net.dense, net.dense_bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    useful = np.flatnonzero(filled > 0.1)
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(useful), max(1, len(useful) // batch)):
            if not len(rows):
                continue
            patches, response = net._pooled(cut[rows])
            at = response.argmax(1)
            raw = np.take_along_axis(response, at[:, None], 1)[:, 0] + net.bias
            features = np.maximum(raw, 0)
            wrong = net._softmax(features)
            wrong[np.arange(len(rows)), target[rows]] -= 1
            wrong /= len(rows)
            back = (wrong @ net.dense.T) * (raw > 0)
            chosen = patches[np.arange(len(rows))[:, None], at]
            to_bytes = (back[:, :, None] * net.filters.T[None]).reshape(-1, EMBEDDING)
            seen = cut[rows[:, None, None], at[:, :, None] + np.arange(long)].ravel()
            embedding = np.stack([np.bincount(seen, to_bytes[:, e], 256) for e in range(EMBEDDING)], 1)
            slopes = [embedding, np.einsum("bfk,bf->kf", chosen, back) * shape, back.sum(0), features.T @ wrong, wrong.sum(0)]
            step += 1
            for w, g, m, v in zip(weights, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def training_windows(docs: DataFrame, bound: int, pieces: int = 4) -> tuple[list[str], list[str]]:
    """Texts and labels to learn from: of about ``bound`` labelled documents at most,
    ``pieces`` windows each, spread over the whole text."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")
    starts = [(F.length("text") * i / pieces).cast("int") + 1 for i in range(pieces)]
    parts = F.array(*(F.substring("text", start, F.lit(WINDOW)) for start in starts))
    rows = bounded_sample(labelled, F.col("doc_id"), bound).select("lang", F.explode(parts).alias("part")).where("part != ''")
    found = rows.orderBy("lang", "part").toPandas()
    return found["part"].tolist(), found["lang"].tolist()


def language_of(network: ByteNetwork | None, text: Column) -> Column:
    """Struct (lang_pred, score) of each text; without a network all are undetermined."""

    @F.pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [texts.iloc[i : i + CHUNK] for i in range(0, len(texts), CHUNK)]
            found = [network.predict(p.tolist()) if network else ([UNDETERMINED] * len(p), np.zeros(len(p))) for p in parts]
            yield pd.DataFrame({
                "lang_pred": [x for names, _ in found for x in names],
                "score": np.concatenate([s for _, s in found]) if found else np.zeros(0),
            })

    return predicted(text)


def learned_network(docs: DataFrame, bound: int = 6000) -> ByteNetwork | None:
    """A network trained on about ``bound`` labelled documents; none if no text has a label."""
    texts, labels = training_windows(docs, bound)
    return train(texts, labels) if texts else None


def identified(docs: DataFrame, bound: int = 6000) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) for each row of ``docs``.

    The network learns from three quarters of the documents, by a hash of their
    id; ``held_out`` marks the rest. Null texts and texts without a letter get
    ``und`` with score 0, and so does every text when nothing is labelled.
    Repeated rows get the same result; other columns are ignored.
    """
    held_out = fold(F.col("doc_id"), 4) == 2
    network = learned_network(docs.where(~held_out), bound)
    return docs.select("doc_id", held_out.alias("held_out"), language_of(network, F.col("text")).alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document."""
    return identified(table(spark, folder, "documents"))


def in_known_language(spark: SparkSession, docs: DataFrame, folder: str, least: float = 0.35) -> DataFrame:
    """``docs`` without texts whose language is undetermined or has a score below ``least``."""
    network = learned_network(docs.where(fold(F.col("doc_id"), 4) != 2))
    found = language_of(network, F.col("text"))
    kept = (found["lang_pred"] != UNDETERMINED) & (found["score"] >= least)
    return docs.where(kept) if network else docs
