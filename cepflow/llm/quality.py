"""Text quality by a vote of the most similar labelled documents.

A document becomes a vector of its character trigrams, weighted by rarity, and
of the share of words that repeat the one before, reduced to its main latent
dimensions (latent semantic analysis).  The vectors
of a bounded number of labelled documents are broadcast; every document is
compared with all of them in blocks, and the nearest ones vote, weighted by
cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import NOT_BLANK, bound_batches, hash_words, labelled_ids, text_bytes, text_pieces, word_bounds

#: Trigram buckets, latent dimensions, labelled documents at most, voters.
BUCKETS, DIMENSIONS, LABELLED, VOTERS = 2048, 64, 6000, 15
#: Weight of a text of repeated words only, against 1 for all its trigrams.
REPEATS = 2.0


@dataclass
class Neighbours:
    """Everything that scoring needs; its size doesn't depend on the corpus."""

    rarity: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def trigram_counts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Counts (texts x BUCKETS) of hashed byte trigrams inside each text, and in a
    last column the share of words that equal the word before."""
    texts = len(ends) - 1
    counts = np.zeros((texts, BUCKETS + 1), np.float32)
    if len(data) < 3:
        return counts
    code = data[:-2].astype(np.uint32) | data[1:-1].astype(np.uint32) << 8 | data[2:].astype(np.uint32) << 16
    bucket = (code * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
    owner = np.repeat(np.arange(texts), np.diff(ends))
    same = owner[:-2] == owner[2:]
    cell = owner[:-2][same] * BUCKETS + bucket[same]
    counts[:, :-1] = np.bincount(cell, minlength=texts * BUCKETS).reshape(texts, BUCKETS)
    starts, stops, first = word_bounds(data, ends, NOT_BLANK)
    words = hash_words(data, starts, stops)
    owner = np.repeat(np.arange(texts), np.diff(first))
    again = owner[1:][(words[1:] == words[:-1]) & (owner[1:] == owner[:-1])]
    counts[:, -1] = np.bincount(again, minlength=texts) / np.maximum(np.diff(first), 1)
    return counts


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def weigh(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    return np.hstack([unit(np.log1p(counts[:, :-1]) * rarity), REPEATS * counts[:, -1:]])


def fit(counts: np.ndarray, labels: np.ndarray) -> Neighbours:
    """Latent axes by a randomised singular value decomposition."""
    rarity = np.log((1 + len(counts)) / (1 + (counts[:, :-1] > 0).sum(axis=0))).astype(np.float32) + 1
    weighted = weigh(counts, rarity)
    guess = np.random.default_rng(0).standard_normal((BUCKETS + 1, DIMENSIONS + 16)).astype(np.float32)
    for _ in range(4):
        guess = np.linalg.qr(weighted.T @ (weighted @ guess))[0]
    turn = np.linalg.svd(weighted @ guess, full_matrices=False)[2]
    axes = (guess @ turn.T)[:, :DIMENSIONS].astype(np.float32)
    return Neighbours(rarity, axes, unit(weighted @ axes), labels.astype(np.float32))


def vote(model: Neighbours, counts: np.ndarray) -> np.ndarray:
    """The share of label 1 among each text's nearest neighbours; a text without
    trigrams gets the share of label 1 among all."""
    vectors = unit(weigh(counts, model.rarity) @ model.axes)
    cosine = vectors @ model.vectors.T
    k = min(VOTERS, len(model.labels))
    nearest = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
    weight = np.maximum(np.take_along_axis(cosine, nearest, axis=1), 0) ** 4
    total = weight.sum(axis=1)
    score = (weight * model.labels[nearest]).sum(axis=1) / np.maximum(total, 1e-12)
    return np.where(total > 1e-12, score, model.labels.mean())


def train(docs: DataFrame, labels: DataFrame, column: str = "quality") -> Neighbours | None:
    """Fit on at most ``LABELLED`` of the documents that ``labels`` covers; None
    if there are none."""
    bound_batches(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = text_bytes(batch.column(0))
            for lo, hi in text_pieces(data, ends):
                rows = trigram_counts(data[ends[lo]:ends[hi]], ends[lo:hi + 1] - ends[lo])
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(lo, hi - lo), pa.array([r.tobytes() for r in rows])],
                                                 names=["label", "counts"])

    known = docs.select("doc_id", "text").join(F.broadcast(labelled_ids(docs, labels, column, LABELLED)), "doc_id")
    rows = known.select("text", "label").mapInArrow(count, "label int, counts binary").collect()
    if not rows:
        return None
    rows.sort()  # the same model whatever order the tasks end in
    counts = np.frombuffer(b"".join(r["counts"] for r in rows), np.float32).reshape(-1, BUCKETS + 1)
    return fit(counts, np.array([r["label"] for r in rows]))


def score_quality(docs: DataFrame, model: Neighbours | None) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, replacing a column of that name).

    Null texts are scored as empty ones.  Without a model every score is 0.5.
    """
    bound_batches(docs.sparkSession)
    if model is None:
        return docs.withColumn("score", F.lit(0.5))
    parts = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = Neighbours(**parts.value)
        for texts in batches:
            data, ends = text_bytes(texts)
            scores = [vote(model, trigram_counts(data[ends[lo]:ends[hi]], ends[lo:hi + 1] - ends[lo]))
                      for lo, hi in text_pieces(data, ends)]
            yield pa.array(np.concatenate([*scores, np.zeros(0)]).astype(np.float64))

    return docs.withColumn("score", score("text"))
