"""Toxicity by logistic regression over hashed words, word pairs and skip-grams.

The model is trained by FTRL-proximal: every coordinate has its own learning
rate, and an L1 penalty leaves few weights, which are broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import (LETTER_OR_DIGIT, LOWER, bound_batches, hash_words, labelled_ids, mix, text_bytes,
                     text_pieces, word_bounds)

#: Feature buckets and labelled documents at most.
BUCKETS, LABELLED = 1 << 20, 8000
ALPHA, BETA, L1, L2, EPOCHS = 1.0, 1.0, 12.0, 1.0, 5


def features(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) of all words, adjacent pairs and pairs one word apart, in
    lower case."""
    data = LOWER[data]
    starts, stops, first = word_bounds(data, ends, LETTER_OR_DIGIT)
    words = hash_words(data, starts, stops)
    owner = np.repeat(np.arange(len(ends) - 1), np.diff(first))
    owners, hashes = [owner], [words]
    for apart in (1, 2):
        same = owner[:-apart] == owner[apart:]
        owners.append(owner[:-apart][same])
        hashes.append(mix(words[:-apart][same] * np.uint64(2 * apart + 1) + mix(words[apart:][same])))
    return np.concatenate(owners), (np.concatenate(hashes) & np.uint64(BUCKETS - 1)).astype(np.uint32)


def fit(examples: list[np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
    """FTRL-proximal over examples given as sets of buckets; the last coordinate
    is the intercept, which has no L1 penalty."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    penalty = np.full(BUCKETS + 1, L1)
    penalty[BUCKETS] = 0

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty[at], 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    examples = [np.append(e, BUCKETS) for e in examples]
    for epoch in range(EPOCHS):
        for i in np.random.default_rng(epoch).permutation(len(examples)):
            at = examples[i]
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[i]
            z[at] += error - (np.sqrt(n[at] + error * error) - np.sqrt(n[at])) / ALPHA * w
            n[at] += error * error
    w = weights(slice(None))
    kept = np.flatnonzero(w[:BUCKETS])
    return {"bucket": kept.astype(np.uint32), "weight": w[kept], "intercept": w[BUCKETS:]}


def train(docs: DataFrame, labels: DataFrame, column: str = "toxic") -> dict[str, np.ndarray] | None:
    """Fit on at most ``LABELLED`` of the documents that ``labels`` covers; None
    if there are none."""
    bound_batches(docs.sparkSession)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = text_bytes(batch.column(0))
            for lo, hi in text_pieces(data, ends):
                owner, bucket = features(data[ends[lo]:ends[hi]], ends[lo:hi + 1] - ends[lo])
                sets = [np.unique(bucket[owner == i]).tobytes() for i in range(hi - lo)]
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(lo, hi - lo), pa.array(sets, pa.binary())],
                                                 names=["label", "buckets"])

    known = docs.select("doc_id", "text").join(F.broadcast(labelled_ids(docs, labels, column, LABELLED)), "doc_id")
    rows = known.select("text", "label").mapInArrow(gather, "label int, buckets binary").collect()
    if not rows:
        return None
    rows.sort()  # the same model whatever order the tasks end in
    return fit([np.frombuffer(r["buckets"], np.uint32) for r in rows], np.array([r["label"] for r in rows]))


def score_toxicity(docs: DataFrame, model: dict[str, np.ndarray] | None) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, replacing a column of that name).

    Null texts are scored as empty ones.  Without a model every score is 0.5.
    """
    bound_batches(docs.sparkSession)
    if model is None:
        return docs.withColumn("score", F.lit(0.5))
    sparse = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = np.zeros(BUCKETS)
        weights[sparse.value["bucket"]] = sparse.value["weight"]
        for texts in batches:
            data, ends = text_bytes(texts)
            sums = [np.zeros(0)]
            for lo, hi in text_pieces(data, ends):
                owner, bucket = features(data[ends[lo]:ends[hi]], ends[lo:hi + 1] - ends[lo])
                counted = weights[bucket] != 0
                once = np.unique(owner[counted].astype(np.int64) * BUCKETS + bucket[counted])
                sums.append(np.bincount(once // BUCKETS, weights[once % BUCKETS], hi - lo))
            yield pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(sums) + sparse.value["intercept"], -35, 35))))

    return docs.withColumn("score", score("text"))
