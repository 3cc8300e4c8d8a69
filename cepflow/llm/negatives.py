"""Hard negatives for training embeddings, by a branch-and-bound vertical scan.

Vectors are stored in tiles, one row of values per dimension.  For each anchor a
tile's dimensions are read in the order of the anchor's largest values.  The
smallest and largest value of every dimension still to come bound what a row's
score can become, and rows that can't enter the result any more are dropped.
What is left at the end has its exact score.

All scores are inner products of whole numbers, so ties are real ties.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import bound_batches, stored

#: Rows of a tile, anchors compared with it in one task, dimensions read at a time.
TILE, ANCHORS, STEP = 8192, 1024, 8


def whole_vectors(table: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, vector) of the rows that take part: one row per id, with the
    floor of ``scale`` times each component."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = (table.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
            .select(F.col("vec_id").cast("long"), F.struct("label", vector.alias("vector")).alias("row")))
    exact = F.lit(float(1 << 53)) / F.greatest(F.size("vector"), F.lit(1))
    return (rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")
            .where(F.forall("vector", lambda x: x * x <= exact)))


def tiles(rows: DataFrame, size: int, extra: str = "") -> DataFrame:
    """Rows in tiles of about ``size`` and one vector length: (length, rows, values), with the values
    of one dimension after another."""
    label = rows.schema["label"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            lengths = whole.column("vector").value_lengths().to_numpy(zero_copy_only=False)
            for length in np.unique(lengths):
                batch = whole.take(pa.array(np.flatnonzero(lengths == length)))
                for lo in range(0, len(batch), 5 * size // 4):
                    part = batch.slice(lo, 5 * size // 4)
                    values = part.column("vector").flatten().to_numpy().reshape(len(part), length)
                    small = not length or np.abs(values).max() < 1 << 24
                    others = part.drop_columns(["vector"]).to_struct_array()
                    yield pa.RecordBatch.from_arrays([
                        pa.array([length], pa.int32()), pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), others),
                        pa.array([np.ascontiguousarray(values.T, np.float32 if small else np.float64).tobytes()], pa.binary())],
                        names=["length", "rows", "values"])

    parts = max(1, math.ceil(rows.count() / size))
    return rows.repartition(parts, "vec_id").mapInArrow(
        cut, f"length int, rows array<struct<vec_id: long, label: {label}{extra}>>, values binary")


class Tile:
    """A tile as arrays, with the bounds of each dimension."""

    def __init__(self, rows: list[dict], values: bytes, length: int):
        kind = np.float32 if len(values) == 4 * length * len(rows) else np.float64
        self.values = np.frombuffer(values, kind).reshape(length, len(rows)).astype(np.float64)
        self.ids = np.array([r["vec_id"] for r in rows], np.int64)
        self.labels = np.array([r["label"] for r in rows])
        self.low, self.high = self.values.min(axis=1), self.values.max(axis=1)

    def scan(self, anchor: np.ndarray, left: np.ndarray, keep: Callable) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``left`` that ``keep(least, most)`` never drops, with their scores."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.low, anchor * self.high])[:, order]
        to_come = [np.append(np.cumsum(side[::-1])[::-1], 0.0) for side in (ends.min(axis=0), ends.max(axis=0))]
        score = np.zeros(len(left))
        for at in range(0, len(order), STEP):
            read = order[at:at + STEP]
            rows = self.values[read]
            score += anchor[read] @ (rows if len(left) == rows.shape[1] else rows[:, left])
            done = min(at + STEP, len(order))
            stay = keep(score + to_come[0][done], score + to_come[1][done])
            left, score = left[stay], score[stay]
        return left, score


def top(values: np.ndarray, count: int) -> float:
    """The ``count``-th largest value, or minus infinity if there are fewer."""
    return np.partition(values, -count)[-count] if len(values) >= count else -np.inf


def best(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the highest scores; of equal ones the smallest ids."""
    return np.lexsort((ids, -scores))[:count]


def nearest_of_label(tile: Tile, row: dict, anchor: np.ndarray, count: int) -> Iterator[tuple]:
    """(0, vec_id, score) of the best rows of a tile with the anchor's label."""
    left = np.flatnonzero((tile.labels == row["label"]) & (tile.ids != row["vec_id"]))
    left, score = tile.scan(anchor, left, lambda least, most: most >= top(least, count))
    for i in best(tile.ids[left], score, count):
        yield 0, int(tile.ids[left[i]]), int(score[i])


def nearest_in_windows(tile: Tile, row: dict, anchor: np.ndarray, count: int) -> Iterator[tuple]:
    """(positive_score, vec_id, score) of the best rows of a tile with another label
    and a score inside each of the anchor's windows."""
    windows = [(w["positive_score"], w["low"], w["high"]) for w in row["windows"]]

    def keep(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        stay = np.zeros(len(least), bool)
        for _, low, high in windows:
            surely = least[(least >= low) & (most <= high)]
            stay |= (most >= max(low, top(surely, count))) & (least <= high)
        return stay

    left, score = tile.scan(anchor, np.flatnonzero(tile.labels != row["label"]), keep)
    for positive_score, low, high in windows:
        inside = np.flatnonzero((score >= low) & (score <= high))
        for i in inside[best(tile.ids[left[inside]], score[inside], count)]:
            yield positive_score, int(tile.ids[left[i]]), int(score[i])


def search(anchors: DataFrame, table: DataFrame, find: Callable, count: int) -> DataFrame:
    """(anchor_id, window, vec_id, score): the ``count`` best finds of each anchor's
    windows in all tiles of ``table``.

    Every tile meets every tile of anchors once.  Both are copied to slots, so that
    the pairs spread evenly however few anchors there are."""
    across, down = max(1, anchors.count()), max(1, table.count())

    def dealt(tiled: DataFrame, own: str, slots: int, other: str, copies: int) -> DataFrame:
        return tiled.select("*", F.pmod(F.xxhash64(F.col("rows")[0]["vec_id"]), F.lit(slots)).alias(own),
                            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))).alias(other))

    pairs = (dealt(table, "d", down, "a", across)
             .join(dealt(anchors, "a", across, "d", down).withColumnsRenamed({"rows": "anchors", "values": "anchor_values"}),
                   ["length", "a", "d"])
             .select("length", "rows", "values", "anchors", "anchor_values"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                tile = Tile(pair["rows"], pair["values"], pair["length"])
                values = Tile(pair["anchors"], pair["anchor_values"], pair["length"]).values.T
                found = [(row["vec_id"], *hit) for row, anchor in zip(pair["anchors"], values)
                         for hit in find(tile, row, anchor, count)]
                columns = list(zip(*found)) or [()] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 names=["anchor_id", "window", "vec_id", "score"])

    found = pairs.mapInArrow(scan, "anchor_id long, window long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(table: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
                        low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``table`` has vec_id, embedding and label; the condition ``anchors`` picks rows
    of it by these columns.  A score is the inner product with the anchor, each
    component being the floor of ``scale`` times its value.  An anchor's positives
    are the ``positives`` best other rows of its label.  For each, the ``negatives``
    best rows of other labels are returned whose score is from ``low`` to ``high``
    percent of the positive's.  Ties go to the smaller id.

    Rows with a null id, label or vector, or with a null or non-finite component,
    take no part; nor do components so large that scores were not exact.  Of rows
    with the same id, the smallest counts.  Vectors are compared with those of their
    own length.  Other columns are not read.
    """
    bound_batches(table.sparkSession)
    rows = stored(whole_vectors(table.select("vec_id", "label", "embedding"), scale), "whole-vectors")
    tiled = stored(tiles(rows, TILE), "vector-tiles")
    chosen = stored(rows.where(anchors), "anchors")
    near = search(stored(tiles(chosen, ANCHORS), "anchor-tiles"), tiled, nearest_of_label, positives)
    near = stored(near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")),
                  "positives")
    # The whole numbers n with low * p <= 100 * n <= high * p; there are none for a negative p.
    window = F.struct("positive_score", F.expr(f"({low} * positive_score + 99) div 100").alias("low"),
                      F.expr(f"({high} * positive_score) div 100").alias("high"))
    windows = (near.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id"))
               .agg(F.collect_set(window).alias("windows")))
    kind = ", windows: array<struct<positive_score: long, low: long, high: long>>"
    far = search(stored(tiles(chosen.join(windows, "vec_id"), ANCHORS, kind), "anchor-windows"), tiled, nearest_in_windows, negatives)
    return near.join(far.withColumnRenamed("window", "positive_score"), ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
