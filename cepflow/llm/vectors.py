"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors are rotated to their principal dimensions and sorted by the cells
of a grid, one link distance wide, over the leading ones.  The sequence is cut
into blocks.  Starting from the whole sequence, pairs of intervals are split
into smaller intervals, and pairs whose bounding boxes lie further apart than
the link distance are skipped.  What is left is compared exactly, block against
block, in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import bound_batches, stored
from .components import connected_components

#: Vectors of a block, intervals that an interval is split into, grid dimensions.
BLOCK, FAN_OUT, LEADING = 2048, 8, 6
#: Vectors from which the rotation is fitted.  It changes the order, never the result.
SAMPLE = 10_000


def usable(vector: str) -> Column:
    """Whether a vector has only finite components, and not only zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(column: pa.Array, length: int) -> np.ndarray:
    rows = np.asarray(column.flatten(), np.float64).reshape(-1, length)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def leading_dimensions(classes: DataFrame, length: int) -> np.ndarray:
    """The principal directions of a bounded sample, as columns; short vectors have
    fewer, and columns of zeros make up the number."""
    share = min(1.0, SAMPLE / max(1, classes.count()))
    picked = F.pmod(F.xxhash64("key"), F.lit(1 << 20)) < math.ceil(share * (1 << 20))
    sample = np.array([r[0] for r in classes.where(picked).select("vector").collect()], np.float64)
    sample = sample.reshape(-1, length)
    sample /= np.abs(sample).max(axis=1, keepdims=True)
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    axes = np.linalg.eigh(np.cov(sample.T).reshape(length, length) if len(sample) > 1 else np.eye(length))[1][:, ::-1][:, :LEADING]
    return np.pad(axes, ((0, 0), (0, LEADING - axes.shape[1])))


def sorted_blocks(classes: DataFrame, length: int, reach: float) -> DataFrame:
    """Blocks of the sequence in grid order: (block, keys, copies, vectors, low, high)."""
    axes = leading_dimensions(classes, length)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = unit_rows(batch.column(2), length) @ axes
            lists = [pa.array(list(x), kind) for x, kind in
                     ((np.floor(at / reach).astype(np.int32), pa.list_(pa.int32())), (at, pa.list_(pa.float64())))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *lists],
                                             names=["key", "copies", "vector", "cell", "place"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            for lo in range(0, len(batch), BLOCK):
                rows = batch.slice(lo, BLOCK)
                at = np.array(rows.column(4).to_pylist())
                yield pa.RecordBatch.from_pylist([{
                    "block": part << 32 | number,
                    "keys": np.asarray(rows.column(0), np.int64).tobytes(),
                    "copies": np.asarray(rows.column(1), np.int64).tobytes(),
                    "vectors": unit_rows(rows.column(2), length).tobytes(),
                    "low": at.min(axis=0).tolist(), "high": at.max(axis=0).tolist()}])
                number += 1

    kind = classes.schema["vector"].dataType.simpleString()
    located = classes.select("key", "copies", "vector").mapInArrow(
        locate, f"key long, copies long, vector {kind}, cell array<int>, place array<double>")
    order = ["cell", "place", "key"]
    parts = max(1, math.ceil(classes.count() / (4 * BLOCK)))
    return (located.repartitionByRange(parts, *order).sortWithinPartitions(*order)
            .mapInArrow(cut, "block long, keys binary, copies binary, vectors binary, "
                             "low array<double>, high array<double>"))


def close_blocks(boxes: DataFrame, count: int, reach: float) -> DataFrame:
    """Pairs (a, b) of block numbers, a <= b, whose boxes lie within ``reach``.
    ``boxes`` has (number, low, high) for each of the ``count`` blocks in order."""
    levels = max(1, math.ceil(math.log(max(count, 2), FAN_OUT)))
    pairs = boxes.sparkSession.range(1).select(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))

    def bound(column: str, pick) -> list[Column]:
        return [pick(F.col(column)[k]).alias(f"{column}{k}") for k in range(LEADING)]

    gap = sum((F.pow(F.greatest(F.col(f"x.low{k}") - F.col(f"y.high{k}"),
                                F.col(f"y.low{k}") - F.col(f"x.high{k}"), F.lit(0.0)), 2)
               for k in range(LEADING)), F.lit(0.0))
    for level in range(levels - 1, -1, -1):
        nodes = (boxes.groupBy(F.floor(F.col("number") / FAN_OUT ** level).alias("node"))
                 .agg(*bound("low", F.min), *bound("high", F.max)))
        children = F.sequence(F.lit(0), F.lit(FAN_OUT - 1))
        split = (pairs.withColumn("i", F.explode(children)).withColumn("j", F.explode(children))
                 .select((F.col("a") * FAN_OUT + F.col("i")).alias("a"), (F.col("b") * FAN_OUT + F.col("j")).alias("b"))
                 .where("a <= b"))
        pairs = (split.alias("p").join(nodes.alias("x"), F.col("p.a") == F.col("x.node"))
                 .join(nodes.alias("y"), F.col("p.b") == F.col("y.node"))
                 .where(gap <= (reach + 1e-9) ** 2).select("a", "b"))
    return pairs


def compare(batches: Iterator[pa.RecordBatch], length: int, cosine: float) -> Iterator[pa.RecordBatch]:
    """For each vector linked within a pair of blocks: the copies that it links
    to there, and one member of its group there."""
    for batch in batches:
        for row in batch.to_pylist():
            keys, copies, vectors = ([np.frombuffer(row[f"{side}_{name}"], kind) for side in "ab"]
                                     for name, kind in (("keys", np.int64), ("copies", np.int64), ("vectors", np.float64)))
            i, j = np.nonzero(vectors[0].reshape(-1, length) @ vectors[1].reshape(-1, length).T >= cosine)
            label = keys[0].copy()
            other = np.full(len(keys[1]), np.iinfo(np.int64).max)
            while len(i):
                before = label.copy()
                np.minimum.at(other, j, label[i])
                np.minimum.at(label, i, other[j])
                if (label == before).all():
                    break
            sides = [(0, i, copies[1][j], label)]
            if row["a"] != row["b"]:
                sides.append((1, j, copies[0][i], other))
            for side, index, found, group in sides:
                linked = np.unique(index)
                links = np.bincount(index, found, len(keys[side]))[linked].astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[side][linked]), pa.array(links), pa.array(group[linked])],
                    names=["key", "links", "member"])


def linked_vectors(classes: DataFrame, length: int, cosine: float) -> DataFrame:
    """(key, links, member) of ``compare`` for distinct vectors of one length."""
    reach = math.sqrt(max(0.0, 2 - 2 * cosine))
    blocks = stored(sorted_blocks(classes, length, reach), "vector-blocks")
    in_order = Window.orderBy("block")  # one small row for thousands of vectors
    numbers = stored(blocks.select("block", (F.row_number().over(in_order) - 1).cast("long").alias("number")),
                     "block-numbers")
    numbered = stored(blocks.join(numbers, "block").drop("block"), "numbered-blocks")
    pairs = close_blocks(numbered.select("number", "low", "high"), numbers.count(), reach)

    # Each block gets the numbers of its partners.  Every file of blocks then meets every other
    # one where they are stored, so no vector is shuffled once for each pair.
    partners = stored(pairs, "block-pairs").groupBy("a").agg(F.collect_list("b").alias("partners"))

    def side(name: str) -> DataFrame:
        return numbered.select(F.col("number").alias(name), *(F.col(c).alias(f"{name}_{c}") for c in ("keys", "copies", "vectors")))

    first = stored(side("a").join(partners, "a"), "blocks-with-partners")
    met = first.crossJoin(side("b")).where(F.array_contains("partners", F.col("b"))).drop("partners")
    return stored(met.mapInArrow(lambda batches: compare(batches, length, cosine), "key long, links long, member long"), "vector-links")


def near_duplicate_vectors(table: DataFrame, cosine: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of (vec_id, embedding).

    Rows are linked at a cosine of at least ``cosine`` (above 0).  Equal vectors are
    joined to one class first and counted by their number.  Vectors are compared
    with those of their own length, one length after the other.  A vector that is
    null or all zeros, or holds a null or non-finite component, links with
    nothing.  Rows with a null id are counted as links but never name a
    component.  Other columns are not read.
    """
    bound_batches(table.sparkSession)
    rows = table.select("vec_id", F.when(usable("embedding"), F.col("embedding")).alias("vector"))
    rows = rows.withColumn("key", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    classes = stored(rows.where("key IS NOT NULL").groupBy("key", "vector")
                     .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
                     .withColumn("length", F.size("vector")), "vector-classes")
    shared = classes.groupBy("length").agg(F.sum("copies").alias("n")).where("n > 1").orderBy("length")
    lengths = [r["length"] for r in shared.collect()] or [1]
    found = reduce(DataFrame.unionByName, (linked_vectors(classes.where(F.col("length") == n), n, cosine) for n in lengths))
    groups = connected_components(found.select(F.col("key").alias("a"), F.col("member").alias("b")))
    links = found.groupBy("key").agg((F.sum("links") - 1).alias("n_links"))
    nodes = (classes.select("key", "first_id").join(links, "key", "left")
             .join(groups.withColumnRenamed("node", "key"), "key", "left")
             .withColumn("root", F.coalesce("root", "key")))
    smallest = nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    answer = stored(nodes.join(smallest, "root").select("key", "n_links", "component_id"), "vector-groups")
    return (rows.join(answer, "key", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
