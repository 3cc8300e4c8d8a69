"""SimHash fingerprints and near-duplicate groups by multi-index hashing.

Two fingerprints at most ``distance`` bits apart agree nearly in one of their
segments.  Each segment value is a table key; a fingerprint looks up the keys
in a small Hamming ball around its own segment values, and every match is
checked by the distance of the whole fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import LOWER, bound_batches, stored, text_bytes
from .components import connected_components

#: Shingles hashed at a time; longer texts are summed up piece by piece.
_STEP = 200_000
#: Fingerprints of one table key beyond which the key is refined.
CROWDED = 256


def fingerprint(text: bytes, words: int, seed: int) -> int:
    """The SimHash of a lower-cased text: a bit is 1 if more than half of the
    hashes of its word shingles have it.  No words give 0."""
    parts = text.split()
    if not parts:
        return 0
    if len(parts) < words:
        parts, words = [b" ".join(parts)], 1
    n = len(parts) - words + 1
    digest, join = xxhash.xxh64_intdigest, b" ".join
    ones = np.zeros(64, np.int64)
    for lo in range(0, n, _STEP):
        hi = min(n, lo + _STEP)
        shifted = [parts[lo + k:hi + k] for k in range(words)]
        hashes = np.array([digest(s, seed) for s in map(join, zip(*shifted))], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = 3, seed: int = 42) -> DataFrame:
    """(doc_id, fingerprint) of every row; the fingerprint is a signed long."""
    bound_batches(docs.sparkSession)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = text_bytes(batch.column(1))
            values = [fingerprint(LOWER[data[a:b]].tobytes(), words, seed)
                      for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())],
                                             names=["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(compute, f"doc_id {kind}, fingerprint long")


def segment(fp: Column, k: int, segments: int) -> Column:
    """Segment ``k`` of a fingerprint cut into equal segments, from the low end."""
    low, high = 64 * k // segments, 64 * (k + 1) // segments
    return F.shiftrightunsigned(fp, low).bitwiseAND(F.lit((1 << (high - low)) - 1))


def linked_fingerprints(distinct: DataFrame, distance: int = 2) -> DataFrame:
    """Pairs (a, b) of ``distinct.fingerprint`` that differ in at most ``distance``
    bits, each at least once.

    With two segments, a pair within ``distance`` is within ``distance // 2`` bits
    in one of them.  Of two segment values one bit apart, one has a 0 where the
    other has a 1, so it is enough that the one with the 0 looks up the other.

    Where many fingerprints share a segment value, the key also takes one of
    ``distance + 1`` parts of the other segment: one of these parts is equal.
    """
    if not 0 <= distance <= 3:
        raise ValueError("distance must be from 0 to 3")
    fp, near = F.col("fingerprint"), distance // 2

    def half(k: int) -> Column:
        return segment(fp, k, 2)

    homes = distinct.select("fingerprint", F.inline(F.array(*(
        F.struct(F.lit(k).alias("segment"), half(k).alias("value"), half(1 - k).alias("rest"))
        for k in (0, 1)))))
    crowded = stored(homes.groupBy("segment", "value").count().where(F.col("count") > CROWDED)
                     .select("segment", "value"), "crowded-segments")

    def parts(rest: Column) -> Column:
        cuts = [32 * i // (distance + 1) for i in range(distance + 2)]
        return F.array(*(F.shiftright(rest, lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1)) * 8 + i
                         for i, (lo, hi) in enumerate(zip(cuts, cuts[1:]))))

    def refined(keys: DataFrame) -> DataFrame:
        marked = keys.join(crowded.withColumn("many", F.lit(True)), ["segment", "value"], "left")
        part = F.when(F.col("many"), parts(F.col("rest"))).otherwise(F.array(F.lit(-1).cast("long")))
        return marked.select("fingerprint", "segment", "value", F.explode(part).alias("part"))

    flips = F.filter(F.expr("transform(sequence(0, 31), i -> shiftleft(1L, i))"),
                     lambda bit: F.col("value").bitwiseAND(bit) == 0)
    ball = F.array(F.col("value"))
    if near:
        ball = F.concat(ball, F.transform(flips, lambda bit: F.col("value") + bit))
    probes = homes.select("fingerprint", "segment", F.explode(ball).alias("value"), "rest")
    table = refined(homes).withColumnRenamed("fingerprint", "b")
    a, b = F.col("fingerprint"), F.col("b")
    return (refined(probes).join(table, ["segment", "value", "part"])
            .where((a != b) & (F.bit_count(a.bitwiseXOR(b)) <= distance))
            .select(a.alias("a"), "b"))


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 2, seed: int = 42) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Documents are linked if their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest id reachable over links.  Equal
    fingerprints are joined to one node first, so large groups of copies make
    no pairs.  A null or blank text has fingerprint 0 and links like any other;
    rows with a null id get a component but never name one.  Other columns are
    not read.
    """
    prints = stored(fingerprints(docs, words, seed), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    links = linked_fingerprints(nodes.select("fingerprint"), distance)
    groups = connected_components(links).withColumnRenamed("node", "fingerprint")
    merged = nodes.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = merged.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = stored(merged.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint-groups")
    return prints.join(component, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one(docs: DataFrame, words: int = 3, distance: int = 2, seed: int = 42) -> DataFrame:
    """``docs`` without near-duplicates: of each group the row with the smallest
    id stays.

    Rows without an id come last, and equal ids are told apart by a hash of the
    text; of rows that repeat both, one stays.  Null and blank texts form one group.
    Other columns come out unchanged, whatever their names.  The three columns that
    name a row are never null, so that both steps at the end use one shuffle.
    """
    name = {"unnamed": F.col("doc_id").isNull(),
            "id": F.coalesce("doc_id", F.lit(0).cast(docs.schema["doc_id"].dataType)),
            "text_hash": F.xxhash64("text")}
    named = [column.alias(part) for part, column in name.items()]
    groups = near_duplicates(docs.select(F.struct(*named).alias("doc_id"), "text"), words, distance, seed)
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id.*").distinct()
    return (docs.select(F.struct("*").alias("row"), *named).join(kept, list(name), "left_semi")
            .dropDuplicates(list(name)).select("row.*"))
