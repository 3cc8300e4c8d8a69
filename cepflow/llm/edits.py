"""Fingerprints of whole texts that stay close when a text is edited.

All texts take the same random walk: at every step a byte is repeated or the next
one is read, as a table shared by all texts says for this byte and step.  After an
insertion or deletion two walks soon fall into step again, so texts a few edits
apart agree at most steps: edit distance has become Hamming distance.

A fingerprint samples these steps.  Each of its digits hashes the text around one
step, drawn evenly from all steps in a way that depends on the walk's length alone
and rarely changes with it.  Some digits together form a band; texts that share a
band are candidates, and their whole fingerprints decide.  With more bands than
digits may differ, no pair is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from .common import bound_batches, mix, stored, text_bytes
from .components import connected_components

#: Digits of a fingerprint, bytes that a digit looks at, bands and digits of a band.
DIGITS, AROUND, BANDS, BAND = 128, 8, 8, 6
#: Fingerprints of a band that are paired at most, and rows of a block in larger bands.
CROWD, BLOCK = 32, 512
#: Steps after which the table of the walk starts anew.
PERIOD = 256
#: Bytes walked at a time, to bound memory.
_STRETCH = 1 << 20


def walk_table(seed: int = 7) -> list[bytes]:
    """Per byte, the step (modulo PERIOD) after the last one that stays on it, from
    the step at which it is reached.  A step moves on with even chance."""
    moves = np.random.default_rng(seed).random((256, PERIOD)) < 0.5
    moves[:, 0] |= ~moves.any(axis=1)
    rows = []
    for row in moves:
        ahead = np.concatenate([row, row])
        rows.append(bytes((int(np.argmax(ahead[at:])) + at + 1) % PERIOD for at in range(PERIOD)))
    return rows


def sampled_steps(seed: int = 7, longest: int = 1 << 48) -> np.ndarray:
    """Per digit, its steps in rising order.  For a walk of any length, the last step
    inside it is drawn evenly from the walk: a longer walk keeps a digit's step, or
    moves it to one of the new steps, each with its fair chance."""
    draw = np.random.default_rng(seed)
    steps = []
    for _ in range(DIGITS):
        own = [0]
        while own[-1] < longest:
            own.append(int((own[-1] + 1) / max(draw.random(), 1e-4)))
        steps.append(own)
    table = np.full((DIGITS, max(map(len, steps))), np.iinfo(np.int64).max)
    for row, own in zip(table, steps):
        row[:len(own)] = own
    return table


def walk(text: bytes, table: list[bytes]) -> Iterator[np.ndarray]:
    """For stretches of the text, how many steps the walk stays on each byte."""
    step = 0
    for lo in range(0, len(text), _STRETCH):
        before = step
        steps = np.array([step := table[byte][step] for byte in text[lo:lo + _STRETCH]], np.int16)
        yield np.where(stay := np.diff(steps, prepend=np.int16(before)) % PERIOD, stay, PERIOD)


def fingerprint(text: bytes, table: list[bytes], steps: np.ndarray) -> bytes:
    """The fingerprint of a text, two digits a byte; all zero if it is empty."""
    if not text:
        return bytes(DIGITS // 2)
    stretches = [stay.astype(np.uint16) for stay in walk(text, table)]
    length = sum(int(stay.sum(dtype=np.int64)) for stay in stretches)
    wanted = steps[np.arange(DIGITS), (steps < length).sum(axis=1) - 1]
    places, walked = np.zeros(DIGITS, np.int64), 0
    for number, stay in enumerate(stretches):
        ends = walked + np.cumsum(stay, dtype=np.int64)
        here = (wanted >= walked) & (wanted < ends[-1])
        places[here] = number * _STRETCH + np.searchsorted(ends, wanted[here], "right")
        walked = ends[-1]
    padded = np.frombuffer(text + bytes(AROUND), np.uint8)
    around = padded[places[:, None] + np.arange(AROUND)].copy().view("<u8")[:, 0]
    digits = (mix(around + np.uint64(1)) >> np.uint64(60)).astype(np.uint8)
    return (digits[::2] << 4 | digits[1::2]).tobytes()


def fingerprinter(columns: dict[str, str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function over Arrow batches that puts the fingerprint of each text column of
    ``columns`` (text column to new column) in place of the text, after the others."""
    table, steps = walk_table(), sampled_steps()

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for name in columns:
                data, ends = text_bytes(batch.column(name))
                prints = [fingerprint(data[a:b].tobytes(), table, steps) for a, b in zip(ends[:-1], ends[1:])]
                found.append(pa.array(prints, pa.binary()))
            others = batch.drop_columns(list(columns))
            yield pa.RecordBatch.from_arrays([*others.columns, *found], names=[*others.schema.names, *columns.values()])

    return compute


def with_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` with the fingerprints of ``columns``, as ``fingerprinter`` makes them.

    A null text counts as empty.  Repeated rows and null ids stay as they are."""
    bound_batches(docs.sparkSession)
    others = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name not in columns]
    return docs.mapInArrow(fingerprinter(columns), ", ".join([*others, *(f"`{c}` binary" for c in columns.values())]))


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Likeness of two fingerprints: the share of equal digits, less what chance
    gives; 1 for equal texts, about 0 for unrelated ones, null without a partner."""
    known = a.notna() & b.notna()
    sides = [np.frombuffer(b"".join(side[known]), np.uint8).reshape(-1, DIGITS // 2) for side in (a, b)]
    differ = sides[0] ^ sides[1]
    equal = ((differ & 15 == 0).sum(axis=1) + (differ >> 4 == 0).sum(axis=1)) / DIGITS
    found = pd.Series(np.nan, a.index)
    found[known] = np.maximum(0.0, (equal - 1 / 16) / (15 / 16))
    return found.astype(object).where(known, None)


def groups_linked_in_block(most: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A function over the rows (first, fingerprint, root) of a block that links (a, b)
    the roots of fingerprints in which at most ``most`` digits differ, one of them from
    the rows marked ``first``, the other from the rest.

    Groups that are linked already count as one, so there are no more links than rows."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        prints = np.frombuffer(b"".join(rows["fingerprint"]), np.uint64).reshape(-1, DIGITS // 16)
        first, roots = rows["first"].to_numpy(bool), rows["root"].to_numpy()
        others, groups, links = prints[~first], roots[~first], []
        for one, root in zip(prints[first], roots[first]):
            differ = others ^ one
            differ |= differ >> np.uint64(2)
            differ |= differ >> np.uint64(1)  # the lowest bit of a digit says whether it differs
            near = np.bitwise_count(differ & np.uint64(0x1111111111111111)).sum(axis=1) <= most
            found = np.unique(groups[near])
            links += [(root, group) for group in found if group != root]
            if len(found) > 1:
                groups[np.isin(groups, found)] = found[0]
        return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)

    return compare


def links_in_crowds(crowded: DataFrame, grouped: DataFrame, most: int) -> DataFrame:
    """(a, b): links between the groups of (key, node, first) that share a key.  Rows
    marked ``first`` are compared with all rows of their key, a block of each at a time."""
    def blocks(rows: str) -> Column:
        return F.ceil(F.col(rows) / BLOCK)

    counts = crowded.groupBy("key").agg(F.count_if("first").alias("firsts"), F.count("*").alias("all")).where("firsts > 0")
    rows = crowded.join(counts, "key").join(grouped.select("node", "fingerprint", "root"), "node")
    own, other = (F.pmod("node", blocks(side)) for side in ("firsts", "all"))

    def every(side: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), blocks(side) - 1))

    left = rows.where("first").select("key", own.alias("i"), every("all").alias("j"), F.lit(True).alias("first"), "fingerprint", "root")
    right = rows.select("key", every("firsts").alias("i"), other.alias("j"), F.lit(False).alias("first"), "fingerprint", "root")
    return left.unionByName(right).groupBy("key", "i", "j").applyInPandas(groups_linked_in_block(most), "a long, b long")


def links_between_groups(grouped: DataFrame, least: float) -> DataFrame:
    """(a, b): links that join all groups of (node, fingerprint, root) in which some
    fingerprints have a likeness of at least ``least``.

    Such fingerprints differ in few digits.  Cut into one band more than that, they
    have a band in common, so no link is missed.  In a band, members of the largest
    group there are only compared with those of others, never among themselves.  The
    few members of most bands are paired; those of crowded ones, where pairs would be
    too many rows, are compared in blocks."""
    most = int(DIGITS * 15 / 16 * (1 - least) + 1e-9)
    bands = min(DIGITS, most + 1)
    cuts = [DIGITS * k // bands for k in range(bands + 1)]
    digits = F.hex("fingerprint")
    keys = F.array(*(F.hash(F.lit(k), F.substring(digits, lo + 1, hi - lo)) for k, (lo, hi) in enumerate(zip(cuts, cuts[1:]))))
    sizes = grouped.groupBy("root").agg(F.least(F.count("*"), F.lit((1 << 15) - 1)).alias("size")).where("size > 1")
    # Groups by size, then by root; single fingerprints come first.
    weight = F.when(F.col("size").isNotNull(), F.shiftleft("size", 48).bitwiseOR(F.col("root").bitwiseAND(F.lit((1 << 48) - 1))))
    members = (grouped.join(sizes, "root", "left").select("node", F.coalesce(weight, F.lit(0)).alias("weight"), F.explode(keys).alias("key")))
    same = Window.partitionBy("key")
    members = members.withColumn("top", F.max("weight").over(same)).withColumn("members", F.count("*").over(same))
    first = F.expr("weight < top OR top = 0")
    crowded = stored(members.where(F.col("members") > CROWD).select("key", "node", first.alias("first")), "crowded-bands")
    members = members.where(F.col("members") <= CROWD)
    small = members.where(first).select("key", "node", "weight")
    others = members.select("key", F.col("node").alias("other"), F.col("weight").alias("other_weight"))
    pairs = stored(small.join(others, "key").where("weight < other_weight OR (other_weight = 0 AND weight = 0 AND node < other)")
                   .select("node", "other").distinct(), "candidates")
    links = (pairs.join(grouped.select("node", "fingerprint", F.col("root").alias("a")), "node")
             .join(grouped.select(F.col("node").alias("other"), F.col("fingerprint").alias("other_print"), F.col("root").alias("b")), "other")
             .where(likeness("fingerprint", "other_print") >= least).select("a", "b"))
    return links.unionByName(links_in_crowds(crowded, grouped, most))


def near_copies(prints: DataFrame, least: float = 0.8) -> DataFrame:
    """(fingerprint, component_id) of every distinct fingerprint of (doc_id, fingerprint).

    Fingerprints are linked at a likeness of ``least``.  First, all that agree in a
    band are compared with one of them, another one in every band: this joins most of
    a large group without making pairs.  Then the links between the groups found so
    far are searched for completely.  ``component_id`` is the smallest id reachable
    over links.  Rows with a null id get a component but never name one.
    """
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
                   .withColumn("node", F.xxhash64("fingerprint")), "distinct-fingerprints")
    digits = F.hex("fingerprint")
    keys = F.array(*(F.xxhash64(F.lit(k), F.substring(digits, 1 + k * BAND, BAND)) for k in range(BANDS)))
    members = nodes.select("node", F.explode(keys).alias("key"))
    leaders = (members.groupBy("key").agg(F.count("*").alias("members"), F.min_by("node", F.xxhash64("node", "key")).alias("leader"))
               .where("members > 1").select("key", "leader"))
    pairs = stored(members.join(leaders, "key").where("node != leader").select("node", "leader").distinct(), "candidates")
    texts = nodes.select("node", "fingerprint")
    links = (pairs.join(texts, "node").join(texts.toDF("leader", "other"), "leader")
             .where(likeness("fingerprint", "other") >= least).select(F.col("node").alias("a"), F.col("leader").alias("b")))
    grouped = stored(nodes.join(connected_components(links), "node", "left").withColumn("root", F.coalesce("root", "node")), "first-groups")
    joined = connected_components(links_between_groups(grouped, least)).toDF("root", "whole")
    merged = grouped.join(joined, "root", "left").withColumn("whole", F.coalesce("whole", "root"))
    smallest = merged.groupBy("whole").agg(F.min("first_id").alias("component_id"))
    return merged.join(smallest, "whole").select("fingerprint", "component_id")
