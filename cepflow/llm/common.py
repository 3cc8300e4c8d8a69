"""Shared helpers: tables written between steps, Arrow batch bounds, and
vectorised word hashing over Arrow string columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_folder

BATCH_BYTES = 16 << 20
#: Space, tab, LF, VT, FF, CR: the bytes between words.
BLANKS = b"\x20\x09\x0a\x0b\x0c\x0d"
#: The same set for Spark's regular expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_PIECE = 1 << 21
_LONG_WORD = 256


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared scratch folder and read it back.

    Later steps then start from files that outlive any executor, are not
    computed twice, and have a known size, from which Spark chooses between a
    broadcast and a shuffle join.
    """
    path = scratch_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bound_batches(spark: SparkSession) -> None:
    """Bound the Arrow batches sent to Python by bytes, not only by rows, so
    that long texts don't add up; a lower setting of the session stays."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if int(spark.conf.get(key).rstrip("bB")) > BATCH_BYTES:
        spark.conf.set(key, str(BATCH_BYTES))


def byte_table(members: bytes | range) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


#: Byte tables for the two kinds of words used here.
NOT_BLANK = ~byte_table(BLANKS)
LETTER_OR_DIGIT = byte_table(
    b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and the n + 1 offsets between
    them; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[ends[0]:ends[-1]], ends - ends[0]


def word_bounds(data: np.ndarray, ends: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start and end byte of every word, and the first word of each text (n + 1
    numbers).  A word is a run of ``letters`` inside one text."""
    inside = letters[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    inner = ends[1:-1][(ends[1:-1] > 0) & (ends[1:-1] < len(data))]
    first[inner] = inside[inner]
    last[inner - 1] = inside[inner - 1]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, stops, np.searchsorted(starts, ends)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit word (in place)."""
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def hash_words(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each word, taking eight bytes a step."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    masks = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
    left = stops - starts
    h = mix(left.astype(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % (1 << 64)))
    for i in np.flatnonzero(left > _LONG_WORD):
        h[i] = xxhash.xxh64_intdigest(data[starts[i]:stops[i]].tobytes(), seed)
    live = np.flatnonzero(left <= _LONG_WORD)
    at = 0
    while len(live):
        rest = left[live] - at
        h[live] = mix(h[live] * np.uint64(0x9E3779B97F4A7C15)
                      + (eights[starts[live] + at] & masks[np.minimum(rest, 8)]))
        live = live[rest > 8]
        at += 8
    return h


def text_pieces(data: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about two million bytes, to bound memory."""
    lo = 0
    while lo < len(ends) - 1:
        hi = max(lo + 1, int(np.searchsorted(ends, ends[lo] + _PIECE, "right")) - 1)
        yield lo, hi
        lo = hi


def labelled_ids(docs: DataFrame, labels: DataFrame, column: str, most: int) -> DataFrame:
    """(doc_id, label) of at most ``most`` of ``docs`` that have a label, picked by a
    hash of their id.  Contradicting labels of one id count as the smallest."""
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(column).isNotNull())
             .groupBy("doc_id").agg(F.min(column).cast("int").alias("label"))
             .join(docs.select("doc_id"), "doc_id", "left_semi"))
    return stored(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most), "labelled-ids")


def held_out(fold: int = 2, folds: int = 4) -> Column:
    """Whether ``doc_id`` belongs to the fold kept for testing."""
    text = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % folds == fold
