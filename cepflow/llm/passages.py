"""Passages repeated from earlier documents, by relative Lempel-Ziv parsing.

Documents are read in blocks.  The index of a block holds each of its phrases
(runs of ``length`` words, by 64-bit hash) with the first document that has it.
The block indexes are dealt out by phrase, and each phrase is looked up in all
of them, so every document is parsed against every block.  A document is then
cut greedily into factors: as many phrases in a row as an earlier document has.
At the end of a factor, the phrases across the boundary count only if they were
found themselves.

A phrase is sent once per block, however many of its documents hold it, so a
line that very many documents share doesn't gather in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import NOT_BLANK, bound_batches, hash_words, mix, text_bytes, word_bounds

#: Text bytes whose phrases are looked up in one task, and lookup parts at least.
PART_BYTES, LEAST_PARTS = 24 << 20, 32
FOUND = "doc_id long, phrases binary, sources binary"


def phrase_hashes(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The text number and hash of every phrase, in order."""
    starts, stops, first = word_bounds(data, ends, NOT_BLANK)
    words = hash_words(data, starts, stops, seed=8)
    owner = np.repeat(np.arange(len(ends) - 1), np.diff(first))
    many = max(0, len(words) - length + 1)
    hashes = np.zeros(many, np.uint64)
    for k in range(length):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += words[k:k + many]
    inside = owner[:many] == owner[length - 1:]
    return owner[:many][inside], mix(hashes[inside])


def earliest(phrases: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``phrases`` and ``docs`` sorted by phrase, and the smallest doc of each phrase."""
    order = np.argsort(phrases)
    phrases, docs = phrases[order], docs[order]
    starts = np.flatnonzero(np.r_[True, phrases[1:] != phrases[:-1]])
    smallest = np.minimum.reduceat(docs, starts)
    return phrases, docs, np.repeat(smallest, np.diff(np.r_[starts, len(phrases)]))


def by_document(phrases: np.ndarray, docs: np.ndarray, sources: np.ndarray) -> dict[str, pa.Array]:
    """One row per document with its phrases and their sources."""
    order = np.argsort(docs, kind="stable")
    phrases, docs, sources = phrases[order], docs[order], sources[order]
    starts = np.flatnonzero(np.r_[True, docs[1:] != docs[:-1]]) if len(docs) else np.zeros(0, int)
    cuts = (np.r_[starts, len(docs)] * 8).astype(np.int32)
    return {"doc_id": pa.array(docs[starts]), **{
        name: pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(cuts), pa.py_buffer(values.tobytes())])
        for name, values in (("phrases", phrases), ("sources", sources))}}


def index_blocks(docs: DataFrame, parts: int, length: int) -> DataFrame:
    """(part, doc_id, phrases, sources): for each block and part, its phrases with
    the first document of the block that has them, as (phrases, runs of docs);
    and, with part -1, what later documents of the same block repeat."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch.column(0), np.int64)
            owner, hashes = phrase_hashes(*text_bytes(batch.column(1)), length)
            if not len(hashes):
                continue
            phrases, own, first = earliest(hashes, ids[owner])
            later = own > first
            rows = by_document(phrases[later], own[later], first[later])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows["doc_id"]), -1, np.int32)), *rows.values()], names=names)
            once = np.r_[True, phrases[1:] != phrases[:-1]]
            phrases, first = phrases[once], first[once]
            # Sorted phrases fall into parts by value; within a part they go by document.
            part = (phrases >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
            cuts = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
            for k in np.flatnonzero(np.diff(cuts)):
                here = slice(cuts[k], cuts[k + 1])
                order = np.argsort(first[here], kind="stable")
                found, counts = np.unique(first[here], return_counts=True)
                runs = found.tobytes() + counts.astype(np.int32).tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([None], pa.int64()), pa.array(
                    [phrases[here][order].tobytes()]), pa.array([runs])], names=names)

    names = ["part", "doc_id", "phrases", "sources"]
    return docs.mapInArrow(index, f"part int, {FOUND}")


def look_up(block_indexes: pa.Table) -> pa.Table:
    """Phrases of one part that an earlier document of any block has."""
    phrases, docs = [], []
    for words, runs in zip(block_indexes["phrases"].to_pylist(), block_indexes["sources"].to_pylist()):
        many = len(runs) // 12
        phrases.append(np.frombuffer(words, np.uint64))
        docs.append(np.repeat(np.frombuffer(runs, np.int64, many), np.frombuffer(runs, np.int32, many, 8 * many)))
    found, own, first = earliest(np.concatenate(phrases), np.concatenate(docs))
    later = own > first
    return pa.table(by_document(found[later], own[later], first[later]))


def factors(at: np.ndarray, sources: np.ndarray, length: int) -> list[dict[str, int]]:
    """Runs of phrases in a row from one source, as spans of words."""
    if not len(at):
        return []
    begin = np.flatnonzero(np.r_[True, (np.diff(at) != 1) | (np.diff(sources) != 0)])
    end = np.r_[begin[1:], len(at)] - 1
    return [{"start": int(a), "stop": int(b) + length, "source": int(s)}
            for a, b, s in zip(at[begin], at[end], sources[begin])]


def remove_repeats(docs: DataFrame, length: int = 13) -> DataFrame:
    """(doc_id, n_words, n_removed, factors, kept_text) of every row of (doc_id, text).

    Removed is every word inside a run of ``length`` words that also stands in a
    document with a smaller id; runs are judged on the texts as given.
    ``factors`` lists the copied spans (start, stop, source).  The kept words are
    joined by single spaces.  Rows of one id count as one document.  A row without an
    id is neither source nor copy and keeps its words; a null text has none.
    Other columns are not read.
    """
    bound_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    named = docs.where(F.col("doc_id").isNotNull())
    total = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(LEAST_PARTS, math.ceil(total / PART_BYTES))
    indexes = index_blocks(named, parts, length)
    across = (indexes.where("part >= 0").groupBy("part").applyInArrow(look_up, FOUND))
    within = indexes.where("part < 0").drop("part")
    found = (across.unionByName(within).groupBy(F.col("doc_id").alias("_id"))
             .agg(F.collect_list("phrases").alias("phrases"), F.collect_list("sources").alias("sources")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = text_bytes(batch.column(1))
            owner, hashes = phrase_hashes(data, ends, length)
            bounds = np.searchsorted(owner, np.arange(len(batch) + 1))
            rows = []
            for i in range(len(batch)):
                words = data[ends[i]:ends[i + 1]].tobytes().split()
                kept, spans = np.ones(len(words), bool), []
                if (known := batch.column(2)[i].as_py()):
                    sources = np.frombuffer(b"".join(batch.column(3)[i].as_py()), np.int64)
                    known = np.frombuffer(b"".join(known), np.uint64)
                    order = np.lexsort((sources, known))
                    known, sources = known[order], sources[order]
                    own = hashes[bounds[i]:bounds[i + 1]]
                    place = np.minimum(np.searchsorted(known, own), len(known) - 1)
                    at = np.flatnonzero(known[place] == own)
                    spans = factors(at, sources[place[at]], length)
                    for span in spans:
                        kept[span["start"]:span["stop"]] = False
                left = b" ".join(w for w, k in zip(words, kept) if k) if spans else b" ".join(words)
                rows.append({"doc_id": batch.column(0)[i].as_py(), "n_words": len(words), "factors": spans,
                             "n_removed": int((~kept).sum()), "kept_text": left.decode()})
            yield pa.RecordBatch.from_pylist(rows, schema)

    span = pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("source", pa.int64())])
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                        ("factors", pa.list_(span)), ("kept_text", pa.string())])
    return (docs.join(found, docs["doc_id"] == found["_id"], "left").select("doc_id", "text", "phrases", "sources")
            .mapInArrow(cut, "doc_id long, n_words long, n_removed long, "
                             "factors array<struct<start: int, stop: int, source: bigint>>, kept_text string"))
