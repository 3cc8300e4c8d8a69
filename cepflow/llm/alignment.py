"""Which tokens of two tokenizers cover the same text.

Both token rows of a document are laid over its bytes.  ``merge_asof`` gives
each token start the token of the other side that covers it; both directions
together are all overlapping pairs.  Where tokens of both sides end at the same
byte, a group ends: groups are the smallest stretches that both sides can
translate into each other.

Texts are cut at single spaces, where neither tokenizer lets a token run on, and
each distinct part is encoded once per Python worker.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import bounded_broadcast
from .common import bound_batches, stored, text_bytes, text_pieces
from .tokens import PATTERN, SINGLE_SPACE, byte_letters

#: Distinct parts that a worker remembers before it starts anew.
REMEMBERED = 300_000
_SEPARATORS = pa.array([",", "|", ";", ""], pa.large_string())


def byte_level_encoder(spec: str) -> tuple[Callable, list[bytes]]:
    """An encoder of texts with one space put before each, from a byte-level BPE
    file, and the bytes of every token.  Special strings are plain text."""
    from tiktoken import Encoding

    letters = byte_letters()
    file = json.loads(spec)
    special = {token["content"] for token in file["added_tokens"]}
    ranks = {bytes(letters[c] for c in name): i for name, i in file["model"]["vocab"].items() if name not in special}
    model = Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    pieces = [b""] * (max(ranks.values()) + 1)
    for piece, i in ranks.items():
        pieces[i] = piece
    return lambda texts: [model.encode_ordinary(" " + t) for t in texts], pieces


def sentence_piece_encoder(spec: bytes) -> tuple[Callable, list[bytes]]:
    """The same from a SentencePiece model, which puts the space there itself."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor()
    model.LoadFromSerializedProto(spec)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    pieces = [bytes.fromhex(n[3:5]) if re.fullmatch("<0x[0-9A-F]{2}>", n) else n.replace("▁", " ").encode()
              for n in names]
    return lambda texts: model.encode(texts, num_threads=1), pieces


class Side:
    """Token ids of the known parts in one row, with the bounds of each part."""

    def __init__(self, encode: Callable, pieces: list[bytes]):
        self.encode, self.pieces = encode, pieces
        self.sizes = np.array(list(map(len, pieces)), np.int64)
        self.forget()

    def forget(self) -> None:
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def learn(self, parts: list[str]) -> list[bool]:
        """Encode new parts; whether the bytes of each one's tokens are its own."""
        found = self.encode(parts)
        ends = self.ends[-1] + np.cumsum(list(map(len, found)))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32)])
        self.ends = np.concatenate([self.ends, ends])
        return [b"".join(map(self.pieces.__getitem__, ids)) == b" " + part.encode() for ids, part in zip(found, parts)]

    def tokens(self, parts: np.ndarray, documents: np.ndarray) -> pd.DataFrame:
        """One row per token of ``parts`` in order: document, id, start and end byte."""
        first, many = self.ends[parts], self.ends[parts + 1] - self.ends[parts]
        before = np.cumsum(many) - many
        ids = self.ids[np.repeat(first - before, many) + np.arange(many.sum())]
        end = np.cumsum(self.sizes[ids])
        return pd.DataFrame({"document": np.repeat(documents, many), "start": end - self.sizes[ids],
                             "token": np.arange(len(ids)), "id": ids, "end": end})


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Token numbers of every overlapping pair, each once."""
    columns = ["document", "start", "token"]
    in_b = pd.merge_asof(a[columns], b[columns], on="start", by="document", suffixes=("_a", "_b"))
    in_a = pd.merge_asof(b[columns], a[columns], on="start", by="document", suffixes=("_b", "_a"))
    # Tokens that start together were found from both sides.
    apart = a["start"].to_numpy()[in_a["token_a"]] != in_a["start"]
    return (np.concatenate([in_b["token_a"], in_a["token_a"][apart]]),
            np.concatenate([in_b["token_b"], in_a["token_b"][apart]]))


def written_groups(a: pd.DataFrame, b: pd.DataFrame, common: np.ndarray, documents: int) -> pa.Array:
    """``a1,a2|b1;a3|b2,b3`` per document: the ids of each group's two sides."""
    group_a, group_b = (np.searchsorted(common, side["end"]) for side in (a, b))
    many_a, many_b = (np.bincount(g, minlength=len(common)) for g in (group_a, group_b))
    at_a = a["token"] + (np.cumsum(many_b) - many_b)[group_a]
    at_b = b["token"] + np.cumsum(many_a)[group_b]
    ids, marks = np.zeros(len(a) + len(b), np.int32), np.zeros(len(a) + len(b), np.int8)
    ids[at_a], ids[at_b] = a["id"], b["id"]
    marks[at_a] = common[group_a] == a["end"]
    marks[at_b] = 2 * (common[group_b] == b["end"])
    tokens = sum(np.bincount(side["document"], minlength=documents) for side in (a, b))
    last = np.cumsum(tokens)
    marks[last[tokens > 0] - 1] = 3
    text = pc.binary_join_element_wise(pc.cast(pa.array(ids), pa.large_string()),
                                       _SEPARATORS.take(pa.array(marks)), pa.scalar("", pa.large_string()))
    _, ends, data = text.buffers()
    bounds = np.frombuffer(ends, np.int64)[np.concatenate([[0], last])] if len(text) else np.zeros(documents + 1, np.int64)
    return pa.LargeStringArray.from_buffers(documents, pa.py_buffer(bounds), data or pa.py_buffer(b""))


class Aligner:
    """Aligns the texts of one worker."""

    def __init__(self, a: Side, b: Side):
        self.a, self.b = a, b
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.whole = np.zeros(0, bool)
        self.a.forget(), self.b.forget()

    def numbers(self, parts: list[str]) -> np.ndarray:
        if len(self.known) > REMEMBERED:
            self.forget()
        found = pa.array(parts, pa.large_string()).dictionary_encode()
        distinct = found.dictionary.to_pylist()
        numbers = np.array([self.known.get(part, -1) for part in distinct], np.int64)
        new = np.flatnonzero(numbers < 0)
        if len(new):
            numbers[new] = np.arange(len(self.known), len(self.known) + len(new))
            parts = [distinct[i] for i in new]
            self.known.update(zip(parts, numbers[new].tolist()))
            self.whole = np.concatenate([self.whole, np.logical_and(self.a.learn(parts), self.b.learn(parts))])
        return numbers[found.indices]

    def align(self, texts: list[str | None]) -> dict[str, pa.Array]:
        """Per text its counts, its groups, and its distinct id pairs with how often
        each is linked.  A pair is one number: the first side's id times 2^32, plus
        the other's."""
        parts = [parts_of(t) if t else [] for t in texts]
        owner = np.repeat(np.arange(len(texts)), list(map(len, parts)))
        numbers = self.numbers(list(chain.from_iterable(parts)))
        fit = np.bincount(owner[~self.whole[numbers]], minlength=len(texts)) == 0
        numbers, owner = numbers[fit[owner]], owner[fit[owner]]
        a, b = self.a.tokens(numbers, owner), self.b.tokens(numbers, owner)
        common = np.intersect1d(a["end"], b["end"], assume_unique=True)
        i, j = overlaps(a, b)
        links = pd.DataFrame({"document": a["document"].to_numpy()[i],
                              "pair": a["id"].to_numpy(np.int64)[i] << 32 | b["id"].to_numpy()[j]})
        distinct = links.groupby(["document", "pair"], sort=True).size()
        holder = distinct.index.get_level_values("document").to_numpy()
        bounds = pa.array(np.searchsorted(holder, np.arange(len(texts) + 1)), pa.int32())
        count = lambda rows: pa.array(np.bincount(rows, minlength=len(texts)), pa.int64())
        return {
            "n_a": count(a["document"]), "n_b": count(b["document"]), "n_links": count(links["document"]),
            "n_groups": count(a["document"][np.isin(a["end"], common, assume_unique=True)]),
            "groups": written_groups(a, b, common, len(texts)).cast(pa.string()),
            "pairs": pa.ListArray.from_arrays(bounds, pa.array(distinct.index.get_level_values("pair"), pa.int64())),
            "times": pa.ListArray.from_arrays(bounds, pa.array(distinct.to_numpy(), pa.int32()))}


def parts_of(text: str, uneven=re.compile(r"\s\s| \Z").search, careful=re.compile(SINGLE_SPACE).split) -> list[str]:
    """Parts that give " " + ``text`` when each is put after one space."""
    full = " " + text
    if not uneven(full):
        return text.split(" ")
    first, *rest = careful(full)
    return [first[1:], *rest] if first else rest


def align_tokens(docs: DataFrame, byte_level: str, sentence_piece: str) -> DataFrame:
    """Per row its doc_id, ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links``
    (overlapping tokens), ``groups`` and the distinct linked id ``pairs`` with their
    ``times``; side a is the ``byte_level`` tokenizer file, side b the
    ``sentence_piece`` model.

    Both encode the text after one space, and special strings inside it as plain
    text.  A text that is null or empty, or that the tokens of one side don't give
    back byte for byte, has no tokens.  Repeated rows and null ids stay as they are;
    other columns are not read.  A text needs some 100 bytes of memory per byte.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    with open(byte_level, encoding="utf-8") as a, open(sentence_piece, "rb") as b:
        shared = spark.sparkContext.broadcast({"a": a.read(), "b": b.read()})
    kind = docs.schema["doc_id"].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = shared.value
        if "aligner" not in files:  # stays for the next tasks of this Python worker
            files["aligner"] = Aligner(Side(*byte_level_encoder(files["a"])), Side(*sentence_piece_encoder(files["b"])))
        for batch in batches:
            for lo, hi in text_pieces(*text_bytes(batch.column(1))):
                found = files["aligner"].align(batch.column(1)[lo:hi].to_pylist())
                yield pa.RecordBatch.from_arrays([batch.column(0)[lo:hi], *found.values()], names=["doc_id", *found])

    return docs.select("doc_id", "text").mapInArrow(
        align, f"doc_id {kind}, n_a long, n_b long, n_links long, n_groups long, groups string, "
               "pairs array<long>, times array<int>")


def link_strength(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of the pairs.

    A pair's count is the number of rows that hold it linked.  ``count_sum`` adds up
    the counts of a row's links, and ``n_best`` counts the links whose pair has the
    highest count of all with the same first id.  Counts are joined to the links by
    broadcast while they are few, and by a shuffle that splits frequent pairs beyond.
    """
    rows = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")
    first = F.shiftright("pair", 32).alias("first")
    counts = stored(rows.select(F.explode("pairs").alias("pair")).groupBy("pair").count(), "pair-counts")
    highest = counts.groupBy(first).agg(F.max("count").alias("highest"))
    known = stored(counts.withColumn("first", first).join(highest, "first")
                   .select("pair", "count", (F.col("count") == F.col("highest")).cast("int").alias("best")), "pair-ranks")
    links = rows.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("times"))))
    sums = (links.join(bounded_broadcast(known), "pair").groupBy("row")
            .agg(F.sum(F.col("best") * F.col("times")).alias("n_best"), F.sum(F.col("count") * F.col("times")).alias("count_sum")))
    return rows.drop("pairs", "times").join(sums, "row", "left").drop("row").na.fill(0, ["n_best", "count_sum"])
