"""Token counts of a byte-level byte-pair encoding.

A text is cut into pieces by the encoding's split pattern.  Each piece starts
as one symbol per byte, held in a linked list; a heap gives the adjacent pair
of lowest merge rank (leftmost first), which becomes one symbol, until no pair
has a rank.  The count is the number of bytes less the number of merges, so no
token identifiers are ever made.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from .common import bound_batches, text_bytes

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A single space between two words: no piece reaches over its left side.
SINGLE_SPACE = r" (?=\S)(?<!\s )"
#: Words, and pieces, whose count a Python worker remembers.
REMEMBERED = 400_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a vocabulary file:
    printable Latin-1 characters stand for themselves, the rest follow from
    U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(rest)}


def read_merges(path: str) -> tuple[list[tuple[bytes, bytes]], list[str]]:
    """The merges of a tokenizer file in rank order, and its special strings."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    letters = byte_letters()
    pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
    merges = [(bytes(letters[c] for c in a), bytes(letters[c] for c in b)) for a, b in pairs]
    return merges, [t["content"] for t in spec["added_tokens"]]


def merge_table(merges: list[tuple[bytes, bytes]]) -> tuple[dict[int, int], list[int]]:
    """Rank by pair of symbols, and the symbol that each rank makes.  Symbols
    0 to 255 are the bytes; a pair is a number, left symbol first."""
    numbers = {bytes([b]): b for b in range(256)}
    ranks, made = {}, []
    for rank, (a, b) in enumerate(merges):
        made.append(numbers.setdefault(a + b, 256 + rank))
        ranks[numbers[a] << 32 | numbers[b]] = rank
    return ranks, made


def count_piece(piece: bytes, ranks: dict[int, int], made: list[int]) -> int:
    """Symbols left of one piece after all merges."""
    n = len(piece)
    symbols = list(piece)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    rank_of = ranks.get
    heap = [rank << 32 | i for i in range(n - 1)
            if (rank := rank_of(symbols[i] << 32 | symbols[i + 1])) is not None]
    heapq.heapify(heap)
    merged = 0
    while heap:
        top = heapq.heappop(heap)
        rank, i = top >> 32, top & 0xFFFFFFFF
        j = after[i]
        # An entry is stale once either of its symbols was merged with another.
        if symbols[i] < 0 or j >= n or rank_of(symbols[i] << 32 | symbols[j]) != rank:
            continue
        symbols[i], symbols[j] = made[rank], -1
        merged += 1
        k = after[i] = after[j]
        if k < n:
            before[k] = i
            if (rank := rank_of(symbols[i] << 32 | symbols[k])) is not None:
                heapq.heappush(heap, rank << 32 | i)
        h = before[i]
        if h >= 0 and (rank := rank_of(symbols[h] << 32 | symbols[i])) is not None:
            heapq.heappush(heap, rank << 32 | h)
    return n - merged


def token_counter(merges: list[tuple[bytes, bytes]], special: list[str]) -> Callable[[str], int]:
    """A function that counts the tokens of a text; a special string inside it
    is one token, and the text around it is split apart there."""
    import regex

    ranks, made = merge_table(merges)
    pieces = regex.compile(PATTERN).findall
    two_blanks = re.compile(r"\s\s").search
    split_carefully = re.compile(SINGLE_SPACE).split
    marks = regex.compile("|".join(map(regex.escape, special))) if special else None

    @lru_cache(REMEMBERED)
    def count_known(piece: str) -> int:
        return count_piece(piece.encode(), ranks, made)

    def count_pieces(text: str) -> int:
        return sum((count_known if len(piece) <= 64 else count_known.__wrapped__)(piece)
                   for piece in pieces(text))

    @lru_cache(REMEMBERED)
    def count_word(word: str) -> int:
        return count_pieces(" " + word)

    def count(text: str) -> int:
        parts = marks.split(text) if marks else [text]
        total = len(parts) - 1
        for part in parts:
            first, *rest = split_carefully(part) if two_blanks(part) else part.split(" ")
            long = [word for word in rest if len(word) > 64]
            total += count_pieces(first) + sum(map(count_word.__wrapped__, long))
            total += sum(map(count_word, (w for w in rest if len(w) <= 64) if long else rest))
        return total

    return count


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Per row its id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    ``tokenizer`` is a byte-level BPE file, read once where the job starts and
    broadcast (a vocabulary doesn't grow with the data).  A null text counts
    as empty, with zero tokens; repeated rows and null ids stay as they are;
    other columns are not read.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    merges, special = read_merges(tokenizer)
    vocabulary = spark.sparkContext.broadcast({"merges": merges, "special": special})
    id_type = docs.schema[id_column].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        if "counter" not in known:  # stays for the next tasks of this Python worker
            known["counter"] = token_counter(known["merges"], known["special"])
        tokens = known["counter"]
        for batch in batches:
            _, ends = text_bytes(batch.column(1))
            counts = [tokens(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ends[1:] - ends[:-1]), pa.array(counts, pa.int64()),
                 pa.array([n > limit for n in counts], pa.bool_())],
                names=[id_column, "n_bytes", "n_tokens", "over_limit"])

    return docs.select(id_column, text_column).mapInArrow(
        count, f"`{id_column}` {id_type}, n_bytes long, n_tokens long, over_limit boolean")


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
