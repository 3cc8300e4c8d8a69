"""Benchmark passages in training text, found through a positional index.

The corpus is counted for the benchmark's terms.  Each benchmark window is then
anchored at its rarest term, and only postings of such terms are stored: term,
document, position, and the words nearby, which are the postings of the other
terms around it.  A window matches where every other term stands at its own
distance from the anchor, tried from the rarest term on.  Terms and windows are
broadcast, in several rounds if there are many, so neither texts nor lists of
frequent terms are ever shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import stored

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Rows of benchmark terms or windows that are broadcast at a time.
BROADCAST_ROWS = 200_000


def word_array(text: str = "text") -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, as written."""
    return F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), BETWEEN_WORDS), "")


def folded(word: Column) -> Column:
    """The word with A-Z in lower case, the form in which words are compared."""
    return F.translate(word, UPPER, UPPER.lower())


def in_rounds(table: DataFrame, joined: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``joined(part)`` of all parts of a stored table, parted by its ``term`` so
    that each is small enough to broadcast."""
    rounds = max(1, -(-table.count() // BROADCAST_ROWS))
    part = F.pmod(F.xxhash64("term"), F.lit(rounds))
    parts = [table.where(part == i) for i in range(rounds)] if rounds > 1 else [table]
    return reduce(DataFrame.unionAll, [joined(F.broadcast(p)) for p in parts])


def benchmark_windows(benchmark: DataFrame, length: int) -> DataFrame:
    """(words, items): every distinct run of ``length`` words of an item, or all
    words of a shorter one, with the ids of its items as strings."""
    words = benchmark.select(F.col("item_id").cast("string").alias("item"), word_array().alias("all"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - length + 1, F.lit(1)))
    windows = (words.where(F.size("all") > 0).withColumn("start", F.explode(starts))
               .select("item", F.transform(F.slice("all", F.col("start"), F.lit(length)), folded).alias("words")))
    return windows.groupBy("words").agg(F.collect_set("item").alias("items"))


def term_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, count) over all ``docs`` for the given terms that occur.

    Terms are words after ``lower``, which is fast; it joins a few more words
    than ``folded`` does, so matches are checked with the latter."""
    words = docs.select(F.explode(word_array()).alias("term")).select(F.lower("term").alias("term"))
    return in_rounds(terms, lambda part: words.join(part, "term").groupBy("term").count())


def anchored_windows(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """``windows`` whose terms all occur in the corpus, with ``term`` (the rarest),
    ``offset`` (its place) and ``around``: every word and its distance from that
    place, the rarest first."""
    placed = (windows.select("*", F.posexplode("words").alias("at", "word"))
              .withColumn("term", F.lower("word"))
              .join(counts, "term", "left").fillna(0, ["count"]))
    by_rarity = F.sort_array(F.collect_list(F.struct("count", "at", "term", "word")))
    return (placed.groupBy("words", "items").agg(by_rarity.alias("terms"))
            .where(F.col("terms")[0]["count"] > 0)
            .select("words", "items", F.col("terms")[0]["term"].alias("term"),
                    F.col("terms")[0]["at"].alias("offset"),
                    F.transform("terms", lambda t: F.struct(
                        (t["at"] - F.col("terms")[0]["at"]).alias("away"),
                        t["word"].alias("word"))).alias("around")))


def anchor_terms(anchored: DataFrame) -> DataFrame:
    """(term, before, after): each anchor, and how many words before and after it
    its windows take."""
    away = F.transform("around", lambda t: t["away"])
    return anchored.groupBy("term").agg((-F.min(F.array_min(away))).alias("before"), F.max(F.array_max(away)).alias("after"))


def postings(docs: DataFrame, anchors: DataFrame) -> DataFrame:
    """(term, doc_id, text_hash, position, nearby, here): each place of the terms in
    ``anchors``, with as many words before and after it as stated there; the place
    itself is ``nearby[here]``."""
    first = F.greatest(F.col("position") - F.col("before"), F.lit(0))
    words = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), word_array().alias("words"))
             .select("doc_id", "text_hash", "words", F.posexplode("words").alias("position", "word"))
             .withColumn("term", F.lower("word")))
    return in_rounds(anchors, lambda part: words.join(part, "term").select(
        "term", "doc_id", "text_hash", "position", (F.col("position") - first).alias("here"),
        F.slice("words", first + 1, F.col("position") - first + 1 + F.col("after")).alias("nearby")))


def phrase_matches(index: DataFrame, windows: DataFrame) -> DataFrame:
    """(doc_id, text_hash, start, stop, items): where a window stands word for word."""
    exact = F.forall("around", lambda t: folded(F.get("nearby", F.col("here") + t["away"])) == t["word"])
    start = F.col("position") - F.col("offset")
    return in_rounds(windows, lambda part: index.join(part, "term").where(exact).select(
        "doc_id", "text_hash", start.alias("start"), (start + F.size("words")).alias("stop"), "items"))


def proximity_matches(index: DataFrame, windows: DataFrame) -> DataFrame:
    """(doc_id, text_hash, position, items): where all terms of a window stand
    within the index's reach of its rarest one, in any order."""
    near = F.size(F.array_except("words", F.transform("nearby", folded))) == 0
    return in_rounds(windows, lambda part: index.join(part, "term").where(near).select(
        "doc_id", "text_hash", "position", "items"))


def covered(spans: str) -> Column:
    """Words covered by any of an array of (start, stop) spans."""
    def add(state: Column, span: Column) -> Column:
        begin = F.greatest(state["to"], span["start"])
        return F.struct(F.greatest(state["to"], span["stop"]).alias("to"),
                        (state["n"] + F.greatest(span["stop"] - begin, F.lit(0))).alias("n"))

    start = F.struct(F.lit(0).alias("to"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(F.sort_array(spans), start, add, lambda state: state["n"])


def find_anchors(docs: DataFrame, benchmark: DataFrame, length: int) -> DataFrame:
    """The windows of ``benchmark``, anchored at their rarest terms in ``docs``."""
    windows = stored(benchmark_windows(benchmark.select("item_id", "text"), length), "benchmark-windows")
    terms = windows.select(F.explode("words").alias("term")).select(F.lower("term").alias("term"))
    terms = stored(terms.distinct(), "benchmark-terms")
    counts = stored(term_counts(docs, terms), "term-counts")
    return stored(anchored_windows(windows, counts), "anchored-windows")


def rows_with_hits(docs: DataFrame, benchmark: DataFrame, length: int) -> DataFrame:
    """(_id, _hash, items, n_hit) of each id and text hash with a benchmark window."""
    anchored = find_anchors(docs, benchmark, length)
    index = stored(postings(docs, stored(anchor_terms(anchored), "anchor-terms")), "postings")
    return (phrase_matches(index, anchored).groupBy("doc_id", "text_hash")
            .agg(F.collect_set(F.struct("start", "stop")).alias("spans"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
            .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "items",
                    covered("spans").alias("n_hit")))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """(doc_id, n_words, n_hit, items) of every document: its words, those inside
    any occurrence of a benchmark window of ``length`` words, and the sorted ids
    (as strings) of the items with such windows.

    Null texts have no words.  An item without an id marks words but isn't
    listed.  Rows that repeat id and text get the same answer each.  Other
    columns are not read.
    """
    found = rows_with_hits(docs, benchmark, length)
    words = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                        F.size(word_array()).cast("long").alias("n_words"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    return (words.join(found, same, "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark window.

    Rows are told apart by id and text, so one without an id takes no others with
    it.  Null texts, and all rows if the benchmark is empty, stay.  Other columns
    come out unchanged, whatever their names.
    """
    hits = rows_with_hits(docs, benchmark, length).select("_id", "_hash")
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    return rows.join(hits, same, "left_anti").select("row.*")


def near_benchmark(docs: DataFrame, benchmark: DataFrame, length: int = 10, reach: int = 20) -> DataFrame:
    """(doc_id, position, items): places where reworded benchmark passages may stand.

    There, all words of a benchmark window of ``length`` words are found in any order
    within ``reach`` words of the window's rarest one, whose place is ``position``
    (from 0).  ``items`` are the sorted ids (as strings) of the items with such
    windows.  Null texts have no words; rows that repeat id and text count once.
    """
    anchored = find_anchors(docs, benchmark, length)
    anchors = anchored.select("term", F.lit(reach).alias("before"), F.lit(reach).alias("after")).distinct()
    index = stored(postings(docs, stored(anchors, "anchor-terms")), "postings")
    return (proximity_matches(index, anchored).groupBy("doc_id", "text_hash", "position")
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")).drop("text_hash"))
