"""Mix sources to target weights by weighted sampling without replacement.

Each source gets a number of words to give (its target).  It first gives all
its documents as often as they fit whole (complete epochs); the rest comes from
an Efraimidis-Spirakis sample: a document draws ``-ln(u) / quality`` and the
smallest draws are taken until the words run out.

The draws are ordered without sorting a source in one task: sums per fine range
of draws show in which range a source's words run out, and only that range is
sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import WORD_PATTERN, stored

#: Ranges of draws between any draw and its double.  A range then holds less than
#: a thousandth of a source, whatever the level of its quality weights.
RANGES = 512
SYMBOLS = "!\"#$%&()*+/<=>?@[\\]^_`{|}~"


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long"), F.lit(0).cast("long"))


def plainness(text: str = "text") -> Column:
    """A quality weight from 0.1 to 1 that falls with the share of symbols."""
    clean = F.length(F.translate(text, SYMBOLS, "")) / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.lit(0.1), F.coalesce(4 * clean - 3, F.lit(1.0)))


def draws(docs: DataFrame, quality: Column | None = None, seed: int = 0) -> DataFrame:
    """Each of ``docs`` as ``row``, with ``source``, ``size`` (words), ``_tie`` and
    ``_draw``.  The draw comes from a hash of id and text, so a rerun gives the same
    mix."""
    quality = plainness() if quality is None else quality
    u = (F.shiftrightunsigned("_tie", 11) + 0.5) / F.lit(float(1 << 53))
    return (docs.select(F.struct("*").alias("row"), "source", word_count().alias("size"),
                        F.xxhash64(F.lit(seed), "doc_id", "text").alias("_tie"), quality.alias("_quality"))
            .withColumn("_draw", -F.log(u) / F.col("_quality")).drop("_quality"))


def source_targets(sized: DataFrame, share: float, most: float, weights: Sequence[int]) -> DataFrame:
    """Per source its ``source_size`` and ``target`` words.

    Sources in order of code points, null last, take ``weights`` in turn.
    Together they get ``share`` of all words; none gets over ``most`` times its
    own, and what that leaves is shared again by weight.  With sources in order
    of the level at which they fill up, the level of the rest follows from
    running sums.  Where several fill up at the same level, the first of them
    counts, which has the largest level: the others take it as full.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    full = F.col("source_size") * F.lit(float(most))
    order = Window.orderBy("fills_at", F.asc_nulls_last("source"))
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("all_words") * share - F.coalesce(F.sum("full").over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return (sizes.withColumns({"weight": weight.cast("double"), "full": full,
                               "all_words": F.sum("source_size").over(everything)})
            .withColumn("fills_at", F.col("full") / F.col("weight"))
            .withColumn("level", left / weight_left)
            .withColumn("level", -F.min(F.when(F.col("fills_at") > F.col("level"),
                                               F.struct("fills_at", (-F.col("level")).alias("below")))).over(everything)["below"])
            .select("source", "source_size",
                    F.when(F.col("fills_at") <= F.coalesce("level", F.lit(float("inf"))), F.col("full"))
                    .otherwise(F.col("level") * F.col("weight")).alias("target")))


def draw_limits(sized: DataFrame, targets: DataFrame, whole: bool) -> DataFrame:
    """``targets`` with ``epochs`` and the last draw that is taken: all smaller
    draws of the source are taken once more, and ``_last_words`` of the document
    at the limit."""
    words = F.round("target").cast("long")  # rounded first, as that can complete an epoch
    targets = targets.withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0))
    targets = targets.withColumn("_left", words - F.col("epochs") * F.col("source_size"))
    part = F.floor(F.log2(F.greatest("_draw", F.lit(1e-300))) * RANGES).cast("int")
    sized = sized.withColumn("_range", part)
    running = F.sum("words").over(Window.partitionBy("source").orderBy("_range"))
    sums = sized.groupBy("source", "_range").agg(F.sum("size").alias("words"))
    same = F.col("s.source").eqNullSafe(F.col("t.source"))
    edge = (sums.withColumn("to", running).alias("s").join(targets.alias("t"), same)
            .where((F.col("to") > F.col("_left")) & (F.col("to") - F.col("words") <= F.col("_left")))
            .select("s.source", "_range", (F.col("_left") - F.col("to") + F.col("words")).alias("room")))
    edge = stored(edge, "mix-edges")
    at_edge = (sized.alias("s").join(edge.alias("e"), F.col("s.source").eqNullSafe(F.col("e.source"))
                                     & (F.col("s._range") == F.col("e._range")))
               .groupBy("s.source", "room", "_draw", "_tie")
               .agg(F.sum("size").alias("words"), F.count("*").alias("copies")))
    to = F.sum("words").over(Window.partitionBy("source").orderBy("_draw", "_tie"))
    room = F.col("room") - F.col("to") + F.col("words")
    size = F.col("words") / F.col("copies")
    words = (F.when(room >= F.col("words") / 2, size).otherwise(0) if whole
             else F.floor(room / F.col("copies")))
    last = (at_edge.withColumn("to", to)
            .where((F.col("to") > F.col("room")) & (F.col("to") - F.col("words") <= F.col("room")))
            .select(F.col("source").alias("_source"), F.col("_draw").alias("_last_draw"),
                    F.col("_tie").alias("_last_tie"), words.cast("long").alias("_last_words")))
    return (targets.join(last, F.col("source").eqNullSafe(F.col("_source")), "left")
            .drop("_source", "_left"))


def mix_sources(docs: DataFrame, share: float = 1.5, most: float = 2.0,
                weights: Sequence[int] = (3, 1, 2), quality: Column | None = None, seed: int = 0,
                whole: bool = False) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``taken``: the words
    that the mix takes of each document, repeats counted.

    ``whole`` takes the last document of a source whole or not at all, whichever
    is nearer to the target; else it is cut there.  Null texts and empty texts
    have no words and nothing is taken of them; a null source is a source of
    its own; copies that repeat id and text share their part.  Columns of
    ``docs`` named as the added ones are replaced.  Results don't change from
    run to run.
    """
    added = ("size", "source_size", "target", "taken", "epochs")
    docs = docs.select(*[c for c in docs.columns if c not in added])
    sized = draws(docs, quality, seed)
    slim = stored(sized.select("source", "size", "_draw", "_tie"), "mix-sizes")
    targets = stored(source_targets(slim, share, most, weights), "mix-targets")
    limits = stored(draw_limits(slim, targets, whole), "mix-limits")
    limits = limits.withColumnRenamed("source", "_source")
    mine, last = F.struct("_draw", "_tie"), F.struct("_last_draw", "_last_tie")
    more = (F.when(mine < last, F.col("size")).when(mine == last, F.col("_last_words")).otherwise(0))
    return (sized.join(limits, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("taken", F.col("size") * F.col("epochs")
                        + F.when(F.col("_last_draw").isNull(), 0).otherwise(more))
            .select("row.*", "size", "source_size", "target", "taken"))


def repeat_taken(mixed: DataFrame) -> DataFrame:
    """One row for each time that the mix takes a whole document.  Documents
    without words, which cost nothing, stay once."""
    times = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(1)
    return (mixed.withColumn("_times", F.explode(F.array_repeat(F.lit(0), times.cast("int"))))
            .drop("_times"))
