"""Reading published ';'-separated tables back as typed rows.

Spark's CSV reader takes one column order for all files and splits no file whose
quoted fields span lines.  Here files are read as lines, in splits of any size.  A line
with an odd number of quotes opens or closes a quoted field that goes on in the next
line; only blocks of lines that such a field touches are put in order and joined up again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import DEFAULT_MAX_BROADCAST_ROWS, bounded_broadcast, has_at_most
from .delimited import tokenize

SKIP, FAIL = "skip", "fail"

# Lines that are put in order together: a task's memory does not depend on the size of a split.
BLOCK_LINES = 1 << 16


@dataclass
class Published:
    """``rows`` in the asked-for columns, and the ``skipped`` records: path, record, fields."""
    rows: DataFrame
    skipped: DataFrame


def _records(lines: DataFrame) -> DataFrame:
    """(path, split, at, record) of every record, placed where its first line is."""
    odd = (F.length("value") - F.length(F.replace(F.col("value"), F.lit('"'), F.lit("")))) % 2
    lines = lines.withColumns({"odd": odd, "block": F.expr(f"at div {BLOCK_LINES}")})
    block = ["path", "split", "block"]
    # Whether a quoted field is open where a block starts; a few numbers per block.
    blocks = lines.groupBy(block).agg(F.sum("odd").alias("odds"))
    earlier = Window.partitionBy("path").orderBy("split", "block").rowsBetween(Window.unboundedPreceding, -1)
    touched = (blocks.withColumn("open", F.coalesce(F.sum("odds").over(earlier), F.lit(0)) % 2)
               .where("odds > 0 OR open = 1").select(*block, "open"))
    touched = bounded_broadcast(touched)
    whole = lines.join(touched, block, "left_anti").select("path", "split", "at", F.col("value").alias("record"))
    inside = Window.partitionBy(block).orderBy("at")
    before = inside.rowsBetween(Window.unboundedPreceding, -1)
    placed = (lines.join(touched, block)
              .withColumn("starts", (F.col("open") + F.coalesce(F.sum("odd").over(before), F.lit(0))) % 2 == 0))
    # The record of a line starts at the last starting line before it, maybe in an earlier block.
    start = F.when(F.col("starts"), F.struct("split", "at"))
    placed = placed.withColumn("start", F.last(start, ignorenulls=True).over(inside))
    tails = placed.groupBy(block).agg(F.max(F.when(F.col("starts"), F.col("at"))).alias("at"))
    last_start = F.when(F.col("at").isNotNull(), F.struct("split", "at"))
    tails = tails.withColumn("carried", F.last(last_start, ignorenulls=True).over(earlier)).select(*block, "carried")
    joined = (placed.join(tails, block).withColumn("start", F.coalesce("start", "carried"))
              .groupBy("path", "start").agg(F.array_sort(F.collect_list(F.struct("split", "at", "value"))).alias("parts")))
    return whole.unionByName(joined.select("path", "start.split", "start.at", F.array_join("parts.value", "\n").alias("record")))


def _typed(fields: Column, names: Column, column: str, kind: str) -> Column:
    """The value of ``column`` where its file's header has it; NULL without it."""
    place = F.array_position(names, column).cast("int")
    return F.when(place > 0, F.get(fields, place - 1)).cast(kind).alias(column)


def read_published(spark: SparkSession, paths: str | list[str], schema: str, sep: str = ";", header: bool = True,
                   bad_lines: str = SKIP) -> Published:
    """Read UTF-8 text files as one table with the columns of ``schema`` (DDL).

    With ``header`` a file's first record names its columns, which may stand in another
    order in every file; without it they are those of ``schema``.  An empty field is
    NULL, all other text is kept exactly.  A record with more fields than its file has
    columns is skipped and listed in ``skipped``, or with ``bad_lines="fail"`` stops the
    query with its file and text; missing fields at a record's end are NULL.
    """
    if bad_lines not in (SKIP, FAIL):
        raise ValueError(f"bad_lines must be '{SKIP}' or '{FAIL}', not {bad_lines!r}")
    wanted = spark.createDataFrame([], schema).schema
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("at"), "value")
    records = _records(lines).withColumn("fields", tokenize("record", sep))
    if header:
        # A file's first line is found by its number alone: an aggregate that carries text sorts its input.
        tops = lines.where("split = 0").groupBy("path").agg(F.min("at").alias("at")).select("at")
        few = has_at_most(tops, DEFAULT_MAX_BROADCAST_ROWS)
        first = (lines.join(F.broadcast(tops) if few else tops, "at", "left_semi")
                 .select("path", F.col("at").alias("top"), tokenize("value", sep).alias("names")))
        records = records.join(F.broadcast(first) if few else first, "path").where("at <> top")
    else:
        records = records.withColumn("names", F.array(*(F.lit(f.name) for f in wanted)))
    too_long = F.size("fields") > F.size("names")
    if bad_lines == FAIL:
        stop = F.raise_error(F.concat(F.lit("too many fields in "), "path", F.lit(": "), "record"))
        good = records.withColumn("fields", F.when(too_long, stop.cast("array<string>")).otherwise(F.col("fields")))
    else:
        good = records.where(~too_long)
    rows = good.select(*(_typed(F.col("fields"), F.col("names"), f.name, f.dataType.simpleString()) for f in wanted))
    return Published(rows, records.where(too_long).select("path", "record", F.size("fields").alias("fields")))
