"""Postal codes condensed to ranges with one destination each."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import clean_cep, parse_id
from ..session import written_once

# Codes with the same leading digits form a block.  Eight-digit codes make at most
# 10,000 blocks of at most 10,000 codes, whatever the number of records.
BLOCK_DIGITS = 4


def code_destinations(streets: DataFrame, localities: DataFrame) -> DataFrame:
    """Every code in use with the sorted set of locality ids it leads to."""
    rows = [t.select(clean_cep("cep").alias("cep"), parse_id("loc_nu").alias("place")) for t in (streets, localities)]
    return (rows[0].unionAll(rows[1]).where("cep IS NOT NULL").distinct()
            .groupBy("cep").agg(F.array_sort(F.collect_set("place")).alias("localities")))


def routing_ranges(destinations: DataFrame) -> DataFrame:
    """Longest runs of neighbouring codes in use with equal destinations: first_cep,
    last_cep, localities, codes.

    Runs are found within each block; then the blocks' first and last codes, a table
    of bounded size, tell which runs go on in the next block."""
    codes = written_once(destinations.withColumn("block", F.substring("cep", 1, BLOCK_DIGITS)), "code-destinations")
    inside = Window.partitionBy("block").orderBy("cep")
    before = F.lag("localities").over(inside)
    marked = codes.withColumn("turns", F.coalesce(before != F.col("localities"), F.lit(False)).cast("int"))
    runs = (marked.withColumn("run", F.sum("turns").over(inside)).groupBy("block", "run")
            .agg(F.min("cep").alias("first_cep"), F.max("cep").alias("last_cep"), F.first("localities").alias("localities"),
                 F.count("*").alias("codes")))
    runs = written_once(runs, "block-runs")

    across = Window.orderBy("block")
    blocks = runs.groupBy("block").agg(F.max("run").alias("turns"), F.min_by("localities", "run").alias("head"),
                                       F.max_by("localities", "run").alias("tail"))
    opens = F.coalesce(F.lag("tail").over(across) != F.col("head"), F.lit(True)).cast("int")
    numbered = (blocks.withColumn("opens", opens)
                .select("block", (F.sum(F.col("opens") + F.col("turns")).over(across) - F.col("turns")).alias("at")))
    return (runs.join(numbered, "block").groupBy((F.col("at") + F.col("run")).alias("range"))
            .agg(F.min("first_cep").alias("first_cep"), F.max("last_cep").alias("last_cep"),
                 F.first("localities").alias("localities"), F.sum("codes").alias("codes")).drop("range"))
