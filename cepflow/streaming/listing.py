"""Arrival events from repeated bucket listings, as a stream.

A file version is a distinct (path, modification_time).  Listings repeat
versions for days; the job emits each version once, with the time it was
first listed and the length seen then.  Each micro-batch writes the versions that
no earlier one has written, under its batch id: relistings arriving any time later
add nothing, and a batch replayed after a stop overwrites its own folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .runner import run_to_end

LISTING_SCHEMA = "path string, modification_time timestamp, length bigint, listed_at timestamp"
ARRIVAL_SCHEMA = ("path string, modification_time timestamp, length bigint, "
                  "first_listed_at timestamp")


def listing_stream(spark: SparkSession, source: str, files_per_trigger: int = 1) -> DataFrame:
    """Storage listings read as a stream from Parquet files landing in ``source``."""
    return (spark.readStream.schema(LISTING_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger).parquet(source))


def first_listings(listed: DataFrame) -> DataFrame:
    """One event per file version, from the row listed first (ties: larger length)."""
    order = F.struct(F.col("listed_at").isNull(), "listed_at", F.col("length").isNull(), -F.col("length"))
    return (listed.groupBy("path", "modification_time")
            .agg(F.min_by(F.struct("length", "listed_at"), order).alias("first"))
            .select("path", "modification_time", "first.length", F.col("first.listed_at").alias("first_listed_at")))


def written_arrivals(spark: SparkSession, output: str) -> DataFrame:
    """Every event written to ``output`` so far, with its ``batch_id``."""
    schema = f"{ARRIVAL_SCHEMA}, batch_id bigint"
    try:
        return spark.read.schema(schema).parquet(output)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_new_arrivals(output: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes the versions no earlier batch has written."""
    def write(batch: DataFrame, batch_id: int) -> None:
        new, old = first_listings(batch).alias("new"), written_arrivals(batch.sparkSession, output).alias("old")
        same = F.col("new.path").eqNullSafe(F.col("old.path")) & F.col("new.modification_time").eqNullSafe(F.col("old.modification_time"))
        (new.join(old.where(F.col("batch_id") < batch_id), same, "left_anti")
         .write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}"))
    return write


def file_arrivals(spark: SparkSession, source: str, output: str, checkpoint: str) -> DataFrame:
    """Run the arrival stream until all landed listings are processed; return
    every arrival event emitted so far."""
    run_to_end(listing_stream(spark, source).writeStream.foreachBatch(write_new_arrivals(output)), checkpoint)
    return written_arrivals(spark, output).drop("batch_id")
