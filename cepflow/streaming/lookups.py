"""Streaming jobs over client lookups landing as files in a folder.

All three jobs keep their progress in a checkpoint folder and write through
exactly-once sinks, so a stopped job restarted on the same folders neither
repeats nor loses rows:

* de-duplication and enrichment write each micro-batch under its batch id (a
  replayed batch overwrites its own folder) and by day of the request.  A
  lookup is new if no earlier batch wrote it on that day, so it may land any
  time late, in any order, and only the days that a batch touches are read;
* the hourly counts find new lookups in the same way.  Each micro-batch writes the
  current value of the windows that it changes under its batch id, and reading takes
  the latest value per window.

No job keeps state between micro-batches, so a micro-batch costs what its own rows and
days cost, not a visit to every partition of a state store.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import with_typed_cep
from ..operators.joins import has_at_most
from .runner import read_changelog, run_to_end, write_changelog

LOOKUP_SCHEMA = ("lookup_id bigint, cep_text string, requested_at timestamp, "
                 "received_at timestamp, channel string")


def lookup_stream(spark: SparkSession, source: str, files_per_trigger: int = 1) -> DataFrame:
    """Lookups read as a stream from Parquet files landing in ``source``."""
    return (spark.readStream.schema(LOOKUP_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger).parquet(source))


LOG_COLUMNS = "batch_id bigint, day date"


def written_lookups(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """Everything that the stream has written to ``output`` so far."""
    try:
        return spark.read.schema(f"{schema}, {LOG_COLUMNS}").parquet(output)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"{schema}, {LOG_COLUMNS}")


def write_new_lookups(output: str, schema: str,
                      change: Callable[[DataFrame], DataFrame] = lambda new: new) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes ``change`` of the lookups that no
    earlier batch has written.  Copies of a lookup are identical, so they fall
    on one day."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        day = F.coalesce(F.to_date("requested_at"), F.lit("1970-01-01").cast("date"))
        # The batch is read again, not cached: a cached shuffle keeps all its partitions,
        # however small the batch.
        days = [r[0] for r in batch.select(day).distinct().collect()]
        earlier = written_lookups(spark, output, schema).where(
            (F.col("batch_id") < batch_id) & F.col("day").isin(days)).select("lookup_id")
        new = change(batch.dropDuplicates(["lookup_id"]).join(earlier, "lookup_id", "left_anti"))
        # Few files a day, however many tasks a large batch has: later batches list them all.
        (new.withColumn("day", day).hint("rebalance", "day").write.mode("overwrite").partitionBy("day")
         .parquet(f"{output}/batch_id={batch_id}"))
    return write


def dedup_lookups(spark: SparkSession, source: str, output: str, checkpoint: str) -> DataFrame:
    """Run the de-duplicating stream until all landed files are processed;
    return the de-duplicated lookups written so far."""
    stream = lookup_stream(spark, source)
    run_to_end(stream.writeStream.foreachBatch(write_new_lookups(output, LOOKUP_SCHEMA)), checkpoint)
    return written_lookups(spark, output, LOOKUP_SCHEMA).drop("batch_id", "day")


COUNTED_SCHEMA = "lookup_id bigint, requested_at timestamp, channel string"
COUNTS_SCHEMA = "window_start timestamp, channel string, lookups bigint"


def write_hourly_counts(output: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds a micro-batch's new lookups to the counts of
    their request hour and channel, and writes the windows that it changes."""
    # Readers of ``output`` pass over names that start with an underscore.
    counted = f"{output}/_counted/lookups"
    write_counted = write_new_lookups(counted, COUNTED_SCHEMA, lambda new: new.select("lookup_id", "requested_at", "channel"))
    write_counts = write_changelog(output)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_counted(batch, batch_id)
        spark = batch.sparkSession
        new = (written_lookups(spark, counted, COUNTED_SCHEMA).where(F.col("batch_id") == batch_id)
               .groupBy(F.window("requested_at", "1 hour").start.alias("window_start"), "channel")
               .agg(F.count(F.lit(1)).alias("lookups")).withColumn("changed", F.lit(True)))
        if batch_id > 0:
            earlier = read_changelog(spark, output, ["window_start", "channel"], ["lookups"], COUNTS_SCHEMA, before=batch_id)
            new = new.unionByName(earlier.withColumn("changed", F.lit(False)))
        counts = new.groupBy("window_start", "channel").agg(F.sum("lookups").alias("lookups"), F.max("changed").alias("changed"))
        write_counts(counts.where("changed").drop("changed"), batch_id)
    return write


def lookup_counts_hourly(spark: SparkSession, source: str, output: str, checkpoint: str) -> DataFrame:
    """Count distinct lookups per request hour and channel until all landed files are
    processed, however late a lookup lands; return the current count of every window."""
    run_to_end(lookup_stream(spark, source).writeStream.foreachBatch(write_hourly_counts(output)), checkpoint)
    return read_changelog(spark, output, ["window_start", "channel"], ["lookups"], COUNTS_SCHEMA)


def enrich_batch(batch: DataFrame, postal: DataFrame,
                 max_broadcast_codes: int = 1_000_000) -> DataFrame:
    """One micro-batch of de-duplicated lookups joined to the postal table.

    The batch's distinct codes (bounded by the trigger's batch size, and
    counted before use) are broadcast to cut the postal table down to its
    matching rows with a semi-join, so the large table is never
    shuffled per batch; the small remainder is then left-joined.  ``postal`` has the
    ``area`` of each code; only the folders of the batch's areas are read."""
    looks = with_typed_cep(batch.select("lookup_id", "requested_at", "cep_text"),
                           "cep_text").drop("cep_text")
    rows = postal.where(F.col("CEP").isNotNull()).select(
        F.col("CEP").alias("cep"), "LOGRADOURO", "NOME_BAIRRO", "NOME_LOCALIDADE", "UF", "area")
    codes = looks.select("cep").where(F.col("cep").isNotNull()).distinct()
    # At most a hundred numbers.
    areas = [r[0] for r in codes.select(F.substring("cep", 1, 2).cast("int")).distinct().collect()]
    rows = rows.where(F.col("area").isin(areas)).drop("area")
    if has_at_most(codes, max_broadcast_codes):
        rows = rows.join(F.broadcast(codes), "cep", "left_semi")
    return looks.join(rows, "cep", "left").select(
        "lookup_id", "requested_at", "cep", "LOGRADOURO", "NOME_BAIRRO", "NOME_LOCALIDADE", "UF")


ENRICHED_SCHEMA = ("lookup_id bigint, requested_at timestamp, cep string, LOGRADOURO string, "
                   "NOME_BAIRRO string, NOME_LOCALIDADE string, UF string")


def enrich_lookups(spark: SparkSession, source: str, postal_snapshot: str, output: str,
                   checkpoint: str) -> DataFrame:
    """Run the enrichment until all landed files are processed, joining each
    micro-batch against the postal table stored at ``postal_snapshot`` (a
    written table, read instead of rebuilt)."""
    postal = spark.read.parquet(postal_snapshot)
    write = write_new_lookups(output, ENRICHED_SCHEMA, lambda new: enrich_batch(new, postal))
    run_to_end(lookup_stream(spark, source).writeStream.foreachBatch(write), checkpoint)
    return written_lookups(spark, output, ENRICHED_SCHEMA).drop("batch_id", "day")
