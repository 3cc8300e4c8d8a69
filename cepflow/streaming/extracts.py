"""Postal tables built continuously as extract files land in storage.

Each micro-batch of newly landed files is first written to a landing table
partitioned by (extract, batch_id); a replayed batch overwrites only its own
partitions.  Then every extract touched by the batch is rebuilt from all of
its landed files (partition pruning reads only those extracts) and its
output partition is replaced with dynamic partition overwrite, both as
Parquet and as ';'-separated text.  So a file arriving late, even a
lower-named locality file that changes which file is used, rewrites its
extract's table, and the end state equals the batch job over all files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..layouts import POSTAL_COLUMNS
from ..operators.joins import bounded_broadcast
from ..plans.extracts import extract_postal_tables_from, with_extract
from ..sources.sink import write_delimited
from .runner import run_to_end

EXTRACT_FILE_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"


def extract_file_stream(spark: SparkSession, source: str, files_per_trigger: int = 1) -> DataFrame:
    """Extract files read as a stream from Parquet files landing in ``source``."""
    return (spark.readStream.schema(EXTRACT_FILE_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger).parquet(source))


def _rebuild(output: str):
    landing, tables_dir, text_dir = (f"{output}/landing", f"{output}/tables",
                                     f"{output}/text")

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        landed = with_extract(batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
        (landed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("extract", "batch_id").parquet(landing))
        touched = landed.select("extract").distinct()
        if touched.isEmpty():
            return
        files = (spark.read.parquet(landing).where(F.col("batch_id") <= batch_id)
                 .join(bounded_broadcast(touched), "extract"))
        # The newest landing of a path is its current version.
        w = Window.partitionBy("path").orderBy(F.desc("modification_time"), F.desc("batch_id"))
        current = (files.withColumn("_r", F.row_number().over(w)).where("_r = 1")
                   .select("path", "modification_time", "length", "content"))
        rebuilt = extract_postal_tables_from(current)
        (rebuilt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("extract").parquet(tables_dir))
        written = (spark.read.schema(rebuilt.schema).option("basePath", tables_dir).parquet(tables_dir)
                   .join(bounded_broadcast(touched), "extract", "left_semi"))
        write_delimited(written, text_dir, columns=POSTAL_COLUMNS, partition_by="extract")

    return process


def extracts_to_postal_tables(spark: SparkSession, source: str, output: str,
                              checkpoint: str) -> DataFrame:
    """Run the stream until all landed files are processed; return the
    postal tables of all extracts as they now stand."""
    run_to_end(extract_file_stream(spark, source).writeStream.foreachBatch(_rebuild(output)),
               checkpoint)
    schema = ", ".join(f"{c} {'bigint' if c == 'MUNICIPIO_IBGE' else 'string'}"
                       for c in POSTAL_COLUMNS)
    try:
        tables = spark.read.schema(f"{schema}, extract string").parquet(f"{output}/tables")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        tables = spark.createDataFrame([], f"{schema}, extract string")
    return tables.select("extract", *POSTAL_COLUMNS)
