"""Running streams to the end of their input, and the batch-id changelog sink
used by jobs whose results are updated in place."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> None:
    """Start the stream with an available-now trigger (everything landed so
    far, then stop) and wait for it; progress is kept in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_changelog(output: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch's rows under
    ``output/batch_id=<id>``; a replayed batch overwrites its own folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")
    return write


def read_changelog(spark: SparkSession, output: str, keys: list[str], values: list[str],
                   schema: str, before: int | None = None) -> DataFrame:
    """The latest value of every key across a batch-id changelog, or across its batches
    ``before`` one."""
    log = spark.read.schema(f"{schema}, batch_id bigint").parquet(output)
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    latest = F.max_by(F.struct(*values), "batch_id")
    return log.groupBy(*keys).agg(latest.alias("_v")).select(*keys, *[f"_v.{v}" for v in values])
