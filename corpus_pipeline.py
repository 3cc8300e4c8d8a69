"""From raw documents to a sharded training corpus.

Each stage takes what the one before kept, with the folder of the other tables,
and returns a DataFrame; ``run`` writes every result as Parquet before the next
stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cepflow.llm import mixing, phrases, quality, shards, simhash
from cepflow.llm.common import held_out, stored
from cepflow.llm.jobs import GOOD
from cepflow.session import scratch_folder
from cepflow.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.  If no document has a
    label to learn from, nothing is known against any, and all stay."""
    model = quality.train(docs, read_table(spark, sf_dir, "labels").where(~held_out()))
    if model is None:
        return docs
    scored = quality.score_quality(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.where(F.col("score") >= GOOD).select("row.*")


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one(docs, words=3, distance=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return phrases.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out whole documents until each source has its share."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text", "source")
    return mixing.repeat_taken(mixing.mix_sources(rows, whole=True)).select("row.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put every row into one of 24 shards of near equal bytes.  Columns are added,
    unless the documents have one of that name."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    sharded = shards.shard_documents(rows, 24, scratch_folder(spark, "slot-maps"))
    own = {c.lower() for c in docs.columns}
    return sharded.select("row.*", *[c for c in sharded.columns[len(rows.columns):] if c not in own])


STAGES = [
    ("quality", keep_good),
    ("near-duplicates", keep_distinct),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The sharded corpus made of all documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
