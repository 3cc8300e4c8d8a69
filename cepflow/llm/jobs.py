"""Jobs over whole stored tables: ``(spark, folder) -> DataFrame``, where
``folder`` holds ``documents.parquet`` and the other tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_folder
from ..sources.tables import read_table
from . import alignment, mixing, passages, phrases, quality, shards, simhash, tokens, toxicity, vectors, warc
from .common import held_out


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 512."""
    return tokens.count_tokens(read_table(spark, folder, "documents"),
                               tokens.tokenizer_path("byte_bpe_50k.json"))


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers cover each other in every document."""
    aligned = alignment.align_tokens(read_table(spark, folder, "documents"), tokens.tokenizer_path("byte_bpe_50k.json"),
                                     tokens.tokenizer_path("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    return alignment.link_strength(aligned.withColumn("groups", digest)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    sharded = shards.shard_documents(docs, 24, scratch_folder(spark, "slot-maps"))
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                          F.col("row_in_shard").alias("slot"),
                          F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    groups = simhash.near_duplicates(read_table(spark, folder, "documents"), words=3, distance=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how many words of them."""
    found = phrases.benchmark_hits(read_table(spark, folder, "documents"),
                                   read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return vectors.near_duplicate_vectors(read_table(spark, folder, "embeddings"), cosine=0.9)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC files, and what the archives then hold."""
    archive = scratch_folder(spark, "warc")
    warc.write_archives(read_table(spark, folder, "pages"), archive)
    held = warc.read_archives(spark, archive)
    return held.select(F.col("page_id").cast("long"), "payload_bytes", "payload_digest", "record_type",
                       F.col("refers_to").cast("long"))


#: From this score on, a document counts as good, or as toxic.
GOOD, TOXIC = 0.7, 0.3


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is never learned from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = quality.train(docs, read_table(spark, folder, "labels").where(~held_out()))
    return (quality.score_quality(docs, model)
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is never learned from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.train(docs, read_table(spark, folder, "labels").where(~held_out()))
    return (toxicity.score_toxicity(docs, model)
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted")))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 13 words or more that
    an earlier document has."""
    left = passages.remove_repeats(read_table(spark, folder, "documents"), length=13)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
