"""Reading the stored record and file tables (Parquet, one file per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = [
    "street_records", "locality_records", "neighbourhood_records", "extract_files",
    "postal_archives", "storage_listing", "cep_lookups",
]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def streets(spark: SparkSession, folder: str) -> DataFrame:
    """The stored street records."""
    return read_table(spark, folder, "street_records")


def localities(spark: SparkSession, folder: str) -> DataFrame:
    """The stored locality records."""
    return read_table(spark, folder, "locality_records")


def neighbourhoods(spark: SparkSession, folder: str) -> DataFrame:
    """The stored neighbourhood records."""
    return read_table(spark, folder, "neighbourhood_records")
