"""Jobs over a storage listing (path, modification_time, length, listed_at),
the bucket inventory in which new extract releases land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..layouts import DATA_FILE_PATTERN
from ..sources import storage, tables

REGIONAL_PREFIX = "dne/regional/"


def _listing(spark, folder):
    return tables.read_table(spark, folder, "storage_listing")


def file_manifest(spark: SparkSession, folder: str, prefix: str = REGIONAL_PREFIX) -> DataFrame:
    """Current version of every file under ``prefix``."""
    return storage.file_manifest(_listing(spark, folder), prefix)


FILE_MANIFEST_SQL = f"""
SELECT path, max(modification_time) AS modification_time,
       max(length) FILTER (WHERE modification_time = mt) AS length
FROM (SELECT *, max(modification_time) OVER (PARTITION BY path) AS mt FROM storage_listing
      WHERE starts_with(path, '{REGIONAL_PREFIX}')) t
GROUP BY path"""


def select_files(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct listed paths matching the data-file pattern."""
    return storage.select_data_files(_listing(spark, folder))


_PATTERN = DATA_FILE_PATTERN.replace("'", "''")
SELECT_FILES_SQL = f"""
SELECT DISTINCT path FROM storage_listing WHERE regexp_matches(path, '^(?:{_PATTERN})')"""


def route_files(spark: SparkSession, folder: str) -> DataFrame:
    """Selected data files with the table each feeds."""
    return storage.route_files(_listing(spark, folder))


_BASE = "upper(regexp_extract(path, '[^/]*$'))"
ROUTE_FILES_SQL = f"""
SELECT path, CASE WHEN contains({_BASE}, 'LOCALIDADE') THEN 'locality'
                  WHEN contains({_BASE}, 'BAIRRO') THEN 'neighbourhood'
                  WHEN contains({_BASE}, 'LOGRADOURO') THEN 'street' END AS kind
FROM ({SELECT_FILES_SQL}) s"""


def first_file(spark: SparkSession, folder: str) -> DataFrame:
    """The file each extract folder uses per kind: the lowest path."""
    return storage.first_file_per_folder(storage.route_files(_listing(spark, folder)))


FIRST_FILE_SQL = f"""
SELECT array_to_string(string_split(path, '/')[1:4], '/') AS folder, kind, min(path) AS path
FROM ({ROUTE_FILES_SQL}) r GROUP BY 1, 2"""


def latest_complete_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Per region, the newest extract folder holding all three kinds."""
    return storage.latest_complete_extract(_listing(spark, folder))


LATEST_COMPLETE_EXTRACT_SQL = f"""
WITH f AS (
  SELECT path, modification_time,
         array_to_string(string_split(path, '/')[1:4], '/') AS folder,
         string_split(path, '/')[2] AS region
  FROM storage_listing),
d AS (
  SELECT *, {_BASE} AS base FROM f
  WHERE starts_with(path, folder || '/Delimitado/')
    AND NOT contains(substr(path, length(folder) + 13), '/')
    AND regexp_matches(regexp_extract(path, '[^/]*$'), '^(?:{_PATTERN})')),
k AS (
  SELECT region, folder, count(DISTINCT CASE WHEN contains(base, 'LOCALIDADE') THEN 'l'
                                             WHEN contains(base, 'BAIRRO') THEN 'b'
                                             WHEN contains(base, 'LOGRADOURO') THEN 's' END) AS kinds,
         max(modification_time) AS newest
  FROM d GROUP BY 1, 2)
SELECT region, arg_max(folder, (newest, folder)) AS folder, max(newest) AS newest
FROM k WHERE kinds = 3 GROUP BY region"""
