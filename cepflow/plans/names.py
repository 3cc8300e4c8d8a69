"""Jobs over street names and postal codes in use, each with check SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..duckdb_sql import sql_clean_cep, sql_parse_id
from ..operators import ranges, typos
from ..operators.reports import street_name_index
from ..sources import tables
from .reports import STREET_NAME_INDEX_SQL


def similar_street_names(spark: SparkSession, folder: str) -> DataFrame:
    """Street names of one locality that differ by a single typing error."""
    return typos.similar_names(street_name_index(tables.streets(spark, folder)))


def sql_one_error(a: str, b: str) -> str:
    """Whether two texts with equal digits are one typing error apart."""
    return (f"(abs(length({a}) - length({b})) <= 1 AND regexp_replace({a}, '[^0-9]', '', 'g') = regexp_replace({b}, '[^0-9]', '', 'g') "
            f"AND levenshtein({a}, {b}) = 1)")


SIMILAR_STREET_NAMES_SQL = f"""
WITH n AS ({STREET_NAME_INDEX_SQL})
SELECT a.cod_localidade, a.search_key AS name_a, b.search_key AS name_b, a.streets AS streets_a, b.streets AS streets_b
FROM n a JOIN n b ON a.cod_localidade = b.cod_localidade AND a.search_key < b.search_key
WHERE {sql_one_error('a.search_key', 'b.search_key')}"""


def cep_routing_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """The fewest ranges of postal codes that each lead to one destination."""
    return ranges.routing_ranges(ranges.code_destinations(tables.streets(spark, folder), tables.localities(spark, folder)))


CEP_ROUTING_RANGES_SQL = f"""
WITH u AS (SELECT {sql_clean_cep('cep')} AS cep, {sql_parse_id('loc_nu')} AS place FROM street_records
           UNION ALL SELECT {sql_clean_cep('cep')}, {sql_parse_id('loc_nu')} FROM locality_records),
d AS (SELECT cep, coalesce(list_sort(list_distinct(list(place) FILTER (WHERE place IS NOT NULL))), []) AS localities
      FROM u WHERE cep IS NOT NULL GROUP BY 1),
t AS (SELECT *, CASE WHEN lag(localities) OVER (ORDER BY cep) = localities THEN 0 ELSE 1 END AS turns FROM d),
r AS (SELECT *, sum(turns) OVER (ORDER BY cep) AS run FROM t)
SELECT min(cep) AS first_cep, max(cep) AS last_cep, any_value(localities) AS localities, count(*) AS codes
FROM r GROUP BY run"""
