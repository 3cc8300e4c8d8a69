"""Each step of the postal-table build, runnable on its own over the stored
record tables, so a data team can inspect any stage of the cleaning.

Every job takes ``(spark, folder)`` where ``folder`` holds the Parquet
tables, and returns a lazy DataFrame.  ``*_SQL`` constants state the same
result in DuckDB SQL over the tables registered under their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..duckdb_sql import (sql_decode, sql_newline, sql_parse_id, sql_parse_id_nonzero,
                          sql_strip)
from ..layouts import NA_TOKENS, NEIGHBOURHOOD_RENAMES, STREET_PROJECTION
from ..operators import cleaning, joins
from ..sources import tables

# ---------------------------------------------------------------- projections


def project_street_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Street columns the postal table needs, in the original tool's order."""
    return cleaning.project_columns(tables.streets(spark, folder), STREET_PROJECTION)


PROJECT_STREET_COLUMNS_SQL = f"SELECT {', '.join(STREET_PROJECTION)} FROM street_records"


def rename_neighbourhood_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbourhood columns under the postal table's working names."""
    return cleaning.rename_columns(tables.neighbourhoods(spark, folder),
                                   NEIGHBOURHOOD_RENAMES)


RENAME_NEIGHBOURHOOD_COLUMNS_SQL = """
SELECT bai_nu AS COD_BAIRRO, ufe_sg, loc_nu AS COD_LOCALIDADE, bai_no AS NOME_BAIRRO,
       bai_no_abrev FROM neighbourhood_records"""

_TEXT_STREET_COLUMNS = ["log_no", "log_complemento", "cep", "tlo_tx", "log_no_abrev"]


def drop_empty_street_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Street text columns, without rows in which all of them are NULL."""
    s = cleaning.project_columns(tables.streets(spark, folder), _TEXT_STREET_COLUMNS)
    return cleaning.drop_empty_rows(s)


DROP_EMPTY_STREET_ROWS_SQL = (
    f"SELECT {', '.join(_TEXT_STREET_COLUMNS)} FROM street_records WHERE "
    + " OR ".join(f"{c} IS NOT NULL" for c in _TEXT_STREET_COLUMNS))


def distinct_street_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Street lines with exact repeats removed."""
    return cleaning.distinct_rows(tables.streets(spark, folder))


DISTINCT_STREET_ROWS_SQL = "SELECT DISTINCT * FROM street_records"


def na_tokens_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Street records with the original reader's missing-value tokens as NULL."""
    return cleaning.infer_values(tables.streets(spark, folder))


def _na_sql(c: str) -> str:
    toks = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)
    return f"CASE WHEN {c} IN ({toks}) THEN NULL ELSE {c} END AS {c}"


_STREET_ALL = ["log_nu", "ufe_sg", "loc_nu", "bai_nu_ini", "bai_nu_fim", "log_no",
               "log_complemento", "cep", "tlo_tx", "log_sta_tlo", "log_no_abrev", "source_file"]
NA_TOKENS_TO_NULL_SQL = f"SELECT {', '.join(_na_sql(c) for c in _STREET_ALL)} FROM street_records"

# ---------------------------------------------------------------- scalar steps


def street_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each street line's display label from its type and name."""
    return cleaning.street_labels(tables.streets(spark, folder))


STREET_LABELS_SQL = (
    "SELECT log_nu, NULLIF(" + sql_strip("concat_ws(' ', tlo_tx, log_no)")
    + ", '') AS logradouro FROM street_records")


def decode_locality_types(spark: SparkSession, folder: str) -> DataFrame:
    """The one-letter locality type with its decoded name."""
    return cleaning.locality_type_names(tables.localities(spark, folder))


DECODE_LOCALITY_TYPES_SQL = (f"SELECT loc_nu, loc_in_tipo_loc, {sql_decode('loc_in_tipo_loc')} "
                             "AS desc_localidade FROM locality_records")


def fill_missing_neighbourhood_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbourhood records with every NULL cell as the text '0'."""
    return cleaning.fill_missing(tables.neighbourhoods(spark, folder))


FILL_MISSING_NEIGHBOURHOOD_CELLS_SQL = """
SELECT coalesce(bai_nu, '0') AS bai_nu, coalesce(ufe_sg, '0') AS ufe_sg,
       coalesce(loc_nu, '0') AS loc_nu, coalesce(bai_no, '0') AS bai_no,
       coalesce(bai_no_abrev, '0') AS bai_no_abrev FROM neighbourhood_records"""


def municipality_values(spark: SparkSession, folder: str) -> DataFrame:
    """Municipality codes as doubles with +inf as NULL."""
    return cleaning.municipality_values(tables.localities(spark, folder))


_MUN_T = sql_strip("mun_nu")
MUNICIPALITY_VALUES_SQL = f"""
SELECT loc_nu,
  CASE WHEN regexp_matches({_MUN_T}, '^(?i)-(inf|infinity)$') THEN '-inf'::DOUBLE
       WHEN regexp_matches({_MUN_T}, '^(?i)[+]?(inf|infinity)$') THEN NULL
       WHEN regexp_matches({_MUN_T}, '^[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?$')
       THEN TRY_CAST({_MUN_T} AS DOUBLE) END AS mun_value
FROM locality_records"""


def neighbourhood_ids_as_text(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed neighbourhood ids written back as text, NULL as 'nan'."""
    return cleaning.neighbourhood_ids_as_text(tables.neighbourhoods(spark, folder))


NEIGHBOURHOOD_IDS_AS_TEXT_SQL = f"""
SELECT coalesce(CAST({sql_parse_id('bai_nu')} AS VARCHAR), 'nan') AS cod_bairro,
       coalesce(CAST({sql_parse_id('loc_nu')} AS VARCHAR), 'nan') AS cod_localidade,
       coalesce(bai_no, 'nan') AS nome_bairro FROM neighbourhood_records"""


def strict_cep_integers(spark: SparkSession, folder: str) -> DataFrame:
    """Postal codes as bigint; any non-numeric code fails the query."""
    return cleaning.strict_cep_integers(tables.streets(spark, folder))


def street_names_one_line(spark: SparkSession, folder: str) -> DataFrame:
    """Street names with line feeds removed."""
    return cleaning.street_names_one_line(tables.streets(spark, folder))


STREET_NAMES_ONE_LINE_SQL = f"SELECT log_nu, {sql_newline('log_no')} AS log_no FROM street_records"


def parsed_street_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Street join keys parsed leniently to bigint."""
    return cleaning.parsed_street_keys(tables.streets(spark, folder))


PARSED_STREET_KEYS_SQL = (f"SELECT log_nu, {sql_parse_id('loc_nu')} AS cod_localidade, "
                          f"{sql_parse_id('bai_nu_ini')} AS cod_bairro FROM street_records")


def municipality_sentinel(spark: SparkSession, folder: str) -> DataFrame:
    """Municipality code with numeric 0 as NULL, status text untouched."""
    return cleaning.municipality_sentinel(tables.localities(spark, folder))


MUNICIPALITY_SENTINEL_SQL = (f"SELECT loc_nu, {sql_parse_id_nonzero('mun_nu')} AS municipio_ibge, "
                             "loc_in_sit FROM locality_records")

# ---------------------------------------------------------------- joins


def streets_with_locality(spark: SparkSession, folder: str) -> DataFrame:
    """Every street line with its locality's name, type and municipality code."""
    return joins.join_locality(tables.streets(spark, folder), tables.localities(spark, folder))


STREETS_WITH_LOCALITY_SQL = f"""
SELECT s.log_nu, s.k AS cod_localidade, l.loc_no AS nome_localidade, l.d AS desc_localidade,
       l.m AS municipio_ibge
FROM (SELECT log_nu, {sql_parse_id('loc_nu')} AS k FROM street_records) s
LEFT JOIN (SELECT {sql_parse_id('loc_nu')} AS k, loc_no, {sql_decode('loc_in_tipo_loc')} AS d,
                  {sql_parse_id_nonzero('mun_nu')} AS m FROM locality_records) l ON s.k = l.k"""


def streets_with_neighbourhood(spark: SparkSession, folder: str) -> DataFrame:
    """Every street line with the name of its first neighbourhood."""
    return joins.join_neighbourhood(tables.streets(spark, folder),
                                    tables.neighbourhoods(spark, folder))


STREETS_WITH_NEIGHBOURHOOD_SQL = f"""
SELECT s.log_nu, s.k AS cod_bairro, b.bai_no AS nome_bairro
FROM (SELECT log_nu, {sql_parse_id('bai_nu_ini')} AS k FROM street_records) s
LEFT JOIN (SELECT {sql_parse_id('bai_nu')} AS k, bai_no FROM neighbourhood_records) b
       ON s.k = b.k"""
