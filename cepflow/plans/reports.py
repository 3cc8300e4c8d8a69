"""Report jobs over the stored record tables, each with check SQL.

Jobs take ``(spark, folder)``; ``*_SQL`` states the same result in DuckDB
SQL over the tables registered as views under their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..duckdb_sql import (sql_clean_cep, sql_decode, sql_label, sql_parse_id,
                          sql_parse_id_nonzero, sql_search_key, sql_strip)
from ..operators import hierarchy, quality, reports
from ..layouts import POSTAL_COLUMNS
from ..session import scratch_folder
from ..sources import tables
from ..sources.sink import write_delimited
from .postal import POSTAL_TABLE_SQL, build_postal_table, build_postal_table_inheriting_codes


def _srl(spark, folder):
    return (tables.streets(spark, folder), tables.neighbourhoods(spark, folder),
            tables.localities(spark, folder))


def postal_table(spark: SparkSession, folder: str) -> DataFrame:
    """The clean postal-code table of the stored record tables."""
    s, n, l_ = _srl(spark, folder)
    return build_postal_table(s, n, l_)


def postal_table_compat(spark: SparkSession, folder: str) -> DataFrame:
    """The postal-code table with the original tool's cell values."""
    s, n, l_ = _srl(spark, folder)
    return build_postal_table(s, n, l_, mode="compat")


# ---------------------------------------------------------------- counts


def streets_per_locality(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct streets and distinct postal codes per locality id."""
    return reports.streets_per_locality(tables.streets(spark, folder))


STREETS_PER_LOCALITY_SQL = f"""
SELECT {sql_parse_id('loc_nu')} AS cod_localidade, count(DISTINCT log_nu) AS streets,
       count(DISTINCT {sql_clean_cep('cep')}) AS ceps
FROM street_records GROUP BY 1"""


def streets_per_state_type(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct streets per state and normalised street type."""
    return reports.streets_per_state_type(tables.streets(spark, folder))


STREETS_PER_STATE_TYPE_SQL = f"""
SELECT ufe_sg, upper({sql_strip('tlo_tx')}) AS tipo, count(DISTINCT log_nu) AS streets
FROM street_records GROUP BY 1, 2"""


def top_localities_by_streets(spark: SparkSession, folder: str) -> DataFrame:
    """The five localities with most streets in each state, ranked."""
    return reports.top_localities_by_streets(tables.streets(spark, folder))


TOP_LOCALITIES_BY_STREETS_SQL = f"""
WITH c AS (SELECT ufe_sg, {sql_parse_id('loc_nu')} AS cod_localidade,
                  count(DISTINCT log_nu) AS streets
           FROM street_records WHERE {sql_parse_id('loc_nu')} IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY ufe_sg
                      ORDER BY streets DESC, cod_localidade) AS INTEGER) AS rank FROM c)
SELECT ufe_sg, rank, cod_localidade, streets FROM r WHERE rank <= 5"""


def locality_type_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct localities per state and decoded type."""
    return reports.locality_type_summary(tables.localities(spark, folder))


LOCALITY_TYPE_SUMMARY_SQL = f"""
SELECT ufe_sg, {sql_decode('loc_in_tipo_loc')} AS desc_localidade,
       count(DISTINCT {sql_parse_id('loc_nu')}) AS localities
FROM locality_records GROUP BY 1, 2"""


def streets_per_municipality(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct streets per municipality code, through their locality."""
    return reports.streets_per_municipality(tables.streets(spark, folder),
                                            tables.localities(spark, folder))


STREETS_PER_MUNICIPALITY_SQL = f"""
SELECT l.m AS municipio_ibge, count(DISTINCT s.log_nu) AS streets
FROM (SELECT log_nu, {sql_parse_id('loc_nu')} AS k FROM street_records) s
LEFT JOIN (SELECT DISTINCT {sql_parse_id('loc_nu')} AS k, {sql_parse_id_nonzero('mun_nu')} AS m
           FROM locality_records) l ON s.k = l.k
GROUP BY 1"""


def street_name_index(spark: SparkSession, folder: str) -> DataFrame:
    """Accent- and case-insensitive street-name index per locality."""
    return reports.street_name_index(tables.streets(spark, folder))


_KEY = sql_search_key(sql_label('tlo_tx', 'log_no'))
STREET_NAME_INDEX_SQL = f"""
SELECT search_key, cod_localidade, count(DISTINCT log_nu) AS streets,
       coalesce(list_sort(list_distinct(list(cep) FILTER (WHERE cep IS NOT NULL))), []) AS ceps
FROM (SELECT {_KEY} AS search_key, {sql_parse_id('loc_nu')} AS cod_localidade, log_nu,
             {sql_clean_cep('cep')} AS cep FROM street_records) t
WHERE search_key IS NOT NULL GROUP BY 1, 2"""


def approx_distinct_ceps_per_state(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct postal codes per state (HyperLogLog++)."""
    return reports.approx_distinct_ceps_per_state(tables.streets(spark, folder))


# Exact distinct counts; the estimate must lie within 5% of these.
EXACT_DISTINCT_CEPS_PER_STATE_SQL = f"""
SELECT ufe_sg, CAST(count(DISTINCT {sql_clean_cep('cep')}) AS DOUBLE) AS ceps_estimate
FROM street_records GROUP BY 1"""


def sample_postal_rows_per_state(spark: SparkSession, folder: str) -> DataFrame:
    """One-percent Bernoulli sample of the clean postal table (per state)."""
    return reports.sample_rows(postal_table(spark, folder), 0.01)


def locality_wide_ceps(spark: SparkSession, folder: str) -> DataFrame:
    """Localities with a locality-wide code, flagged when streets name them."""
    return reports.locality_wide_ceps(tables.streets(spark, folder),
                                      tables.localities(spark, folder))


LOCALITY_WIDE_CEPS_SQL = f"""
SELECT l.*, l.cod_localidade IN (SELECT {sql_parse_id('loc_nu')} FROM street_records
                                 WHERE {sql_parse_id('loc_nu')} IS NOT NULL) AS has_streets
FROM (SELECT DISTINCT {sql_parse_id('loc_nu')} AS cod_localidade, {sql_clean_cep('cep')} AS cep,
             loc_no AS nome_localidade, ufe_sg AS uf, {sql_decode('loc_in_tipo_loc')} AS desc_localidade
      FROM locality_records) l
WHERE l.cod_localidade IS NOT NULL AND l.cep IS NOT NULL"""

# ---------------------------------------------------------------- hierarchy


def resolve_locality_root(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level ancestor and depth of every locality id."""
    return hierarchy.resolve_locality_root(tables.localities(spark, folder))


_PARENTS_SQL = f"""
p0 AS (SELECT {sql_parse_id('loc_nu')} AS id, min({sql_parse_id('loc_nu_sub')}) AS parent,
              min({sql_parse_id_nonzero('mun_nu')}) AS code
       FROM locality_records WHERE {sql_parse_id('loc_nu')} IS NOT NULL GROUP BY 1),
p AS (SELECT id, CASE WHEN parent IN (SELECT id FROM p0) THEN parent END AS parent, code FROM p0)"""

RESOLVE_LOCALITY_ROOT_SQL = f"""
WITH RECURSIVE {_PARENTS_SQL},
walk(start, cur, depth, seen) AS (
  SELECT id, id, 0, [id] FROM p
  UNION ALL
  SELECT w.start, p.parent, w.depth + 1, list_append(w.seen, p.parent)
  FROM walk w JOIN p ON p.id = w.cur
  WHERE p.parent IS NOT NULL AND NOT list_contains(w.seen, p.parent)),
cyc AS (SELECT DISTINCT w.start FROM walk w JOIN p ON p.id = w.cur
        WHERE p.parent IS NOT NULL AND list_contains(w.seen, p.parent)),
ends AS (SELECT w.start, w.cur, w.depth FROM walk w JOIN p ON p.id = w.cur WHERE p.parent IS NULL)
SELECT p.id AS loc_nu,
       CASE WHEN p.id NOT IN (SELECT start FROM cyc) THEN e.cur END AS root,
       CAST(CASE WHEN p.id NOT IN (SELECT start FROM cyc) THEN e.depth END AS INTEGER) AS depth
FROM p LEFT JOIN ends e ON e.start = p.id"""


def inherit_municipality_code(spark: SparkSession, folder: str) -> DataFrame:
    """Municipality code of every locality id, inherited up its parents."""
    return hierarchy.inherit_municipality_code(tables.localities(spark, folder))


INHERIT_MUNICIPALITY_CODE_SQL = f"""
WITH RECURSIVE {_PARENTS_SQL},
walk(start, cur, seen) AS (
  SELECT id, id, [id] FROM p
  UNION ALL
  SELECT w.start, p.parent, list_append(w.seen, p.parent)
  FROM walk w JOIN p ON p.id = w.cur
  WHERE p.code IS NULL AND p.parent IS NOT NULL AND NOT list_contains(w.seen, p.parent)),
found AS (SELECT w.start, p.code, p.id AS src FROM walk w JOIN p ON p.id = w.cur
          WHERE p.code IS NOT NULL)
SELECT p.id AS loc_nu, f.code AS municipio_ibge, f.src AS source_loc_nu
FROM p LEFT JOIN found f ON f.start = p.id"""

# ---------------------------------------------------------------- quality


def orphan_street_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Streets whose locality or neighbourhood id matches nothing."""
    s, n, l_ = _srl(spark, folder)
    return quality.orphan_street_keys(s, n, l_)


ORPHAN_STREET_KEYS_SQL = f"""
WITH s AS (SELECT DISTINCT log_nu, loc_nu, bai_nu_ini FROM street_records),
f AS (SELECT log_nu, loc_nu, bai_nu_ini,
        loc_nu IS NOT NULL AND coalesce({sql_parse_id('loc_nu')} NOT IN
          (SELECT {sql_parse_id('loc_nu')} FROM locality_records
           WHERE {sql_parse_id('loc_nu')} IS NOT NULL), true) AS missing_locality,
        bai_nu_ini IS NOT NULL AND coalesce({sql_parse_id('bai_nu_ini')} NOT IN
          (SELECT {sql_parse_id('bai_nu')} FROM neighbourhood_records
           WHERE {sql_parse_id('bai_nu')} IS NOT NULL), true) AS missing_neighbourhood
      FROM s)
SELECT * FROM f WHERE missing_locality OR missing_neighbourhood"""


def dimension_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Locality and neighbourhood ids carrying more than one name."""
    _, n, l_ = _srl(spark, folder)
    return quality.dimension_key_conflicts(n, l_)


DIMENSION_KEY_CONFLICTS_SQL = f"""
SELECT * FROM (
  SELECT 'locality' AS kind, {sql_parse_id('loc_nu')} AS id, count(*) AS rows,
         list_sort(list_distinct(list(loc_no) FILTER (WHERE loc_no IS NOT NULL))) AS names
  FROM locality_records WHERE {sql_parse_id('loc_nu')} IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'neighbourhood', {sql_parse_id('bai_nu')}, count(*),
         list_sort(list_distinct(list(bai_no) FILTER (WHERE bai_no IS NOT NULL)))
  FROM neighbourhood_records WHERE {sql_parse_id('bai_nu')} IS NOT NULL GROUP BY 2)
WHERE len(names) > 1"""


def cep_format_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Street lines whose postal code is present but malformed."""
    return quality.cep_format_violations(tables.streets(spark, folder))


CEP_FORMAT_VIOLATIONS_SQL = """
SELECT DISTINCT log_nu, source_file, cep FROM street_records
WHERE cep IS NOT NULL AND (NOT regexp_full_match(cep, '[0-9]{8}') OR cep = '00000000')"""


def neighbourhood_locality_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Streets whose first neighbourhood lies in another locality."""
    s, n, _ = _srl(spark, folder)
    return quality.neighbourhood_locality_mismatch(s, n)


NEIGHBOURHOOD_LOCALITY_MISMATCH_SQL = f"""
SELECT DISTINCT s.log_nu, s.sl AS street_locality, b.bl AS neighbourhood_locality
FROM (SELECT log_nu, {sql_parse_id('loc_nu')} AS sl, {sql_parse_id('bai_nu_ini')} AS k
      FROM street_records) s
JOIN (SELECT {sql_parse_id('bai_nu')} AS k, {sql_parse_id('loc_nu')} AS bl
      FROM neighbourhood_records) b ON s.k = b.k
WHERE s.sl IS NOT NULL AND b.bl IS NOT NULL AND s.sl <> b.bl"""


def shard_state_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Street lines whose state differs from their shard file's state."""
    return quality.shard_state_mismatch(tables.streets(spark, folder))


SHARD_STATE_MISMATCH_SQL = """
SELECT DISTINCT log_nu, ufe_sg, source_file FROM street_records
WHERE source_file IS DISTINCT FROM 'LOG_LOGRADOURO_' || ufe_sg || '.TXT'"""


def duplicate_cep_report(spark: SparkSession, folder: str) -> DataFrame:
    """Postal codes shared by more than one street, with the streets."""
    return quality.duplicate_cep_report(tables.streets(spark, folder))


DUPLICATE_CEP_REPORT_SQL = f"""
SELECT cep, count(*) AS streets, list_sort(list(log_nu)) AS log_nus
FROM (SELECT DISTINCT {sql_clean_cep('cep')} AS cep, log_nu FROM street_records) t
WHERE cep IS NOT NULL GROUP BY cep HAVING count(*) > 1"""


def repeated_street_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Street ids delivered in more than one row."""
    return quality.repeated_street_rows(tables.streets(spark, folder))


REPEATED_STREET_ROWS_SQL = """
SELECT log_nu, count(*) AS copies FROM street_records GROUP BY 1 HAVING count(*) > 1"""


def street_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per shard file: lines, distinct streets and counts of each defect."""
    return quality.street_quality_summary(tables.streets(spark, folder))


STREET_QUALITY_SUMMARY_SQL = f"""
SELECT source_file, count(*) AS lines, count(DISTINCT log_nu) AS distinct_streets,
       count(*) FILTER (WHERE cep IS NULL) AS null_cep,
       count(*) FILTER (WHERE cep IS NOT NULL AND {sql_clean_cep('cep')} IS NULL) AS bad_cep,
       count(*) FILTER (WHERE loc_nu IS NULL) AS null_locality,
       count(*) FILTER (WHERE loc_nu IS NOT NULL AND {sql_parse_id('loc_nu')} IS NULL) AS bad_locality,
       count(*) FILTER (WHERE bai_nu_ini IS NOT NULL AND {sql_parse_id('bai_nu_ini')} IS NULL)
         AS bad_neighbourhood,
       count(*) FILTER (WHERE tlo_tx IS NULL) AS null_type
FROM street_records GROUP BY 1"""


def write_postal_snapshot(spark: SparkSession, folder: str, path: str) -> str:
    """Write the clean postal table as Parquet at ``path`` (replacing it), for
    jobs that join against a fixed table many times, such as streams.  It is sorted
    by code, with a folder for each ``area`` (a code's first two digits), so a join
    with a few codes reads a few folders."""
    postal = postal_table(spark, folder).withColumn("area", F.substring("CEP", 1, 2).cast("int"))
    (postal.repartitionByRange("area", "CEP").sortWithinPartitions("area", "CEP")
     .write.mode("overwrite").partitionBy("area").parquet(path))
    return path


def write_postal_text(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean postal table as one ';'-separated UTF-8 text with a
    header, in parallel parts (in a fresh folder of the session's checkpoint root) and return
    the written lines."""
    output = scratch_folder(spark, "postal-text")
    write_delimited(postal_table(spark, folder), output, columns=POSTAL_COLUMNS)
    return spark.read.option("lineSep", "\n").text(output).withColumnRenamed("value", "line")


def quarantine_cep_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Write the street lines with malformed postal codes as a quarantine
    table (Parquet, fresh folder of the checkpoint root); return them."""
    output = scratch_folder(spark, "cep-violations")
    cep_format_violations(spark, folder).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def cep_ranges_per_locality(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest and highest postal code, codes and streets per locality."""
    return reports.cep_ranges_per_locality(tables.streets(spark, folder))


CEP_RANGES_PER_LOCALITY_SQL = f"""
SELECT {sql_parse_id('loc_nu')} AS cod_localidade, min({sql_clean_cep('cep')}) AS first_cep,
       max({sql_clean_cep('cep')}) AS last_cep, count(DISTINCT {sql_clean_cep('cep')}) AS ceps,
       count(DISTINCT log_nu) AS streets
FROM street_records GROUP BY 1"""


def postal_table_inheriting_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The clean postal table with inherited municipality codes."""
    s, n, l_ = _srl(spark, folder)
    return build_postal_table_inheriting_codes(s, n, l_)


# The postal table with the street's locality id kept, to look up the code
# its locality inherits.
_POSTAL_WITH_LOCALITY_SQL = POSTAL_TABLE_SQL.replace(
    "SELECT s.CEP, s.LOGRADOURO", "SELECT s.COD_LOCALIDADE AS COD_LOC_S, s.CEP, s.LOGRADOURO", 1)
POSTAL_TABLE_INHERITING_CODES_SQL = f"""
WITH RECURSIVE {_PARENTS_SQL},
walk(start, cur, seen) AS (
  SELECT id, id, [id] FROM p
  UNION ALL
  SELECT w.start, p.parent, list_append(w.seen, p.parent)
  FROM walk w JOIN p ON p.id = w.cur
  WHERE p.code IS NULL AND p.parent IS NOT NULL AND NOT list_contains(w.seen, p.parent)),
found AS (SELECT w.start, p.code FROM walk w JOIN p ON p.id = w.cur WHERE p.code IS NOT NULL)
SELECT t.CEP, t.LOGRADOURO, t.COMPLEMENTO_LOGRADOURO, t.NOME_BAIRRO, t.NOME_LOCALIDADE,
       t.DESC_LOCALIDADE,
       CASE WHEN t.NOME_LOCALIDADE IS NOT NULL THEN coalesce(t.MUNICIPIO_IBGE, f.code) END
         AS MUNICIPIO_IBGE,
       t.UF
FROM ({_POSTAL_WITH_LOCALITY_SQL}) t LEFT JOIN found f ON f.start = t.COD_LOC_S"""
