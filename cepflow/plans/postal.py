"""The postal-code table: streets joined to their locality and first
neighbourhood, one row per distinct street line and match.

Plan shape (clean mode): one scan per record table with only the needed
columns, a hash-distinct of the cleaned street tuples (partial aggregation
map-side, so repeated lines shrink before the shuffle), then two left joins
whose dimension sides are broadcast only after a row-count check.  The
locality dimension is bounded by the number of localities of the country;
the neighbourhood dimension grows with the data and falls back to a shuffle
join on its id, where adaptive execution splits a hot id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import (clean_cep, clean_newlines, decode_locality_type, digits_only,
                         parse_id, parse_id_nonzero, strict_integer, street_label,
                         street_label_compat)
from ..duckdb_sql import sql_clean_cep, sql_decode, sql_label, sql_newline, sql_parse_id
from ..layouts import POSTAL_COLUMNS
from ..operators.joins import DEFAULT_MAX_BROADCAST_ROWS, bounded_broadcast

CLEAN = "clean"
COMPAT = "compat"


def clean_streets(streets: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Distinct cleaned street tuples with parsed keys."""
    return streets.select(
        *keys,
        clean_cep("cep").alias("CEP"),
        street_label("tlo_tx", "log_no", inner_newlines_to_space=True).alias("LOGRADOURO"),
        clean_newlines("log_complemento").alias("COMPLEMENTO_LOGRADOURO"),
        clean_newlines("ufe_sg").alias("UF"),
        parse_id("log_nu").alias("COD_LOGRADOURO"),
        parse_id("loc_nu").alias("COD_LOCALIDADE"),
        parse_id("bai_nu_ini").alias("COD_BAIRRO"),
    ).distinct()


def clean_localities(localities: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Distinct locality tuples; rows whose id does not parse can never match."""
    return localities.select(
        *keys,
        parse_id("loc_nu").alias("COD_LOCALIDADE"),
        clean_newlines("loc_no").alias("NOME_LOCALIDADE"),
        decode_locality_type("loc_in_tipo_loc").alias("DESC_LOCALIDADE"),
        parse_id_nonzero("mun_nu").alias("MUNICIPIO_IBGE"),
    ).where(F.col("COD_LOCALIDADE").isNotNull()).distinct()


def clean_neighbourhoods(neighbourhoods: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Distinct (id, locality id, name) tuples; the locality id is kept in the
    tuple, as two rows differing only there give two output rows."""
    return neighbourhoods.select(
        *keys,
        parse_id("bai_nu").alias("COD_BAIRRO"),
        parse_id("loc_nu").alias("COD_LOCALIDADE_BAIRRO"),
        clean_newlines("bai_no").alias("NOME_BAIRRO"),
    ).where(F.col("COD_BAIRRO").isNotNull()).distinct()


def build_postal_table(streets: DataFrame, neighbourhoods: DataFrame, localities: DataFrame,
                       mode: str = CLEAN, bad_codes: str = "null",
                       keys: tuple[str, ...] = (),
                       max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                       broadcast_dimensions: bool | None = None,
                       street_ids: bool = False) -> DataFrame:
    """Three record tables (all-text columns, as parsed) to the postal table.

    ``mode="clean"`` gives the intended values: NULL for missing, CEP as an
    eight-digit string, distinct inputs.  ``mode="compat"`` reproduces the
    original tool's cell values: missing text as '0', 'nan' in labels and
    unknown types, integer CEP, duplicates kept, missing keys matching.
    ``bad_codes`` applies to compat only: "raise" fails on a non-numeric CEP
    or municipality code as the original tool did, "null" turns it to NULL.
    ``keys`` names columns (such as the extract a row came from) that are
    kept in front of the output and must also match in both joins, so ids
    only match within their own release.
    ``broadcast_dimensions``: None counts each raw dimension (up to
    ``max_broadcast_rows``) before broadcasting it; True means the caller
    has proven both small; False leaves the choice to Spark's planner and
    adaptive execution, which broadcast only what they measure as small.
    ``street_ids`` (clean mode) adds the parsed street id, ``cod_logradouro``.
    """
    keys = tuple(keys)
    if mode == CLEAN:
        return _build_clean(streets, neighbourhoods, localities, keys, max_broadcast_rows,
                            broadcast_dimensions, street_ids)
    if mode == COMPAT:
        return _build_compat(streets, neighbourhoods, localities, bad_codes, keys,
                             max_broadcast_rows, broadcast_dimensions)
    raise ValueError(f"mode must be '{CLEAN}' or '{COMPAT}', not {mode!r}")


def _dimension(df: DataFrame, raw: DataFrame, max_rows: int, decided: bool | None) -> DataFrame:
    if decided is None:
        return bounded_broadcast(df, max_rows, proof=raw)
    return F.broadcast(df) if decided else df


def _build_clean(streets, neighbourhoods, localities, keys, max_broadcast_rows, decided, street_ids):
    s = clean_streets(streets, keys)
    loc = _dimension(clean_localities(localities, keys), localities, max_broadcast_rows, decided)
    bai = _dimension(clean_neighbourhoods(neighbourhoods, keys).drop("COD_LOCALIDADE_BAIRRO"),
                     neighbourhoods, max_broadcast_rows, decided)
    joined = (s.join(loc, [*keys, "COD_LOCALIDADE"], "left")
              .join(bai, [*keys, "COD_BAIRRO"], "left"))
    ids = [F.col("COD_LOGRADOURO").alias("cod_logradouro")] if street_ids else []
    return joined.select(*keys, *ids, *POSTAL_COLUMNS).na.drop(how="all", subset=POSTAL_COLUMNS)


def build_postal_table_inheriting_codes(streets: DataFrame, neighbourhoods: DataFrame,
                                        localities: DataFrame,
                                        max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS
                                        ) -> DataFrame:
    """The clean postal table where a district or village without its own
    municipality code takes the code of its nearest ancestor that has one
    (the original tool leaves those NULL).

    The walk up the parent links is ``hierarchy.inherit_municipality_code``;
    its result has one row per locality id, so it joins the locality tuples
    on the id without multiplying rows."""
    from ..operators.hierarchy import inherit_municipality_code
    inherited = inherit_municipality_code(localities).select(
        F.col("loc_nu").alias("COD_LOCALIDADE"), F.col("municipio_ibge").alias("_inherited"))
    loc = (clean_localities(localities).join(inherited, "COD_LOCALIDADE", "left")
           .withColumn("MUNICIPIO_IBGE", F.coalesce("MUNICIPIO_IBGE", "_inherited"))
           .drop("_inherited"))
    s = clean_streets(streets)
    loc = bounded_broadcast(loc, max_broadcast_rows, proof=localities)
    bai = bounded_broadcast(clean_neighbourhoods(neighbourhoods).drop("COD_LOCALIDADE_BAIRRO"),
                            max_broadcast_rows, proof=neighbourhoods)
    joined = s.join(loc, "COD_LOCALIDADE", "left").join(bai, "COD_BAIRRO", "left")
    return joined.select(*POSTAL_COLUMNS).na.drop(how="all")


def _compat_text(c: str) -> F.Column:
    """Compat text cell: missing as '0', newline rule."""
    return clean_newlines(F.coalesce(F.col(c), F.lit("0")))


def _compat_key(c: str) -> F.Column:
    """Compat join key: filled with 0 first, then parsed leniently."""
    return parse_id(_compat_text(c))


def _compat_integer(c: str, what: str, bad_codes: str, parsed: F.Column) -> F.Column:
    """``parsed``, with 0 as NULL.  With ``bad_codes="raise"`` a cell that does not
    parse fails the query."""
    if bad_codes == "raise":
        parsed = F.coalesce(parsed, strict_integer(c, what))
    return F.when(parsed != 0, parsed)


def _build_compat(streets, neighbourhoods, localities, bad_codes, keys, max_broadcast_rows,
                  decided):
    s = streets.select(
        *keys,
        _compat_integer("cep", "cep", bad_codes, digits_only("cep")).alias("CEP"),
        street_label_compat("tlo_tx", "log_no").alias("LOGRADOURO"),
        _compat_text("log_complemento").alias("COMPLEMENTO_LOGRADOURO"),
        _compat_text("ufe_sg").alias("UF"),
        _compat_key("loc_nu").alias("COD_LOCALIDADE"),
        _compat_key("bai_nu_ini").alias("COD_BAIRRO"),
    ).withColumn("LOGRADOURO", clean_newlines("LOGRADOURO"))
    decoded = decode_locality_type(_compat_text("loc_in_tipo_loc"))
    loc = localities.select(
        *[F.col(k).alias(f"L_{k}") for k in keys],
        _compat_key("loc_nu").alias("L_COD"),
        _compat_text("loc_no").alias("NOME_LOCALIDADE"),
        F.coalesce(decoded, F.lit("nan")).alias("DESC_LOCALIDADE"),
        _compat_integer("mun_nu", "municipality code", bad_codes, parse_id("mun_nu"))
        .alias("MUNICIPIO_IBGE"),
    )
    bai = neighbourhoods.select(
        *[F.col(k).alias(f"B_{k}") for k in keys],
        _compat_key("bai_nu").alias("B_COD"),
        _compat_text("bai_no").alias("NOME_BAIRRO"),
    )
    loc = _dimension(loc, localities, max_broadcast_rows, decided)
    bai = _dimension(bai, neighbourhoods, max_broadcast_rows, decided)
    on_loc = F.col("COD_LOCALIDADE").eqNullSafe(F.col("L_COD"))
    on_bai = F.col("COD_BAIRRO").eqNullSafe(F.col("B_COD"))
    for k in keys:
        on_loc = on_loc & (F.col(k) == F.col(f"L_{k}"))
        on_bai = on_bai & (F.col(k) == F.col(f"B_{k}"))
    joined = s.join(loc, on_loc, "left").join(bai, on_bai, "left")
    return joined.select(*keys, *POSTAL_COLUMNS)


# Check SQL (DuckDB) for the clean postal table over the three record
# tables registered as views under their names.
POSTAL_TABLE_SQL = f"""
WITH s AS (
  SELECT DISTINCT {sql_clean_cep('cep')} AS CEP, {sql_label('tlo_tx', 'log_no')} AS LOGRADOURO,
         {sql_newline('log_complemento')} AS COMPLEMENTO_LOGRADOURO, {sql_newline('ufe_sg')} AS UF,
         {sql_parse_id('log_nu')} AS COD_LOGRADOURO, {sql_parse_id('loc_nu')} AS COD_LOCALIDADE,
         {sql_parse_id('bai_nu_ini')} AS COD_BAIRRO
  FROM street_records),
l AS (
  SELECT DISTINCT {sql_parse_id('loc_nu')} AS COD_LOCALIDADE, {sql_newline('loc_no')} AS NOME_LOCALIDADE,
         {sql_decode('loc_in_tipo_loc')} AS DESC_LOCALIDADE,
         NULLIF({sql_parse_id('mun_nu')}, 0) AS MUNICIPIO_IBGE
  FROM locality_records),
b AS (
  SELECT DISTINCT {sql_parse_id('bai_nu')} AS COD_BAIRRO, {sql_parse_id('loc_nu')} AS COD_LOC_B,
         {sql_newline('bai_no')} AS NOME_BAIRRO
  FROM neighbourhood_records)
SELECT s.CEP, s.LOGRADOURO, s.COMPLEMENTO_LOGRADOURO, b.NOME_BAIRRO, l.NOME_LOCALIDADE,
       l.DESC_LOCALIDADE, l.MUNICIPIO_IBGE, s.UF
FROM s LEFT JOIN l ON s.COD_LOCALIDADE = l.COD_LOCALIDADE
       LEFT JOIN b ON s.COD_BAIRRO = b.COD_BAIRRO
WHERE NOT (s.CEP IS NULL AND s.LOGRADOURO IS NULL AND s.COMPLEMENTO_LOGRADOURO IS NULL
           AND b.NOME_BAIRRO IS NULL AND l.NOME_LOCALIDADE IS NULL AND l.DESC_LOCALIDADE IS NULL
           AND l.MUNICIPIO_IBGE IS NULL AND s.UF IS NULL)
"""
