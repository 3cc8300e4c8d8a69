"""Dimension joins from the street table, with a size-checked broadcast.

A dimension is broadcast only after counting that it holds at most
``max_broadcast_rows`` rows; a count sends one number per task.
Beyond the bound the join is left to Spark's planner: a shuffle join on the
key, which adaptive execution splits when one key is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import decode_locality_type, parse_id, parse_id_nonzero

# About 50 MB of dimension rows at ~100 bytes a row.
DEFAULT_MAX_BROADCAST_ROWS = 500_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows."""
    return df.count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                      proof: DataFrame | None = None) -> DataFrame:
    """``F.broadcast(df)`` when its row count is proven small, else ``df``.

    ``proof`` is a DataFrame with at least as many rows as ``df`` that is
    cheaper to count, such as the raw table ``df`` was cleaned and
    de-duplicated from (Parquet counts rows from file metadata)."""
    return F.broadcast(df) if has_at_most(proof if proof is not None else df, max_rows) else df


def left_join(facts: DataFrame, dimension: DataFrame, on: str | list[str] | Column,
              max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
              proof: DataFrame | None = None) -> DataFrame:
    """Left outer join that broadcasts the dimension only when it is small."""
    return facts.join(bounded_broadcast(dimension, max_broadcast_rows, proof), on, "left")


def locality_attributes(localities: DataFrame) -> DataFrame:
    """Locality rows as (parsed id, name, decoded type, municipality code)."""
    return localities.select(
        parse_id("loc_nu").alias("cod_localidade"),
        F.col("loc_no").alias("nome_localidade"),
        decode_locality_type("loc_in_tipo_loc").alias("desc_localidade"),
        parse_id_nonzero("mun_nu").alias("municipio_ibge"),
    ).where(F.col("cod_localidade").isNotNull())


def join_locality(streets: DataFrame, localities: DataFrame,
                  max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Every street line with the name, decoded type and municipality code of
    each locality row sharing its parsed locality id (NULL never matches)."""
    s = streets.select("log_nu", parse_id("loc_nu").alias("cod_localidade"))
    joined = left_join(s, locality_attributes(localities), "cod_localidade",
                       max_broadcast_rows, proof=localities)
    return joined.select("log_nu", "cod_localidade", "nome_localidade",
                         "desc_localidade", "municipio_ibge")


def join_neighbourhood(streets: DataFrame, neighbourhoods: DataFrame,
                       max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Every street line with the name of each neighbourhood row whose parsed
    id equals the street's first neighbourhood id; locality plays no part."""
    s = streets.select("log_nu", parse_id("bai_nu_ini").alias("cod_bairro"))
    n = (neighbourhoods.select(parse_id("bai_nu").alias("cod_bairro"),
                               F.col("bai_no").alias("nome_bairro"))
         .where(F.col("cod_bairro").isNotNull()))
    return left_join(s, n, "cod_bairro", max_broadcast_rows, proof=neighbourhoods).select(
        "log_nu", "cod_bairro", "nome_bairro")


__all__ = ["bounded_broadcast", "has_at_most", "left_join", "join_locality",
           "join_neighbourhood", "locality_attributes"]
