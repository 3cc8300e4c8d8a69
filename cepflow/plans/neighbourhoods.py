"""Neighbourhoods for streets that lack one, taken from the nearest postal codes.

Codes of one neighbourhood lie together.  If the closest codes below and above a
street's code, in the same locality, agree on one neighbourhood, it is the street's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..duckdb_sql import sql_clean_cep, sql_newline, sql_parse_id
from ..functions import clean_cep, parse_id
from ..operators.joins import bounded_broadcast
from ..operators.ranges import BLOCK_DIGITS
from ..session import written_once
from ..sources import tables
from .postal import clean_neighbourhoods


def code_neighbourhoods(named: DataFrame) -> DataFrame:
    """(cod_localidade, CEP, own, below, above) of every code in ``named``, whose
    ``low`` and ``high`` are the first and last neighbourhood name of a street.

    Each of the three is a struct with ``name``, which is NULL if the code has
    several neighbourhoods; the struct is NULL if no such code is known.  Codes
    look for neighbours in their block first, so that no task sorts a whole
    locality; the blocks of a locality, at most 10,000, then pass on their ends.
    """
    low, high = F.min("low"), F.max("high")
    own = F.when(low.isNotNull(), F.struct(F.when(low == high, low).alias("name")))
    codes = named.groupBy("cod_localidade", "CEP").agg(own.alias("own"))
    codes = written_once(codes.withColumn("block", F.substring("CEP", 1, BLOCK_DIGITS)), "code-neighbourhoods")

    def nearest(value: str, keys: list[str], order: F.Column) -> F.Column:
        earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.last(value, ignorenulls=True).over(earlier)

    known = F.when(F.col("own").isNotNull(), F.col("CEP"))
    blocks = (codes.groupBy("cod_localidade", "block")
              .agg(F.min_by("own", known).alias("head"), F.max_by("own", known).alias("tail"))
              .select("cod_localidade", "block", nearest("tail", ["cod_localidade"], F.asc("block")).alias("before"),
                      nearest("head", ["cod_localidade"], F.desc("block")).alias("after")))
    inside = ["cod_localidade", "block"]
    return (codes.select("*", nearest("own", inside, F.asc("CEP")).alias("below"), nearest("own", inside, F.desc("CEP")).alias("above"))
            .join(blocks, inside)
            .select("cod_localidade", "CEP", "own", F.coalesce("below", "before").alias("below"),
                    F.coalesce("above", "after").alias("above")))


def fill_neighbourhoods(streets: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """(log_nu, cod_localidade, CEP, NOME_BAIRRO, source) of every street that has a
    code and a locality but no neighbourhood.

    Other streets of its code decide (source ``code``), else the nearest codes on
    both sides (``between``).  Where they name several neighbourhoods, or one side
    has none, the name and the source stay NULL.
    """
    names = clean_neighbourhoods(neighbourhoods).groupBy("COD_BAIRRO").agg(
        F.min("NOME_BAIRRO").alias("low"), F.max("NOME_BAIRRO").alias("high"))
    rows = (streets.select("log_nu", parse_id("loc_nu").alias("cod_localidade"), clean_cep("cep").alias("CEP"),
                           parse_id("bai_nu_ini").alias("COD_BAIRRO"))
            .where("CEP IS NOT NULL AND cod_localidade IS NOT NULL").distinct())
    named = written_once(rows.join(bounded_broadcast(names, proof=neighbourhoods), "COD_BAIRRO", "left"), "named-streets")
    name = (F.when(F.col("own").isNotNull(), F.col("own.name"))
            .when(F.col("below.name") == F.col("above.name"), F.col("below.name")))
    source = F.when(F.col("NOME_BAIRRO").isNotNull(), F.when(F.col("own").isNotNull(), "code").otherwise("between"))
    return (named.where("low IS NULL").join(code_neighbourhoods(named), ["cod_localidade", "CEP"])
            .withColumn("NOME_BAIRRO", name)
            .select("log_nu", "cod_localidade", "CEP", "NOME_BAIRRO", source.alias("source")))


def fill_missing_neighbourhoods(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbourhoods for all stored streets that lack one."""
    return fill_neighbourhoods(tables.streets(spark, folder), tables.neighbourhoods(spark, folder))


FILL_MISSING_NEIGHBOURHOODS_SQL = f"""
WITH s AS (SELECT DISTINCT log_nu, {sql_clean_cep('cep')} AS code, {sql_parse_id('loc_nu')} AS place,
                  {sql_parse_id('bai_nu_ini')} AS bairro FROM street_records),
n AS (SELECT {sql_parse_id('bai_nu')} AS bairro, {sql_newline('bai_no')} AS name FROM neighbourhood_records),
r AS (SELECT log_nu, code, place, name FROM s LEFT JOIN n ON s.bairro = n.bairro WHERE code IS NOT NULL AND place IS NOT NULL),
c AS (SELECT place, code, min(name) AS low, max(name) AS high FROM r WHERE name IS NOT NULL GROUP BY ALL),
m AS (SELECT log_nu, place, code FROM r GROUP BY ALL HAVING count(name) = 0),
d AS (SELECT m.*, o.code IS NOT NULL AS own,
             CASE WHEN o.code IS NOT NULL THEN CASE WHEN o.low = o.high THEN o.low END
                  WHEN b.low = b.high AND a.low = a.high AND a.low = b.low THEN a.low END AS name
      FROM m LEFT JOIN c o ON m.place = o.place AND m.code = o.code
      ASOF LEFT JOIN c b ON m.place = b.place AND m.code > b.code
      ASOF LEFT JOIN c a ON m.place = a.place AND m.code < a.code)
SELECT log_nu, place AS cod_localidade, code AS "CEP", name AS "NOME_BAIRRO",
       CASE WHEN name IS NOT NULL THEN CASE WHEN own THEN 'code' ELSE 'between' END END AS source
FROM d"""
