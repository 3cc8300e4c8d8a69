"""The published directory of postal codes, and suggestions for mistyped ones.

The directory has one entry per code with all its addresses.  It is stored in one
folder per area (the first two digits), sorted by code, so looking up a few codes
reads a few folders.  Each publication goes to a folder of its own; a last small
write names it as the current one, so a stopped run leaves the earlier one in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..duckdb_sql import sql_clean_cep, sql_typed_cep
from ..functions import NFKC, clean_cep, clean_newlines, decode_locality_type, parse_id_nonzero, strip_white_space
from ..layouts import POSTAL_COLUMNS
from ..operators.joins import bounded_broadcast
from ..session import scratch_folder, written_once
from ..sources import tables
from .postal import build_postal_table

ADDRESS = [c for c in POSTAL_COLUMNS if c != "CEP"]


def area_of(cep: str) -> F.Column:
    """The first two digits of a code, as a number."""
    return F.substring(cep, 1, 2).cast("int")


def cep_directory(postal: DataFrame, localities: DataFrame) -> DataFrame:
    """(cep, addresses) of every code of a clean postal table and every locality-wide
    code, whose address is the locality itself.  Addresses are distinct and sorted by
    their fields, NULL first."""
    missing = F.lit(None).cast("string")
    whole = localities.select(
        clean_cep("cep").alias("CEP"), *(missing.alias(c) for c in ADDRESS[:3]), clean_newlines("loc_no").alias("NOME_LOCALIDADE"),
        decode_locality_type("loc_in_tipo_loc").alias("DESC_LOCALIDADE"), parse_id_nonzero("mun_nu").alias("MUNICIPIO_IBGE"),
        F.col("ufe_sg").alias("UF"))
    rows = postal.select(POSTAL_COLUMNS).unionByName(whole).where("CEP IS NOT NULL").distinct()
    return rows.groupBy(F.col("CEP").alias("cep")).agg(F.sort_array(F.collect_list(F.struct(*ADDRESS))).alias("addresses"))


def publish_directory(directory: DataFrame, folder: str) -> None:
    """Store a directory as the current one of ``folder``."""
    version = f"{folder}/versions/{uuid.uuid4().hex}"
    (directory.withColumn("area", area_of("cep")).repartitionByRange("area", "cep").sortWithinPartitions("area", "cep")
     .write.partitionBy("area").parquet(version))
    (directory.sparkSession.range(1).select(F.current_timestamp().alias("published"), F.lit(version).alias("path"))
     .coalesce(1).write.mode("append").parquet(f"{folder}/published"))


def read_directory(spark: SparkSession, folder: str, ceps: list[str] | None = None) -> DataFrame:
    """The current directory of ``folder``, or its entries for a few codes; only the
    folders of their areas are read."""
    current = spark.read.parquet(f"{folder}/published").agg(F.max_by("path", "published")).first()[0]
    entries = spark.read.parquet(current)
    if ceps is not None:
        entries = entries.where(F.col("area").isin(sorted({int(c[:2]) for c in ceps})) & F.col("cep").isin(list(ceps)))
    return entries.select("cep", "addresses")


def one_slip_codes(typed: str) -> F.Column:
    """Every eight-digit text that a typed one becomes by one inserted, deleted or
    replaced digit, or by exchanging two neighbours."""
    t, digits = F.col(typed), F.array(*(F.lit(str(d)) for d in range(10)))

    def each(last: int, change) -> F.Column:
        return F.flatten(F.transform(F.sequence(F.lit(1), F.lit(last)), change))

    inserted = each(8, lambda i: F.transform(digits, lambda d: F.overlay(t, d, i, F.lit(0))))
    deleted = each(9, lambda i: F.array(F.overlay(t, F.lit(""), i, F.lit(1))))
    replaced = each(8, lambda i: F.transform(digits, lambda d: F.overlay(t, d, i, F.lit(1))))
    swapped = each(7, lambda i: F.array(F.overlay(t, F.reverse(F.substring(t, i, F.lit(2))), i, F.lit(2))))
    return F.array_distinct(F.when(F.length(t) == 7, inserted).when(F.length(t) == 9, deleted)
                            .when(F.length(t) == 8, F.concat(replaced, swapped)))


def suggest_codes(lookups: DataFrame, codes: DataFrame) -> DataFrame:
    """(typed, suggestion, lookups, popularity): for digits that clients typed in vain,
    the codes in use (``codes.cep``, distinct) one slip away.

    Lookups are counted per typed text before anything is joined, so a text typed
    a million times is one row."""
    folded = NFKC.apply(lookups.select("lookup_id", "cep_text"), "cep_text", "folded")
    typed = F.regexp_replace(strip_white_space("folded"), r"[.\-]", "")
    counts = (folded.select("lookup_id", typed.alias("typed")).where(F.col("typed").rlike(r"^[0-9]+\z"))
              .groupBy("typed").agg(F.countDistinct("lookup_id").alias("lookups")))
    counts = written_once(counts.withColumn("cep", F.when(F.length("typed") < 8, F.lpad("typed", 8, "0")).otherwise(F.col("typed"))),
                          "typed-codes")
    popular = counts.groupBy("cep").agg(F.sum("lookups").alias("popularity"))
    missed = counts.join(codes, "cep", "left_anti").select("typed", "lookups", F.explode(one_slip_codes("typed")).alias("cep"))
    return (missed.join(bounded_broadcast(codes), "cep").join(popular, "cep", "left")
            .select("typed", F.col("cep").alias("suggestion"), "lookups", F.coalesce("popularity", F.lit(0)).alias("popularity")))


# ---------------------------------------------------------------- jobs


def publish_cep_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the directory of all codes in a fresh scratch folder and read it back."""
    localities, output = tables.localities(spark, folder), scratch_folder(spark, "cep-directory")
    postal = build_postal_table(tables.streets(spark, folder), tables.neighbourhoods(spark, folder), localities)
    publish_directory(cep_directory(postal, localities), output)
    return read_directory(spark, output)


def missed_code_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Existing codes one typing slip away from codes that clients looked up in vain."""
    rows = [t.select(clean_cep("cep").alias("cep")) for t in (tables.streets(spark, folder), tables.localities(spark, folder))]
    codes = written_once(rows[0].unionAll(rows[1]).where("cep IS NOT NULL").distinct(), "codes-in-use")
    return suggest_codes(tables.read_table(spark, folder, "cep_lookups"), codes)


_TYPED = "regexp_replace(trim(translate(cep_text, '０１２３４５６７８９－．　', '0123456789-. '), chr(9) || chr(10) || chr(13) || ' ' || chr(160)), '[.-]', '', 'g')"
MISSED_CODE_SUGGESTIONS_SQL = f"""
WITH u AS (SELECT {sql_clean_cep('cep')} AS cep FROM street_records UNION SELECT {sql_clean_cep('cep')} FROM locality_records),
t AS (SELECT lookup_id, {_TYPED} AS typed, {sql_typed_cep('cep_text')} AS cep FROM cep_lookups),
m AS (SELECT typed, count(DISTINCT lookup_id) AS lookups FROM t WHERE regexp_full_match(typed, '[0-9]+')
      AND (length(typed) > 8 OR lpad(typed, 8, '0') NOT IN (SELECT cep FROM u WHERE cep IS NOT NULL)) GROUP BY 1),
p AS (SELECT cep, count(DISTINCT lookup_id) AS n FROM t GROUP BY 1)
SELECT typed, u.cep AS suggestion, lookups, coalesce(p.n, 0) AS popularity
FROM m JOIN u ON length(typed) BETWEEN 7 AND 9 AND damerau_levenshtein(typed, u.cep) = 1 LEFT JOIN p ON p.cep = u.cep"""
