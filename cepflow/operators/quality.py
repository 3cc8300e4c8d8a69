"""Data-quality findings on the record tables: orphans, conflicts,
malformed codes, mismatches and repeats.  Each is a report a data team reads
before trusting a release."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import clean_cep, is_eight_digit_cep, parse_id
from .joins import bounded_broadcast


def orphan_street_keys(streets: DataFrame, neighbourhoods: DataFrame,
                       localities: DataFrame) -> DataFrame:
    """Streets whose non-NULL locality or neighbourhood id matches nothing."""
    s = streets.select("log_nu", "loc_nu", "bai_nu_ini").distinct()
    loc_ids = (localities.select(parse_id("loc_nu").alias("lk")).where(F.col("lk").isNotNull())
               .distinct().withColumn("loc_found", F.lit(True)))
    bai_ids = (neighbourhoods.select(parse_id("bai_nu").alias("bk"))
               .where(F.col("bk").isNotNull()).distinct().withColumn("bai_found", F.lit(True)))
    flagged = (s.withColumn("lk", parse_id("loc_nu")).withColumn("bk", parse_id("bai_nu_ini"))
               .join(bounded_broadcast(loc_ids, proof=localities), "lk", "left")
               .join(bounded_broadcast(bai_ids, proof=neighbourhoods), "bk", "left")
               .select("log_nu", "loc_nu", "bai_nu_ini",
                       (F.col("loc_nu").isNotNull() & F.col("loc_found").isNull())
                       .alias("missing_locality"),
                       (F.col("bai_nu_ini").isNotNull() & F.col("bai_found").isNull())
                       .alias("missing_neighbourhood")))
    return flagged.where(F.col("missing_locality") | F.col("missing_neighbourhood"))


def _name_conflicts(df: DataFrame, kind: str, id_col: str, name_col: str) -> DataFrame:
    return (df.select(parse_id(id_col).alias("id"), F.col(name_col).alias("name"))
            .where(F.col("id").isNotNull())
            .groupBy("id")
            .agg(F.count(F.lit(1)).alias("rows"), F.array_sort(F.collect_set("name")).alias("names"))
            .where(F.size("names") > 1)
            .select(F.lit(kind).alias("kind"), "id", "rows", "names"))


def dimension_key_conflicts(neighbourhoods: DataFrame, localities: DataFrame) -> DataFrame:
    """Locality and neighbourhood ids that carry more than one name."""
    return (_name_conflicts(localities, "locality", "loc_nu", "loc_no")
            .unionByName(_name_conflicts(neighbourhoods, "neighbourhood", "bai_nu", "bai_no")))


def cep_format_violations(streets: DataFrame) -> DataFrame:
    """Street lines whose postal code is present but not eight digits (or all zeros)."""
    return (streets.select("log_nu", "source_file", "cep")
            .where(F.col("cep").isNotNull() & ~is_eight_digit_cep("cep"))
            .distinct())


def neighbourhood_locality_mismatch(streets: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Streets whose first neighbourhood lies in a different locality."""
    s = (streets.select("log_nu", parse_id("loc_nu").alias("street_locality"),
                        parse_id("bai_nu_ini").alias("k"))
         .where(F.col("street_locality").isNotNull() & F.col("k").isNotNull()).distinct())
    n = (neighbourhoods.select(parse_id("bai_nu").alias("k"),
                               parse_id("loc_nu").alias("neighbourhood_locality"))
         .where(F.col("k").isNotNull() & F.col("neighbourhood_locality").isNotNull()).distinct())
    return (s.join(bounded_broadcast(n, proof=neighbourhoods), "k")
            .where(F.col("street_locality") != F.col("neighbourhood_locality"))
            .select("log_nu", "street_locality", "neighbourhood_locality").distinct())


def shard_state_mismatch(streets: DataFrame) -> DataFrame:
    """Street lines whose state differs from the state of their shard file."""
    expected = F.concat(F.lit("LOG_LOGRADOURO_"), F.col("ufe_sg"), F.lit(".TXT"))
    return (streets.select("log_nu", "ufe_sg", "source_file")
            .where(~F.col("source_file").eqNullSafe(expected)).distinct())


def duplicate_cep_report(streets: DataFrame) -> DataFrame:
    """Postal codes held by more than one distinct street id."""
    pairs = (streets.select(clean_cep("cep").alias("cep"), "log_nu")
             .where(F.col("cep").isNotNull()).distinct())
    return (pairs.groupBy("cep")
            .agg(F.count(F.lit(1)).alias("streets"),
                 F.array_sort(F.collect_list("log_nu")).alias("log_nus"))
            .where(F.col("streets") > 1))


def repeated_street_rows(streets: DataFrame) -> DataFrame:
    """Street ids delivered in more than one row, with their copy count."""
    return (streets.groupBy("log_nu").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def street_quality_summary(streets: DataFrame) -> DataFrame:
    """Per shard file: lines, distinct streets and counts of each defect."""
    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")
    cep, loc, bai = F.col("cep"), F.col("loc_nu"), F.col("bai_nu_ini")
    return streets.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("log_nu").alias("distinct_streets"),
        n(cep.isNull()).alias("null_cep"),
        n(cep.isNotNull() & clean_cep(cep).isNull()).alias("bad_cep"),
        n(loc.isNull()).alias("null_locality"),
        n(loc.isNotNull() & parse_id(loc).isNull()).alias("bad_locality"),
        n(bai.isNotNull() & parse_id(bai).isNull()).alias("bad_neighbourhood"),
        n(F.col("tlo_tx").isNull()).alias("null_type"),
    )
