"""Successive releases of each region's postal table: what changed, how long each
address was valid, and which answered lookups are out of date.

A release is the path prefix before '/Delimitado/'; its region is that prefix
without its last segment.  A region's releases follow each other in code-point
order of their prefixes.  Releases that lack a kind of data file are left out and
interrupt nothing.

All jobs start from one table, ``ReleaseHistory.rows``: every distinct row of a
region once, with the sorted numbers of the releases that contain it.  Most rows
are in every release, so comparing releases is work on a few short lists instead
of joins between whole releases.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import with_typed_cep
from ..layouts import KIND_LOCALITY, KIND_NEIGHBOURHOOD, KIND_STREET, POSTAL_COLUMNS
from ..operators.joins import bounded_broadcast
from ..session import scratch_folder, written_once
from ..sources import tables
from .extracts import extract_data_files, release_postal_table, with_extract

ROW = ["cod_logradouro", *POSTAL_COLUMNS]
_KINDS = (KIND_LOCALITY, KIND_NEIGHBOURHOOD, KIND_STREET)


@dataclass
class ReleaseHistory:
    """``regions``: region, its ``releases`` in order and when each was ``published``.
    ``rows``: region, street id, the postal columns and ``held``, the places in that
    order (from 0) of the releases that contain the row.  ``left_out``: releases that
    lack a kind of data file, with the kinds ``missing``."""
    regions: DataFrame
    rows: DataFrame
    left_out: DataFrame


def region_of(release: str) -> Column:
    """A release's region: its path prefix without the last segment."""
    return F.regexp_replace(release, "/?[^/]*$", "")


def release_history(files: DataFrame) -> ReleaseHistory:
    """Read the releases in a table of files (path, modification_time, length,
    content) and write their rows once to a scratch folder."""
    data = extract_data_files(files)
    found = (with_extract(files).select("extract", "path").join(data.select("path", "kind", "modification_time"), "path", "left")
             .groupBy("extract").agg(F.collect_set("kind").alias("kinds"), F.max("modification_time").alias("published")))
    found = written_once(found.select(
        F.col("extract").alias("release"), region_of("extract").alias("region"), "published",
        F.array_except(F.array(*map(F.lit, _KINDS)), "kinds").alias("missing")), "releases")
    in_order = F.array_sort(F.collect_list(F.struct("release", "published")))
    regions = written_once(found.where(F.size("missing") == 0).groupBy("region").agg(in_order.alias("r"))
                           .select("region", "r.release", "r.published")
                           .withColumnRenamed("release", "releases"), "regions")
    numbers = regions.select("region", F.posexplode("releases").alias("number", "extract"))
    built = release_postal_table(data, "extract", street_ids=True)
    rows = (built.join(bounded_broadcast(numbers), "extract").groupBy("region", *ROW)
            .agg(F.array_sort(F.collect_set("number")).alias("held")))
    return ReleaseHistory(regions, written_once(rows, "release-rows"), found.where(F.size("missing") > 0)
                          .select("region", "release", "missing"))


def _without(held: str, other: Column | str, step: int) -> Column:
    """The numbers n of ``held`` for which n + ``step`` is not in ``other``."""
    other = F.col(other) if isinstance(other, str) else other
    return F.filter(held, lambda n: ~F.array_contains(other, n + step))


def release_changes(history: ReleaseHistory) -> DataFrame:
    """Rows found in only one of two successive releases: 'added' or 'removed' if the
    other release has no row of that street id and postal code (NULL equal to NULL),
    otherwise 'changed_to' and 'changed_from'.  The older release's rows without the
    removed and changed_from ones, plus the added and changed_to ones, are the newer's."""
    regions = bounded_broadcast(history.regions)
    last = F.size("releases") - 1
    moved = (history.rows.join(regions, "region").where(F.size("held") < F.size("releases"))
             .withColumn("came", F.filter(_without("held", "held", -1), lambda n: n > 0))
             .withColumn("went", F.transform(F.filter(_without("held", "held", 1), lambda n: n < last), lambda n: n + 1)))
    steps = F.concat(F.transform("came", lambda n: F.struct(n.alias("to"), (n - 1).alias("other"), F.lit(True).alias("new"))),
                     F.transform("went", lambda n: F.struct(n.alias("to"), n.alias("other"), F.lit(False).alias("new"))))
    events = moved.select("region", "releases", *ROW, F.inline(steps))
    # In which releases each key occurs; a key's rows differ in few lists, so this stays small.
    keys = (history.rows.groupBy("region", "cod_logradouro", "CEP")
            .agg(F.array_distinct(F.flatten(F.collect_set("held"))).alias("key_held"))
            .select(F.col("region").alias("k_region"), F.col("cod_logradouro").alias("k_street"), F.col("CEP").alias("k_cep"), "key_held"))
    same_key = ((F.col("region") == F.col("k_region")) & F.col("cod_logradouro").eqNullSafe(F.col("k_street"))
                & F.col("CEP").eqNullSafe(F.col("k_cep")))
    known = F.array_contains("key_held", F.col("other"))
    change = (F.when(F.col("new"), F.when(known, "changed_to").otherwise("added"))
              .otherwise(F.when(known, "changed_from").otherwise("removed")))
    return events.join(keys, same_key).select(
        "region", F.col("releases")[F.col("to") - 1].alias("from_release"), F.col("releases")[F.col("to")].alias("to_release"),
        change.alias("change"), *ROW)


def address_history(history: ReleaseHistory) -> DataFrame:
    """Each row with its unbroken runs of releases: ``valid_from`` is the first release
    of a run, ``valid_to`` the next one, which no longer has the row (NULL: none yet)."""
    runs = F.arrays_zip(_without("held", "held", -1).alias("first"), _without("held", "held", 1).alias("last"))
    return (history.rows.select("region", *ROW, F.inline(runs)).join(bounded_broadcast(history.regions), "region")
            .select("region", *ROW, F.col("releases")[F.col("first")].alias("valid_from"),
                    F.get("releases", F.col("last") + 1).alias("valid_to")))


def outdated_answers(history: ReleaseHistory, lookups: DataFrame) -> DataFrame:
    """Lookups whose code had addresses in the release that answered them, the last one
    published by then, and has others (or none: ``gone``) in the region's newest.

    Codes are first reduced to those whose answers ever changed, with the releases in
    which they differed from the newest; only lookups of these codes are joined."""
    newest = F.size("releases") - 1
    answers = (history.rows.where("CEP IS NOT NULL").groupBy("region", *POSTAL_COLUMNS)
               .agg(F.array_distinct(F.flatten(F.collect_set("held"))).alias("held"))
               .join(bounded_broadcast(history.regions), "region"))
    # A row tells a release apart from the newest if only one of the two has it.
    every = F.sequence(F.lit(0), newest)
    telling = F.when(F.array_contains("held", newest), F.array_except(every, "held")).otherwise(F.col("held"))
    union = lambda c: F.array_distinct(F.flatten(F.collect_set(c)))
    codes = (answers.withColumn("telling", telling).groupBy("region", F.col("CEP").alias("cep"))
             .agg(union("held").alias("held"), union("telling").alias("telling"))
             .select("region", "cep", F.array_intersect("held", "telling").alias("stale"), "held").where(F.size("stale") > 0))
    codes = written_once(codes.join(bounded_broadcast(history.regions), "region"), "changed-codes")
    typed = with_typed_cep(lookups.select("lookup_id", "requested_at", "cep_text"), "cep_text").drop("cep_text")
    by_then = F.array_max(F.transform("published", lambda at, n: F.when(at <= F.col("requested_at"), n)))
    return (typed.join(bounded_broadcast(codes), "cep").withColumn("answered", by_then)
            .where(F.array_contains("stale", F.col("answered"))).dropDuplicates(["lookup_id", "region"])
            .select("lookup_id", "region", "cep", F.col("releases")[F.col("answered")].alias("answered_release"),
                    F.col("releases")[newest].alias("newest_release"), (~F.array_contains("held", newest)).alias("gone")))


# ---------------------------------------------------------------- jobs


def _history(spark: SparkSession, folder: str) -> ReleaseHistory:
    """The stored releases; those left out are listed in a fresh scratch folder."""
    history = release_history(tables.read_table(spark, folder, "release_files"))
    history.left_out.write.parquet(scratch_folder(spark, "releases-left-out"))
    return history


def postal_table_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows added, removed and changed between successive releases of each region."""
    return release_changes(_history(spark, folder))


def postal_address_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each address row of each region with the releases between which it was valid."""
    return address_history(_history(spark, folder))


def outdated_lookup_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Client lookups whose address has changed since they were answered."""
    return outdated_answers(_history(spark, folder), tables.read_table(spark, folder, "cep_lookups"))
