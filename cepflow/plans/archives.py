"""Jobs over stored release archives (path, modification_time, length,
content): each outer ZIP holds versioned inner packages; the lowest-named
package holds the extract whose 'Delimitado/' folder feeds the postal table.

Every job opens an archive once and writes what it finds; data files and
reports are then both read from there.  An archive is used as a whole or not
at all: one damaged data file, and it gives no rows and is reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..layouts import (DATA_FILE_PATTERN, DATA_FOLDER, KIND_LOCALITY, KIND_NEIGHBOURHOOD,
                       KIND_STREET, PACKAGE_PATTERN)
from ..session import scratch_folder
from ..sources import archives as zips
from ..sources import tables
from ..sources.storage import route_kind
from .extracts import ReleaseRun, release_postal_table, write_release_postal_table
from .postal import CLEAN, COMPAT

# Data files lie directly in the data folder.
_DATA_MEMBER = rf"{DATA_FOLDER}/(?=[^/]+\Z)(?:{DATA_FILE_PATTERN})"
_KINDS = (KIND_LOCALITY, KIND_NEIGHBOURHOOD, KIND_STREET)


def package_files(archives: DataFrame, keep_content: bool = True) -> DataFrame:
    """The data files of every archive's package with their kind, and a row with
    an error (or without a member) for archives that have none."""
    files = zips.expand_packages(archives, PACKAGE_PATTERN, _DATA_MEMBER, keep_content)
    return files.withColumn("kind", route_kind("member"))


def stored_package_files(listing: DataFrame) -> DataFrame:
    """``package_files`` of archives given by their ``path`` in storage, of any size;
    an archive's data files are read by several tasks."""
    return zips.expand_stored_packages(listing, PACKAGE_PATTERN, _DATA_MEMBER).withColumn("kind", route_kind("member"))


def archive_report(files: DataFrame) -> DataFrame:
    """Per archive of ``package_files``: package, data files by kind, status ('ok',
    'unreadable', 'no_package' or 'missing_table'), the kinds of file it lacks and
    the data files that are damaged."""
    def count(kind: str):
        return F.count(F.when(F.col("kind") == kind, 1)).cast("int").alias(f"{kind}_files")

    found = files.groupBy("archive").agg(
        F.max("package").alias("package"), *map(count, _KINDS), F.max("error").alias("error"),
        F.array_sort(F.collect_set(F.when(F.col("error").isNotNull(), F.col("member")))).alias("damaged"))
    lacks = F.array_compact(F.array(*(F.when(F.col(f"{kind}_files") == 0, F.lit(kind)) for kind in _KINDS)))
    status = (F.when(F.col("error") == zips.UNREADABLE, "unreadable")
              .when(F.col("error") == zips.NO_MATCH, "no_package")
              .when(F.size("missing") > 0, "missing_table").otherwise("ok"))
    return found.withColumn("missing", lacks).withColumn("status", status).select(
        "archive", "package", *(f"{kind}_files" for kind in _KINDS), "status", "missing", "damaged")


def archive_data_files(files: DataFrame) -> DataFrame:
    """The data files of all archives that are 'ok', ready for the release build."""
    good = archive_report(files).where("status = 'ok'").select("archive")
    return (files.join(good, "archive", "left_semi")
            .select("archive", F.col("member").alias("path"), "kind", "length", "content"))


def archive_postal_tables_from(archives: DataFrame, mode: str = CLEAN,
                               bad_codes: str = "null") -> DataFrame:
    """The postal table of every archive whose package is whole."""
    return release_postal_table(archive_data_files(package_files(archives)), "archive", mode=mode,
                                bad_codes=bad_codes, sized=False)


def write_archive_tables(files: DataFrame, output: str, mode: str = CLEAN,
                         single_file: bool = False) -> ReleaseRun:
    """Build and write the postal table of every whole archive of ``package_files`` or
    ``stored_package_files`` under ``output``:
    Parquet in ``tables``, one ';'-separated text per archive in ``texts``, the data
    files found in ``members``, and in ``problems`` every other archive with what is
    missing or damaged.  All earlier output is replaced."""
    spark = files.sparkSession
    files.write.mode("overwrite").parquet(f"{output}/members")
    files = spark.read.parquet(f"{output}/members")
    archive_report(files).where("status <> 'ok'").write.mode("overwrite").parquet(f"{output}/problems")
    rows = write_release_postal_table(archive_data_files(files), "archive", output, mode=mode,
                                      single_file=single_file)
    return ReleaseRun(rows, f"{output}/tables", f"{output}/texts", spark.read.parquet(f"{output}/problems"))


# ---------------------------------------------------------------- jobs


def _archives(spark: SparkSession, folder: str) -> DataFrame:
    """The stored archives, dealt out so that they are opened in parallel even where
    one stored file holds many."""
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return tables.read_table(spark, folder, "postal_archives").select("path", "content").repartition(parts, "path")


def _with_failures(expanded: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write expanded members once, and the list of failures beside them."""
    spark = expanded.sparkSession
    output = scratch_folder(spark, name)
    expanded.write.parquet(f"{output}/members")
    found = spark.read.parquet(f"{output}/members")
    zips.failures(found).write.parquet(f"{output}/failures")
    return zips.members(found), output


def expand_stored_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every member of every stored archive, with its bytes.  Archives and members
    that can't be read are listed in ``failures`` of a fresh scratch folder."""
    found, _ = _with_failures(zips.expand_archives(_archives(spark, folder)), "archive-members")
    return found.select("archive", "member", "length", "content")


def expand_stored_nested_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The data files of each archive's package.  Archives that can't be read or have
    no package are listed in ``failures`` of a fresh scratch folder."""
    found, _ = _with_failures(package_files(_archives(spark, folder)), "package-members")
    return found.select("archive", "package", "member", "length", "content")


def archive_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Validation of every stored archive: package, files by kind, status."""
    return archive_report(package_files(_archives(spark, folder), keep_content=False)).drop("missing", "damaged")


def archive_to_postal_table(spark: SparkSession, folder: str) -> DataFrame:
    """The archive job end to end in clean mode: writes every whole archive's
    table and the failed-archive report under a fresh folder of the
    session's checkpoint root, and returns the written rows."""
    return write_archive_tables(package_files(_archives(spark, folder)), scratch_folder(spark, "archive-postal-tables")).rows


def archive_to_postal_table_compat(spark: SparkSession, folder: str) -> DataFrame:
    """The archive job with the original tool's cell values."""
    output = scratch_folder(spark, "archive-postal-tables-compat")
    return write_archive_tables(package_files(_archives(spark, folder)), output, mode=COMPAT).rows
