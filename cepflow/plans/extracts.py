"""Jobs over unzipped extract folders stored as a table of files
(path, modification_time, length, content).

An extract is the path prefix before '/Delimitado/'.  Its data files are the
files directly in that folder whose base name matches the data-file pattern;
they are routed by base name, never by folder names.  Ids are local to an
extract, so every join carries the extract as part of its key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import na_to_null
from ..layouts import (DATA_FOLDER, KIND_LOCALITY, KIND_NEIGHBOURHOOD, KIND_STREET, LAYOUTS,
                       LOCALITY_COLUMNS, POSTAL_COLUMNS, STREET_COLUMNS)
from ..sources import delimited, tables
from ..sources.sink import write_delimited
from ..sources.storage import base_name, direct_data_files
from ..session import scratch_folder
from .postal import CLEAN, COMPAT, build_postal_table

_MARK = f"/{DATA_FOLDER}/"


def with_extract(files: DataFrame) -> DataFrame:
    """Files under some '/Delimitado/' folder, with their extract prefix."""
    return (files.where(F.col("path").contains(_MARK))
            .withColumn("extract", F.substring_index("path", _MARK, 1)))


def extract_data_files(files: DataFrame) -> DataFrame:
    """Every data file of every extract, with extract, kind and base name."""
    return (direct_data_files(with_extract(files), "extract")
            .withColumn("source_file", base_name("path")))


def pick_release_files(data_files: DataFrame, group: str) -> DataFrame:
    """The files one release build uses: the lowest-named locality and
    neighbourhood file of each group, and all its street files."""
    firsts = (data_files.where(F.col("kind") != KIND_STREET)
              .groupBy(group, "kind").agg(F.min("path").alias("path"))
              .withColumn("_pick", F.lit(True)))
    joined = data_files.join(firsts, [group, "kind", "path"], "left")
    return joined.where((F.col("kind") == KIND_STREET) | F.col("_pick").isNotNull()).drop("_pick")


def complete_groups(data_files: DataFrame, group: str) -> DataFrame:
    """Groups holding all three kinds of data file."""
    return (data_files.groupBy(group).agg(F.countDistinct("kind").alias("_k"))
            .where(F.col("_k") == 3).select(group))


# Dimension files up to this many bytes in total are broadcast once parsed
# (a parsed row takes a few times its bytes in memory).
MAX_BROADCAST_FILE_BYTES = 32 << 20


def dimension_files_are_small(picked: DataFrame, max_bytes: int = MAX_BROADCAST_FILE_BYTES) -> bool:
    """True when the locality and neighbourhood files picked hold at most
    ``max_bytes`` each in total, read from the ``length`` column only."""
    sizes = (picked.where(F.col("kind") != KIND_STREET).groupBy("kind")
             .agg(F.sum("length").alias("bytes")).collect())
    return all(r["bytes"] <= max_bytes for r in sizes)


def release_records(data_files: DataFrame, group: str, sized: bool = True
                    ) -> tuple[DataFrame, bool]:
    """Tokenised records of the files each complete group (extract or
    archive) uses, spread over tasks, and whether its dimension files are
    proven small enough to broadcast.

    With ``sized`` the files carry their byte ``length`` and the broadcast
    is decided from it; otherwise (archive members, whose sizes are only
    known after expanding) Spark's adaptive execution decides from the
    parsed dimensions' measured size."""
    picked = pick_release_files(data_files, group).join(complete_groups(data_files, group), group)
    decided = dimension_files_are_small(picked) if sized else False
    records = delimited.split_records(picked.select(group, "kind", "content"))
    return delimited.parse_records(records, []), decided


def postal_from_records(parsed: DataFrame, group: str, decided: bool, mode: str = CLEAN,
                        bad_codes: str = "null", street_ids: bool = False) -> DataFrame:
    """The per-group postal table from ``release_records`` output.  In compat mode
    the original reader's missing-value tokens become NULL first."""
    def kind_rows(kind: str) -> DataFrame:
        rows = delimited.kept_records(parsed.where(F.col("kind") == kind), LAYOUTS[kind], [group])
        return rows.withColumns({c: na_to_null(c) for c in LAYOUTS[kind]}) if mode == COMPAT else rows

    return build_postal_table(kind_rows(KIND_STREET), kind_rows(KIND_NEIGHBOURHOOD),
                              kind_rows(KIND_LOCALITY), mode=mode, bad_codes=bad_codes,
                              keys=(group,), broadcast_dimensions=decided, street_ids=street_ids)


def release_postal_table(data_files: DataFrame, group: str, mode: str = CLEAN,
                         bad_codes: str = "null", sized: bool = True,
                         street_ids: bool = False) -> DataFrame:
    """The postal table of every complete group of routed data files;
    incomplete groups yield no rows.  Lazy: each kind of table reads its
    files in its own scan (see ``write_release_postal_table`` for the
    single-read version used by the writing jobs)."""
    parsed, decided = release_records(data_files, group, sized)
    return postal_from_records(parsed, group, decided, mode, bad_codes, street_ids)


def write_release_postal_table(data_files: DataFrame, group: str, output: str,
                               mode: str = CLEAN, bad_codes: str = "null",
                               sized: bool = True, single_file: bool = False) -> DataFrame:
    """Build and write per-group tables, reading every file once: the spread
    records are persisted (memory, spilling to disk; recomputed from their
    lineage if an executor is lost) for the three kinds, then released."""
    parsed, decided = release_records(data_files, group, sized)
    parsed = parsed.persist()
    try:
        return write_release_tables(postal_from_records(parsed, group, decided, mode, bad_codes),
                                    group, output, single_file)
    finally:
        parsed.unpersist()


# ---------------------------------------------------------------- jobs


def read_locality_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every extract's locality file read into typed-as-text rows."""
    files = tables.read_table(spark, folder, "extract_files")
    files = files.where(F.col("path").endswith(f"{_MARK}LOG_LOCALIDADE.TXT"))
    return delimited.read_delimited_files(files.select("path", "content"), LOCALITY_COLUMNS,
                                          keep=["path"])


def bad_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records dropped by the reader for holding more fields than their
    file's layout: path, record number, record text and field count."""
    files = extract_data_files(tables.read_table(spark, folder, "extract_files"))
    records = delimited.split_records(files.select("path", "kind", "content"))
    parsed = delimited.parse_records(records, [])
    return delimited.dropped_records(parsed, delimited.layout_width("kind"), ["path"])


def street_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All street files of every extract as one street table."""
    files = extract_data_files(tables.read_table(spark, folder, "extract_files"))
    files = files.where(F.col("kind") == KIND_STREET).select(
        "extract", "source_file", "content")
    return delimited.read_delimited_files(files, STREET_COLUMNS, keep=["extract", "source_file"])


def extract_inventory_from(files: DataFrame) -> DataFrame:
    """Per extract: data files by kind, other files, completeness."""
    extracts = with_extract(files).select("extract").distinct()
    data = extract_data_files(files)
    counts = (data.groupBy("extract").pivot("kind", [KIND_LOCALITY, KIND_NEIGHBOURHOOD,
                                                     KIND_STREET]).count())
    # A file belongs to an extract when the extract is one of its path's
    # ancestors; listing each path's ancestors turns that into an equi-join.
    segments = F.split("path", "/")
    ancestors = F.transform(F.sequence(F.lit(1), F.size(segments) - 1),
                            lambda n: F.array_join(F.slice(segments, 1, n), "/"))
    owned = (files.select("path", F.explode(ancestors).alias("extract"))
             .join(extracts, "extract"))
    others = (owned.join(data.select("extract", "path"), ["extract", "path"], "left_anti")
              .groupBy("extract").agg(F.count(F.lit(1)).alias("other_files")))
    out = extracts.join(counts, "extract", "left").join(others, "extract", "left")
    n = {k: F.coalesce(F.col(k), F.lit(0)).cast("int") for k in
         (KIND_LOCALITY, KIND_NEIGHBOURHOOD, KIND_STREET)}
    return out.select(
        "extract",
        n[KIND_LOCALITY].alias("locality_files"),
        n[KIND_NEIGHBOURHOOD].alias("neighbourhood_files"),
        n[KIND_STREET].alias("street_files"),
        F.coalesce("other_files", F.lit(0)).cast("int").alias("other_files"),
        ((n[KIND_LOCALITY] > 0) & (n[KIND_NEIGHBOURHOOD] > 0) & (n[KIND_STREET] > 0))
        .alias("complete"))


def extract_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Validation of every extract folder (see ``extract_inventory_from``)."""
    return extract_inventory_from(tables.read_table(spark, folder, "extract_files"))


def extract_postal_tables_from(files: DataFrame, mode: str = CLEAN) -> DataFrame:
    """The postal table of every complete extract, extract prefix first."""
    return release_postal_table(extract_data_files(files), "extract", mode=mode)


def extract_postal_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The clean postal table of every complete extract (not written)."""
    return extract_postal_tables_from(tables.read_table(spark, folder, "extract_files"))


@dataclass
class ReleaseRun:
    """What a release job wrote: the rows as read back, the folders of the Parquet
    tables and ';'-separated texts (one sub-folder per release), and the
    releases it could not build."""
    rows: DataFrame
    tables: str
    texts: str
    problems: DataFrame


def write_release_tables(built: DataFrame, key: str, output: str,
                         single_file: bool = False) -> DataFrame:
    """Write per-release postal tables under ``output``: exact Parquet in
    ``tables`` and one ';'-separated text per release in ``texts`` (written in
    parallel parts, or by one task with ``single_file``).  Both
    replace all earlier output, so a release that no longer yields rows is
    gone; Spark's commit protocol leaves no partial files behind a stopped run.
    Returns the written rows."""
    tables_dir = f"{output}/tables"
    (built.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(key).parquet(tables_dir))
    written = (built.sparkSession.read.schema(built.schema).option("basePath", tables_dir)
               .parquet(tables_dir).select(built.columns))
    write_delimited(written, f"{output}/texts", columns=POSTAL_COLUMNS, partition_by=key,
                    single_file=single_file, keep_others=False)
    return written


def write_extract_postal_tables(spark: SparkSession, folder: str, output: str,
                                single_file: bool = False) -> ReleaseRun:
    """Build and write the postal table of every complete extract, and list
    the extracts lacking a locality, neighbourhood or street file."""
    files = tables.read_table(spark, folder, "extract_files")
    rows = write_release_postal_table(extract_data_files(files), "extract", output,
                                      single_file=single_file)
    problems = extract_inventory_from(files).where(~F.col("complete"))
    return ReleaseRun(rows, f"{output}/tables", f"{output}/texts", problems)


def extract_to_postal_table(spark: SparkSession, folder: str) -> DataFrame:
    """The extract job end to end: writes every extract's table (Parquet and
    ';'-separated text) under a fresh folder of the session's checkpoint
    root, writes the incomplete-extract report beside them, and returns the
    written rows."""
    output = scratch_folder(spark, "extract-postal-tables")
    run = write_extract_postal_tables(spark, folder, output)
    run.problems.write.mode("overwrite").parquet(f"{output}/problems")
    return run.rows


# ---------------------------------------------------------------- ingest


def _parsed_data_records(files: DataFrame) -> DataFrame:
    data = extract_data_files(files).select("extract", "path", "kind", "content")
    records = delimited.split_records(data)
    return (delimited.parse_records(records, [])
            .withColumn("_width", delimited.layout_width("kind")))


def ingest_counts_from(files: DataFrame) -> DataFrame:
    """Per data file: records kept by the reader and records dropped for
    holding too many fields; blank records count in neither."""
    parsed = _parsed_data_records(files)
    counts = parsed.groupBy("path").agg(
        F.sum(F.when(F.col("n_fields") <= F.col("_width"), 1).otherwise(0)).alias("kept"),
        F.sum(F.when(F.col("n_fields") > F.col("_width"), 1).otherwise(0)).alias("dropped"))
    data = extract_data_files(files).select("extract", "path", "kind")
    return data.join(counts, "path", "left").select(
        "extract", "path", "kind",
        F.coalesce("kept", F.lit(0)).cast("long").alias("kept"),
        F.coalesce("dropped", F.lit(0)).cast("long").alias("dropped"))


def ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per data file of the stored extracts: records kept and dropped."""
    return ingest_counts_from(tables.read_table(spark, folder, "extract_files"))


def ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """``ingest_extract_records`` into a fresh folder of the checkpoint root."""
    return ingest_extract_records(spark, folder, scratch_folder(spark, "ingested-records"))


def quarantine_bad_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write the over-long records as a quarantine table (Parquet, in a
    fresh folder of the checkpoint root) and return them as written."""
    output = scratch_folder(spark, "quarantine")
    bad_records(spark, folder).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def ingest_extract_records(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Land every data file of every extract under ``output``: Parquet tables
    ``locality``, ``neighbourhood`` and ``street`` (the layout's columns plus
    extract and path) and ``quarantine`` for over-long records.  Each table
    is replaced as a whole, so a rerun never duplicates rows.  Returns the
    per-file counts."""
    files = tables.read_table(spark, folder, "extract_files")
    parsed = _parsed_data_records(files).persist()
    try:
        for kind, columns in LAYOUTS.items():
            kept = delimited.kept_records(parsed.where(F.col("kind") == kind), columns,
                                          ["extract", "path"])
            kept.write.mode("overwrite").parquet(f"{output}/{kind}")
        (delimited.dropped_records(parsed, F.col("_width"), ["extract", "path", "kind"])
         .write.mode("overwrite").parquet(f"{output}/quarantine"))
    finally:
        parsed.unpersist()
    return ingest_counts_from(files)
