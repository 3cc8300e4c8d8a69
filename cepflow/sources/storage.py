"""Tables of stored files: listing, selecting, routing and picking the files
of each extract folder.

The original tool listed one local folder; here the same steps run over a
table of paths (a bucket listing, or ``binaryFile`` metadata), so any number
of extracts in shared storage are handled in one distributed pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..layouts import DATA_FILE_PATTERN, DATA_FOLDER, ROUTING


def base_name(path: str | Column) -> Column:
    """Text after the last '/'."""
    p = F.col(path) if isinstance(path, str) else path
    return F.substring_index(p, "/", -1)


def matches_at_start(c: str | Column, pattern: str) -> Column:
    """Regex match anchored at the start only, case-sensitive (like re.match)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.rlike(f"^(?:{pattern})")


def route_kind(path: str | Column) -> Column:
    """Table a data file feeds, from its upper-cased base name; first hit wins."""
    name = F.upper(base_name(path))
    expr = None
    for token, kind in ROUTING:
        expr = (F.when(name.contains(token), F.lit(kind)) if expr is None
                else expr.when(name.contains(token), F.lit(kind)))
    return expr


def leading_segments(path: str | Column, n: int) -> Column:
    """The first ``n`` '/'-separated segments of a path, joined by '/'."""
    p = F.col(path) if isinstance(path, str) else path
    return F.array_join(F.slice(F.split(p, "/"), 1, n), "/")


def list_stored_files(spark: SparkSession, folder: str, recursive: bool = True,
                      missing_ok: bool = True, glob: str | None = None) -> DataFrame:
    """Files under a storage folder as (path, modification_time, length),
    read from file metadata only (no file content is loaded).

    A missing folder gives an empty table, or an error when ``missing_ok`` is
    false.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    try:
        df = reader.load(folder)
        return df.select("path", F.col("modificationTime").alias("modification_time"), "length")
    except Exception as err:
        if missing_ok and "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], "path string, modification_time timestamp, length bigint")
        raise


def stored_files(spark: SparkSession, folder: str, glob: str | None = None,
                 recursive: bool = True) -> DataFrame:
    """Files under a storage folder with their bytes, as the table of files
    the archive and extract jobs read: (path, modification_time, length,
    content).  Each file is one row, so each is read by one task."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(folder).select(
        "path", F.col("modificationTime").alias("modification_time"), "length", "content")


def file_manifest(listing: DataFrame, prefix: str) -> DataFrame:
    """Current version of every file under ``prefix`` in a repeated listing:
    the latest modification time, and among those the largest length."""
    latest = F.max(F.struct("modification_time", "length"))
    return (listing.where(F.col("path").startswith(prefix))
            .groupBy("path").agg(latest.alias("v"))
            .select("path", "v.modification_time", "v.length"))


def select_data_files(paths: DataFrame, pattern: str = DATA_FILE_PATTERN,
                      require_match: bool = False) -> DataFrame:
    """Distinct paths matching the data-file pattern at their start.  With
    ``require_match`` an empty selection raises ``FileNotFoundError``."""
    selected = paths.select("path").where(matches_at_start("path", pattern)).distinct()
    if require_match and selected.isEmpty():
        raise FileNotFoundError(f"no stored file matches '{pattern}'")
    return selected


def route_files(paths: DataFrame, pattern: str = DATA_FILE_PATTERN) -> DataFrame:
    """Selected data files with the kind of table each feeds."""
    return select_data_files(paths, pattern).select("path", route_kind("path").alias("kind"))


def first_file_per_folder(routed: DataFrame, depth: int = 4) -> DataFrame:
    """Lowest path (code-point order) per (folder, kind), folder being the
    first ``depth`` path segments."""
    return (routed.withColumn("folder", leading_segments("path", depth))
            .groupBy("folder", "kind").agg(F.min("path").alias("path")))


def direct_data_files(paths: DataFrame, folder_col: str, folder_name: str = DATA_FOLDER,
                      pattern: str = DATA_FILE_PATTERN) -> DataFrame:
    """Paths lying directly in ``<folder>/<folder_name>/`` whose base name
    matches the data-file pattern, with their kind."""
    inside = F.concat(F.col(folder_col), F.lit(f"/{folder_name}/"))
    rest = F.expr(f"substring(path, length({folder_col}) + {len(folder_name) + 3})")
    return (paths.where(F.col("path").startswith(inside) & ~rest.contains("/")
                        & matches_at_start(base_name("path"), pattern))
            .withColumn("kind", route_kind("path")))


def latest_complete_extract(listing: DataFrame) -> DataFrame:
    """Per region, the complete extract folder (all three kinds of data file
    directly in its data folder) with the newest data file."""
    files = (listing.select("path", "modification_time")
             .withColumn("folder", leading_segments("path", 4))
             .withColumn("region", F.try_element_at(F.split("path", "/"), F.lit(2))))
    data = direct_data_files(files, "folder")
    folders = (data.groupBy("region", "folder")
               .agg(F.countDistinct("kind").alias("kinds"),
                    F.max("modification_time").alias("newest"))
               .where(F.col("kinds") == 3))
    best = F.max(F.struct("newest", "folder"))
    return (folders.groupBy("region").agg(best.alias("b"))
            .select("region", "b.folder", "b.newest"))
