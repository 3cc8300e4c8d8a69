"""Reading headerless '@'-delimited ISO-8859-1 extract files.

Spark's CSV source cannot express the extracts' dialect: records end in CR
while LF may appear inside fields, and a record with too many fields must be
dropped while a short one is kept and padded.  So records are split and
fields tokenised with built-in expressions instead, all JVM-side:

* bytes are decoded with ``decode(content, 'ISO-8859-1')``;
* records are the pieces between CR characters (``split`` + ``posexplode``),
  one leading LF removed (CRLF files), blank records skipped;
* fields are found with one regex, a quoted field running to its closing
  quote (``""`` is an escaped quote), so '@' inside quotes is kept;
* the field count decides whether a record is kept (at most the layout's
  width, padded with NULL) or quarantined.

Tokenising is per record and runs after the records are hash-spread over
tasks, so one very large file does not leave a single task parsing it.
(The ';'-separated writer is ``sources.sink``.)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..layouts import FIELD_SEPARATOR, LAYOUTS, RECORD_TERMINATOR, SOURCE_ENCODING


def _field_pattern(sep: str) -> str:
    s = "\\" + sep if sep in ".^$|?*+()[]{}\\" else sep
    # A separator then either a complete quoted part and what follows it up to
    # the next separator, or a run of non-separator characters. Possessive
    # quantifiers keep the Java regex engine from recursing on long fields.
    return f'{s}("(?:[^"]++|"")*+"[^{s}]*+|[^{s}]*+)'


def split_records(files: DataFrame, content_col: str = "content",
                  encoding: str = SOURCE_ENCODING,
                  terminator: str = RECORD_TERMINATOR, spread: bool = True) -> DataFrame:
    """One row per record of each file: all input columns but the content,
    ``record_number`` (1-based, blank records counted) and ``record`` (one
    leading LF removed).  A final empty piece after the last terminator is
    not a record; records that are then empty are dropped.

    A file's bytes sit in one row, so one task splits it.  With ``spread``
    the records are then hash-distributed by (file, record number), so the
    tokenising of one very large file runs on many tasks; adaptive execution
    coalesces the partitions again when the data is small."""
    keep = [c for c in files.columns if c != content_col]
    text = F.decode(F.col(content_col), encoding)
    # Split once per file, below the generator: an expression on the file's
    # bytes placed beside the generator would be evaluated (and the bytes
    # carried) once per record instead.
    pieces = files.select(*keep, F.split(text, _regex_literal(terminator), -1).alias("_pieces"))
    pieces = pieces.select(*keep, F.size("_pieces").alias("_n"), "_pieces")
    exploded = pieces.select(*keep, "_n", F.posexplode("_pieces").alias("_pos", "_piece"))
    last_empty = (F.col("_pos") == F.col("_n") - 1) & (F.col("_piece") == "")
    records = (exploded.where(~last_empty)
               .select(*keep, (F.col("_pos") + 1).cast("long").alias("record_number"),
                       F.regexp_replace("_piece", "^\n", "").alias("record"))
               .where(F.col("record") != ""))
    return records.repartition(*keep, "record_number") if spread else records


def _regex_literal(s: str) -> str:
    return "".join("\\" + ch if ch in ".^$|?*+()[]{}\\" else ch for ch in s)


def tokenize(record: str | Column, sep: str = FIELD_SEPARATOR) -> Column:
    """The fields of a record as an array of strings: quotes removed from a
    quoted field, ``""`` inside it read as one quote, text after the closing
    quote kept, empty fields NULL."""
    r = F.col(record) if isinstance(record, str) else record
    raw = F.regexp_extract_all(F.concat(F.lit(sep), r), F.lit(_field_pattern(sep)), 1)

    def field(f: Column) -> Column:
        parts = '^"((?:[^"]++|"")*+)"((?s:.*))\\z'
        inner = F.replace(F.regexp_extract(f, parts, 1), F.lit('""'), F.lit('"'))
        value = F.when(f.rlike(parts), F.concat(inner, F.regexp_extract(f, parts, 2))).otherwise(f)
        return F.when(value != "", value)

    return F.transform(raw, field)


def parse_records(records: DataFrame, columns: list[str], record_col: str = "record",
                  sep: str = FIELD_SEPARATOR) -> DataFrame:
    """Tokenise records into ``fields`` (array) and ``n_fields`` (int)."""
    return (records.withColumn("_fields", tokenize(record_col, sep))
            .withColumn("n_fields", F.size("_fields").cast("int")))


def kept_records(parsed: DataFrame, columns: list[str], extra: list[str]) -> DataFrame:
    """Records with at most ``len(columns)`` fields, as named string columns."""
    width = len(columns)
    return (parsed.where(F.col("n_fields") <= width)
            .select(*extra, *[F.try_element_at("_fields", F.lit(i + 1)).alias(name)
                              for i, name in enumerate(columns)]))


def dropped_records(parsed: DataFrame, width: int | Column, extra: list[str]) -> DataFrame:
    """Records with more fields than the layout, kept for quarantine."""
    w = F.lit(width) if isinstance(width, int) else width
    return (parsed.where(F.col("n_fields") > w)
            .select(*extra, "record_number", "record", F.col("n_fields").alias("fields")))


def read_delimited_files(files: DataFrame, columns: list[str], keep: list[str] | None = None,
                         content_col: str = "content", sep: str = FIELD_SEPARATOR,
                         encoding: str = SOURCE_ENCODING,
                         terminator: str = RECORD_TERMINATOR) -> DataFrame:
    """Stored files (one row per file with its bytes) to typed-as-text rows
    with the given positional column names; over-long records are dropped."""
    keep = keep if keep is not None else [c for c in files.columns if c != content_col]
    records = split_records(files.select(*keep, content_col), content_col, encoding, terminator)
    return kept_records(parse_records(records, columns, sep=sep), columns, keep)


def read_delimited_paths(spark: SparkSession, paths: list[str] | str, columns: list[str],
                         sep: str = FIELD_SEPARATOR, encoding: str = SOURCE_ENCODING,
                         terminator: str = RECORD_TERMINATOR) -> DataFrame:
    """Delimited files straight from storage: a splittable text scan with CR
    as the record separator, so one large file is read by many tasks.  The
    path of each record is kept in ``path``."""
    raw = (spark.read.option("lineSep", terminator).option("wholetext", "false")
           .format("text").load(paths))
    text = F.decode(F.col("value").cast("binary"), encoding) if encoding.upper() != "UTF-8" \
        else F.col("value")
    records = (raw.select(F.input_file_name().alias("path"),
                          F.regexp_replace(text, "^\n", "").alias("record"))
               .where(F.col("record") != ""))
    return kept_records(parse_records(records, columns, sep=sep), columns, ["path"])


def union_shards(shards: list[DataFrame]) -> DataFrame:
    """UNION ALL of per-state tables, aligned by column name; a column one
    shard lacks is NULL there.  One multi-file read (``read_delimited_files``
    over all shard files) is the cheaper way when the shards are files."""
    if not shards:
        raise ValueError("no street shard to union")
    out = shards[0]
    for shard in shards[1:]:
        out = out.unionByName(shard, allowMissingColumns=True)
    return out


def layout_width(kind: str | Column) -> Column:
    """Number of fields in the layout of a routed kind."""
    k = F.col(kind) if isinstance(kind, str) else kind
    expr = None
    for name, cols in LAYOUTS.items():
        expr = (F.when(k == name, F.lit(len(cols))) if expr is None
                else expr.when(k == name, F.lit(len(cols))))
    return expr
