"""The output format: ';'-separated UTF-8 text with one header line.

Lines are formatted with built-in expressions, so the rules are explicit: a
value containing the separator, a quote, CR or LF is quoted with inner
quotes doubled; every other value is written as is (outer spaces kept); NULL
is an empty field; numbers are plain decimal digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _field(c: Column, sep: str) -> Column:
    text = c.cast("string")
    special = "[" + "".join("\\" + ch if ch in "]\\^-" else ch for ch in sep) + '"\r\n]'
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike(special), quoted).otherwise(text), F.lit(""))


def line_of(columns: list[str], sep: str = ";") -> Column:
    """One line of text with the values of ``columns``."""
    return F.concat_ws(sep, *[_field(F.col(c), sep) for c in columns])


def format_lines(df: DataFrame, columns: list[str] | None = None, sep: str = ";") -> DataFrame:
    """One ``line`` per row, fields in ``columns`` order (no header)."""
    columns = columns or df.columns
    return df.select(line_of(columns, sep).alias("line"))


def header_line(columns: list[str], sep: str = ";") -> str:
    """The header: column names joined by the separator."""
    return sep.join(columns)


def delimited_lines(df: DataFrame, columns: list[str] | None = None, sep: str = ";") -> DataFrame:
    """The whole text as rows of ``line``: the header first, then one per row."""
    columns = columns or df.columns
    header = df.sparkSession.createDataFrame([(header_line(columns, sep),)], "line string")
    return header.unionByName(format_lines(df, columns, sep))


def write_delimited(df: DataFrame, folder: str, columns: list[str] | None = None,
                    sep: str = ";", partition_by: str | None = None,
                    single_file: bool = False, keep_others: bool = True, header: bool = True) -> None:
    """Write ``df`` as ';'-separated UTF-8 text, replacing the folder's content.

    Unless ``header`` is false, the text starts with the names of the columns.
    Every task writes its own part.  The header is in the first part only, so
    the parts joined in order of their names are one text.  ``single_file``
    writes one file instead, through one task.

    With ``partition_by``, each value of that column gets its own sub-folder with
    one text of its own; sub-folders of other values stay unless ``keep_others`` is
    false.
    Output is committed by Spark's file commit protocol, so a failed or
    stopped run leaves no partial files and a rerun replaces the result.
    """
    columns = columns or [c for c in df.columns if c != partition_by]
    overwrite = {"partitionOverwriteMode": "dynamic" if keep_others else "static"}
    if partition_by is None:
        names = [(header_line(columns, sep),)] if header else []
        top = df.sparkSession.createDataFrame(names, "line string").coalesce(1)
        # A union keeps the order of its inputs' partitions, and files are named by partition.
        lines = top.unionByName(format_lines(df, columns, sep))
        if single_file:
            first = top.withColumn("_o", F.lit(0)).unionByName(
                format_lines(df, columns, sep).withColumn("_o", F.lit(1)))
            lines = first.repartition(1).sortWithinPartitions("_o").select("line")
        lines.write.mode("overwrite").option("lineSep", "\n").text(folder)
        return
    key = F.col(partition_by)
    body = df.select(key.alias("_key"), F.lit(1).alias("_o"),
                     line_of(columns, sep).alias("line"))
    top = (df.select(key.alias("_key")).where(F.lit(header)).distinct()
           .select("_key", F.lit(0).alias("_o"), F.lit(header_line(columns, sep)).alias("line")))
    lines = top.unionByName(body)
    if single_file:
        lines = lines.repartition("_key")
    else:
        # Ranges keep each key's parts in the order of their names, header first; the
        # hash lets a large key be cut into several.
        lines = lines.repartitionByRange("_key", "_o", F.xxhash64("line"))
    lines = lines.sortWithinPartitions("_key", "_o").withColumnRenamed("_key", partition_by)
    (lines.select(partition_by, "line").write.mode("overwrite").options(**overwrite)
     .partitionBy(partition_by).option("lineSep", "\n").text(folder))
