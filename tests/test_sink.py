"""The ';'-separated writer: quoting rules, header, one file, round trip."""

import glob
import os

from pyspark.sql import functions as F

from cepflow.sources.sink import delimited_lines, write_delimited


def test_quoting_rules(spark):
    df = spark.createDataFrame(
        [("a;b", 'say "x"', " outer ", None, 3500001), ("line\nfeed", "cr\rx", "", "plain", None)],
        "a string, b string, c string, d string, e bigint")
    lines = sorted(r.line for r in delimited_lines(df).collect())
    assert lines == sorted([
        "a;b;c;d;e",
        '"a;b";"say ""x"""; outer ;;3500001',
        '"line\nfeed";"cr\rx";;plain;',
    ])


def test_one_file_with_header_first(spark, tmp_folder):
    df = spark.range(1000).select(F.col("id").cast("string").alias("x"),
                                  (F.col("id") * 2).alias("y")).repartition(7)
    out = f"{tmp_folder}/out"
    write_delimited(df, out, single_file=True)
    parts = glob.glob(os.path.join(out, "part-*"))
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as fh:
        lines = fh.read().split("\n")
    assert lines[0] == "x;y" and lines[-1] == "" and len(lines) == 1002
    write_delimited(df.limit(3), out, single_file=True)
    with open(glob.glob(os.path.join(out, "part-*"))[0], encoding="utf-8") as fh:
        assert len(fh.read().split("\n")) == 5


def test_partitioned_files_each_start_with_header(spark, tmp_folder):
    df = spark.createDataFrame([("dne/a", "1"), ("dne/a", "2"), ("dne/b", "3")],
                               "release string, v string").repartition(3)
    out = f"{tmp_folder}/parts"
    write_delimited(df, out, columns=["v"], partition_by="release", single_file=True)
    texts = {}
    for part in glob.glob(os.path.join(out, "*", "part-*")):
        with open(part, encoding="utf-8") as fh:
            texts[os.path.basename(os.path.dirname(part))] = fh.read().split("\n")
    assert sorted(texts) == ["release=dne%2Fa", "release=dne%2Fb"]
    for lines in texts.values():
        assert lines[0] == "v"
    assert sorted(texts["release=dne%2Fa"][1:]) == ["", "1", "2"]


def test_parallel_parts_use_the_same_format(spark, tmp_folder):
    df = spark.createDataFrame(
        [("a;b", 'say "x"', " outer ", "", None, "cr\rx", 3500001)] * 50
        + [("plain", "x", "y", "z", "w", "v", None)] * 50,
        "a string, b string, c string, d string, e string, f string, g bigint").repartition(4)
    out = f"{tmp_folder}/parallel"
    write_delimited(df, out)
    parts = sorted(glob.glob(os.path.join(out, "part-*")))
    assert len(parts) > 1
    whole = ""
    for part in parts:
        with open(part, encoding="utf-8", newline="") as fh:
            whole += fh.read()
    lines = whole.split("\n")
    assert lines[0] == "a;b;c;d;e;f;g" and lines[-1] == ""
    assert sorted(lines[1:-1]) == sorted(r.line for r in delimited_lines(df).collect() if r.line != lines[0])


def test_parallel_parts_of_each_folder_are_one_text(spark, tmp_folder):
    df = spark.range(5000).select(F.when(F.col("id") % 50 == 0, "small").otherwise("large").alias("k"),
                                  F.concat(F.lit("v"), "id").alias("v")).repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_delimited(df, tmp_folder, partition_by="k")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for name, rows in (("small", 100), ("large", 4900)):
        parts = sorted(glob.glob(f"{tmp_folder}/k={name}/part-*"))
        lines = "".join(open(part, encoding="utf-8").read() for part in parts).split("\n")
        assert lines[0] == "v" and len(set(lines[1:-1])) == rows == len(lines) - 2
    assert len(parts) > 1
