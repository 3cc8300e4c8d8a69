"""The '@'-delimited reader on hand-made records, including odd ones.

All records here are made up for the test, malformed ones on purpose."""

import datetime as dt

from pyspark.sql import functions as F

from cepflow.sources import delimited
from fixtures import FILE_SCHEMA


def _files(spark, blob: bytes, path="dne/x/Delimitado/LOG_BAIRRO.TXT"):
    return spark.createDataFrame([(path, dt.datetime(2026, 1, 1), len(blob), bytearray(blob))],
                                 FILE_SCHEMA)


COLS = ["a", "b", "c"]


def read(spark, text: str):
    files = _files(spark, text.encode("iso-8859-1")).select("path", "content")
    rows = [tuple(r)[1:] for r in delimited.read_delimited_files(files, COLS).collect()]
    return sorted(rows, key=lambda t: [(v is None, v or "") for v in t])


def test_quotes_separators_and_escapes(spark):
    assert read(spark, '1@"x@y"@"say ""hi"""\r') == [("1", "x@y", 'say "hi"')]


def test_empty_fields_are_null_and_short_records_padded(spark):
    assert read(spark, "1@@\r2\r") == [("1", None, None), ("2", None, None)]


def test_long_records_dropped(spark):
    assert read(spark, "1@2@3@4\r5@6@7\r1@2@3@\r") == [("5", "6", "7")]


def test_crlf_blank_records_and_final_terminator(spark):
    assert read(spark, "1@a@b\r\n\r\n2@c@d\r\n") == [("1", "a", "b"), ("2", "c", "d")]


def test_line_feeds_inside_fields_are_kept(spark):
    assert read(spark, "1@a\nb@\n\r") == [("1", "a\nb", "\n")]


def test_outer_blanks_and_na_text_kept(spark):
    assert read(spark, " 1 @NA@ x\r") == [(" 1 ", "NA", " x")]


def test_latin1_decoding(spark):
    assert read(spark, "1@São@Açaí\r") == [("1", "São", "Açaí")]


def test_unclosed_quote_is_literal(spark):
    assert read(spark, '1@"abc@d\r') == [("1", '"abc', "d")]


def test_record_numbers_count_blank_records(spark):
    blob = "1@a@b\r\r1@2@3@4\r".encode("iso-8859-1")
    records = delimited.split_records(_files(spark, blob).select("path", "content"))
    parsed = delimited.parse_records(records, COLS)
    bad = delimited.dropped_records(parsed, 3, ["path"]).collect()
    assert [(r.record_number, r.record, r.fields) for r in bad] == [(3, "1@2@3@4", 4)]


def test_long_field_does_not_overflow_the_regex_stack(spark):
    name = "palavra " * 5000
    assert read(spark, f'1@"{name}"@{name}\r') == [("1", name, name)]


def test_path_reader_splits_on_cr(spark, tmp_folder):
    path = f"{tmp_folder}/LOG_BAIRRO.TXT"
    with open(path, "wb") as fh:
        fh.write('1@"x@y"@a\nb\r\n2@c@d\r\n'.encode("iso-8859-1"))
    df = delimited.read_delimited_paths(spark, path, COLS)
    assert [tuple(r)[1:] for r in df.orderBy(F.col("a")).collect()] == [
        ("1", "x@y", "a\nb"), ("2", "c", "d")]
