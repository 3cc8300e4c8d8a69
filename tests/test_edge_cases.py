"""Edge cases of the postal build in both modes, on rows made up for the test."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException

from cepflow.layouts import LOCALITY_COLUMNS, NEIGHBOURHOOD_COLUMNS, STREET_COLUMNS
from cepflow.plans.postal import build_postal_table


def frame(spark, columns, rows):
    full = [tuple(list(r) + [None] * (len(columns) - len(r))) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in columns))


def build(spark, streets, bairros, locs, **kw):
    return build_postal_table(frame(spark, STREET_COLUMNS, streets),
                              frame(spark, NEIGHBOURHOOD_COLUMNS, bairros),
                              frame(spark, LOCALITY_COLUMNS, locs), **kw)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


LOCS = [("1", "SP", "Alfa", None, "1", "M", None, None, "3500001")]
BAIRROS = [("10", "SP", "1", "Centro")]


def test_missing_keys_match_only_in_compat(spark):
    streets = [("1", "SP", None, None, None, "Um", None, "01001000", "Rua")]
    locs = LOCS + [(None, "SP", "Sem Id", None, "1", "M", None, None, "3500009")]
    clean = rows(build(spark, streets, BAIRROS, locs))
    assert clean == Counter([("01001000", "Rua Um", None, None, None, None, None, "SP")])
    compat = rows(build(spark, streets, BAIRROS, locs, mode="compat"))
    assert compat == Counter([(1001000, "Rua Um", "0", None, "Sem Id", "MUNICIPIO", 3500009,
                               "SP")])


def test_repeated_dimension_key_multiplies_rows(spark):
    streets = [("1", "SP", "1", "10", None, "Um", None, "01001000", "Rua")]
    locs = LOCS + [("1.0", "SP", "Alfa Velha", None, "1", "M", None, None, "3500001")]
    for mode in ("clean", "compat"):
        assert build(spark, streets, BAIRROS, locs, mode=mode).count() == 2


@pytest.mark.parametrize("cep,clean", [("0", None), ("123456789", None), ("abc", None),
                                       (" 1001000", "01001000"), ("01001-000", None)])
def test_cep_values_in_clean_mode(spark, cep, clean):
    streets = [("1", "SP", "1", "10", None, "Um", None, cep, "Rua")]
    (row,) = build(spark, streets, BAIRROS, LOCS).collect()
    assert row.CEP == clean


def test_cep_values_in_compat_mode(spark):
    streets = [("1", "SP", "1", "10", None, "Um", None, c, "Rua")
               for c in ("0", "123456789", None, "123.0", " +7 ")]
    got = sorted((r.CEP for r in build(spark, streets, BAIRROS, LOCS, mode="compat").collect()),
                 key=lambda v: (v is None, v))
    assert got == [7, 123456789, None, None, None]
    bad = [("1", "SP", "1", "10", None, "Um", None, "abc", "Rua")]
    with pytest.raises(PySparkException, match="abc"):
        build(spark, bad, BAIRROS, LOCS, mode="compat", bad_codes="raise").collect()
    (row,) = build(spark, bad, BAIRROS, LOCS, mode="compat").collect()
    assert row.CEP is None


def test_municipality_code_zero_and_junk(spark):
    streets = [("1", "SP", "1", "10", None, "Um", None, "01001000", "Rua"),
               ("2", "SP", "2", "10", None, "Dois", None, "01001001", "Rua")]
    locs = [("1", "SP", "Alfa", None, "1", "M", None, None, "0"),
            ("2", "SP", "Beta", None, "1", "M", None, None, "abc")]
    decimal = build(spark, streets, BAIRROS, [(*LOCS[0][:8], "3512345.0")], mode="compat", bad_codes="raise")
    assert {r.MUNICIPIO_IBGE for r in decimal.collect()} == {3512345, None}
    assert {r.MUNICIPIO_IBGE for r in build(spark, streets, BAIRROS, locs).collect()} == {None}
    with pytest.raises(PySparkException, match="abc"):
        build(spark, streets, BAIRROS, locs, mode="compat", bad_codes="raise").collect()


def test_street_with_only_an_id(spark):
    streets = [("9",)]
    assert build(spark, streets, BAIRROS, LOCS).count() == 0
    (row,) = build(spark, streets, BAIRROS, LOCS, mode="compat").collect()
    assert row.LOGRADOURO == "nan nan" and row.UF == "0"


def test_newline_rule_and_na_text(spark):
    streets = [("1", "SP", "1", "10", None, "a\nb", "\n", "01001000", "Rua"),
               ("2", "SP", "1", "10", None, "NA", "NULL", "01001002", None)]
    got = {r.CEP: (r.LOGRADOURO, r.COMPLEMENTO_LOGRADOURO)
           for r in build(spark, streets, BAIRROS, LOCS).collect()}
    assert got == {"01001000": ("Rua a b", ""), "01001002": ("NA", "NULL")}
    compat = {r.CEP: (r.LOGRADOURO, r.COMPLEMENTO_LOGRADOURO)
              for r in build(spark, streets, BAIRROS, LOCS, mode="compat").collect()}
    assert compat == {1001000: ("Rua a b", ""), 1001002: ("nan NA", "NULL")}


def test_separator_inside_quotes_and_codes_with_line_ends(spark):
    """Deliberately odd records and codes, made up for the test."""
    from pyspark.errors import PySparkException
    from pyspark.sql import functions as F

    from cepflow.functions.codes import is_eight_digit_cep, strict_integer
    from cepflow.sources.delimited import tokenize

    rows = [('1@"a@b"c@d', ["1", "a@bc", "d"]), ('"x""y"@', ['x"y', None]), ('"open@b', ['"open', "b"])]
    for record, fields in rows:
        assert spark.createDataFrame([(record,)], "r string").select(tokenize("r")).first()[0] == fields
    codes = spark.createDataFrame([("01001000",), ("01001000\n",), ("01001000\r",)], "c string")
    assert [r[0] for r in codes.select(is_eight_digit_cep("c")).collect()] == [True, False, False]
    try:
        spark.createDataFrame([("9" * 25,)], "c string").select(strict_integer("c")).collect()
        raise AssertionError("a number beyond bigint was accepted")
    except PySparkException as err:
        assert "not an integer" in str(err)


def test_corrupt_member_is_reported_and_the_rest_goes_through(spark):
    """A ZIP whose first member's data is damaged on purpose."""
    import io
    import zipfile

    from cepflow.sources import archives

    blob = io.BytesIO()
    with zipfile.ZipFile(blob, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("a.txt", "hello " * 500)
        z.writestr("b.txt", "fine")
    data = bytearray(blob.getvalue())
    data[36:46] = b"\xff" * 10
    out = archives.expand_archives(spark.createDataFrame([("p", data)], "path string, content binary")).collect()
    assert {(r.member, r.error) for r in out} == {("a.txt", archives.UNREADABLE), ("b.txt", None)}
