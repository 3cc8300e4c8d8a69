"""Column functions on hand-made values, odd ones included."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cepflow import functions as fn


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_id(spark):
    values = [" 12", "12.0", "12.", "+7", "-3", "12d", "x", "", None, "1.5", "007", "\t9\n"]
    assert one_column(spark, values, fn.parse_id) == [
        12, 12, 12, 7, -3, None, None, None, None, None, 7, 9]


def test_clean_cep(spark):
    values = ["01001000", "1001000", " 123 ", "0", "00000000", "123456789", "abc",
              "01001-000", None, ""]
    assert one_column(spark, values, fn.clean_cep) == [
        "01001000", "01001000", "00000123", None, None, None, None, None, None, None]


def test_typed_cep(spark):
    # Invented client input, full-width digits included.
    values = ["01001-000", " 01.001-000 ", "1001000", "０１００１０００", "", "abc", "0", None]
    assert one_column(spark, values, fn.normalize_typed_cep) == [
        "01001000", "01001000", "01001000", "01001000", None, None, None, None]


def test_street_label(spark):
    df = spark.createDataFrame(
        [("Rua", "Um"), (None, "Sem Tipo"), ("Rua", None), (None, None), (" Rua", " Dois\t"),
         ("", "\n")], "t string, n string")
    got = [r[0] for r in df.select(fn.street_label("t", "n")).collect()]
    assert got == ["Rua Um", "Sem Tipo", "Rua", None, "Rua  Dois", None]


def test_street_label_compat(spark):
    df = spark.createDataFrame([(None, "Curta"), (None, None)], "t string, n string")
    got = [r[0] for r in df.select(fn.street_label_compat("t", "n")).collect()]
    assert got == ["nan Curta", "nan nan"]


def test_clean_newlines(spark):
    assert one_column(spark, ["\n", "a\nb", "a\r\tb", None, "\n\n"], fn.clean_newlines) == [
        "", "a b", "a\r\tb", None, "  "]


def test_decode_locality_type(spark):
    assert one_column(spark, ["M", "D", "P", "m", " M", "X", None],
                      fn.decode_locality_type) == [
        "MUNICIPIO", "DISTRITO", "POVOADO", None, None, None, None]


def test_parse_double_and_infinity(spark):
    values = ["3512345.0", " 12 ", "1e3", "inf", "-Infinity", "+INF", "abc", None, "nan"]
    got = one_column(spark, values, lambda c: fn.null_positive_infinity(fn.parse_double(c)))
    assert got == [3512345.0, 12.0, 1000.0, None, float("-inf"), None, None, None, None]


def test_na_tokens(spark):
    values = ["NA", " NA", "Na", "null", "NULL", "", "#N/A", "ok", None]
    assert one_column(spark, values, fn.na_to_null) == [
        None, " NA", "Na", None, None, None, None, "ok", None]


def test_search_key(spark):
    values = ["Praça  Sé", "PRACA SE", "praça\tsé ", "", None]
    assert one_column(spark, values, fn.search_key) == [
        "PRACA SE", "PRACA SE", "PRACA SE", None, None]


def test_strict_integer_passes_digits(spark):
    assert one_column(spark, ["01001000", " 7 ", "-3", None],
                      lambda c: fn.strict_integer(c, "cep")) == [1001000, 7, -3, None]


def test_strict_integer_fails_naming_the_value(spark):
    df = spark.createDataFrame([("123",), ("12a",)], "v string")
    with pytest.raises(PySparkException, match="12a"):
        df.select(fn.strict_integer("v", "cep")).collect()


def test_character_mapping_paths_agree(spark):
    from cepflow.functions import ACCENT_FOLD, NFKC
    import unicodedata
    # Latin letters take the JVM table; the rest (combining marks, ligatures,
    # full-width forms, fractions) take the exact UDF.
    values = ["Praça Sé", "Ĳssel", "ﬁm", "áb", "１２３", "½", "Ōtsu", None, ""]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    folded = {r.v: r.f for r in ACCENT_FOLD.apply(df, "v", "f").collect()}
    nfkc = {r.v: r.f for r in NFKC.apply(df, "v", "f").collect()}
    for v in values:
        if v is None:
            continue
        want = "".join(ch for ch in unicodedata.normalize("NFKD", v)
                       if not unicodedata.combining(ch))
        assert folded[v] == want, v
        assert nfkc[v] == unicodedata.normalize("NFKC", v), v
    plain = spark.createDataFrame([("Praça",), ("Rua",)], "v string")
    assert "EvalPython" not in ACCENT_FOLD.apply(plain, "v", "f")._jdf.queryExecution() \
        .executedPlan().toString()


def test_character_mapping_matches_unicodedata_on_random_text(spark):
    import unicodedata

    from hypothesis import given, settings
    from hypothesis import strategies as st

    from cepflow.functions import ACCENT_FOLD, NFKC
    # Random text around the table's blocks, plus ASCII and a few others.
    alphabet = st.one_of(st.characters(min_codepoint=0x20, max_codepoint=0x7E),
                         st.characters(min_codepoint=0x80, max_codepoint=0x36F),
                         st.characters(min_codepoint=0x2000, max_codepoint=0x206F),
                         st.characters(min_codepoint=0xFF00, max_codepoint=0xFFEF),
                         st.sampled_from(["　", "가", "େ", "ା"]))
    samples = []

    @settings(max_examples=300, deadline=None)
    @given(st.text(alphabet=alphabet, max_size=12))
    def collect(text):
        samples.append(text)

    collect()
    df = spark.createDataFrame([(i, t) for i, t in enumerate(samples)], "i int, v string")
    folded = {r.i: r.f for r in ACCENT_FOLD.apply(df, "v", "f").collect()}
    nfkc = {r.i: r.f for r in NFKC.apply(df, "v", "f").collect()}
    for i, text in enumerate(samples):
        want = "".join(ch for ch in unicodedata.normalize("NFKD", text)
                       if not unicodedata.combining(ch))
        assert folded[i] == want, repr(text)
        assert nfkc[i] == unicodedata.normalize("NFKC", text), repr(text)


def test_white_space_set_matches_the_java_property(spark):
    from pyspark.sql import functions as F

    from cepflow.functions.text import WHITE_SPACE_CHARS
    chars = spark.createDataFrame([(c, chr(c)) for c in range(0xD800)], "code int, ch string")
    flagged = {r.code for r in chars.where(F.col("ch").rlike(r"^\p{IsWhite_Space}$")).collect()}
    assert flagged == {ord(c) for c in WHITE_SPACE_CHARS}
