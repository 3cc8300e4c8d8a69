"""Parsing of ids, postal codes and municipality codes, as Column expressions.

All parsing is lenient (``try_cast``) except ``strict_integer``, which fails
the query with the offending value, as a strict integer cast should.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..layouts import LOCALITY_TYPES
from .text import NFKC, col, nfkc, strip_white_space

# Integer, or decimal whose fraction is all zeros (after trimming).
_ID_PATTERN = r"^[+-]?[0-9]+(\.0*)?$"
# Decimal number: optional sign, digits, optional fraction, optional exponent.
_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"
_INFINITY_PATTERN = r"^(?i)([+-]?)(inf|infinity)$"


def parse_id(c: str | Column) -> Column:
    """Lenient id parse: ' 12' and '12.0' give 12; '12d', 'x', '' give NULL."""
    t = strip_white_space(c)
    return F.when(t.rlike(_ID_PATTERN), F.substring_index(t, ".", 1).try_cast("long"))


def parse_id_nonzero(c: str | Column) -> Column:
    """``parse_id`` with 0 as missing, the sentinel for municipality codes."""
    parsed = parse_id(c)
    return F.when(parsed != 0, parsed)


def clean_cep(c: str | Column) -> Column:
    """Postal code: trimmed; 1-8 ASCII digits of value at least 1, zero-padded
    to eight; anything else NULL."""
    t = strip_white_space(c)
    ok = t.rlike(r"^[0-9]{1,8}$") & (t.try_cast("int") >= 1)
    return F.when(ok, F.lpad(t, 8, "0"))


def normalize_typed_cep(c: str | Column, normalised: bool = False) -> Column:
    """A client-typed code: NFKC (full-width digits), outer white space and
    every '.' and '-' removed, then cleaned as ``clean_cep``.  With
    ``normalised`` the input has already been through NFKC."""
    text = col(c) if normalised else nfkc(col(c))
    return clean_cep(F.regexp_replace(strip_white_space(text), r"[.\-]", ""))


def with_typed_cep(df: DataFrame, source_col: str, out_col: str = "cep") -> DataFrame:
    """``df`` with ``out_col``, the normalised code of ``source_col``; only
    rows with characters NFKC changes beyond the Latin table use Python."""
    tmp = f"_{out_col}_nfkc"
    return (NFKC.apply(df, source_col, tmp)
            .withColumn(out_col, normalize_typed_cep(tmp, normalised=True)).drop(tmp))


def is_eight_digit_cep(c: str | Column) -> Column:
    """Exactly eight ASCII digits and not all zeros (no trimming)."""
    c = col(c)
    return c.rlike(r"^[0-9]{8}\z") & (c != "00000000")


def decode_locality_type(c: str | Column) -> Column:
    """M/D/P to MUNICIPIO/DISTRITO/POVOADO, case-sensitive; else NULL."""
    c = col(c)
    expr = None
    for code, name in LOCALITY_TYPES.items():
        expr = (F.when(c == code, F.lit(name)) if expr is None
                else expr.when(c == code, F.lit(name)))
    return expr


def parse_double(c: str | Column) -> Column:
    """Decimal text or signed 'inf'/'infinity' (any case) as double; else NULL."""
    t = strip_white_space(c)
    sign = F.regexp_extract(t, _INFINITY_PATTERN, 1)
    inf = F.when(sign == "-", F.lit(float("-inf"))).otherwise(F.lit(float("inf")))
    return (F.when(t.rlike(_INFINITY_PATTERN), inf)
            .when(t.rlike(_DECIMAL_PATTERN), t.try_cast("double")))


def null_positive_infinity(c: str | Column) -> Column:
    """+inf becomes NULL; -inf and every finite value stay."""
    c = col(c)
    return F.when(c != F.lit(float("inf")), c)


def digits_only(c: str | Column) -> Column:
    """Optionally signed ASCII digits (outer white space allowed) as bigint; any
    other text, such as '12.0', and a number too large for bigint are NULL."""
    t = strip_white_space(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("long"))


def strict_integer(c: str | Column, what: str = "value") -> Column:
    """Optionally signed ASCII digits (outer white space allowed) as bigint.

    Any other non-NULL text, and a number too large for bigint, stops the
    query with an error naming the value.
    """
    c = col(c)
    number = digits_only(c)
    bad = F.raise_error(F.concat(F.lit(f"not an integer {what}: '"), c, F.lit("'")))
    return (F.when(c.isNull(), F.lit(None).cast("long"))
            .when(number.isNotNull(), number)
            .otherwise(bad.cast("long")))


def id_as_text(c: str | Column) -> Column:
    """A parsed id written back as plain decimal text, NULL as 'nan'."""
    return F.coalesce(col(c).cast("string"), F.lit("nan"))
