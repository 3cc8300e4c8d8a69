"""SQL fragments (DuckDB dialect) that state the library's cleaning rules.

Queries keep their own check SQL beside their code, built from these
fragments; tests run that SQL in DuckDB over the same Parquet tables and
compare with the Spark result.
"""

from __future__ import annotations

from .layouts import LOCALITY_TYPES

SQL_WS = ("[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
          "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]")


def sql_strip(c: str) -> str:
    """Outer Unicode white space removed."""
    return f"regexp_replace({c}, '^{SQL_WS}+|{SQL_WS}+$', '', 'g')"


def sql_parse_id(c: str) -> str:
    """Lenient id parse: integer or zero-fraction decimal, else NULL."""
    return (f"CASE WHEN regexp_matches({c}, '^{SQL_WS}*[+-]?[0-9]+(\\.0*)?{SQL_WS}*$') "
            f"THEN TRY_CAST(regexp_extract({c}, '^{SQL_WS}*([+-]?[0-9]+)', 1) AS BIGINT) END")


def sql_clean_cep(c: str) -> str:
    """Eight-digit postal code, or NULL."""
    t = sql_strip(c)
    return (f"CASE WHEN regexp_matches({t}, '^[0-9]{{1,8}}$') AND TRY_CAST({t} AS INTEGER) >= 1 "
            f"THEN lpad({t}, 8, '0') END")


def sql_newline(c: str) -> str:
    """Exact LF to empty, other LFs to spaces."""
    return f"CASE WHEN {c} = chr(10) THEN '' ELSE replace({c}, chr(10), ' ') END"


def sql_label(t: str, n: str) -> str:
    """Type and name joined, trimmed, inner LFs as spaces, empty as NULL."""
    stripped = sql_strip(f"concat_ws(' ', {t}, {n})")
    return f"NULLIF(replace({stripped}, chr(10), ' '), '')"


def sql_decode(c: str) -> str:
    """One-letter locality type to its name."""
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in LOCALITY_TYPES.items())
    return f"CASE {c} {whens} END"


def sql_parse_id_nonzero(c: str) -> str:
    """Lenient id parse with 0 as NULL."""
    return f"NULLIF({sql_parse_id(c)}, 0)"


def sql_search_key(label: str) -> str:
    """Accent-folded, upper-cased, white-space runs squeezed, trimmed; '' as NULL."""
    squeezed = f"regexp_replace(upper(strip_accents({label})), '{SQL_WS}+', ' ', 'g')"
    return f"NULLIF({sql_strip(squeezed)}, '')"


# Full-width digits, hyphen-minus, full stop and the ideographic space, the
# compatibility characters of typed codes that NFKC folds to ASCII.
_FULL_WIDTH = "０１２３４５６７８９－．　"
_ASCII_FORMS = "0123456789-. "


def sql_typed_cep(c: str) -> str:
    """Client-typed code normalised like the postal table's codes."""
    folded = f"translate({c}, '{_FULL_WIDTH}', '{_ASCII_FORMS}')"
    return sql_clean_cep(f"regexp_replace({sql_strip(folded)}, '[.-]', '', 'g')")
