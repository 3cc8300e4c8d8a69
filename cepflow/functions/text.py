"""Text helpers, all JVM-side except the Unicode normalisers.

Spark has no Unicode normalisation function, so ``nfkc`` and ``fold_accents``
are Arrow-batched pandas UDFs around ``unicodedata``; everything else is a
built-in expression that stays inside whole-stage codegen.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..layouts import NA_TOKENS

# Unicode White_Space characters, as one regex class body valid in Java and
# RE2 syntax: tab, LF, VT, FF, CR, space, NEL, no-break space, ogham space,
# en quad .. hair space, line and paragraph separators, narrow no-break space,
# medium mathematical space, ideographic space.
WHITE_SPACE = (r"\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}"
               r"\x{2029}\x{202F}\x{205F}\x{3000}")
# The same characters, listed one by one for ``btrim``.
WHITE_SPACE_CHARS = ("\t\n\x0b\x0c\r \x85\xa0\u1680"
                     + "".join(chr(c) for c in range(0x2000, 0x200B))
                     + "\u2028\u2029\u202f\u205f\u3000")


def col(c: str | Column) -> Column:
    """A column from a name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def strip_white_space(c: str | Column) -> Column:
    """Remove leading and trailing white space of any Unicode kind."""
    return F.btrim(col(c), F.lit(WHITE_SPACE_CHARS))


def clean_newlines(c: str | Column) -> Column:
    """A value that is exactly LF becomes ''; every other LF becomes a space."""
    c = col(c)
    return F.when(c == "\n", F.lit("")).otherwise(F.translate(c, "\n", " "))


def street_label(street_type: str | Column, name: str | Column,
                 inner_newlines_to_space: bool = False) -> Column:
    """Type and name joined by one space (NULL parts skipped), outer white
    space removed; '' becomes NULL."""
    label = strip_white_space(F.concat_ws(" ", col(street_type), col(name)))
    if inner_newlines_to_space:
        label = F.translate(label, "\n", " ")
    return F.when(label != "", label)


def street_label_compat(street_type: str | Column, name: str | Column) -> Column:
    """The original tool's label: a missing part prints as 'nan'."""
    text = F.concat(F.coalesce(col(street_type), F.lit("nan")), F.lit(" "),
                    F.coalesce(col(name), F.lit("nan")))
    return strip_white_space(text)


def na_to_null(c: str | Column, tokens: list[str] = NA_TOKENS) -> Column:
    """Whole-cell missing-value tokens become NULL (exact, case-sensitive)."""
    c = col(c)
    return F.when(~c.isin(*tokens), c)


def is_blank(c: str | Column) -> Column:
    """True when the text is empty after removing outer white space."""
    return strip_white_space(c) == ""


@F.pandas_udf(T.StringType())
def nfkc(s: pd.Series) -> pd.Series:
    """Unicode NFKC normalisation (full-width digits become ASCII)."""
    return s.map(lambda v: unicodedata.normalize("NFKC", v) if isinstance(v, str) else None)


def _fold(v: str) -> str:
    decomposed = unicodedata.normalize("NFKD", v)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@F.pandas_udf(T.StringType())
def fold_accents(s: pd.Series) -> pd.Series:
    """NFKD decomposition with combining marks removed ('Praça' -> 'Praca')."""
    return s.map(lambda v: _fold(v) if isinstance(v, str) else None)


# Blocks whose characters are normalised one by one in the JVM: Latin-1
# Supplement and Latin Extended-A/B, combining diacritical marks, general
# punctuation, and the halfwidth and fullwidth forms.
TABLE_RANGES = [(0x80, 0x24F), (0x300, 0x36F), (0x2000, 0x206F), (0xFF00, 0xFFEF)]


# Hangul letters that NFKC joins to syllables.
CONJOINING = set(map(chr, range(0x1100, 0x1200)))


def _runs(codes) -> list[tuple[int, int]]:
    """Sorted code points merged into inclusive (first, last) runs; a regex
    class of a few ranges is much faster in Java than one of many single
    characters."""
    out: list[list[int]] = []
    for code in sorted(codes):
        if out and code == out[-1][1] + 1:
            out[-1][1] = code
        else:
            out.append([code, code])
    return [(lo, hi) for lo, hi in out]


class CharacterMapping:
    """A Unicode normalisation split into a JVM fast path and a Python rest.

    For the characters of ``TABLE_RANGES`` the normalisation of each one is
    computed here, by rule, with ``unicodedata``.  Characters that map to one
    character (or, with ``deletes``, to nothing) form a ``translate`` table
    run in the JVM.  A character is left to Python when it maps to several
    characters, or when it or its image is a combining mark or Hangul letter and
    ``per_character`` is false (NFKC composes a mark with the character
    before it, so it cannot be applied one character at a time).  Text
    holding any such character, or any character outside the ranges, takes
    the exact pandas UDF.  ASCII is unchanged by both normalisations.
    """

    def __init__(self, normalise, udf, per_character: bool, deletes: bool):
        src, dst, gone, slow = [], [], [], []
        for lo, hi in TABLE_RANGES:
            for code in range(lo, hi + 1):
                ch = chr(code)
                out = normalise(ch)
                marks = unicodedata.combining(ch) or any(
                    unicodedata.combining(o) or o in CONJOINING for o in out)
                if marks and not per_character:
                    slow.append(ch)
                elif out == ch:
                    continue
                elif len(out) == 1:
                    src.append(ch)
                    dst.append(out)
                elif out == "" and deletes:
                    gone.append(ch)
                else:
                    slow.append(ch)
        # translate() deletes the characters of ``source`` beyond ``target``.
        self.source, self.target = "".join(src + gone), "".join(dst)
        ranges = "".join(f"\\x{{{lo:X}}}-\\x{{{hi:X}}}" for lo, hi in TABLE_RANGES)
        listed = "".join(f"\\x{{{lo:X}}}-\\x{{{hi:X}}}" for lo, hi in _runs(map(ord, slow)))
        self.slow_pattern = f"[^\\x00-\\x7F{ranges}]" + (f"|[{listed}]" if listed else "")
        self.udf = udf

    def fast(self, c: Column) -> Column:
        return F.translate(c, self.source, self.target)

    def apply(self, df, source_col: str, out_col: str):
        """``df`` with ``out_col`` = the normalised ``source_col``.

        A JVM-only check first looks for rows the table cannot handle; when
        there are none (the common case) every row takes the ``translate``
        path in one pass, otherwise only those rows run through the UDF and
        the two paths are unioned."""
        needs = F.coalesce(F.col(source_col).rlike(self.slow_pattern), F.lit(False))
        if df.where(needs).isEmpty():
            return df.withColumn(out_col, self.fast(F.col(source_col)))
        fast = df.where(~needs).withColumn(out_col, self.fast(F.col(source_col)))
        slow = df.where(needs).withColumn(out_col, self.udf(F.col(source_col)))
        return fast.unionByName(slow)


ACCENT_FOLD = CharacterMapping(_fold, fold_accents, per_character=True, deletes=True)
NFKC = CharacterMapping(lambda ch: unicodedata.normalize("NFKC", ch), nfkc,
                        per_character=False, deletes=False)


def search_key(label: str | Column, folded: bool = False) -> Column:
    """Accent- and case-insensitive key: folded, upper-cased, white-space runs
    collapsed to one space, trimmed; '' becomes NULL.  With ``folded`` the
    input is already accent-folded (see ``ACCENT_FOLD.apply``)."""
    folded = F.upper(col(label) if folded else fold_accents(col(label)))
    # \p{IsWhite_Space} is Java's name for exactly the WHITE_SPACE set.
    squeezed = strip_white_space(F.regexp_replace(folded, r"\p{IsWhite_Space}+", " "))
    return F.when(squeezed != "", squeezed)
