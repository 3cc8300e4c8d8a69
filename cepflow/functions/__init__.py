"""Column-to-Column helpers used across the library."""

from .codes import (clean_cep, decode_locality_type, digits_only, id_as_text, is_eight_digit_cep,
                    normalize_typed_cep, null_positive_infinity, parse_double,
                    parse_id, parse_id_nonzero, strict_integer, with_typed_cep)
from .text import (ACCENT_FOLD, NFKC, clean_newlines, fold_accents, na_to_null, nfkc,
                   search_key, strip_white_space, street_label, street_label_compat)

__all__ = [
    "clean_cep", "decode_locality_type", "digits_only", "id_as_text", "is_eight_digit_cep",
    "normalize_typed_cep", "null_positive_infinity", "parse_double", "parse_id",
    "parse_id_nonzero", "strict_integer", "with_typed_cep", "ACCENT_FOLD", "NFKC",
    "clean_newlines", "fold_accents",
    "na_to_null", "nfkc", "search_key", "strip_white_space", "street_label",
    "street_label_compat",
]
