"""Column helpers for text: Unicode trimming, missing values, tokens, terms.

All helpers build native Spark expressions, so they run inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters of the Unicode White_Space property, as a regex class body:
# U+0009..U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028,
# U+2029, U+202F, U+205F, U+3000.  The same text works in Java regex and RE2.
WHITE_SPACE = (r"\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
               r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")

TRIM_PATTERN = rf"^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$"

# A word token is a maximal run of Unicode letters and digits; any other
# character that is not white space is a punctuation token of its own.
WORD_CLASS = r"\p{L}\p{N}"
TOKEN_PATTERN = rf"[{WORD_CLASS}]+|[^{WORD_CLASS}{WHITE_SPACE}]"
WORD_PATTERN = rf"[{WORD_CLASS}]+"
DIGITS_PATTERN = r"^\p{N}+$"


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c: Column | str) -> Column:
    """Trim Unicode white space from both ends (null stays null)."""
    return F.regexp_replace(as_col(c), F.lit(TRIM_PATTERN), F.lit(""))


def clean(c: Column | str) -> Column:
    """Trimmed text with null turned into ''."""
    return F.coalesce(utrim(c), F.lit(""))


def tokens(c: Column | str) -> Column:
    """Array of word and punctuation tokens of a text, left to right."""
    return F.regexp_extract_all(F.coalesce(as_col(c), F.lit("")),
                                F.lit(TOKEN_PATTERN), 0)


def terms(c: Column | str) -> Column:
    """Lower-cased search terms: maximal runs of Unicode letters and digits."""
    return F.regexp_extract_all(F.lower(F.coalesce(as_col(c), F.lit(""))),
                                F.lit(WORD_PATTERN), 0)


def is_word(c: Column | str) -> Column:
    return as_col(c).rlike(rf"^[{WORD_CLASS}]")


def is_digits(c: Column | str) -> Column:
    return as_col(c).rlike(DIGITS_PATTERN)
