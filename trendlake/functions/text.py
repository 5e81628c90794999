"""Column expressions for text fields: null tokens, whitespace, regions, flags and words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spreadsheet-style tokens that a CSV reader with default settings treats as a
# missing value. Matching is exact: case matters and nothing is trimmed.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "n/a", "nan", "null",
)

# The characters that Python's str.strip() removes: U+0009-000D, U+001C-0020,
# U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
# Zero-width space U+200B is deliberately absent.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f\u0020"
    "\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Region codes, in the order the region grid lays out its columns.
REGIONS = ("US", "GB", "CA", "DE", "FR", "IN", "JP", "KR", "MX", "RU")

# A word is a maximal run of Unicode letters and decimal digits.
WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def null_if_token(col: Column) -> Column:
    """Null when the value is exactly one of NULL_TOKENS, else the value unchanged."""
    return F.when(~col.isin(*NULL_TOKENS), col)


def strip_ws(col: Column) -> Column:
    """Remove WHITESPACE characters from both ends; inner characters are kept."""
    return F.btrim(col, F.lit(WHITESPACE))


def fill_and_strip(col: Column) -> Column:
    """Null becomes '' and the result is stripped of WHITESPACE; never null."""
    return strip_ws(F.coalesce(col, F.lit("")))


def region_of(source_file: Column) -> Column:
    """The region code: the first two characters of the source file name."""
    return F.substring(source_file, 1, 2)


def flag_set(col: Column) -> Column:
    """True when the text, stripped, equals 'true' ignoring case; null counts as unset."""
    return F.coalesce(F.lower(strip_ws(col)) == F.lit("true"), F.lit(False))


def case_fold(col: Column) -> Column:
    """Full Unicode case folding. Upper-casing expands forms such as 'ß' to 'SS' and merges
    variants of a letter; lower-casing then gives the folded form. Capital sharp s and final
    sigma need a step of their own, and dotless i, which folds to itself, is left out."""
    def fold(text: Column) -> Column:
        # The empty text keeps the optimizer from reducing lower(upper(x)) to lower(x).
        lower = F.lower(F.concat(F.upper(F.replace(text, F.lit("ẞ"), F.lit("ss"))), F.lit("")))
        return F.translate(lower, "ς", "σ")

    around_dotless = F.array_join(F.transform(F.split(col, "ı"), fold), "ı")
    return F.when(F.contains(col, F.lit("ı")), around_dotless).otherwise(fold(col))


def words(col: Column) -> Column:
    """Array of the maximal letter-and-digit runs of the text, in order."""
    return F.regexp_extract_all(col, F.lit(WORD_PATTERN), 0)


def empty_to_null(col: Column) -> Column:
    """'' becomes null; used where a blank text field reads back as missing."""
    return F.nullif(col, F.lit(""))
