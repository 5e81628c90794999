"""Typing of counter and identifier text into integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional surrounding spaces, an optional sign, digits, and optionally '.'
# followed only by zeros, as a spreadsheet writes a whole number.
INTEGER_TEXT_PATTERN = r"^ *([+-]?[0-9]+)(?:\.0*)? *\z"


def parse_integer(col: Column, type_name: str = "bigint") -> Column:
    """Integer value of whole-number text, or null when the text has another shape
    or the value does not fit the type ('bigint' or 'int')."""
    digits = F.regexp_extract(col, INTEGER_TEXT_PATTERN, 1)
    return F.when(col.rlike(INTEGER_TEXT_PATTERN), digits.try_cast(type_name))
