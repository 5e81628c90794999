"""Splitting of the tags field into normalized tags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendlake.functions.text import strip_ws

# Placeholder the source writes when a video has no tags.
NO_TAGS = "[none]"


def tag_array(tags: Column) -> Column:
    """Distinct normalized tags of one tags value.

    The text is split on '|'; each piece loses surrounding double quotes, then
    surrounding whitespace, and is lower-cased. Empty pieces and the no-tags
    placeholder are dropped; a tag repeated within the value is kept once.
    """
    pieces = F.split(tags, r"\|", -1)
    cleaned = F.transform(pieces, lambda p: F.lower(strip_ws(F.btrim(p, F.lit('"')))))
    kept = F.filter(cleaned, lambda t: (t != F.lit("")) & (t != F.lit(NO_TAGS)))
    return F.coalesce(F.array_distinct(kept), F.array().cast("array<string>"))
