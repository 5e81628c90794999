"""Small helpers that the document jobs share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, parts: int) -> Column:
    """Fold 0 to parts-1 of a row: crc32 of its id as text; a missing id counts as ''."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % parts


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def text_bytes(text: str = "text") -> Column:
    """UTF-8 bytes of a text plus one, so that empty and missing texts weigh something."""
    return (F.octet_length(F.coalesce(F.col(text), F.lit(""))) + 1).cast("long")


#: Up to this many ids (8 bytes each) are broadcast to filter documents in place.
BROADCAST_IDS = 1_000_000


def small_side(ids: DataFrame) -> DataFrame:
    """A stored table of ids, marked for broadcast if it has few enough rows."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


#: Rows of a group that holds over a thousandth of all rows go to this many tasks.
SPREAD = 64


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str, spread_by: str,
                how: str = "inner", most: int = 250_000) -> DataFrame:
    """``rows`` joined to ``groups``, a stored table with one row per key and, in column
    ``size``, the number of rows that have it. One group may own most rows.

    Up to ``most`` groups are broadcast. Of more groups, those that own over a thousandth of
    the rows, so a thousand at most, are found by a broadcast and repeated ``SPREAD`` times;
    their rows are dealt over the repetitions by a hash of column ``spread_by``."""
    if groups.count() <= most:
        return rows.join(F.broadcast(groups), keys, how)
    hot = F.col(size) > groups.agg(F.sum(size)).first()[0] / 1000
    marks = groups.where(hot).select(*keys, F.lit(SPREAD).alias("_spread"))
    dealt = rows.join(F.broadcast(marks), keys, "left").withColumn(
        "_part", F.pmod(F.xxhash64(spread_by), F.coalesce("_spread", F.lit(1)))).drop("_spread")
    parts = F.sequence(F.lit(0), F.when(hot, SPREAD - 1).otherwise(0))
    repeated = groups.withColumn("_part", F.explode(parts.cast("array<bigint>")))
    return dealt.join(repeated, [*keys, "_part"], how).drop("_part")
