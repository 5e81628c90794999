"""Deal documents into shards that all hold the mixture of the whole table.

Rows are shuffled by a seeded hash and ranked within their source; a row's rank, less an
offset of up to one that each source draws, over its source's size is its fractional rank. Sorted by that fraction, the sources
interleave in proportion, so every cut of the sorted rows into shards of equal
counts matches the mixture.

No rank is computed in one task. Rows are first dealt into narrow value ranges
(about the square root of the row count); counts per range, summed in order, give
each range its offset, and only the rows of one range are numbered together.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.llm.common import free_name


def _ranked(df: DataFrame, group: Column, position: Column, order: list[Column], ranges: int,
            rank: str, total: str) -> DataFrame:
    """Add each row's rank from 1 within its group by ``position`` (0 to 1) and
    ``order``, and the group's size."""
    key, part, below = (free_name(df, n) for n in ("_rank_group", "_rank_range", "_rank_below"))
    placed = df.withColumn(key, group).withColumn(
        part, F.least(F.floor(position * ranges), F.lit(ranges - 1)).cast("int"))
    counts = placed.groupBy(key, part).count()
    in_order = Window.partitionBy(key).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        key, part, F.coalesce(F.sum("count").over(in_order), F.lit(0)).alias(below),
        F.sum("count").over(Window.partitionBy(key)).alias(total))
    numbered = placed.withColumn(
        rank, F.row_number().over(Window.partitionBy(key, part).orderBy(*order)).cast("long"))
    # Both sides are already dealt out by group and range, so this join moves few rows.
    return (numbered.join(offsets, [key, part])
            .withColumn(rank, F.col(rank) + F.col(below)).drop(key, part, below))


def shard(docs: DataFrame, shards: int = 16, seed: int = 29, source: str = "source",
          doc_id: str = "doc_id", shard_column: str = "shard", slot_column: str = "slot") -> DataFrame:
    """The documents with their shard (from 0) and their place in it (from 0, no gaps).

    Shard sizes differ by one row at most; in every shard, each source has its share of
    the whole table to within a few rows. Rows without a source count as one source,
    and texts aren't looked at: rows that repeat, or have equal texts, are dealt like
    others, each to its own place. All columns are kept; an input column that has the name of one of the two
    added columns is replaced. With fewer rows than shards, some shards stay empty.
    """
    docs = docs.drop(shard_column, slot_column)
    rows = docs.count()
    ranges = max(1, math.isqrt(rows))
    draw, rank, size, place = (free_name(docs, f"_shard_{n}") for n in ("draw", "rank", "size", "place"))
    stratum = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    drawn = docs.withColumn(
        draw, F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id)), 11) * F.lit(2.0 ** -53))
    in_source = _ranked(drawn, stratum, F.col(draw), [F.col(draw), F.col(doc_id)], ranges, rank, size)
    # Each source starts at its own offset, or all small sources would meet in the middle.
    offset = F.shiftrightunsigned(F.xxhash64(F.lit(seed + 1), stratum), 11) * F.lit(2.0 ** -53)
    spread = in_source.withColumn(place, (F.col(rank) - offset) / F.col(size)).drop(rank, size)
    in_all = _ranked(spread, F.lit(0), F.col(place), [F.col(place), F.col(draw), F.col(doc_id)],
                     ranges, rank, size)
    number = f"(`{rank}` - 1)"
    first = f"((`{shard_column}` * `{size}` + {shards - 1}) div {shards})"
    return (
        in_all.withColumn(shard_column, F.expr(f"cast({number} * {shards} div `{size}` as int)"))
        .withColumn(slot_column, F.expr(f"{number} - {first}"))
        .drop(draw, rank, size, place)
    )
