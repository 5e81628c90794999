"""Category lookups from the per-region category documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def category_names(docs: DataFrame) -> DataFrame:
    """One row per (region, integer category id): the first listed item's title,
    with surrounding spaces removed, and its assignable flag.

    Items with a missing or non-integer id are skipped; when a region lists an id
    more than once, the item earliest in the list wins."""
    items = docs.select("region", F.posexplode("items").alias("pos", "item")).where(
        F.col("item.id").rlike(r"^[+-]?[0-9]+$")
    )
    typed = items.select(
        "region",
        F.col("item.id").try_cast("int").alias("category_id"),
        "pos",
        F.trim(F.col("item.snippet.title")).alias("category_title"),
        F.col("item.snippet.assignable").alias("assignable"),
    ).where(F.col("category_id").isNotNull())
    first = F.min(F.struct("pos", "category_title", "assignable"))
    return typed.groupBy("region", "category_id").agg(first.alias("f")).select(
        "region", "category_id", "f.category_title", "f.assignable"
    )


def category_title_conflicts(docs: DataFrame) -> DataFrame:
    """Category ids listed more than once in one region's document with differing
    titles: the region, the id, the sorted distinct titles and the item count."""
    items = docs.select("region", F.explode("items").alias("item")).select(
        "region", F.col("item.id").alias("id"), F.col("item.snippet.title").alias("title")
    )
    return (
        items.groupBy("region", "id")
        .agg(
            F.array_sort(F.collect_set("title")).alias("titles"),
            F.count(F.lit(1)).alias("items"),
        )
        .where(F.size("titles") > 1)
    )
