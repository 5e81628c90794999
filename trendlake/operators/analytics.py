"""The five analytics tables and the dashboard queries over them.

All counts are over clean rows, not distinct videos: a video that trended on
ten days, or that arrived in two files, counts ten or two times. Top-k tables
break ties on every remaining output column so that repeated runs and both
sinks hold the same rows; ``orderBy`` followed directly by ``limit`` plans as a
bounded per-partition top-k (``TakeOrderedAndProject``), never a full sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions.text import empty_to_null

TOP_K = 1000


def engagement_rate() -> Column:
    """(likes + dislikes + comment_count) / views * 100, summed exactly in 64-bit
    integers; null when any term is null, the sum overflows, or views is 0."""
    total = F.try_add(F.try_add(F.col("likes"), F.col("dislikes")), F.col("comment_count"))
    return F.try_divide(total, F.col("views")) * F.lit(100)


def top_videos_by_views(clean: DataFrame, n: int = TOP_K) -> DataFrame:
    """The n clean rows with the most views; a blank title is shown as null."""
    out = clean.select(
        "video_id",
        empty_to_null(F.col("title")).alias("title"),
        "channel_title", "views", "likes", "dislikes", "comment_count",
    )
    return out.orderBy(
        F.col("views").desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in
          ("title", "channel_title", "video_id", "likes", "dislikes", "comment_count")],
    ).limit(n)


def channel_statistics(clean: DataFrame) -> DataFrame:
    """Per exact channel title (null is a group): rows, view totals and averages.
    A total beyond 64 bits is null."""
    return (
        clean.groupBy("channel_title")
        .agg(
            F.count("video_id").alias("total_videos"),
            F.avg("views").alias("avg_views"),
            F.try_sum("views").alias("total_views"),
            F.avg("likes").alias("avg_likes"),
            F.avg("comment_count").alias("avg_comments"),
        )
        .orderBy(F.col("total_views").desc_nulls_last(), F.col("channel_title").asc_nulls_last())
    )


def category_performance(clean: DataFrame) -> DataFrame:
    """Per category id (null is a group): rows and average views, likes, dislikes."""
    return (
        clean.groupBy("category_id")
        .agg(
            F.count("video_id").alias("video_count"),
            F.avg("views").alias("avg_views"),
            F.avg("likes").alias("avg_likes"),
            F.avg("dislikes").alias("avg_dislikes"),
        )
        .orderBy(F.col("avg_views").desc_nulls_last(), F.col("category_id").asc_nulls_last())
    )


def trending_patterns(clean: DataFrame) -> DataFrame:
    """Per (year, month) of trending date with rows: row count and average views."""
    return (
        clean.groupBy(
            F.year("trending_date").alias("year"), F.month("trending_date").alias("month")
        )
        .agg(F.count("video_id").alias("trending_count"), F.avg("views").alias("avg_views"))
        .orderBy("year", "month")
    )


def high_engagement_videos(clean: DataFrame, n: int = TOP_K) -> DataFrame:
    """The n clean rows with the highest engagement rate; null rates sort last."""
    out = clean.select(
        "video_id",
        empty_to_null(F.col("title")).alias("title"),
        "channel_title",
        "views",
        engagement_rate().alias("engagement_rate"),
    )
    return out.orderBy(
        F.col("engagement_rate").desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in ("title", "channel_title", "video_id", "views")],
    ).limit(n)


def top_channels(stats: DataFrame, n: int = 10) -> DataFrame:
    """Dashboard: the n channels of ``channel_statistics`` with the most total views."""
    return (
        stats.select("channel_title", "total_views")
        .orderBy(F.col("total_views").desc_nulls_last(), F.col("channel_title").asc_nulls_last())
        .limit(n)
    )


def category_ranking(perf: DataFrame) -> DataFrame:
    """Dashboard: every category of ``category_performance`` by average views."""
    return perf.select("category_id", "avg_views", "avg_likes").orderBy(
        F.col("avg_views").desc_nulls_last(), F.col("category_id").asc_nulls_last()
    )


def monthly_trend(patterns: DataFrame) -> DataFrame:
    """Dashboard: the monthly row count of ``trending_patterns`` as a time series."""
    return patterns.select("year", "month", "trending_count").orderBy("year", "month")


# The five tables the analytics job builds and publishes, by table name.
ANALYTICS_TABLES = {
    "top_videos_by_views": top_videos_by_views,
    "channel_statistics": channel_statistics,
    "category_performance": category_performance,
    "trending_patterns": trending_patterns,
    "high_engagement_videos": high_engagement_videos,
}
