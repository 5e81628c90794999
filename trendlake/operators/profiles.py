"""Upload-time, flag, ratio and outlier profiles per category and channel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.functions.dates import iso_weekday, utc_date, utc_hour
from trendlake.functions.text import flag_set


def publish_hour_profile(clean: DataFrame) -> DataFrame:
    """Distinct (video, upload time) pairs by UTC weekday (1 = Monday) and hour."""
    pairs = clean.select("video_id", "publish_time").distinct()
    return pairs.groupBy(
        iso_weekday(utc_date(F.col("publish_time"))).alias("weekday"),
        utc_hour(F.col("publish_time")).alias("hour"),
    ).agg(F.count(F.lit(1)).alias("videos"))


def best_publish_hour_per_category(clean: DataFrame) -> DataFrame:
    """Per category, the UTC upload hour whose videos reach the highest average
    peak views (ties to the smaller hour)."""
    videos = (
        clean.where(F.col("category_id").isNotNull() & F.col("views").isNotNull())
        .groupBy("category_id", "video_id")
        .agg(F.max("views").alias("peak"), F.min("publish_time").alias("first_publish"))
    )
    hours = videos.groupBy("category_id", utc_hour(F.col("first_publish")).alias("hour")).agg(
        F.avg("peak").alias("avg_peak"), F.count(F.lit(1)).alias("videos")
    )
    best = F.min(
        F.struct(
            F.negative("avg_peak").alias("k"), F.col("hour").alias("hour"),
            F.col("avg_peak").alias("avg_peak"), F.col("videos").alias("videos"),
        )
    )
    return hours.groupBy("category_id").agg(best.alias("b")).select(
        "category_id", "b.hour", "b.avg_peak", "b.videos"
    )


def disabled_features_share(clean: DataFrame) -> DataFrame:
    """Per category: rows, and the fractions with comments disabled, ratings
    disabled, or the video removed."""
    def share(c: str) -> F.Column:
        return F.avg(flag_set(F.col(c)).cast("double"))

    return clean.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        share("comments_disabled").alias("comments_off"),
        share("ratings_disabled").alias("ratings_off"),
        share("video_error_or_removed").alias("removed"),
    )


def channel_like_ratio(clean: DataFrame) -> DataFrame:
    """Per channel: likes, dislikes and the likes' share of both."""
    sums = (
        clean.where(F.col("likes").isNotNull() & F.col("dislikes").isNotNull())
        .groupBy("channel_title")
        .agg(F.try_sum("likes").alias("likes"), F.try_sum("dislikes").alias("dislikes"))
    )
    return sums.withColumn(
        "like_ratio", F.try_divide(F.col("likes"), F.col("likes") + F.col("dislikes"))
    )


def view_outliers_by_category(clean: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Videos whose peak views lie more than ``threshold`` population standard
    deviations above their category's mean peak.

    Category statistics are a small aggregate joined back to the per-video
    peaks, so even a category holding most of the rows is split across tasks."""
    peaks = (
        clean.where(F.col("category_id").isNotNull() & F.col("views").isNotNull())
        .groupBy("category_id", "video_id")
        .agg(F.max("views").alias("peak"))
    )
    stats = peaks.groupBy("category_id").agg(
        F.avg("peak").alias("mean"), F.stddev_pop("peak").alias("sd")
    ).where(F.col("sd") > 0)
    z = (F.col("peak") - F.col("mean")) / F.col("sd")
    return (
        peaks.join(stats, "category_id")
        .select("category_id", "video_id", "peak", z.alias("z"))
        .where(F.col("z") > threshold)
    )
