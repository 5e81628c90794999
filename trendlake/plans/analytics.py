"""Runnable analytics tables and dashboard queries over a table folder.

Each function takes a session and the folder holding ``trending_rows`` and
returns the table as a DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlake.operators import analytics as A
from trendlake.plans.common import clean_rows


def top_videos_by_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1,000 clean rows with the most views."""
    rows = clean_rows(
        spark, data_dir, "video_id", "title", "channel_title", "views", "likes", "dislikes", "comment_count")
    return A.top_videos_by_views(rows)


def channel_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts and view, like and comment figures per channel title."""
    rows = clean_rows(spark, data_dir, "video_id", "channel_title", "views", "likes", "comment_count")
    return A.channel_statistics(rows)


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts and average views, likes and dislikes per category id."""
    rows = clean_rows(spark, data_dir, "video_id", "category_id", "views", "likes", "dislikes")
    return A.category_performance(rows)


def trending_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts and average views per month of trending date."""
    return A.trending_patterns(clean_rows(spark, data_dir, "video_id", "trending_date", "views"))


def high_engagement_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1,000 clean rows with the highest engagement rate."""
    rows = clean_rows(
        spark, data_dir, "video_id", "title", "channel_title", "views", "likes", "dislikes", "comment_count")
    return A.high_engagement_videos(rows)


def top_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard: the ten channels with the most total views."""
    rows = clean_rows(spark, data_dir, "video_id", "channel_title", "views", "likes", "comment_count")
    return A.top_channels(A.channel_statistics(rows))


def category_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard: categories ranked by average views."""
    rows = clean_rows(spark, data_dir, "video_id", "category_id", "views", "likes", "dislikes")
    return A.category_ranking(A.category_performance(rows))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard: monthly trending row counts."""
    rows = clean_rows(spark, data_dir, "video_id", "trending_date", "views")
    return A.monthly_trend(A.trending_patterns(rows))
