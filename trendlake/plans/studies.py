"""Runnable studies of channels, tags and video texts over the clean rows of a table folder.

Each function takes a session and the folder holding ``trending_rows`` (or ``landing_files``
where named) and returns the result as a DataFrame. Those that store something do so below a
fresh folder under the session's checkpoint root unless the caller names one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlake.operators import channels, periods, search, tag_network
from trendlake.plans import channel_changes
from trendlake.plans.common import clean_rows
from trendlake.session import new_run_dir, read_source


def channel_statistics_from_changes(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """How each day's landed files changed the statistics of each channel."""
    root = root or new_run_dir(spark, "channel-changes")
    channel_changes.update_channel_statistics(read_source(spark, data_dir, "landing_files"), root)
    return channel_changes.channel_statistics_history(spark, root)


def channel_size_at_debut(spark: SparkSession, data_dir: str) -> DataFrame:
    """How big each channel already was when each of its videos first trended."""
    return channels.channel_size_at_debut(
        clean_rows(spark, data_dir, "channel_title", "video_id", "trending_date", "views"))


def channel_list_rivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each video, how many others of its channel were on the same list during its stay."""
    return channels.channel_list_rivals(
        clean_rows(spark, data_dir, "source_file", "channel_title", "video_id", "trending_date"))


def channel_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a channel's daily views moved to a lasting new level."""
    return channels.channel_level_shifts(
        clean_rows(spark, data_dir, "channel_title", "video_id", "trending_date", "views"))


def reconciled_daily_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """One daily view series per video that never falls, settled between the regions' reports."""
    return channels.reconciled_daily_views(
        clean_rows(spark, data_dir, "source_file", "video_id", "trending_date", "views"))


def ranked_video_search(spark: SparkSession, data_dir: str, phrases: tuple[str, ...] = search.DEFAULT_PHRASES,
                        index_dir: str | None = None) -> DataFrame:
    """Index all videos' titles and descriptions, then find the 20 best for each phrase."""
    index_dir = index_dir or new_run_dir(spark, "video-index")
    search.write_index(search.video_texts(clean_rows(spark, data_dir, "video_id", "trending_date", "title", "description")), index_dir)
    return search.search(spark, index_dir, phrases)


def tag_spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags that may be misspelt, with the more common tag that was probably meant."""
    return tag_network.tag_spelling_suggestions(clean_rows(spark, data_dir, "video_id", "tags"))


def tag_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How central each tag is in the network of tags used together."""
    return tag_network.tag_centrality(clean_rows(spark, data_dir, "video_id", "tags"))


def approx_distinct_videos_by_period(spark: SparkSession, data_dir: str, summary_dir: str | None = None) -> DataFrame:
    """Estimated distinct videos of each region in any span of months."""
    summary_dir = summary_dir or new_run_dir(spark, "daily-videos")
    periods.write_daily_summaries(clean_rows(spark, data_dir, "source_file", "video_id", "trending_date"), summary_dir)
    return periods.distinct_videos_by_period(spark, summary_dir)
