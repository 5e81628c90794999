"""Runnable reports over the clean rows of a table folder.

Each function takes a session and the folder holding ``trending_rows`` (and
``category_docs`` where named) and returns the report as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.text import flag_set
from trendlake.operators import learning, profiles, quality, regions, sketches, similarity, text, videos
from trendlake.plans.common import clean_rows, raw_rows
from trendlake.operators.cleaning import clean
from trendlake.session import new_run_dir, read_source
from trendlake.sources.tables import read_table, write_staging, write_table
from trendlake.sources.categories import category_names as flatten_categories
from trendlake.sources.categories import category_title_conflicts as conflicting_titles


def video_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per video with its latest title, channel, category and upload time."""
    rows = clean_rows(spark, data_dir, "source_file", "video_id", "trending_date", "title",
                      "channel_title", "category_id", "publish_time")
    return videos.video_dimension(rows)


def channel_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per channel with its day range, video count and main category."""
    rows = clean_rows(spark, data_dir, "video_id", "trending_date", "channel_title", "category_id")
    return videos.channel_dimension(rows)


def latest_video_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current counters of each video in each region."""
    rows = clean_rows(spark, data_dir, "source_file", "video_id", "trending_date", "title",
                      "channel_title", "views", "likes", "dislikes", "comment_count")
    return videos.latest_video_snapshot(rows)


def daily_view_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views gained per video, region and trending day."""
    rows = clean_rows(spark, data_dir, "source_file", "video_id", "trending_date", "views")
    return videos.daily_view_gain(rows)


def trending_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each video stayed on each region's list."""
    return videos.trending_runs(clean_rows(spark, data_dir, "source_file", "video_id", "trending_date"))


def longest_trending_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each video's longest run of consecutive days per region."""
    rows = clean_rows(spark, data_dir, "source_file", "video_id", "trending_date")
    return videos.longest_trending_streak(rows)


def time_to_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from upload to first trending day per region and video."""
    rows = clean_rows(spark, data_dir, "source_file", "video_id", "trending_date", "publish_time")
    return videos.time_to_trend(rows).select(
        "region", "video_id", "published", "first_day", "days_to_trend"
    )


def title_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title versions per video over time."""
    return videos.title_change_history(clean_rows(spark, data_dir, "video_id", "trending_date", "title"))


def channel_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly views per channel and their change from the month before."""
    rows = clean_rows(spark, data_dir, "trending_date", "channel_title", "views")
    return videos.channel_monthly_growth(rows)


def monthly_new_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels appearing on a trending list for the first time, per month."""
    return videos.monthly_new_channels(clean_rows(spark, data_dir, "trending_date", "channel_title"))


def removed_videos_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Videos flagged removed on any trending day."""
    rows = clean_rows(spark, data_dir, "source_file", "video_id", "trending_date", "views",
                      "video_error_or_removed")
    return videos.removed_videos_report(rows, flag_set(F.col("video_error_or_removed")))


def daily_region_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten videos per region and trending day."""
    rows = clean_rows(spark, data_dir, "source_file", "video_id", "trending_date", "views")
    return regions.daily_region_chart(rows)


def top_videos_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten distinct videos per region by peak views."""
    return regions.top_videos_per_region(clean_rows(spark, data_dir, "source_file", "video_id", "views"))


def top_engagement_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten distinct videos per category by engagement rate."""
    rows = clean_rows(
        spark, data_dir, "video_id", "category_id", "views", "likes", "dislikes", "comment_count")
    return regions.top_engagement_per_category(rows)


def region_category_views_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category-by-region grid of total views."""
    rows = clean_rows(spark, data_dir, "source_file", "category_id", "views")
    return regions.region_category_views_pivot(rows)


def category_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category id to title lookup per region, from the category documents."""
    return flatten_categories(read_source(spark, data_dir, "category_docs"))


def category_performance_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category performance per region with category titles attached."""
    names = flatten_categories(read_source(spark, data_dir, "category_docs"))
    rows = clean_rows(spark, data_dir, "source_file", "category_id", "views")
    return regions.category_performance_named(rows, names)


def cross_region_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions and date range per video."""
    rows = clean_rows(spark, data_dir, "source_file", "video_id", "trending_date")
    return regions.cross_region_videos(rows)


def region_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Videos shared by each pair of regions."""
    return regions.region_overlap_pairs(clean_rows(spark, data_dir, "source_file", "video_id"))


def views_rollup_region_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views rolled up from region, category and month to a grand total."""
    rows = clean_rows(spark, data_dir, "source_file", "trending_date", "category_id", "views")
    return regions.views_rollup_region_category_month(rows)


def channel_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each channel's rows per category."""
    return regions.channel_category_mix(clean_rows(spark, data_dir, "channel_title", "category_id"))


def publish_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct uploads by UTC weekday and hour."""
    return profiles.publish_hour_profile(clean_rows(spark, data_dir, "video_id", "publish_time"))


def best_publish_hour_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best UTC upload hour per category by average peak views."""
    rows = clean_rows(spark, data_dir, "video_id", "category_id", "publish_time", "views")
    return profiles.best_publish_hour_per_category(rows)


def disabled_features_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows with comments or ratings disabled or the video removed."""
    rows = clean_rows(
        spark, data_dir, "category_id", "comments_disabled", "ratings_disabled", "video_error_or_removed")
    return profiles.disabled_features_share(rows)


def channel_like_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likes' share of likes plus dislikes per channel."""
    return profiles.channel_like_ratio(clean_rows(spark, data_dir, "channel_title", "likes", "dislikes"))


def view_outliers_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Videos with extreme peak views for their category."""
    return profiles.view_outliers_by_category(clean_rows(spark, data_dir, "video_id", "category_id", "views"))


def tag_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use of each normalized tag by videos and rows."""
    return text.tag_frequency(clean_rows(spark, data_dir, "video_id", "category_id", "tags"))


def top_tags_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most used tags per category."""
    return text.top_tags_per_category(clean_rows(spark, data_dir, "video_id", "category_id", "tags"))


def tag_cooccurrence_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag pairs shared by at least five videos."""
    return text.tag_cooccurrence_pairs(clean_rows(spark, data_dir, "video_id", "category_id", "tags"))


def title_keyword_search(spark: SparkSession, data_dir: str, word: str = "live") -> DataFrame:
    """Distinct videos and titles containing a word, ignoring case."""
    return text.title_keyword_search(clean_rows(spark, data_dir, "video_id", "title"), word)


def description_link_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts linked from descriptions, by links and videos."""
    return text.description_link_hosts(clean_rows(spark, data_dir, "video_id", "description"))


def approx_distinct_videos_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct videos per channel."""
    rows = clean_rows(spark, data_dir, "video_id", "channel_title")
    return sketches.approx_distinct_videos_per_channel(rows)


def approx_view_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate view percentiles per category."""
    return sketches.approx_view_quantiles_by_category(clean_rows(spark, data_dir, "category_id", "views"))


def exact_median_views_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median views per category."""
    return sketches.exact_median_views_by_category(clean_rows(spark, data_dir, "category_id", "views"))


def approx_heavy_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels holding at least one percent of rows."""
    return sketches.approx_heavy_channels(clean_rows(spark, data_dir, "channel_title"))


def sample_rows_by_region(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Reproducible one-percent sample of clean rows per region."""
    rows = clean(raw_rows(spark, data_dir), row_key="row_key")
    return sketches.sample_rows_by_region(rows, "row_key", seed)


def near_duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of videos with nearly the same title."""
    return similarity.near_duplicate_titles(clean_rows(spark, data_dir, "video_id", "title"))


def reupload_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Videos grouped by nearly equal titles, with each group's earliest upload."""
    return similarity.reupload_families(clean_rows(spark, data_dir, "video_id", "title", "publish_time"))


def channel_engagement_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels clustered by engagement profile."""
    rows = clean_rows(spark, data_dir, "channel_title", "views", "likes", "dislikes", "comment_count")
    return learning.channel_engagement_clusters(rows)


def category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted categories of recently trending videos."""
    rows = clean_rows(
        spark, data_dir, "video_id", "trending_date", "title", "channel_title", "category_id", "tags")
    return learning.category_classifier(rows)


def next_day_views_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-day views for the last two months."""
    rows = clean_rows(spark, data_dir, "source_file", "video_id", "trending_date", "views")
    return learning.next_day_views_forecast(rows)


def row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows loaded and clean rows kept per source file."""
    raw = raw_rows(spark, data_dir)
    return quality.row_count_audit(raw, clean(raw))


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose rows landed more than two weeks after their trending dates."""
    rows = clean_rows(spark, data_dir, "source_file", "loaded_at", "trending_date")
    return quality.late_rows_report(rows).select(
        "source_file", "late_rows", "max_lag_days"
    )


def file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defect counts per source file."""
    return quality.file_quality_report(raw_rows(spark, data_dir))


def cross_file_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows delivered in more than one file."""
    return quality.cross_file_duplicates(raw_rows(spark, data_dir))


def quarantine_rejected_rows(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Clean the raw rows into staging and write every dropped row, with the first
    reason it was dropped, to a quarantine table beside staging; returns the
    quarantine table."""
    root = root or new_run_dir(spark, "quarantine")
    raw = raw_rows(spark, data_dir)
    write_staging(clean(raw), f"{root}/staging")
    write_table(quality.quarantine_rejected_rows(raw), f"{root}/quarantine")
    return read_table(spark, f"{root}/quarantine")


def channel_rename_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel titles that differ only in case or padding from another one."""
    return quality.channel_rename_candidates(clean_rows(spark, data_dir, "channel_title"))


def category_title_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category ids a region lists twice with different titles."""
    return conflicting_titles(read_source(spark, data_dir, "category_docs"))


def video_region_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per video and region, the first trending day and the lag behind the
    video's first region."""
    rows = clean_rows(spark, data_dir, "source_file", "video_id", "trending_date")
    return regions.video_region_first_seen(rows)


def channel_focus_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a channel's main category changed."""
    rows = clean_rows(spark, data_dir, "trending_date", "channel_title", "category_id")
    return videos.channel_focus_shifts(rows)


def channel_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Videos on any region's list and the regions they reached, per channel and day."""
    rows = clean_rows(spark, data_dir, "source_file", "video_id", "trending_date", "channel_title")
    return regions.channel_daily_reach(rows)


def trending_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of days for which a region's list never arrived."""
    return regions.trending_coverage_gaps(clean_rows(spark, data_dir, "source_file", "trending_date"))
