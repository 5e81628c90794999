"""Per-video tables: dimensions, current state and day-by-day history.

Per-key "value on the latest day" picks are single aggregations over a struct
that orders by day first (``max(struct(day, value))``); they need one shuffle,
aggregate partially on the map side and so stay cheap for hot keys. Windows are
used only after an aggregation has cut each key down to one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.dates import utc_date
from trendlake.functions.text import region_of

COUNTERS = ("views", "likes", "dislikes", "comment_count")


def with_region(clean: DataFrame) -> DataFrame:
    """Add ``region``, the first two characters of ``source_file``."""
    return clean.withColumn("region", region_of(F.col("source_file")))


def _latest_day_min(col: str) -> F.Column:
    # Latest day first, then non-null before null, then the least value.
    return F.min(
        F.struct(
            F.negative(F.unix_date("trending_date")).alias("d"),
            F.col(col).isNull().alias("missing"),
            F.col(col).alias("v"),
        )
    )["v"]


def video_dimension(clean: DataFrame) -> DataFrame:
    """One row per video: its latest day, the least title, channel and category seen
    that day, its earliest upload time and its number of regions."""
    return (
        with_region(clean)
        .groupBy("video_id")
        .agg(
            F.max("trending_date").alias("last_day"),
            _latest_day_min("title").alias("title"),
            _latest_day_min("channel_title").alias("channel_title"),
            _latest_day_min("category_id").alias("category_id"),
            F.min("publish_time").alias("published"),
            F.countDistinct("region").cast("int").alias("regions"),
        )
    )


def main_category(clean: DataFrame, key: str) -> DataFrame:
    """Per ``key``: the category id on most of its rows (nulls ignored, ties to the
    smallest id), as ``main_category``. Keys whose categories are all null are absent."""
    counts = (
        clean.where(F.col("category_id").isNotNull())
        .groupBy(key, "category_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.groupBy(key).agg(
        F.min(F.struct(F.negative("n").alias("n"), F.col("category_id").alias("c")))["c"]
        .alias("main_category")
    )


def channel_dimension(clean: DataFrame) -> DataFrame:
    """One row per non-null channel title: first and last day, distinct videos and
    main category."""
    rows = clean.where(F.col("channel_title").isNotNull())
    spans = rows.groupBy("channel_title").agg(
        F.min("trending_date").alias("first_day"),
        F.max("trending_date").alias("last_day"),
        F.countDistinct("video_id").alias("videos"),
    )
    return spans.join(main_category(rows, "channel_title"), "channel_title", "left").select(
        "channel_title", "first_day", "last_day", "videos", "main_category"
    )


def latest_video_snapshot(clean: DataFrame) -> DataFrame:
    """Per (region, video): counters on its most recent trending day, each the
    greatest non-null value that day, so re-reported rows never lower a counter.
    Title and channel come from the day's row with the greatest title."""
    day = F.col("trending_date")
    aggs = [F.max("trending_date").alias("last_day")]
    aggs += [F.max(F.struct(day.alias("d"), F.col(c).alias("v")))["v"].alias(c) for c in COUNTERS]
    aggs.append(
        F.max(
            F.struct(
                day.alias("d"),
                F.col("title").alias("t"),
                F.col("channel_title").isNotNull().alias("has_channel"),
                F.col("channel_title").alias("c"),
            )
        ).alias("pick")
    )
    return (
        with_region(clean)
        .groupBy("region", "video_id")
        .agg(*aggs)
        .select(
            "region", "video_id", "last_day",
            F.col("pick.t").alias("title"), F.col("pick.c").alias("channel_title"),
            *COUNTERS,
        )
    )


def daily_views(clean: DataFrame) -> DataFrame:
    """One row per (region, video, trending day) with the day's greatest views."""
    return with_region(clean).groupBy("region", "video_id", "trending_date").agg(
        F.max("views").alias("views")
    )


def daily_view_gain(clean: DataFrame) -> DataFrame:
    """Views gained since the previous trending day of the same region and video."""
    w = Window.partitionBy("region", "video_id").orderBy("trending_date")
    prev_day = F.lag("trending_date").over(w)
    prev_views = F.lag("views").over(w)
    return daily_views(clean).select(
        "region", "video_id", "trending_date", "views",
        prev_day.alias("prev_day"),
        (F.col("views") - prev_views).alias("gain"),
        F.datediff("trending_date", prev_day).alias("days_since_prev"),
    )


def trending_runs(clean: DataFrame) -> DataFrame:
    """Per (region, video): first and last day, distinct days and rows on the list."""
    return with_region(clean).groupBy("region", "video_id").agg(
        F.min("trending_date").alias("first_day"),
        F.max("trending_date").alias("last_day"),
        F.countDistinct("trending_date").cast("int").alias("trending_days"),
        F.count(F.lit(1)).alias("row_count"),
    )


def longest_trending_streak(clean: DataFrame) -> DataFrame:
    """Per (region, video): the longest run of consecutive trending days, the first
    day of the earliest such run, and the number of runs."""
    days = with_region(clean).select("region", "video_id", "trending_date").distinct()
    w = Window.partitionBy("region", "video_id").orderBy("trending_date")
    # Consecutive days share the same (day - position) anchor.
    islands = days.withColumn(
        "anchor", F.date_sub("trending_date", F.row_number().over(w).cast("int"))
    )
    runs = islands.groupBy("region", "video_id", "anchor").agg(
        F.count(F.lit(1)).cast("int").alias("length"), F.min("trending_date").alias("start")
    )
    best = F.min(F.struct(F.negative("length").alias("l"), F.col("start").alias("s")))
    return runs.groupBy("region", "video_id").agg(
        F.negative(best["l"]).alias("longest_streak"),
        best["s"].alias("streak_start"),
        F.count(F.lit(1)).cast("int").alias("streaks"),
    )


def time_to_trend(clean: DataFrame) -> DataFrame:
    """Per (region, video): days from the UTC upload date to the first trending day."""
    firsts = with_region(clean).groupBy("region", "video_id").agg(
        F.min("publish_time").alias("published"), F.min("trending_date").alias("first_day")
    )
    return firsts.withColumn(
        "days_to_trend", F.datediff("first_day", utc_date(F.col("published")))
    )


def title_change_history(clean: DataFrame) -> DataFrame:
    """Title versions per video: a new version starts on the first day and on every
    day whose title (the least that day) differs from the previous day's."""
    daily = clean.groupBy("video_id", "trending_date").agg(F.min("title").alias("title"))
    w = Window.partitionBy("video_id").orderBy("trending_date")
    starts = daily.withColumn(
        "new", F.coalesce(F.lag("title").over(w) != F.col("title"), F.lit(True))
    ).where("new")
    return starts.select(
        "video_id",
        F.row_number().over(w).cast("int").alias("version"),
        "title",
        F.col("trending_date").alias("valid_from"),
        F.date_sub(F.lead("trending_date").over(w), 1).alias("valid_to"),
    )


def channel_monthly_growth(clean: DataFrame) -> DataFrame:
    """Per channel and month: total views and the change from the directly
    preceding calendar month, when that month has rows."""
    months = clean.where(F.col("channel_title").isNotNull()).groupBy(
        "channel_title",
        F.year("trending_date").alias("year"),
        F.month("trending_date").alias("month"),
    ).agg(F.try_sum("views").alias("month_views"))
    index = F.col("year") * 12 + F.col("month")
    w = Window.partitionBy("channel_title").orderBy(index)
    prev_index = F.lag(index).over(w)
    prev_views = F.lag("month_views").over(w)
    return months.select(
        "channel_title", "year", "month", "month_views",
        F.when(prev_index == index - 1, F.col("month_views") - prev_views).alias("change"),
    )


def monthly_new_channels(clean: DataFrame) -> DataFrame:
    """Per (year, month): channels whose first trending day falls in that month."""
    firsts = clean.where(F.col("channel_title").isNotNull()).groupBy("channel_title").agg(
        F.min("trending_date").alias("first_day")
    )
    return (
        firsts.groupBy(F.year("first_day").alias("year"), F.month("first_day").alias("month"))
        .agg(F.count(F.lit(1)).alias("new_channels"))
        .orderBy("year", "month")
    )


def removed_videos_report(clean: DataFrame, flag: F.Column) -> DataFrame:
    """Per (region, video) ever flagged removed: distinct flagged days, last day seen
    and the greatest views on that day."""
    rows = with_region(clean).withColumn("flagged", flag)
    return (
        rows.groupBy("region", "video_id")
        .agg(
            F.max("flagged").alias("any_flag"),
            F.countDistinct(F.when(F.col("flagged"), F.col("trending_date"))).cast("int")
            .alias("flagged_days"),
            F.max("trending_date").alias("last_day"),
            F.max(F.struct(F.col("trending_date").alias("d"), F.col("views").alias("v")))["v"]
            .alias("last_views"),
        )
        .where("any_flag")
        .drop("any_flag")
    )


def channel_focus_shifts(clean: DataFrame) -> DataFrame:
    """Months in which a channel's main category changed: per channel and month
    with categorized rows, the month's main category (most rows, ties to the
    smallest id) is compared with that of the channel's previous such month;
    one row per change, with both categories."""
    rows = clean.where(F.col("channel_title").isNotNull() & F.col("category_id").isNotNull())
    counts = rows.groupBy(
        "channel_title", F.year("trending_date").alias("year"),
        F.month("trending_date").alias("month"), "category_id",
    ).agg(F.count(F.lit(1)).alias("n"))
    monthly = counts.groupBy("channel_title", "year", "month").agg(
        F.min(F.struct(F.negative("n").alias("n"), F.col("category_id").alias("c")))["c"]
        .alias("main_category")
    )
    # One row per month of one channel in each window.
    w = Window.partitionBy("channel_title").orderBy("year", "month")
    prev = F.lag("main_category").over(w)
    return monthly.select(
        "channel_title", "year", "month", prev.alias("from_category"),
        F.col("main_category").alias("to_category"),
    ).where(F.col("from_category") != F.col("to_category"))
