"""Region and category breakdowns: grids, roll-ups, overlaps and per-group top lists.

Per-group top-k lists filter ``row_number() <= k`` directly over the window; Spark
then inserts a partial per-group limit before the shuffle (``WindowGroupLimit``),
so no task ever holds more than k rows of one group from each input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.dates import month_start
from trendlake.functions.text import REGIONS, region_of
from trendlake.operators.analytics import engagement_rate
from trendlake.operators.videos import with_region


def top_per_group(df: DataFrame, group: list[str], order: list[F.Column], k: int,
                  rank_name: str = "rank") -> DataFrame:
    """The first k rows of each group in the given order, numbered 1..k."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w).cast("int")).where(
        F.col(rank_name) <= k
    )


def daily_region_chart(clean: DataFrame, k: int = 10) -> DataFrame:
    """Each region's daily chart: the k most-viewed videos per region and day."""
    peaks = (
        with_region(clean)
        .where(F.col("views").isNotNull())
        .groupBy("region", "trending_date", "video_id")
        .agg(F.max("views").alias("views"))
    )
    return top_per_group(
        peaks, ["region", "trending_date"],
        [F.col("views").desc(), F.col("video_id").asc()], k, "position",
    ).select("region", "trending_date", "position", "video_id", "views")


def top_videos_per_region(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k distinct videos of each region with the highest peak views."""
    peaks = (
        with_region(clean)
        .where(F.col("views").isNotNull())
        .groupBy("region", "video_id")
        .agg(F.max("views").alias("max_views"))
    )
    return top_per_group(
        peaks, ["region"], [F.col("max_views").desc(), F.col("video_id").asc()], k
    ).select("region", "rank", "video_id", "max_views")


def top_engagement_per_category(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k distinct videos of each category with the highest engagement rate."""
    rates = (
        clean.withColumn("rate", engagement_rate())
        .where(F.col("category_id").isNotNull() & F.col("rate").isNotNull())
        .groupBy("category_id", "video_id")
        .agg(F.max("rate").alias("best_rate"))
    )
    return top_per_group(
        rates, ["category_id"], [F.col("best_rate").desc(), F.col("video_id").asc()], k
    ).select("category_id", "rank", "video_id", "best_rate")


def region_category_views_pivot(clean: DataFrame, regions: tuple[str, ...] = REGIONS) -> DataFrame:
    """Category-by-region grid of total views, one ``views_xx`` column per region.

    The region values are given up front, so the pivot needs no extra pass to
    discover them; rows of other regions are ignored."""
    grid = (
        with_region(clean)
        .where(F.col("region").isin(*regions))
        .groupBy("category_id")
        .pivot("region", list(regions))
        .agg(F.try_sum("views"))
    )
    return grid.select("category_id", *[F.col(r).alias(f"views_{r.lower()}") for r in regions])


def category_performance_named(clean: DataFrame, names: DataFrame) -> DataFrame:
    """Per (region, category): rows and average views, with the region's category
    title where the category lookup has one. The lookup is a left join; Spark
    broadcasts it only when its measured size is under the broadcast threshold."""
    perf = with_region(clean).groupBy("region", "category_id").agg(
        F.count(F.lit(1)).alias("video_count"), F.avg("views").alias("avg_views")
    )
    lookup = names.select("region", "category_id", "category_title")
    return perf.join(lookup, ["region", "category_id"], "left").select(
        "region", "category_id", "category_title", "video_count", "avg_views"
    )


def cross_region_videos(clean: DataFrame) -> DataFrame:
    """Per video: its sorted distinct regions, their number and its date range."""
    per_region = with_region(clean).groupBy("video_id", "region").agg(
        F.min("trending_date").alias("first_day"), F.max("trending_date").alias("last_day")
    )
    return per_region.groupBy("video_id").agg(
        F.count(F.lit(1)).cast("int").alias("region_count"),
        F.array_sort(F.collect_list("region")).alias("regions"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )


def region_overlap_pairs(clean: DataFrame) -> DataFrame:
    """Per unordered pair of regions: distinct videos that trended in both.

    Each video's region set (at most one entry per region) is turned into its
    pairs in place, so there is no self-join and no per-pair shuffle of rows."""
    sets = with_region(clean).groupBy("video_id").agg(
        F.array_sort(F.collect_set("region")).alias("rs")
    )
    pairs = sets.select(
        F.explode(
            F.flatten(
                F.transform(
                    F.col("rs"),
                    lambda a: F.transform(
                        F.filter(F.col("rs"), lambda b: b > a),
                        lambda b: F.struct(a.alias("region_a"), b.alias("region_b")),
                    ),
                )
            )
        ).alias("p")
    )
    return pairs.groupBy(F.col("p.region_a").alias("region_a"), F.col("p.region_b").alias("region_b")).agg(
        F.count(F.lit(1)).alias("shared_videos")
    )


def views_rollup_region_category_month(clean: DataFrame) -> DataFrame:
    """Views and rows at four levels: (region, category, month), (region, category),
    region, and the grand total; ``level`` tells real null groups from roll-ups."""
    rows = with_region(clean).withColumn("month", month_start(F.col("trending_date")))
    return (
        rows.rollup("region", "category_id", "month")
        .agg(
            F.grouping_id().alias("gid"),
            F.count(F.lit(1)).alias("row_count"),
            F.try_sum("views").alias("total_views"),
        )
        .select(
            (F.lit(3) - F.bit_count("gid")).cast("int").alias("level"),
            "region", "category_id", "month", "row_count", "total_views",
        )
    )


def channel_category_mix(clean: DataFrame) -> DataFrame:
    """Per (channel, category): rows and their share of the channel's rows."""
    counts = clean.groupBy("channel_title", "category_id").agg(
        F.count(F.lit(1)).alias("row_count")
    )
    total = F.sum("row_count").over(Window.partitionBy("channel_title"))
    return counts.withColumn("share", F.col("row_count") / total)


def video_region_first_seen(clean: DataFrame) -> DataFrame:
    """How a video spread across regions: per (video, region), its first trending
    day there, the region where the video trended first (ties to the smaller
    code) and the days from that first day to this region's."""
    firsts = with_region(clean).groupBy("video_id", "region").agg(
        F.min("trending_date").alias("first_day")
    )
    # Each window holds one row per region of one video.
    origin = F.min(F.struct("first_day", "region")).over(Window.partitionBy("video_id"))
    return firsts.select(
        "video_id", "region", "first_day",
        origin["region"].alias("first_region"),
        F.datediff("first_day", origin["first_day"]).alias("lag_days"),
    )


def channel_daily_reach(clean: DataFrame) -> DataFrame:
    """Per channel title and trending day: the distinct videos on any region's list, and
    the regions whose lists they were on. Rows without a channel title are left out."""
    reach = clean.where(F.col("channel_title").isNotNull()).groupBy("channel_title", "trending_date").agg(
        F.countDistinct("video_id").alias("videos"),
        F.array_sort(F.collect_set(region_of(F.col("source_file")))).alias("regions"),
    )
    return reach.select(
        "channel_title", "trending_date", "videos", F.size("regions").alias("region_count"), "regions")


def trending_coverage_gaps(clean: DataFrame) -> DataFrame:
    """Per region, each longest run of days without rows between the first and the last
    trending day of all regions, to know which lists to request again."""
    days = clean.groupBy(region_of(F.col("source_file")).alias("region")).agg(
        F.array_sort(F.collect_set("trending_date")).alias("days"))
    # One row per region from here on, each with at most one entry per calendar day.
    everywhere = Window.partitionBy(F.lit(0))
    bounded = days.select("region", F.concat(
        F.array(F.date_sub(F.min(F.array_min("days")).over(everywhere), 1)),
        "days",
        F.array(F.date_add(F.max(F.array_max("days")).over(everywhere), 1)),
    ).alias("days"))
    runs = F.zip_with(
        F.slice("days", 1, F.size("days") - 1), F.slice("days", 2, F.size("days") - 1),
        lambda before, after: F.struct(
            F.date_add(before, 1).alias("gap_start"), F.date_sub(after, 1).alias("gap_end")),
    )
    return bounded.select("region", F.inline(runs)).where("gap_start <= gap_end").withColumn(
        "missing_days", F.datediff("gap_end", "gap_start") + 1)
