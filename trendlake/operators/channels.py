"""How channels grow, compete with themselves and change level.

A channel may hold a large part of all rows. Its videos are therefore never compared with each
other: they are summed up by calendar day first, and each video then looks up its own days.
Calendar days are few however many rows there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.text import region_of


def channel_size_at_debut(clean: DataFrame) -> DataFrame:
    """Per channel and video: the day it first trended (``debut``), the channel's last day on
    a list before that (``size_day``), and the channel's size by then: ``prior_videos`` and
    ``prior_views``, the sum of their highest views so far (null beyond 64 bits)."""
    channel = Window.partitionBy("channel_title").orderBy("trending_date")
    video = Window.partitionBy("channel_title", "video_id").orderBy("trending_date")
    so_far = Window.unboundedPreceding
    days = clean.where(F.col("channel_title").isNotNull()).groupBy("channel_title", "video_id", "trending_date").agg(
        F.max("views").alias("views"))
    peaks = days.select(
        "channel_title", "video_id", "trending_date", (F.row_number().over(video) == 1).alias("new"),
        F.max("views").over(video.rowsBetween(so_far, 0)).cast("decimal(20,0)").alias("peak"),
        F.max("views").over(video.rowsBetween(so_far, -1)).cast("decimal(20,0)").alias("before"))
    # The channel's size on a day grows by its new videos and by what known ones gained.
    growth = peaks.groupBy("channel_title", "trending_date").agg(
        F.count_if("new").alias("videos"), F.sum(F.col("peak") - F.coalesce("before", F.lit(0))).alias("views"))
    before = channel.rowsBetween(so_far, -1)
    sizes = growth.select(
        "channel_title", F.col("trending_date").alias("debut"), F.lag("trending_date").over(channel).alias("size_day"),
        F.coalesce(F.sum("videos").over(before), F.lit(0)).alias("prior_videos"),
        F.sum("views").over(before).try_cast("long").alias("prior_views"))
    debuts = peaks.where("new").select("channel_title", "video_id", F.col("trending_date").alias("debut"))
    return debuts.join(sizes, ["channel_title", "debut"]).select(
        "channel_title", "video_id", "debut", "size_day", "prior_videos", "prior_views")


def channel_list_rivals(clean: DataFrame) -> DataFrame:
    """Per region, channel and video: its stay on the list, from its first to its last day,
    how many other videos of the channel had a stay that shares a day with it (``rivals``), and
    the days shared, summed over them.

    Stays overlap unless one ends before the other starts, so running totals of the stays
    started and ended by a day give both figures without pairing any two stays."""
    group = ["region", "channel_title"]
    stays = clean.where(F.col("channel_title").isNotNull()).groupBy(
        region_of(F.col("source_file")).alias("region"), "channel_title", "video_id").agg(
        F.min("trending_date").alias("first_day"), F.max("trending_date").alias("last_day"))
    ends = stays.select(*group, F.inline(F.array(
        F.struct(F.unix_date("first_day").cast("long").alias("day"), F.lit(1).alias("started"), F.lit(0).alias("ended")),
        F.struct(F.unix_date("last_day").cast("long").alias("day"), F.lit(0).alias("started"), F.lit(1).alias("ended")))))
    by_day = ends.groupBy(*group, "day").agg(F.sum("started").alias("started"), F.sum("ended").alias("ended"))
    until = Window.partitionBy(*group).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = by_day.select(
        *group, "day", "started", "ended",
        *[F.sum(F.col(kind) * factor).over(until).alias(name) for kind, factor, name in (
            ("started", F.lit(1), "starts"), ("started", F.col("day"), "start_days"),
            ("ended", F.lit(1), "ends"), ("ended", F.col("day"), "end_days"))])
    # Days that all stays cover up to and including this day; those of the day itself taken
    # off give the figure for the day before.
    covered = ((F.col("day") + 1) * F.col("starts") - F.col("start_days")
               - F.col("day") * F.col("ends") + F.col("end_days"))
    today = F.col("starts") - F.col("ends") + F.col("ended")
    marks = totals.select(*group, "day", "starts", (F.col("ends") - F.col("ended")).alias("ended_before"),
                          covered.alias("covered"), (covered - today).alias("covered_before"))
    own_days = F.datediff("last_day", "first_day") + 1
    return (
        stays.withColumn("day", F.unix_date("first_day").cast("long"))
        .join(marks.select(*group, "day", "ended_before", "covered_before"), [*group, "day"])
        .withColumn("day", F.unix_date("last_day").cast("long"))
        .join(marks.select(*group, "day", "starts", "covered"), [*group, "day"])
        .select(*group, "video_id", "first_day", "last_day",
                (F.col("starts") - F.col("ended_before") - 1).alias("rivals"),
                (F.col("covered") - F.col("covered_before") - own_days).alias("shared_days"))
    )


def daily_channel_level(clean: DataFrame) -> DataFrame:
    """Per channel and day: the logarithm of its videos' highest views that day, summed."""
    rows = clean.where(F.col("channel_title").isNotNull() & (F.col("views") > 0))
    peaks = rows.groupBy("channel_title", "trending_date", "video_id").agg(F.max("views").cast("double").alias("views"))
    return peaks.groupBy("channel_title", "trending_date").agg(F.log(F.sum("views")).alias("level"))


def level_segments(values: np.ndarray) -> list[int]:
    """First places of the segments of a series with the least cost: squared differences from
    each segment's mean, plus 3 s ln(n) for each segment, where s is half the mean squared
    difference of neighbours. Of equal costs (to a billionth) fewer, then earlier cuts win."""
    n = len(values)
    if n < 2:
        return [0][:n]
    price = 3 * np.mean(np.diff(values) ** 2) / 2 * np.log(n)
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred ** 2))
    costs, cuts = np.zeros(n + 1), [()]  # the best way to cut each beginning of the series
    for end in range(1, n + 1):
        starts = np.arange(end)
        spread = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - starts)
        total = costs[:end] + np.maximum(spread, 0) + price
        equal = np.flatnonzero(total < total.min() + 1e-9)
        best = min(equal, key=lambda start: (len(cuts[start]), (*cuts[start], start)))
        costs[end] = total[best]
        cuts.append((*cuts[best], int(best)))
    return list(cuts[n])


def channel_level_shifts(clean: DataFrame) -> DataFrame:
    """Days on which a channel's daily views moved to a lasting new level (``shift_day``), with
    the mean of the daily logarithms before and after. See ``level_segments``.

    A channel's series has one value a day, so it is short however many rows the channel has."""
    series = daily_channel_level(clean).groupBy("channel_title").agg(
        F.array_sort(F.collect_list(F.struct("trending_date", "level"))).alias("days"))
    series = series.select("channel_title", F.col("days.trending_date").alias("day"), F.col("days.level").alias("level"))

    @F.pandas_udf("array<struct<place int, level_before double, level_after double>>")
    def shifts(levels: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in levels:
            found = []
            for values in batch:
                starts = level_segments(values)
                means = [float(part.mean()) for part in np.split(values, starts[1:])]
                found.append([{"place": place, "level_before": before, "level_after": after}
                              for place, before, after in zip(starts[1:], means, means[1:])])
            yield pd.Series(found)

    found = series.where(F.size("day") > 1).select("channel_title", "day", F.inline(shifts("level")))
    return found.select("channel_title", F.get("day", F.col("place")).alias("shift_day"), "level_before", "level_after")


def reconciled_daily_views(clean: DataFrame) -> DataFrame:
    """Per video and day: the number of regions that reported its views, the mean report and
    the settled ``views``, of all series that never fall the one closest to the reports (least
    squares). Neighbouring days that would fall are pooled until none does."""
    reports = clean.where("views > 0").groupBy(
        "video_id", "trending_date", region_of(F.col("source_file")).alias("region")).agg(F.max("views").alias("views"))
    days = reports.groupBy("video_id", "trending_date").agg(
        F.count("*").cast("int").alias("reports"), F.avg("views").alias("reported_views"))
    series = days.groupBy("video_id").agg(
        F.array_sort(F.collect_list(F.struct("trending_date", "reports", "reported_views"))).alias("days"))

    @F.pandas_udf("array<double>")
    def pooled(counts: pd.Series, means: pd.Series) -> pd.Series:
        return pd.Series([rising_fit(n, m) for n, m in zip(counts, means)])

    fitted = series.withColumn("fit", pooled(F.col("days.reports"), F.col("days.reported_views")))
    return fitted.select("video_id", F.inline(F.arrays_zip("days", "fit"))).select(
        "video_id", "days.trending_date", "days.reports", "days.reported_views", F.col("fit").alias("views"))


def rising_fit(weights: np.ndarray, values: np.ndarray) -> list[float]:
    """The series that never falls with the least weighted squared differences from ``values``."""
    pools: list[tuple[float, float, int]] = []  # weight, mean and length of each level stretch
    for weight, value in zip(weights.tolist(), values.tolist()):
        length = 1
        while pools and pools[-1][1] >= value:
            other, mean, days = pools.pop()
            value = mean + (value - mean) * weight / (weight + other)
            weight, length = weight + other, length + days
        pools.append((weight, value, length))
    return [value for _, value, length in pools for _ in range(length)]
