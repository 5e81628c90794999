"""Channel statistics kept current from the changes that file deliveries make to staging.

The statistics are sums and counts, so a day's deliveries change them by what their rows add
and what withdrawn rows take away; nothing is counted anew. Sums have 38 digits: a total may
leave the range of 64 bits and come back.

Two tables lie below one folder. ``history`` has a row for each channel and day that changed
it, ``current`` the last row of each channel, one version per run. A run first writes its
history, then commits the new version, named by the last day it covers. History without such
a commit doesn't count, so a run that stopped is simply repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.functions.dates import utc_date
from trendlake.plans.jobs import staging_change_feed
from trendlake.sources.landing import file_name
from trendlake.streaming.state import VersionedTable

_SUMMED = ("views", "likes", "comment_count")
_COLUMNS = ["total_videos", *[f"{c}_{kind}" for c in _SUMMED for kind in ("sum", "n")]]
_EPOCH = dt.date(1970, 1, 1)


def _current(root: str) -> VersionedTable:
    return VersionedTable(f"{root.rstrip('/')}/current")


def _history(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/history/v={version}"


def _daily_changes(files: DataFrame, after: dt.date) -> DataFrame:
    """Per day after ``after`` and channel: what the day's deliveries add to its sums. Only
    these deliveries, and those that they replace, are read."""
    in_turn = Window.partitionBy(file_name(F.col("path"))).orderBy("modified", "path")
    deliveries = files.where(F.col("path").endswith(".csv")).select("path", "modified").select(
        "path", utc_date(F.col("modified")).alias("day"), utc_date(F.lead("modified").over(in_turn)).alias("replaced"))
    needed = deliveries.where((F.col("day") > F.lit(after)) | (F.col("replaced") > F.lit(after)))
    feed = staging_change_feed(files.join(needed.select("path"), "path", "left_semi"))
    sign = F.when(F.col("change") == "insert", 1).otherwise(-1)
    return feed.join(deliveries.where(F.col("day") > F.lit(after)).select("path", "day"), "path").groupBy(
        "channel_title", "day").agg(
        F.sum(sign).alias("total_videos"),
        *[total for c in _SUMMED for total in (
            F.sum(sign * F.col(c).cast("decimal(20,0)")).alias(f"{c}_sum"),
            F.sum(F.when(F.col(c).isNotNull(), sign)).alias(f"{c}_n"))])


def update_channel_statistics(files: DataFrame, root: str) -> int:
    """Bring the statistics below ``root`` up to date with the deliveries in ``files``, and
    return the number of days that were new.

    A delivery counts for the UTC day of its ``modified`` time. Days are final once they are
    in: run this when all files of a day have landed. Days that an earlier run covered are
    neither read nor counted again."""
    spark, current = files.sparkSession, _current(root)
    done = current.latest_before(spark)
    after = _EPOCH + dt.timedelta(days=-1 if done is None else done)
    days = files.where(F.col("path").endswith(".csv")).select(utc_date(F.col("modified")).alias("day")).where(
        F.col("day") > F.lit(after)).agg(F.max("day").alias("last"), F.countDistinct("day").alias("n")).first()
    if not days["n"]:
        return 0
    version = (days["last"] - _EPOCH).days
    changes = _daily_changes(files, after)
    before = None if done is None else current.read(spark).select("channel_title", "day", *_COLUMNS)
    so_far = Window.partitionBy("channel_title").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = [F.sum(F.coalesce(c, F.lit(0))).over(so_far).cast("decimal(38,0)" if c.endswith("_sum") else "long").alias(c)
               for c in _COLUMNS]
    rows = (changes if before is None else changes.unionByName(before)).select("channel_title", "day", *running)
    rows.where(F.col("day") > F.lit(after)).write.mode("overwrite").parquet(_history(root, version))
    written = spark.read.parquet(_history(root, version))
    latest = (written if before is None else written.unionByName(before)).groupBy("channel_title").agg(
        F.max(F.struct("day", *_COLUMNS)).alias("last")).select("channel_title", "last.*")
    current.commit(latest, version)
    return days["n"]


def _statistics(rows: DataFrame, *keys: str) -> DataFrame:
    def average(name: str) -> Column:
        return F.when(F.col(f"{name}_n") > 0, F.col(f"{name}_sum").cast("double") / F.col(f"{name}_n"))

    return rows.select(
        *keys, "total_videos", average("views").alias("avg_views"),
        F.when(F.col("views_n") > 0, F.col("views_sum").try_cast("long")).alias("total_views"),
        average("likes").alias("avg_likes"), average("comment_count").alias("avg_comments"))


def current_channel_statistics(spark: SparkSession, root: str) -> DataFrame:
    """The statistics of all channels that have rows, as of the last day covered."""
    return _statistics(_current(root).read(spark).where("total_videos > 0"), "channel_title")


def channel_statistics_history(spark: SparkSession, root: str) -> DataFrame:
    """Per day and channel that its deliveries changed: the channel's statistics after that
    day. A channel without rows has ``total_videos`` 0 and nulls."""
    covered = [_history(root, version) for version in _current(root).versions(spark)]
    return _statistics(spark.read.parquet(*covered), "day", "channel_title")
