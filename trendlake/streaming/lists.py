"""Streaming jobs that follow videos on and off the trending lists.

Whether an event holds may depend on rows that arrive weeks later, so nothing is settled by a
watermark. Each micro-batch adds its own days, uploads or listings to a table of partial
results, and the events are read from all of them together. A late row thus withdraws what it
disproves, and an event needs no further row of its own video: other videos' rows move the
region's calendar on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.functions.dates import utc_date
from trendlake.functions.text import region_of
from trendlake.operators.cleaning import clean_columns
from trendlake.streaming.jobs import run_batches
from trendlake.streaming.state import PartialTable

ABSENT_DAYS, MATCH_DAYS = 7, 30


# ----------------------------------------------------------------- list exits


def _listed_days(root: str) -> PartialTable:
    return PartialTable(root, lambda days: days.distinct())


def stream_listed_days(raw: DataFrame, result_root: str, checkpoint: str) -> None:
    """Collect the days on which each video was on each region's list, as files land."""
    table = _listed_days(result_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = clean_columns(batch, ("source_file", "video_id", "trending_date")).select(
            region_of(F.col("source_file")).alias("region"), "video_id", "trending_date")
        table.add(rows.distinct(), batch_id)

    run_batches(raw, checkpoint, handle)


def list_exits(spark: SparkSession, result_root: str, absent_days: int = ABSENT_DAYS) -> DataFrame:
    """An event for each time that a video was off a region's list for ``absent_days`` days:
    its last day there and, if it came back, the day it did. A stretch at the end counts once
    the region's list has gone on for that long."""
    days = _listed_days(result_root).read(spark)
    in_turn = Window.partitionBy("region", "video_id").orderBy("trending_date")
    stays = days.withColumn("returned_on", F.lead("trending_date").over(in_turn))
    until = days.groupBy("region").agg(F.max("trending_date").alias("until"))
    gone = F.datediff(F.coalesce("returned_on", F.date_add("until", 1)), "trending_date") > absent_days
    return stays.join(until, "region").where(gone).select(
        "region", "video_id", F.col("trending_date").alias("last_day"), "returned_on")


# -------------------------------------------------------------- upload matches


def _uploads(root: str) -> PartialTable:
    return PartialTable(f"{root.rstrip('/')}/uploads", lambda rows: rows.groupBy("video_id").agg(
        F.min("published").alias("published")))


def _listings(root: str) -> PartialTable:
    return PartialTable(f"{root.rstrip('/')}/listings", lambda rows: rows.distinct())


def stream_uploads(uploads: DataFrame, result_root: str, checkpoint: str) -> None:
    """Collect arriving uploads (``video_id``, ``publish_time``). An upload that is reported
    again keeps its earliest time."""
    table = _uploads(result_root)
    run_batches(uploads, checkpoint, lambda batch, batch_id: table.add(
        batch.groupBy("video_id").agg(F.min("publish_time").alias("published")), batch_id))


def stream_listings(listings: DataFrame, result_root: str, checkpoint: str) -> None:
    """Collect arriving list rows (``video_id``, ``trending_date``, ``region``)."""
    table = _listings(result_root)
    run_batches(listings, checkpoint, lambda batch, batch_id: table.add(
        batch.select("video_id", "trending_date", "region").distinct(), batch_id))


def upload_matches(spark: SparkSession, result_root: str, within_days: int = MATCH_DAYS) -> DataFrame:
    """Each upload with the first day, from its own to ``within_days`` later, on which it was on
    a list, and the regions of that day's lists. Both streams may arrive in any order; an
    upload that no listing matches has no day and no regions."""
    uploads, listings = _uploads(result_root).read(spark), _listings(result_root).read(spark)
    if uploads is None:
        return spark.createDataFrame([], "video_id string, published timestamp, first_day date, regions array<string>")
    uploads = uploads.withColumn("day", utc_date(F.col("published")))
    if listings is None:
        found = uploads.select("video_id", F.lit(None).cast("date").alias("first_day"),
                               F.array().cast("array<string>").alias("regions"))
    else:
        # A day's regions are few, so each group is small.
        by_day = listings.groupBy("video_id", "trending_date").agg(F.array_sort(F.collect_set("region")).alias("regions"))
        after = F.datediff("trending_date", "day")
        found = uploads.join(by_day, "video_id").where(after.between(0, within_days)).groupBy("video_id").agg(
            F.min(F.struct("trending_date", "regions")).alias("first")).select(
            "video_id", F.col("first.trending_date").alias("first_day"), F.col("first.regions").alias("regions"))
    return uploads.join(found, "video_id", "left").select(
        "video_id", "published", "first_day", F.coalesce("regions", F.array().cast("array<string>")).alias("regions"))
