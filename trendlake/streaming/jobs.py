"""Streaming jobs over landed trending files.

Input is a folder into which Parquet files of raw trending rows land, each
file holding whole source files. Every job reads it with the file source,
whose checkpointed offsets record which files were processed, and processes
the files that are there (``availableNow``), a bounded amount per micro-batch.

Cleaning needs each source file whole (deduplication is scoped to a file), so
every micro-batch cleans its own files with the batch cleaning code, then:

* staging gets the batch's files by replacing exactly their partitions, which
  a rerun of the batch rewrites identically;
* each result table gets the batch's partial result only, and partial results
  are merged when the table is read (``trendlake.streaming.state``): counts and
  sums, distinct keys, latest-day picks, and bounded top-k lists.

A source file that arrives in parts, over several micro-batches, would be cleaned
wrongly, so the jobs stop with an error when they meet one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.functions.dates import utc_date
from trendlake.functions.text import region_of
from trendlake.operators.analytics import top_videos_by_views
from trendlake.operators.cleaning import clean, clean_columns
from trendlake.operators.quality import late_rows_report
from trendlake.plans.jobs import reload_deliveries
from trendlake.schema import CLEAN_SCHEMA, RAW_SCHEMA
from trendlake.sources.landing import validate_raw_files
from trendlake.sources.tables import read_staging, write_staging
from trendlake.streaming.state import PartialTable

# Files count as new however old they are; Spark would skip those a week older than the newest.
MAX_FILE_AGE = "36500d"

# Every micro-batch has a fixed cost, so batches are bounded by size: many small files then cost
# no more batches than a few large ones.
BYTES_PER_BATCH = 256 << 20

LANDING_SCHEMA = "path string, modified timestamp, length long, content binary"


@contextmanager
def _shared_listing(spark: SparkSession) -> Iterator[None]:
    """Has Spark list many small files in a few tasks per core. By default each path gets a task
    of its own, and starting those takes longer than reading the files."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key, None)
    spark.conf.set(key, 4 * spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def _arrivals(spark: SparkSession, landing_dir: str, schema: T.StructType | str, files_per_batch: int | None,
              bytes_per_batch: int) -> DataFrame:
    bound = ("maxBytesPerTrigger", bytes_per_batch) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    with _shared_listing(spark):
        return (
            spark.readStream.schema(schema)
            .option(*bound)
            .option("latestFirst", "false")
            .option("maxFileAge", MAX_FILE_AGE)
            .parquet(landing_dir)
        )


def raw_arrivals(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None,
                 bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """Stream of raw trending rows from the Parquet files landing in a folder,
    oldest files first. A micro-batch takes files up to ``bytes_per_batch``, or
    ``files_per_batch`` files if that is given."""
    return _arrivals(spark, landing_dir, RAW_SCHEMA, files_per_batch, bytes_per_batch).select(*RAW_SCHEMA.fieldNames())


def delivery_arrivals(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None,
                      bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """Stream of landing-drop rows (path, modified, length, content) from the
    Parquet files landing in a folder, oldest files first, in micro-batches as
    those of ``raw_arrivals``."""
    return _arrivals(spark, landing_dir, LANDING_SCHEMA, files_per_batch, bytes_per_batch).select(
        "path", "modified", "length", "content")


def run_batches(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None]) -> None:
    """Hand what has arrived to ``handle``, batch by batch, and stop."""
    with _shared_listing(stream.sparkSession):
        query = (
            stream.writeStream.foreachBatch(handle)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()


def run_whole_files(raw: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None]) -> None:
    """``run_batches`` over raw rows; fails if a source file, as landed at one time, is in more
    than one micro-batch. The files of each batch are noted in the checkpoint folder."""
    noted = PartialTable(f"{checkpoint.rstrip('/')}/source-files", lambda files: files)

    def checked(batch: DataFrame, batch_id: int) -> None:
        noted.add(batch.select("source_file", "loaded_at").distinct(), batch_id)
        earlier = noted.read(batch.sparkSession, batch_id - 1)
        again = noted.part(batch.sparkSession, batch_id).join(earlier, ["source_file", "loaded_at"], "left_semi").first()
        if again:
            raise ValueError(f"{again['source_file']} arrived in parts; source files must land whole")
        handle(batch, batch_id)

    run_batches(raw, checkpoint, checked)


def stream_clean_rows(raw: DataFrame, staging_dir: str, checkpoint: str) -> None:
    """Clean arriving files into staging, one partition per source file."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_staging(clean(batch), staging_dir, only_files=True)

    run_whole_files(raw, checkpoint, handle)


def _add_partials(raw: DataFrame, result: PartialTable, checkpoint: str,
                  partials: Callable[[DataFrame], DataFrame]) -> None:
    """Add what ``partials`` makes of each micro-batch's raw rows to ``result``."""
    run_whole_files(raw, checkpoint, lambda batch, batch_id: result.add(partials(batch), batch_id))


# ------------------------------------------------------------ channel statistics


def _channel_partials(raw: DataFrame) -> DataFrame:
    def total(counter: str) -> F.Column:
        return F.sum(F.col(counter).cast("decimal(20,0)"))  # totals may exceed 64 bits

    rows = clean_columns(raw, ("channel_title", "views", "likes", "comment_count"))
    return rows.groupBy("channel_title").agg(
        F.count(F.lit(1)).alias("rows"),
        total("views").alias("views_sum"), F.count("views").alias("views_n"),
        total("likes").alias("likes_sum"), F.count("likes").alias("likes_n"),
        total("comment_count").alias("comments_sum"), F.count("comment_count").alias("comments_n"),
    )


def _channel_merge(parts: DataFrame) -> DataFrame:
    return parts.groupBy("channel_title").agg(
        *[F.sum(c).alias(c) for c in
          ("rows", "views_sum", "views_n", "likes_sum", "likes_n", "comments_sum", "comments_n")]
    )


def stream_channel_statistics(raw: DataFrame, result_root: str, checkpoint: str) -> None:
    """Keep per-channel row counts and view, like and comment sums current."""
    _add_partials(raw, PartialTable(result_root, _channel_merge), checkpoint, _channel_partials)


def current_channel_statistics(spark: SparkSession, result_root: str) -> DataFrame:
    """Channel statistics of all files so far. A total beyond 64 bits is null."""
    def avg(s: str, n: str) -> F.Column:
        return F.when(F.col(n) > 0, F.col(s).cast("double") / F.col(n))

    return PartialTable(result_root, _channel_merge).read(spark).select(
        "channel_title",
        F.col("rows").alias("total_videos"),
        avg("views_sum", "views_n").alias("avg_views"),
        F.col("views_sum").try_cast("bigint").alias("total_views"),
        avg("likes_sum", "likes_n").alias("avg_likes"),
        avg("comments_sum", "comments_n").alias("avg_comments"),
    )


# ------------------------------------------------------- landing counts by day


def _landing_partials(raw: DataFrame) -> DataFrame:
    def keyed(df: DataFrame) -> DataFrame:
        return df.select(
            utc_date(F.col("loaded_at")).alias("day"), region_of(F.col("source_file")).alias("region")
        )

    loaded = keyed(raw).groupBy("day", "region").agg(F.count(F.lit(1)).alias("raw_rows"))
    kept = keyed(clean_columns(raw, ("loaded_at", "source_file"))).groupBy("day", "region").agg(F.count(F.lit(1)).alias("clean_rows"))
    return loaded.join(kept, ["day", "region"], "left").select(
        "day", "region", "raw_rows", F.coalesce("clean_rows", F.lit(0)).alias("clean_rows")
    )


def _landing_merge(parts: DataFrame) -> DataFrame:
    return parts.groupBy("day", "region").agg(
        F.sum("raw_rows").alias("raw_rows"), F.sum("clean_rows").alias("clean_rows")
    )


def stream_landing_counts_by_day(raw: DataFrame, result_root: str, checkpoint: str) -> None:
    """Keep raw and clean row counts per landing day and region current."""
    _add_partials(raw, PartialTable(result_root, _landing_merge), checkpoint, _landing_partials)


def current_landing_counts(spark: SparkSession, result_root: str) -> DataFrame:
    """Raw and clean rows per landing day and region of all files so far."""
    return PartialTable(result_root, _landing_merge).read(spark)


# -------------------------------------------------------- trending day counts


def _day_partials(raw: DataFrame) -> DataFrame:
    rows = clean_columns(raw, ("source_file", "video_id", "trending_date")).withColumn(
        "region", region_of(F.col("source_file")))
    return rows.groupBy("trending_date", "region", "video_id").agg(F.count(F.lit(1)).alias("rows"))


def _day_merge(parts: DataFrame) -> DataFrame:
    return parts.groupBy("trending_date", "region", "video_id").agg(F.sum("rows").alias("rows"))


def stream_trending_day_counts(raw: DataFrame, result_root: str, checkpoint: str) -> None:
    """Keep clean rows and distinct videos per trending day and region current.
    Rows reported long after their day update that day; nothing is dropped for
    lateness, because the state is keyed by day rather than windowed."""
    _add_partials(raw, PartialTable(result_root, _day_merge), checkpoint, _day_partials)


def current_day_counts(spark: SparkSession, result_root: str) -> DataFrame:
    """Rows and distinct videos per (trending_date, region) of all files so far."""
    return PartialTable(result_root, _day_merge).read(spark).groupBy("trending_date", "region").agg(
        F.sum("rows").alias("row_count"), F.count(F.lit(1)).alias("videos")
    )


# ------------------------------------------------------ latest snapshot upsert

SNAPSHOT_COUNTERS = ("views", "likes", "dislikes", "comment_count")


def _snapshot_pick(rows: DataFrame) -> DataFrame:
    day = F.col("last_day")
    return rows.groupBy("region", "video_id").agg(
        F.max("last_day").alias("last_day"),
        *[F.max(F.struct(day.alias("d"), F.col(c).alias("v")))["v"].alias(c)
          for c in SNAPSHOT_COUNTERS],
    )


def _snapshot_partials(raw: DataFrame) -> DataFrame:
    rows = clean_columns(raw, ("source_file", "video_id", "trending_date", *SNAPSHOT_COUNTERS)).select(
        region_of(F.col("source_file")).alias("region"), "video_id",
        F.col("trending_date").alias("last_day"), *SNAPSHOT_COUNTERS,
    )
    return _snapshot_pick(rows)


def stream_latest_snapshot_upsert(raw: DataFrame, result_root: str, checkpoint: str) -> None:
    """Upsert each video's latest counters per region into a keyed table as files
    land. A row for an older day never replaces newer state, and rows of the same day
    keep the greatest value of each counter, so a rerun batch or a repeated file leaves
    the table as it was. What earlier batches wrote is never overwritten."""
    _add_partials(raw, PartialTable(result_root, _snapshot_pick), checkpoint, _snapshot_partials)


def current_snapshot(spark: SparkSession, result_root: str) -> DataFrame:
    """Each video's latest counters per region, of all files so far."""
    return PartialTable(result_root, _snapshot_pick).read(spark)


# ----------------------------------------------------------------- top videos

TOP_COLUMNS = ("video_id", "title", "channel_title", "views", "likes", "dislikes", "comment_count")


def stream_top_videos(raw: DataFrame, result_root: str, checkpoint: str, n: int = 1000) -> None:
    """Keep the n videos with the most views current: only the top n of a batch can be
    among the top n of all."""
    _add_partials(raw, _top_videos(result_root, n), checkpoint, lambda raw: top_videos_by_views(clean_columns(raw, TOP_COLUMNS), n))


def _top_videos(result_root: str, n: int) -> PartialTable:
    return PartialTable(result_root, lambda parts: top_videos_by_views(parts, n))


def current_top_videos(spark: SparkSession, result_root: str, n: int = 1000) -> DataFrame:
    """The top n of all files so far, in the order of the batch table."""
    return _top_videos(result_root, n).read(spark)


# ---------------------------------------------------------------- late alerts


def stream_late_file_alerts(raw: DataFrame, result_root: str, checkpoint: str) -> None:
    """Raise one alert row per arriving file whose rows landed more than two weeks
    after their trending dates. Files arrive whole, so each alert is final."""
    def delta(batch: DataFrame) -> DataFrame:
        return late_rows_report(clean_columns(batch, ("source_file", "loaded_at", "trending_date"))).select(
            "source_file", "loaded_at", "late_rows", "max_lag_days"
        )

    _add_partials(raw, PartialTable(result_root, lambda alerts: alerts), checkpoint, delta)


def current_late_alerts(spark: SparkSession, result_root: str) -> DataFrame:
    """All alerts so far."""
    return PartialTable(result_root, lambda alerts: alerts).read(spark)


# ------------------------------------------------------- incremental ingest


def incremental_landing_ingest(deliveries: DataFrame, staging_dir: str, report_root: str,
                               checkpoint: str) -> None:
    """Validate and stage landing-drop deliveries as they arrive. Each delivery is
    reported once; a file name's staged rows are replaced when a newer delivery
    of it arrives, and never by an older one."""
    reports = PartialTable(report_root, lambda rows: rows)

    def handle(batch: DataFrame, batch_id: int) -> None:
        reports.add(validate_raw_files(batch), batch_id)
        reload_deliveries(batch, staging_dir, load_new=True)

    run_batches(deliveries, checkpoint, handle)


def delivery_reports(spark: SparkSession, report_root: str) -> DataFrame:
    """The report of every delivery so far."""
    return PartialTable(report_root, lambda rows: rows).read(spark)


def staged_rows(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Staging as the batch analytics read it."""
    return read_staging(spark, staging_dir, CLEAN_SCHEMA)
