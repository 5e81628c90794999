"""Runnable landing, staging, publishing and round-trip jobs over a table folder.

Each function takes a session and the folder holding ``landing_files`` or
``trending_rows`` and returns a DataFrame. Jobs that write do so below a fresh
folder under the session's checkpoint root (see ``trendlake.session``), unless
the caller names the folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.operators.analytics import channel_statistics
from trendlake.plans import guarded, jobs, star
from trendlake.plans.common import clean_rows, raw_rows
from trendlake.schema import CLEAN_SCHEMA, CSV_COLUMNS, RAW_SCHEMA
from trendlake.session import new_run_dir, read_source
from trendlake.sources import landing, tables
from trendlake.sources.categories import category_names
from trendlake.sources.tables import read_jdbc, read_staging, read_table, write_jdbc, write_staging, \
    write_table


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``landing_files`` table: one row per landed file."""
    return read_source(spark, data_dir, "landing_files")


def land_raw_files(spark: SparkSession, data_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Archive the landed video CSV and category JSON files by class and count them."""
    archive_dir = archive_dir or new_run_dir(spark, "raw")
    return landing.land_raw_files(landing_files(spark, data_dir), archive_dir)


def validate_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each landed video CSV file, with the reason."""
    return landing.validate_raw_files(landing_files(spark, data_dir))


def scan_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw string rows of every accepted landed video CSV file."""
    return landing.scan_raw_csv(landing_files(spark, data_dir))


def landed_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed video CSV header against the expected columns."""
    return landing.landed_schema_report(landing_files(spark, data_dir))


def parse_landed_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category items of the landed category JSON files."""
    return landing.parse_landed_categories(landing_files(spark, data_dir))


def clean_landed_files(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The cleaning job from the landing drop to staging."""
    root = root or new_run_dir(spark, "cleaning")
    return jobs.clean_landed_files(
        landing_files(spark, data_dir), f"{root}/staging", f"{root}/file_report"
    )


def apply_file_redeliveries(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stage the first delivery of every file, then merge the re-deliveries."""
    root = root or new_run_dir(spark, "redelivery")
    files = landing_files(spark, data_dir)
    jobs.clean_landed_files(files, f"{root}/staging", f"{root}/file_report", earliest=True)
    merged = jobs.apply_file_redeliveries(files, f"{root}/staging")
    return merged.select(
        "source_file", "loaded_at", "video_id", "trending_date", "title", "views",
        "video_error_or_removed",
    )


def full_refresh_run(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One scheduled end-to-end run from the landing drop to published tables."""
    root = root or new_run_dir(spark, "refresh")
    return jobs.full_refresh_run(landing_files(spark, data_dir), root, jobs.embedded_database())


def publish_analytics(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stage the clean rows, then build and publish the five analytics tables."""
    root = root or new_run_dir(spark, "analytics")
    write_staging(clean_rows(spark, data_dir), f"{root}/staging")
    staged = read_staging(spark, f"{root}/staging", CLEAN_SCHEMA)
    return jobs.publish_analytics(staged, f"{root}/processed", jobs.embedded_database())


def staging_csv_round_trip(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write clean rows as CSV staging, one folder per source file, and read it back."""
    path = f"{root or new_run_dir(spark, 'csv-staging')}/staging"
    write_staging(clean_rows(spark, data_dir), path, fmt="csv")
    return read_staging(spark, path, CLEAN_SCHEMA, fmt="csv").select(
        "source_file", "video_id", "trending_date", "title", "channel_title", "category_id",
        "publish_time", "views", "likes", "dislikes", "comment_count", "description",
    )


def staging_inferred_types(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stage the clean rows as CSV and report the type that the values give each column."""
    path = f"{root or new_run_dir(spark, 'csv-staging')}/staging"
    write_staging(clean_rows(spark, data_dir), path, fmt="csv")
    return tables.column_types(tables.read_inferred_staging(spark, path, CSV_COLUMNS))


def table_round_trip(spark: SparkSession, data_dir: str, path: str | None = None,
                     fmt: str = "parquet") -> DataFrame:
    """Write the raw rows to one folder twice, replacing it, and read them back."""
    path = path or f"{new_run_dir(spark, 'round-trip')}/table"
    rows = raw_rows(spark, data_dir)
    write_table(rows, path, fmt)
    write_table(rows, path, fmt)
    return read_table(spark, path, fmt, schema=RAW_SCHEMA if fmt != "parquet" else None)


def publish_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a database table with channel statistics twice and read it back."""
    database = jobs.embedded_database()
    stats = channel_statistics(clean_rows(spark, data_dir))
    write_jdbc(stats, database.url, "channel_statistics", database.properties)
    write_jdbc(stats, database.url, "channel_statistics", database.properties)
    return read_jdbc(spark, database.url, "channel_statistics", database.properties)


def salvage_rejected_files(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Usable rows of landed files that validation rejects."""
    root = root or new_run_dir(spark, "salvage")
    return jobs.salvage_rejected_files(
        landing_files(spark, data_dir), f"{root}/staging", f"{root}/file_report")


def staging_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that each file delivery adds to or withdraws from staging."""
    return jobs.staging_change_feed(landing_files(spark, data_dir))


def purge_removed_videos(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stage the clean rows, purge the removed videos and publish the analytics again."""
    root = root or new_run_dir(spark, "takedown")
    write_staging(clean_rows(spark, data_dir), f"{root}/staging")
    report = jobs.purge_removed_videos(spark, f"{root}/staging", f"{root}/purged")
    jobs.run_analytics(spark, f"{root}/staging", f"{root}/processed", jobs.embedded_database())
    return report


def compact_staging(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stage the clean rows by file, then rewrite them by region and trending month."""
    root = root or new_run_dir(spark, "compaction")
    write_staging(clean_rows(spark, data_dir), f"{root}/staging")
    return tables.compact_staging(spark, f"{root}/staging", f"{root}/by_month", CLEAN_SCHEMA)


def guarded_drop_publish(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish the landed files day by day, holding back days with too many faulty files."""
    root = root or new_run_dir(spark, "guarded")
    return guarded.publish_days(landing_files(spark, data_dir), root, jobs.embedded_database())


def load_dashboard_star(spark: SparkSession, data_dir: str, root: str | None = None,
                        second_load: dt.datetime = dt.datetime(2020, 6, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Load the clean rows into a star schema in two runs, split by landing time, and read it."""
    root = root or new_run_dir(spark, "star")
    rows = clean_rows(spark, data_dir, "source_file", "loaded_at", "video_id", "trending_date", "channel_title",
                      "category_id", "views", "likes", "dislikes", "comment_count")
    names = category_names(read_source(spark, data_dir, "category_docs")).drop("assignable")
    early = F.col("loaded_at") < F.lit(second_load)
    star.load_star(rows.where(early), names, root, 0)
    star.load_star(rows.where(~early), names, root, 1)
    return star.read_star(spark, root)
