"""Runnable cleaning steps, each shown on its own over the raw ``trending_rows``.

The steps are the building blocks of ``clean_trending_rows``; run alone they let
a data team see what each one changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.dates import parse_publish_time, parse_trending_date
from trendlake.functions.numbers import parse_integer
from trendlake.functions.text import fill_and_strip, strip_ws
from trendlake.operators import cleaning as C
from trendlake.plans.common import raw_rows
from trendlake.schema import CLEAN_SCHEMA
from trendlake.session import new_run_dir
from trendlake.sources.tables import read_staging, write_staging


def clean_trending_rows(spark: SparkSession, data_dir: str, staging_dir: str | None = None) -> DataFrame:
    """Clean the raw rows, replace the staging folder with them (one partition per
    source file) and return staging as the analytics jobs read it."""
    staging_dir = staging_dir or new_run_dir(spark, "staging")
    write_staging(C.clean(raw_rows(spark, data_dir)), staging_dir)
    return read_staging(spark, staging_dir, CLEAN_SCHEMA)


def normalize_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with spreadsheet null tokens replaced by nulls."""
    return C.normalize_null_tokens(raw_rows(spark, data_dir))


def dedupe_within_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with exact copies inside one source file removed."""
    return C.dedupe_within_file(raw_rows(spark, data_dir))


def drop_missing_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized raw rows that carry both a video id and a title."""
    rows = C.drop_missing_required(C.normalize_null_tokens(raw_rows(spark, data_dir)))
    return rows.select("source_file", "video_id", "title", "trending_date", "publish_time", "views")


def parse_trending_date_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw row's trending-date text beside its parsed date."""
    return raw_rows(spark, data_dir).select(
        "source_file", "video_id", "trending_date",
        parse_trending_date(F.col("trending_date")).alias("trending_day"),
    )


def parse_publish_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw row's upload-time text beside its parsed UTC timestamp."""
    return raw_rows(spark, data_dir).select(
        "source_file", "video_id", "publish_time",
        parse_publish_time(F.col("publish_time")).alias("publish_ts"),
    )


def parse_counters_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each normalized raw row's category and counters typed as integers."""
    rows = C.normalize_null_tokens(raw_rows(spark, data_dir))
    return rows.select(
        "source_file", "video_id",
        parse_integer(F.col("category_id"), "int").alias("category_id"),
        *[parse_integer(F.col(c), "bigint").alias(c)
          for c in ("views", "likes", "dislikes", "comment_count")],
    )


def drop_invalid_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized raw rows whose trending date and upload time both parse."""
    rows = C.normalize_null_tokens(raw_rows(spark, data_dir)).select(
        "source_file", "video_id",
        parse_trending_date(F.col("trending_date")).alias("trending_day"),
        parse_publish_time(F.col("publish_time")).alias("publish_ts"),
    )
    return rows.where(F.col("trending_day").isNotNull() & F.col("publish_ts").isNotNull())


def strip_title_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw title beside its whitespace-stripped form."""
    return raw_rows(spark, data_dir).select(
        "source_file", "video_id", "title", strip_ws(F.col("title")).alias("title_clean")
    )


def fill_strip_description_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each normalized raw description, filled with '' when missing and stripped."""
    rows = C.normalize_null_tokens(raw_rows(spark, data_dir))
    return rows.select(
        "source_file", "video_id", fill_and_strip(F.col("description")).alias("description_clean")
    )
