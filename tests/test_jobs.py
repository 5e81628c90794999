"""Composite jobs: staging, re-deliveries, publishing, full refreshes and round trips."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from table_checks import _norm
from trendlake.operators.analytics import ANALYTICS_TABLES, channel_statistics
from trendlake.plans import landing as P
from trendlake.plans.common import clean_rows, raw_rows
from trendlake.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, CSV_COLUMNS
from trendlake.sources import tables
from trendlake.sources.tables import read_staging


def rows(df, cols=None):
    df = df.select(*(cols or df.columns))
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_redeliveries_merge_to_the_cleaning_result(spark, test_data_root, tmp_path, which):
    d = os.path.join(test_data_root, which)
    whole = P.clean_landed_files(spark, d, str(tmp_path / "whole"))
    merged = P.apply_file_redeliveries(spark, d, str(tmp_path / "merge"))
    assert rows(merged) == rows(whole, merged.columns)
    assert whole.count() > 0


def test_clean_landed_files_reports_every_delivery(spark, sf01_dir, tmp_path):
    P.clean_landed_files(spark, sf01_dir, str(tmp_path))
    report = spark.read.parquet(str(tmp_path / "file_report"))
    files = P.landing_files(spark, sf01_dir).where(F.col("path").endswith(".csv"))
    assert report.count() == files.count()
    assert report.where("status = 'rejected'").count() > 0


def _parts(folder):
    return {n: sorted(os.listdir(folder / n)) for n in ANALYTICS_TABLES if (folder / n).exists()}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_csv_staging_round_trip(spark, test_data_root, tmp_path, which):
    d = os.path.join(test_data_root, which)
    back = P.staging_csv_round_trip(spark, d, str(tmp_path))
    want = clean_rows(spark, d).withColumns({
        "title": F.nullif("title", F.lit("")), "description": F.nullif("description", F.lit(""))
    })
    assert rows(back) == rows(want, back.columns)


def test_table_round_trip(spark, sf_dir, tmp_path):
    back = P.table_round_trip(spark, sf_dir, str(tmp_path / "t"))
    assert rows(back) == rows(raw_rows(spark, sf_dir))
    back_csv = P.table_round_trip(spark, sf_dir, str(tmp_path / "c"), fmt="csv")
    assert back_csv.count() == raw_rows(spark, sf_dir).count()


def test_publish_to_database(spark, odd_dir):
    back = P.publish_to_database(spark, odd_dir)
    assert rows(back) == rows(channel_statistics(clean_rows(spark, odd_dir)))


def test_staging_read_back_matches_clean(spark, sf_dir, tmp_path):
    from trendlake.sources.tables import write_staging
    clean = clean_rows(spark, sf_dir)
    write_staging(clean, str(tmp_path))
    assert rows(read_staging(spark, str(tmp_path), CLEAN_SCHEMA)) == rows(clean, list(CLEAN_COLUMNS))


LANDING_SQL_CASES = [
    ("land_raw_files", "LAND_RAW_FILES_SQL"),
    ("parse_landed_categories", "PARSE_LANDED_CATEGORIES_SQL"),
    ("staging_csv_round_trip", "STAGING_CSV_ROUND_TRIP_SQL"),
    ("table_round_trip", "TABLE_ROUND_TRIP_SQL"),
    ("publish_to_database", "PUBLISH_TO_DATABASE_SQL"),
    ("publish_analytics", "PUBLISH_ANALYTICS_SQL"),
]


@pytest.mark.parametrize("job,sql", LANDING_SQL_CASES, ids=[c[0] for c in LANDING_SQL_CASES])
def test_jobs_match_check_sql(spark, test_data_root, job, sql):
    from table_checks import assert_same_rows
    from trendlake.plans import landing_sql
    d = os.path.join(test_data_root, "sf0.01")
    assert assert_same_rows(getattr(P, job)(spark, d), d, getattr(landing_sql, sql)) > 0


VALUES = [c for c in CLEAN_COLUMNS if c != "loaded_at"]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_changes_of_all_deliveries_add_up_to_staging(spark, test_data_root, tmp_path, which):
    d = os.path.join(test_data_root, which)
    feed = P.staging_change_feed(spark, d)
    signed = feed.groupBy(*VALUES).agg(F.sum(F.expr("if(change = 'insert', 1L, -1L)")).alias("n"))
    staged = P.clean_landed_files(spark, d, str(tmp_path)).groupBy(*VALUES).agg(F.count("*").alias("n"))
    assert rows(signed.where("n <> 0")) == rows(staged)


def test_compact_staging(spark, odd_dir, tmp_path):
    table = P.compact_staging(spark, odd_dir, str(tmp_path))
    assert rows(table.select(*CLEAN_COLUMNS)) == rows(clean_rows(spark, odd_dir), list(CLEAN_COLUMNS))
    assert table.where("region <> substring(source_file, 1, 2) or month <> month(trending_date)").count() == 0


def test_types_inferred_from_staging(spark, tmp_path):
    # Made-up rows: one odd value widens a whole column.
    staged = spark.createDataFrame(
        [("a.csv", "1", "2020-01-01", "3000000000", "True", None), ("b.csv", "x", "2020-02-01", "4", "false", None),
         ("b.csv", "3", None, "99999999999999999999", "", None)],
        "source_file string, mixed string, day string, big string, flag string, nothing string")
    tables.write_staging(staged, str(tmp_path), fmt="csv")
    names = ("mixed", "day", "big", "flag", "nothing")
    got = tables.column_types(tables.read_inferred_staging(spark, str(tmp_path), names))
    assert {tuple(r) for r in got.collect()} == {
        ("mixed", "string", 3), ("day", "date", 2), ("big", "double", 3), ("flag", "boolean", 2),
        ("nothing", "string", 0)}


def test_types_of_clean_rows(spark, sf_dir, tmp_path):
    got = {r.column_name: r.data_type for r in P.staging_inferred_types(spark, sf_dir, str(tmp_path)).collect()}
    assert set(got) == set(CSV_COLUMNS)
    assert got["trending_date"] == "date" and got["publish_time"] == "timestamp"
    assert got["title"] == "string" and got["views"] in ("int", "bigint")


def test_types_of_empty_staging(spark, tmp_path):
    tables.write_staging(spark.createDataFrame([], CLEAN_SCHEMA), str(tmp_path / "none"), fmt="csv")
    got = tables.column_types(tables.read_inferred_staging(spark, str(tmp_path / "none"), ("title", "views")))
    assert {tuple(r) for r in got.collect()} == {("title", "string", 0), ("views", "string", 0)}
