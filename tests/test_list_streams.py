"""Videos followed on and off the lists as files land. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from trendlake.schema import RAW_SCHEMA
from trendlake.streaming import jobs, lists


def day(n):
    return dt.date(2020, 1, 1) + dt.timedelta(n)


def land(spark, folder, name, listed):
    """One arriving file with the (video, day) pairs of a region's list."""
    values = [{"source_file": name, "loaded_at": dt.datetime(2020, 6, 1), "video_id": v, "title": v,
               "trending_date": day(n).strftime("%y.%d.%m"), "publish_time": "2020-01-01T00:00:00.000Z"} for v, n in listed]
    spark.createDataFrame([tuple(r.get(c) for c in RAW_SCHEMA.fieldNames()) for r in values], RAW_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/{name}")


def test_exits_are_raised_and_withdrawn(spark, tmp_path):
    folder, out, checkpoint = (str(tmp_path / p) for p in ("in", "out", "checkpoint"))

    def after(name, listed):
        land(spark, folder, name, listed)
        jobs_run = jobs.raw_arrivals(spark, folder + "/*")
        lists.stream_listed_days(jobs_run, out, checkpoint)
        return {tuple(r) for r in lists.list_exits(spark, out).collect()}

    assert after("US1.csv", [("a", 0), ("a", 1), ("b", 7)]) == set()
    # Only other videos arrive, and the region's list has gone on for a week.
    assert after("US2.csv", [("b", 8)]) == {("US", "a", day(1), None)}
    assert after("GB1.csv", [("a", 0), ("a", 30)]) == {("US", "a", day(1), None), ("GB", "a", day(0), day(30))}
    # The video comes back, and a late row shows that it hadn't been away for long.
    assert after("US3.csv", [("a", 20), ("a", 20)]) >= {("US", "a", day(1), day(20)), ("US", "b", day(8), None)}
    assert after("US4.csv", [("a", 8), ("a", 13)]) == {("US", "b", day(8), None), ("GB", "a", day(0), day(30))}


@pytest.mark.parametrize("uploads_first", [True, False])
def test_uploads_match_in_any_order(spark, tmp_path, uploads_first):
    uploads = spark.createDataFrame(
        [("a", dt.datetime(2020, 1, 3, 23)), ("a", dt.datetime(2020, 1, 2, 23)), ("b", dt.datetime(2020, 1, 1)), ("c", dt.datetime(2020, 1, 1))],
        "video_id string, publish_time timestamp")
    listings = spark.createDataFrame(
        [("a", day(0), "US"), ("a", day(1), "US"), ("a", day(1), "GB"), ("a", day(1), "GB"), ("b", day(31), "US"), ("x", day(1), "US"),
         ("c", day(30), "FR")], "video_id string, trending_date date, region string")
    steps = [(uploads, lists.stream_uploads, "uploads"), (listings, lists.stream_listings, "listings")]
    for table, job, name in steps if uploads_first else reversed(steps):
        table.repartition(2).write.parquet(str(tmp_path / name))
        for _ in range(2):  # the second run finds nothing new
            job(spark.readStream.schema(table.schema).parquet(str(tmp_path / name)), str(tmp_path / "out"), str(tmp_path / f"{name}-state"))
        if name == "uploads" and uploads_first:
            assert {r["first_day"] for r in lists.upload_matches(spark, str(tmp_path / "out")).collect()} == {None}
    found = {r["video_id"]: (r["first_day"], r["regions"]) for r in lists.upload_matches(spark, str(tmp_path / "out")).collect()}
    assert found == {"a": (day(1), ["GB", "US"]), "b": (None, []), "c": (day(30), ["FR"])}
