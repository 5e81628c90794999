"""Physical-plan properties that matter at scale: no pair-producing joins, no
Python in the hot path, per-group limits before shuffles, and pruned,
filtered scans of staging."""

from __future__ import annotations

import inspect

import pytest

from trendlake.operators.analytics import channel_statistics
from trendlake.plans import analytics, cleaning, reports
from trendlake.plans.common import clean_rows
from trendlake.schema import CLEAN_SCHEMA
from trendlake.sources.tables import read_staging, write_staging

# Jobs that train models or search similar titles are left out: they run MLlib
# estimators or several planned stages, and are covered by their own tests.
SKIP = {"channel_engagement_clusters", "category_classifier", "next_day_views_forecast",
        "quarantine_rejected_rows", "clean_trending_rows"}


def _jobs():
    for mod in (analytics, cleaning, reports):
        for name, f in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(f).parameters)
            if f.__module__ == mod.__name__ and params[:2] == ["spark", "data_dir"] and name not in SKIP:
                yield name, f


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,job", list(_jobs()), ids=[n for n, _ in _jobs()])
def test_no_pairs_and_no_python(spark, sf_dir, name, job):
    plan = _plan(job(spark, sf_dir))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    if name != "approx_heavy_channels":
        assert "Python" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("job", [reports.daily_region_chart, reports.top_videos_per_region,
                                 reports.top_engagement_per_category, reports.top_tags_per_category])
def test_per_group_top_k_limits_before_the_shuffle(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_staging_scan_is_pruned_and_filtered(spark, sf_dir, tmp_path):
    write_staging(clean_rows(spark, sf_dir), str(tmp_path))
    stats = channel_statistics(read_staging(spark, str(tmp_path), CLEAN_SCHEMA))
    plan = _plan(stats)
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "IsNotNull(video_id)" in scan
    read_schema = scan.split("ReadSchema: ")[1]
    assert "description" not in read_schema and "title:" not in read_schema.replace("channel_title", "")


def test_dedupe_aggregates_before_the_shuffle(spark, sf_dir):
    plan = _plan(clean_rows(spark, sf_dir))
    lines = [line.strip() for line in plan.split("\n")]
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    assert any("HashAggregate" in line for line in lines[exchange + 1:])
