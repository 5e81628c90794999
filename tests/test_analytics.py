"""Analytics tables and dashboard queries against cross-check SQL, the fixed-order
tables compared in order, plus the laws that tie them to the clean row count."""

from __future__ import annotations

import pytest

from table_checks import assert_same_rows
from trendlake.plans import analytics as P
from trendlake.plans import analytics_sql as S
from trendlake.plans.common import clean_rows

CASES = [
    (P.top_videos_by_views, S.TOP_VIDEOS_BY_VIEWS_SQL, True),
    (P.channel_statistics, S.CHANNEL_STATISTICS_SQL, False),
    (P.category_performance, S.CATEGORY_PERFORMANCE_SQL, False),
    (P.trending_patterns, S.TRENDING_PATTERNS_SQL, True),
    (P.high_engagement_videos, S.HIGH_ENGAGEMENT_VIDEOS_SQL, True),
    (P.top_channels, S.TOP_CHANNELS_SQL, True),
    (P.category_ranking, S.CATEGORY_RANKING_SQL, True),
    (P.monthly_trend, S.MONTHLY_TREND_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_check_sql(spark, sf_dir, odd_dir, job, sql, ordered, which):
    d = sf_dir if which == "sf" else odd_dir
    assert assert_same_rows(job(spark, d), d, sql, ordered=ordered) > 0


def test_counts_sum_to_clean_rows(spark, sf_dir):
    n = clean_rows(spark, sf_dir).count()
    for job, col in ((P.channel_statistics, "total_videos"),
                     (P.category_performance, "video_count"),
                     (P.trending_patterns, "trending_count")):
        assert job(spark, sf_dir).groupBy().sum(col).first()[0] == n


def test_top_k_is_bounded_sort(spark, sf_dir):
    for job in (P.top_videos_by_views, P.high_engagement_videos):
        plan = job(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
        assert "TakeOrderedAndProject" in plan
        assert "Python" not in plan


def test_top_k_independent_of_partitioning(spark, sf_dir):
    a = P.top_videos_by_views(spark, sf_dir).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = P.top_videos_by_views(spark, sf_dir).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b
