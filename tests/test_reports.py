"""Exact reports against cross-check SQL on the test tables."""

from __future__ import annotations

import os

import pytest

from table_checks import assert_same_rows
from trendlake.plans import reports as R
from trendlake.plans import reports_sql as S

CASES = [
    (R.video_dimension, S.VIDEO_DIMENSION_SQL),
    (R.channel_dimension, S.CHANNEL_DIMENSION_SQL),
    (R.latest_video_snapshot, S.LATEST_VIDEO_SNAPSHOT_SQL),
    (R.daily_view_gain, S.DAILY_VIEW_GAIN_SQL),
    (R.trending_runs, S.TRENDING_RUNS_SQL),
    (R.longest_trending_streak, S.LONGEST_TRENDING_STREAK_SQL),
    (R.time_to_trend, S.TIME_TO_TREND_SQL),
    (R.title_change_history, S.TITLE_CHANGE_HISTORY_SQL),
    (R.channel_monthly_growth, S.CHANNEL_MONTHLY_GROWTH_SQL),
    (R.monthly_new_channels, S.MONTHLY_NEW_CHANNELS_SQL),
    (R.removed_videos_report, S.REMOVED_VIDEOS_REPORT_SQL),
    (R.daily_region_chart, S.DAILY_REGION_CHART_SQL),
    (R.top_videos_per_region, S.TOP_VIDEOS_PER_REGION_SQL),
    (R.top_engagement_per_category, S.TOP_ENGAGEMENT_PER_CATEGORY_SQL),
    (R.region_category_views_pivot, S.REGION_CATEGORY_VIEWS_PIVOT_SQL),
    (R.category_names, S.CATEGORY_NAMES_SQL),
    (R.category_performance_named, S.CATEGORY_PERFORMANCE_NAMED_SQL),
    (R.cross_region_videos, S.CROSS_REGION_VIDEOS_SQL),
    (R.region_overlap_pairs, S.REGION_OVERLAP_PAIRS_SQL),
    (R.views_rollup_region_category_month, S.VIEWS_ROLLUP_REGION_CATEGORY_MONTH_SQL),
    (R.channel_category_mix, S.CHANNEL_CATEGORY_MIX_SQL),
    (R.publish_hour_profile, S.PUBLISH_HOUR_PROFILE_SQL),
    (R.best_publish_hour_per_category, S.BEST_PUBLISH_HOUR_PER_CATEGORY_SQL),
    (R.disabled_features_share, S.DISABLED_FEATURES_SHARE_SQL),
    (R.channel_like_ratio, S.CHANNEL_LIKE_RATIO_SQL),
    (R.view_outliers_by_category, S.VIEW_OUTLIERS_BY_CATEGORY_SQL),
    (R.tag_frequency, S.TAG_FREQUENCY_SQL),
    (R.top_tags_per_category, S.TOP_TAGS_PER_CATEGORY_SQL),
    (R.tag_cooccurrence_pairs, S.TAG_COOCCURRENCE_PAIRS_SQL),
    (R.title_keyword_search, S.TITLE_KEYWORD_SEARCH_SQL),
    (R.description_link_hosts, S.DESCRIPTION_LINK_HOSTS_SQL),
    (R.exact_median_views_by_category, S.EXACT_MEDIAN_VIEWS_BY_CATEGORY_SQL),
    (R.row_count_audit, S.ROW_COUNT_AUDIT_SQL),
    (R.late_rows_report, S.LATE_ROWS_REPORT_SQL),
    (R.file_quality_report, S.FILE_QUALITY_REPORT_SQL),
    (R.cross_file_duplicates, S.CROSS_FILE_DUPLICATES_SQL),
    (R.channel_rename_candidates, S.CHANNEL_RENAME_CANDIDATES_SQL),
    (R.category_title_conflicts, S.CATEGORY_TITLE_CONFLICTS_SQL),
    (R.video_region_first_seen, S.VIDEO_REGION_FIRST_SEEN_SQL),
    (R.channel_focus_shifts, S.CHANNEL_FOCUS_SHIFTS_SQL),
    (R.channel_daily_reach, S.CHANNEL_DAILY_REACH_SQL),
    (R.trending_coverage_gaps, S.TRENDING_COVERAGE_GAPS_SQL),
]

# Reports whose qualifying rows are rare enough that only the larger tables hold any.
NEEDS_LARGER = {"removed_videos_report", "tag_cooccurrence_pairs"}


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_check_sql(spark, test_data_root, job, sql, which):
    if which != "odd" and job.__name__ in NEEDS_LARGER:
        which = "sf0.1"
    d = os.path.join(test_data_root, which)
    n = assert_same_rows(job(spark, d), d, sql)
    if which != "odd":
        assert n > 0


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_quarantine_matches_check_sql(spark, test_data_root, tmp_path, which):
    d = os.path.join(test_data_root, which)
    assert assert_same_rows(R.quarantine_rejected_rows(spark, d, str(tmp_path)), d,
                            S.QUARANTINE_REJECTED_ROWS_SQL) > 0


def test_quarantine_plus_clean_is_raw(spark, sf_dir, tmp_path):
    from trendlake.plans.common import clean_rows, raw_rows
    q = R.quarantine_rejected_rows(spark, sf_dir, str(tmp_path)).groupBy("source_file").count()
    c = clean_rows(spark, sf_dir).groupBy("source_file").count()
    r = raw_rows(spark, sf_dir).groupBy("source_file").count()
    both = q.unionByName(c).groupBy("source_file").sum("count")
    assert sorted(map(tuple, both.collect())) == sorted(map(tuple, r.collect()))
