"""Guarded daily publishing against cleaning from scratch, and the dashboard star against SQL."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from table_checks import assert_same_rows, _norm
from trendlake.plans import  star
from trendlake.plans import landing as L
from trendlake.plans.landing_sql import DASHBOARD_STAR_SQL


def rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_star_matches_sql_and_keeps_keys(spark, test_data_root, tmp_path, which):
    d, root = os.path.join(test_data_root, which), str(tmp_path / "star")
    found = L.load_dashboard_star(spark, d, root)
    keys = {name: {r[1]: r[0] for r in star.dimension(spark, root, name).collect()} for name in star.DIMENSIONS}
    for name, column in star.DIMENSIONS.items():
        assert len(set(keys[name].values())) == len(keys[name]) == star.dimension(spark, root, name).count()
        pairs = found.select(column, f"{name}_key").distinct().collect()
        assert all(r[1] == (keys[name][r[0]] if r[0] is not None else None) for r in pairs)
    assert assert_same_rows(found.drop("video_key", "channel_key"), d, DASHBOARD_STAR_SQL) > 0
    before = rows(found)  # read before its files are replaced
    # Both loads repeated, with the rows dealt otherwise: no key changes.
    again = L.load_dashboard_star(spark, d, root, dt.datetime(2020, 3, 1, tzinfo=dt.timezone.utc))
    assert rows(again) == before
