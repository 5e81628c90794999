"""Studies of channels, tags and texts: against cross-check SQL where it can state them, and
else against plain Python. Titles, tags and figures written here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import random
from collections import defaultdict

import numpy as np
import pytest

from table_checks import assert_same_rows
from trendlake.operators import channels, tag_network
from trendlake.operators.analytics import channel_statistics
from trendlake.plans import studies as P
from trendlake.plans import studies_sql as S
from trendlake.plans.common import clean_rows

CASES = [
    (P.channel_size_at_debut, S.CHANNEL_SIZE_AT_DEBUT_SQL),
    (P.channel_list_rivals, S.CHANNEL_LIST_RIVALS_SQL),
    (P.tag_spelling_suggestions, S.TAG_SPELLING_SUGGESTIONS_SQL),
    (P.ranked_video_search, S.RANKED_VIDEO_SEARCH_SQL),
]
DAY = dt.date(2020, 1, 1)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_check_sql(spark, test_data_root, job, sql, which):
    d = os.path.join(test_data_root, which)
    assert assert_same_rows(job(spark, d), d, sql) > 0


def test_tags_one_error_apart(spark):
    tags = {"music": 5, "musci": 1, "musc": 2, "musicc": 1, "nusic": 4, "a": 1, "b": 3, "": 0, "日本": 1, "日木": 2, "ab": 2,
            "ba": 1, "😀x": 1, "😀y": 2, "abab": 1, "baab": 1}
    rows = [(f"{tag}{i}", tag) for tag, n in tags.items() for i in range(n)]
    found = tag_network.tag_spelling_suggestions(spark.createDataFrame(rows, "video_id string, tags string")).collect()
    assert {r["tag"]: r["suggestion"] for r in found} == {
        "musci": "music", "musc": "music", "musicc": "music", "nusic": "music", "a": "b", "日本": "日木", "ab": "b", "ba": "b",
        "😀x": "😀y"}


def test_tag_candidates_are_not_sent_to_every_task(spark):
    tags = spark.createDataFrame([("v1", "music"), ("v2", "musci")], "video_id string, tags string")
    plan = tag_network.tag_spelling_suggestions(tags)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_centrality_solves_the_equations(spark):
    rng = random.Random(4)
    videos = {f"v{i}": {f"t{int(rng.paretovariate(0.7)) % 80}" for _ in range(rng.randrange(6))} for i in range(150)}
    videos |= {"lone": {"only"}, "pair": {"p", "q"}, "none": set()}
    rows = [(v, "|".join(t) or "[none]") for v, t in videos.items()] * 2
    found = {r["tag"]: r["score"] for r in tag_network.tag_centrality(spark.createDataFrame(rows, "video_id string, tags string")).collect()}
    names = sorted(set().union(*videos.values()))
    weights = np.array([[sum({a, b} <= t for t in videos.values()) if a != b else 0 for b in names] for a in names], float)
    strength, n = weights.sum(axis=0), len(names)
    flow = np.where(strength > 0, weights / np.maximum(strength, 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * flow, np.full(n, 0.15 / n))
    assert sorted(found) == names and sum(found.values()) == pytest.approx(1, rel=1e-4)
    assert [found[t] for t in names] == pytest.approx(exact, rel=5e-4)
    empty = spark.createDataFrame([], "video_id string, tags string")
    assert tag_network.tag_centrality(empty).count() == 0


def best_segments(values):
    """Brute force over all ways to cut the series."""
    n = len(values)
    price = 3 * sum((a - b) ** 2 for a, b in itertools.pairwise(values)) / (n - 1) / 2 * math.log(n)
    ways = []
    for count in range(n):
        for cuts in itertools.combinations(range(1, n), count):
            parts = [values[a:b] for a, b in itertools.pairwise((0, *cuts, n))]
            ways.append((sum(sum((x - sum(p) / len(p)) ** 2 for x in p) + price for p in parts), len(cuts), cuts))
    least = min(ways)[0]
    return min(way[1:] for way in ways if way[0] < least + 1e-9)[1]


def test_level_shifts_are_the_best_cuts(spark):
    rng = random.Random(6)
    series = [[rng.gauss(rng.choice([5, 5, 9]) if i % 3 == 0 else 5, 0.2) for i in range(rng.randrange(2, 10))] for _ in range(40)]
    series += [[5.0] * 6, [5.0, 5.1, 9.0, 9.1, 9.0], [1, 1, 5, 5, 1, 1], [2.0]]
    for values in series[:-1]:
        assert tuple(channels.level_segments(np.array(values, float))[1:]) == best_segments(values)
    rows = [(f"c{i}", f"v{k}", DAY + dt.timedelta(2 * k), round(math.exp(3 * x))) for i, s in enumerate(series) for k, x in enumerate(s)]
    rows += [(None, "v", DAY, 5), ("c0", "zero", DAY, 0), ("c1", "none", DAY, None)]
    clean = spark.createDataFrame(rows, "channel_title string, video_id string, trending_date date, views long")
    found = {(r["channel_title"], r["shift_day"]): r["level_after"] - r["level_before"] for r in channels.channel_level_shifts(clean).collect()}
    want = {(f"c{i}", DAY + dt.timedelta(2 * k)) for i, s in enumerate(series[:-1])
            for k in best_segments([math.log(round(math.exp(3 * x))) for x in s])}
    assert set(found) == want and len(want) > 5
    assert found["c41", DAY + dt.timedelta(4)] == pytest.approx(3 * (9.1 / 3 + 18 / 3 - 5.05), abs=1e-6)


def test_reconciled_views(spark, sf01_dir):
    """Each value is the highest, over all beginnings, of the lowest mean of what follows."""
    days = defaultdict(list)
    for r in sorted(P.reconciled_daily_views(spark, sf01_dir).collect(), key=lambda r: r["trending_date"]):
        days[r["video_id"]].append((r["reports"], r["reported_views"], r["views"]))
    assert any(a[1] > b[1] for rows in days.values() for a, b in itertools.pairwise(rows))
    for rows in days.values():
        def mean(i, k):
            return sum(n * v for n, v, _ in rows[i:k]) / sum(n for n, _, _ in rows[i:k])
        for at, (_, _, views) in enumerate(rows):
            assert views == pytest.approx(max(min(mean(i, k) for k in range(at + 1, len(rows) + 1)) for i in range(at + 1)), rel=1e-9)


def test_distinct_videos_by_period(spark, test_data_root):
    d = os.path.join(test_data_root, "sf0.1")
    rows = clean_rows(spark, d, "source_file", "video_id", "trending_date").distinct().collect()
    months = defaultdict(lambda: defaultdict(set))
    for r in rows:
        for region in (r["source_file"][:2], "ALL"):
            months[region][r["trending_date"].replace(day=1)].add(r["video_id"])
    found = {tuple(r)[:3]: r["est_videos"] for r in P.approx_distinct_videos_by_period(spark, d).collect()}
    exact = {(region, a, z): len(set().union(*(v for m, v in own.items() if a <= m <= z)))
             for region, own in months.items() for a in own for z in own if a <= z}
    assert set(found) == set(exact)
    assert all(abs(found[k] / n - 1) < 0.05 for k, n in exact.items())
