"""Approximate, sampled and learned queries, checked against brute force: exact
counts and ranks, pairwise similarity over all pairs, and held-out accuracy."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import re
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from trendlake.operators import learning, similarity
from trendlake.plans import reports as R
from trendlake.plans.common import clean_rows


@pytest.fixture(scope="module")
def clean01(spark, test_data_root):
    return clean_rows(spark, os.path.join(test_data_root, "sf0.01")).cache()


@pytest.fixture(scope="module")
def clean_large(spark, test_data_root):
    return clean_rows(spark, os.path.join(test_data_root, "sf0.1")).cache()


def _heavy_check(rows, counts: Counter, n: int):
    got = dict(rows)
    for ch, c in counts.items():
        if c >= 0.01 * n:
            assert ch in got
    for ch, est in got.items():
        assert counts[ch] >= 0.005 * n
        assert abs(est - counts[ch]) <= 0.005 * n


def test_sample_is_reproducible_and_sized(spark, test_data_root):
    d = os.path.join(test_data_root, "sf0.1")
    a = R.sample_rows_by_region(spark, d, seed=7)
    b = R.sample_rows_by_region(spark, d, seed=7)
    ra = sorted(map(tuple, a.collect()), key=repr)
    assert ra == sorted(map(tuple, b.collect()), key=repr)
    clean = clean_rows(spark, d).select(
        F.substring("source_file", 1, 2).alias("region"), "video_id", "trending_date", "views")
    population = Counter(map(tuple, clean.collect()))
    picked = Counter(ra)
    assert all(population[k] >= c for k, c in picked.items())
    per_region = Counter(r[0] for r in clean.collect())
    drawn = Counter(r[0] for r in ra)
    for region, n in per_region.items():
        assert abs(drawn[region] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
    other = sorted(map(tuple, R.sample_rows_by_region(spark, d, seed=8).collect()), key=repr)
    assert other != ra


def test_near_duplicates_against_all_pairs(clean01):
    got = {(r.video_a, r.video_b): r.similarity for r in
           similarity.near_duplicate_titles(clean01).collect()}
    titles = clean01.groupBy("video_id").agg(F.min("title").alias("t")).toPandas()
    sets = {}
    for v, t in zip(titles.video_id, titles.t):
        ws = set(re.findall(r"[^\W_]+", t.lower()))
        if len(ws) >= 4:
            sets[v] = ws
    want = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.7:
            want[(a, b)] = j
    for pair, sim in got.items():
        assert sim >= 0.7 and abs(sim - want[pair]) < 1e-12
    strong = [p for p, j in want.items() if j >= 0.8]
    assert sum(p in got for p in strong) >= 0.9 * len(strong)


def test_pairs_of_large_groups_come_once(spark):
    members = spark.createDataFrame(
        [("big", i) for i in range(60)] + [("small", 1), ("small", 99), ("alone", 5)], "g string, i int")
    got = [tuple(r) for r in similarity.pairs_within(members, "g", "i", block=7).collect()]
    assert sorted(got) == sorted([*itertools.combinations(range(60), 2), (1, 99)])


def test_reupload_families(spark):
    # Made-up titles: v1 to v3 form a chain, v4 and v5 share one word set, v6 stands alone.
    words = "one two three four five six seven eight nine ten".split()
    day = dt.datetime(2020, 1, 1)
    rows = [
        ("v1", " ".join(words), day + dt.timedelta(days=2)),
        ("v2", " ".join(words[1:]), day),
        ("v3", " ".join(words[2:]), day),
        ("v4", "cats and dogs at play", day),
        ("v5", "AT PLAY: dogs and cats!", day - dt.timedelta(days=1)),
        ("v5", "at play, dogs and cats", day + dt.timedelta(days=9)),
        ("v6", "nothing like the other titles", day),
        ("v7", "too short", day), ("v8", "too short", day),
    ]
    df = spark.createDataFrame(rows, "video_id string, title string, publish_time timestamp")
    got = {tuple(r) for r in similarity.reupload_families(df).collect()}
    assert got == {("v1", "v1", 3, "v2"), ("v2", "v1", 3, "v2"), ("v3", "v1", 3, "v2"),
                   ("v4", "v4", 2, "v5"), ("v5", "v4", 2, "v5")}
    assert similarity.reupload_families(df.where("false")).count() == 0


def test_category_classifier_accuracy(clean_large):
    pred = learning.category_classifier(clean_large)
    labels = learning.video_category_examples(clean_large).select("video_id", "label")
    j = pred.join(labels, "video_id")
    acc, n = j.agg(F.avg((F.col("predicted_category") == F.col("label")).cast("double")),
                   F.count(F.lit(1))).first()
    assert n > 0 and acc >= 0.6


def test_forecast_error(clean_large):
    fc = learning.next_day_views_forecast(clean_large)
    actual = learning.forecast_examples(clean_large).select(
        "region", "video_id", "trending_date", "views")
    err = fc.join(actual, ["region", "video_id", "trending_date"]).select(
        (F.abs(F.col("predicted_views") - F.col("views")) / F.col("views")).alias("e"))
    med, n = err.agg(F.median("e"), F.count(F.lit(1))).first()
    assert n == fc.count() and n > 0 and med <= 0.15
    assert fc.where(F.col("trending_date") < "2020-09-01").count() == 0


def test_channel_clusters_cover_channels(clean01):
    out = learning.channel_engagement_clusters(clean01, k=4)
    rows = out.select("channel_title", "cluster").collect()
    assert len({r[0] for r in rows}) == len(rows)
    assert {r[1] for r in rows} <= set(range(4))
    profile = learning.channel_engagement_profile(clean01)
    assert profile.count() == len(rows)


def test_models_with_nothing_to_learn_from(clean01):
    import datetime as dt
    early = dt.date(1990, 1, 1)
    assert learning.category_classifier(clean01, cutoff=early).count() == 0
    assert learning.next_day_views_forecast(clean01, cutoff=early).count() == 0


def test_classifier_prepares_its_examples_once(spark, sf01_dir):
    predicted = R.category_classifier(spark, sf01_dir)
    assert predicted.count() > 0
    assert not any("trending_rows" in file for file in predicted.inputFiles())
