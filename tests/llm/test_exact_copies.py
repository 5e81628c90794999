"""Exact copies and the filters of fingerprints behind them. All texts are made up for the tests."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendlake.llm import quotient_filter
from trendlake.llm.common import join_groups
from trendlake.llm.exact_copies import exact_copies
from trendlake.session import stored

SCHEMA = "doc_id long, text string, bare string, print int, group_size string"


@pytest.fixture(scope="module")
def texts():
    long = "lorem ipsum 　 é😀 " * 20_000
    rows = [(8, "a b"), (3, "ab"), (5, "a  b"), (4, " ab "), (1, None), (2, ""), (0, " \n\t "), (10, long),
            (11, long.replace(" ", "\n")), (12, "a b"), (13, "A B"), (14, "unique"), (15, None), (16, "ab\x0b\x0c"),
            *[(100 + i, "very common") for i in range(300)]]
    return rows


def expected(rows):
    """Brute force: everything by its definition, all texts held at once."""
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    return {(doc_id, min(members)[1], len(members), doc_id == min(members)[1], hashlib.sha256(bare.encode()).hexdigest())
            for bare, members in groups.items() for _, doc_id in members}


def test_copies_match_brute_force(spark, texts):
    docs = spark.createDataFrame([(*row, "x", 1, "y") for row in texts], SCHEMA).repartition(5)
    found = exact_copies(docs).collect()
    assert len(found) == len(texts) and {tuple(r) for r in found} == expected(texts)


def test_odd_tables(spark):
    assert exact_copies(spark.createDataFrame([], SCHEMA)).count() == 0
    docs = spark.createDataFrame([(None, "x y"), (7, "xy"), (7, "xy"), (None, "z")], "doc_id long, text string")
    rows = sorted((r["doc_id"] or 0, r["keep_id"] or 0, r["group_size"], r["kept"]) for r in exact_copies(docs).collect())
    assert rows == [(0, 0, 1, True), (0, 0, 3, True), (7, 0, 3, False), (7, 0, 3, False)]


def test_merged_filters_lose_nothing(spark):
    rng = np.random.default_rng(1)
    prints = rng.integers(-2 ** 63, 2 ** 63, 5000)
    prints = np.concatenate([prints, prints[:700], np.repeat(prints[:3], 400), [-1, 0, 2 ** 63 - 1, -2 ** 63, -1]])
    table = spark.createDataFrame([(int(p),) for p in prints], "print long").repartition(7)
    for bits in (6, 9):
        merged = quotient_filter.merge(quotient_filter.build(table, bits))
        found = {}
        for row in merged.collect():
            found.update(zip(*(side.tolist() for side in quotient_filter.unpack(row.asDict()))))
        assert found == Counter(prints.view(np.uint64).tolist())
        many = {r["print"]: r["copies"] for r in quotient_filter.repeated(merged).collect()}
        assert many == {p: n for p, n in Counter(prints.tolist()).items() if n > 1}


def test_join_to_many_groups_with_a_hot_one(spark):
    rows = spark.range(20_000).select("id", F.when(F.col("id") % 3 == 0, -1).otherwise(F.floor(F.col("id") / 2)).alias("key"))
    groups = stored(rows.where("key % 2 <> 0").groupBy("key").agg(F.count("*").alias("n")), "test-groups")
    for how in ("inner", "left"):
        few, many = (join_groups(rows, groups, ["key"], "n", "id", how, most) for most in (10 ** 6, 0))
        assert few.columns == many.columns and few.exceptAll(many).count() == many.exceptAll(few).count() == 0
