"""Audit how document filters interact: what each removes in every order of application.

What a filter removes depends on which filters ran before it, but not on their order. So the
documents that each of the 32 subsets (coalitions) of five filters removes are counted once
per part of the corpus, and every step of every order is a difference of two such counts.

A filter's Shapley value, its removals averaged over all orders, is the solution of a least
squares problem: find one number for each filter so that their sums come closest to the
coalitions' removals, weighted by the Shapley kernel, and add up to what all filters remove.
The normal equations are solved once, in rational numbers, for every coalition's share in
the solution; the values are then exact whole numbers for any part.
"""

from __future__ import annotations

import json
import math
from fractions import Fraction
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.session import stored

#: Failure conditions: under 200 words; under half of the words distinct; over 2% capital
#: letters; a character that prose seldom has; the text of an earlier document.
FILTERS = "ABCDE"
_COPY = 1 << FILTERS.index("E")

_SPACES = r"[\x20\x09-\x0D]+"


def failed_by_text(text: Column) -> Column:
    """Bits of the filters A to D that a text fails; a missing text is empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, _SPACES), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    conditions = (F.size(words) < 200, 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
                  100 * capitals > 2 * F.length(text), text.rlike("[#$%&*|]"))
    return sum(F.when(failed, 1 << bit).otherwise(0) for bit, failed in enumerate(conditions))


def count_failures(docs: DataFrame, labels: DataFrame, part: str = "source", doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Documents by ``part`` and the set of filters that they fail (``failed``, one bit each):
    ``docs``, and of them ``good`` (quality 1) and ``toxic`` (toxic 1) ones.

    Of documents with equal texts, all but the one with the smallest id fail filter E; of
    rows that also share the id, one passes, and rows without an id come last. A document
    with several labels is good or toxic if any says so. A missing part is ''.
    """
    known = labels.groupBy(F.col(doc_id).alias("id")).agg(
        *[F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))])
    texts = docs.select(
        F.col(doc_id).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        failed_by_text(F.col(text)).alias("failed"), F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)).alias("print"))
    rows = stored(texts.join(known, "id", "left").fillna(0, ["good", "toxic"]), "failed-filters")
    # Equal texts fail the same filters A to D. All rows count as copies, then the first row of
    # each text is moved over, so copies are never gathered nor joined.
    cell = ("part", "failed", "good", "toxic")
    copies = rows.withColumn("failed", F.col("failed").bitwiseOR(_COPY)).groupBy(*cell).agg(F.count("*").alias("n"))
    first = rows.groupBy("print").agg(F.min(F.struct(F.isnull("id"), "id", *cell)).alias("first")).select("first.*")
    moved = first.groupBy(*cell).agg(F.count("*").alias("n")).select(
        "part", "good", "toxic", F.explode(F.array(
            F.struct(F.col("failed"), F.col("n")),
            F.struct(F.col("failed").bitwiseOR(_COPY).alias("failed"), (-F.col("n")).alias("n")))).alias("c"))
    return copies.unionByName(moved.select("part", "c.failed", "good", "toxic", "c.n")).groupBy("part", "failed").agg(
        F.sum("n").alias("docs"), F.sum(F.col("n") * F.col("good")).alias("good"),
        F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def coalition_shares(filters: int) -> list[list[Fraction]]:
    """For each filter, by how much the removals of each coalition (bits) enter its Shapley value."""
    everyone = (1 << filters) - 1
    inner = range(1, everyone)

    def kernel(coalition: int) -> Fraction:
        size = coalition.bit_count()
        return Fraction(filters - 1, math.comb(filters, size) * size * (filters - size))

    # Rows: one normal equation for each filter, then the sum of all values. Columns: the values,
    # the multiplier of that sum, then the right-hand side as shares of the coalitions' removals.
    rows = [[sum((kernel(s) for s in inner if s >> i & s >> j & 1), Fraction(0)) for j in range(filters)] + [Fraction(1)]
            + [kernel(s) * (s >> i & 1) if 0 < s < everyone else Fraction(0) for s in range(everyone + 1)]
            for i in range(filters)]
    rows.append([Fraction(1)] * filters + [Fraction(0)] + [Fraction(int(s == everyone)) for s in range(everyone + 1)])
    for i in range(len(rows)):
        pivot = next(k for k in range(i, len(rows)) if rows[k][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        rows = [row if k == i else [x - row[i] * y for x, y in zip(row, rows[i])] for k, row in enumerate(rows)]
    return [row[filters + 1:] for row in rows[:filters]]


def audit(failures: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Every step of every order of the filters, for each part of ``count_failures``.

    Per ``part``, ``filter_order`` and ``step``: documents ``kept`` after it, ``removed`` by
    it, ``redundant`` (they fail its filter but were gone already), ``unique_fails`` (they fail
    no other filter), ``good_lost`` and ``toxic_lost`` among the removed, and ``shapley``, the
    filter's removals summed over all orders. A part without documents has no rows.
    """
    n = len(filters)
    everyone = (1 << n) - 1

    def removed_by_coalition(count: str) -> Column:
        return F.array(*[F.sum(F.when(F.col("failed").bitwiseAND(s) != 0, F.col(count)).otherwise(0))
                         for s in range(everyone + 1)]).alias(count)

    parts = failures.groupBy("part").agg(
        F.sum("docs").alias("all"), *[removed_by_coalition(c) for c in ("docs", "good", "toxic")])
    orders = math.factorial(n)
    values = F.array(*[sum(F.col("docs")[s] * int(share * orders) for s, share in enumerate(shares) if share)
                       for shares in coalition_shares(n)])
    steps = []
    for order in permutations(range(n)):
        before = 0
        for step, own in enumerate(order, 1):
            steps.append({"filter_order": "".join(filters[i] for i in order), "step": step, "filter": own,
                          "own": 1 << own, "before": before, "after": before | 1 << own})
            before |= 1 << own
    plan = F.from_json(F.lit(json.dumps(steps)),
                       "array<struct<filter_order string, step int, filter int, own int, before int, after int>>")

    def at(count: str, coalition: Column | str) -> Column:
        return F.get(count, coalition)

    def lost(count: str) -> Column:
        return at(count, "after") - at(count, "before")

    return parts.withColumn("values", values).select("*", F.inline(plan)).select(
        "part", "filter_order", "step", (F.col("all") - at("docs", "after")).alias("kept"), lost("docs").alias("removed"),
        (at("docs", "own") - lost("docs")).alias("redundant"),
        (at("docs", F.lit(everyone)) - at("docs", everyone - F.col("own"))).alias("unique_fails"),
        lost("good").alias("good_lost"), lost("toxic").alias("toxic_lost"), at("values", "filter").alias("shapley"))
