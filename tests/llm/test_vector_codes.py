"""Vector codes against plain product quantization in whole numbers. All vectors are made up for the tests."""

import hashlib
import math
import random

import numpy as np
import pytest

from trendlake.llm.vector_codes import choose_pivots, Codebooks, compress

SCHEMA = "vec_id long, embedding array<float>, label int, whole string, id int"


def quantize(rows, parts, entries, rounds):
    """Brute force: every part against every entry, all in Python's whole numbers."""
    kept = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v, _ in sorted(rows, key=lambda r: r[0])}
    width = len(next(iter(kept.values()))) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in kept.items()}
    books = [[cut[i][p] for i in list(cut)[:entries]] for p in range(parts)]

    def assign(v, p):
        return min((sum((a - b) ** 2 for a, b in zip(v[p], e)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        found = {i: [assign(v, p)[1] for p in range(parts)] for i, v in cut.items()}
        books = [[[sum(c) // len(own) for c in zip(*own)] if (own := [v[p] for i, v in cut.items() if found[i][p] == k]) else e
                  for k, e in enumerate(books[p])] for p in range(parts)]
    last = {i: [assign(v, p) for p in range(parts)] for i, v in cut.items()}
    errors, labels = {i: sum(d for d, _ in f) for i, f in last.items()}, {i: label for i, _, label in rows}
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return {(i, "".join(f"{k:02x}" for _, k in f), errors[i], sum(e for j, e in errors.items() if labels[j] == labels[i]), digest)
            for i, f in last.items()}


@pytest.fixture(scope="module")
def vectors():
    rng = random.Random(2)
    rows = [(i, [round(rng.gauss(i % 3, 0.4), rng.choice([1, 7])) for _ in range(8)], rng.choice([1, 2, None])) for i in range(300)]
    return rows + [(1000 + i, rows[7][1], 5) for i in range(200)]  # many equal vectors


@pytest.mark.parametrize("entries", [16, 256])
def test_codes_match_plain_quantization(spark, vectors, entries):
    bad = [(-1, None, 1), (-2, [1.0] * 7 + [None], 1), (-3, [float("nan")] * 8, 1), (-4, [float("inf")] + [0.0] * 7, 1), (-5, [], 1),
           (-6, [1.0] * 7, 2), (2000, [1.0] * 4, 2)]
    rows = [(*r, "x", 1) for r in vectors + bad]
    random.Random(1).shuffle(rows)
    found = compress(spark.createDataFrame(rows, SCHEMA).repartition(3), entries=entries).collect()
    assert len(found) == len(vectors) and {tuple(r) for r in found} == quantize(vectors, 4, entries, 4)


def test_few_or_no_vectors(spark, vectors):
    few = spark.createDataFrame([(*r, "x", 1) for r in vectors[:2]], SCHEMA)
    assert {r["error"] for r in compress(few).collect()} == {0}
    assert compress(few.limit(0)).count() == compress(few.where("vec_id is null")).count() == 0


@pytest.mark.parametrize("largest", [50, 10 ** 8])
def test_pivots_rule_out_no_nearest_entry(largest):
    rng = np.random.default_rng(4)
    entries, parts = rng.integers(-largest, largest, (1, 100, 6)), rng.integers(-largest, largest, (3000, 1, 6))
    entries[0, 50] = entries[0, 20]
    books = Codebooks(entries, choose_pivots(entries[0])[None])
    codes, errors = books.assign(parts, books.to_pivots(parts[:, 0], 0)[:, None])
    every = ((parts - entries) ** 2).sum(axis=2)
    assert (codes[:, 0] == every.argmin(axis=1)).all() and (errors[:, 0] == every.min(axis=1)).all()
