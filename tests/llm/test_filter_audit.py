"""The audit of document filters against a run of every order. All texts are made up for the tests."""

import random
import re
from itertools import permutations

import pytest

from trendlake.llm.filter_audit import FILTERS, audit, coalition_shares, count_failures


def run_all_orders(docs, labels):
    """Brute force: apply the filters one after another, in every order."""
    first = {}
    for doc_id, text, _ in sorted(docs, key=lambda d: d[0]):
        first.setdefault(text or "", doc_id)

    def fails(doc_id, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                "E": doc_id > first[text]}

    rows, removals = {}, {}
    failing = {doc_id: {f for f, failed in fails(doc_id, text or "").items() if failed} for doc_id, text, _ in docs}
    for part in {source or "" for _, _, source in docs}:
        own = {doc_id for doc_id, _, source in docs if (source or "") == part}
        for order in permutations(FILTERS):
            left = set(own)
            for step, name in enumerate(order, 1):
                lost = {d for d in left if name in failing[d]}
                left -= lost
                removals[part, name] = removals.get((part, name), 0) + len(lost)
                rows[part, "".join(order), step] = [
                    len(left), len(lost), sum(name in failing[d] for d in own) - len(lost),
                    sum(failing[d] == {name} for d in own),
                    sum(labels.get(d, (0, 0))[0] == 1 for d in lost), sum(labels.get(d, (0, 0))[1] == 1 for d in lost)]
    return {(*key, *row, removals[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def test_audit_matches_every_order(spark):
    rng, docs = random.Random(3), []
    for i in range(240):
        words = [rng.choice("abcdefgh") + str(rng.randrange(rng.choice([30, 4000]))) for _ in range(rng.choice([20, 220]))]
        if rng.random() < 0.3:
            words.append("#")
        text = " \n".join(words)
        docs.append((i, text.upper() if rng.random() < 0.3 else text, rng.choice(["a", "b", None, ""])))
    docs += [(500 + i, docs[i % 5][1], "copies") for i in range(90)] + [(600, None, "a"), (601, "", "lone"), (-1, "", "b")]
    labels = {d[0]: (rng.randrange(2), rng.randrange(2)) for d in docs[::2]}
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, source string, part string, failed int")
    known = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(3, None, None)], "doc_id long, quality int, toxic int")
    found = audit(count_failures(table.repartition(4), known)).collect()
    want = run_all_orders(docs, labels)
    assert len(found) == len(want) == 600 * 5 and {tuple(r) for r in found} == want
    assert audit(count_failures(table.limit(0), known)).count() == 0


def test_rows_that_share_an_id(spark):
    table = spark.createDataFrame([(1, "x", "a"), (1, "x", "a"), (None, "x", "a")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 0)], "doc_id long, quality int, toxic int")
    first = audit(count_failures(table, labels)).where("filter_order = 'EABCD' and step = 1").first()
    assert (first["kept"], first["removed"], first["good_lost"]) == (1, 2, 1)


@pytest.mark.parametrize("filters", [2, 3, 5])
def test_shares_give_additive_values(filters):
    """If filters never overlap, each one's value is what it removes alone."""
    sizes = [7, 11, 13, 17, 19][:filters]
    removed = [sum(n for i, n in enumerate(sizes) if s >> i & 1) for s in range(1 << filters)]
    assert [sum(a * b for a, b in zip(row, removed)) for row in coalition_shares(filters)] == sizes
