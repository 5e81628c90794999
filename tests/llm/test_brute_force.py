"""Document jobs against plain Python that looks at everything. All texts and secrets are
made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from trendlake.llm import decontamination, mixing, neardup, scoring, secrets, spot_groups, spotsigs

DOCS = "doc_id long, text string"


def drawn_copies(rate, draw):
    """The smallest number whose cumulative Poisson probability exceeds ``draw``."""
    total = k = 0
    while (total := total + math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))) <= draw:
        k += 1
    return k


@pytest.mark.parametrize("rate", [0.01, 0.9, 7.5, 139.0, 200.0, 900.0, 100_000.0])
def test_poisson_draws(spark, rate):
    draws = [0.0, 0.004, 0.25, 0.5, 0.77, 0.999]
    rows = spark.createDataFrame([(d, rate) for d in draws], "d double, r double")
    found = [r[0] for r in rows.select(mixing.poisson_draw(F.col("r"), F.col("d"))).collect()]
    assert found[1:] == [drawn_copies(rate, d) for d in draws[1:]]
    assert found[0] == 0 or abs(found[0] - (rate - 10 * math.sqrt(rate) - 20)) <= 1


def test_mixed_copies_of_every_document(spark):
    rng = random.Random(3)
    docs = spark.createDataFrame(
        [(i, "x" * rng.randrange(50), rng.choice(["a", "a", "a", "b", None])) for i in range(400)], DOCS + ", source string")
    size, weight = Counter(), {"a": 1.0, "b": 2.0, None: 1.0}
    rows = docs.withColumn("draw", F.shiftrightunsigned(F.xxhash64(F.lit(17), "doc_id", "text"), 11) * F.lit(2.0 ** -53)).collect()
    for r in rows:
        size[r["source"]] += len(r["text"]) + 1
    rate = {s: weight[s] / 4 * size.total() / size[s] for s in size}
    weights = spark.createDataFrame(list(weight.items()), "source string, weight double")
    found = Counter(r["doc_id"] for r in mixing.mix(docs, weights).collect())
    assert found == +Counter({r["doc_id"]: drawn_copies(rate[r["source"]], r["draw"]) for r in rows})


def test_secrets_of_every_document(spark, tmp_path, monkeypatch):
    rng = random.Random(8)
    parts = ["password", "API-KEY", "api_key", "Token", "=", ": ", '"', " ", "é", "AKIA", "ABCDEFGH12345678", "0123456789abcdef",
             "feed", "short", "x/y+z.w-v_0=", "\n"]
    texts = ["".join(rng.choices(parts, k=12)) for _ in range(300)] + [None, ""] + ["token=abcdefabcdef0123 é"] * 200
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)

    def plain(text):
        found = []
        for m in re.finditer(r"""(?i:(password|passwd|secret|token|api_?key))["']?[ ]*[:=][ ]*["']?([A-Za-z0-9+/_.=-]+)""", text):
            found += [(m.start(), 0, "assign", m.end())] if len(m[2]) >= 12 else []
        found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        return [(kind, start, end) for start, _, kind, end in sorted(found)]

    basic = {k: secrets.RULES[k] for k in ("assign", "access", "hex")}
    wanted = {i: plain(t or "") for i, t in enumerate(texts)}
    assert sum(map(len, wanted.values())) > 300
    for most in (secrets.BROADCAST_FINDINGS, 0):  # few findings, then too many to broadcast
        monkeypatch.setattr(secrets, "BROADCAST_FINDINGS", most)
        found = secrets.find_secrets(docs, str(tmp_path / "ledger"), basic).collect()
        assert {r["doc_id"]: [tuple(f) for f in r["found"]] for r in found} == wanted and len(found) == len(texts)


def fewest_edits(item, text):
    """Edits that turn some passage of the text into the item."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        last, row = row, [i]
        for j, t in enumerate(text, 1):
            row.append(min(last[j - 1] + (c != t), last[j] + 1, row[j - 1] + 1))
    return min(row)


def test_benchmark_items_within_the_edit_budget():
    rng = random.Random(4)
    letters = "abcdefgh"
    items = [(i, "".join(rng.choices(letters, k=rng.randint(30, 90)))) for i in range(4)]
    index = decontamination.ItemIndex(items)
    hits = 0
    for _ in range(60):
        i, item = rng.choice(items)
        edited = list(item)
        for _ in range(rng.randrange(11)):
            at = rng.randrange(len(edited))
            edited[at:at + 1] = rng.choice(["", "x", edited[at] + "y"])
        text = "".join([*rng.choices(letters, k=40), *edited, *rng.choices(letters, k=40)])
        found = {p[0]: p[3] for p in index.find(text)}
        edits = {i: fewest_edits(item, text) for i, item in items}
        assert found == {i: e for i, e in edits.items() if e <= index.budget[i]}
        hits += len(found)
    assert 15 < hits < 55


def test_repetitive_texts_keep_all_passages(monkeypatch):
    index = decontamination.ItemIndex([(1, "-" * 100)])
    whole = index.find("-" * 3_000)
    assert len(whole) > 25 and whole[0] == (1, 0, 100, 0) and all(a[2] <= b[1] for a, b in zip(whole, whole[1:]))
    monkeypatch.setattr(decontamination, "COUNTED_PAIRS", 500)
    assert index.find("-" * 3_000) == whole


def signatures(text):
    """Pairs of content words that follow a common word, with the number of common words
    between them; without any, the words."""
    words = re.findall(r"[^\W\d_]+", text.lower())
    places = [i for i, w in enumerate(words) if w not in spotsigs.ANCHORS]
    spots = {(words[i], j - i, words[j]) for i, j in zip(places, places[1:]) if i and i - 1 not in places}
    return spots or set(words) or {""}


def test_fingerprints_of_every_document(spark):
    rng = random.Random(6)
    words = ["the", "of", "is", "und", "river", "stone", "Été", "lamp", "road", "x1y", "green", "fish", "-", "Haus"]
    texts = {3 * i: " ".join(rng.choices(words, k=rng.randrange(60))) for i in range(80)} | {1: None, 500: "", 501: "the of"}
    plain = {i: t or "" for i, t in texts.items()}
    order = sorted(plain, reverse=True)
    following = dict(zip(order, order[1:] + order[:1]))

    def alike(a, b):
        return len(a & b) / len(a | b)

    rows = spotsigs.compare_with_edits(spark.createDataFrame(list(texts.items()), DOCS)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text, after = plain[r["doc_id"]], plain[following[r["doc_id"]]]
        third = len(text) // 3
        edited = text[:len(text) - third] + after[:third]
        assert r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert r["near_edited"] == pytest.approx(alike(signatures(text), signatures(edited)))
        assert r["near_next"] == pytest.approx(alike(signatures(text), signatures(after)))


def grouped(texts, at_least):
    """The smallest id that each text reaches over links between any two texts."""
    sets = {i: signatures(t) if re.search(r"[^\W\d_]", t or "") else set() for i, t in texts.items()}
    group = {i: i for i in texts}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= at_least * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


@pytest.mark.parametrize("at_least", [0.8, 0.5])
def test_groups_of_like_fingerprints(spark, at_least):
    rng = random.Random(12)
    words = [f"{a}{b}" for a in ("riv", "ston", "lam", "fisch", "gre") for b in ("er", "es", "ps", "en", "und", "ik")]
    texts = {}
    for i in range(60):
        # One text and edits of it, each of the last, so that chains arise.
        text = [w for _ in range(rng.choice([1, 4, 12, 40])) for w in ("the", rng.choice(words), rng.choice(words))]
        for k in range(rng.choice([1, 2, 5])):
            texts[10 * i + k] = " ".join(text)
            text[rng.randrange(len(text))] = rng.choice(words)
    original = "the " + " the ".join(f"{a} {b}" for a in words[:8] for b in words[8:13])
    texts |= {1000 + k: original.replace(words[k % 8], words[20 + k % 5], 1 + k % 3) for k in range(120)}
    texts |= {2000: None, 2001: "", 2002: "12 - 3", 2003: "12 - 3", 2004: "the of", 2005: "The of", 2006: "river"}
    docs = spark.createDataFrame([*texts.items(), (None, original), (0, texts[0])], DOCS)
    found = spot_groups.alike_groups(docs, at_least).collect()
    expected = grouped(texts, at_least)
    assert len(found) == len(texts) and len(set(expected.values())) < len(texts) - 100
    assert {r["doc_id"]: r["group_id"] for r in found} == expected
    assert spot_groups.alike_groups(docs.limit(0)).count() == 0


def test_few_documents_meet_by_common_signatures(spark):
    """Each signature is in about 40 of 2000 sets, but no two sets are alike."""
    rng = random.Random(3)
    common = [rng.randrange(-2**31, 2**31) for _ in range(1000)]
    sets = spark.createDataFrame([(i, 20, sorted(rng.sample(common, 20))) for i in range(2000)], "node long, n int, marks array<int>")
    met = spot_groups._meeting_places(sets, 0.8).groupBy("bucket").count()
    assert (met.selectExpr("sum(count * (count - 1) / 2)").first()[0] or 0) < 5 * 2000


def test_count_scores_of_every_document(spark):
    rng = random.Random(9)
    texts = {i: " ".join(rng.choices(["One", "one", "two", "x y", "É", "é", "rare%d" % i], k=rng.randrange(12))) for i in range(60)}
    docs = spark.createDataFrame([*texts.items(), (60, None)], DOCS)
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)), None]
              for i, t in [*texts.items(), (60, "")]}
    counts = Counter(t for i, ts in tokens.items() if i % 3 for t in ts)
    for r in scoring.score_texts(docs, docs.where("doc_id % 3 > 0")).collect():
        own = tokens[r["doc_id"]]
        base = sum(math.log10((counts[t] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))) for t in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(t in counts for t in own), counts.total())
        assert r["base_score"] == pytest.approx(base)


def test_one_per_group_with_clashing_names(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", 1), (2, "a b c d e f", 2), (3, "g", 3)], DOCS + ", _repeats int")
    assert sorted(r["doc_id"] for r in neardup.one_per_group(docs).collect()) == [1, 3]
