"""Document jobs on small tables with odd rows. All texts, pages and secrets are made up
for the tests."""

import math
import random
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from trendlake.llm import (decontamination, extraction, language, mixing, neardup, plans, quality, scoring, secrets,
                           sharding, spotsigs)

SCHEMA = "doc_id long, text string, lang string, source string, _copy string, bucket int, node string"


def sentence(seed, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghiklmnoprstuw", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls in every column, empty and very long texts, equal texts, a repeated row."""
    base = sentence(1)
    rows = [(1, base, "en", "a"), (2, base, "en", None), (3, None, None, "a"), (4, "", "en", "b"),
            (5, " \n\t ", None, None), (6, "word", "en", "a"), (7, sentence(7, 30_000), "en", "a"),
            (8, base.replace(" ", "  ", 3).upper(), "en", "b"), (9, sentence(9), "de", "a"), (9, sentence(9), "de", "a"),
            (None, sentence(10), "de", "b"), (11, "😀 ſ K " + sentence(11), None, "b")]
    return spark.createDataFrame([(*r, "x", 1, "y") for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_mix_reaches_target_shares_and_keeps_columns(spark, odd, empty):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.lit("0123456789").alias("text"),
        F.when(F.col("id") < 5000, "big").otherwise("small").alias("source"))
    weights = spark.createDataFrame([("big", 1.0), ("small", 3.0)], "source string, weight double")
    found = {r["source"]: r["count"] for r in mixing.mix(docs, weights).groupBy("source").count().collect()}
    assert found["big"] == pytest.approx(1500, rel=0.1) and found["small"] == pytest.approx(4500, rel=0.1)
    mixed = mixing.mix(odd, copy=None)
    assert mixed.columns == odd.columns and mixed.count() > 0 and mixed.subtract(odd).count() == 0
    assert mixing.mix(empty).count() == 0


def test_shards_are_equal_gapless_and_hold_the_mixture(spark, odd, empty):
    docs = spark.range(1003).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 4 > 0, "hot").alias("source"))
    rows = sharding.shard(docs, 5).collect()
    for shard in range(5):
        own = [r for r in rows if r["shard"] == shard]
        assert sorted(r["slot"] for r in own) == list(range(len(own))) and len(own) in (200, 201)
        assert abs(sum(r["source"] == "hot" for r in own) - 150) <= 2
    many = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 > 0, "large").otherwise(
        F.concat(F.lit("s"), "id")).alias("source"))  # thousands of sources with one document each
    large = sharding.shard(many, 16).where("source = 'large'").groupBy("shard").count().collect()
    assert len(large) == 16 and all(90 <= r["count"] <= 160 for r in large)
    dealt = sharding.shard(odd, 3)
    assert dealt.columns == [*odd.columns, "shard", "slot"] and dealt.count() == odd.count()
    assert sharding.shard(empty).count() == 0


def test_near_duplicates_match_brute_force(spark, odd, empty):
    rng, texts = random.Random(5), {}
    for group in range(12):
        words = sentence(100 + group, 200).split()
        for _ in range(15):  # a chain of copies, each with an edit more
            texts[len(texts)] = " ".join(words)
            words[rng.randrange(len(words))] = "changed"
    sets = {i: {tuple(t.split()[k:k + 5]) for k in range(len(t.split()) - 4)} for i, t in texts.items()}
    root = dict.fromkeys(texts)
    for i in texts:
        root[i] = i
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in neardup.near_duplicates(docs).collect()}
    assert found == {i: (len(sets[i]), root[i]) for i in texts}
    linked = {r["doc_id"]: r["component_id"] for r in neardup.near_duplicates(odd).collect()}
    assert linked == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 6, 7: 7, 8: 1, 9: 9, None: None, 11: 11}
    assert neardup.one_per_group(odd).columns == odd.columns and neardup.one_per_group(odd).count() == odd.count() - 2
    assert neardup.near_duplicates(empty).count() == 0


def test_benchmark_passages(spark, odd, empty):
    item = sentence(50, 30)
    edited = item.replace(item[40:44], "zz", 1).upper()
    docs = odd.select("doc_id", "text").union(spark.createDataFrame(
        [(20, f"{sentence(51)} {item} {sentence(52)}"), (21, f"{sentence(53)}\n{edited}")], "doc_id long, text string"))
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "short")], "item_id long, text string")
    found = {r["doc_id"]: r for r in decontamination.benchmark_passages(docs, benchmark).collect()}
    assert set(found) == {20, 21} and found[20]["edits"] == 0 < found[21]["edits"] <= 4
    assert found[20]["end"] - found[20]["start"] == len(item)
    assert decontamination.without_benchmark(docs, benchmark).count() == docs.count() - 2
    assert decontamination.benchmark_passages(empty, benchmark).count() == 0
    assert decontamination.without_benchmark(odd, benchmark.limit(0)).count() == odd.count()


def test_secrets_are_scanned_once(spark, odd, empty, tmp_path):
    ledger = str(tmp_path / "ledger")
    docs = odd.select("doc_id", "text").union(spark.createDataFrame(
        [(30, "é password: token: abcdefghijklmnop"), (31, "API_KEY='abcdefghij12' AKIA" + "A" * 14)],
        "doc_id long, text string"))
    found = {r["doc_id"]: [tuple(f) for f in r["found"]] for r in secrets.find_secrets(docs, ledger).collect()}
    assert found[31] == [("assign", 0, 21), ("access", 23, 41)] and found[30] == [] and found[3] == []
    assert secrets.update_ledger(docs, ledger).count() == docs.select(F.coalesce("text", F.lit(""))).distinct().count()
    assert secrets.find_secrets(empty, str(tmp_path / "none")).count() == 0


def test_main_text():
    tree = extraction.train_tree()
    page = ("<nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>One<b>two</b><br>three.<div class=comments>"
            "<p>First!</p></div></article><aside>More</aside><footer>End</footer><p")
    assert extraction.main_text(page, tree) == "A & B Onetwo three."
    assert extraction.main_text(None, tree) == extraction.main_text("", tree) == ""
    long = sentence(70, 20_000)
    assert extraction.main_text(f"<article><p>{long}</p></article>", tree) == long


@pytest.mark.parametrize("page,whole", [
    ("<html><head><title>Page</title><body><p>{}</p>", True), ("<head><title>Page</title><meta charset=utf-8><p>{}</p>", True),
    ("<div class='page has-sidebar'><article><p>{}</p></article></div>", True), ("<article class='post comments-open'><p>{}</p></article>", True),
    ("<div class='layout sidebar'><main><p>{}</p></main></div>", True), ("<div class=sidebar><p>{}</p></div>", False),
    ("<section class=comments><article><p>{}</p></article></section>", False), ("<div class='site-header'><p>{}</p></div>", False)])
def test_text_by_layout(page, whole):
    text = "The river had risen overnight and by morning the lower road was under water, so the school stayed shut."
    assert extraction.main_text(page.format(text), extraction.train_tree()) == (text if whole else "")


def test_links_and_neighbours_tell_blocks_apart():
    """The same short block is text between paragraphs and furniture between links."""
    long, link = f"<div>{sentence(71, 40)}</div>", "<div><a href=/x>All the news of the week in one long line</a></div>"
    tree = extraction.train_tree()
    assert "It rained." in extraction.main_text(f"{link}{long}<div>It rained.</div>{long}{link}", tree)
    assert "It rained." not in extraction.main_text(f"{long}{link}<div>It rained.</div>{link}", tree)


def test_quality_and_language_on_held_out_rows(spark, sf01_dir, odd, empty):
    labels = spark.read.parquet(f"{sf01_dir}/labels.parquet")
    scores = plans.quality_scores(spark, sf01_dir).join(labels, "doc_id").where("held_out")
    assert scores.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.93
    model = quality.fit_quality(odd, labels.limit(0))
    assert odd.select(model.score(F.col("text")).alias("s")).where("s = 0.5").count() == odd.count()
    docs = spark.read.parquet(f"{sf01_dir}/documents.parquet").select("doc_id", "lang")
    found = plans.document_languages(spark, sf01_dir).join(docs, "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97
    assert {r[0] for r in odd.select(language.learn_languages(empty).predict(F.col("text"))["lang"]).collect()} == {"und"}


def test_likelihoods_follow_counts(spark, odd, empty):
    docs = odd.select("doc_id", "text")
    rows = scoring.score_texts(docs, docs.where("doc_id = 6")).collect()
    by_id = {r["doc_id"]: r for r in rows}
    assert len(rows) == odd.count() and by_id[3]["n_tokens"] == by_id[4]["n_tokens"] == 1
    assert by_id[6]["base_score"] == pytest.approx(2 * math.log10(1.1 / 2.3)) and by_id[6]["train_tokens"] == 2
    assert all(r["score"] < 0 for r in rows) and scoring.score_texts(empty, empty).count() == 0


def test_fingerprints_of_edited_texts(odd, empty):
    rows = {r["doc_id"]: r for r in spotsigs.compare_with_edits(odd).collect()}
    assert len(rows) == odd.select("doc_id").distinct().count()
    assert rows[1]["fingerprint"] == rows[2]["fingerprint"] and rows[3]["near_edited"] == 1
    assert rows[2]["near_next"] == 1 and rows[1]["near_next"] < 0.2
    assert spotsigs.compare_with_edits(empty).count() == 0


def test_fingerprints_of_long_runs_of_common_words(spark):
    docs = spark.createDataFrame([(1, "is green " + "the " * 200_000 + "apple")], "doc_id long, text string")
    assert len(docs.select(spotsigs.spot_signatures(F.col("text"))).first()[0]) == 1


def test_pipeline_runs_whole(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, sf_dir).columns == [*docs.columns, "shard", "slot"]


def test_few_labels_keep_good_documents(spark, sf_dir):
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    kept = quality.keep_good(docs, labels).join(labels, "doc_id").groupBy("quality").count()
    shares = {r["quality"]: r["count"] / labels.where(F.col("quality") == r["quality"]).count() for r in kept.collect()}
    assert shares[1] > 0.9 and shares.get(0, 0) < 0.5
    assert quality.keep_good(docs, labels.limit(0)).count() == docs.count()


def test_partly_quoted_benchmark_items(spark):
    item = sentence(60, 80)[:300]
    half = item[140:].replace(item[200:203], "#", 1)
    docs = spark.createDataFrame([(1, f"{sentence(61)} | {item[:250]} | {sentence(62)}"), (2, f"{sentence(63)} | {half}"),
                                  (3, f"{sentence(64)} {item[:60]} {sentence(65)}")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = {r["doc_id"]: r for r in decontamination.benchmark_passages(docs, benchmark).collect()}
    start = len(sentence(61)) + 3
    assert set(found) == {1, 2} and found[1][1:] == (1, start, start + 250, 0) and 0 < found[2]["edits"] <= 3
    assert [r["doc_id"] for r in decontamination.without_benchmark(docs, benchmark).collect()] == [3]


def test_languages_that_have_only_long_texts(spark):
    def words(letters, seed, n):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))

    docs = spark.createDataFrame([(i, words("abcdefg", i, 100), "short") for i in range(20)]
                                 + [(i, words("mnopqrs", i, 6_000), "long") for i in range(20, 30)],
                                 "doc_id long, text string, lang string")
    found = docs.select("lang", language.learn_languages(docs).predict(F.col("text"))["lang"].alias("found"))
    assert found.where("lang = found").count() == 30


def test_rare_tokens_depend_on_their_context(spark):
    """Words left_i and right_i are equally common, and right_i always follows left_i."""
    def pairs(shift):
        left, right = F.concat(F.lit("left"), F.col("id") % 1600), F.concat(F.lit("right"), (F.col("id") + shift) % 1600)
        return F.concat_ws(" ", left, right).alias("text")

    training = spark.range(0, 1600 * 40, 1, 2).select(pairs(0))
    docs = spark.range(1600).select("id", pairs(0), F.lit(0).alias("shift")).union(
        spark.range(1600).select("id", pairs(7), F.lit(7).alias("shift")))
    vocabulary = scoring.Vocabulary.of(scoring.count_tokens(training))
    rare = {i for i in range(1600) if vocabulary.look_up(scoring.tokens(f"right{i}"))[0][0] == scoring.RARE}
    found = {(r["id"], r["shift"]): r["score"] for r in scoring.score_texts(docs, training).collect()}
    gains = [found[i, 0] - found[i, 7] for i in rare if (i + 7) % 1600 in rare]
    assert len(gains) > 500 and sum(gains) / len(gains) > 0.1


def test_weights_learn_from_every_text(spark):
    for text in ("one", "two", "three"):
        docs = spark.createDataFrame([(text,)], "text string")
        assert scoring.train(docs, scoring.Vocabulary.of(scoring.count_tokens(docs))).any()


def test_links_just_above_the_limit(spark):
    """184 of 216 shingles are shared, but only 0.789 of the minima agree."""
    words = [f"w696x{i}" for i in range(204)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:188] + [f"v{i}" for i in range(16)]))],
                                 "doc_id long, text string")
    assert {r["component_id"] for r in neardup.near_duplicates(docs).collect()} == {1}
