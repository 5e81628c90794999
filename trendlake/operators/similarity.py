"""Near-duplicate titles by MinHash locality-sensitive hashing, scored exactly.

Videos with identical word sets are merged first, so a title reused by many
videos is hashed once and goes by its least video id from then on. Each distinct
word set gets ``BANDS * ROWS`` MinHash values computed in place with higher-order
functions (no per-word explosion); sets that agree on every value of at least one
band become candidates, and each candidate pair is then scored with the exact
Jaccard index. With 30 bands of 8 rows, a pair of similarity 0.8 becomes a
candidate with probability 0.996, a pair of similarity 0.5 with probability 0.11
and one of 0.3 with 0.002, so titles that merely share common words rarely
become candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.functions.text import words
from trendlake.operators.components import connected_components
from trendlake.session import stored

MIN_WORDS = 4
BANDS = 30
ROWS = 8

# Groups above this many members are compared block by block, each block in its own task.
BLOCK = 2000


def title_word_sets(clean: DataFrame) -> DataFrame:
    """Per video: the distinct lower-cased words of its least clean title, for
    videos with at least ``MIN_WORDS`` of them."""
    titles = clean.groupBy("video_id").agg(F.min("title").alias("title"))
    return titles.select(
        "video_id",
        F.array_sort(F.array_distinct(F.transform(words(F.col("title")), F.lower))).alias("words"),
    ).where(F.size("words") >= MIN_WORDS)


def pairs_within(members: DataFrame, group: str, item: str, block: int = BLOCK) -> DataFrame:
    """Pairs (a, b) of items of one group with a < b, once for each group that holds both.

    A large group is dealt into blocks: each item stands once on the left, in its own
    block, and meets every block on the right, so no task holds the whole group's pairs."""
    sizes = members.groupBy(group).agg(F.count("*").alias("_n")).where("_n > 1")
    sized = members.join(sizes, group).select(
        group, item, F.ceil(F.col("_n") / block).cast("int").alias("_blocks"))
    left = sized.select(group, F.col(item).alias("a"),
                        F.pmod(F.xxhash64(item), "_blocks").cast("int").alias("_block"))
    right = sized.select(group, F.col(item).alias("b"),
                         F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_block"))
    return left.join(right, [group, "_block"]).where("a < b").select("a", "b")


def distinct_word_sets(videos: DataFrame) -> DataFrame:
    """Per distinct word set of ``title_word_sets``: its words and least video id."""
    return videos.groupBy("words").agg(F.min("video_id").alias("set_id"))


def similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs of different word sets (set_a < set_b) with a Jaccard index of at least
    ``threshold``, and that index as ``similarity``."""
    signature = F.transform(
        F.sequence(F.lit(1), F.lit(BANDS * ROWS)),
        lambda i: F.array_min(F.transform(F.col("words"), lambda w: F.xxhash64(w, i))),
    )
    buckets = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda b: F.xxhash64(b, F.slice(F.col("signature"), b * ROWS + 1, ROWS)),
    )
    members = sets.select("set_id", signature.alias("signature")).select(
        "set_id", F.explode(buckets).alias("bucket"))
    candidates = pairs_within(stored(members, "title-buckets"), "bucket", "set_id").distinct()

    a = sets.select(F.col("set_id").alias("a"), F.col("words").alias("words_a"))
    b = sets.select(F.col("set_id").alias("b"), F.col("words").alias("words_b"))
    shared = F.size(F.array_intersect("words_a", "words_b"))
    return (
        candidates.join(a, "a").join(b, "b")
        .select(F.col("a").alias("set_a"), F.col("b").alias("set_b"),
                (shared / (F.size("words_a") + F.size("words_b") - shared)).alias("similarity"))
        .where(F.col("similarity") >= threshold)
    )


def _videos_and_sets(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each video's set id, and the distinct word sets."""
    videos = stored(title_word_sets(clean), "title-words")
    sets = stored(distinct_word_sets(videos), "title-sets")
    return stored(videos.join(sets, "words").select("video_id", "set_id"), "title-members"), sets


def near_duplicate_titles(clean: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Pairs of different videos (video_a < video_b) whose title word sets have a
    Jaccard index of at least ``threshold``, with that exact index."""
    members, sets = _videos_and_sets(clean)
    a = members.select(F.col("set_id").alias("set_a"), F.col("video_id").alias("a"))
    b = members.select(F.col("set_id").alias("set_b"), F.col("video_id").alias("b"))
    across = similar_sets(sets, threshold).join(a, "set_a").join(b, "set_b")
    alike = pairs_within(members, "set_id", "video_id").withColumn("similarity", F.lit(1.0))
    return across.select("a", "b", "similarity").unionByName(alike).select(
        F.least("a", "b").alias("video_a"), F.greatest("a", "b").alias("video_b"), "similarity")


def reupload_families(clean: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Videos in groups of at least two that near-duplicate titles connect, directly or
    through others: the group's least video id as ``family``, its number of ``videos`` and
    the ``original``, the member uploaded first (ties: the least video id)."""
    members, sets = _videos_and_sets(clean)
    links = similar_sets(sets, threshold).select(F.col("set_a").alias("u"), F.col("set_b").alias("v"))
    roots = connected_components(links).withColumnRenamed("node", "set_id")
    uploads = clean.groupBy("video_id").agg(F.min("publish_time").alias("published"))
    placed = stored(
        members.join(roots, "set_id", "left").join(uploads, "video_id")
        .select("video_id", F.coalesce("root", "set_id").alias("family"), "published"),
        "title-families",
    )
    families = placed.groupBy("family").agg(
        F.count("*").alias("videos"),
        F.min(F.struct("published", "video_id"))["video_id"].alias("original"),
    ).where("videos > 1")
    return placed.join(families, "family").select("video_id", "family", "videos", "original")
