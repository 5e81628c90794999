"""Tags, title words and description links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.functions.tags import tag_array
from trendlake.functions.text import WHITESPACE, case_fold, words
from trendlake.operators.regions import top_per_group

_WS_CLASS = "".join(f"\\x{{{ord(c):x}}}" for c in WHITESPACE)
# A link: a whitespace-delimited run that starts with http:// or https://.
LINK_PATTERN = f"(?<![^{_WS_CLASS}])(?i:https?://)[^{_WS_CLASS}]*"
# The host: after '//' up to the next '/', '?', '#', ':' or the end.
HOST_PATTERN = r"^[^:]*://([^/?#:]*)"


def row_tags(clean: DataFrame) -> DataFrame:
    """One row per (clean row, distinct tag of that row)."""
    return clean.select(
        "video_id", "category_id", F.explode(tag_array(F.col("tags"))).alias("tag")
    )


def tag_frequency(clean: DataFrame) -> DataFrame:
    """Per normalized tag: distinct videos and clean rows carrying it."""
    return row_tags(clean).groupBy("tag").agg(
        F.countDistinct("video_id").alias("videos"), F.count(F.lit(1)).alias("row_count")
    )


def top_tags_per_category(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k tags with the most distinct videos in each category."""
    counts = (
        row_tags(clean)
        .where(F.col("category_id").isNotNull())
        .groupBy("category_id", "tag")
        .agg(F.countDistinct("video_id").alias("videos"))
    )
    return top_per_group(
        counts, ["category_id"], [F.col("videos").desc(), F.col("tag").asc()], k
    ).select("category_id", "rank", "tag", "videos")


def tag_cooccurrence_pairs(clean: DataFrame, min_videos: int = 5) -> DataFrame:
    """Pairs of tags carried together by at least ``min_videos`` distinct videos.

    A tag carried by fewer than ``min_videos`` videos cannot be in any reported
    pair, so such tags are removed before pairs are formed. Pairs leave a video's
    sorted tags one by one, so a video with thousands of tags needs no array of them."""
    video_tags = row_tags(clean).select("video_id", "tag").distinct()
    common = video_tags.groupBy("tag").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") >= min_videos
    )
    kept = video_tags.join(common.select("tag"), "tag", "left_semi")
    sets = kept.groupBy("video_id").agg(F.array_sort(F.collect_list("tag")).alias("tags"))
    firsts = sets.select("tags", F.posexplode("tags").alias("place", "tag_a"))
    later = F.slice("tags", F.col("place") + 2, F.size("tags"))
    pairs = firsts.select("tag_a", F.explode(later).alias("tag_b"))
    return (
        pairs.groupBy("tag_a", "tag_b")
        .agg(F.count(F.lit(1)).alias("videos"))
        .where(F.col("videos") >= min_videos)
    )


def title_keyword_search(clean: DataFrame, word: str = "live") -> DataFrame:
    """Distinct (video, title) pairs whose title has the word, ignoring case.

    Both sides are case-folded, and only whole words match: 'lively' is not 'live'."""
    target = case_fold(F.lit(word))
    return (
        clean.where(F.array_contains(F.transform(words(F.col("title")), case_fold), target))
        .select("video_id", "title")
        .distinct()
    )


def description_link_hosts(clean: DataFrame) -> DataFrame:
    """Per linked host: link occurrences over all clean rows and distinct videos."""
    links = clean.select(
        "video_id",
        F.explode(F.regexp_extract_all("description", F.lit(LINK_PATTERN), 0)).alias("link"),
    )
    hosts = links.select(
        "video_id", F.lower(F.regexp_extract("link", HOST_PATTERN, 1)).alias("host")
    )
    return hosts.groupBy("host").agg(
        F.count(F.lit(1)).alias("links"), F.countDistinct("video_id").alias("videos")
    )
