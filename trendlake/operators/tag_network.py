"""Tags as a network: misspelt ones beside common ones, and those that connect others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.functions.tags import tag_array
from trendlake.session import stored

#: Up to this many tags (16 bytes each) are sent to all tasks with their scores.
BROADCAST_TAGS = 1_000_000


def video_tags(clean: DataFrame) -> DataFrame:
    """Each tag of each video once."""
    return clean.select("video_id", F.explode(tag_array(F.col("tags"))).alias("tag")).distinct()


def tag_spelling_suggestions(clean: DataFrame) -> DataFrame:
    """Tags that are one typing error away from a tag with more videos, with the most common
    such tag (ties: the least). An error is a character inserted, deleted or replaced, or two
    neighbours swapped.

    Every kind of error is an equality: one tag without a character equals the other tag, or
    the other without its character in the same place, or one tag with two characters swapped
    equals the other. So candidates meet in groupings and joins on exact keys, and each group
    needs its most common tag only. The joins are merge joins: a small file of tags has many
    times its size in candidates, too many to send to every task."""
    tags = stored(video_tags(clean).groupBy("tag").agg(F.count("*").alias("videos")), "tag-counts")
    ranked = F.struct((-F.col("videos")).alias("order"), F.col("tag").alias("tag"))
    length = F.length("tag")

    def cut(start, size=None):
        return F.substring("tag", start, length if size is None else size)

    gaps = tags.where(length > 0).select("tag", "videos", F.explode(F.sequence(F.lit(1), length)).alias("place")).withColumn(
        "rest", F.concat(cut(F.lit(1), F.col("place") - 1), cut(F.col("place") + 1)))
    top = gaps.groupBy("place", "rest").agg(F.min(ranked).alias("best"), F.count("*").alias("n")).where("n > 1")
    replaced = gaps.join(top.hint("merge"), ["place", "rest"]).select("tag", "videos", "best")

    known = tags.select(F.col("tag").alias("other"), F.col("videos").alias("other_videos")).hint("merge")
    shorter = gaps.join(known, F.col("rest") == F.col("other"))
    deleted = shorter.select("tag", "videos", F.struct((-F.col("other_videos")).alias("order"), F.col("other").alias("tag")).alias("best"))
    inserted = shorter.select(F.col("other").alias("tag"), F.col("other_videos").alias("videos"), ranked.alias("best"))

    swapped = tags.where(length > 1).select("tag", "videos", F.explode(F.sequence(F.lit(1), length - 1)).alias("place")).select(
        "tag", "videos", F.concat(cut(F.lit(1), F.col("place") - 1), cut(F.col("place") + 1, F.lit(1)), cut("place", F.lit(1)),
                                  cut(F.col("place") + 2)).alias("other")).where("tag <> other")
    swaps = swapped.join(known, "other").select(
        "tag", "videos", F.struct((-F.col("other_videos")).alias("order"), F.col("other").alias("tag")).alias("best"))

    close = replaced.unionByName(deleted).unionByName(inserted).unionByName(swaps).where(-F.col("best.order") > F.col("videos"))
    return close.groupBy("tag", "videos").agg(F.min("best").alias("best")).select(
        "tag", "videos", F.col("best.tag").alias("suggestion"), (-F.col("best.order")).alias("suggestion_videos"))


def tag_centrality(clean: DataFrame, damping: float = 0.85, tolerance: float = 1e-5, max_rounds: int = 200) -> DataFrame:
    """PageRank of tags, linked with a weight of the number of videos that carry both.

    Links are never built. What a tag gets through a video is the sum over the video's tags
    less its own share, so a round is one sum per video and one per tag, and a video with many
    tags costs no more than they are. Tags that share no video with another all have the same
    score, which has a closed form. The others are found by Chebyshev iteration, which needs
    about a third of the plain rounds, until no score changes by more than ``tolerance``."""
    tags = stored(video_tags(clean).withColumn("id", F.xxhash64("tag")), "video-tags")
    # Videos with one tag link nothing.
    sizes = tags.groupBy("video_id").agg(F.count("*").alias("size")).where("size > 1")
    carried = stored(tags.select("video_id", "id").join(sizes, "video_id"), "linking-tags")
    strengths = stored(carried.groupBy("id").agg(F.sum(F.col("size") - 1).cast("double").alias("strength")), "tag-strengths")
    names = stored(tags.select("id", "tag").distinct(), "tag-names")
    total, linked = names.count(), strengths.count()
    base = (1 - damping) / (total - damping * (total - linked)) if total else 0.0

    def small(scores: DataFrame) -> DataFrame:
        return F.broadcast(scores) if linked <= BROADCAST_TAGS else scores

    scores = strengths.withColumns({"score": F.lit(1.0 / max(total, 1)), "before": F.lit(0.0)})
    factor = 1.0
    for step in range(max_rounds if linked else 0):
        share = carried.join(small(scores.select("id", (F.col("score") / F.col("strength")).alias("share"))), "id")
        by_video = share.groupBy("video_id").agg(F.sum("share").alias("sum"))
        received = share.join(by_video, "video_id").groupBy("id").agg(F.sum(F.col("sum") - F.col("share")).alias("received"))
        factor = 1.0 if step == 0 else 1 / (1 - damping ** 2 * factor / (2 if step == 1 else 4))
        plain = base + damping * F.col("received")
        scores = stored(scores.join(received, "id").select(
            "id", "strength", (factor * (plain - F.col("before")) + F.col("before")).alias("score"),
            F.col("score").alias("before"), F.abs(plain / F.col("score") - 1).alias("change")), "tag-scores")
        if scores.agg(F.max("change")).first()[0] < tolerance:
            break
    return names.join(scores.select("id", "score"), "id", "left").select("tag", F.coalesce("score", F.lit(base)).alias("score"))
