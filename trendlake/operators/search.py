"""Ranked text search over videos, answered from a stored index.

The index is two Parquet tables. ``postings`` has a row for each word of each video, sorted by
word, so that a search reads only the row groups that hold its words. ``totals`` has the number
of videos and their mean length. Scores are BM25 with the usual constants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.functions.text import words

#: Saturation of repeated words, and how far long texts are marked down.
K1, B = 1.2, 0.75

DEFAULT_PHRASES = ("official music video", "CAT dog", "größte city tour", "예고편")


def video_texts(clean: DataFrame) -> DataFrame:
    """One text per video: its title and description on its latest day, the least of each."""
    latest = clean.groupBy("video_id", "trending_date").agg(F.min("title").alias("t"), F.min("description").alias("d"))
    return latest.groupBy("video_id").agg(F.max_by(F.struct("t", "d"), "trending_date").alias("x")).select(
        "video_id", F.concat_ws(" ", "x.t", "x.d").alias("text"))


def write_index(texts: DataFrame, index_dir: str, key: str = "video_id") -> None:
    """Index ``texts`` (``key``, ``text``), replacing what ``index_dir`` holds."""
    root = index_dir.rstrip("/")
    found = texts.select(key, F.transform(words(F.col("text")), F.lower).alias("words")).withColumn("length", F.size("words"))
    postings = found.select(key, "length", F.explode("words").alias("word")).groupBy("word", key, "length").agg(
        F.count("*").alias("count"))
    # Ranges end within a very common word too, since the key takes part in the order.
    postings.repartitionByRange("word", key).sortWithinPartitions("word", key).write.mode("overwrite").parquet(f"{root}/postings")
    found.agg(F.count("*").alias("texts"), F.avg("length").alias("mean_length")).write.mode("overwrite").parquet(f"{root}/totals")


def search(spark: SparkSession, index_dir: str, phrases: tuple[str, ...] = DEFAULT_PHRASES, top: int = 20,
           key: str = "video_id") -> DataFrame:
    """The ``top`` texts for each phrase by score, best first, ties by key. A text need not hold
    all words of a phrase; repeated words, their order and case don't matter."""
    root = index_dir.rstrip("/")
    totals = spark.read.parquet(f"{root}/totals").first()
    asked = spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string").select(
        "phrase", F.explode(F.array_distinct(F.transform(words(F.col("phrase")), F.lower))).alias("word"))
    wanted = [r["word"] for r in asked.select("word").distinct().collect()]
    postings = spark.read.parquet(f"{root}/postings").where(F.col("word").isin(wanted))
    spread = postings.groupBy("word").agg(F.count("*").alias("n"))  # one row for each word asked for
    rarity = F.log(1 + (totals["texts"] - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weighted = asked.join(spread, "word").select("phrase", "word", rarity.alias("rarity"))
    length = K1 * (1 - B + B * F.col("length") / F.lit(totals["mean_length"]))
    score = F.sum(F.col("rarity") * (K1 + 1) * F.col("count") / (F.col("count") + length))
    scored = postings.join(F.broadcast(weighted), "word").groupBy("phrase", key).agg(F.round(score, 6).alias("score"))
    best = Window.partitionBy("phrase").orderBy(F.col("score").desc(), key)
    return scored.where("score > 0").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "phrase", "rank", key, "score")
