"""A star schema for dashboards: daily trending facts with dimensions of videos, channels and
categories.

Videos and channels get a key when they first appear and keep it. Each load adds its own new
dimension rows and its own facts; facts of the same region, video and day are merged when read,
so late rows update earlier facts and a repeated load changes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.text import region_of
from trendlake.schema import COUNTER_COLUMNS
from trendlake.streaming.state import PartialTable

DIMENSIONS = {"video": "video_id", "channel": "channel_title"}


def _facts(root: str) -> PartialTable:
    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy("region", "video_key", "trending_date").agg(
            F.min("channel").alias("channel"), F.min("category_id").alias("category_id"),
            *[F.max(c).alias(c) for c in COUNTER_COLUMNS])

    return PartialTable(f"{root.rstrip('/')}/facts", merge)


def dimension(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The dimension ``video`` or ``channel`` (its key and name), or None before the first load."""
    try:
        return spark.read.parquet(f"{root.rstrip('/')}/{name}").drop("load")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _add_members(rows: DataFrame, root: str, name: str, load: int) -> DataFrame:
    """Give the members of ``rows`` that have no key yet one above all keys given so far."""
    spark, column, key = rows.sparkSession, DIMENSIONS[name], f"{name}_key"
    members = rows.select(column).where(F.col(column).isNotNull()).distinct()
    known, after = dimension(spark, root, name), 0
    if known is not None:
        members = members.join(known, column, "left_anti")
        after = (known.agg(F.max(key)).first()[0] or 0) + 1
    path = f"{root.rstrip('/')}/{name}/load={load}"
    # Added to what an interrupted run of this load has left, whose keys may be in use.
    members.select((F.monotonically_increasing_id() + after).alias(key), column).write.mode("append").parquet(path)
    return dimension(spark, root, name)


def load_star(clean: DataFrame, categories: DataFrame, root: str, load: int) -> None:
    """Load clean rows into the star below ``root``. ``load`` numbers the loads from 0; repeating
    one replaces its facts. ``categories`` (region, category_id, category_title) are replaced whole."""
    rows = clean.select(region_of(F.col("source_file")).alias("region"), "video_id", "trending_date", "channel_title",
                        "category_id", *COUNTER_COLUMNS)
    videos, channels = (_add_members(rows, root, name, load) for name in DIMENSIONS)
    categories.write.mode("overwrite").parquet(f"{root.rstrip('/')}/category")
    daily = rows.groupBy("region", "video_id", "trending_date").agg(
        F.min("channel_title").alias("channel_title"), F.min("category_id").alias("category_id"),
        *[F.max(c).alias(c) for c in COUNTER_COLUMNS])
    # The title goes along with its key, since the least title decides when facts are merged.
    keyed = daily.join(videos, "video_id").join(channels, "channel_title", "left").select(
        "region", "video_key", "trending_date",
        F.when(F.col("channel_key").isNotNull(), F.struct("channel_title", "channel_key")).alias("channel"),
        "category_id", *COUNTER_COLUMNS)
    _facts(root).add(keyed, load)


def read_star(spark: SparkSession, root: str) -> DataFrame:
    """The facts with the names that their keys stand for."""
    categories = spark.read.parquet(f"{root.rstrip('/')}/category")
    facts = _facts(root).read(spark)
    return facts.join(dimension(spark, root, "video"), "video_key").join(categories, ["region", "category_id"], "left").select(
        "region", "video_id", "trending_date", "video_key", F.col("channel.channel_key").alias("channel_key"),
        F.col("channel.channel_title").alias("channel_title"), "category_id", "category_title", *COUNTER_COLUMNS)
