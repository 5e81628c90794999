"""Distinct videos over any span of months, from small stored summaries of each day.

A summary is a sketch: it estimates how many different videos it has seen, and the sketches of
several days or regions combine into the one of all of them. The rows are read once; any span
is then answered from the summaries, of which there is one per region and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.functions.dates import month_start
from trendlake.functions.text import region_of

#: Sketches have 2**14 registers: a standard error of 0.8% in at most 16 KB.
SKETCH_BITS = 14

ALL_REGIONS = "ALL"


def write_daily_summaries(clean: DataFrame, summary_dir: str) -> None:
    """Write a sketch of the videos of each region and trending day."""
    clean.groupBy(region_of(F.col("source_file")).alias("region"), "trending_date").agg(
        F.hll_sketch_agg("video_id", F.lit(SKETCH_BITS)).alias("videos")).write.mode("overwrite").parquet(summary_dir)


def distinct_videos_by_period(spark: SparkSession, summary_dir: str) -> DataFrame:
    """Estimated distinct videos of each region, and of all together ('ALL'), for each span
    between two months in which it has rows, both included."""
    days = spark.read.parquet(summary_dir).withColumn("month", month_start(F.col("trending_date")))
    regions = F.explode(F.array(F.col("region"), F.lit(ALL_REGIONS))).alias("region")
    months = days.select(regions, "month", "videos").groupBy("region", "month").agg(F.hll_union_agg("videos").alias("videos"))
    starts = months.select("region", F.col("month").alias("from_month"))
    # From each first month on, one more month joins the union at a time.
    grown = Window.partitionBy("region", "from_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return starts.join(months, "region").where("from_month <= month").select(
        "region", "from_month", F.col("month").alias("to_month"),
        F.hll_sketch_estimate(F.hll_union_agg("videos").over(grown)).cast("double").alias("est_videos"))
