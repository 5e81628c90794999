"""Models trained with Spark MLlib: channel clusters, a category classifier and a
next-day views forecaster. Features are built with DataFrame aggregations and the
estimators train on the executors; nothing is collected to the driver."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, IndexToString, StandardScaler, StringIndexer, \
    VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.tags import tag_array
from trendlake.functions.text import words
from trendlake.operators.videos import daily_view_gain, main_category
from trendlake.session import stored

CUTOFF = dt.date(2020, 9, 1)


def channel_engagement_profile(clean: DataFrame) -> DataFrame:
    """Per channel: rows, log10 of average views, and like, dislike and comment
    rates per view over rows with all counters present and views above zero."""
    rows = clean.where(
        F.col("channel_title").isNotNull()
        & (F.col("views") > 0)
        & F.col("likes").isNotNull() & F.col("dislikes").isNotNull()
        & F.col("comment_count").isNotNull()
    )
    sums = rows.groupBy("channel_title").agg(
        F.count(F.lit(1)).alias("rows"),
        F.try_sum("views").alias("v"), F.try_sum("likes").alias("l"),
        F.try_sum("dislikes").alias("d"), F.try_sum("comment_count").alias("c"),
    )
    return sums.select(
        "channel_title", "rows",
        F.log10(F.col("v") / F.col("rows")).alias("log_avg_views"),
        (F.col("l") / F.col("v")).alias("like_rate"),
        (F.col("d") / F.col("v")).alias("dislike_rate"),
        (F.col("c") / F.col("v")).alias("comment_rate"),
    )


def channel_engagement_clusters(clean: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Channels grouped into ``k`` clusters of similar engagement profile with
    k-means (k-means|| start, Lloyd iterations) on standardized features."""
    profile = channel_engagement_profile(clean)
    feats = ["log_avg_views", "like_rate", "dislike_rate", "comment_rate"]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=feats, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=40),
    ]).fit(profile)
    return model.transform(profile).select(
        "channel_title", F.col("cluster").cast("int").alias("cluster"), "rows", *feats
    )


def video_category_examples(clean: DataFrame) -> DataFrame:
    """Per video: its label (most frequent non-null category, ties to the smallest),
    its first trending day, its channel (the least channel title on its rows) and
    the distinct word and tag tokens of all its titles and tags."""
    label = main_category(clean, "video_id").withColumnRenamed("main_category", "label")
    tokens = clean.select(
        "video_id",
        F.concat(
            F.transform(words(F.lower("title")), lambda w: F.concat(F.lit("word="), w)),
            F.transform(tag_array(F.col("tags")), lambda t: F.concat(F.lit("tag="), t)),
        ).alias("tokens"),
    ).select("video_id", F.explode("tokens").alias("token")).distinct()
    docs = tokens.groupBy("video_id").agg(F.collect_list("token").alias("tokens"))
    videos = clean.groupBy("video_id").agg(
        F.min("trending_date").alias("first_day"), F.min("channel_title").alias("channel")
    )
    return (
        videos.join(docs, "video_id", "left")
        .withColumn("tokens", F.coalesce("tokens", F.array().cast("array<string>")))
        .join(label, "video_id", "left")
    )


def category_classifier(clean: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Predict the category of videos first trending on or after ``cutoff`` from
    what was learned on videos first trending before it.

    Two learned parts, the first that applies wins: the category a channel's
    training videos most often have (a channel usually keeps to one or two
    categories), and, for channels without training videos, a multinomial naive
    Bayes model over hashed title-word and tag tokens. The label never enters
    the features of a predicted video."""
    # Each part of the training reads the examples again, so they are made once and kept.
    examples = stored(video_category_examples(clean), "category-examples")
    known = examples.where(F.col("label").isNotNull())
    train = known.where(F.col("first_day") < F.lit(cutoff))
    test = known.where(F.col("first_day") >= F.lit(cutoff)).drop("label")
    if train.isEmpty():
        # Nothing to learn from: no video can be predicted.
        return clean.sparkSession.createDataFrame([], "video_id string, predicted_category int")

    by_channel = (
        train.where(F.col("channel").isNotNull())
        .groupBy("channel", "label")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("channel")
        .agg(F.min(F.struct(F.negative("n").alias("n"), F.col("label").alias("l")))["l"]
             .alias("channel_guess"))
    )
    text = Pipeline(stages=[
        StringIndexer(inputCol="label_text", outputCol="y"),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 16),
        IDF(inputCol="tf", outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="y", smoothing=1.0, modelType="multinomial"),
    ]).fit(train.withColumn("label_text", F.col("label").cast("string")))
    # The model predicts label indices; map them back to category ids.
    to_label = IndexToString(inputCol="prediction", outputCol="text_guess",
                             labels=text.stages[0].labels)
    guessed = to_label.transform(text.transform(test)).select("video_id", "channel", "text_guess")
    return guessed.join(by_channel, "channel", "left").select(
        "video_id",
        F.coalesce(F.col("channel_guess"), F.col("text_guess").cast("int")).alias("predicted_category"),
    )


FORECAST_FEATURES = ("log_prev", "log_ratio1", "log_ratio2", "log_gain1", "day_index", "gap2")


def forecast_examples(clean: DataFrame) -> DataFrame:
    """Next-day examples: days with positive views whose previous trending day was
    the calendar day before, with features from the same region and video's
    earlier trending days only."""
    daily = daily_view_gain(clean)
    w = Window.partitionBy("region", "video_id").orderBy("trending_date")
    p1, p2, p3 = (F.lag("views", i).over(w) for i in (1, 2, 3))
    d2 = F.lag("trending_date", 2).over(w)
    first = F.first("trending_date").over(w)

    def safe_log(c: F.Column) -> F.Column:
        return F.log(F.greatest(c, F.lit(1)).cast("double"))

    hist = daily.select(
        "region", "video_id", "trending_date", "views", "days_since_prev",
        p1.alias("prev_views"),
        safe_log(p1).alias("log_prev"),
        F.coalesce(safe_log(p1) - safe_log(p2), F.lit(0.0)).alias("log_ratio1"),
        F.coalesce(safe_log(p2) - safe_log(p3), F.lit(0.0)).alias("log_ratio2"),
        F.coalesce(F.log1p(F.greatest(p1 - p2, F.lit(0)).cast("double")), F.lit(0.0)).alias("log_gain1"),
        F.datediff("trending_date", first).cast("double").alias("day_index"),
        F.coalesce(F.datediff(F.lag("trending_date", 1).over(w), d2), F.lit(0)).cast("double").alias("gap2"),
    )
    return hist.where(
        (F.col("views") > 0) & (F.col("days_since_prev") == 1) & (F.col("prev_views") > 0)
    )


def next_day_views_forecast(clean: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Forecast views on a video's next trending day from its earlier days, with a
    gradient-boosted model of the log growth over the previous day's views,
    trained on days before ``cutoff`` and applied from ``cutoff`` on."""
    examples = forecast_examples(clean).withColumn(
        "target", F.log(F.col("views").cast("double")) - F.col("log_prev")
    )
    train = examples.where(F.col("trending_date") < F.lit(cutoff))
    if train.isEmpty():
        return clean.sparkSession.createDataFrame(
            [], "region string, video_id string, trending_date date, predicted_views double")
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(FORECAST_FEATURES), outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="target", maxIter=40, maxDepth=4,
                     seed=11, lossType="absolute"),
    ]).fit(train)
    scored = model.transform(examples.where(F.col("trending_date") >= F.lit(cutoff)))
    return scored.select(
        "region", "video_id", "trending_date",
        F.exp(F.col("log_prev") + F.col("prediction")).alias("predicted_views"),
    )
