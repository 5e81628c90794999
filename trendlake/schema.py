"""Column names and types of raw and clean trending rows."""

from __future__ import annotations

from pyspark.sql import types as T

# The sixteen columns of a landed video CSV file, in their usual order.
CSV_COLUMNS = (
    "video_id", "trending_date", "title", "channel_title", "category_id",
    "publish_time", "tags", "views", "likes", "dislikes", "comment_count",
    "thumbnail_link", "comments_disabled", "ratings_disabled",
    "video_error_or_removed", "description",
)

# Columns a file must carry for cleaning to accept it.
REQUIRED_COLUMNS = ("video_id", "title", "trending_date", "publish_time")

COUNTER_COLUMNS = ("views", "likes", "dislikes", "comment_count")

# Raw rows: every CSV field as text, plus the file lineage columns.
RAW_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("loaded_at", T.TimestampType())]
    + [T.StructField(c, T.StringType()) for c in CSV_COLUMNS]
)

_CLEAN_TYPES = {
    "trending_date": T.DateType(),
    "category_id": T.IntegerType(),
    "publish_time": T.TimestampType(),
    "views": T.LongType(),
    "likes": T.LongType(),
    "dislikes": T.LongType(),
    "comment_count": T.LongType(),
}

# Clean (staging) rows: the raw columns with dates, times and counters typed.
CLEAN_SCHEMA = T.StructType(
    [T.StructField(f.name, _CLEAN_TYPES.get(f.name, f.dataType)) for f in RAW_SCHEMA.fields]
)

CLEAN_COLUMNS = tuple(f.name for f in CLEAN_SCHEMA.fields)
