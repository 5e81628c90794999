"""File and database sinks and scans for staging and analytics tables.

Staging is partitioned by ``source_file``: one folder per landed file, so a
re-delivered file replaces exactly its own folder and the row-count audit can
prune to a file. Analytics tables are plain folders, replaced on every write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from trendlake.functions.text import region_of

# Options that make a CSV file round-trip every value: doubled-quote escapes,
# no trimming of leading or trailing padding, newlines inside quoted fields,
# and microsecond timestamps with their offset.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the folder at ``path`` with the rows of ``df`` in format ``fmt``."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS)
    writer.save(path)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet",
               schema: T.StructType | None = None) -> DataFrame:
    """Read the folder at ``path`` in format ``fmt``, with ``schema`` if given."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_staging(df: DataFrame, path: str, fmt: str = "parquet", only_files: bool = False,
                  emptied: DataFrame | None = None) -> None:
    """Write clean rows as staging, one partition folder per ``source_file``.

    By default the whole staging folder is replaced, so files that were removed
    or rejected since the last run leave no rows behind. With ``only_files`` the
    write replaces only the partitions of the source files present in ``df`` and
    leaves every other file's partition untouched (a re-delivery). The files
    named in ``emptied`` (a ``source_file`` column and optionally others that describe
    the delivery) get a partition holding a single marker row with a null
    ``video_id``, which staging readers skip: a re-delivered file that yields no
    rows then leaves no stale rows behind, and the marker still records which
    delivery was staged last.
    """
    if emptied is not None:
        keep = emptied.columns
        markers = emptied.dropDuplicates(["source_file"])
        for f in df.schema.fields:
            if f.name not in keep:
                markers = markers.withColumn(f.name, F.lit(None).cast(f.dataType))
        df = df.unionByName(markers.select(*df.columns))
    # Group each file's rows into few tasks before the partitioned write, so a
    # partition folder gets a few files rather than one per upstream task;
    # adaptive execution splits a very large file's rows over several tasks.
    writer = (
        df.hint("rebalance", "source_file").write.mode("overwrite")
        .format(fmt)
        .partitionBy("source_file")
        .option("partitionOverwriteMode", "dynamic" if only_files else "static")
    )
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS)
    writer.save(path)


def read_staging(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                 with_markers: bool = False) -> DataFrame:
    """Read staging back as one typed table; ``source_file`` comes from the folders.
    Emptied-file markers are skipped unless ``with_markers``."""
    reader = (
        spark.read.format(fmt)
        .schema(schema)
        .option("basePath", path)
    )
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
    rows = reader.load(path).select(*schema.fieldNames())
    # Clean rows always carry a video id; rows without one are emptied-file markers.
    return rows if with_markers else rows.where(F.col("video_id").isNotNull())


def read_inferred_staging(spark: SparkSession, path: str, columns: tuple[str, ...]) -> DataFrame:
    """Read some columns of CSV staging without declared types: each column takes the
    narrowest type that all its values fit, and text if it has none. Whole numbers beyond
    64 bits count as doubles."""
    reader = spark.read.options(**CSV_OPTIONS).option("inferSchema", "true")
    try:
        rows = reader.option("basePath", path).csv(path)
    except AnalysisException as e:
        if e.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        # Staging without rows has no files.
        rows = spark.createDataFrame([], ", ".join(f"{c} string" for c in columns))
    return rows.select(*[
        F.col(c).cast("double").alias(c) if isinstance(rows.schema[c].dataType, T.DecimalType) else c
        for c in columns
    ])


def column_types(df: DataFrame) -> DataFrame:
    """Per column of ``df``: its name, its type and how many values are not null."""
    columns = [F.struct(F.lit(name).alias("column_name"), F.lit(kind).alias("data_type"),
                        F.count(name).alias("filled")) for name, kind in df.dtypes]
    return df.agg(F.array(*columns).alias("columns")).select(F.inline("columns"))


def compact_staging(spark: SparkSession, staging_dir: str, path: str, schema: T.StructType) -> DataFrame:
    """Rewrite staging, one folder per source file, as a table with one folder per region
    and trending month, each holding few files, and read it back. Staging stays as it is."""
    month = {
        "region": region_of(F.col("source_file")), "year": F.year("trending_date"),
        "month": F.month("trending_date"),
    }
    rows = read_staging(spark, staging_dir, schema).withColumns(month)
    (rows.hint("rebalance", *month).write.mode("overwrite").partitionBy(*month).parquet(path))
    table = spark.read.schema(rows.schema).parquet(path)
    return table.select(*month, *schema.fieldNames())


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Replace a database table with the rows of ``df``.

    Unless the properties say otherwise, at most 16 tasks write at once (one
    connection each) in batches of 10,000 rows, so a large table does not open
    a connection per partition."""
    props = {"numPartitions": "16", "batchsize": "10000", **dict(properties or {})}
    df.write.jdbc(url=url, table=table, mode="overwrite", properties=props)


def read_jdbc(spark: SparkSession, url: str, table: str,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read a database table; predicates are evaluated by Spark, not the database,
    so text columns stored as large objects still compare correctly."""
    props = dict(properties or {})
    props.setdefault("pushDownPredicate", "false")
    return spark.read.jdbc(url=url, table=table, properties=props)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether the folder holds a completely written table: Spark's file commit
    protocol writes the ``_SUCCESS`` marker only after every file is in place."""
    try:
        spark.read.format("binaryFile").load(f"{path.rstrip('/')}/_SUCCESS")
    except AnalysisException:
        return False
    return True


def read_complete_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a table folder only if it was completely written; a folder left by an
    interrupted write is refused rather than read as if whole."""
    if not is_complete(spark, path):
        raise FileNotFoundError(f"{path} is not a completely written table")
    return read_table(spark, path, fmt)
