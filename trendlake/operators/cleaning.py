"""Cleaning of raw trending rows into typed staging rows.

The steps run in a fixed order, and the order is part of the result:

1. null tokens become nulls (``normalize_null_tokens``);
2. exact copies within one source file collapse to one row (``dedupe_within_file``);
3. rows without a video id or title are dropped (``drop_missing_required``);
4. trending date and upload time are parsed, and rows where either fails are
   dropped (``drop_invalid_dates``);
5. titles are stripped, descriptions filled and stripped, counters typed.

Deduplication runs before trimming, so two rows that differ only in title
padding both survive and end up identical; copies in different files all stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.functions.dates import parse_publish_time, parse_trending_date
from trendlake.functions.numbers import parse_integer
from trendlake.functions.text import NULL_TOKENS, fill_and_strip, strip_ws
from trendlake.schema import CLEAN_COLUMNS, COUNTER_COLUMNS


def normalize_null_tokens(df: DataFrame, tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Replace null tokens with nulls in every string column; other columns pass."""
    return df.select(
        [
            F.when(~F.col(f.name).isin(*tokens), F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def dedupe_within_file(df: DataFrame) -> DataFrame:
    """Keep one row of each group of rows equal in every column, nulls equal.

    ``source_file`` is one of the columns, so copies in different files stay.
    The aggregation is partial on the map side, so a row copied many times is
    collapsed before the shuffle.
    """
    return df.dropDuplicates()


def drop_missing_required(df: DataFrame, columns: tuple[str, ...] = ("video_id", "title")) -> DataFrame:
    """Drop rows where any of ``columns`` is null; blank titles stay."""
    return df.dropna(subset=list(columns))


def with_parsed_dates(df: DataFrame, extra_formats: tuple[str, ...] = ()) -> DataFrame:
    """Replace trending_date and publish_time text with a date and a timestamp.

    ``extra_formats`` are further upload-time formats, tried after ISO-8601."""
    return df.withColumns(
        {
            "trending_date": parse_trending_date(F.col("trending_date")),
            "publish_time": parse_publish_time(F.col("publish_time"), extra_formats),
        }
    )


def drop_invalid_dates(df: DataFrame) -> DataFrame:
    """Keep rows whose parsed trending_date and publish_time are both present."""
    return df.where(F.col("trending_date").isNotNull() & F.col("publish_time").isNotNull())


def type_counters(df: DataFrame) -> DataFrame:
    """Counters become 64-bit integers and category_id a 32-bit integer."""
    typed = {c: parse_integer(F.col(c), "bigint") for c in COUNTER_COLUMNS}
    typed["category_id"] = parse_integer(F.col("category_id"), "int")
    return df.withColumns(typed)


def strip_text(df: DataFrame) -> DataFrame:
    """Strip titles; fill missing descriptions with '' and strip them."""
    return df.withColumns(
        {"title": strip_ws(F.col("title")), "description": fill_and_strip(F.col("description"))}
    )


def clean(raw: DataFrame, row_key: str | None = None, extra_formats: tuple[str, ...] = (),
          keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw trending rows to clean rows, with the columns of ``CLEAN_SCHEMA``.

    With ``row_key``, a column of that name is added holding a 64-bit hash of the
    row's raw values after deduplication: a stable identity for each clean row,
    since no two rows of one file share all raw values. ``extra_formats`` are further
    upload-time formats, tried after ISO-8601. Columns named in ``keep``, which must be the
    same in all rows of a file, are passed on.
    """
    deduped = raw.transform(normalize_null_tokens).transform(dedupe_within_file)
    extra = list(keep)
    if row_key:
        # The null mask keeps rows that differ only in which field is null apart.
        mask = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in raw.columns])
        deduped = deduped.withColumn(row_key, F.xxhash64(mask, *[F.col(c) for c in raw.columns]))
        extra.append(row_key)
    return (
        deduped
        .transform(drop_missing_required)
        .transform(with_parsed_dates, extra_formats)
        .transform(drop_invalid_dates)
        .transform(strip_text)
        .transform(type_counters)
        .select(*CLEAN_COLUMNS, *extra)
    )


def clean_columns(raw: DataFrame, columns: tuple[str, ...],
                  extra_formats: tuple[str, ...] = ()) -> DataFrame:
    """Some columns of the clean rows, one row for each row of ``clean``.

    Copies within a file are recognised by a 128-bit hash of the whole raw row, so the
    shuffle that removes them carries the hash and the named columns only. Rows are dropped
    ahead of it, which changes nothing: equal rows all stay or all go."""
    rows = normalize_null_tokens(raw)
    # Hashes skip nulls, so the nulls' places are hashed too.
    nulls = [F.isnull(c) for c in raw.columns]
    marked = rows.withColumns({
        f"_hash{seed}": F.xxhash64(F.lit(seed), *nulls, *[F.col(c) for c in raw.columns]) for seed in (1, 2)
    })
    return (
        marked
        .transform(drop_missing_required)
        .transform(with_parsed_dates, extra_formats)
        .transform(drop_invalid_dates)
        .transform(strip_text)
        .transform(type_counters)
        .select(F.col("source_file").alias("_file"), "_hash1", "_hash2", *columns)
        .distinct()
        .select(*columns)
    )
