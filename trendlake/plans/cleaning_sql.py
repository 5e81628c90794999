"""Cross-check SQL (DuckDB dialect) for the cleaning steps, over a view ``trending_rows``.

These statements restate, independently of the DataFrame code, what each cleaning
step returns; the tests run both and compare. ``CLEAN_ROWS_SQL`` is the whole
cleaning and is the input of every analytics statement.
"""

from __future__ import annotations

from trendlake.functions.text import NULL_TOKENS, WHITESPACE
from trendlake.schema import CSV_COLUMNS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def _strip(expr: str) -> str:
    return f"trim({expr}, (SELECT ws FROM _ws))"


_WS_CTE = "_ws AS (SELECT " + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + " AS ws)"

# Raw rows with null tokens replaced by nulls.
NORMALIZED_ROWS_SQL = (
    "SELECT source_file, loaded_at, "
    + ", ".join(f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}" for c in CSV_COLUMNS)
    + " FROM trending_rows"
)

_TRENDING_DAY = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{2}\\.[0-9]{1,2}\\.[0-9]{1,2}') THEN "
    "try_cast(printf('%04d-%02d-%02d', "
    "CASE WHEN CAST(split_part({c}, '.', 1) AS INTEGER) < 69 "
    "THEN 2000 + CAST(split_part({c}, '.', 1) AS INTEGER) "
    "ELSE 1900 + CAST(split_part({c}, '.', 1) AS INTEGER) END, "
    "CAST(split_part({c}, '.', 3) AS INTEGER), CAST(split_part({c}, '.', 2) AS INTEGER)) AS DATE) END"
)

_PT = "([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}:[0-9]{2})?"
_PUBLISH_TS = (
    "CASE WHEN regexp_full_match({c}, '" + _PT + "') "
    "AND coalesce(try_cast(nullif(regexp_extract({c}, '" + _PT + "', 2), '') AS INTEGER), 0) <= 23 "
    "AND coalesce(try_cast(nullif(regexp_extract({c}, '" + _PT + "', 3), '') AS INTEGER), 0) <= 59 "
    "AND coalesce(try_cast(nullif(regexp_extract({c}, '" + _PT + "', 4), '') AS INTEGER), 0) <= 59 "
    "THEN timezone('UTC', try_cast("
    "regexp_extract({c}, '" + _PT + "', 1) || ' ' || "
    "coalesce(nullif(regexp_extract({c}, '" + _PT + "', 2), ''), '00') || ':' || "
    "coalesce(nullif(regexp_extract({c}, '" + _PT + "', 3), ''), '00') || ':' || "
    "coalesce(nullif(regexp_extract({c}, '" + _PT + "', 4), ''), '00') || "
    "regexp_extract({c}, '" + _PT + "', 5) || "
    "replace(coalesce(nullif(regexp_extract({c}, '" + _PT + "', 6), ''), '+00:00'), 'Z', '+00:00') "
    "AS TIMESTAMPTZ)) END"
)

_INT = "' *([+-]?[0-9]+)(\\.0*)? *'"


def trending_day_sql(c: str) -> str:
    """SQL expression parsing yy.dd.mm text in column ``c`` to a date."""
    return _TRENDING_DAY.replace("{c}", c)


def publish_ts_sql(c: str) -> str:
    """SQL expression parsing ISO upload-time text in column ``c`` to a UTC timestamp."""
    return _PUBLISH_TS.replace("{c}", c)


def integer_sql(c: str, type_name: str = "BIGINT") -> str:
    """SQL expression typing whole-number text in column ``c``."""
    return (f"CASE WHEN regexp_full_match({c}, {_INT}) "
            f"THEN try_cast(regexp_extract({c}, {_INT}, 1) AS {type_name}) END")


# The clean rows: the input of every analytics statement.
CLEAN_ROWS_SQL = f"""
WITH {_WS_CTE},
n AS ({NORMALIZED_ROWS_SQL}),
d AS (SELECT DISTINCT * FROM n),
r AS (SELECT * FROM d WHERE video_id IS NOT NULL AND title IS NOT NULL),
p AS (
  SELECT *, {trending_day_sql('trending_date')} AS t_day, {publish_ts_sql('publish_time')} AS p_ts
  FROM r
)
SELECT source_file, CAST(timezone('UTC', loaded_at) AS TIMESTAMP) AS loaded_at, video_id,
       t_day AS trending_date, {_strip('title')} AS title, channel_title,
       {integer_sql('category_id', 'INTEGER')} AS category_id, p_ts AS publish_time, tags,
       {integer_sql('views')} AS views, {integer_sql('likes')} AS likes,
       {integer_sql('dislikes')} AS dislikes, {integer_sql('comment_count')} AS comment_count,
       thumbnail_link, comments_disabled, ratings_disabled, video_error_or_removed,
       {_strip("coalesce(description, '')")} AS description
FROM p
WHERE t_day IS NOT NULL AND p_ts IS NOT NULL
"""

CLEAN_TRENDING_ROWS_SQL = CLEAN_ROWS_SQL

NORMALIZE_NULL_TOKENS_SQL = (
    f"SELECT source_file, CAST(timezone('UTC', loaded_at) AS TIMESTAMP) AS loaded_at, "
    + ", ".join(CSV_COLUMNS) + f" FROM ({NORMALIZED_ROWS_SQL})"
)

DEDUPE_WITHIN_FILE_SQL = (
    "SELECT DISTINCT source_file, CAST(timezone('UTC', loaded_at) AS TIMESTAMP) AS loaded_at, "
    + ", ".join(CSV_COLUMNS) + " FROM trending_rows"
)

DROP_MISSING_REQUIRED_SQL = f"""
SELECT source_file, video_id, title, trending_date, publish_time, views
FROM ({NORMALIZED_ROWS_SQL})
WHERE video_id IS NOT NULL AND title IS NOT NULL
"""

PARSE_TRENDING_DATE_SQL = f"""
SELECT source_file, video_id, trending_date, {trending_day_sql('trending_date')} AS trending_day
FROM trending_rows
"""

PARSE_PUBLISH_TIME_SQL = f"""
SELECT source_file, video_id, publish_time, {publish_ts_sql('publish_time')} AS publish_ts
FROM trending_rows
"""

PARSE_COUNTERS_SQL = f"""
SELECT source_file, video_id, {integer_sql('category_id', 'INTEGER')} AS category_id,
       {integer_sql('views')} AS views, {integer_sql('likes')} AS likes,
       {integer_sql('dislikes')} AS dislikes, {integer_sql('comment_count')} AS comment_count
FROM ({NORMALIZED_ROWS_SQL})
"""

DROP_INVALID_DATES_SQL = f"""
SELECT source_file, video_id, trending_day, publish_ts FROM (
  SELECT source_file, video_id, {trending_day_sql('trending_date')} AS trending_day,
         {publish_ts_sql('publish_time')} AS publish_ts
  FROM ({NORMALIZED_ROWS_SQL})
) WHERE trending_day IS NOT NULL AND publish_ts IS NOT NULL
"""

STRIP_TITLE_SQL = f"""
WITH {_WS_CTE}
SELECT source_file, video_id, title, {_strip('title')} AS title_clean FROM trending_rows
"""

FILL_STRIP_DESCRIPTION_SQL = f"""
WITH {_WS_CTE}
SELECT source_file, video_id, {_strip("coalesce(description, '')")} AS description_clean
FROM ({NORMALIZED_ROWS_SQL})
"""
