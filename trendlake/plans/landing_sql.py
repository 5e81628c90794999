"""Cross-check SQL (DuckDB dialect) for the landing, publishing and round-trip jobs
whose results SQL can state, over the views ``trending_rows`` and
``landing_files``."""

from __future__ import annotations

from trendlake.plans import analytics_sql as A
from trendlake.plans.cleaning_sql import CLEAN_ROWS_SQL
from trendlake.plans.reports_sql import CATEGORY_NAMES_SQL
from trendlake.schema import CSV_COLUMNS

LAND_RAW_FILES_SQL = """
SELECT kind, count(*) AS files FROM (
  SELECT CASE WHEN suffix(path, '.csv') THEN 'video' WHEN suffix(path, '.json') THEN 'category' END AS kind
  FROM landing_files
) WHERE kind IS NOT NULL GROUP BY kind
"""

PARSE_LANDED_CATEGORIES_SQL = """
WITH docs AS (
  SELECT regexp_extract(path, '([^/]*)_category_id\\.json$', 1) AS region, decode(content) AS doc
  FROM landing_files WHERE suffix(path, '_category_id.json')
),
items AS (
  SELECT region, unnest(from_json(doc, '{"items": [{"id": "VARCHAR", "snippet": {"title": "VARCHAR", "assignable": "BOOLEAN"}}]}').items) AS item
  FROM docs WHERE json_valid(doc)
)
SELECT region, item.id AS id, item.snippet.title AS title, item.snippet.assignable AS assignable FROM items
"""

STAGING_CSV_ROUND_TRIP_SQL = f"""
SELECT source_file, video_id, trending_date, nullif(title, '') AS title, channel_title, category_id,
       publish_time, views, likes, dislikes, comment_count, nullif(description, '') AS description
FROM ({CLEAN_ROWS_SQL})
"""

TABLE_ROUND_TRIP_SQL = (
    "SELECT source_file, CAST(timezone('UTC', loaded_at) AS TIMESTAMP) AS loaded_at, "
    + ", ".join(CSV_COLUMNS) + " FROM trending_rows"
)

PUBLISH_TO_DATABASE_SQL = A.CHANNEL_STATISTICS_SQL

_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql})) AS row_count"
    for name, sql in (
        ("top_videos_by_views", A.TOP_VIDEOS_BY_VIEWS_SQL),
        ("channel_statistics", A.CHANNEL_STATISTICS_SQL),
        ("category_performance", A.CATEGORY_PERFORMANCE_SQL),
        ("trending_patterns", A.TRENDING_PATTERNS_SQL),
        ("high_engagement_videos", A.HIGH_ENGAGEMENT_VIDEOS_SQL),
    )
)

PUBLISH_ANALYTICS_SQL = f"SELECT table_name, row_count, 'ok' AS status FROM ({_COUNTS})"

# The dashboard star without its surrogate keys, which are free.
DASHBOARD_STAR_SQL = f"""
WITH f AS (
  SELECT substr(source_file, 1, 2) AS region, video_id, trending_date, min(channel_title) AS channel_title,
         min(category_id) AS category_id, max(views) AS views, max(likes) AS likes, max(dislikes) AS dislikes,
         max(comment_count) AS comment_count
  FROM ({CLEAN_ROWS_SQL}) GROUP BY 1, 2, 3)
SELECT f.region, video_id, trending_date, channel_title, f.category_id, category_title, views, likes, dislikes, comment_count
FROM f LEFT JOIN ({CATEGORY_NAMES_SQL}) n ON n.region = f.region AND n.category_id = f.category_id
"""
