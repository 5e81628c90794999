"""Cross-check SQL (DuckDB dialect) for the analytics tables and dashboard queries.

Each statement reads the view ``trending_rows`` through ``CLEAN_ROWS_SQL`` and
restates one table; the tests compare it with the DataFrame code.
"""

from __future__ import annotations

from trendlake.plans.cleaning_sql import CLEAN_ROWS_SQL

_CLEAN = f"WITH clean AS ({CLEAN_ROWS_SQL})"

TOP_VIDEOS_BY_VIEWS_SQL = f"""{_CLEAN}
SELECT video_id, nullif(title, '') AS title, channel_title, views, likes, dislikes, comment_count
FROM clean
ORDER BY views DESC NULLS LAST, nullif(title, '') ASC NULLS LAST, channel_title ASC NULLS LAST,
         video_id ASC NULLS LAST, likes ASC NULLS LAST, dislikes ASC NULLS LAST,
         comment_count ASC NULLS LAST
LIMIT 1000
"""

CHANNEL_STATISTICS_SQL = f"""{_CLEAN}
SELECT channel_title, count(video_id) AS total_videos, avg(views) AS avg_views,
       CAST(sum(views) AS BIGINT) AS total_views, avg(likes) AS avg_likes,
       avg(comment_count) AS avg_comments
FROM clean GROUP BY channel_title
ORDER BY total_views DESC NULLS LAST, channel_title ASC NULLS LAST
"""

CATEGORY_PERFORMANCE_SQL = f"""{_CLEAN}
SELECT category_id, count(video_id) AS video_count, avg(views) AS avg_views,
       avg(likes) AS avg_likes, avg(dislikes) AS avg_dislikes
FROM clean GROUP BY category_id
ORDER BY avg_views DESC NULLS LAST, category_id ASC NULLS LAST
"""

TRENDING_PATTERNS_SQL = f"""{_CLEAN}
SELECT CAST(year(trending_date) AS INTEGER) AS year, CAST(month(trending_date) AS INTEGER) AS month,
       count(video_id) AS trending_count, avg(views) AS avg_views
FROM clean GROUP BY 1, 2 ORDER BY 1, 2
"""

HIGH_ENGAGEMENT_VIDEOS_SQL = f"""{_CLEAN}
SELECT video_id, title, channel_title, views, engagement_rate FROM (
  SELECT video_id, nullif(title, '') AS title, channel_title, views,
         CAST(likes + dislikes + comment_count AS DOUBLE) / nullif(views, 0) * 100 AS engagement_rate
  FROM clean
)
ORDER BY engagement_rate DESC NULLS LAST, title ASC NULLS LAST, channel_title ASC NULLS LAST,
         video_id ASC NULLS LAST, views ASC NULLS LAST
LIMIT 1000
"""

TOP_CHANNELS_SQL = f"""{_CLEAN}
SELECT channel_title, CAST(sum(views) AS BIGINT) AS total_views
FROM clean GROUP BY channel_title
ORDER BY total_views DESC NULLS LAST, channel_title ASC NULLS LAST
LIMIT 10
"""

CATEGORY_RANKING_SQL = f"""{_CLEAN}
SELECT category_id, avg(views) AS avg_views, avg(likes) AS avg_likes
FROM clean GROUP BY category_id
ORDER BY avg_views DESC NULLS LAST, category_id ASC NULLS LAST
"""

MONTHLY_TREND_SQL = f"""{_CLEAN}
SELECT CAST(year(trending_date) AS INTEGER) AS year, CAST(month(trending_date) AS INTEGER) AS month,
       count(video_id) AS trending_count
FROM clean GROUP BY 1, 2 ORDER BY 1, 2
"""
