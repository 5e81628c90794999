"""Cross-check SQL (DuckDB dialect) for the exact reports, over the views
``trending_rows`` and ``category_docs``.

Every statement restates one report independently of the DataFrame code; the
tests run both and compare. Reports whose result is approximate or learned
(sketches, samples, similarity search, models) have no statement here.
"""

from __future__ import annotations

from trendlake.functions.text import WHITESPACE
from trendlake.plans.cleaning_sql import CLEAN_ROWS_SQL, NORMALIZED_ROWS_SQL, integer_sql, \
    publish_ts_sql, trending_day_sql

_WS_CHARS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)
_CLEAN = f"""WITH clean AS ({CLEAN_ROWS_SQL}),
r AS (SELECT *, substr(source_file, 1, 2) AS region FROM clean)"""
_FLAG = "coalesce(lower(trim({c}, " + _WS_CHARS + ")) = 'true', false)"


def _flag(c: str) -> str:
    return _FLAG.replace("{c}", c)


VIDEO_DIMENSION_SQL = f"""{_CLEAN},
l AS (SELECT video_id, max(trending_date) AS last_day, min(publish_time) AS published,
             CAST(count(DISTINCT region) AS INTEGER) AS regions
      FROM r GROUP BY video_id)
SELECT l.video_id, l.last_day, min(r.title) AS title, min(r.channel_title) AS channel_title,
       min(r.category_id) AS category_id, l.published, l.regions
FROM l JOIN r ON r.video_id = l.video_id AND r.trending_date = l.last_day
GROUP BY l.video_id, l.last_day, l.published, l.regions
"""

CHANNEL_DIMENSION_SQL = f"""{_CLEAN},
c AS (SELECT channel_title, min(trending_date) AS first_day, max(trending_date) AS last_day,
             count(DISTINCT video_id) AS videos
      FROM clean WHERE channel_title IS NOT NULL GROUP BY channel_title),
m AS (SELECT channel_title, category_id, count(*) AS n FROM clean
      WHERE channel_title IS NOT NULL AND category_id IS NOT NULL GROUP BY 1, 2),
b AS (SELECT channel_title, category_id FROM (
        SELECT *, row_number() OVER (PARTITION BY channel_title ORDER BY n DESC, category_id) AS rn
        FROM m) WHERE rn = 1)
SELECT c.channel_title, c.first_day, c.last_day, c.videos, b.category_id AS main_category
FROM c LEFT JOIN b ON b.channel_title = c.channel_title
"""

LATEST_VIDEO_SNAPSHOT_SQL = f"""{_CLEAN},
l AS (SELECT region, video_id, max(trending_date) AS last_day FROM r GROUP BY 1, 2),
d AS (SELECT r.* FROM r JOIN l ON r.region = l.region AND r.video_id = l.video_id
      AND r.trending_date = l.last_day),
pick AS (SELECT region, video_id, title, channel_title FROM (
    SELECT *, row_number() OVER (PARTITION BY region, video_id
        ORDER BY title DESC, (channel_title IS NOT NULL) DESC, channel_title DESC) AS rn FROM d)
    WHERE rn = 1),
agg AS (SELECT region, video_id, max(trending_date) AS last_day, max(views) AS views,
               max(likes) AS likes, max(dislikes) AS dislikes, max(comment_count) AS comment_count
        FROM d GROUP BY 1, 2)
SELECT agg.region, agg.video_id, agg.last_day, pick.title, pick.channel_title,
       agg.views, agg.likes, agg.dislikes, agg.comment_count
FROM agg JOIN pick ON agg.region = pick.region AND agg.video_id = pick.video_id
"""

DAILY_VIEW_GAIN_SQL = f"""{_CLEAN},
d AS (SELECT region, video_id, trending_date, max(views) AS views FROM r GROUP BY 1, 2, 3)
SELECT region, video_id, trending_date, views,
       lag(trending_date) OVER w AS prev_day,
       views - lag(views) OVER w AS gain,
       CAST(trending_date - lag(trending_date) OVER w AS INTEGER) AS days_since_prev
FROM d WINDOW w AS (PARTITION BY region, video_id ORDER BY trending_date)
"""

TRENDING_RUNS_SQL = f"""{_CLEAN}
SELECT region, video_id, min(trending_date) AS first_day, max(trending_date) AS last_day,
       CAST(count(DISTINCT trending_date) AS INTEGER) AS trending_days, count(*) AS row_count
FROM r GROUP BY 1, 2
"""

LONGEST_TRENDING_STREAK_SQL = f"""{_CLEAN},
d AS (SELECT DISTINCT region, video_id, trending_date FROM r),
i AS (SELECT *, trending_date - CAST(row_number() OVER (PARTITION BY region, video_id
             ORDER BY trending_date) AS INTEGER) AS anchor FROM d),
runs AS (SELECT region, video_id, anchor, CAST(count(*) AS INTEGER) AS len,
                min(trending_date) AS start FROM i GROUP BY 1, 2, 3),
ranked AS (SELECT *, row_number() OVER (PARTITION BY region, video_id ORDER BY len DESC, start) AS rn,
                  CAST(count(*) OVER (PARTITION BY region, video_id) AS INTEGER) AS streaks FROM runs)
SELECT region, video_id, len AS longest_streak, start AS streak_start, streaks
FROM ranked WHERE rn = 1
"""

TIME_TO_TREND_SQL = f"""{_CLEAN}
SELECT region, video_id, min(publish_time) AS published, min(trending_date) AS first_day,
       CAST(min(trending_date) - CAST(min(publish_time) AS DATE) AS INTEGER) AS days_to_trend
FROM r GROUP BY 1, 2
"""

TITLE_CHANGE_HISTORY_SQL = f"""{_CLEAN},
d AS (SELECT video_id, trending_date, min(title) AS title FROM clean GROUP BY 1, 2),
f AS (SELECT *, lag(title) OVER (PARTITION BY video_id ORDER BY trending_date) AS pt FROM d),
s AS (SELECT video_id, trending_date, title FROM f WHERE pt IS NULL OR pt <> title)
SELECT video_id, CAST(row_number() OVER w AS INTEGER) AS version, title,
       trending_date AS valid_from, CAST(lead(trending_date) OVER w - INTERVAL 1 DAY AS DATE) AS valid_to
FROM s WINDOW w AS (PARTITION BY video_id ORDER BY trending_date)
"""

CHANNEL_MONTHLY_GROWTH_SQL = f"""{_CLEAN},
m AS (SELECT channel_title, CAST(year(trending_date) AS INTEGER) AS year,
             CAST(month(trending_date) AS INTEGER) AS month, CAST(sum(views) AS BIGINT) AS month_views
      FROM clean WHERE channel_title IS NOT NULL GROUP BY 1, 2, 3)
SELECT a.channel_title, a.year, a.month, a.month_views, a.month_views - b.month_views AS change
FROM m a LEFT JOIN m b ON a.channel_title = b.channel_title
  AND b.year * 12 + b.month = a.year * 12 + a.month - 1
"""

MONTHLY_NEW_CHANNELS_SQL = f"""{_CLEAN},
f AS (SELECT channel_title, min(trending_date) AS d FROM clean
      WHERE channel_title IS NOT NULL GROUP BY 1)
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, count(*) AS new_channels
FROM f GROUP BY 1, 2 ORDER BY 1, 2
"""

REMOVED_VIDEOS_REPORT_SQL = f"""{_CLEAN},
g AS (SELECT region, video_id, bool_or({_flag('video_error_or_removed')}) AS any_flag,
             CAST(count(DISTINCT CASE WHEN {_flag('video_error_or_removed')} THEN trending_date END)
                  AS INTEGER) AS flagged_days,
             max(trending_date) AS last_day
      FROM r GROUP BY 1, 2)
SELECT g.region, g.video_id, g.flagged_days, g.last_day,
       (SELECT max(views) FROM r WHERE r.region = g.region AND r.video_id = g.video_id
          AND r.trending_date = g.last_day) AS last_views
FROM g WHERE any_flag
"""

DAILY_REGION_CHART_SQL = f"""{_CLEAN},
p AS (SELECT region, trending_date, video_id, max(views) AS views FROM r
      WHERE views IS NOT NULL GROUP BY 1, 2, 3),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY region, trending_date
              ORDER BY views DESC, video_id) AS INTEGER) AS position FROM p)
SELECT region, trending_date, position, video_id, views FROM k WHERE position <= 10
"""

TOP_VIDEOS_PER_REGION_SQL = f"""{_CLEAN},
p AS (SELECT region, video_id, max(views) AS max_views FROM r WHERE views IS NOT NULL GROUP BY 1, 2),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY region ORDER BY max_views DESC, video_id)
              AS INTEGER) AS rank FROM p)
SELECT region, rank, video_id, max_views FROM k WHERE rank <= 10
"""

TOP_ENGAGEMENT_PER_CATEGORY_SQL = f"""{_CLEAN},
e AS (SELECT category_id, video_id,
             CAST(likes + dislikes + comment_count AS DOUBLE) / nullif(views, 0) * 100 AS rate
      FROM clean),
p AS (SELECT category_id, video_id, max(rate) AS best_rate FROM e
      WHERE category_id IS NOT NULL AND rate IS NOT NULL GROUP BY 1, 2),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY category_id ORDER BY best_rate DESC, video_id)
              AS INTEGER) AS rank FROM p)
SELECT category_id, rank, video_id, best_rate FROM k WHERE rank <= 10
"""

REGION_CATEGORY_VIEWS_PIVOT_SQL = f"""{_CLEAN}
SELECT category_id,
""" + ",\n".join(
    f"  CAST(sum(CASE WHEN region = '{g}' THEN views END) AS BIGINT) AS views_{g.lower()}"
    for g in ("US", "GB", "CA", "DE", "FR", "IN", "JP", "KR", "MX", "RU")
) + """
FROM r WHERE region IN ('US', 'GB', 'CA', 'DE', 'FR', 'IN', 'JP', 'KR', 'MX', 'RU')
GROUP BY category_id
"""

CATEGORY_NAMES_SQL = """
WITH items AS (
  SELECT region, unnest(items) AS item, generate_subscripts(items, 1) AS pos FROM category_docs
),
typed AS (
  SELECT region, try_cast(item.id AS INTEGER) AS category_id, pos,
         trim(item.snippet.title) AS category_title, item.snippet.assignable AS assignable
  FROM items WHERE regexp_full_match(item.id, '[+-]?[0-9]+')
)
SELECT region, category_id, category_title, assignable FROM (
  SELECT *, row_number() OVER (PARTITION BY region, category_id ORDER BY pos) AS rn
  FROM typed WHERE category_id IS NOT NULL
) WHERE rn = 1
"""

CATEGORY_PERFORMANCE_NAMED_SQL = f"""{_CLEAN},
names AS ({CATEGORY_NAMES_SQL}),
p AS (SELECT region, category_id, count(*) AS video_count, avg(views) AS avg_views FROM r GROUP BY 1, 2)
SELECT p.region, p.category_id, names.category_title, p.video_count, p.avg_views
FROM p LEFT JOIN names ON names.region = p.region AND names.category_id = p.category_id
"""

CROSS_REGION_VIDEOS_SQL = f"""{_CLEAN}
SELECT video_id, CAST(count(DISTINCT region) AS INTEGER) AS region_count,
       list_sort(list(DISTINCT region)) AS regions,
       min(trending_date) AS first_day, max(trending_date) AS last_day
FROM r GROUP BY video_id
"""

REGION_OVERLAP_PAIRS_SQL = f"""{_CLEAN},
vr AS (SELECT DISTINCT video_id, region FROM r)
SELECT a.region AS region_a, b.region AS region_b, count(*) AS shared_videos
FROM vr a JOIN vr b ON a.video_id = b.video_id AND a.region < b.region
GROUP BY 1, 2
"""

VIEWS_ROLLUP_REGION_CATEGORY_MONTH_SQL = f"""{_CLEAN},
m AS (SELECT region, category_id, CAST(date_trunc('month', trending_date) AS DATE) AS month, views FROM r)
SELECT CAST(3 - bit_count(CAST(GROUPING(region, category_id, month) AS INTEGER)) AS INTEGER) AS level,
       region, category_id, month, count(*) AS row_count, CAST(sum(views) AS BIGINT) AS total_views
FROM m GROUP BY ROLLUP (region, category_id, month)
"""

CHANNEL_CATEGORY_MIX_SQL = f"""{_CLEAN},
c AS (SELECT channel_title, category_id, count(*) AS row_count FROM clean GROUP BY 1, 2)
SELECT channel_title, category_id, row_count,
       row_count / sum(row_count) OVER (PARTITION BY channel_title) AS share
FROM c
"""

PUBLISH_HOUR_PROFILE_SQL = f"""{_CLEAN},
p AS (SELECT DISTINCT video_id, publish_time FROM clean)
SELECT CAST(isodow(publish_time) AS INTEGER) AS weekday, CAST(hour(publish_time) AS INTEGER) AS hour,
       count(*) AS videos
FROM p GROUP BY 1, 2
"""

BEST_PUBLISH_HOUR_PER_CATEGORY_SQL = f"""{_CLEAN},
v AS (SELECT category_id, video_id, max(views) AS peak, min(publish_time) AS fp FROM clean
      WHERE category_id IS NOT NULL AND views IS NOT NULL GROUP BY 1, 2),
h AS (SELECT category_id, CAST(hour(fp) AS INTEGER) AS hour, avg(peak) AS avg_peak, count(*) AS videos
      FROM v GROUP BY 1, 2)
SELECT category_id, hour, avg_peak, videos FROM (
  SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY avg_peak DESC, hour) AS rn FROM h
) WHERE rn = 1
"""

DISABLED_FEATURES_SHARE_SQL = f"""{_CLEAN}
SELECT category_id, count(*) AS row_count,
       avg(CASE WHEN {_flag('comments_disabled')} THEN 1.0 ELSE 0.0 END) AS comments_off,
       avg(CASE WHEN {_flag('ratings_disabled')} THEN 1.0 ELSE 0.0 END) AS ratings_off,
       avg(CASE WHEN {_flag('video_error_or_removed')} THEN 1.0 ELSE 0.0 END) AS removed
FROM clean GROUP BY category_id
"""

CHANNEL_LIKE_RATIO_SQL = f"""{_CLEAN},
s AS (SELECT channel_title, CAST(sum(likes) AS BIGINT) AS likes, CAST(sum(dislikes) AS BIGINT) AS dislikes
      FROM clean WHERE likes IS NOT NULL AND dislikes IS NOT NULL GROUP BY 1)
SELECT channel_title, likes, dislikes,
       CAST(likes AS DOUBLE) / nullif(likes + dislikes, 0) AS like_ratio
FROM s
"""

VIEW_OUTLIERS_BY_CATEGORY_SQL = f"""{_CLEAN},
p AS (SELECT category_id, video_id, max(views) AS peak FROM clean
      WHERE category_id IS NOT NULL AND views IS NOT NULL GROUP BY 1, 2),
s AS (SELECT category_id, avg(peak) AS mean, stddev_pop(peak) AS sd FROM p GROUP BY 1)
SELECT category_id, video_id, peak, z FROM (
  SELECT p.category_id, p.video_id, p.peak, (p.peak - s.mean) / s.sd AS z
  FROM p JOIN s USING (category_id) WHERE s.sd > 0
) WHERE z > 3
"""

_ROW_TAGS = f"""rt AS (
  SELECT DISTINCT rid, video_id, category_id, tag FROM (
    SELECT rid, video_id, category_id,
           lower(trim(trim(unnest(string_split(tags, '|')), '"'), {_WS_CHARS})) AS tag
    FROM (SELECT row_number() OVER () AS rid, * FROM clean WHERE tags IS NOT NULL)
  ) WHERE tag <> '' AND tag <> '[none]'
)"""

TAG_FREQUENCY_SQL = f"""{_CLEAN}, {_ROW_TAGS}
SELECT tag, count(DISTINCT video_id) AS videos, count(*) AS row_count FROM rt GROUP BY tag
"""

TOP_TAGS_PER_CATEGORY_SQL = f"""{_CLEAN}, {_ROW_TAGS},
c AS (SELECT category_id, tag, count(DISTINCT video_id) AS videos FROM rt
      WHERE category_id IS NOT NULL GROUP BY 1, 2),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY category_id ORDER BY videos DESC, tag)
              AS INTEGER) AS rank FROM c)
SELECT category_id, rank, tag, videos FROM k WHERE rank <= 10
"""

TAG_COOCCURRENCE_PAIRS_SQL = f"""{_CLEAN}, {_ROW_TAGS},
vt AS (SELECT DISTINCT video_id, tag FROM rt)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS videos
FROM vt a JOIN vt b ON a.video_id = b.video_id AND a.tag < b.tag
GROUP BY 1, 2 HAVING count(*) >= 5
"""

TITLE_KEYWORD_SEARCH_SQL = f"""{_CLEAN}
SELECT DISTINCT video_id, title FROM clean
WHERE list_contains(list_transform(regexp_extract_all(title, '[\\p{{L}}\\p{{Nd}}]+'), lambda w: lower(upper(w))), 'live')
"""

DESCRIPTION_LINK_HOSTS_SQL = f"""{_CLEAN},
t AS (SELECT video_id, unnest(string_split_regex(description, '[' || {_WS_CHARS} || ']+')) AS tok
      FROM clean),
l AS (SELECT video_id, lower(regexp_extract(tok, '^[^:]*://([^/?#:]*)', 1)) AS host FROM t
      WHERE regexp_matches(tok, '^(?i)https?://'))
SELECT host, count(*) AS links, count(DISTINCT video_id) AS videos FROM l GROUP BY host
"""

EXACT_MEDIAN_VIEWS_BY_CATEGORY_SQL = f"""{_CLEAN}
SELECT category_id, count(views) AS n, CAST(median(views) AS DOUBLE) AS median_views
FROM clean WHERE views IS NOT NULL GROUP BY category_id
"""

ROW_COUNT_AUDIT_SQL = f"""{_CLEAN},
l AS (SELECT source_file, count(*) AS rows_loaded FROM trending_rows GROUP BY 1),
k AS (SELECT source_file, count(*) AS rows_kept FROM clean GROUP BY 1)
SELECT l.source_file, l.rows_loaded, coalesce(k.rows_kept, 0) AS rows_kept
FROM l LEFT JOIN k USING (source_file)
"""

LATE_ROWS_REPORT_SQL = f"""{_CLEAN},
g AS (SELECT source_file, CAST(loaded_at AS DATE) - trending_date AS lag FROM clean)
SELECT source_file, count(*) FILTER (WHERE lag > 14) AS late_rows, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM g GROUP BY 1 HAVING count(*) FILTER (WHERE lag > 14) > 0
"""

FILE_QUALITY_REPORT_SQL = f"""
WITH n AS ({NORMALIZED_ROWS_SQL}),
d AS (SELECT source_file, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM n) GROUP BY 1),
c AS (SELECT source_file, count(*) AS row_count,
             count(*) FILTER (WHERE video_id IS NULL) AS null_video_id,
             count(*) FILTER (WHERE title IS NULL) AS null_title,
             count(*) FILTER (WHERE ({trending_day_sql('trending_date')}) IS NULL) AS bad_trending_date,
             count(*) FILTER (WHERE ({publish_ts_sql('publish_time')}) IS NULL) AS bad_publish_time,
             count(*) FILTER (WHERE views IS NOT NULL AND ({integer_sql('views')}) IS NULL) AS bad_views
      FROM n GROUP BY 1)
SELECT c.source_file, c.row_count, c.row_count - d.distinct_rows AS duplicate_rows, c.null_video_id,
       c.null_title, c.bad_trending_date, c.bad_publish_time, c.bad_views
FROM c JOIN d USING (source_file)
"""

CROSS_FILE_DUPLICATES_SQL = f"""
WITH n AS ({NORMALIZED_ROWS_SQL})
SELECT video_id, trending_date, count(DISTINCT source_file) AS files, count(*) AS copies
FROM n
GROUP BY video_id, trending_date, title, channel_title, category_id, publish_time, tags, views,
         likes, dislikes, comment_count, thumbnail_link, comments_disabled, ratings_disabled,
         video_error_or_removed, description
HAVING count(DISTINCT source_file) >= 2
"""

QUARANTINE_REJECTED_ROWS_SQL = f"""
WITH n AS ({NORMALIZED_ROWS_SQL}),
g AS (SELECT source_file, loaded_at, video_id, trending_date, title, channel_title, category_id,
             publish_time, tags, views, likes, dislikes, comment_count, thumbnail_link,
             comments_disabled, ratings_disabled, video_error_or_removed, description,
             count(*) AS copies
      FROM n GROUP BY ALL),
dup AS (SELECT source_file, video_id, trending_date, title, publish_time, 'duplicate' AS reason,
               unnest(range(copies - 1)) AS i FROM g),
kept AS (SELECT source_file, video_id, trending_date, title, publish_time,
                CASE WHEN video_id IS NULL OR title IS NULL THEN 'missing_required'
                     WHEN ({trending_day_sql('trending_date')}) IS NULL
                       OR ({publish_ts_sql('publish_time')}) IS NULL THEN 'invalid_date' END AS reason
         FROM g)
SELECT source_file, video_id, trending_date, title, publish_time, reason FROM dup
UNION ALL
SELECT source_file, video_id, trending_date, title, publish_time, reason FROM kept WHERE reason IS NOT NULL
"""

CHANNEL_RENAME_CANDIDATES_SQL = f"""{_CLEAN},
t AS (SELECT channel_title, count(*) AS row_count,
             lower(upper(trim(channel_title, {_WS_CHARS}))) AS channel_key
      FROM clean WHERE channel_title IS NOT NULL GROUP BY channel_title),
v AS (SELECT channel_key, count(*) AS variants FROM t GROUP BY 1 HAVING count(*) > 1)
SELECT t.channel_key, t.channel_title, v.variants, t.row_count FROM t JOIN v USING (channel_key)
"""

CATEGORY_TITLE_CONFLICTS_SQL = """
WITH items AS (SELECT region, unnest(items) AS item FROM category_docs),
g AS (SELECT region, item.id AS id, list_sort(list(DISTINCT item.snippet.title)) AS titles,
             count(*) AS items
      FROM items GROUP BY 1, 2)
SELECT region, id, titles, items FROM g WHERE len(titles) > 1
"""

VIDEO_REGION_FIRST_SEEN_SQL = f"""{_CLEAN},
f AS (SELECT video_id, region, min(trending_date) AS first_day FROM r GROUP BY 1, 2),
o AS (SELECT video_id, arg_min(region, (first_day, region)) AS first_region, min(first_day) AS d0
      FROM f GROUP BY 1)
SELECT f.video_id, f.region, f.first_day, o.first_region, CAST(f.first_day - o.d0 AS INTEGER) AS lag_days
FROM f JOIN o USING (video_id)
"""

CHANNEL_FOCUS_SHIFTS_SQL = f"""{_CLEAN},
c AS (SELECT channel_title, CAST(year(trending_date) AS INTEGER) AS year,
             CAST(month(trending_date) AS INTEGER) AS month, category_id, count(*) AS n
      FROM clean WHERE channel_title IS NOT NULL AND category_id IS NOT NULL GROUP BY 1, 2, 3, 4),
m AS (SELECT channel_title, year, month, category_id AS main_category FROM (
        SELECT *, row_number() OVER (PARTITION BY channel_title, year, month
                                     ORDER BY n DESC, category_id) AS rn FROM c) WHERE rn = 1),
l AS (SELECT *, lag(main_category) OVER (PARTITION BY channel_title ORDER BY year, month) AS prev FROM m)
SELECT channel_title, year, month, prev AS from_category, main_category AS to_category
FROM l WHERE prev <> main_category
"""

CHANNEL_DAILY_REACH_SQL = f"""{_CLEAN}
SELECT channel_title, trending_date, count(DISTINCT video_id) AS videos,
       CAST(count(DISTINCT region) AS INTEGER) AS region_count,
       list_sort(list(DISTINCT region)) AS regions
FROM r WHERE channel_title IS NOT NULL GROUP BY 1, 2
"""

TRENDING_COVERAGE_GAPS_SQL = f"""{_CLEAN},
calendar AS (SELECT CAST(unnest(generate_series(min(trending_date), max(trending_date), INTERVAL 1 DAY)) AS DATE) AS day
             FROM clean),
missing AS (SELECT region, day FROM (SELECT DISTINCT region FROM r), calendar
            EXCEPT SELECT region, trending_date FROM r),
runs AS (SELECT region, day, day - CAST(row_number() OVER (PARTITION BY region ORDER BY day) AS INTEGER) AS run
         FROM missing)
SELECT region, min(day) AS gap_start, max(day) AS gap_end, CAST(count(*) AS INTEGER) AS missing_days
FROM runs GROUP BY region, run
"""
