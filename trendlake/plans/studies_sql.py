"""Cross-check SQL (DuckDB dialect) for the exact studies, over the view ``trending_rows``.

Each statement follows the definition: it pairs rows where the DataFrame code keeps running totals.
"""

from __future__ import annotations

from trendlake.plans.cleaning_sql import CLEAN_ROWS_SQL
from trendlake.plans.reports_sql import TAG_FREQUENCY_SQL

_CLEAN = f"""WITH clean AS MATERIALIZED ({CLEAN_ROWS_SQL}),
r AS (SELECT *, substr(source_file, 1, 2) AS region FROM clean)"""

CHANNEL_SIZE_AT_DEBUT_SQL = f"""{_CLEAN},
c AS (SELECT channel_title, video_id, trending_date AS day, max(views) AS views FROM clean
      WHERE channel_title IS NOT NULL GROUP BY 1, 2, 3),
d AS (SELECT channel_title, video_id, min(day) AS debut FROM c GROUP BY 1, 2),
b AS (SELECT DISTINCT channel_title, debut FROM d),
peaks AS (SELECT b.channel_title, b.debut, c.video_id, max(c.day) AS day, max(c.views) AS views
          FROM b JOIN c ON c.channel_title = b.channel_title AND c.day < b.debut GROUP BY 1, 2, 3),
sizes AS (SELECT channel_title, debut, max(day) AS size_day, count(*) AS videos,
                 CASE WHEN sum(views) BETWEEN -9223372036854775808 AND 9223372036854775807
                      THEN CAST(sum(views) AS BIGINT) END AS views
          FROM peaks GROUP BY 1, 2)
SELECT d.channel_title, d.video_id, d.debut, s.size_day, coalesce(s.videos, 0) AS prior_videos, s.views AS prior_views
FROM d LEFT JOIN sizes s ON s.channel_title = d.channel_title AND s.debut = d.debut
"""

CHANNEL_LIST_RIVALS_SQL = f"""{_CLEAN},
s AS (SELECT region, channel_title, video_id, min(trending_date) AS a, max(trending_date) AS z FROM r
      WHERE channel_title IS NOT NULL GROUP BY 1, 2, 3)
SELECT s.region, s.channel_title, s.video_id, s.a AS first_day, s.z AS last_day, count(o.video_id) AS rivals,
       CAST(coalesce(sum(least(s.z, o.z) - greatest(s.a, o.a) + 1) FILTER (WHERE o.a IS NOT NULL), 0) AS BIGINT) AS shared_days
FROM s LEFT JOIN s o ON o.region = s.region AND o.channel_title = s.channel_title AND o.video_id <> s.video_id
                    AND o.a <= s.z AND o.z >= s.a
GROUP BY 1, 2, 3, 4, 5
"""

TAG_SPELLING_SUGGESTIONS_SQL = f"""
WITH t AS MATERIALIZED (SELECT tag, videos FROM ({TAG_FREQUENCY_SQL})),
p AS (SELECT a.tag, a.videos, b.tag AS other, b.videos AS other_videos,
             row_number() OVER (PARTITION BY a.tag ORDER BY b.videos DESC, b.tag) AS place
      FROM t a JOIN t b ON b.videos > a.videos AND abs(length(a.tag) - length(b.tag)) <= 1
                       AND damerau_levenshtein(a.tag, b.tag) = 1)
SELECT tag, videos, other AS suggestion, other_videos AS suggestion_videos FROM p WHERE place = 1
"""

RANKED_VIDEO_SEARCH_SQL = f"""{_CLEAN},
latest AS (SELECT video_id, max(trending_date) AS day FROM clean GROUP BY 1),
texts AS (SELECT c.video_id, min(c.title) || ' ' || min(c.description) AS text FROM clean c
          JOIN latest l ON l.video_id = c.video_id AND l.day = c.trending_date GROUP BY 1),
w AS (SELECT video_id, list_transform(regexp_extract_all(text, '[\\p{{L}}\\p{{Nd}}]+'), lambda x: lower(x)) AS words FROM texts),
n AS (SELECT count(*) AS texts, avg(len(words)) AS mean_length FROM w),
f AS (SELECT video_id, len(words) AS length, word, count(*) AS count
      FROM (SELECT video_id, words, unnest(words) AS word FROM w) GROUP BY ALL),
q AS (SELECT phrase, unnest(list_distinct(string_split(lower(phrase), ' '))) AS word
      FROM (VALUES ('official music video'), ('CAT dog'), ('größte city tour'), ('예고편')) v(phrase)),
s AS (SELECT word, count(*) AS n FROM f GROUP BY 1),
scored AS (SELECT phrase, video_id, round(sum(ln(1 + (texts - n + 0.5) / (n + 0.5)) * 2.2 * count
                                              / (count + 0.3 + 0.9 * length / mean_length)), 6) AS score
           FROM q JOIN f USING (word) JOIN s USING (word) CROSS JOIN n GROUP BY 1, 2),
best AS (SELECT phrase, CAST(row_number() OVER (PARTITION BY phrase ORDER BY score DESC, video_id) AS INTEGER) AS rank,
                video_id, score FROM scored WHERE score > 0)
SELECT * FROM best WHERE rank <= 20
"""
