"""Reference SQL (DuckDB) for the jobs over time and between countries, and for joined dumps."""

from trendspark.plans.reference_sql import (CLEAN_GEO_DUMP_SQL, CLEAN_TWEET_DUMP_SQL, CLEAN_USER_DUMP_SQL, DETECT_BURSTS_BY_KEYWORD_SQL,
                                            EXPORT_CLEAN_VIDEOS_TSV_SQL, KEYWORD_GLUED_TOKENS_SQL, MOST_VIEWED_SNAPSHOT_SQL,
                                            PARSE_TOPIC_RECORDS_SQL, TOP_KEYWORDS_BY_MONTH_SQL)

CHANNEL_RETURN_COHORTS_SQL = r"""
WITH active AS (
  SELECT DISTINCT channelId, date_trunc('month', trending_date)::DATE AS m
  FROM trending_snapshots WHERE channelId IS NOT NULL
), firsts AS (SELECT channelId, min(m) AS cohort FROM active GROUP BY channelId),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, m)::INT AS months_later,
       any_value(cohort_size) AS cohort_size, count(*) AS channels, count(*) / any_value(cohort_size) AS share
FROM active JOIN firsts USING (channelId) JOIN sizes USING (cohort) GROUP BY cohort, m
"""

COUNTRY_TREND_OVERLAP_SQL = r"""
WITH firsts AS (
  SELECT video_id, country, min(trending_date)::DATE AS day FROM trending_snapshots GROUP BY ALL
), totals AS (SELECT country, count(*) AS n FROM firsts GROUP BY country),
shared AS (
  SELECT a.country AS ca, b.country AS cb, b.day - a.day AS lag
  FROM firsts a JOIN firsts b ON a.video_id = b.video_id AND a.country < b.country
)
SELECT a.country AS country_a, b.country AS country_b, count(lag) AS shared,
       count(lag) / (any_value(a.n) + any_value(b.n) - count(lag)) AS similarity,
       count(*) FILTER (WHERE lag > 0) AS a_first, count(*) FILTER (WHERE lag < 0) AS b_first,
       count(*) FILTER (WHERE lag = 0) AS same_day, avg(lag) AS mean_lag_days
FROM totals a JOIN totals b ON a.country < b.country
LEFT JOIN shared ON ca = a.country AND cb = b.country
GROUP BY a.country, b.country
"""

WEEKLY_KEYWORD_TRENDS_SQL = r"""
WITH counts AS (
  SELECT date_trunc('week', published_at)::TIMESTAMP AS week_start, word, count(*) AS count
  FROM (""" + KEYWORD_GLUED_TOKENS_SQL + r""") GROUP BY ALL
), rises AS (
  SELECT c.*, coalesce(p.count, 0) AS prev_count, c.count - coalesce(p.count, 0) AS rise
  FROM counts c LEFT JOIN counts p ON p.word = c.word AND p.week_start = c.week_start - INTERVAL 7 DAY
)
SELECT * FROM rises WHERE rise > 0
QUALIFY row_number() OVER (PARTITION BY week_start ORDER BY rise DESC, word) <= 10
"""

VIDEO_KEYWORDS_IN_TWEETS_SQL = r"""
WITH ranking AS (""" + TOP_KEYWORDS_BY_MONTH_SQL + r"""),
tweets AS (
  SELECT line_id, date_trunc('month', try_strptime(c2[1:19], '%Y-%m-%d %H:%M:%S')) AS m,
         unnest(list_distinct(regexp_extract_all(lower(c5), '[^ ",()*]+'))) AS word
  FROM (""" + CLEAN_TWEET_DUMP_SQL + r""") WHERE length(c2) >= 19
)
SELECT month, r.word, any_value(r.count) AS count,
       count(*) FILTER (WHERE strftime(m, '%Y-%m') = month) AS tweets,
       count(*) FILTER (WHERE strftime(m + INTERVAL 1 MONTH, '%Y-%m') = month) AS prev_tweets
FROM ranking r LEFT JOIN tweets t ON t.word = r.word GROUP BY month, r.word
"""

_PROFILE = (4, 5, 6, 8, 9, 10, 11, 12, 16, 17, 18, 19)
TWEETS_WITH_AUTHORS_SQL = r"""
WITH authors AS (
  SELECT * FROM (""" + CLEAN_USER_DUMP_SQL + r""") WHERE c1 <> 'NULL'
  QUALIFY row_number() OVER (PARTITION BY c1 ORDER BY line_id DESC) = 1
)
SELECT t.*, u.line_id IS NOT NULL AS author_found, """ + ", ".join(f"u.c{i} AS user_c{i}" for i in _PROFILE) + r"""
FROM (""" + CLEAN_TWEET_DUMP_SQL + r""") t LEFT JOIN authors u ON u.c1 = t.c3
"""

# Rows read from CSV files carry no load time, so it takes no part in ties.
CLEAN_CSV_FILES_SQL = EXPORT_CLEAN_VIDEOS_TSV_SQL.replace("trending_date, loaded_at, title", "trending_date, title")

_SENT = "try_strptime(CASE WHEN length(substr(c2, 1, 19)) = 19 THEN substr(c2, 1, 19) END, '%Y-%m-%d %H:%M:%S')"

GEO_TWEETS_WITH_TOP_VIDEO_SQL = r"""
WITH tweets AS (SELECT line_id, c1, c32 AS country, """ + _SENT + r""" AS posted_at FROM (""" + CLEAN_GEO_DUMP_SQL + r""")),
lists AS (
  SELECT country, trending_date, video_id, view_count FROM trending_snapshots WHERE view_count IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY country, trending_date ORDER BY view_count DESC, video_id) = 1
)
SELECT line_id, c1, t.country, posted_at, trending_date, video_id, view_count,
       date_diff('microsecond', trending_date::TIMESTAMP, posted_at) // 86400000000 AS days_old
FROM tweets t ASOF LEFT JOIN lists l ON t.country = l.country AND t.posted_at >= l.trending_date::TIMESTAMP
"""

TWEETS_DURING_BURSTS_SQL = r"""
WITH changes AS (""" + DETECT_BURSTS_BY_KEYWORD_SQL + r"""),
words AS (SELECT unnest(['volcano', 'eclipse', 'derby', 'blackout', 'premiere', 'wildfire']) AS keyword),
lasts AS (
  SELECT "partition", keyword, max(event_time) AS last_time
  FROM (""" + PARSE_TOPIC_RECORDS_SQL + r""") JOIN words ON contains(lower(value), keyword) GROUP BY ALL
), spans AS (
  SELECT s."partition", s.keyword, s.burst_id, s.start_time::TIMESTAMP AS a, coalesce(e.event_time, last_time)::TIMESTAMP AS b,
         e.event_time IS NULL AS open
  FROM changes s LEFT JOIN changes e ON s."partition" = e."partition" AND s.keyword = e.keyword AND s.burst_id = e.burst_id AND e.kind = 'END'
  JOIN lasts l ON l."partition" = s."partition" AND l.keyword = s.keyword WHERE s.kind = 'START'
), tweets AS (SELECT """ + _SENT + r""" AS t, lower(c5) AS low FROM (""" + CLEAN_TWEET_DUMP_SQL + r"""))
SELECT "partition", keyword, burst_id, a AS start_time, b AS end_time, open,
       (SELECT count(*) FROM tweets WHERE t BETWEEN a AND b AND contains(low, keyword)) AS tweets_during,
       (SELECT count(*) FROM tweets WHERE t BETWEEN a AND b) AS all_tweets,
       (SELECT count(*) FROM tweets WHERE t >= a - (b - a) AND t < a AND contains(low, keyword)) AS tweets_before
FROM spans
"""

UNBEATEN_VIDEOS_SQL = r"""
WITH best AS (
  SELECT * FROM (""" + MOST_VIEWED_SNAPSHOT_SQL + r""") WHERE categoryId IS NOT NULL AND likes IS NOT NULL AND comment_count IS NOT NULL
)
SELECT categoryId AS category_id, video_id, title, view_count, likes, comment_count FROM best v
WHERE NOT EXISTS (
  SELECT 1 FROM best o WHERE o.categoryId = v.categoryId
  AND o.view_count >= v.view_count AND o.likes >= v.likes AND o.comment_count >= v.comment_count
  AND (o.view_count > v.view_count OR o.likes > v.likes OR o.comment_count > v.comment_count))
"""

TRENDING_TOTALS_BY_LEVEL_SQL = r"""
WITH input AS (SELECT *, categoryId AS category_id, strftime(trending_date, '%Y-%m') AS month FROM trending_snapshots)
SELECT grouping(country) = 0 AS by_country, grouping(category_id) = 0 AS by_category, grouping(month) = 0 AS by_month,
       country, category_id, month, count(DISTINCT video_id) AS videos, count(DISTINCT channelId) AS channels,
       count(DISTINCT video_id || '/' || country || '/' || trending_date::VARCHAR) AS video_days, max(view_count) AS peak_views
FROM input GROUP BY CUBE (country, category_id, month)
"""

USER_SESSIONS_SQL = r"""
WITH flagged AS (
  SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) < INTERVAL 6 HOURS AS same
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (WHERE same IS NOT TRUE) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM flagged
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases, count(DISTINCT event_type) AS event_types
FROM numbered GROUP BY user_id, session
"""
