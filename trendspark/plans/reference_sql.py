"""Reference SQL for the jobs whose result plain SQL can state.

Each constant is written for DuckDB over the tables of a data folder
registered as views under their own names, with the session time zone set
to UTC.  The tests run them and compare their rows with the Spark jobs'.
They are deliberately naive (one global window where Spark needs none) and
serve only as an independent statement of what the jobs compute.
"""

# Rules 1 to 7 of the cleaning, with the tie-break spelled out in full.
CLEAN_TRENDING_VIDEOS_SQL = r"""
WITH filled AS (
  SELECT * REPLACE (coalesce(description, ' ') AS description) FROM trending_snapshots
), complete AS (
  SELECT * FROM filled
  WHERE video_id IS NOT NULL AND title IS NOT NULL AND publishedAt IS NOT NULL
    AND channelId IS NOT NULL AND channelTitle IS NOT NULL AND categoryId IS NOT NULL
    AND trending_date IS NOT NULL AND tags IS NOT NULL AND view_count IS NOT NULL
    AND likes IS NOT NULL AND dislikes IS NOT NULL AND comment_count IS NOT NULL
    AND thumbnail_link IS NOT NULL AND comments_disabled IS NOT NULL
    AND ratings_disabled IS NOT NULL AND country IS NOT NULL AND loaded_at IS NOT NULL
), best AS (
  SELECT * FROM complete
  QUALIFY row_number() OVER (
    PARTITION BY video_id
    ORDER BY view_count DESC, country, trending_date, loaded_at, title, publishedAt, channelId,
             channelTitle, categoryId, tags, likes, dislikes, comment_count, thumbnail_link,
             comments_disabled, ratings_disabled, description) = 1
), rewritten AS (
  SELECT video_id,
         regexp_replace(title, '[^\x20-\x7E\t\n]', '', 'g') AS title,
         channelId AS channel_id,
         regexp_replace(channelTitle, '[^\x20-\x7E\t\n]', '', 'g') AS channel_title,
         publishedAt AS published_at, trending_date, view_count, likes, dislikes, comment_count,
         regexp_replace(translate(CASE WHEN tags = '[None]' THEN ' ' ELSE tags END, '|', ' '),
                        '[^\x20-\x7E\t\n]', '', 'g') AS tags,
         regexp_replace(description, '[^\x20-\x7E\t\n]', '', 'g') AS description,
         ' ' AS comments
  FROM best
  WHERE NOT comments_disabled AND NOT ratings_disabled
)
SELECT * FROM rewritten
WHERE regexp_matches(title, '[A-Za-z]') AND regexp_matches(channel_title, '[A-Za-z]')
"""

# Occurrences of every kept keyword per publication year.
KEYWORD_COUNTS_BY_YEAR_SQL = r"""
WITH clean AS (""" + CLEAN_TRENDING_VIDEOS_SQL + r"""),
texts AS (
  SELECT video_id, strftime(published_at, '%Y') AS year,
         CASE WHEN title = '' OR description = '' OR tags = '' THEN NULL
              ELSE lower(title || description || tags) END AS text
  FROM clean
), words AS (
  SELECT year, unnest(regexp_extract_all(text, '[^ ",()*]+')) AS word FROM texts
)
SELECT year, word, count(*) AS count
FROM words
WHERE regexp_full_match(word, '\p{L}+')
  AND word NOT IN (SELECT word FROM stopwords WHERE word IS NOT NULL)
GROUP BY year, word
"""

TOP_KEYWORDS_BY_YEAR_SQL = r"""
SELECT year, word, count FROM (""" + KEYWORD_COUNTS_BY_YEAR_SQL + r""")
QUALIFY row_number() OVER (PARTITION BY year ORDER BY count DESC, word) <= 10
"""

_TOPIC_FIELDS = r"""
  SELECT *,
         CASE WHEN value <> '' AND rtrim(value, chr(9)) = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, chr(9)), chr(9)) END AS f
  FROM topic_records
"""

_TOPIC_PARSED = r"""
  SELECT *,
         CASE WHEN len(f) >= 5 AND length(substr(f[5], 1, 19)) = 19
                   AND regexp_full_match(substr(f[5], 1, 19),
                                         '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(substr(f[5], 1, 19), '%Y-%m-%d %H:%M:%S') END AS t
  FROM (""" + _TOPIC_FIELDS + r""")
"""

PARSE_TOPIC_RECORDS_SQL = r"""
SELECT "partition", "offset", f[1] AS video_id, timezone('UTC', t) AS event_time, value
FROM (""" + _TOPIC_PARSED + r""") WHERE t IS NOT NULL
"""

TOPIC_RECORD_REJECTS_SQL = r"""
SELECT "partition", "offset", value,
       CASE WHEN len(f) < 5 THEN 'too_few_fields' ELSE 'bad_time' END AS reason
FROM (""" + _TOPIC_PARSED + r""") WHERE t IS NULL
"""

KEYWORD_FILTER_RECORDS_SQL = r"""
SELECT key, value, "partition", "offset", "timestamp" FROM topic_records
WHERE contains(lower(value), 'volcano') OR contains(lower(value), 'eclipse')
   OR contains(lower(value), 'derby') OR contains(lower(value), 'blackout')
   OR contains(lower(value), 'premiere') OR contains(lower(value), 'wildfire')
"""

RECORD_GAPS_SQL = r"""
WITH seq AS (
  SELECT "partition", "offset", t, epoch_us(t) // 1000 AS ms,
         row_number() OVER (PARTITION BY "partition" ORDER BY "offset") AS seq_no
  FROM (""" + _TOPIC_PARSED + r""")
  WHERE t IS NOT NULL AND (
        contains(lower(value), 'volcano') OR contains(lower(value), 'eclipse')
     OR contains(lower(value), 'derby') OR contains(lower(value), 'blackout')
     OR contains(lower(value), 'premiere') OR contains(lower(value), 'wildfire'))
)
SELECT "partition", "offset", seq_no, timezone('UTC', t) AS event_time,
       CASE WHEN seq_no >= 10
            THEN ms - lag(ms, 9) OVER (PARTITION BY "partition" ORDER BY seq_no) END AS gap_ms
FROM seq
"""

LATE_TOPIC_RECORDS_SQL = r"""
WITH valid AS (
  SELECT "partition", "offset", timezone('UTC', t) AS event_time
  FROM (""" + _TOPIC_PARSED + r""") WHERE t IS NOT NULL
), prior AS (
  SELECT *, max(event_time) OVER (PARTITION BY "partition" ORDER BY "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM valid
)
SELECT "partition", "offset", event_time, prior_max,
       (epoch_us(prior_max) - epoch_us(event_time)) // 1000 AS lateness_ms
FROM prior WHERE event_time < prior_max
"""

DUPLICATE_TOPIC_RECORDS_SQL = r"""
SELECT "partition", min("offset") AS first_offset, value, count(*) AS copies
FROM topic_records GROUP BY "partition", value HAVING count(*) >= 2
"""

DAILY_TRENDING_COUNTS_SQL = r"""
SELECT country, trending_date, count(DISTINCT video_id) AS videos, count(*) AS snapshot_rows,
       count(*) FILTER (WHERE loaded_at - trending_date > INTERVAL 24 HOUR) AS late_rows
FROM trending_snapshots GROUP BY country, trending_date
"""

TRENDING_DAYS_PER_VIDEO_SQL = r"""
SELECT video_id, country, count(DISTINCT trending_date) AS days, min(trending_date) AS first_day,
       max(trending_date) AS last_day, max(view_count) AS max_views
FROM trending_snapshots GROUP BY video_id, country
"""


def _dump_sql(table: str, min_fields: int, columns: tuple[int, ...], geo: bool) -> str:
    trimmed = ",\n       ".join(
        f"regexp_replace(f[{i + 1}], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS c{i}"
        for i in columns)
    nulls = " + ".join(f"(c{i} = 'NULL')::INT" for i in columns)
    keep = f"WHERE ({nulls}) <> 5" if geo else ""
    return rf"""
WITH l AS (
  SELECT *, CASE WHEN line <> '' AND rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM {table}
), w AS (SELECT file_name, len(f) AS width FROM l WHERE line_no = 1),
even AS (
  SELECT l.* FROM l JOIN w USING (file_name) WHERE len(f) = width AND len(f) >= {min_fields}
), cut AS (
  SELECT line_id,
       {trimmed}
  FROM even
)
SELECT * FROM cut {keep}
"""


CLEAN_TWEET_DUMP_SQL = _dump_sql("tweet_dump", 14, (1, 2, 3, 5, 9, 10, 11, 13), geo=False)
CLEAN_USER_DUMP_SQL = _dump_sql("user_dump", 20, (1, 4, 5, 6, 8, 9, 10, 11, 12, 16, 17, 18, 19),
                                geo=False)
CLEAN_GEO_DUMP_SQL = _dump_sql("geo_dump", 34, (1, 2, 3, 28, 29, 31, 32, 33), geo=True)

_SNAPSHOT_COLUMNS = ["video_id", "title", "publishedAt", "channelId", "channelTitle", "categoryId",
                     "trending_date", "tags", "view_count", "likes", "dislikes", "comment_count",
                     "thumbnail_link", "comments_disabled", "ratings_disabled", "description",
                     "country", "loaded_at"]


def _best_row_sql(key: list[str], order: str) -> str:
    rest = ", ".join(f"{c} ASC NULLS FIRST" for c in _SNAPSHOT_COLUMNS if c not in key
                     and c not in order)
    return f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY {", ".join(key)} ORDER BY {order}, {rest}) AS rn
  FROM trending_snapshots {{where}}
) WHERE rn = 1
"""


MOST_VIEWED_SNAPSHOT_SQL = _best_row_sql(
    ["video_id"], "view_count DESC, country ASC, trending_date ASC, loaded_at ASC").format(
    where="WHERE view_count IS NOT NULL")

LATEST_SNAPSHOT_PER_VIDEO_COUNTRY_SQL = _best_row_sql(
    ["video_id", "country"], "trending_date DESC, loaded_at DESC").format(where="")

VIDEOS_IN_MANY_COUNTRIES_SQL = r"""
SELECT video_id, count(DISTINCT country) AS countries, list_sort(list(DISTINCT country)) AS country_list,
       min(trending_date) AS first_day
FROM trending_snapshots GROUP BY video_id HAVING count(DISTINCT country) >= 3
"""

TIME_TO_TREND_SQL = r"""
SELECT video_id, min(publishedAt) AS published_at, min(trending_date) AS first_trending,
       (epoch_us(min(trending_date)) - epoch_us(min(publishedAt))) / 3600e6 AS hours_to_trend
FROM trending_snapshots GROUP BY video_id HAVING min(publishedAt) IS NOT NULL
"""

VIEW_GROWTH_BETWEEN_SNAPSHOTS_SQL = r"""
WITH daily AS (
  SELECT video_id, country, trending_date, max(view_count) AS view_count
  FROM trending_snapshots WHERE view_count IS NOT NULL GROUP BY ALL
), lagged AS (
  SELECT *, lag(trending_date) OVER w AS prev_date, lag(view_count) OVER w AS prev_views
  FROM daily WINDOW w AS (PARTITION BY video_id, country ORDER BY trending_date)
)
SELECT video_id, country, trending_date, view_count, prev_date, prev_views,
       view_count - prev_views AS views_gained,
       floor((epoch_us(trending_date) - epoch_us(prev_date)) / 86400e6)::INT AS days_between
FROM lagged WHERE prev_date IS NOT NULL
"""

CATEGORY_SHARE_BY_COUNTRY_SQL = r"""
WITH rows AS (SELECT * FROM trending_snapshots WHERE categoryId IS NOT NULL),
per AS (SELECT country, categoryId AS category_id, count(DISTINCT video_id) AS videos
        FROM rows GROUP BY ALL),
tot AS (SELECT country, count(DISTINCT video_id) AS n FROM rows GROUP BY ALL)
SELECT country, category_id, videos, videos / n AS share FROM per JOIN tot USING (country)
"""

CHANNEL_TITLE_HISTORY_SQL = r"""
WITH pairs AS (
  SELECT channelId AS channel_id, channelTitle AS channel_title, min(trending_date) AS first_seen,
         max(trending_date) AS last_seen
  FROM trending_snapshots WHERE channelId IS NOT NULL AND channelTitle IS NOT NULL GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY first_seen, channel_title)::INT AS version,
       count(*) OVER (PARTITION BY channel_id) AS titles
FROM pairs
"""

REPEATED_SNAPSHOTS_REPORT_SQL = r"""
WITH k AS (SELECT video_id, country, trending_date, count(*) AS rows FROM trending_snapshots GROUP BY ALL),
full_rows AS (SELECT DISTINCT * FROM trending_snapshots),
contents AS (SELECT DISTINCT * EXCLUDE (loaded_at) FROM trending_snapshots),
d1 AS (SELECT video_id, country, trending_date, count(*) AS distinct_rows FROM full_rows GROUP BY ALL),
d2 AS (SELECT video_id, country, trending_date, count(*) AS distinct_contents FROM contents GROUP BY ALL)
SELECT video_id, country, trending_date, rows, distinct_rows, distinct_contents
FROM k JOIN d1 USING (video_id, country, trending_date) JOIN d2 USING (video_id, country, trending_date)
WHERE rows >= 2
"""

LATE_SNAPSHOTS_REPORT_SQL = r"""
SELECT country, count(*) AS rows,
       count(*) FILTER (WHERE loaded_at - trending_date > INTERVAL 24 HOUR) AS late_rows,
       max((epoch_us(loaded_at) - epoch_us(trending_date)) / 3600e6) AS max_lateness_hours
FROM trending_snapshots GROUP BY country
"""

SNAPSHOT_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, count({c}) AS non_null, count(*) AS total_rows "
    f"FROM trending_snapshots"
    for c, t in zip(_SNAPSHOT_COLUMNS,
                    ["string", "string", "timestamp", "string", "string", "bigint", "timestamp",
                     "string", "bigint", "bigint", "bigint", "bigint", "string", "boolean",
                     "boolean", "string", "string", "timestamp"]))

DISTINCT_VIDEO_COUNTS_SQL = r"""
SELECT (SELECT count(*) FROM trending_snapshots) AS raw_rows,
       (SELECT count(DISTINCT video_id) FROM trending_snapshots) AS raw_videos,
       (SELECT count(*) FROM (""" + CLEAN_TRENDING_VIDEOS_SQL + r""")) AS clean_videos
"""

ENGAGEMENT_RATES_SQL = r"""
SELECT video_id, view_count,
       CASE WHEN view_count <> 0 THEN likes / view_count END AS like_rate,
       CASE WHEN view_count <> 0 THEN dislikes / view_count END AS dislike_rate,
       CASE WHEN view_count <> 0 THEN comment_count / view_count END AS comment_rate
FROM (""" + CLEAN_TRENDING_VIDEOS_SQL + r""")
"""

TOP_CHANNELS_BY_YEAR_SQL = r"""
SELECT year, channel_id, videos, views FROM (
  SELECT strftime(published_at, '%Y') AS year, channel_id, count(*) AS videos, sum(view_count) AS views
  FROM (""" + CLEAN_TRENDING_VIDEOS_SQL + r""") GROUP BY ALL
) QUALIFY row_number() OVER (PARTITION BY year ORDER BY videos DESC, views DESC, channel_id) <= 10
"""

_COMPLETE_BEST = r"""
WITH filled AS (
  SELECT * REPLACE (coalesce(description, ' ') AS description) FROM trending_snapshots
), complete AS (
  SELECT * FROM filled WHERE NOT (""" + " OR ".join(
    f"{c} IS NULL" for c in _SNAPSHOT_COLUMNS) + r""")
), best AS (
  SELECT * FROM complete QUALIFY row_number() OVER (
    PARTITION BY video_id
    ORDER BY view_count DESC, country, trending_date, loaded_at, title, publishedAt, channelId,
             channelTitle, categoryId, tags, likes, dislikes, comment_count, thumbnail_link,
             comments_disabled, ratings_disabled, description) = 1
), verdict AS (
  SELECT video_id, NOT comments_disabled AND NOT ratings_disabled AS enabled,
         regexp_matches(regexp_replace(title, '[^\x20-\x7E\t\n]', '', 'g'), '[A-Za-z]')
         AND regexp_matches(regexp_replace(channelTitle, '[^\x20-\x7E\t\n]', '', 'g'), '[A-Za-z]')
           AS has_letter
  FROM best
)
"""

CLEANING_FUNNEL_SQL = _COMPLETE_BEST + r"""
SELECT * FROM (VALUES
  (0, 'input', (SELECT count(*) FROM trending_snapshots),
               (SELECT count(DISTINCT video_id) FROM trending_snapshots)),
  (1, 'fill_description', (SELECT count(*) FROM filled), (SELECT count(DISTINCT video_id) FROM filled)),
  (2, 'drop_incomplete', (SELECT count(*) FROM complete), (SELECT count(DISTINCT video_id) FROM complete)),
  (3, 'most_viewed', (SELECT count(*) FROM verdict), (SELECT count(*) FROM verdict)),
  (4, 'engagement_enabled', (SELECT count(*) FROM verdict WHERE enabled),
                            (SELECT count(*) FROM verdict WHERE enabled)),
  (5, 'printable_text', (SELECT count(*) FROM verdict WHERE enabled),
                        (SELECT count(*) FROM verdict WHERE enabled)),
  (6, 'has_letter', (SELECT count(*) FROM verdict WHERE enabled AND has_letter),
                    (SELECT count(*) FROM verdict WHERE enabled AND has_letter))
) AS t(step_no, step, rows, videos)
"""

DROPPED_VIDEOS_REPORT_SQL = _COMPLETE_BEST + r"""
SELECT v.video_id,
       CASE WHEN b.video_id IS NULL THEN 'incomplete' WHEN NOT b.enabled THEN 'disabled'
            ELSE 'no_letter' END AS reason
FROM (SELECT DISTINCT video_id FROM trending_snapshots) v LEFT JOIN verdict b USING (video_id)
WHERE b.video_id IS NULL OR NOT b.enabled OR NOT b.has_letter
"""

EXPORT_CLEAN_VIDEOS_TSV_SQL = r"""
SELECT row_number() OVER (ORDER BY published_at, video_id) - 1 AS row_pos,
       * REPLACE (strftime(published_at, '%Y-%m-%d %H:%M:%S+0000') AS published_at)
FROM (""" + CLEAN_TRENDING_VIDEOS_SQL + r""")
"""


def _tokens_sql(text: str, extra: str = "") -> str:
    return r"""
WITH clean AS (""" + CLEAN_TRENDING_VIDEOS_SQL + r"""),
texts AS (SELECT video_id, published_at, strftime(published_at, '%Y') AS year""" + extra + r""",
                 """ + text + r""" AS text FROM clean),
words AS (SELECT * EXCLUDE (text), unnest(regexp_extract_all(text, '[^ ",()*]+')) AS word FROM texts)
SELECT * FROM words
WHERE regexp_full_match(word, '\p{L}+') AND word NOT IN (SELECT word FROM stopwords WHERE word IS NOT NULL)
"""


_GLUED = ("CASE WHEN title = '' OR description = '' OR tags = '' THEN NULL "
          "ELSE lower(title || description || tags) END")

KEYWORD_GLUED_TOKENS_SQL = _tokens_sql(_GLUED)

TOP_KEYWORDS_BY_YEAR_SPACED_SQL = r"""
SELECT * FROM (SELECT year, word, count(*) AS count
FROM (""" + _tokens_sql("lower(title || ' ' || description || ' ' || tags)") + r""") GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY year ORDER BY count DESC, word) <= 10
"""

TOP_KEYWORDS_BY_MONTH_SQL = r"""
SELECT * FROM (SELECT strftime(published_at, '%Y-%m') AS month, word, count(*) AS count
FROM (""" + _tokens_sql(_GLUED) + r""") GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY month ORDER BY count DESC, word) <= 10
"""

KEYWORD_VIDEO_REACH_BY_YEAR_SQL = r"""
SELECT * FROM (SELECT year, word, count(DISTINCT video_id) AS videos
FROM (""" + _tokens_sql(_GLUED) + r""") GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY year ORDER BY videos DESC, word) <= 10
"""

VIDEO_KEYWORD_TOKENS_SQL = r"""
SELECT video_id, year, word, count(*) AS occurrences FROM (""" + _tokens_sql(_GLUED) + r""") GROUP BY ALL
"""

TOP_TAGS_BY_YEAR_SQL = r"""
WITH best AS (""" + MOST_VIEWED_SNAPSHOT_SQL + r"""),
tags AS (
  SELECT DISTINCT video_id, strftime(publishedAt, '%Y') AS year, lower(trim(t, ' ')) AS tag
  FROM best, unnest(string_split(tags, '|')) AS u(t)
  WHERE publishedAt IS NOT NULL AND tags IS NOT NULL
)
SELECT * FROM (SELECT year, tag, count(*) AS videos FROM tags
               WHERE tag <> '' AND tag <> '[none]' GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY year ORDER BY videos DESC, tag) <= 10
"""

KEYWORD_MATCH_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{k}' AS keyword, count(*) AS records, count(DISTINCT key) AS videos "
    f"FROM topic_records WHERE contains(lower(value), '{k}')"
    for k in ("volcano", "eclipse", "derby", "blackout", "premiere", "wildfire"))

KEYWORD_FILTER_TITLES_SQL = r"""
SELECT "partition", "offset", f[1] AS video_id, f[2] AS title, timezone('UTC', t) AS event_time
FROM (""" + _TOPIC_PARSED + r""")
WHERE t IS NOT NULL AND (
      contains(lower(f[2]), 'volcano') OR contains(lower(f[2]), 'eclipse')
   OR contains(lower(f[2]), 'derby') OR contains(lower(f[2]), 'blackout')
   OR contains(lower(f[2]), 'premiere') OR contains(lower(f[2]), 'wildfire'))
"""


def _clean_per_country_sql(where: str) -> str:
    """The cleaning with each country's rows on their own (``where`` picks rows)."""
    return (CLEAN_TRENDING_VIDEOS_SQL
            .replace("FROM trending_snapshots\n), complete", f"FROM trending_snapshots {where}\n), complete")
            .replace("PARTITION BY video_id\n", "PARTITION BY country, video_id\n")
            .replace("SELECT video_id,\n         regexp_replace(title", "SELECT country, video_id,\n         regexp_replace(title"))


CLEAN_COUNTRY_VIDEOS_SQL = ("SELECT * EXCLUDE (country) FROM ("
                            + _clean_per_country_sql("WHERE country = 'US'") + ")")

TOP_KEYWORDS_BY_COUNTRY_YEAR_SQL = r"""
WITH clean AS (""" + _clean_per_country_sql("") + r"""),
texts AS (SELECT country, strftime(published_at, '%Y') AS year, """ + _GLUED + r""" AS text FROM clean),
words AS (SELECT country, year, unnest(regexp_extract_all(text, '[^ ",()*]+')) AS word FROM texts),
counts AS (
  SELECT country, year, word, count(*) AS count FROM words
  WHERE regexp_full_match(word, '\p{L}+') AND word NOT IN (SELECT word FROM stopwords WHERE word IS NOT NULL)
  GROUP BY country, year, word
)
SELECT * FROM counts QUALIFY row_number() OVER (PARTITION BY country, year ORDER BY count DESC, word) <= 10
"""

GEO_TWEETS_BY_COUNTRY_SQL = r"""
SELECT c32 AS country_code, count(*) AS tweets,
       count(*) FILTER (WHERE c28 <> 'NULL' AND c29 <> 'NULL') AS with_coordinates,
       count(DISTINCT c3) AS distinct_users
FROM (""" + CLEAN_GEO_DUMP_SQL + r""") GROUP BY c32
"""


def _rejects_sql(dump: str, table: str, min_fields: int) -> str:
    return rf"""
SELECT '{dump}' AS dump, line_id, file_name, line_no, len(f)::INT AS fields, width::INT AS width FROM (
  SELECT *, CASE WHEN line <> '' AND rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f FROM {table}
) l LEFT JOIN (
  SELECT file_name, len(CASE WHEN line <> '' AND rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
                             ELSE string_split(rtrim(line, chr(9)), chr(9)) END) AS width
  FROM {table} WHERE line_no = 1
) w USING (file_name)
WHERE width IS NULL OR len(f) <> width OR len(f) < {min_fields}
"""


DUMP_REJECTED_LINES_SQL = "\nUNION ALL\n".join([
    _rejects_sql("tweet", "tweet_dump", 14), _rejects_sql("user", "user_dump", 20),
    _rejects_sql("geo", "geo_dump", 34)])

DUMP_FILE_SUMMARY_SQL = r"""
WITH lines AS (
  SELECT 'tweet' AS dump, file_name, count(*) AS lines FROM tweet_dump GROUP BY ALL
  UNION ALL SELECT 'user', file_name, count(*) FROM user_dump GROUP BY ALL
  UNION ALL SELECT 'geo', file_name, count(*) FROM geo_dump GROUP BY ALL
), kept AS (
  SELECT 'tweet' AS dump, file_name, count(*) AS kept
  FROM (""" + CLEAN_TWEET_DUMP_SQL + r""") JOIN tweet_dump USING (line_id) GROUP BY ALL
  UNION ALL SELECT 'user', file_name, count(*)
  FROM (""" + CLEAN_USER_DUMP_SQL + r""") JOIN user_dump USING (line_id) GROUP BY ALL
  UNION ALL SELECT 'geo', file_name, count(*)
  FROM (""" + CLEAN_GEO_DUMP_SQL + r""") JOIN geo_dump USING (line_id) GROUP BY ALL
), rejected AS (
  SELECT dump, file_name, count(*) AS rejected, max(width) AS width
  FROM (""" + DUMP_REJECTED_LINES_SQL + r""") GROUP BY ALL
), widths AS (
  SELECT 'tweet' AS dump, file_name, len(string_split(rtrim(line, chr(9)), chr(9)))::INT AS width
  FROM tweet_dump WHERE line_no = 1
  UNION ALL SELECT 'user', file_name, len(string_split(rtrim(line, chr(9)), chr(9)))::INT
  FROM user_dump WHERE line_no = 1
  UNION ALL SELECT 'geo', file_name, len(string_split(rtrim(line, chr(9)), chr(9)))::INT
  FROM geo_dump WHERE line_no = 1
)
SELECT dump, file_name, w.width, lines, coalesce(kept, 0) AS kept, coalesce(rejected, 0) AS rejected,
       lines - coalesce(kept, 0) - coalesce(rejected, 0) AS no_location
FROM lines LEFT JOIN kept USING (dump, file_name) LEFT JOIN rejected USING (dump, file_name)
     LEFT JOIN widths w USING (dump, file_name)
"""


_KW_ANY = " OR ".join(f"contains(lower(value), '{k}')"
                      for k in ("volcano", "eclipse", "derby", "blackout", "premiere", "wildfire"))


def _instant(x: str) -> str:
    return (f"CASE WHEN length(substr({x}, 1, 19)) = 19 AND regexp_full_match(substr({x}, 1, 19), "
            f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN timezone('UTC', try_strptime(substr({x}, 1, 19), '%Y-%m-%d %H:%M:%S')) END")


def _integer(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN try_cast({x} AS BIGINT) END"


TOPIC_RECORDS_TO_VIDEOS_SQL = (
    'SELECT "partition", "offset", f[1] AS video_id, f[2] AS title, f[3] AS channel_id, '
    "f[4] AS channel_title, " + _instant("f[5]") + " AS published_at, " + _instant("f[6]")
    + " AS trending_date, " + ", ".join(f"{_integer(f'f[{i}]')} AS {n}" for i, n in
                                        ((7, "view_count"), (8, "likes"), (9, "dislikes"),
                                         (10, "comment_count")))
    + ", f[11] AS tags, f[12] AS description, f[13] AS comments FROM (" + _TOPIC_PARSED
    + ") WHERE t IS NOT NULL")

STREAM_KEYWORD_COUNTS_SQL = ("SELECT keyword, records FROM (" + KEYWORD_MATCH_COUNTS_SQL
                             + ") WHERE records > 0")

STREAM_HOURLY_RECORD_COUNTS_SQL = r"""
SELECT timezone('UTC', date_trunc('hour', t)) AS window_start,
       timezone('UTC', date_trunc('hour', t) + INTERVAL 1 HOUR) AS window_end,
       count(*) AS records, count(*) FILTER (WHERE """ + _KW_ANY + r""") AS matching
FROM (""" + _TOPIC_PARSED + r""") WHERE t IS NOT NULL GROUP BY date_trunc('hour', t)
"""

STREAM_DEDUP_RECORDS_SQL = r"""
SELECT key, value, "partition", "offset", "timestamp" FROM topic_records
QUALIFY "offset" = min("offset") OVER (PARTITION BY "partition", value)
"""

KEYWORD_RANK_CHANGES_SQL = r"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY count DESC, word)::INT AS rank
  FROM (""" + KEYWORD_COUNTS_BY_YEAR_SQL + r""")
)
SELECT a.year, a.word, a.count, a.rank, b.rank AS prev_rank
FROM ranked a LEFT JOIN ranked b
  ON b.word = a.word AND b.year = lpad(CAST(CAST(a.year AS INT) - 1 AS VARCHAR), 4, '0')
WHERE a.rank <= 10
"""

DISTINCTIVE_KEYWORDS_BY_YEAR_SQL = r"""
WITH counts AS (""" + KEYWORD_COUNTS_BY_YEAR_SQL + r"""),
totals AS (SELECT year, sum(count) AS total FROM counts GROUP BY year),
years AS (SELECT count(*) AS years FROM totals),
spread AS (SELECT word, count(*) AS spread FROM counts GROUP BY word),
scored AS (
  SELECT c.year, c.word, c.count, c.count / t.total * ln(y.years / s.spread) AS score
  FROM counts c JOIN totals t USING (year) JOIN spread s USING (word), years y
  WHERE s.spread < y.years
)
SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY year ORDER BY score DESC, word) <= 10
"""

KEYWORD_PAIRS_BY_YEAR_SQL = r"""
WITH vw AS (SELECT DISTINCT year, video_id, word FROM (""" + _tokens_sql(_GLUED) + r""")),
pairs AS (
  SELECT a.year, a.word AS word_a, b.word AS word_b, count(*) AS videos
  FROM vw a JOIN vw b ON a.video_id = b.video_id AND a.word < b.word
  GROUP BY a.year, a.word, b.word
)
SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY year ORDER BY videos DESC, word_a, word_b) <= 10
"""

PUBLISH_CLEAN_VIDEOS_TO_TOPIC_SQL = r"""
SELECT row_number() OVER (ORDER BY published_at, video_id) - 1 AS seq, video_id AS key,
       concat_ws(chr(9), regexp_replace(video_id, '[\t\r\n]', ' ', 'g'),
                 regexp_replace(title, '[\t\r\n]', ' ', 'g'),
                 regexp_replace(channel_id, '[\t\r\n]', ' ', 'g'),
                 regexp_replace(channel_title, '[\t\r\n]', ' ', 'g'),
                 strftime(published_at, '%Y-%m-%d %H:%M:%S+0000'),
                 strftime(trending_date, '%Y-%m-%d %H:%M:%S+00:00'),
                 CAST(view_count AS VARCHAR), CAST(likes AS VARCHAR), CAST(dislikes AS VARCHAR),
                 CAST(comment_count AS VARCHAR), regexp_replace(tags, '[\t\r\n]', ' ', 'g'),
                 regexp_replace(description, '[\t\r\n]', ' ', 'g'),
                 regexp_replace(comments, '[\t\r\n]', ' ', 'g')) AS value,
       published_at AS event_time
FROM (""" + CLEAN_TRENDING_VIDEOS_SQL + r""")
"""

INGEST_SNAPSHOT_CSVS_SQL = "SELECT * EXCLUDE (loaded_at) FROM trending_snapshots"


def _walk_sql(records: str, group: list[str], order: str, start_ms: int, end_ms: int,
              n: int = 10) -> str:
    """Numbered sequences with gaps and window-start fields, walked one record at a
    time by a recursive CTE (``walk``): state, burst count and change per record."""
    part = ", ".join(group)
    on = " AND ".join(f"s.{g} = w.{g}" for g in group)
    return rf"""
WITH RECURSIVE seq AS (
  SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY {order}) AS seq_no,
         epoch_us(t) // 1000 AS ms
  FROM ({records})
), gaps AS (
  SELECT *,
         CASE WHEN seq_no >= {n} THEN ms - lag(ms, {n - 1}) OVER w END AS gap,
         lag(t, {n - 1}) OVER w AS first_t, lag(f[1], {n - 1}) OVER w AS first_video,
         lag(f[2], {n - 1}) OVER w AS first_title, lag(f[4], {n - 1}) OVER w AS first_channel
  FROM seq WINDOW w AS (PARTITION BY {part} ORDER BY seq_no)
), walk AS (
  SELECT {part}, seq_no, coalesce(gap <= {start_ms}, false) AS in_burst,
         CASE WHEN gap <= {start_ms} THEN 1 ELSE 0 END AS bursts,
         CASE WHEN gap <= {start_ms} THEN 'START' END AS change
  FROM gaps WHERE seq_no = 1
  UNION ALL
  SELECT {", ".join("s." + g for g in group)}, s.seq_no,
         CASE WHEN NOT w.in_burst AND s.gap <= {start_ms} THEN true
              WHEN w.in_burst AND s.gap >= {end_ms} THEN false ELSE w.in_burst END,
         w.bursts + CASE WHEN NOT w.in_burst AND s.gap <= {start_ms} THEN 1 ELSE 0 END,
         CASE WHEN NOT w.in_burst AND s.gap <= {start_ms} THEN 'START'
              WHEN w.in_burst AND s.gap >= {end_ms} THEN 'END' END
  FROM walk w JOIN gaps s ON {on} AND s.seq_no = w.seq_no + 1
), walked AS (
  SELECT * FROM walk JOIN gaps USING ({part}, seq_no)
)
"""


def _changes_sql(walk: str, head: list[str], payload: list[str], n: int = 10) -> str:
    cols = {"video_id": "first_video", "title": "first_title", "channel_title": "first_channel"}
    pay = ", ".join(f"CASE WHEN change = 'START' THEN {cols[c]} END AS {c}" for c in payload)
    extra = "" if '"partition"' in head else ', "partition"'
    return walk + f"""
SELECT {", ".join(head)}, bursts AS burst_id, change AS kind{extra},
       "offset", timezone('UTC', t) AS event_time, gap AS gap_ms, {n} AS n,
       CASE WHEN change = 'START' THEN timezone('UTC', first_t) END AS start_time, {pay}
FROM walked WHERE change IS NOT NULL
"""


_WATCHED = "SELECT * FROM (" + _TOPIC_PARSED + ") WHERE t IS NOT NULL AND (" + _KW_ANY + ")"
_VALID = "SELECT * FROM (" + _TOPIC_PARSED + ") WHERE t IS NOT NULL"
_H = 3_600_000
_ALL_PAYLOAD = ["video_id", "title", "channel_title"]

DETECT_KEYWORD_BURSTS_SQL = _changes_sql(
    _walk_sql(_WATCHED, ['"partition"'], '"offset"', 6 * _H, 12 * _H), ['"partition"'], _ALL_PAYLOAD)

DETECT_BURSTS_SCALED_END_GAP_SQL = _changes_sql(
    _walk_sql(_WATCHED, ['"partition"'], '"offset"', 3 * _H, 6 * _H), ['"partition"'], _ALL_PAYLOAD)

DETECT_BURSTS_BY_KEYWORD_SQL = _changes_sql(
    _walk_sql("SELECT * FROM (" + _VALID + "), (VALUES ('volcano'), ('eclipse'), ('derby'), "
              "('blackout'), ('premiere'), ('wildfire')) AS k(keyword) "
              "WHERE contains(lower(value), keyword)",
              ['"partition"', "keyword"], '"offset"', 6 * _H, 12 * _H),
    ['"partition"', "keyword"], _ALL_PAYLOAD)

DETECT_BURSTS_BY_CHANNEL_SQL = _changes_sql(
    _walk_sql("SELECT *, f[4] AS channel_title FROM (" + _VALID + ")",
              ['"partition"', "channel_title"], '"offset"', 6 * _H, 12 * _H),
    ['"partition"', "channel_title"], ["video_id", "title"])

DETECT_BURSTS_EVENT_ORDER_SQL = (
    "SELECT * EXCLUDE (g) FROM (" + _changes_sql(
        _walk_sql("SELECT *, 0 AS g FROM (" + _WATCHED + ")", ["g"], 't, "partition", "offset"',
                  6 * _H, 12 * _H), ["g"], _ALL_PAYLOAD) + ")")

BURST_STATE_FLAGS_SQL = _walk_sql(_WATCHED, ['"partition"'], '"offset"', 6 * _H, 12 * _H) + r"""
SELECT "partition", "offset", gap AS gap_ms, in_burst, bursts AS burst_id FROM walked
"""

BURST_SUMMARIES_SQL = _walk_sql(_WATCHED, ['"partition"'], '"offset"', 6 * _H, 12 * _H) + r"""
, starts AS (SELECT "partition", bursts, "offset", t, first_t, seq_no FROM walked WHERE change = 'START'),
ends AS (SELECT "partition", bursts, "offset", t, seq_no FROM walked WHERE change = 'END'),
last AS (SELECT "partition", max(seq_no) AS last_seq FROM walked GROUP BY "partition")
SELECT s."partition", s.bursts AS burst_id, s."offset" AS start_offset, timezone('UTC', s.t) AS started_at,
       timezone('UTC', s.first_t) AS start_time, e."offset" AS end_offset, timezone('UTC', e.t) AS ended_at,
       coalesce(e.seq_no, l.last_seq) - s.seq_no + 1 AS records, e."offset" IS NULL AS open
FROM starts s LEFT JOIN ends e USING ("partition", bursts) JOIN last l USING ("partition")
"""

BURST_ALERT_TEXT_SQL = r"""
SELECT "partition", burst_id, kind,
       CASE WHEN kind = 'START' THEN
         'START event-id:' || burst_id || ': start:' || strftime(start_time, '%a %b %d %H:%M:%S UTC %Y')
         || chr(10) || 'rate: ' || n || ' records in ' || gap_ms || ' ms'
         || chr(10) || 'title: ' || title || chr(10) || 'channel_title: ' || channel_title
         || chr(10) || 'video_link: https://www.youtube.com/watch?v=' || video_id
       ELSE 'END event-id:' || burst_id || chr(10) || 'rate: ' || n || ' records in ' || gap_ms || ' ms'
            || chr(10) END AS alert
FROM (""" + DETECT_KEYWORD_BURSTS_SQL + r""")
"""

_RANKED_WORDS = "SELECT DISTINCT word FROM (" + TOP_KEYWORDS_BY_YEAR_SQL + ")"

TRENDING_KEYWORD_BURSTS_SQL = _changes_sql(
    _walk_sql("SELECT * FROM (" + _VALID + ") v WHERE EXISTS (SELECT 1 FROM (" + _RANKED_WORDS
              + ") r WHERE contains(lower(v.value), r.word))",
              ['"partition"'], '"offset"', 6 * _H, 12 * _H), ['"partition"'], _ALL_PAYLOAD)

TRENDING_WORD_BURSTS_SQL = _changes_sql(
    _walk_sql("SELECT v.*, r.word AS keyword FROM (" + _VALID + ") v JOIN (" + _RANKED_WORDS
              + ") r ON contains(lower(v.value), r.word)",
              ['"partition"', "keyword"], '"offset"', 6 * _H, 12 * _H),
    ['"partition"', "keyword"], _ALL_PAYLOAD)


CLEAN_TSV_ROUNDTRIP_SQL = r"""
SELECT nullif(video_id, '') AS video_id, nullif(title, '') AS title, nullif(channel_id, '') AS channel_id,
       nullif(channel_title, '') AS channel_title,
       strftime(published_at, '%Y-%m-%d %H:%M:%S+0000') AS published_at,
       strftime(trending_date, '%Y-%m-%d %H:%M:%S+00:00') AS trending_date,
       CAST(view_count AS VARCHAR) AS view_count, CAST(likes AS VARCHAR) AS likes,
       CAST(dislikes AS VARCHAR) AS dislikes, CAST(comment_count AS VARCHAR) AS comment_count,
       nullif(tags, '') AS tags, nullif(description, '') AS description, nullif(comments, '') AS comments
FROM (""" + CLEAN_TRENDING_VIDEOS_SQL + r""")
"""

TAG_COOCCURRENCE_COMPONENTS_SQL = r"""
WITH RECURSIVE best AS (""" + MOST_VIEWED_SNAPSHOT_SQL + r"""),
pieces AS (
  SELECT DISTINCT video_id, lower(trim(t, ' ')) AS tag
  FROM best, unnest(string_split(tags, '|')) AS u(t) WHERE tags IS NOT NULL
), tags AS (SELECT * FROM pieces WHERE tag <> '' AND tag <> '[none]'),
edges AS (SELECT DISTINCT a.tag AS src, b.tag AS dst FROM tags a JOIN tags b USING (video_id)),
reach(tag, other) AS (
  SELECT src, dst FROM edges
  UNION
  SELECT r.tag, e.dst FROM reach r JOIN edges e ON e.src = r.other
), comp AS (SELECT tag, min(other) AS component FROM reach GROUP BY tag)
SELECT tag, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp
"""


CHANNEL_DAILY_VIEWS_SQL = r"""
WITH per_video AS (
  SELECT channelId AS channel_id, trending_date, video_id, max(view_count) AS v
  FROM trending_snapshots WHERE channelId IS NOT NULL AND view_count IS NOT NULL
  GROUP BY channelId, trending_date, video_id
)
SELECT channel_id, trending_date, count(*) AS videos, sum(v)::BIGINT AS views, max(v) AS peak_views
FROM per_video GROUP BY channel_id, trending_date
"""


VIDEO_LIFECYCLE_SQL = r"""
WITH per_country AS (
  SELECT video_id, country, min(trending_date) AS first_c, max(trending_date) AS last_c
  FROM trending_snapshots GROUP BY video_id, country
)
SELECT video_id, min(first_c) AS first_day, max(last_c) AS last_day, count(*) AS countries,
       list(country ORDER BY first_c, country) AS country_order,
       floor((epoch_us(max(first_c)) - epoch_us(min(first_c))) / 86400e6)::INT AS spread_days
FROM per_country GROUP BY video_id
"""


BURST_KEYWORD_OVERLAP_SQL = _walk_sql(_WATCHED, ['"partition"'], '"offset"', 6 * _H, 12 * _H) + r"""
SELECT "partition", bursts AS burst_id, k.keyword, count(*) AS records
FROM walked, (VALUES ('volcano'), ('eclipse'), ('derby'), ('blackout'), ('premiere'), ('wildfire')) AS k(keyword)
WHERE (in_burst OR change = 'END') AND contains(lower(value), k.keyword)
GROUP BY "partition", bursts, k.keyword
"""


BY_QUERY = {
    "clean_trending_videos": CLEAN_TRENDING_VIDEOS_SQL,
    "keyword_counts_by_year": KEYWORD_COUNTS_BY_YEAR_SQL,
    "top_keywords_by_year": TOP_KEYWORDS_BY_YEAR_SQL,
    "parse_topic_records": PARSE_TOPIC_RECORDS_SQL,
    "topic_record_rejects": TOPIC_RECORD_REJECTS_SQL,
    "keyword_filter_records": KEYWORD_FILTER_RECORDS_SQL,
    "record_gaps": RECORD_GAPS_SQL,
    "duplicate_topic_records": DUPLICATE_TOPIC_RECORDS_SQL,
    "late_topic_records": LATE_TOPIC_RECORDS_SQL,
    "daily_trending_counts": DAILY_TRENDING_COUNTS_SQL,
    "trending_days_per_video": TRENDING_DAYS_PER_VIDEO_SQL,
    "clean_tweet_dump": CLEAN_TWEET_DUMP_SQL,
    "clean_user_dump": CLEAN_USER_DUMP_SQL,
    "clean_geo_dump": CLEAN_GEO_DUMP_SQL,
    "most_viewed_snapshot": MOST_VIEWED_SNAPSHOT_SQL,
    "latest_snapshot_per_video_country": LATEST_SNAPSHOT_PER_VIDEO_COUNTRY_SQL,
    "videos_in_many_countries": VIDEOS_IN_MANY_COUNTRIES_SQL,
    "time_to_trend": TIME_TO_TREND_SQL,
    "view_growth_between_snapshots": VIEW_GROWTH_BETWEEN_SNAPSHOTS_SQL,
    "category_share_by_country": CATEGORY_SHARE_BY_COUNTRY_SQL,
    "channel_title_history": CHANNEL_TITLE_HISTORY_SQL,
    "repeated_snapshots_report": REPEATED_SNAPSHOTS_REPORT_SQL,
    "late_snapshots_report": LATE_SNAPSHOTS_REPORT_SQL,
    "snapshot_profile": SNAPSHOT_PROFILE_SQL,
    "distinct_video_counts": DISTINCT_VIDEO_COUNTS_SQL,
    "engagement_rates": ENGAGEMENT_RATES_SQL,
    "top_channels_by_year": TOP_CHANNELS_BY_YEAR_SQL,
    "cleaning_funnel": CLEANING_FUNNEL_SQL,
    "dropped_videos_report": DROPPED_VIDEOS_REPORT_SQL,
    "export_clean_videos_tsv": EXPORT_CLEAN_VIDEOS_TSV_SQL,
    "top_keywords_by_year_spaced": TOP_KEYWORDS_BY_YEAR_SPACED_SQL,
    "top_keywords_by_month": TOP_KEYWORDS_BY_MONTH_SQL,
    "keyword_video_reach_by_year": KEYWORD_VIDEO_REACH_BY_YEAR_SQL,
    "video_keyword_tokens": VIDEO_KEYWORD_TOKENS_SQL,
    "top_tags_by_year": TOP_TAGS_BY_YEAR_SQL,
    "keyword_match_counts": KEYWORD_MATCH_COUNTS_SQL,
    "keyword_filter_titles": KEYWORD_FILTER_TITLES_SQL,
    "clean_country_videos": CLEAN_COUNTRY_VIDEOS_SQL,
    "top_keywords_by_country_year": TOP_KEYWORDS_BY_COUNTRY_YEAR_SQL,
    "geo_tweets_by_country": GEO_TWEETS_BY_COUNTRY_SQL,
    "dump_rejected_lines": DUMP_REJECTED_LINES_SQL,
    "dump_file_summary": DUMP_FILE_SUMMARY_SQL,
    "topic_records_to_videos": TOPIC_RECORDS_TO_VIDEOS_SQL,
    "stream_keyword_counts": STREAM_KEYWORD_COUNTS_SQL,
    "stream_hourly_record_counts": STREAM_HOURLY_RECORD_COUNTS_SQL,
    "stream_dedup_records": STREAM_DEDUP_RECORDS_SQL,
    "keyword_rank_changes": KEYWORD_RANK_CHANGES_SQL,
    "distinctive_keywords_by_year": DISTINCTIVE_KEYWORDS_BY_YEAR_SQL,
    "keyword_pairs_by_year": KEYWORD_PAIRS_BY_YEAR_SQL,
    "publish_clean_videos_to_topic": PUBLISH_CLEAN_VIDEOS_TO_TOPIC_SQL,
    "stream_keyword_filter": KEYWORD_FILTER_RECORDS_SQL,
    "stream_parse_records": PARSE_TOPIC_RECORDS_SQL,
    "stream_clean_videos": CLEAN_TRENDING_VIDEOS_SQL,
    "upsert_clean_videos": CLEAN_TRENDING_VIDEOS_SQL,
    "detect_keyword_bursts": DETECT_KEYWORD_BURSTS_SQL,
    "detect_bursts_scaled_end_gap": DETECT_BURSTS_SCALED_END_GAP_SQL,
    "detect_bursts_by_keyword": DETECT_BURSTS_BY_KEYWORD_SQL,
    "detect_bursts_by_channel": DETECT_BURSTS_BY_CHANNEL_SQL,
    "detect_bursts_event_order": DETECT_BURSTS_EVENT_ORDER_SQL,
    "burst_state_flags": BURST_STATE_FLAGS_SQL,
    "burst_summaries": BURST_SUMMARIES_SQL,
    "burst_alert_text": BURST_ALERT_TEXT_SQL,
    "trending_keyword_bursts": TRENDING_KEYWORD_BURSTS_SQL,
    "trending_word_bursts": TRENDING_WORD_BURSTS_SQL,
    "stream_detect_bursts": DETECT_KEYWORD_BURSTS_SQL,
    "clean_tsv_roundtrip": CLEAN_TSV_ROUNDTRIP_SQL,
    "tag_cooccurrence_components": TAG_COOCCURRENCE_COMPONENTS_SQL,
    "channel_daily_views": CHANNEL_DAILY_VIEWS_SQL,
    "video_lifecycle": VIDEO_LIFECYCLE_SQL,
    "burst_keyword_overlap": BURST_KEYWORD_OVERLAP_SQL,
    "stream_bursts_by_channel": DETECT_BURSTS_BY_CHANNEL_SQL,
}
