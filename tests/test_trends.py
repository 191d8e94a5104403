"""Jobs over time and between countries, and tweets with authors, against reference SQL."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tests.conftest import duck_for, duck_rows, spark_rows
from trendspark.operators.matching import latest_before
from trendspark.plans import dumps, streams, trends, trends_sql

JOBS = [
    (trends.channel_return_cohorts, trends_sql.CHANNEL_RETURN_COHORTS_SQL),
    (trends.country_trend_overlap, trends_sql.COUNTRY_TREND_OVERLAP_SQL),
    (trends.weekly_keyword_trends, trends_sql.WEEKLY_KEYWORD_TRENDS_SQL),
    (trends.video_keywords_in_tweets, trends_sql.VIDEO_KEYWORDS_IN_TWEETS_SQL),
    (dumps.tweets_with_authors, trends_sql.TWEETS_WITH_AUTHORS_SQL),
    (trends.geo_tweets_with_top_video, trends_sql.GEO_TWEETS_WITH_TOP_VIDEO_SQL),
    (trends.tweets_during_bursts, trends_sql.TWEETS_DURING_BURSTS_SQL),
    (trends.unbeaten_videos, trends_sql.UNBEATEN_VIDEOS_SQL),
    (trends.trending_totals_by_level, trends_sql.TRENDING_TOTALS_BY_LEVEL_SQL),
    (streams.stream_user_sessions, trends_sql.USER_SESSIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", JOBS, ids=lambda x: getattr(x, "__name__", ""))
def test_job_matches_reference_sql(spark, data_root, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    expected = duck_rows(duck_for(data_dir), sql)
    assert expected and spark_rows(job(spark, data_dir)) == expected


def test_sessions_survive_a_restart_and_late_events(spark, scratch):
    """The second file closes gaps between visits of the first and adds an event exactly one pause later."""
    def write(name, rows):
        rows = [(i, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=h), u, t) for i, (h, u, t) in enumerate(rows)]
        spark.createDataFrame(rows, "event_id long, ts timestamp, user_id long, event_type string").coalesce(1).write.mode("append").parquet(name)

    folder, out = f"{scratch}/visits", f"{scratch}/visits-out"
    write(f"{folder}/events.parquet", [(0, 1, "view"), (10, 1, "purchase"), (0, 2, None)])
    assert streams.stream_user_sessions(spark, folder, out).count() == 3
    write(f"{folder}/events.parquet", [(5, 1, "view"), (6, 2, "view"), (11.5, 2, "view")])
    got = streams.stream_user_sessions(spark, folder, out).orderBy("user_id", "session_start").collect()
    assert [tuple(r)[3:] for r in got] == [(3, 1, 2), (1, 0, 0), (2, 0, 1)]


def test_latest_before_carries_values_over_months(spark):
    """Ties, missing keys and times, and matches many months old, against a plain search."""
    pick = random.Random(3)
    def rows(n):
        return [(i, pick.choice(["a", "a", "a", "b", None]), None if i % 17 == 0 else dt.datetime(2020, 1, 1) + dt.timedelta(days=pick.randrange(900)))
                for i in range(n)]
    left, right = rows(300), rows(12)
    frames = [spark.createDataFrame(r, "id long, k string, t timestamp") for r in (left, right)]
    got = {r.id: r.found and r.found.id for r in latest_before(*frames, ["k"], "t", "t", "found").collect()}
    for i, k, t in left:
        older = [(u, j) for j, x, u in right if k is not None and x == k and t and u and u <= t]
        assert got[i] == (max(older)[1] if older else None)
