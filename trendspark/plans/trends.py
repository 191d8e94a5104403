"""Jobs that follow channels, videos and words over time and between countries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.functions import text as TX
from trendspark.functions import time as TM
from trendspark.operators import dumps as D
from trendspark.operators import matching as MA
from trendspark.operators import records as R
from trendspark.operators import snapshots as SN
from trendspark.operators import standing as ST
from trendspark.operators import trends as TR
from trendspark.plans import keywords, topic
from trendspark.plans.common import prepare
from trendspark.session import cut_lineage
from trendspark.sources import tables


def channel_return_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many channels of each first month trend again later."""
    prepare(spark)
    return TR.return_cohorts(tables.snapshots(spark, data_dir))


def country_trend_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many trending videos two countries share, and which had them first."""
    prepare(spark)
    return TR.country_overlap(tables.snapshots(spark, data_dir))


def weekly_keyword_trends(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The keywords that rise most from one week to the next."""
    return TR.weekly_rises(keywords.tokens(spark, data_dir), k)


def video_keywords_in_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether tweets use each month's top video keywords, then or a month earlier."""
    ranking = cut_lineage(keywords.top_keywords_by_month(spark, data_dir))  # a few words a month
    return TR.words_in_tweets(ranking, D.clean_dump(tables.dump_lines(spark, data_dir, "tweet"), D.TWEETS))


def geo_tweets_with_top_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each located tweet with the video that led its country's latest trending list when it was posted."""
    prepare(spark)
    tweets = (D.clean_dump(tables.dump_lines(spark, data_dir, "geo"), D.GEO)
              .select("line_id", "c1", F.col("c32").alias("country"), TM.parse_leading_datetime(F.col("c2")).alias("posted_at")))
    leader = F.min(F.struct((-F.col("view_count")).alias("minus_views"), "video_id"))
    leaders = (tables.snapshots(spark, data_dir).where(F.col("view_count").isNotNull())
               .groupBy("country", "trending_date").agg(leader.alias("top")))
    found = MA.latest_before(tweets, leaders, ["country"], "posted_at", "trending_date", "list")
    day = F.col("list.trending_date")
    return found.select("line_id", "c1", "country", "posted_at", day.alias("trending_date"), F.col("list.top.video_id").alias("video_id"),
                        (-F.col("list.top.minus_views")).alias("view_count"),
                        F.floor((F.unix_micros("posted_at") - F.unix_micros(day)) / 86_400_000_000).cast("long").alias("days_old"))


def tweets_during_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each burst of a watched keyword, the tweets that use the word while it lasts and in the equally long time before."""
    changes = cut_lineage(topic.detect_bursts_by_keyword(spark, data_dir))
    key = ["partition", "keyword", "burst_id"]
    records = R.with_fields(tables.topic_records(spark, data_dir)).where(F.col("reason").isNull())
    last = (records.select("partition", "event_time", F.explode(TX.matched_keywords("value", R.WATCHED_KEYWORDS)).alias("keyword"))
            .groupBy("partition", "keyword").agg(F.max("event_time").alias("last_time")))
    ends = changes.where("kind = 'END'").select(*key, F.col("event_time").alias("ended"))
    spans = (changes.where("kind = 'START'").select(*key, "start_time").join(ends, key, "left").join(last, key[:2], "left")
             .select(*key, "start_time", F.coalesce("ended", "last_time").alias("end_time"), F.col("ended").isNull().alias("open"),
                     F.lit("").alias("any")))
    tweets = (D.clean_dump(tables.dump_lines(spark, data_dir, "tweet"), D.TWEETS)
              .select(TM.parse_leading_datetime(F.col("c2")).alias("sent"), "c5").where(F.col("sent").isNotNull()))
    mentions = tweets.select("sent", F.explode(TX.matched_keywords("c5", R.WATCHED_KEYWORDS)).alias("keyword"))
    start, after = F.col("start_time"), F.col("end_time") + F.expr("INTERVAL 1 MICROSECOND")
    before = F.timestamp_micros(2 * F.unix_micros("start_time") - F.unix_micros("end_time"))
    counted = MA.count_within(spans, mentions, "keyword", "sent", {"tweets_during": (start, after), "tweets_before": (before, start)})
    counted = MA.count_within(counted, tweets.withColumn("any", F.lit("")), "any", "sent", {"all_tweets": (start, after)})
    return counted.select(*key, "start_time", "end_time", "open", "tweets_during", "all_tweets", "tweets_before")


def unbeaten_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's videos that no other one beats in views, likes and comments together."""
    prepare(spark)
    return ST.unbeaten(SN.most_viewed_snapshot(tables.snapshots(spark, data_dir)))


def trending_totals_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trending videos and channels at every level of country, category and month."""
    prepare(spark)
    return ST.totals_by_level(tables.snapshots(spark, data_dir))
