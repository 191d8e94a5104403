"""How videos, channels and words come and go over months, weeks and countries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendspark.functions import text as TX
from trendspark.functions import time as TM
from trendspark.operators.keywords import top_k


def return_cohorts(snapshots: DataFrame) -> DataFrame:
    """Channels by the month they first trended, and how many trend again in each later month.

    A channel's set of months is small however many rows it has, so a large
    channel is reduced before the shuffle.
    """
    month = F.year("trending_date") * 12 + F.month("trending_date") - 1
    channels = (snapshots.where(F.col("channelId").isNotNull())
                .groupBy("channelId").agg(F.collect_set(month).alias("_months")))
    active = (channels.select(F.array_min("_months").alias("_first"), F.explode("_months").alias("_month"))
              .groupBy("_first", (F.col("_month") - F.col("_first")).alias("months_later"))
              .agg(F.count(F.lit(1)).alias("channels")))
    size = F.max(F.when(F.col("months_later") == 0, F.col("channels"))).over(Window.partitionBy("_first"))
    name = F.format_string("%04d-%02d", F.floor(F.col("_first") / 12), F.col("_first") % 12 + 1)
    return (active.withColumn("cohort_size", size)
            .select(name.alias("cohort_month"), "months_later", "cohort_size", "channels",
                    (F.col("channels") / F.col("cohort_size")).alias("share")))


def _country_pairs(df: DataFrame, entries: Column) -> DataFrame:
    """Each two entries ``a`` and ``b`` of a short array of structs that start with the country."""
    return (df.select(F.array_sort(entries).alias("_all"))
            .select("_all", F.posexplode("_all").alias("_at", "a"))
            .select("a", F.explode(F.slice("_all", F.col("_at") + 2, F.size("_all"))).alias("b")))


def country_overlap(snapshots: DataFrame) -> DataFrame:
    """For each two countries: the videos they share and which had them first.

    Pairs are listed per video over the countries it reached, never over videos.
    """
    first = (snapshots.groupBy("video_id", "country")
             .agg(F.to_date(F.min("trending_date")).alias("day")))
    totals = first.groupBy("country").agg(F.count(F.lit(1)).alias("videos"))
    every = _country_pairs(totals.agg(F.collect_list(F.struct("country", "videos")).alias("_list")), F.col("_list"))
    reached = first.groupBy("video_id").agg(F.collect_list(F.struct("country", "day")).alias("_list"))
    lag = F.datediff("b.day", "a.day")
    shared = (_country_pairs(reached, F.col("_list"))
              .groupBy(F.col("a.country").alias("country_a"), F.col("b.country").alias("country_b"))
              .agg(F.count(F.lit(1)).alias("shared"), F.count_if(lag > 0).alias("a_first"),
                   F.count_if(lag < 0).alias("b_first"), F.count_if(lag == 0).alias("same_day"),
                   F.avg(lag).alias("mean_lag_days")))
    counts = ("shared", "a_first", "b_first", "same_day")
    joined = (every.select(F.col("a.country").alias("country_a"), F.col("b.country").alias("country_b"),
                           (F.col("a.videos") + F.col("b.videos")).alias("_both"))
              .join(shared, ["country_a", "country_b"], "left").fillna(0, list(counts)))
    return joined.select("country_a", "country_b", "shared",
                         (F.col("shared") / (F.col("_both") - F.col("shared"))).alias("similarity"),
                         "a_first", "b_first", "same_day", "mean_lag_days")


def weekly_rises(tokens: DataFrame, k: int = 10) -> DataFrame:
    """Per ISO week, the ``k`` words whose counts rise most against the week before."""
    counts = (tokens.groupBy(F.date_trunc("week", "published_at").alias("week_start"), "word")
              .agg(F.count(F.lit(1)).alias("count")))
    weeks = Window.partitionBy("word").orderBy("week_start")
    follows = F.lag("week_start").over(weeks) == F.col("week_start") - F.expr("INTERVAL 7 DAYS")
    rises = (counts.withColumn("prev_count", F.when(follows, F.lag("count").over(weeks)).otherwise(F.lit(0)))
             .withColumn("rise", F.col("count") - F.col("prev_count")).where(F.col("rise") > 0))
    return top_k(rises, ["week_start"], [F.desc("rise"), F.asc("word")], k).select(
        "week_start", "word", "count", "prev_count", "rise")


def words_in_tweets(ranking: DataFrame, tweets: DataFrame) -> DataFrame:
    """Add to each ``month`` and ``word`` how many tweets used it that month and the month before."""
    sent = TM.parse_leading_datetime(F.col("c2"))
    used = (tweets.select(F.trunc(sent, "month").alias("_month"),
                          F.explode(F.array_distinct(TX.tokens("c5"))).alias("word"))
            .where(F.col("_month").isNotNull())
            .join(ranking.select("word").distinct(), "word", "left_semi")
            .groupBy("_month", "word").agg(F.count(F.lit(1)).alias("_n")))
    none = F.lit(0).cast("long")
    both = (used.select("word", F.inline(F.array(
                F.struct(TX.month_of("_month").alias("month"), F.col("_n").alias("tweets"), none.alias("prev_tweets")),
                F.struct(TX.month_of(F.add_months("_month", 1)).alias("month"), none.alias("tweets"),
                         F.col("_n").alias("prev_tweets")))))
            .groupBy("month", "word").agg(F.sum("tweets").alias("tweets"), F.sum("prev_tweets").alias("prev_tweets")))
    return (ranking.join(both, ["month", "word"], "left").fillna(0, ["tweets", "prev_tweets"])
            .select("month", "word", "count", "tweets", "prev_tweets"))
