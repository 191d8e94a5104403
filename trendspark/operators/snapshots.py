"""Reports over the raw snapshot table (no cleaning).

All of these are grouped aggregates with a partial step before the shuffle;
the few windows run over groups bounded by the calendar (one row per
trending day of one video in one country) or by a channel's titles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendspark.operators.cleaning import best_row
from trendspark.schemas import SNAPSHOTS

HOUR_S = 3600.0
LATE_AFTER_S = 24 * 3600


def lateness_seconds() -> F.Column:
    return F.unix_micros("loaded_at") / 1e6 - F.unix_micros("trending_date") / 1e6


def most_viewed_snapshot(raw: DataFrame) -> DataFrame:
    """Per video, the whole raw row with the most views (other nulls allowed)."""
    order = [-F.col("view_count"), F.col("country"), F.col("trending_date"), F.col("loaded_at")]
    return best_row(raw.where(F.col("view_count").isNotNull()), ["video_id"], order)


def latest_snapshot(raw: DataFrame) -> DataFrame:
    """Per video and country, the row with the latest trending day, then load time."""
    order = [-F.unix_micros("trending_date"), -F.unix_micros("loaded_at")]
    return best_row(raw, ["video_id", "country"], order)


def trending_days(raw: DataFrame) -> DataFrame:
    return (raw.groupBy("video_id", "country")
            .agg(F.count_distinct("trending_date").alias("days"),
                 F.min("trending_date").alias("first_day"),
                 F.max("trending_date").alias("last_day"),
                 F.max("view_count").alias("max_views")))


def many_countries(raw: DataFrame, at_least: int = 3) -> DataFrame:
    per = (raw.groupBy("video_id", "country").agg(F.min("trending_date").alias("_first"))
           .groupBy("video_id")
           .agg(F.count(F.lit(1)).alias("countries"),
                F.array_sort(F.collect_list("country")).alias("country_list"),
                F.min("_first").alias("first_day")))
    return per.where(F.col("countries") >= at_least)


def time_to_trend(raw: DataFrame) -> DataFrame:
    per = raw.groupBy("video_id").agg(F.min("publishedAt").alias("published_at"),
                                       F.min("trending_date").alias("first_trending"))
    return (per.where(F.col("published_at").isNotNull())
            .withColumn("hours_to_trend",
                        (F.unix_micros("first_trending") - F.unix_micros("published_at")) / 1e6 / HOUR_S))


def daily_counts(raw: DataFrame) -> DataFrame:
    return (raw.groupBy("country", "trending_date")
            .agg(F.count_distinct("video_id").alias("videos"),
                 F.count(F.lit(1)).alias("snapshot_rows"),
                 F.sum((lateness_seconds() > LATE_AFTER_S).cast("long")).alias("late_rows")))


def view_growth(raw: DataFrame) -> DataFrame:
    daily = (raw.where(F.col("view_count").isNotNull())
             .groupBy("video_id", "country", "trending_date")
             .agg(F.max("view_count").alias("view_count")))
    w = Window.partitionBy("video_id", "country").orderBy("trending_date")
    return (daily.withColumn("prev_date", F.lag("trending_date").over(w))
            .withColumn("prev_views", F.lag("view_count").over(w))
            .where(F.col("prev_date").isNotNull())
            .withColumn("views_gained", F.col("view_count") - F.col("prev_views"))
            .withColumn("days_between",
                        F.floor((F.unix_micros("trending_date") - F.unix_micros("prev_date"))
                                / (86400 * 1_000_000)).cast("int")))


def category_share(raw: DataFrame) -> DataFrame:
    rows = raw.where(F.col("categoryId").isNotNull())
    per = rows.groupBy("country", F.col("categoryId").alias("category_id")).agg(
        F.count_distinct("video_id").alias("videos"))
    totals = rows.groupBy("country").agg(F.count_distinct("video_id").alias("_all"))
    return (per.join(totals, "country")
            .select("country", "category_id", "videos",
                    (F.col("videos") / F.col("_all")).cast("double").alias("share")))


def channel_titles(raw: DataFrame) -> DataFrame:
    pairs = (raw.where(F.col("channelId").isNotNull() & F.col("channelTitle").isNotNull())
             .groupBy(F.col("channelId").alias("channel_id"), F.col("channelTitle").alias("channel_title"))
             .agg(F.min("trending_date").alias("first_seen"), F.max("trending_date").alias("last_seen")))
    w = Window.partitionBy("channel_id")
    return (pairs.withColumn("version", F.row_number().over(w.orderBy("first_seen", "channel_title"))
                             .cast("int"))
            .withColumn("titles", F.count(F.lit(1)).over(w)))


def repeated_snapshots(raw: DataFrame) -> DataFrame:
    cols = [f.name for f in SNAPSHOTS.fields]
    content = [c for c in cols if c != "loaded_at"]
    key = ["video_id", "country", "trending_date"]
    # Distinct whole rows per key: count distinct row structs, inside which
    # null fields compare equal.
    return (raw.groupBy(*key)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(F.struct(*cols)).alias("distinct_rows"),
                 F.count_distinct(F.struct(*content)).alias("distinct_contents"))
            .where(F.col("rows") >= 2))


def late_snapshots(raw: DataFrame) -> DataFrame:
    late = lateness_seconds()
    return (raw.groupBy("country")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum((late > LATE_AFTER_S).cast("long")).alias("late_rows"),
                 F.max(late / HOUR_S).alias("max_lateness_hours")))


def profile(raw: DataFrame) -> DataFrame:
    """Each column's type and non-null count, with the row count."""
    names = {"StringType()": "string", "LongType()": "bigint", "TimestampType()": "timestamp",
             "BooleanType()": "boolean", "IntegerType()": "int", "DoubleType()": "double"}
    fields = raw.schema.fields
    aggs = [F.count(F.col(f.name)).alias(f"_{i}") for i, f in enumerate(fields)]
    counted = raw.agg(F.count(F.lit(1)).alias("_total"), *aggs)
    rows = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                              F.lit(names.get(repr(f.dataType), f.dataType.simpleString()))
                              .alias("data_type"),
                              F.col(f"_{i}").alias("non_null"))
                     for i, f in enumerate(fields)])
    return counted.select(F.inline(rows), F.col("_total").alias("total_rows"))


def approx_daily_videos(raw: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct videos per country and day from HLL sketches.

    The per-day sketches are mergeable: ``hll_union_agg`` over them gives any
    coarser grain (week, month, all countries) without rescanning rows.  The
    estimate is taken from a merged sketch: that one does not depend on row order.
    """
    return (daily_video_sketches(raw, lg_config_k)
            .select("country", "trending_date",
                    F.hll_sketch_estimate(F.hll_union("sketch", "sketch")).cast("double").alias("approx_videos")))


def daily_video_sketches(raw: DataFrame, lg_config_k: int = 14) -> DataFrame:
    return (raw.groupBy("country", "trending_date")
            .agg(F.hll_sketch_agg("video_id", lg_config_k).alias("sketch")))


def view_percentiles(best: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of peak views per category."""
    rows = best.where(F.col("categoryId").isNotNull())
    return (rows.groupBy(F.col("categoryId").alias("category_id"))
            .agg(F.count(F.lit(1)).alias("videos"),
                 F.percentile_approx("view_count", [0.5, 0.9, 0.99], accuracy).alias("_p"))
            .select("category_id", "videos", F.col("_p")[0].alias("p50"),
                    F.col("_p")[1].alias("p90"), F.col("_p")[2].alias("p99")))


def channel_daily_views(raw: DataFrame) -> DataFrame:
    """Per channel and trending day: videos, their summed views and the peak.

    A video's views on a day are its greatest count that day over all
    countries, so copies and several countries never count twice.  Two
    grouped aggregates, both with a partial step before their shuffle, so a
    channel holding a large share of the rows never lands whole in one task.
    """
    per_video = (raw.where(F.col("channelId").isNotNull() & F.col("view_count").isNotNull())
                 .groupBy(F.col("channelId").alias("channel_id"), "trending_date", "video_id")
                 .agg(F.max("view_count").alias("_views")))
    return (per_video.groupBy("channel_id", "trending_date")
            .agg(F.count(F.lit(1)).alias("videos"), F.sum("_views").alias("views"),
                 F.max("_views").alias("peak_views")))


def video_lifecycle(raw: DataFrame) -> DataFrame:
    """Per video: first and last trending day anywhere, the countries in the
    order it reached them, and the days from its first country to its last.

    The per-country first days are one grouped aggregate; the per-video list
    holds one entry per country, so it is bounded by the number of countries.
    """
    per_country = raw.groupBy("video_id", "country").agg(
        F.min("trending_date").alias("_first"), F.max("trending_date").alias("_last"))
    per_video = per_country.groupBy("video_id").agg(
        F.min("_first").alias("first_day"), F.max("_last").alias("last_day"),
        F.max("_first").alias("_latest_entry"),
        F.count(F.lit(1)).alias("countries"),
        F.array_sort(F.collect_list(F.struct("_first", "country"))).alias("_entries"))
    return per_video.select(
        "video_id", "first_day", "last_day", "countries",
        F.transform("_entries", lambda e: e["country"]).alias("country_order"),
        F.floor((F.unix_micros("_latest_entry") - F.unix_micros("first_day")) / (86400 * 1_000_000))
        .cast("int").alias("spread_days"))
