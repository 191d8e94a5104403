"""Cleaning raw trending snapshots into one row per video.

The rules, in order:

1. a missing description becomes one space;
2. rows with a missing value in any column are dropped;
3. per video the most viewed row is kept (ties: smallest country, earliest
   trending day, earliest load time, then the remaining columns);
4. the video is dropped when that row has comments or ratings disabled,
   with no fallback to another row;
5. tags ``[None]`` become a space and every pipe a space;
6. title, channel title, description and tags keep only printable ASCII,
   tab and newline;
7. a video whose title or channel title has no ASCII letter is dropped.

The arg-max of step 3 is an aggregate (``min`` of a struct whose first
field is the negated view count), so Spark combines rows map-side before
the shuffle and a video with very many snapshots never lands whole in one
task.  Exact copies of a row give the same struct and never change the
winner.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.functions import text as TX
from trendspark.schemas import SNAPSHOT_NAMES

TEXT_COLUMNS = ("title", "channelTitle", "description", "tags")


def fill_description(df: DataFrame) -> DataFrame:
    return df.fillna({"description": " "})


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (all columns by default)."""
    return df.dropna(how="any", subset=list(columns) if columns else None)


def best_row(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, per ``key``, the whole row that sorts first by ``order``.

    ``order`` holds ascending sort keys (negate a column to sort it
    descending).  Remaining columns break ties in table order, nulls first,
    text by code point and false before true, so the winner never depends on
    input order.  Implemented as ``min(struct(order..., row))``: a mergeable
    aggregate with a partial step before the shuffle.
    """
    key = list(key)
    rest = [c for c in df.columns if c not in key]
    # One flat struct: the sort keys, then the row's own columns.
    packed = F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(order)], *rest)
    return (df.groupBy(*key).agg(F.min(packed).alias("_best"))
            .select(*key, *[F.col("_best").getField(c).alias(c) for c in rest])
            .select(*df.columns))


def keep_most_viewed(df: DataFrame, key: Sequence[str] = ("video_id",)) -> DataFrame:
    """Most views first; then smallest country, earliest trending day, earliest load."""
    order = [-F.col("view_count")] + [F.col(c) for c in ("country", "trending_date", "loaded_at")
                                      if c not in key]
    return best_row(df, key, order)


def filter_engagement_enabled(df: DataFrame) -> DataFrame:
    return df.where(~F.col("comments_disabled") & ~F.col("ratings_disabled"))


def rewrite_text(df: DataFrame) -> DataFrame:
    """Normalise tags, then keep only printable ASCII in the text columns."""
    df = df.withColumn("tags", TX.normalize_tags("tags"))
    for c in TEXT_COLUMNS:
        df = df.withColumn(c, TX.keep_printable(c))
    return df


def filter_has_letter(df: DataFrame, columns: Sequence[str] = ("title", "channelTitle")) -> DataFrame:
    cond = F.lit(True)
    for c in columns:
        cond = cond & TX.has_ascii_letter(c)
    return df.where(cond)


def conform(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The 13 clean columns in export order (plus ``keep``)."""
    return df.select(
        *keep,
        "video_id", "title", F.col("channelId").alias("channel_id"),
        F.col("channelTitle").alias("channel_title"), F.col("publishedAt").alias("published_at"),
        "trending_date", "view_count", "likes", "dislikes", "comment_count", "tags", "description",
        F.lit(" ").alias("comments"))


def complete_rows(raw: DataFrame) -> DataFrame:
    """Rules 1 and 2 over the snapshot columns; rows read from CSV files have no load time."""
    if "loaded_at" not in raw.columns:
        raw = raw.withColumn("loaded_at", F.lit("1970-01-01").cast("timestamp"))
    raw = raw.select(*SNAPSHOT_NAMES)
    return drop_incomplete(fill_description(raw))


def clean_videos(raw: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Clean snapshots into one row per video (per ``per`` group, if given).

    With ``per=("country",)`` each country is cleaned on its own and the
    result keeps the ``country`` column.
    """
    key = [*per, "video_id"]
    best = keep_most_viewed(complete_rows(raw), key)
    kept = filter_has_letter(rewrite_text(filter_engagement_enabled(best)))
    return conform(kept, keep=per)


def video_verdicts(raw: DataFrame) -> DataFrame:
    """Per raw video: whether it has a complete row, and the flags of its best one.

    Columns: ``video_id``, ``complete``, ``enabled``, ``has_letter`` (the
    last two null for a video without complete rows).
    """
    videos = raw.select("video_id").distinct()
    best = keep_most_viewed(complete_rows(raw))
    flags = best.select(
        "video_id",
        (~F.col("comments_disabled") & ~F.col("ratings_disabled")).alias("enabled"),
        (TX.has_ascii_letter(TX.keep_printable("title"))
         & TX.has_ascii_letter(TX.keep_printable("channelTitle"))).alias("has_letter"))
    return (videos.join(flags, "video_id", "left")
            .withColumn("complete", F.col("enabled").isNotNull()))


def dropped_videos(raw: DataFrame) -> DataFrame:
    """Every raw video the cleaning removes, with the first rule that removed it."""
    v = video_verdicts(raw)
    reason = (F.when(~F.col("complete"), F.lit("incomplete"))
              .when(~F.col("enabled"), F.lit("disabled"))
              .when(~F.col("has_letter"), F.lit("no_letter")))
    return v.select("video_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def _stage(no: int, name: str, rows: Column, videos: Column) -> Column:
    return F.struct(F.lit(no).alias("step_no"), F.lit(name).alias("step"),
                    rows.cast("long").alias("rows"), videos.cast("long").alias("videos"))


def cleaning_funnel(raw: DataFrame) -> DataFrame:
    """Rows and distinct videos left after each cleaning rule."""
    raw = raw.select(*SNAPSHOT_NAMES)
    filled = fill_description(raw)
    complete = F.lit(True)
    for c in SNAPSHOT_NAMES:
        complete = complete & F.col(c).isNotNull()
    head = filled.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("video_id").alias("videos"),
        F.sum(complete.cast("long")).alias("complete_rows"),
        F.count_distinct(F.when(complete, F.col("video_id"))).alias("complete_videos"))
    early = head.select(F.inline(F.array(
        _stage(0, "input", F.col("rows"), F.col("videos")),
        _stage(1, "fill_description", F.col("rows"), F.col("videos")),
        _stage(2, "drop_incomplete", F.coalesce("complete_rows", F.lit(0)), F.col("complete_videos")))))
    v = video_verdicts(raw).where(F.col("complete"))
    tail = v.agg(
        F.count(F.lit(1)).alias("best"),
        F.sum(F.col("enabled").cast("long")).alias("enabled"),
        F.sum((F.col("enabled") & F.col("has_letter")).cast("long")).alias("clean"))
    late = tail.select(F.inline(F.array(
        _stage(3, "most_viewed", F.col("best"), F.col("best")),
        _stage(4, "engagement_enabled", F.col("enabled"), F.col("enabled")),
        _stage(5, "printable_text", F.col("enabled"), F.col("enabled")),
        _stage(6, "has_letter", F.col("clean"), F.col("clean")))))
    return (early.unionByName(late)
            .select(F.col("step_no").cast("int"), "step",
                    F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
                    F.coalesce(F.col("videos"), F.lit(0)).cast("long").alias("videos")))


def engagement_rates(clean: DataFrame) -> DataFrame:
    views = F.col("view_count")

    def rate(c: str) -> Column:
        return F.when(views != 0, F.col(c).cast("double") / views.cast("double"))

    return clean.select("video_id", "view_count", rate("likes").alias("like_rate"),
                        rate("dislikes").alias("dislike_rate"),
                        rate("comment_count").alias("comment_rate"))


def check_unique(df: DataFrame, key: Sequence[str]) -> None:
    """Raise when ``key`` is not unique in ``df``."""
    dupes = df.groupBy(*key).count().where(F.col("count") > 1).limit(1).count()
    if dupes:
        raise ValueError(f"{', '.join(key)} is not unique")


def sorted_for_export(clean: DataFrame) -> DataFrame:
    """Clean videos in publication order, ties by video id (a range shuffle)."""
    return clean.orderBy("published_at", "video_id")
