"""Topic records: parse, quarantine, filter and land as typed video rows.

A topic record's value is one tab-separated line of a clean video (video id,
title, channel id, channel title, publication time, ...).  Its event time
lives only in field 4.  Everything here is a narrow (per-row) transformation
except the duplicate and lateness reports.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendspark.functions import fields as FF
from trendspark.functions import text as TX
from trendspark.functions.time import parse_leading_datetime
from trendspark.schemas import CLEAN_NAMES

# The words the burst jobs watch by default.
WATCHED_KEYWORDS = ("volcano", "eclipse", "derby", "blackout", "premiere", "wildfire")

MIN_FIELDS = 5
DEFAULT_CHUNK_OFFSETS = 1 << 20


def with_fields(records: DataFrame, value: str = "value") -> DataFrame:
    """Add ``_fields``, ``field_count``, ``event_time`` and ``reason``.

    A record is valid when it has at least five fields and the first 19
    characters of field 4 form a real ``yyyy-MM-dd HH:mm:ss`` UTC date-time;
    ``reason`` is null for valid records, else ``too_few_fields`` or
    ``bad_time``.
    """
    # The split is produced by a one-row generator: a filter on the results
    # cannot be pushed below it, so each line is split and parsed once
    # instead of once per reference.
    parsed = records.select(
        "*", F.inline(F.array(F.struct(FF.split_fields(F.col(value)).alias("_fields")))))
    parsed = parsed.withColumn("field_count", F.size("_fields"))
    t = parse_leading_datetime(FF.field(F.col("_fields"), 4))
    return (parsed.withColumn("event_time", F.when(F.col("field_count") >= MIN_FIELDS, t))
            .withColumn("reason",
                        F.when(F.col("field_count") < MIN_FIELDS, F.lit("too_few_fields"))
                        .when(F.col("event_time").isNull(), F.lit("bad_time"))))


def parse_records(records: DataFrame) -> DataFrame:
    """Valid records as ``(partition, offset, video_id, event_time, value)``."""
    return (with_fields(records).where(F.col("reason").isNull())
            .select("partition", "offset", FF.field(F.col("_fields"), 0).alias("video_id"),
                    "event_time", "value"))


def record_rejects(records: DataFrame) -> DataFrame:
    """The quarantine: every record that is not valid, with its reason."""
    return (with_fields(records).where(F.col("reason").isNotNull())
            .select("partition", "offset", "value", "reason"))


def keyword_filter(records: DataFrame, keywords: Iterable[str] = WATCHED_KEYWORDS,
                   col: str = "value") -> DataFrame:
    """Records whose lower-cased ``col`` contains any keyword, each kept once."""
    return records.where(TX.contains_any(F.col(col), keywords))


def filter_titles(records: DataFrame, keywords: Iterable[str] = WATCHED_KEYWORDS) -> DataFrame:
    """Valid records whose title (field 1) mentions a keyword."""
    parsed = with_fields(records).where(F.col("reason").isNull())
    title = FF.field(F.col("_fields"), 1)
    return (parsed.where(TX.contains_any(title, keywords))
            .select("partition", "offset", FF.field(F.col("_fields"), 0).alias("video_id"),
                    title.alias("title"), "event_time"))


def keyword_match_counts(records: DataFrame, keywords: Sequence[str] = WATCHED_KEYWORDS) -> DataFrame:
    """Records and distinct keys mentioning each keyword, zero rows included."""
    kws = list(dict.fromkeys(keywords))
    hits = (records.select("key", F.explode(TX.matched_keywords(F.col("value"), kws)).alias("keyword"))
            .groupBy("keyword")
            .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("key").alias("videos")))
    spark = records.sparkSession
    every = spark.createDataFrame([(k,) for k in kws], "keyword string")
    return (every.join(hits, "keyword", "left")
            .select("keyword", F.coalesce("records", F.lit(0)).cast("long").alias("records"),
                    F.coalesce("videos", F.lit(0)).cast("long").alias("videos")))


def records_to_videos(records: DataFrame) -> DataFrame:
    """Valid records as typed rows of the 13 clean-video columns."""
    parsed = with_fields(records).where(F.col("reason").isNull())
    f = F.col("_fields")

    def counter(i: int):
        text = FF.field(f, i)
        return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))

    cols = []
    for i, name in enumerate(CLEAN_NAMES):
        if name in ("published_at", "trending_date"):
            cols.append(parse_leading_datetime(FF.field(f, i)).alias(name))
        elif name in ("view_count", "likes", "dislikes", "comment_count"):
            cols.append(counter(i).alias(name))
        else:
            cols.append(FF.field(f, i).alias(name))
    return parsed.select("partition", "offset", *cols)


def duplicate_records(records: DataFrame) -> DataFrame:
    """Values sent more than once within a partition."""
    return (records.groupBy("partition", "value")
            .agg(F.min("offset").alias("first_offset"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select("partition", "first_offset", "value", "copies"))


def late_records(records: DataFrame, chunk_offsets: int = DEFAULT_CHUNK_OFFSETS) -> DataFrame:
    """Valid records that arrive after a record with a later event time.

    ``prior_max`` is a running maximum in offset order.  It is computed per
    chunk of ``chunk_offsets`` offsets, plus the maximum of earlier chunks
    taken from a small per-chunk table, so no task holds a whole partition.
    """
    parsed = parse_records(records).select(
        "partition", "offset", "event_time",
        F.floor(F.col("offset") / chunk_offsets).cast("long").alias("_chunk"))
    w = Window.partitionBy("partition", "_chunk").orderBy("offset")
    local = parsed.withColumn("_local_max",
                              F.max("event_time").over(w.rowsBetween(Window.unboundedPreceding, -1)))
    chunks = parsed.groupBy("partition", "_chunk").agg(F.max("event_time").alias("_chunk_max"))
    before = Window.partitionBy("partition").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("partition", "_chunk", F.max("_chunk_max").over(before).alias("_before"))
    prior = F.greatest("_local_max", "_before")
    return (local.join(chunks, ["partition", "_chunk"])
            .withColumn("prior_max", prior)
            .where(F.col("event_time") < F.col("prior_max"))
            .select("partition", "offset", "event_time", "prior_max",
                    (F.unix_millis("prior_max") - F.unix_millis("event_time")).alias("lateness_ms")))
