"""Schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw per-country snapshot as it lands in the snapshot table.
RAW_SNAPSHOT_COLUMNS = [
    ("video_id", T.StringType()),
    ("title", T.StringType()),
    ("publishedAt", T.TimestampType()),
    ("channelId", T.StringType()),
    ("channelTitle", T.StringType()),
    ("categoryId", T.LongType()),
    ("trending_date", T.TimestampType()),
    ("tags", T.StringType()),
    ("view_count", T.LongType()),
    ("likes", T.LongType()),
    ("dislikes", T.LongType()),
    ("comment_count", T.LongType()),
    ("thumbnail_link", T.StringType()),
    ("comments_disabled", T.BooleanType()),
    ("ratings_disabled", T.BooleanType()),
    ("description", T.StringType()),
]

# The 16 columns of a country's CSV file.
RAW_CSV = T.StructType([T.StructField(n, t, True) for n, t in RAW_SNAPSHOT_COLUMNS])

# The snapshot table: the CSV columns plus the source country and load time.
SNAPSHOTS = T.StructType(RAW_CSV.fields + [
    T.StructField("country", T.StringType(), True),
    T.StructField("loaded_at", T.TimestampType(), True),
])
SNAPSHOT_NAMES = [f.name for f in SNAPSHOTS.fields]

# One clean row per video, in export order.
CLEAN_VIDEO = T.StructType([
    T.StructField("video_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("channel_id", T.StringType()),
    T.StructField("channel_title", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("trending_date", T.TimestampType()),
    T.StructField("view_count", T.LongType()),
    T.StructField("likes", T.LongType()),
    T.StructField("dislikes", T.LongType()),
    T.StructField("comment_count", T.LongType()),
    T.StructField("tags", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("comments", T.StringType()),
])
CLEAN_NAMES = [f.name for f in CLEAN_VIDEO.fields]

# The clean columns read back from text: every field a string, by position.
CLEAN_VIDEO_TEXT = T.StructType([T.StructField(n, T.StringType()) for n in CLEAN_NAMES])

STOPWORDS = T.StructType([T.StructField("word", T.StringType())])

# A topic record as a reader of the topic sees it.
TOPIC_RECORD = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

# A line of a wide text dump, with its file and position.
DUMP_LINE = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# What a user did, with free-form properties.
EVENT = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
])

KEYWORDS = T.StructType([
    T.StructField("year", T.StringType()),
    T.StructField("word", T.StringType()),
    T.StructField("count", T.LongType()),
])
