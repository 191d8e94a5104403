"""The whole run as one job, and the replay source it starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark import schemas
from trendspark.functions import text as TX
from trendspark.functions import time as TM
from trendspark.operators import bursts as B
from trendspark.operators import cleaning as C
from trendspark.operators import keywords as K
from trendspark.operators import records as R
from trendspark.plans.common import output_path, prepare, write_table
from trendspark.plans.videos import with_positions
from trendspark.sources import files as IO
from trendspark.sources import tables
from trendspark.sources.topic import write_topic


def video_records(clean: DataFrame) -> DataFrame:
    """Clean videos as topic records: one 13-field tab-separated line per video.

    Tabs, carriage returns and newlines inside text become spaces, so each
    value is one line; ``event_time`` is the publication time.
    """
    def text(c: str) -> F.Column:
        return F.regexp_replace(F.col(c), r"[\t\r\n]", " ")

    fields = []
    for name in clean.columns:
        if name == "published_at":
            fields.append(TM.published_text(F.col(name)))
        elif name == "trending_date":
            fields.append(TM.trending_text(F.col(name)))
        elif name in ("view_count", "likes", "dislikes", "comment_count"):
            fields.append(F.col(name).cast("string"))
        else:
            fields.append(text(name))
    return clean.select(F.col("video_id").alias("key"),
                        F.concat_ws("\t", *[F.coalesce(f, F.lit("")) for f in fields]).alias("value"),
                        F.col("published_at").alias("event_time"), "published_at", "video_id")


def publish_clean_videos_to_topic(spark: SparkSession, data_dir: str,
                                  out_dir: str | None = None) -> DataFrame:
    """Publish clean videos to one topic partition in publication order."""
    prepare(spark)
    clean = C.clean_videos(tables.snapshots(spark, data_dir))
    records = with_positions(video_records(clean), ["published_at", "video_id"])
    records = records.select(F.col("row_pos").alias("seq"), "key", "value", "event_time")
    topic = (records.orderBy("seq")
             .select("key", "value", F.lit("trending-raw").alias("topic"),
                     F.lit(0).cast("int").alias("partition"), F.col("seq").alias("offset"),
                     F.col("event_time").alias("timestamp")))
    write_topic(topic, output_path(spark, "trending_topic", out_dir))
    return records


def trending_keyword_bursts(spark: SparkSession, data_dir: str, k: int = 10,
                            out_dir: str | None = None) -> DataFrame:
    """Clean, rank yearly keywords, watch the ranked words in the topic and detect bursts.

    Writes the clean videos table, the keyword ranking, the filtered records
    and the burst changes.  The watched words (at most ``k`` per year) are
    collected to build the filter.
    """
    prepare(spark)
    clean = write_table(C.clean_videos(tables.snapshots(spark, data_dir)),
                        output_path(spark, "clean_videos", out_dir))
    toks = K.video_tokens(clean, tables.stopwords(spark, data_dir))
    ranking = K.top_words(K.count_words(toks), ["year"], k)
    ranking_path = output_path(spark, "keywords", out_dir)
    IO.write_keywords(ranking, ranking_path)
    ranked = spark.read.schema(schemas.KEYWORDS).options(sep="\t").csv(ranking_path)
    watched = sorted(r.word for r in ranked.select("word").distinct().collect())
    parsed = R.with_fields(tables.topic_records(spark, data_dir)).where(F.col("reason").isNull())
    matching = parsed.where(TX.contains_any(F.col("value"), watched))
    filtered = write_table(matching.select("key", "value", "partition", "offset", "timestamp"),
                           output_path(spark, "watched_records", out_dir))
    seq = B.narrow(R.with_fields(filtered).where(F.col("reason").isNull()))
    return write_table(B.detect_bursts(seq), output_path(spark, "bursts", out_dir))


def trending_word_bursts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Bursts per ranked keyword: one sequence per (topic partition, word).

    The words are the distinct words of the yearly top-k ranking, so each
    trending word gets its own START and END changes instead of sharing one
    pooled sequence.
    """
    prepare(spark)
    clean = C.clean_videos(tables.snapshots(spark, data_dir))
    ranking = K.top_words(K.count_words(K.video_tokens(clean, tables.stopwords(spark, data_dir))),
                          ["year"], k)
    watched = sorted(r.word for r in ranking.select("word").distinct().collect())
    parsed = R.with_fields(tables.topic_records(spark, data_dir)).where(F.col("reason").isNull())
    tagged = parsed.withColumn("keyword", F.explode(TX.matched_keywords(F.col("value"), watched)))
    return B.detect_bursts(B.narrow(tagged, keep=["keyword"]), group=["partition", "keyword"])
