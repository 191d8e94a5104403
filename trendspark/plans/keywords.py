"""Keyword jobs: tokens of the clean videos, counts and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark import schemas
from trendspark.functions import text as TX
from trendspark.operators import cleaning as C
from trendspark.operators import keywords as K
from trendspark.operators import snapshots as SN
from trendspark.plans.common import output_path, prepare
from trendspark.plans.videos import clean_videos_frame
from trendspark.sources import files as IO
from trendspark.sources import tables


def tokens(spark: SparkSession, data_dir: str, sep: str | None = None) -> DataFrame:
    clean = clean_videos_frame(spark, data_dir)
    return K.video_tokens(clean, tables.stopwords(spark, data_dir), sep=sep)


def top_keywords_by_year(spark: SparkSession, data_dir: str, k: int = 10,
                         out_dir: str | None = None) -> DataFrame:
    """The k most frequent keywords per publication year, written as headerless TSV."""
    ranking = K.top_words(K.count_words(tokens(spark, data_dir)), ["year"], k)
    path = output_path(spark, "keywords", out_dir)
    IO.write_keywords(ranking, path)
    return spark.read.schema(schemas.KEYWORDS).options(sep="\t").csv(path)


def top_keywords_by_year_spaced(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return K.top_words(K.count_words(tokens(spark, data_dir, sep=" ")), ["year"], k)


def keyword_counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.count_words(tokens(spark, data_dir)).select("year", "word", "count")


def video_keyword_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.token_table(tokens(spark, data_dir))


def top_keywords_by_country_year(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each country's snapshots cleaned on their own, then ranked per year."""
    prepare(spark)
    clean = C.clean_videos(tables.snapshots(spark, data_dir), per=["country"])
    toks = K.video_tokens(clean, tables.stopwords(spark, data_dir), keep=["country"])
    return K.top_words(K.count_words(toks, ["country", "year"]), ["country", "year"], k)


def top_keywords_by_month(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    toks = tokens(spark, data_dir).withColumn("month", TX.month_of("published_at"))
    return K.top_words(K.count_words(toks, ["month"]), ["month"], k)


def keyword_video_reach_by_year(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return K.video_reach(tokens(spark, data_dir), k)


def keyword_rank_changes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return K.rank_changes(K.count_words(tokens(spark, data_dir)), k)


def distinctive_keywords_by_year(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return K.distinctive_words(K.count_words(tokens(spark, data_dir)), k)


def keyword_pairs_by_year(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return K.pair_counts(tokens(spark, data_dir), k)


def approx_distinct_keywords_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.approx_distinct_words(tokens(spark, data_dir))


def approx_top_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return K.approx_top_words(tokens(spark, data_dir), k)


def top_tags_by_year(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    prepare(spark)
    return K.tag_videos(SN.most_viewed_snapshot(tables.snapshots(spark, data_dir)), k)


def top_keywords_legacy_reading(spark: SparkSession, data_dir: str, k: int = 10,
                                out_dir: str | None = None) -> DataFrame:
    """The yearly ranking as a line-splitting loader sees the exported TSV.

    The export quotes values holding tabs or newlines, but a loader that
    splits raw lines on tabs reads every physical line as a row: the header
    becomes a row, and each continuation line of a multi-line description
    becomes a row whose first field is text.  Its year is the first four
    characters of field 4, whatever they are, and the three glued fields are
    those at positions 1, 11 and 10.
    """
    prepare(spark)
    path = output_path(spark, "clean_videos_legacy", out_dir)
    IO.write_clean_tsv(clean_videos_frame(spark, data_dir), path)
    rows = IO.read_videos_tsv(spark, path, quoted=False)
    text = TX.glued_text("title", "description", "tags")
    toks = (rows.select(F.substring("published_at", 1, 4).alias("year"),
                        F.explode(TX.tokens(text)).alias("word"))
            .where(TX.is_word("word")))
    toks = toks.join(K.stopword_set(tables.stopwords(spark, data_dir)), "word", "left_anti")
    return K.top_words(K.count_words(toks), ["year"], k)
