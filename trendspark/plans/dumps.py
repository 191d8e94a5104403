"""Jobs that cut the tweet, user and geo dumps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.operators import dumps as D
from trendspark.plans.common import output_path, prepare, write_table
from trendspark.sources import files as IO
from trendspark.sources import tables


def _lines(spark: SparkSession, data_dir: str, dump: str) -> DataFrame:
    prepare(spark)
    return tables.dump_lines(spark, data_dir, dump)


def clean_dump(spark: SparkSession, data_dir: str, dump: str, out_dir: str | None = None) -> DataFrame:
    """Cut one dump: kept rows go to gzipped TSV, uneven lines to a reject report."""
    lines = _lines(spark, data_dir, dump)
    layout = D.LAYOUTS[dump]
    kept = D.clean_dump(lines, layout)
    IO.write_gzip_tsv(kept, output_path(spark, f"{dump}_clean", out_dir))
    write_table(D.rejected_lines(lines, layout), output_path(spark, f"{dump}_rejected", out_dir))
    return kept


def clean_tweet_dump(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return clean_dump(spark, data_dir, "tweet", out_dir)


def clean_user_dump(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return clean_dump(spark, data_dir, "user", out_dir)


def clean_geo_dump(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return clean_dump(spark, data_dir, "geo", out_dir)


def dump_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [D.rejected_lines(_lines(spark, data_dir, name), layout)
             for name, layout in D.LAYOUTS.items()]
    return reduce(DataFrame.unionByName, parts)


def dump_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [D.file_summary(_lines(spark, data_dir, name), layout)
             for name, layout in D.LAYOUTS.items()]
    return reduce(DataFrame.unionByName, parts)


def geo_tweets_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.geo_by_country(D.clean_dump(_lines(spark, data_dir, "geo"), D.GEO))


def tweets_with_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cut tweet with its author's profile from the cut user dump."""
    return D.with_authors(D.clean_dump(_lines(spark, data_dir, "tweet"), D.TWEETS),
                          D.clean_dump(_lines(spark, data_dir, "user"), D.USERS))


def clean_dump_files(spark: SparkSession, path: str, dump: str, out_dir: str) -> DataFrame:
    """Cut dump files as they arrive (plain or gzipped text) rather than a lines table.

    Lines get their file name and line number from the files; ``line_id`` is
    unique within the run.  Kept rows go to ``out_dir/<dump>_clean`` as
    gzipped TSV and uneven lines to ``out_dir/<dump>_rejected``.
    """
    prepare(spark)
    lines = IO.read_lines(spark, path).withColumn("line_id", F.monotonically_increasing_id())
    layout = D.LAYOUTS[dump]
    kept = D.clean_dump(lines, layout)
    IO.write_gzip_tsv(kept, f"{out_dir.rstrip('/')}/{dump}_clean")
    write_table(D.rejected_lines(lines, layout), f"{out_dir.rstrip('/')}/{dump}_rejected")
    return kept
