"""Parquet tables of the data folder, read with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendspark import schemas

_SCHEMAS = {
    "trending_snapshots": schemas.SNAPSHOTS,
    "stopwords": schemas.STOPWORDS,
    "topic_records": schemas.TOPIC_RECORD,
    "tweet_dump": schemas.DUMP_LINE,
    "user_dump": schemas.DUMP_LINE,
    "geo_dump": schemas.DUMP_LINE,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir`` with its declared (explicit) schema.

    Only the declared columns are read, so a table with extra columns loads
    the same way and the scan never infers types.
    """
    schema = _SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trending_snapshots")


def stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stopwords")


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_records")


def dump_lines(spark: SparkSession, data_dir: str, dump: str) -> DataFrame:
    """Lines of the ``tweet``, ``user`` or ``geo`` dump."""
    return read_table(spark, data_dir, f"{dump}_dump")
