"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendspark.session import scratch_path, use_utc


def prepare(spark: SparkSession) -> None:
    use_utc(spark)


def output_path(spark: SparkSession, name: str, out_dir: str | None) -> str:
    if out_dir:
        return f"{out_dir.rstrip('/')}/{name}"
    return scratch_path(spark, name)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return the table read back (lineage cut)."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
