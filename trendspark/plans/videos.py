"""Jobs over the raw snapshot table: cleaning, its audits and snapshot reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.operators import cleaning as C
from trendspark.operators import snapshots as SN
from trendspark.plans.common import output_path, prepare, write_table
from trendspark.sources import files as IO
from trendspark.sources import tables

DEFAULT_COUNTRY = "US"


def clean_trending_videos(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One clean row per video, written as a table whose video ids are checked unique."""
    prepare(spark)
    clean = C.clean_videos(tables.snapshots(spark, data_dir))
    written = write_table(clean, output_path(spark, "clean_videos", out_dir))
    C.check_unique(written, ["video_id"])
    return written


def clean_videos_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean videos as a lazy frame (what the downstream jobs build on)."""
    prepare(spark)
    return C.clean_videos(tables.snapshots(spark, data_dir))


def clean_country_videos(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY,
                         out_dir: str | None = None) -> DataFrame:
    """Clean one country's snapshots on their own, written as a table."""
    prepare(spark)
    raw = tables.snapshots(spark, data_dir).where(F.col("country") == country)
    return write_table(C.clean_videos(raw), output_path(spark, f"clean_videos_{country}", out_dir))


def most_viewed_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return SN.most_viewed_snapshot(tables.snapshots(spark, data_dir))


def latest_snapshot_per_video_country(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return SN.latest_snapshot(tables.snapshots(spark, data_dir))


def snapshot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return SN.profile(tables.snapshots(spark, data_dir))


def distinct_video_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows, distinct raw videos and clean videos: the before-and-after check."""
    prepare(spark)
    raw = tables.snapshots(spark, data_dir)
    before = raw.agg(F.count(F.lit(1)).alias("raw_rows"),
                     F.count_distinct("video_id").alias("raw_videos")).withColumn("_k", F.lit(1))
    after = C.clean_videos(raw).agg(F.count(F.lit(1)).alias("clean_videos")).withColumn("_k", F.lit(1))
    return before.join(after, "_k").select("raw_rows", "raw_videos", "clean_videos")


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return C.cleaning_funnel(tables.snapshots(spark, data_dir))


def dropped_videos_report(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return C.dropped_videos(tables.snapshots(spark, data_dir))


def engagement_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.engagement_rates(clean_videos_frame(spark, data_dir))


def top_channels_by_year(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    from trendspark.functions.text import year_of
    from trendspark.operators.keywords import top_k
    clean = clean_videos_frame(spark, data_dir)
    per = (clean.groupBy(year_of("published_at").alias("year"), "channel_id")
           .agg(F.count(F.lit(1)).alias("videos"), F.sum("view_count").alias("views")))
    return top_k(per, ["year"], [F.desc("videos"), F.desc("views"), F.asc("channel_id")], k).select(
        "year", "channel_id", "videos", "views")


def export_clean_videos_tsv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the headed TSV export in publication order and return its rows with positions.

    The sort is a range shuffle; each part file holds one contiguous range,
    so the part files in name order are the export in order.
    """
    return _export(clean_videos_frame(spark, data_dir), output_path(spark, "clean_videos_tsv", out_dir))


def clean_csv_files(spark: SparkSession, paths: list[str], out_dir: str | None = None) -> DataFrame:
    """Clean the countries' snapshot CSV files together and export the videos as a sorted TSV."""
    prepare(spark)
    clean = write_table(C.clean_videos(IO.read_country_csvs(spark, paths)),
                        output_path(spark, "clean_videos", out_dir))
    C.check_unique(clean, ["video_id"])
    return _export(clean, output_path(spark, "clean_videos_tsv", out_dir))


def _export(clean: DataFrame, path: str) -> DataFrame:
    IO.write_clean_tsv(C.sorted_for_export(clean), path)
    numbered = with_positions(clean, ["published_at", "video_id"])
    return numbered.select("row_pos", *[
        IO.TM.published_text(F.col(c)).alias(c) if c == "published_at" else F.col(c)
        for c in clean.columns])


def with_positions(df: DataFrame, order: list[str]) -> DataFrame:
    """Dense 0-based positions in ``order`` without one global window.

    Rows are range-partitioned by ``order``; each range's size is counted in
    a small table whose running sum gives the range's first position.
    """
    from trendspark.operators.sequences import number_sequence
    ranged = (df.repartitionByRange(*order)
              .withColumn("_range", F.spark_partition_id().cast("long"))
              .withColumn("_all", F.lit(0)))
    numbered = number_sequence(ranged, ["_all"], order, F.col("_range"), seq_col="_seq")
    return numbered.withColumn("row_pos", F.col("_seq") - 1).drop("_all", "_range", "_seq")


def clean_tsv_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean videos as headed TSV and read them back as positional strings."""
    prepare(spark)
    path = output_path(spark, "clean_videos_roundtrip", out_dir)
    IO.write_clean_tsv(clean_videos_frame(spark, data_dir), path)
    return IO.read_videos_tsv(spark, path, quoted=True)


def trending_days_per_video(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return SN.trending_days(tables.snapshots(spark, data_dir))


def videos_in_many_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return SN.many_countries(tables.snapshots(spark, data_dir))


def time_to_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return SN.time_to_trend(tables.snapshots(spark, data_dir))


def daily_trending_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return SN.daily_counts(tables.snapshots(spark, data_dir))


def view_growth_between_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return SN.view_growth(tables.snapshots(spark, data_dir))


def category_share_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return SN.category_share(tables.snapshots(spark, data_dir))


def channel_title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return SN.channel_titles(tables.snapshots(spark, data_dir))


def repeated_snapshots_report(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return SN.repeated_snapshots(tables.snapshots(spark, data_dir))


def late_snapshots_report(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return SN.late_snapshots(tables.snapshots(spark, data_dir))


def approx_distinct_videos_per_country_day(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return SN.approx_daily_videos(tables.snapshots(spark, data_dir))


def approx_view_percentiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return SN.view_percentiles(SN.most_viewed_snapshot(tables.snapshots(spark, data_dir)))


def channel_daily_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel and trending day: trending videos, their views and the peak."""
    prepare(spark)
    return SN.channel_daily_views(tables.snapshots(spark, data_dir))


def video_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per video: first and last trending day, countries in order of arrival, spread in days."""
    prepare(spark)
    return SN.video_lifecycle(tables.snapshots(spark, data_dir))
