"""Jobs over the replayed topic: parsing, filtering and burst detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.functions import text as TX
from trendspark.operators import bursts as B
from trendspark.operators import records as R
from trendspark.plans.common import output_path, prepare, write_table
from trendspark.sources import tables


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return tables.topic_records(spark, data_dir)


def parse_topic_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid records; invalid ones are written to a quarantine table with their reason."""
    records = _records(spark, data_dir)
    write_table(R.record_rejects(records), output_path(spark, "topic_quarantine", out_dir))
    return R.parse_records(records)


def topic_record_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.record_rejects(_records(spark, data_dir))


def keyword_filter_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.keyword_filter(_records(spark, data_dir)).select(
        "key", "value", "partition", "offset", "timestamp")


def keyword_filter_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.filter_titles(_records(spark, data_dir))


def keyword_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.keyword_match_counts(_records(spark, data_dir))


def topic_records_to_videos(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid records landed as a typed table of the 13 clean-video columns."""
    videos = R.records_to_videos(_records(spark, data_dir))
    return write_table(videos, output_path(spark, "topic_videos", out_dir))


def duplicate_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.duplicate_records(_records(spark, data_dir))


def late_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.late_records(_records(spark, data_dir))


def record_gaps(spark: SparkSession, data_dir: str, n: int = B.DEFAULT_N) -> DataFrame:
    seq = B.watched_sequence(_records(spark, data_dir))
    return B.record_gaps(seq, n=n).select("partition", "offset", "seq_no", "event_time", "gap_ms")


def burst_state_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    seq = B.watched_sequence(_records(spark, data_dir))
    states = B.burst_states(B.record_gaps(seq))
    return states.select("partition", "offset", "gap_ms", "in_burst", "burst_id")


def detect_keyword_bursts(spark: SparkSession, data_dir: str, n: int = B.DEFAULT_N,
                          start_gap_ms: int = B.DEFAULT_START_GAP_MS,
                          end_gap_ms: int = B.DEFAULT_END_GAP_MS) -> DataFrame:
    """START/END changes per topic partition over records mentioning a watched word."""
    seq = B.watched_sequence(_records(spark, data_dir))
    return B.detect_bursts(seq, n=n, start_gap_ms=start_gap_ms, end_gap_ms=end_gap_ms)


def detect_bursts_scaled_end_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detector with a 3 h start gap and an end gap of twice that."""
    start = 3 * B.HOUR_MS
    return detect_keyword_bursts(spark, data_dir, start_gap_ms=start, end_gap_ms=2 * start)


def detect_bursts_by_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sequence per (partition, keyword); a record can belong to several."""
    parsed = R.with_fields(_records(spark, data_dir)).where(F.col("reason").isNull())
    tagged = parsed.withColumn(
        "keyword", F.explode(TX.matched_keywords(F.col("value"), R.WATCHED_KEYWORDS)))
    return B.detect_bursts(B.narrow(tagged, keep=["keyword"]), group=["partition", "keyword"])


def detect_bursts_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sequence per (partition, channel title) over all valid records."""
    parsed = R.with_fields(_records(spark, data_dir)).where(F.col("reason").isNull())
    seq = B.narrow(parsed)
    out = B.detect_bursts(seq, group=["partition", "channel_title"])
    return out.select("partition", "channel_title", "burst_id", "kind", "offset", "event_time",
                      "gap_ms", "n", "start_time", "video_id", "title")


def detect_bursts_event_order(spark: SparkSession, data_dir: str, chunks: int | None = None) -> DataFrame:
    """One global sequence over all partitions in (event_time, partition, offset) order.

    The order key is range-partitioned, and each range serves as a chunk of
    the sequence, so no task holds the whole sequence.
    """
    seq = B.watched_sequence(_records(spark, data_dir)).withColumn("_seq", F.lit(0))
    chunks = chunks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = B.event_order_chunks(seq, chunks)
    out = B.detect_bursts(ranged, group=["_seq"], order=["event_time", "partition", "offset"],
                          chunk=F.col("_range"))
    return out.select("burst_id", "kind", "partition", "offset", "event_time", "gap_ms", "n",
                      "start_time", "video_id", "title", "channel_title")


def burst_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    seq = B.watched_sequence(_records(spark, data_dir))
    return B.burst_summaries(B.burst_states(B.record_gaps(seq)))


def burst_alert_text(spark: SparkSession, data_dir: str, show: bool = True) -> DataFrame:
    """Each change rendered as console alert text; ``show`` prints them in offset order."""
    alerts = B.alert_text(detect_keyword_bursts(spark, data_dir)).select(
        "partition", "burst_id", "kind", "alert", "offset")
    if show:
        print_alerts(alerts)
    return alerts.drop("offset")


def print_alerts(alerts: DataFrame) -> None:
    """Print alert texts in (partition, offset) order, streaming them to the driver."""
    for row in alerts.orderBy("partition", "offset").select("alert").toLocalIterator():
        print(row.alert)


def burst_keyword_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which watched words each burst's records mention, and how often."""
    parsed = R.with_fields(_records(spark, data_dir)).where(F.col("reason").isNull())
    seq = B.narrow(parsed.where(TX.contains_any(F.col("value"), R.WATCHED_KEYWORDS)), keep=["value"])
    states = B.burst_states(B.record_gaps(seq))
    return B.burst_keywords(states)
