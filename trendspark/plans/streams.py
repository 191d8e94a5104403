"""Streaming and incremental jobs.

Each job streams a table of the data folder through Structured Streaming
(``availableNow``), with its checkpoint and sink below ``out_dir`` (or the
session's shared checkpoint folder), and returns what the sink holds once
the input is drained.  Pointed at the same ``out_dir`` again, a job resumes
from its checkpoint.  ``max_files_per_trigger`` splits the input into
several micro-batches when the source holds several files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark import schemas
from trendspark.operators import bursts as B
from trendspark.operators import merge as M
from trendspark.operators import records as R
from trendspark.plans.common import output_path, prepare
from trendspark.sources import tables
from trendspark.sources.topic import read_topic
from trendspark.streaming import jobs as J
from trendspark.streaming.detector import CHANGES_SCHEMA, changes_schema, detect_bursts_stream


#: Intake of one micro-batch; a long history is drained in several of them.
BATCH_BYTES = 1 << 30
BATCH_OFFSETS = 5_000_000


def stream_source(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files at ``path``: a folder, a glob, or a single table file.

    A micro-batch takes about ``BATCH_BYTES`` of files unless their number is given.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    if path.endswith(".parquet"):
        # A single file is streamed through a one-file glob of its folder.
        folder, name = path.rsplit("/", 1)
        path = f"{folder}/{name[:-1]}[{name[-1]}]"
    return reader.parquet(path)


def topic_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream.

    ``data_dir`` is a data folder (its ``topic_records`` table is streamed
    file by file) or ``kafka:<topic>``, in which case the session's
    ``trendspark.kafka.bootstrap.servers`` setting names the brokers.
    """
    prepare(spark)
    if data_dir.startswith("kafka:"):
        servers = spark.conf.get("trendspark.kafka.bootstrap.servers")
        return read_topic(spark, data_dir[len("kafka:"):], fmt="kafka", stream=True,
                          **{"kafka.bootstrap.servers": servers, "startingOffsets": "earliest",
                             "maxOffsetsPerTrigger": str(BATCH_OFFSETS)})
    return stream_source(spark, tables.table_path(data_dir, "topic_records"), schemas.TOPIC_RECORD,
                         max_files_per_trigger)


def stream_keyword_filter(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Forward matching records to an output topic folder (exactly-once file sink)."""
    base = output_path(spark, "stream_keyword_filter", out_dir)
    matches = J.keyword_filter_stream(topic_stream(spark, data_dir, max_files_per_trigger))
    J.run(matches.writeStream.format("parquet").option("path", f"{base}/topic"), f"{base}/_checkpoint")
    return spark.read.schema(matches.schema).parquet(f"{base}/topic")


def stream_parse_records(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Parsed records to the main sink, invalid ones with their reason to a quarantine sink."""
    base = output_path(spark, "stream_parse_records", out_dir)
    valid, rejects = J.parse_stream(topic_stream(spark, data_dir, max_files_per_trigger))
    J.run(rejects.writeStream.format("parquet").option("path", f"{base}/quarantine"),
          f"{base}/_checkpoint_quarantine")
    J.run(valid.writeStream.format("parquet").option("path", f"{base}/records"), f"{base}/_checkpoint")
    return spark.read.schema(valid.schema).parquet(f"{base}/records")


def stream_keyword_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Running counts per keyword, republished in full after every micro-batch."""
    base = output_path(spark, "stream_keyword_counts", out_dir)
    counts = J.keyword_counts_stream(topic_stream(spark, data_dir, max_files_per_trigger))
    J.run(counts.writeStream.outputMode("complete").foreachBatch(J.table_writer(f"{base}/counts")),
          f"{base}/_checkpoint")
    return spark.read.parquet(f"{base}/counts").select("keyword", "records")


def stream_hourly_record_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Valid records per event-time hour, with state kept across micro-batches."""
    base = output_path(spark, "stream_hourly_record_counts", out_dir)
    hourly = J.hourly_counts_stream(topic_stream(spark, data_dir, max_files_per_trigger))
    J.run(hourly.writeStream.outputMode("complete").foreachBatch(J.table_writer(f"{base}/hourly")),
          f"{base}/_checkpoint")
    return spark.read.parquet(f"{base}/hourly")


def stream_user_sessions(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Each user's visits, republished after every micro-batch; open and past visits stay in state for late events."""
    prepare(spark)
    base = output_path(spark, "stream_user_sessions", out_dir)
    events = stream_source(spark, tables.table_path(data_dir, "events"), schemas.EVENT, max_files_per_trigger)
    J.run(J.sessions_stream(events).writeStream.outputMode("complete").foreachBatch(J.table_writer(f"{base}/sessions")),
          f"{base}/_checkpoint")
    return spark.read.parquet(f"{base}/sessions")


def stream_dedup_records(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """First copy of each (partition, value) only, seen values kept in state."""
    base = output_path(spark, "stream_dedup_records", out_dir)
    firsts = J.dedup_stream(topic_stream(spark, data_dir, max_files_per_trigger))
    J.run(firsts.writeStream.format("parquet").option("path", f"{base}/records"), f"{base}/_checkpoint")
    return spark.read.schema(firsts.schema).parquet(f"{base}/records")


def stream_detect_bursts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None, show: bool = True) -> DataFrame:
    """Burst changes as records arrive; each micro-batch's changes are printed as alerts."""
    base = output_path(spark, "stream_detect_bursts", out_dir)
    changes = J.bursts_stream(topic_stream(spark, data_dir, max_files_per_trigger))
    also = J.print_alert_batch if show else None
    J.run(changes.writeStream.outputMode("append").foreachBatch(J.batch_writer(f"{base}/changes", also)),
          f"{base}/_checkpoint")
    return J.read_batches(spark, f"{base}/changes", CHANGES_SCHEMA)


def stream_bursts_by_channel(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-channel burst changes as records arrive, state kept per (partition, channel)."""
    group = ["partition", "channel_title"]
    base = output_path(spark, "stream_bursts_by_channel", out_dir)
    records = topic_stream(spark, data_dir, max_files_per_trigger)
    seq = B.narrow(R.with_fields(records).where(F.col("reason").isNull()))
    changes = detect_bursts_stream(seq, group=group)
    J.run(changes.writeStream.outputMode("append").foreachBatch(J.batch_writer(f"{base}/changes")),
          f"{base}/_checkpoint")
    return J.read_batches(spark, f"{base}/changes", changes_schema(group))


def stream_clean_videos(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Snapshot rows streamed into the clean videos table, merged per micro-batch."""
    prepare(spark)
    base = output_path(spark, "stream_clean_videos", out_dir)
    target = f"{base}/target"
    rows = stream_source(spark, tables.table_path(data_dir, "trending_snapshots"), schemas.SNAPSHOTS,
                         max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        M.merge_rows(spark, batch, target)

    J.run(rows.writeStream.foreachBatch(merge), f"{base}/_checkpoint")
    return M.read_clean(spark, target)


def upsert_clean_videos(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        runs: int = 4) -> DataFrame:
    """Bring the clean videos target up to date in ``runs`` successive load batches.

    Batch cuts are approximate quantiles of ``loaded_at``, so each run takes
    the rows loaded after the stored mark up to the next cut.
    """
    prepare(spark)
    target = f"{output_path(spark, 'upsert_clean_videos', out_dir)}/target"
    raw = tables.snapshots(spark, data_dir)
    for cut in [*_load_cuts(raw, runs), None]:
        M.upsert_run(spark, raw, target, until=cut)
    return M.read_clean(spark, target)


def _load_cuts(raw: DataFrame, runs: int) -> list:
    """``runs - 1`` cut points that split ``loaded_at`` into runs of similar size."""
    if runs <= 1:
        return []
    micros = raw.select(F.unix_micros("loaded_at").alias("us"))
    qs = micros.approxQuantile("us", [i / runs for i in range(1, runs)], 0.001)
    return sorted({dt.datetime.fromtimestamp(q / 1e6, tz=dt.timezone.utc) for q in qs})
