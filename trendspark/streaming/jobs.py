"""Structured Streaming jobs over the topic and the snapshot feed.

Every job reads a stream (a Kafka topic or a folder of record/snapshot
files), keeps its progress and state in a checkpoint folder, and writes to a
sink that is exactly-once with that checkpoint (the file sink, or
``foreachBatch`` writes keyed by batch id).  ``run`` drives a query with
``availableNow`` so a job can also be scheduled as a catch-up batch; a
restarted query resumes from its checkpoint without losing or repeating rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendspark.functions import text as TX
from trendspark.operators import bursts as B
from trendspark.operators import records as R
from trendspark.streaming.detector import detect_bursts_stream


def run(writer, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a configured ``DataStreamWriter`` and wait until it has drained its input."""
    trigger = trigger or {"availableNow": True}
    query = writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return query


def keyword_filter_stream(records: DataFrame, keywords: Iterable[str] = R.WATCHED_KEYWORDS) -> DataFrame:
    """Stateless filter: records mentioning a keyword, key, value and time unchanged."""
    return R.keyword_filter(records, keywords).select("key", "value", "partition", "offset", "timestamp")


def parse_stream(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The valid records and the quarantine, both streaming."""
    return R.parse_records(records), R.record_rejects(records)


def keyword_counts_stream(records: DataFrame, keywords: Iterable[str] = R.WATCHED_KEYWORDS) -> DataFrame:
    """Running count of records per keyword (state kept across micro-batches)."""
    return (records.select(F.explode(TX.matched_keywords(F.col("value"), keywords)).alias("keyword"))
            .groupBy("keyword").agg(F.count(F.lit(1)).alias("records")))


def hourly_counts_stream(records: DataFrame, keywords: Iterable[str] = R.WATCHED_KEYWORDS) -> DataFrame:
    """Valid records per UTC event-time hour, late ones included (no watermark)."""
    parsed = R.with_fields(records).where(F.col("reason").isNull())
    return (parsed.groupBy(F.window("event_time", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum(TX.contains_any(F.col("value"), keywords).cast("long")).alias("matching"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "records", "matching"))


def sessions_stream(events: DataFrame, pause: str = "6 hours") -> DataFrame:
    """Visits of each user, separated by pauses; without a watermark, so that late events extend and join visits."""
    gap = f"{pause} -1 microseconds"  # Spark joins windows that touch; an event a full pause later starts a new visit
    visit = F.session_window("ts", gap)
    return (events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).groupBy(visit.alias("visit"), "user_id")
            .agg(F.count(F.lit(1)).alias("events"), F.count_if(F.col("event_type") == "purchase").alias("purchases"),
                 F.size(F.collect_set("event_type")).cast("long").alias("event_types"))
            .select("user_id", F.col("visit.start").alias("session_start"),
                    (F.col("visit.end") - F.expr(f"INTERVAL '{gap}'")).alias("session_end"), "events", "purchases", "event_types"))


def first_copies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of a task's records, that with the smallest offset for each (partition, digest)."""
    kept, new = None, []

    def merge() -> pa.Table:
        table = pa.Table.from_batches(new)
        table = (pa.concat_tables([kept, table]) if kept is not None else table).sort_by("offset")
        keys = table.select(["partition", "_digest"]).append_column("row", pa.array(range(len(table)), pa.int64()))
        return table.take(keys.group_by(["partition", "_digest"]).aggregate([("row", "min")])["row_min"])

    for batch in batches:
        new.append(batch)
        if sum(map(len, new)) > max(1 << 16, len(kept or ())):
            kept, new = merge(), []
    if new:
        kept = merge()
    if kept is not None:
        yield from kept.to_batches(max_chunksize=10_000)


def dedup_stream(records: DataFrame) -> DataFrame:
    """Forward only the first record of each (partition, value), remembered in state.

    Copies within a micro-batch are reduced to the first one; Spark's own deduplication then drops
    those seen in earlier ones.  Its keys hold a SHA-256 of the value, so the state store holds
    short keys however long the values are.
    """
    digest = F.coalesce(F.unhex(F.sha2(F.col("value"), 256)), F.lit(b""))
    keyed = records.select("key", "value", "partition", "offset", "timestamp", digest.alias("_digest"))
    firsts = keyed.repartition("partition", "_digest").mapInArrow(first_copies, keyed.schema)
    return firsts.dropDuplicates(["partition", "_digest"]).drop("_digest")


def bursts_stream(records: DataFrame, keywords: Iterable[str] = R.WATCHED_KEYWORDS,
                  n: int = B.DEFAULT_N, start_gap_ms: int = B.DEFAULT_START_GAP_MS,
                  end_gap_ms: int = B.DEFAULT_END_GAP_MS) -> DataFrame:
    """START/END changes as records arrive, state checkpointed per partition."""
    return detect_bursts_stream(B.watched_sequence(records, keywords), n, start_gap_ms, end_gap_ms)


def print_alert_batch(changes: DataFrame) -> None:
    """Print a micro-batch's changes as alert text, in offset order."""
    for row in (B.alert_text(changes).orderBy("partition", "offset")
                .select("alert").toLocalIterator()):
        print(row.alert)


def batch_writer(path: str, also: Callable[[DataFrame], None] | None = None):
    """A ``foreachBatch`` function that writes each batch to ``path/batch_id=<id>``.

    Overwriting the batch's own folder makes a replayed batch idempotent.
    ``also`` gets the written rows, so the batch is computed once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{path}/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(folder)
        if also is not None:
            also(batch.sparkSession.read.schema(batch.schema).parquet(folder))

    return write


def table_writer(path: str):
    """A ``foreachBatch`` function that replaces ``path`` with the full result."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Everything a ``batch_writer`` has written, without the batch id."""
    try:
        return spark.read.parquet(path).drop("batch_id")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise
