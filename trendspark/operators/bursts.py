"""Burst detection over sequences of timestamped records.

A burst starts when ``n`` consecutive records of a sequence fall within the
start gap, and ends when ``n`` consecutive records span the end gap or more:

* ``gap`` of the i-th record (i >= n) is ``t(i) - t(i - n + 1)`` in ms,
  negative when records are out of order;
* idle and ``gap <= start_gap``: START, the burst number grows by one;
* in a burst and ``gap >= end_gap``: END;
* otherwise nothing, and a record changes the state at most once.

Silence never ends a burst: the test only runs when a record arrives.  The
START row describes the oldest record of the window (record ``i - n + 1``).
Sequences are distributed with :mod:`trendspark.operators.sequences`.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.functions import fields as FF
from trendspark.functions import text as TX
from trendspark.functions.time import alert_time_text
from trendspark.operators import records as R
from trendspark.operators import sequences as SQ

HOUR_MS = 3_600_000
DEFAULT_N = 10
DEFAULT_START_GAP_MS = 6 * HOUR_MS
# The end gap stays at twelve hours whatever the start gap is set to (the
# detector's established behaviour); pass ``end_gap_ms=2 * start_gap_ms`` to
# scale it with the start gap.
DEFAULT_END_GAP_MS = 12 * HOUR_MS

PAYLOAD = ("event_time", "video_id", "title", "channel_title")


def watched_sequence(records: DataFrame, keywords: Iterable[str] = R.WATCHED_KEYWORDS) -> DataFrame:
    """Valid records mentioning a keyword, narrowed to what detection needs."""
    return narrow(R.with_fields(records).where(F.col("reason").isNull())
                  .where(TX.contains_any(F.col("value"), keywords)))


def narrow(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Keep position, event time and the fields an alert shows (plus ``keep``)."""
    f = F.col("_fields")
    return parsed.select(*keep, "partition", "offset", "event_time",
                         FF.field(f, 0).alias("video_id"), FF.field(f, 1).alias("title"),
                         FF.field(f, 3).alias("channel_title"))


def offset_chunk(chunk_offsets: int = SQ.DEFAULT_CHUNK_OFFSETS) -> Column:
    return F.floor(F.col("offset") / chunk_offsets).cast("long")


def record_gaps(seq: DataFrame, group: Sequence[str] = ("partition",), order: Sequence[str] = ("offset",),
                chunk: Column | None = None, n: int = DEFAULT_N,
                block_rows: int = SQ.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Number each sequence and add ``gap_ms`` plus the window's first record.

    Keeps the ``_block`` column and the ``(group, _block)`` partitioning for
    :func:`burst_states`.
    """
    chunk = offset_chunk() if chunk is None else chunk
    numbered = SQ.number_sequence(seq, group, order, chunk)
    windowed = SQ.with_window_start(numbered, group, n, PAYLOAD, block_rows=block_rows)
    return windowed.withColumn(
        "gap_ms", F.unix_millis("event_time") - F.unix_millis("first_event_time"))


def burst_states(gaps: DataFrame, group: Sequence[str] = ("partition",),
                 start_gap_ms: int = DEFAULT_START_GAP_MS,
                 end_gap_ms: int = DEFAULT_END_GAP_MS) -> DataFrame:
    """Per record: ``in_burst`` after it, ``burst_id`` so far and ``change``."""
    return SQ.hysteresis(gaps, group, "gap_ms", int(start_gap_ms), int(end_gap_ms))


def changes(states: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """One row per START or END, with the START payload from the window's first record."""
    start = F.col("change") == "START"
    return (states.where(F.col("change").isNotNull())
            .select("*",
                    F.col("change").alias("kind"),
                    F.lit(n).cast("int").alias("n"),
                    F.when(start, F.col("first_event_time")).alias("start_time"),
                    F.when(start, F.col("first_video_id")).alias("start_video_id"),
                    F.when(start, F.col("first_title")).alias("start_title"),
                    F.when(start, F.col("first_channel_title")).alias("start_channel_title")))


def detect_bursts(seq: DataFrame, group: Sequence[str] = ("partition",),
                  order: Sequence[str] = ("offset",), chunk: Column | None = None,
                  n: int = DEFAULT_N, start_gap_ms: int = DEFAULT_START_GAP_MS,
                  end_gap_ms: int = DEFAULT_END_GAP_MS,
                  block_rows: int = SQ.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """START and END changes of every sequence (one per ``group``).

    Columns: the group columns, ``burst_id``, ``kind``, ``offset``,
    ``event_time``, ``gap_ms``, ``n``, ``start_time``, ``video_id``,
    ``title``, ``channel_title`` (the last four null on END), plus
    ``partition`` when it is not a group column.
    """
    if n < 1:
        raise ValueError("window size n must be at least 1")
    gaps = record_gaps(seq, group, order, chunk, n, block_rows)
    states = burst_states(gaps, group, start_gap_ms, end_gap_ms)
    out = changes(states, n)
    extra = [] if "partition" in group else ["partition"]
    payload = [F.col(f"start_{c}").alias(c) for c in ("video_id", "title", "channel_title")
               if c not in group]
    return out.select(*group, "burst_id", "kind", *extra, "offset", "event_time", "gap_ms", "n",
                      "start_time", *payload)


def event_order_chunks(seq: DataFrame, chunks: int) -> DataFrame:
    """Range-partition a sequence by ``(event_time, partition, offset)`` and
    record each row's range as ``_range``, a chunk id that follows the order."""
    return (seq.repartitionByRange(chunks, "event_time", "partition", "offset")
            .withColumn("_range", F.spark_partition_id().cast("long")))


def burst_summaries(states: DataFrame, group: Sequence[str] = ("partition",)) -> DataFrame:
    """One row per burst: its START and END records and the records it covers."""
    group = list(group)
    starts = (states.where(F.col("change") == "START")
              .select(*group, "burst_id", F.col("offset").alias("start_offset"),
                      F.col("event_time").alias("started_at"),
                      F.col("first_event_time").alias("start_time"),
                      F.col("seq_no").alias("_start_seq")))
    ends = (states.where(F.col("change") == "END")
            .select(*group, "burst_id", F.col("offset").alias("end_offset"),
                    F.col("event_time").alias("ended_at"), F.col("seq_no").alias("_end_seq")))
    last = states.groupBy(*group).agg(F.max("seq_no").alias("_last_seq"))
    return (starts.join(ends, [*group, "burst_id"], "left")
            .join(last, group)
            .select(*group, "burst_id", "start_offset", "started_at", "start_time", "end_offset",
                    "ended_at",
                    (F.coalesce("_end_seq", "_last_seq") - F.col("_start_seq") + 1).alias("records"),
                    F.col("end_offset").isNull().alias("open")))


def alert_text(changes_df: DataFrame) -> DataFrame:
    """Render each change as the console alert text."""
    rate = F.format_string("rate: %d records in %d ms", F.col("n"), F.col("gap_ms"))
    start = F.concat_ws("\n",
                        F.format_string("START event-id:%d: start:%s", F.col("burst_id"),
                                        alert_time_text(F.col("start_time"))),
                        rate,
                        F.concat(F.lit("title: "), F.coalesce("title", F.lit("null"))),
                        F.concat(F.lit("channel_title: "), F.coalesce("channel_title", F.lit("null"))),
                        F.concat(F.lit("video_link: https://www.youtube.com/watch?v="),
                                 F.coalesce("video_id", F.lit("null"))))
    end = F.concat_ws("\n", F.format_string("END event-id:%d", F.col("burst_id")), rate, F.lit(""))
    return changes_df.withColumn("alert", F.when(F.col("kind") == "START", start).otherwise(end))


def burst_keywords(states: DataFrame, keywords: Iterable[str] = R.WATCHED_KEYWORDS,
                   group: Sequence[str] = ("partition",)) -> DataFrame:
    """Per burst and watched word: how many of the burst's records mention it.

    A record belongs to burst ``b`` when the state after it is "in burst"
    with ``burst_id = b``, or when it is the END record of ``b``; this reads
    membership off the per-record state, with no range join.  ``states``
    needs the record's text in ``value``.
    """
    group = list(group)
    members = states.where(F.col("in_burst") | (F.col("change") == "END"))
    return (members.select(*group, "burst_id",
                           F.explode(TX.matched_keywords(F.col("value"), keywords)).alias("keyword"))
            .groupBy(*group, "burst_id", "keyword").agg(F.count(F.lit(1)).alias("records")))
