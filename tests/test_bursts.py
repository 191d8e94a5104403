"""Burst detection equals a plain sequential fold of the detector's rules."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from trendspark.operators import bursts as B
from trendspark.operators import records as R
from trendspark.plans import topic
from trendspark.sources import tables

H = 3_600_000


def fold(times, n, start, end):
    """The detector, one record at a time: (burst_id, kind, index, gap, first index)."""
    out, in_burst, bursts = [], False, 0
    for i in range(len(times)):
        if i + 1 >= n:
            gap = times[i] - times[i - n + 1]
            if not in_burst and gap <= start:
                in_burst, bursts = True, bursts + 1
                out.append((bursts, "START", i, gap, i - n + 1))
            elif in_burst and gap >= end:
                in_burst = False
                out.append((bursts, "END", i, gap, None))
    return out


def sequence_frame(spark, groups):
    rows = [(g, off, ms, f"v{off}", f"t{off}", "c") for g, times in groups.items()
            for off, ms in enumerate(times)]
    return spark.createDataFrame(rows, "partition int, offset long, ms long, video_id string, "
                                 "title string, channel_title string").select(
        "partition", "offset", F.timestamp_millis("ms").alias("event_time"), "video_id", "title",
        "channel_title")


def check(spark, groups, n, start, end, chunk_offsets=3, block_rows=4):
    got = (B.detect_bursts(sequence_frame(spark, groups), n=n, start_gap_ms=start, end_gap_ms=end,
                           chunk=F.floor(F.col("offset") / chunk_offsets), block_rows=block_rows)
           .collect())
    actual = sorted((r.partition, r.burst_id, r.kind, r.offset, r.gap_ms, r.video_id) for r in got)
    expected = sorted((g, b, k, i, gap, None if first is None else f"v{first}")
                      for g, times in groups.items() for b, k, i, gap, first in fold(times, n, start, end))
    assert actual == expected


def test_golden_sequences(spark):
    cases = [
        (3, 6, 12, [0, 10, 20, 22, 26, 30, 38, 39, 40, 41]),
        (2, 24, 12, [0, 13, 26, 39, 52]),
        (2, 24, 48, [0, 13, 26, 39, 52]),
        (2, 1, 12, [0, 1, 4, 16]),
        (2, 1, 2, [0, 1, 4, 16]),
        (1, 6, 12, [0, 100, 200]),
        (10, 6, 12, list(range(9))),
        (2, 6, 12, [50, 10, 40]),
    ]
    for n, s, e, times in cases:
        check(spark, {0: [t * H for t in times]}, n, s * H, e * H)


def test_random_sequences_in_small_pieces(spark):
    rng = random.Random(11)
    for _ in range(6):
        n = rng.randint(1, 6)
        s, e = rng.randint(0, 20) * H, rng.randint(0, 30) * H
        groups = {g: [rng.randint(0, 60) * H for _ in range(rng.randint(0, 40))] for g in range(3)}
        check(spark, {g: t for g, t in groups.items() if t}, n, s, e)


def test_job_equals_fold_over_topic(spark, data_root):
    for folder in ("sf0.01", "odd"):
        data_dir = f"{data_root}/{folder}"
        seq = (B.watched_sequence(tables.topic_records(spark, data_dir))
               .select("partition", "offset", F.unix_millis("event_time").alias("ms"), "video_id")
               .orderBy("partition", "offset").collect())
        groups: dict = {}
        for r in seq:
            groups.setdefault(r.partition, []).append(r)
        expected = sorted((p, b, k, rs[i].offset, gap, None if f is None else rs[f].video_id)
                          for p, rs in groups.items()
                          for b, k, i, gap, f in fold([r.ms for r in rs], 10, 6 * H, 12 * H))
        got = topic.detect_keyword_bursts(spark, data_dir).collect()
        assert sorted((r.partition, r.burst_id, r.kind, r.offset, r.gap_ms, r.video_id)
                      for r in got) == expected


def test_event_order_has_no_negative_gaps(spark, data_root):
    got = topic.detect_bursts_event_order(spark, f"{data_root}/sf0.01", chunks=3).collect()
    assert all(r.gap_ms >= 0 for r in got)
    starts = [r for r in got if r.kind == "START"]
    assert [r.burst_id for r in starts] == list(range(1, len(starts) + 1))


def test_states_and_summaries_agree(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    states = topic.burst_state_flags(spark, data_dir)
    summaries = topic.burst_summaries(spark, data_dir).collect()
    in_burst = states.where("in_burst").count()
    covered = sum(r.records - (0 if r.open else 1) for r in summaries)
    assert in_burst == covered


def test_alert_text(spark):
    groups = {0: [0, 1 * H, 2 * H, 30 * H]}
    changes = B.detect_bursts(sequence_frame(spark, groups), n=2, start_gap_ms=6 * H, end_gap_ms=12 * H)
    alerts = [r.alert for r in B.alert_text(changes).orderBy("offset").collect()]
    assert alerts[0] == ("START event-id:1: start:Thu Jan 01 00:00:00 UTC 1970\n"
                         "rate: 2 records in 3600000 ms\ntitle: t0\nchannel_title: c\n"
                         "video_link: https://www.youtube.com/watch?v=v0")
    assert alerts[1] == "END event-id:1\nrate: 2 records in 100800000 ms\n"
    assert R.WATCHED_KEYWORDS[0] == "volcano"


def fold_groups(rows, key, n=10, start=6 * H, end=12 * H):
    """Changes per group of ``rows`` (dicts in sequence order), by the sequential fold."""
    groups: dict = {}
    for r in rows:
        groups.setdefault(key(r), []).append(r)
    out = []
    for k, rs in groups.items():
        for b, kind, i, gap, first in fold([r["ms"] for r in rs], n, start, end):
            out.append((k, b, kind, rs[i]["offset"], gap, None if first is None else rs[first]["video_id"]))
    return sorted(out)


def parsed_rows(spark, data_dir, keywords=None):
    parsed = R.with_fields(tables.topic_records(spark, data_dir)).where(F.col("reason").isNull())
    if keywords is not None:
        parsed = parsed.where(R.TX.contains_any(F.col("value"), keywords))
    narrow = B.narrow(parsed, keep=["value"]).select(
        "partition", "offset", F.unix_millis("event_time").alias("ms"), "video_id", "channel_title",
        "value", "event_time")
    return [r.asDict() for r in narrow.orderBy("partition", "offset").collect()]


def test_per_keyword_and_per_channel_sequences(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rows = parsed_rows(spark, data_dir)
    tagged = [dict(r, keyword=k) for r in rows for k in R.WATCHED_KEYWORDS if k in r["value"].lower()]
    expected = fold_groups(tagged, lambda r: (r["partition"], r["keyword"]))
    got = topic.detect_bursts_by_keyword(spark, data_dir).collect()
    assert sorted(((r.partition, r.keyword), r.burst_id, r.kind, r.offset, r.gap_ms, r.video_id)
                  for r in got) == expected
    expected = fold_groups(rows, lambda r: (r["partition"], r["channel_title"]))
    got = topic.detect_bursts_by_channel(spark, data_dir).collect()
    assert sorted(((r.partition, r.channel_title), r.burst_id, r.kind, r.offset, r.gap_ms, r.video_id)
                  for r in got) == expected


def test_event_order_equals_fold(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rows = parsed_rows(spark, data_dir, R.WATCHED_KEYWORDS)
    rows.sort(key=lambda r: (r["event_time"], r["partition"], r["offset"]))
    expected = [(b, kind, off, gap, vid) for _, b, kind, off, gap, vid in fold_groups(rows, lambda r: 0)]
    got = topic.detect_bursts_event_order(spark, data_dir, chunks=5).collect()
    assert sorted((r.burst_id, r.kind, r.offset, r.gap_ms, r.video_id) for r in got) == sorted(expected)


def test_state_flags_equal_fold(spark, data_root):
    data_dir = f"{data_root}/odd"
    rows = parsed_rows(spark, data_dir, R.WATCHED_KEYWORDS)
    expected = []
    in_burst, bursts, times = False, 0, []
    for i, r in enumerate(rows):
        times.append(r["ms"])
        gap = times[i] - times[i - 9] if i >= 9 else None
        if gap is not None and not in_burst and gap <= 6 * H:
            in_burst, bursts = True, bursts + 1
        elif gap is not None and in_burst and gap >= 12 * H:
            in_burst = False
        expected.append((r["partition"], r["offset"], gap, in_burst, bursts))
    assert len({r["partition"] for r in rows}) <= 1
    got = topic.burst_state_flags(spark, data_dir).collect()
    assert sorted(tuple(r) for r in got) == sorted(expected)


def test_small_pieces_on_the_topic_equal_default(spark, data_root):
    for folder in ("sf0.01", "odd"):
        seq = B.watched_sequence(tables.topic_records(spark, f"{data_root}/{folder}"))
        default = sorted(tuple(r) for r in B.detect_bursts(seq).collect())
        pieces = sorted(tuple(r) for r in B.detect_bursts(
            seq, chunk=B.offset_chunk(97), block_rows=16).collect())
        assert pieces == default
        gaps = B.record_gaps(seq, chunk=B.offset_chunk(97), block_rows=16).select(
            "partition", "offset", "seq_no", "gap_ms")
        whole = B.record_gaps(seq).select("partition", "offset", "seq_no", "gap_ms")
        assert sorted(tuple(r) for r in gaps.collect()) == sorted(tuple(r) for r in whole.collect())


def test_lateness_in_small_chunks_equals_default(spark, data_root):
    recs = tables.topic_records(spark, f"{data_root}/sf0.01")
    small = sorted(tuple(r) for r in R.late_records(recs, chunk_offsets=50).collect())
    assert small == sorted(tuple(r) for r in R.late_records(recs).collect())
    assert small
