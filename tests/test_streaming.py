"""Streaming jobs equal their batch counterparts for any micro-batch split and across restarts."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from tests.conftest import spark_rows
from trendspark import schemas
from trendspark.plans import streams, topic, videos
from trendspark.sources import tables
from trendspark.streaming import jobs


def split_table(spark, data_dir, name, order, pieces):
    """A copy of table ``name`` as a folder of ``pieces`` files in ``order`` (test input).

    File modification times increase with the piece number, which is the
    order a file stream source takes them in.
    """
    folder = tempfile.mkdtemp(prefix="split-")
    os.makedirs(f"{folder}/{name}.parquet")
    df = tables.read_table(spark, data_dir, name)
    bounds = df.select(F.min(order).alias("lo"), F.max(order).alias("hi")).collect()[0]
    lo, hi = bounds.lo, bounds.hi
    step = (hi - lo) / pieces
    for i in range(pieces):
        part = df.where(F.col(order) >= F.lit(lo + step * i))
        if i < pieces - 1:
            part = part.where(F.col(order) < F.lit(lo + step * (i + 1)))
        tmp = tempfile.mkdtemp(prefix="piece-")
        part.coalesce(1).write.mode("overwrite").parquet(tmp)
        written = [f for f in os.listdir(tmp) if f.endswith(".parquet")]
        target = f"{folder}/{name}.parquet/piece-{i:03d}.parquet"
        shutil.copyfile(f"{tmp}/{written[0]}", target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


def stage(folder, view, name, upto):
    """Expose the first ``upto`` pieces of ``folder``'s table in the data folder ``view``."""
    os.makedirs(f"{view}/{name}.parquet", exist_ok=True)
    for piece in sorted(os.listdir(f"{folder}/{name}.parquet"))[:upto]:
        target = f"{view}/{name}.parquet/{piece}"
        if not os.path.exists(target):
            shutil.copy2(f"{folder}/{name}.parquet/{piece}", target)
    return view


def test_stream_jobs_equal_batch(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.01"
    split = split_table(spark, data_dir, "topic_records", "offset", 4)
    cases = [
        (streams.stream_keyword_filter, topic.keyword_filter_records),
        (streams.stream_parse_records, topic.parse_topic_records),
        (streams.stream_detect_bursts, topic.detect_keyword_bursts),
        (streams.stream_bursts_by_channel, topic.detect_bursts_by_channel),
    ]
    for stream_job, batch_job in cases:
        got = stream_job(spark, split, out_dir=f"{scratch}/{stream_job.__name__}", max_files_per_trigger=1)
        assert spark_rows(got) == spark_rows(batch_job(spark, data_dir))


def test_detector_survives_restarts(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.01"
    split = split_table(spark, data_dir, "topic_records", "offset", 4)
    out = f"{scratch}/restarts"
    view = tempfile.mkdtemp(prefix="view-")
    for upto in (1, 2, 4):
        got = streams.stream_detect_bursts(spark, stage(split, view, "topic_records", upto),
                                           out_dir=out, show=False)
    assert spark_rows(got) == spark_rows(topic.detect_keyword_bursts(spark, data_dir))


def test_counts_and_dedup_streams(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.01"
    split = split_table(spark, data_dir, "topic_records", "offset", 3)
    counts = streams.stream_keyword_counts(spark, split, out_dir=f"{scratch}/c", max_files_per_trigger=1)
    batch = topic.keyword_match_counts(spark, data_dir).where("records > 0").select("keyword", "records")
    assert spark_rows(counts) == spark_rows(batch)
    dedup = streams.stream_dedup_records(spark, split, out_dir=f"{scratch}/d", max_files_per_trigger=1)
    recs = tables.topic_records(spark, data_dir)
    firsts = recs.groupBy("partition", "value").agg(F.min("offset").alias("offset"))
    expected = recs.join(firsts, ["partition", "value", "offset"]).select(
        "key", "value", "partition", "offset", "timestamp")
    assert spark_rows(dedup) == spark_rows(expected)
    hourly = streams.stream_hourly_record_counts(spark, split, out_dir=f"{scratch}/h",
                                                 max_files_per_trigger=1)
    parsed = topic.parse_topic_records(spark, data_dir)
    assert hourly.agg(F.sum("records")).collect()[0][0] == parsed.count()


def test_incremental_clean_equals_full_clean(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.01"
    full = spark_rows(videos.clean_videos_frame(spark, data_dir))
    split = split_table(spark, data_dir, "trending_snapshots", "loaded_at", 3)
    streamed = streams.stream_clean_videos(spark, split, out_dir=f"{scratch}/s", max_files_per_trigger=1)
    assert spark_rows(streamed) == full
    upserted = streams.upsert_clean_videos(spark, data_dir, out_dir=f"{scratch}/u", runs=3)
    assert spark_rows(upserted) == full
    again = streams.upsert_clean_videos(spark, data_dir, out_dir=f"{scratch}/u", runs=1)
    assert spark_rows(again) == full


def test_dedup_keeps_smallest_offset_whatever_the_order(spark, scratch):
    rows = [(f"k{i}", None if i % 50 == 7 else f"value {i % 50}", "t", i % 2, 1000 - i, None) for i in range(400)]
    records = spark.createDataFrame(rows, schemas.TOPIC_RECORD)
    records.repartition(5).write.parquet(f"{scratch}/topic_records.parquet")
    got = {(r.partition, r.value): (r.offset, r.key) for r in streams.stream_dedup_records(spark, scratch, out_dir=f"{scratch}/d").collect()}
    want = {(r[3], r[1]): (r[4], r[0]) for r in rows}  # offsets fall, so the last copy is the first record
    assert got == want


def test_dedup_calls_no_python_per_value(spark, scratch):
    spark.createDataFrame([], schemas.TOPIC_RECORD).write.parquet(f"{scratch}/topic_records.parquet")
    plan = jobs.dedup_stream(streams.topic_stream(spark, scratch))._jdf.queryExecution().analyzed().toString()
    assert "Deduplicate" in plan and "WithState" not in plan
