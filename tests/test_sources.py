"""Sources and sinks: text dumps, topics, CSV headers and the TSV export."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F

from trendspark import schemas
from trendspark.sources import topic as TP


def write_gz(path, lines):
    with gzip.open(path, "wt", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_topic_folder_round_trip(spark, scratch):
    rows = [("k1", "v\tline", "t", 0, 0, None), ("k2", "other", "t", 0, 1, None)]
    df = spark.createDataFrame(rows, schemas.TOPIC_RECORD).withColumn(
        "timestamp", F.timestamp_millis(F.lit(1_600_000_000_000)))
    TP.write_topic(df, f"{scratch}/topic")
    batch = TP.read_topic(spark, f"{scratch}/topic")
    assert sorted(tuple(r) for r in batch.collect()) == sorted(tuple(r) for r in df.collect())
    stream = TP.read_topic(spark, f"{scratch}/topic", stream=True)
    assert stream.isStreaming and stream.columns == TP.RECORD_COLUMNS


def test_dump_files_job(spark, scratch):
    from trendspark.plans import dumps
    # Made-up user lines for the test: 21 fields, then a short one.
    full = ["U"] + [f"u{i}" for i in range(1, 21)]
    os.makedirs(f"{scratch}/users")
    write_gz(f"{scratch}/users/users.tsv.gz", ["\t".join(full), "\t".join(full[:5])])
    kept = dumps.clean_dump_files(spark, f"{scratch}/users", "user", f"{scratch}/out")
    assert [r.c19 for r in kept.collect()] == ["u19"]
    rejected = spark.read.parquet(f"{scratch}/out/user_rejected").collect()
    assert [(r.line_no, r.fields, r.width) for r in rejected] == [(2, 5, 21)]
