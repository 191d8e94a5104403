"""The replay source and the whole run, checked end to end."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import spark_rows
from tests.test_bursts import fold_groups, parsed_rows
from trendspark import schemas
from trendspark.operators import records as R
from trendspark.plans import keywords, runbook, videos


def test_published_records_parse_back(spark, data_root, scratch):
    data_dir = f"{data_root}/odd"
    recs = runbook.publish_clean_videos_to_topic(spark, data_dir, out_dir=scratch)
    clean = videos.clean_videos_frame(spark, data_dir)
    assert recs.count() == clean.count()
    positions = sorted(r.seq for r in recs.select("seq").collect())
    assert positions == list(range(len(positions)))
    as_topic = recs.select(F.col("key"), "value", F.lit("t").alias("topic"),
                           F.lit(0).alias("partition"), F.col("seq").alias("offset"),
                           F.col("event_time").alias("timestamp"))
    parsed = R.parse_records(as_topic)
    assert parsed.count() == clean.count()
    back = parsed.select("video_id", "event_time")
    assert spark_rows(back) == spark_rows(clean.select("video_id", F.col("published_at")))
    fields = recs.select(F.size(F.split("value", "\t", -1)).alias("n")).distinct().collect()
    assert [r.n for r in fields] == [13]
    topic = spark.read.schema(schemas.TOPIC_RECORD).parquet(f"{scratch}/trending_topic")
    assert topic.count() == clean.count()


def test_run_book_equals_fold_with_ranked_words(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.01"
    words = sorted({r.word for r in keywords.top_keywords_by_year(spark, data_dir).collect()})
    rows = parsed_rows(spark, data_dir, words)
    expected = fold_groups(rows, lambda r: r["partition"])
    got = runbook.trending_keyword_bursts(spark, data_dir, out_dir=scratch).collect()
    assert sorted((r.partition, r.burst_id, r.kind, r.offset, r.gap_ms, r.video_id) for r in got) == expected


def test_word_bursts_equal_fold_per_word(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    words = sorted({r.word for r in keywords.top_keywords_by_year(spark, data_dir).collect()})
    rows = parsed_rows(spark, data_dir, words)
    tagged = [dict(r, keyword=w) for r in rows for w in words if w in r["value"].lower()]
    expected = fold_groups(tagged, lambda r: (r["partition"], r["keyword"]))
    got = runbook.trending_word_bursts(spark, data_dir).collect()
    assert sorted(((r.partition, r.keyword), r.burst_id, r.kind, r.offset, r.gap_ms, r.video_id)
                  for r in got) == expected


def test_line_splitting_ranking_equals_brute_force(spark, data_root, scratch):
    import glob
    import re
    from collections import Counter, defaultdict

    from trendspark.sources import tables

    data_dir = f"{data_root}/odd"
    got = keywords.top_keywords_legacy_reading(spark, data_dir, out_dir=scratch).collect()
    stop = {r.word for r in tables.stopwords(spark, data_dir).collect() if r.word is not None}
    counts: Counter = Counter()
    for part in sorted(glob.glob(f"{scratch}/clean_videos_legacy/part-*")):
        with open(part, encoding="utf-8", newline="") as fh:
            for line in fh.read().split("\n")[:-1]:
                f = [x if x != "" else None for x in line.split("\t")]
                f += [None] * (13 - len(f))
                year = f[4][:4] if f[4] is not None else None
                if None in (f[1], f[11], f[10]):
                    continue
                for word in re.findall(r'[^ ",()*]+', (f[1] + f[11] + f[10]).lower()):
                    if word.isalpha() and word not in stop:
                        counts[(year, word)] += 1
    per = defaultdict(list)
    for (year, word), c in counts.items():
        per[year].append((-c, word))
    expected = sorted(((y or ""), w, -c) for y, lst in per.items() for c, w in sorted(lst)[:10])
    assert sorted(((r.year or ""), r.word, r["count"]) for r in got) == expected
