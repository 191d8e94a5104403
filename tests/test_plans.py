"""Physical plans have the shape the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest

from trendspark.operators import keywords as K
from trendspark.plans import keywords, topic, videos

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapGroupsInPandasWithState")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_keyword_ranking_plan(spark, data_root):
    counts = K.count_words(keywords.tokens(spark, f"{data_root}/sf0.01"))
    plan = plan_of(K.top_words(counts))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
    assert plan.count("WindowGroupLimit") == 2
    assert "partial_count" in plan


def test_cleaning_aggregates_before_the_shuffle(spark, data_root):
    plan = plan_of(videos.clean_videos_frame(spark, f"{data_root}/sf0.01"))
    assert "partial_min" in plan


@pytest.mark.parametrize("job", [videos.clean_videos_frame, keywords.keyword_counts_by_year,
                                 topic.parse_topic_records, topic.detect_keyword_bursts,
                                 topic.detect_bursts_event_order, topic.late_topic_records])
def test_batch_plans_run_no_python(spark, data_root, job):
    plan = plan_of(job(spark, f"{data_root}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("job", [topic.detect_keyword_bursts, topic.detect_bursts_event_order,
                                 topic.detect_bursts_by_channel, topic.late_topic_records,
                                 videos.view_growth_between_snapshots])
def test_no_unpartitioned_window_over_records(spark, data_root, job):
    plan = plan_of(job(spark, f"{data_root}/sf0.001"))
    windows = re.findall(r"Window \[.*\], \[(.*?)\], \[", plan)
    assert windows and all(part.strip() for part in windows)


def test_keyword_filter_lowers_the_text_once(spark):
    from trendspark.functions import text as TX
    df = spark.range(1).selectExpr("string(id) AS value")
    words = [f"word{i}" for i in range(90)]
    for column in (TX.contains_any("value", words), TX.matched_keywords("value", words)):
        plan = df.select(column.alias("x"))._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("lower(") == 1
