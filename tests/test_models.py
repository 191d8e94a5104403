"""Models meet their quality bars on held-out rows; clusters cover every video."""

from __future__ import annotations

import math
import statistics

from trendspark.plans import keywords, models


def test_category_accuracy_on_held_out(spark, data_root):
    for folder in ("sf0.01", "odd"):
        rows = models.category_from_text(spark, f"{data_root}/{folder}").collect()
        assert rows
        assert all(r.video_id[-1] in "ABCDEFGHIJKLMNOP" for r in rows)
        accuracy = sum(r.category_id == r.predicted_category for r in rows) / len(rows)
        assert accuracy >= 0.6
        again = models.category_from_text(spark, f"{data_root}/{folder}").collect()
        assert sorted(tuple(r) for r in again) == sorted(tuple(r) for r in rows)


def test_peak_forecast_beats_first_views(spark, data_root):
    rows = models.peak_views_forecast(spark, f"{data_root}/sf0.01").collect()
    assert rows and all(r.predicted_peak > 0 for r in rows)
    model = statistics.median(abs(math.log10(r.predicted_peak / r.peak_views)) for r in rows)
    base = statistics.median(abs(math.log10(max(r.first_views, 1) / r.peak_views)) for r in rows)
    assert model < base


def test_topic_clusters_cover_videos(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    clusters = models.keyword_topic_clusters(spark, data_dir, k=4).collect()
    videos = {r.video_id for r in keywords.video_keyword_tokens(spark, data_dir).collect()}
    assert {r.video_id for r in clusters} == videos
    assert {r.topic for r in clusters} <= set(range(4))
    assert all(r.topic_words for r in clusters)
