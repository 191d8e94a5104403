"""Each job with a reference SQL statement returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

from tests.conftest import duck_for, duck_rows, spark_rows
from trendspark.plans import (dumps, keywords, models, reference_sql, runbook, streams, topic,
                              videos)

JOBS = {
    "clean_trending_videos": videos.clean_trending_videos,
    "keyword_counts_by_year": keywords.keyword_counts_by_year,
    "top_keywords_by_year": keywords.top_keywords_by_year,
    "parse_topic_records": topic.parse_topic_records,
    "topic_record_rejects": topic.topic_record_rejects,
    "keyword_filter_records": topic.keyword_filter_records,
    "record_gaps": topic.record_gaps,
    "duplicate_topic_records": topic.duplicate_topic_records,
    "daily_trending_counts": videos.daily_trending_counts,
    "trending_days_per_video": videos.trending_days_per_video,
    "clean_tweet_dump": dumps.clean_tweet_dump,
    "clean_user_dump": dumps.clean_user_dump,
    "clean_geo_dump": dumps.clean_geo_dump,
    "most_viewed_snapshot": videos.most_viewed_snapshot,
    "latest_snapshot_per_video_country": videos.latest_snapshot_per_video_country,
    "videos_in_many_countries": videos.videos_in_many_countries,
    "time_to_trend": videos.time_to_trend,
    "view_growth_between_snapshots": videos.view_growth_between_snapshots,
    "category_share_by_country": videos.category_share_by_country,
    "channel_title_history": videos.channel_title_history,
    "repeated_snapshots_report": videos.repeated_snapshots_report,
    "late_snapshots_report": videos.late_snapshots_report,
    "snapshot_profile": videos.snapshot_profile,
    "distinct_video_counts": videos.distinct_video_counts,
    "engagement_rates": videos.engagement_rates,
    "top_channels_by_year": videos.top_channels_by_year,
    "cleaning_funnel": videos.cleaning_funnel,
    "dropped_videos_report": videos.dropped_videos_report,
    "export_clean_videos_tsv": videos.export_clean_videos_tsv,
    "top_keywords_by_year_spaced": keywords.top_keywords_by_year_spaced,
    "top_keywords_by_month": keywords.top_keywords_by_month,
    "keyword_video_reach_by_year": keywords.keyword_video_reach_by_year,
    "video_keyword_tokens": keywords.video_keyword_tokens,
    "top_tags_by_year": keywords.top_tags_by_year,
    "keyword_match_counts": topic.keyword_match_counts,
    "keyword_filter_titles": topic.keyword_filter_titles,
    "clean_country_videos": videos.clean_country_videos,
    "top_keywords_by_country_year": keywords.top_keywords_by_country_year,
    "geo_tweets_by_country": dumps.geo_tweets_by_country,
    "dump_rejected_lines": dumps.dump_rejected_lines,
    "dump_file_summary": dumps.dump_file_summary,
    "topic_records_to_videos": topic.topic_records_to_videos,
    "stream_keyword_counts": streams.stream_keyword_counts,
    "stream_hourly_record_counts": streams.stream_hourly_record_counts,
    "stream_dedup_records": streams.stream_dedup_records,
    "keyword_rank_changes": keywords.keyword_rank_changes,
    "distinctive_keywords_by_year": keywords.distinctive_keywords_by_year,
    "keyword_pairs_by_year": keywords.keyword_pairs_by_year,
    "publish_clean_videos_to_topic": runbook.publish_clean_videos_to_topic,
    "stream_keyword_filter": streams.stream_keyword_filter,
    "stream_parse_records": streams.stream_parse_records,
    "stream_clean_videos": streams.stream_clean_videos,
    "upsert_clean_videos": streams.upsert_clean_videos,
    "channel_daily_views": videos.channel_daily_views,
    "video_lifecycle": videos.video_lifecycle,
    "burst_keyword_overlap": topic.burst_keyword_overlap,
    "stream_bursts_by_channel": streams.stream_bursts_by_channel,
    "clean_tsv_roundtrip": videos.clean_tsv_roundtrip,
    "tag_cooccurrence_components": models.tag_cooccurrence_components,
    "detect_keyword_bursts": topic.detect_keyword_bursts,
    "detect_bursts_scaled_end_gap": topic.detect_bursts_scaled_end_gap,
    "detect_bursts_by_keyword": topic.detect_bursts_by_keyword,
    "detect_bursts_by_channel": topic.detect_bursts_by_channel,
    "detect_bursts_event_order": topic.detect_bursts_event_order,
    "burst_state_flags": topic.burst_state_flags,
    "burst_summaries": topic.burst_summaries,
    "burst_alert_text": topic.burst_alert_text,
    "trending_keyword_bursts": runbook.trending_keyword_bursts,
    "trending_word_bursts": runbook.trending_word_bursts,
    "stream_detect_bursts": streams.stream_detect_bursts,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    got = JOBS[name](spark, data_dir)
    expected = duck_rows(duck_for(data_dir), reference_sql.BY_QUERY[name])
    actual = spark_rows(got)
    assert len(actual) == len(expected)
    assert actual == expected


LATE_TOPIC_RECORDS_SQL = reference_sql.LATE_TOPIC_RECORDS_SQL


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_records(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    expected = duck_rows(duck_for(data_dir), LATE_TOPIC_RECORDS_SQL)
    assert spark_rows(topic.late_topic_records(spark, data_dir)) == expected
