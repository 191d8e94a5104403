"""Where videos stand among others, and totals over all groupings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.session import ship_package

MEASURES = ["view_count", "likes", "comment_count"]
MERGERS = 32  # tasks that merge the partial lists of one category before the last does


def frontier(videos: pd.DataFrame) -> pd.DataFrame:
    """The rows that no other row beats: at least equal in all measures and greater in one."""
    values = videos[MEASURES].to_numpy(np.int64)
    left, kept = np.lexsort(-values.T[::-1]), []
    while len(left):  # the first row in descending order is beaten by none that is left
        best = values[left[0]]
        equal = (values[left] == best).all(1)
        kept.append(left[equal])
        left = left[(values[left] > best).any(1)]
    return videos.iloc[np.concatenate(kept)] if kept else videos


def unbeaten(best: DataFrame) -> DataFrame:
    """Per category, the videos that no other one beats in views, likes and comments together.

    Each task keeps only the unbeaten videos of what it reads; these short lists are merged in two steps.
    """
    ship_package(best.sparkSession)
    videos = (best.where(F.col("categoryId").isNotNull() & F.col("likes").isNotNull() & F.col("comment_count").isNotNull())
              .select(F.col("categoryId").alias("category_id"), "video_id", "title", *MEASURES))

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, videos in batch.groupby("category_id"):
                yield frontier(videos)

    slot = F.pmod(F.xxhash64("video_id"), F.lit(MERGERS)).alias("_slot")
    return (videos.mapInPandas(reduce, videos.schema)
            .groupBy("category_id", slot).applyInPandas(frontier, videos.schema)
            .groupBy("category_id").applyInPandas(frontier, videos.schema))


def totals_by_level(snapshots: DataFrame) -> DataFrame:
    """Distinct videos, channels and trending days, and the peak views, for all groupings by country, category and month.

    Repeated snapshots of a day are merged before the groupings multiply the rows.
    """
    days = (snapshots.groupBy("country", F.col("categoryId").alias("category_id"), F.date_format("trending_date", "yyyy-MM").alias("month"),
                              "video_id", "channelId", "trending_date")
            .agg(F.max("view_count").alias("view_count"))
            .withColumn("_day", F.struct("video_id", "country", "trending_date")))
    levels = ("country", "category_id", "month")
    flags = {"by_country": "country", "by_category": "category_id", "by_month": "month"}
    totals = days.cube(*levels).agg(
        *((F.grouping(column) == 0).alias(flag) for flag, column in flags.items()),
        F.count_distinct("video_id").alias("videos"), F.count_distinct("channelId").alias("channels"),
        F.count_distinct("_day").alias("video_days"), F.max("view_count").alias("peak_views"))
    return totals.select(*flags, *levels, "videos", "channels", "video_days", "peak_views")
