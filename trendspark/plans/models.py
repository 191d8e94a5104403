"""Jobs that learn from the snapshots: tag clusters, categories, peak views, topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendspark.operators import graph as G
from trendspark.operators import keywords as K
from trendspark.operators import learning as L
from trendspark.operators import snapshots as SN
from trendspark.plans.common import prepare
from trendspark.plans.keywords import tokens
from trendspark.sources import tables


def tag_cooccurrence_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags grouped into connected clusters of co-occurrence on videos."""
    prepare(spark)
    best = SN.most_viewed_snapshot(tables.snapshots(spark, data_dir))
    return G.component_sizes(G.components(G.tag_edges(best)))


def category_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted category of held-out videos from their title, tags and description."""
    prepare(spark)
    return L.category_from_text(SN.most_viewed_snapshot(tables.snapshots(spark, data_dir)))


def peak_views_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast of each held-out (video, country)'s peak views from its first snapshot."""
    prepare(spark)
    return L.peak_views_forecast(tables.snapshots(spark, data_dir))


def keyword_topic_clusters(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Clean videos clustered into k topics by their keyword tokens."""
    return L.topic_clusters(K.token_table(tokens(spark, data_dir)), k=k)
