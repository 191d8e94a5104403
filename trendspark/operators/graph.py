"""Connected components of the tag co-occurrence graph.

Two tags are linked when they appear on the same video.  Listing every pair
of a video's tags would grow with the square of its tag count, so each
video instead links every one of its tags to its smallest tag: a star with
the same connectivity.  Components are then found by min-label propagation
to a fixed point: each tag repeatedly takes the smallest label among itself
and its neighbours and then its label's label, and labels stop changing
after a number of rounds that grows with the logarithm of the diameter.
Every round is two joins and one aggregate; the label table is checkpointed
each round so the lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.functions import text as TX
from trendspark.session import cut_lineage


def tag_edges(videos: DataFrame) -> DataFrame:
    """Undirected star edges ``(src, dst)`` plus a self edge per tag."""
    sets = (videos.where(F.col("tags").isNotNull())
            .select(TX.tag_set("tags").alias("_tags"))
            .where(F.size("_tags") > 0)
            .select("_tags", F.array_min("_tags").alias("_hub")))
    star = sets.select(F.explode("_tags").alias("src"), F.col("_hub").alias("dst"))
    return (star.unionByName(star.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
            .distinct())


def components(edges: DataFrame) -> DataFrame:
    """``(tag, component)``: the smallest tag of each tag's component.

    Each round takes the smallest label among a tag and its neighbours, then
    jumps: a tag takes its label's own label.  Labels are always tags of the
    same component and only decrease, so the fixed point is the component's
    smallest tag; jumping makes the number of rounds grow with the logarithm
    of the component's diameter rather than the diameter itself.  Labels only
    decrease, so the loop always ends.
    """
    edges = cut_lineage(edges)  # each round reads the edges, not what they came from
    labels = cut_lineage(edges.groupBy(F.col("src").alias("tag"))
                         .agg(F.least(F.min("dst"), F.col("tag")).alias("label")))
    while True:
        spread = (edges.join(labels.withColumnRenamed("tag", "src"), "src")
                  .groupBy(F.col("dst").alias("tag")).agg(F.min("label").alias("_in")))
        stepped = (labels.join(spread, "tag", "left")
                   .select("tag", F.least("label", F.coalesce("_in", "label")).alias("label"),
                           F.col("label").alias("_old")))
        hops = stepped.select(F.col("tag").alias("label"), F.col("label").alias("_next"))
        jumped = (stepped.join(hops, "label", "left")
                  .select("tag", F.least("label", F.coalesce("_next", "label")).alias("label"),
                          "_old"))
        updated = cut_lineage(jumped.withColumn("_changed", F.col("label") < F.col("_old")))
        changed = updated.where("_changed").limit(1).count()
        labels = updated.drop("_changed", "_old")
        if not changed:
            return labels.withColumnRenamed("label", "component")


def component_sizes(labels: DataFrame) -> DataFrame:
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("tag", "component", "component_size")
