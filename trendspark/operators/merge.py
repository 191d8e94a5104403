"""Keeping the clean videos table current as snapshot rows keep arriving.

The cleaning's arg-max is mergeable: the best complete row of a video over
all rows so far is the best of (its previous best, the best of the new
rows).  The rest of the cleaning (disabled flags, text rewriting, the
letter test) depends on that best row alone.  So the merge target stores the
best complete row of every video, bucketed by a hash of ``video_id``; a
batch rewrites only the buckets its videos fall in (dynamic partition
overwrite), and the clean table is that target with the remaining rules
applied.  A late row can raise a video's views, change its kept row, or make
it drop out (its new best row is disabled); replaying a batch changes
nothing, because the arg-max of a row set that already holds the batch is
the same.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendspark import schemas
from trendspark.operators import cleaning as C

DEFAULT_BUCKETS = 64
TARGET_SCHEMA = T.StructType(schemas.SNAPSHOTS.fields + [T.StructField("bucket", T.IntegerType())])


def bucket_of(video_id: F.Column, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(video_id), F.lit(buckets)).cast("int")


def read_target(spark: SparkSession, target: str) -> DataFrame | None:
    try:
        return spark.read.schema(TARGET_SCHEMA).parquet(f"{target}/best")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise


def merge_rows(spark: SparkSession, rows: DataFrame, target: str,
               buckets: int = DEFAULT_BUCKETS) -> None:
    """Merge new snapshot rows into the target's best-row table."""
    new_best = C.keep_most_viewed(C.complete_rows(rows)).withColumn(
        "bucket", bucket_of(F.col("video_id"), buckets))
    old = read_target(spark, target)
    if old is not None:
        touched = new_best.select("bucket").distinct()
        old = old.join(F.broadcast(touched), "bucket", "left_semi")
        merged = C.keep_most_viewed(old.drop("bucket").unionByName(new_best.drop("bucket")))
        merged = merged.withColumn("bucket", bucket_of(F.col("video_id"), buckets))
        # Materialise before overwriting the buckets it was read from.
        merged = _materialise(spark, merged, target)
    else:
        merged = new_best
    (merged.select(*schemas.SNAPSHOT_NAMES, "bucket").write
     .mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(f"{target}/best"))


def _materialise(spark: SparkSession, df: DataFrame, target: str) -> DataFrame:
    """Write ``df`` to the target's staging folder, over the last merge's copy, and read it back."""
    path = f"{target}/_staging"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def clean_view(best: DataFrame) -> DataFrame:
    """The clean videos: the target's best rows with the remaining rules applied."""
    kept = C.filter_has_letter(C.rewrite_text(C.filter_engagement_enabled(best)))
    return C.conform(kept)


def read_clean(spark: SparkSession, target: str) -> DataFrame:
    best = read_target(spark, target)
    if best is None:
        return spark.createDataFrame([], schemas.CLEAN_VIDEO)
    return clean_view(best.drop("bucket"))


def last_loaded_at(spark: SparkSession, target: str):
    """The last processed ``loaded_at`` stored with the target, or None."""
    try:
        marks = spark.read.schema("loaded_at timestamp").parquet(f"{target}/_progress")
        return marks.agg(F.max("loaded_at")).first()[0]
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise


def upsert_run(spark: SparkSession, snapshots: DataFrame, target: str, until=None,
               buckets: int = DEFAULT_BUCKETS) -> bool:
    """One run: merge rows loaded after the stored mark (up to ``until``).

    Rows with equal ``loaded_at`` always go in the same run.  The mark is
    stored only after the merge, so a run stopped half-way is simply redone.
    Returns whether any rows were merged.
    """
    mark = last_loaded_at(spark, target)
    batch = snapshots
    if mark is not None:
        batch = batch.where(F.col("loaded_at") > F.lit(mark))
    if until is not None:
        batch = batch.where(F.col("loaded_at") <= F.lit(until))
    high = batch.agg(F.max("loaded_at").alias("loaded_at")).collect()[0]["loaded_at"]
    if high is None:
        return False
    merge_rows(spark, batch, target, buckets)
    (spark.createDataFrame([(high,)], "loaded_at timestamp")
     .write.mode("append").parquet(f"{target}/_progress"))  # the greatest mark counts
    return True
