"""Models trained with Spark ML on the snapshot data.

* Category from text: title, tags and description are tokenised, hashed into
  term frequencies, weighted by IDF and fed to a multinomial naive Bayes
  model.  Training and scoring are distributed Spark ML stages.
* Peak views: a gradient-boosted regression tree predicts how many times its
  first trending views a video's peak will be (on a log scale), from the
  counters of the first snapshot, its category, country and age.
* Topics: videos' keyword tokens are clustered with k-means over TF-IDF
  vectors; each cluster is summarised by its most frequent words.

Held-out rows are chosen by a rule on ``video_id`` (last character from
``A`` to ``P``), so the split is the same on every run.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (HashingTF, IDF, IndexToString, Normalizer, RegexTokenizer,
                                StringIndexer, VectorAssembler)
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEED = 42


def held_out(video_id: str = "video_id") -> F.Column:
    return F.substring(F.col(video_id), -1, 1).between("A", "P")


def category_from_text(best: DataFrame, num_features: int = 1 << 18) -> DataFrame:
    """Predict each held-out video's category from its title, tags and description."""
    rows = (best.where(F.col("categoryId").isNotNull() & F.col("title").isNotNull()
                       & F.col("tags").isNotNull())
            .select("video_id", F.col("categoryId").alias("category_id"),
                    F.concat_ws(" ", "title", F.translate("tags", "|", " "),
                                F.coalesce("description", F.lit(""))).alias("text")))
    train = rows.where(~held_out())
    test = rows.where(held_out())
    indexer = StringIndexer(inputCol="category_id", outputCol="label").fit(train)
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features"),
        indexer,
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=0.5, modelType="multinomial"),
        IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels),
    ])
    model = pipeline.fit(train)
    return (model.transform(test)
            .select("video_id", "category_id", F.col("predicted").cast("long").alias("predicted_category")))


def first_snapshot_groups(raw: DataFrame) -> DataFrame:
    """(video, country) groups with at least three trending days and positive peak views.

    ``first_views`` is the greatest count on the earliest day; the features
    come from that day's row with the most views (ties: latest load).
    """
    rows = raw.where(F.col("view_count").isNotNull())
    per = rows.groupBy("video_id", "country").agg(
        F.count_distinct("trending_date").alias("_days"),
        F.max("view_count").alias("peak_views"),
        F.min("trending_date").alias("_first_day"))
    per = per.where((F.col("_days") >= 3) & (F.col("peak_views") > 0))
    first = (rows.join(per.select("video_id", "country", "_first_day"), ["video_id", "country"])
             .where(F.col("trending_date") == F.col("_first_day")))
    w = Window.partitionBy("video_id", "country").orderBy(F.desc("view_count"), F.desc("loaded_at"))
    first = first.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    hours = (F.unix_micros("trending_date") - F.unix_micros("publishedAt")) / 3.6e9
    return (first.join(per.select("video_id", "country", "peak_views"), ["video_id", "country"])
            .select("video_id", "country", F.col("view_count").alias("first_views"), "peak_views",
                    F.log1p(F.greatest(F.col("view_count"), F.lit(0))).alias("f_views"),
                    F.log1p(F.coalesce(F.col("likes"), F.lit(0))).alias("f_likes"),
                    F.log1p(F.coalesce(F.col("dislikes"), F.lit(0))).alias("f_dislikes"),
                    F.log1p(F.coalesce(F.col("comment_count"), F.lit(0))).alias("f_comments"),
                    F.coalesce(F.col("categoryId"), F.lit(-1)).cast("double").alias("f_category"),
                    F.coalesce(hours, F.lit(-1.0)).alias("f_hours")))


def peak_views_forecast(raw: DataFrame) -> DataFrame:
    groups = first_snapshot_groups(raw)
    base = F.greatest(F.col("first_views"), F.lit(1)).cast("double")
    data = groups.withColumn("label", F.log10(F.col("peak_views") / base))
    features = ["f_views", "f_likes", "f_dislikes", "f_comments", "f_category", "f_hours", "f_country"]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="country", outputCol="f_country", handleInvalid="keep"),
        VectorAssembler(inputCols=features, outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="label", maxIter=40, maxDepth=4, seed=SEED),
    ])
    model = pipeline.fit(data.where(~held_out()))
    scored = model.transform(data.where(held_out()))
    return scored.select("video_id", "country", "first_views", "peak_views",
                         (base * F.pow(F.lit(10.0), F.col("prediction"))).alias("predicted_peak"))


def topic_clusters(token_rows: DataFrame, k: int = 8, top_words: int = 5,
                   num_features: int = 1 << 16) -> DataFrame:
    """Cluster videos by their keyword tokens; label clusters by their top words.

    ``token_rows`` is one row per (video_id, year, word, occurrences).
    """
    docs = token_rows.groupBy("video_id", "year").agg(
        F.flatten(F.collect_list(F.array_repeat("word", F.col("occurrences").cast("int")))).alias("words"))
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="tfidf"),
        Normalizer(inputCol="tfidf", outputCol="features"),
        KMeans(featuresCol="features", predictionCol="topic", k=k, seed=SEED),
    ])
    assigned = pipeline.fit(docs).transform(docs).select("video_id", "year", F.col("topic").cast("int"))
    counts = (token_rows.join(assigned.select("video_id", "topic"), "video_id")
              .groupBy("topic", "word").agg(F.sum("occurrences").alias("_n")))
    w = Window.partitionBy("topic").orderBy(F.desc("_n"), F.asc("word"))
    labels = (counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= top_words)
              .groupBy("topic").agg(F.array_join(F.transform(
                  F.array_sort(F.collect_list(F.struct("_r", "word"))), lambda s: s["word"]), " ")
                  .alias("topic_words")))
    return assigned.join(labels, "topic", "left").select("video_id", "year", "topic", "topic_words")
