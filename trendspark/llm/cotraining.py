"""Quality classifier by co-training.

Two logistic regressions see the same documents from different sides: one reads
the words and their punctuation, the other the page's metadata (source,
language, length and layout).  Round by round each learns from the labelled
documents and from those unlabelled ones on which the other is confident.  A last regression,
fitted on labelled documents that neither has seen, calibrates and combines them.

Defined cases: a missing text is an empty one; a missing source or language is a value of its
own; without labels of both kinds every document scores 1 and is kept; repeated rows score alike; an
empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.llm.features import outlines, pack, sample_with_labels, words
from trendspark.plans.common import write_table
from trendspark.session import scratch_path

CAPITALS = "[A-Z]"
SYMBOLS = "[#*$%&|<>!]"
PAGE = ["page_source", "page_lang", "page_length", "page_capitals", "page_symbols", "page_lines"]


def describe(docs: DataFrame) -> DataFrame:
    """``doc`` with what the two views look at."""
    text = F.coalesce("doc.text", F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))

    def share(characters: str) -> Column:
        return (F.length(text) - F.length(F.regexp_replace(text, characters, ""))) / size

    return pack(docs).select(
        "doc", F.concat(words(text), outlines(text)).alias("terms"),
        F.coalesce(F.col("doc.source").cast("string"), F.lit("")).alias("page_source"),
        F.coalesce(F.col("doc.lang").cast("string"), F.lit("")).alias("page_lang"),
        F.log1p(F.length(text)).alias("page_length"), share(CAPITALS).alias("page_capitals"),
        share(SYMBOLS).alias("page_symbols"), share("\n").alias("page_lines"))


def _regression(view: str) -> LogisticRegression:
    return LogisticRegression(featuresCol=view, labelCol="good", maxIter=25, regParam=1e-3, rawPredictionCol=f"{view}_raw",
                              probabilityCol=f"{view}_chance", predictionCol=f"{view}_guess")


def _logit(view: str) -> Column:
    return vector_to_array(f"{view}_raw")[1]


class Classifier:
    """The two views and their combination."""

    def __init__(self, views: PipelineModel, text: LogisticRegressionModel, page: LogisticRegressionModel) -> None:
        self.views, self.text, self.page, self.both = views, text, page, None

    def look(self, described: DataFrame) -> DataFrame:
        return self.page.transform(self.text.transform(described))

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc`` with the chance of good quality by words, by page and by both."""
        seen = self.look(self.views.transform(describe(docs)))
        joined = VectorAssembler(inputCols=["text_logit", "page_logit"], outputCol="both").transform(
            seen.withColumns({"text_logit": _logit("text"), "page_logit": _logit("page")}))
        return self.both.transform(joined).select(
            "doc", *(vector_to_array(f"{view}_chance")[1].alias(f"{view}_score") for view in ("text", "page")),
            vector_to_array("both_chance")[1].alias("score"))


def train(docs: DataFrame, labels: DataFrame, most_labelled: int = 10_000, rounds: int = 2, confident: float = 0.97) -> Classifier | None:
    """Co-train on about ``most_labelled`` labelled documents and the unlabelled ones sampled with them.

    ``labels`` holds ``doc_id`` and ``good`` (0 or 1).
    """
    spark = docs.sparkSession
    labels = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("good").cast("double").alias("good")).dropna()
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang", "source")
    sample = describe(sample_with_labels(docs, labels, most_labelled)).select(
        "terms", *PAGE, F.col("doc.good").alias("good"),
        (F.pmod(F.xxhash64("doc.doc_id", F.lit("fold")), F.lit(5)) == 0).alias("last"))
    sample = write_table(sample, scratch_path(spark, "quality-sample"))
    kinds = {r["good"]: r["count"] for r in sample.groupBy("good").count().collect()}
    if not {0.0, 1.0} <= kinds.keys():
        return None
    views = Pipeline(stages=[
        CountVectorizer(inputCol="terms", outputCol="text", vocabSize=1 << 15, minDF=min(5, kinds[0.0]), binary=True),
        FeatureHasher(inputCols=PAGE, outputCol="page", numFeatures=512)]).fit(sample)
    seen = write_table(views.transform(sample).select("text", "page", "good", "last"), scratch_path(spark, "views"))
    labelled, pool = seen.where("good is not null and not last"), seen.where("good is null").drop("good")

    def fit(view: str, other: LogisticRegressionModel | None) -> LogisticRegressionModel:
        learn = labelled.select(view, "good")
        if other is not None:
            chance = vector_to_array(other.getProbabilityCol())[1]
            sure = other.transform(pool).where((chance > confident) | (chance < 1 - confident))
            learn = learn.unionByName(sure.select(view, (chance > 0.5).cast("double").alias("good")))
        return _regression(view).fit(learn)

    text = page = None
    for _ in range(rounds + 1):
        text, page = fit("text", page), fit("page", text)
    model = Classifier(views, text, page)
    unseen = seen.where("good is not null and last")
    judged = VectorAssembler(inputCols=["text_logit", "page_logit"], outputCol="both").transform(
        model.look(unseen if unseen.select("good").distinct().count() == 2 else labelled)
        .select("good", _logit("text").alias("text_logit"), _logit("page").alias("page_logit")))
    model.both = _regression("both").fit(judged)
    return model


def classify(docs: DataFrame, model: Classifier | None, threshold: float = 0.5) -> DataFrame:
    """``doc`` with its scores and whether it is ``kept``."""
    if model is None:
        return pack(docs).select("doc", *(F.lit(1.0).alias(c) for c in ("text_score", "page_score", "score")), F.lit(True).alias("kept"))
    return model.score(docs).withColumn("kept", F.col("score") >= threshold)
