"""Mixing a corpus to target domain weights, in Spark functions only.

A classifier trained on a labelled table gives each document its chances of belonging to every
domain, so a document may count for several.  A column can name the domain as well; a
document then counts for that domain by the share ``NAMED``, and for all by its chances with the rest.  Each document gets a
rate, the number of times to show it.  Rates are fitted by projected gradient descent on
the squared distance between the domains' expected token totals and their
targets.  The distance is measured in the domains' covariance over the documents whose
rate is free to fall, so a few steps suffice.  A step takes two aggregations, which send back
one number per domain and one per pair of domains.

Defined cases: a missing text has no tokens; documents without a domain label are classified like
all others; without labelled documents every rate is 1; repeated rows get rates of their own; a
domain without any token has no target; an empty table gives an empty result.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, Normalizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.llm.features import pack, words
from trendspark.plans.common import write_table
from trendspark.session import scratch_path

NAMED = 0.8  # share by which a document counts for the domain that its column names


def train_domains(labelled: DataFrame, balanced: bool = False) -> tuple[PipelineModel | None, list[str]]:
    """Fit the classifier on rows of ``text`` and ``domain``; also the domains, most frequent first.

    ``balanced`` gives all domains the same weight, so that texts which tell nothing count for all alike.
    """
    rows = write_table(labelled.where("domain is not null").select(words(F.col("text")).alias("words"), "domain"),
                       scratch_path(labelled.sparkSession, "domain-words"))
    counts = {r["domain"]: r["count"] for r in rows.groupBy("domain").count().orderBy(F.desc("count"), "domain").collect()}
    domains = list(counts)
    if len(domains) < 2:
        return None, domains
    weights = F.create_map(*(F.lit(x) for name, n in counts.items() for x in (name, 1 / n if balanced else 1.0)))
    rows = rows.withColumn("weight", weights[F.col("domain")])
    return Pipeline(stages=[
        StringIndexer(inputCol="domain", outputCol="label", stringOrderType="frequencyDesc"),
        CountVectorizer(inputCol="words", outputCol="seen", vocabSize=4096, binary=True),
        Normalizer(inputCol="seen", outputCol="features"),  # long texts are no surer than short ones
        LogisticRegression(maxIter=10, regParam=0.01, family="multinomial", standardization=False, weightCol="weight")]).fit(rows), domains


class Domains(NamedTuple):
    """How to tell a document's domains: the classifier with its labels, and the column that names one, if any."""

    names: list[str]
    column: str | None
    model: PipelineModel | None
    labels: list[str]


def find_domains(docs: DataFrame, labelled: DataFrame, column: str | None) -> Domains:
    """The domains, most frequent first, and the classifier that judges every document."""
    model, labels = train_domains(labelled, balanced=column is not None)
    if column is None:
        return Domains(labels, None, model, labels)
    found = docs.where(F.col(column).isNotNull()).groupBy(column).count().orderBy(F.desc("count"), column)
    return Domains([r[0] for r in found.collect()], column, model, labels)


def domain_chances(docs: DataFrame, domains: Domains) -> DataFrame:
    """``doc``, its number of words ``n_tokens`` and its ``chances`` by domain."""
    rows = pack(docs).withColumn("words", words(F.col("doc.text")))
    count = F.size("words").cast("long").alias("n_tokens")
    if domains.model is None:
        chances = F.array(F.lit(1.0))
    else:
        for stage in domains.model.stages[1:]:
            rows = stage.transform(rows)
        chances = vector_to_array("probability")
    rows = rows.select("doc", count, chances.alias("chances"))
    if domains.column is None:
        return rows
    name = F.col("doc")[domains.column]
    named = F.when(name.isNull(), 0.0).otherwise(1.0 if domains.model is None else NAMED)

    def chance(domain: str) -> Column:
        read = F.col("chances")[domains.labels.index(domain)] if domains.model and domain in domains.labels else F.lit(0.0)
        return F.when(name == domain, named).otherwise(0.0) + (1 - named) * read

    return rows.select("doc", "n_tokens", F.array(*map(chance, domains.names)).cast("array<double>").alias("chances"))


def rate(steps: list[np.ndarray], least: float) -> Column:
    """A document's rate after all steps taken so far."""
    value = "1.0D"
    for step in steps:
        moved = " + ".join(f"chances[{i}] * {float(x)!r}D" for i, x in enumerate(step))
        value = f"greatest({float(least)!r}D, {value} - ({moved}))"
    return F.expr(value)


def tempered(totals: np.ndarray, power: float) -> np.ndarray:
    """Targets that bring domain shares closer together without shrinking any domain."""
    shares = totals**power / max((totals**power).sum(), 1e-9)
    return shares * (totals / np.maximum(shares, 1e-12)).max()


def fit_rates(chances: DataFrame, weights: list[float] | float | None, power: float = 0.7, least: float = 1.0,
              close: float = 5e-4, most_steps: int = 30) -> list[np.ndarray]:
    """Steps that lead from rate 1 to rates whose expected domain totals meet the targets.

    ``weights`` are target shares by domain, or one number for equal shares (the total stays as it is); without them
    the present shares are tempered by ``power``.  No rate falls below ``least``.  The steps end
    when no domain misses its target by more than the share ``close`` of all tokens.
    """
    k = len((chances.select("chances").first() or [[]])[0])
    if k < 2:
        return []
    p = [F.col("chances")[i] for i in range(k)]
    pairs = [(i, j) for i in range(k) for j in range(i, k)]

    def measure(steps: list[np.ndarray]) -> np.ndarray:
        """The domains' expected totals."""
        rated = chances.select("n_tokens", "chances", rate(steps, least).alias("rate"))
        return np.array(rated.agg(*(F.sum(p[i] * F.col("n_tokens") * F.col("rate")) for i in range(k))).first(), float)

    def covariance(steps: list[np.ndarray]) -> np.ndarray:
        """The domains' covariance over documents above the least rate."""
        free = F.lit(True) if not steps else rate(steps, least) > least
        sums = chances.where(free).agg(*(F.sum(p[i] * p[j] * F.col("n_tokens")) for i, j in pairs)).first()
        spread = np.zeros((k, k))
        for (i, j), value in zip(pairs, sums):
            spread[i, j] = spread[j, i] = value or 0.0
        return spread

    steps: list[np.ndarray] = []
    totals = measure(steps)
    if weights is None:
        targets = tempered(totals, power)
    else:
        shares = np.broadcast_to(np.asarray(weights, float), k) * (totals > 0)
        targets = shares / max(shares.sum(), 1e-9) * totals.sum()
    while np.abs(totals - targets).max() > close * targets.sum() and len(steps) < most_steps:
        steps.append(np.linalg.pinv(covariance(steps), rcond=1e-9) @ (totals - targets))
        totals = measure(steps)
    return steps


def copies(doc_id: Column) -> Column:
    """Whole copies that follow the rate on average; the same document always rounds the same way."""
    return F.floor(F.col("rate") + F.pmod(F.xxhash64(doc_id, F.lit("copies")), F.lit(1 << 20)) / (1 << 20)).cast("int")


def mix(docs: DataFrame, labelled: DataFrame, weights: list[float] | float | None = None, least: float = 1.0,
        column: str | None = None) -> tuple[DataFrame, list[np.ndarray], Domains]:
    """Per document its words, domain chances, ``rate`` and ``copies``; also the steps and the domains.

    ``column`` names a domain of every document where it is known.
    """
    domains = find_domains(docs, labelled, column)
    slim = docs.select("doc_id", "text", *([column] if column else []))
    chances = write_table(domain_chances(slim, domains).select("doc.doc_id", "n_tokens", "chances"), scratch_path(docs.sparkSession, "chances"))
    steps = fit_rates(chances, weights, least=least)
    rated = chances.withColumn("rate", rate(steps, least))
    return rated.withColumn("copies", copies(F.col("doc_id"))), steps, domains


def mixed_corpus(docs: DataFrame, labelled: DataFrame, weights: list[float] | float | None = None, least: float = 1.0,
                 column: str | None = None) -> DataFrame:
    """The documents, each as many times as its rate says."""
    _, steps, domains = mix(docs, labelled, weights, least, column)
    rated = domain_chances(docs, domains).withColumn("rate", rate(steps, least))
    return rated.select("doc", F.explode(F.array_repeat(F.lit(0), copies(F.col("doc.doc_id"))))).select("doc.*")
