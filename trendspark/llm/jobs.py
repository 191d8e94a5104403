"""Jobs over a data folder's ``documents`` table, each with its production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.llm import (class_model, cotraining, exact_dedup, features, licenses, mixing, ngram_join,
                            packing, quality_rules, secrets, token_counts, token_files, vector_codes)
from trendspark.llm.tokens import default_vocabulary
from trendspark.session import scratch_path
from trendspark.sources.tables import table_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold equal text, and which of them stays."""
    return exact_dedup.duplicate_report(documents(spark, data_dir))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return packing.pack_documents(documents(spark, data_dir), default_vocabulary("word_bpe_49k.json"))


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files and index them from the files."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(documents(spark, data_dir), path, default_vocabulary("byte_bpe_50k.json"))
    return token_files.token_index(spark, path)


def text_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens every document has, and which exceed 2048."""
    return token_counts.count_tokens(documents(spark, data_dir), default_vocabulary("word_bpe_49k.json"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """A four-byte code for every embedding, with the error it brings."""
    return vector_codes.compress(spark.read.parquet(table_path(data_dir, "embeddings"))).drop("label")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word n-grams agree to 90 percent."""
    return ngram_join.link_documents(documents(spark, data_dir), width=3, percent=90)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    return quality_rules.judge(documents(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of secrets in every document."""
    return secrets.scan(documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely a class-based language model finds every document."""
    return class_model.score(documents(spark, data_dir))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses named in every document."""
    return licenses.scan(documents(spark, data_dir))


def quality_model(spark: SparkSession, data_dir: str) -> cotraining.Classifier | None:
    """Learn good quality from the reviewed documents: well written and not toxic."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    good = labels.select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int").alias("good"))
    return cotraining.train(documents(spark, data_dir), good)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality classifier's scores and verdict for every document."""
    judged = cotraining.classify(documents(spark, data_dir), quality_model(spark, data_dir))
    return judged.select("doc.doc_id", "text_score", "page_score", "score", "kept")


#: Every source gets the same share of all tokens; documents of large sources may be left out for it.
SOURCE_MIX = {"column": "source", "weights": 1.0, "least": 0.0}


def known_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text and domain (its source) of a bounded sample of the documents that name their source."""
    docs = documents(spark, data_dir)
    named = docs.where("source is not null").select("doc_id", F.col("source").alias("domain"))
    return features.sample_with_labels(docs.select("doc_id", "text"), named, 5_000).where("domain is not null")


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to show every document so that all sources have equal shares."""
    return mixing.mix(documents(spark, data_dir), known_sources(spark, data_dir), **SOURCE_MIX)[0]
