"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.llm import cotraining, exact_dedup, jobs, mixing, ngram_join, packing
from trendspark.llm.tokens import default_vocabulary
from trendspark.plans.common import write_table
from trendspark.session import scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return cotraining.classify(docs, jobs.quality_model(spark, data_dir)).where("kept").select("doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.deduplicate(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group whose five-word n-grams agree to 80 percent."""
    groups = ngram_join.link_documents(docs, width=5, percent=80)
    return docs.join(groups.where(F.col("component_id") < F.col("doc_id")).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of small sources more often and those of large ones less, for equal shares of all sources."""
    return mixing.mixed_corpus(docs, jobs.known_sources(spark, data_dir), **jobs.SOURCE_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the documents with their places in sequences of 4096 tokens."""
    return packing.pack_documents(docs, default_vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("near-copy dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; each is written before the next reads it."""
    docs = jobs.documents(spark, data_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), scratch_path(spark, name.replace(" ", "-")))
    return docs
