"""Text features made by Spark functions, shared by the trained models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[ \t-\r]+"


def words(text: Column) -> Column:
    """Lower-case words of a text; none for a missing or blank one."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SPACES), "")


def outlines(text: Column) -> Column:
    """Words with their letters and digits reduced to one mark, so that only their punctuation differs."""
    return F.array_remove(F.split(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\p{L}\p{N}]+", "~"), SPACES), "")


def pack(docs: DataFrame) -> DataFrame:
    """Each row as one ``doc``, so that its columns cannot clash with a model's."""
    return docs.select(F.struct("*").alias("doc"))


def sample_with_labels(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """A part of the documents, chosen by a hash of their id, with their labels where they have any.

    About ``most`` labelled documents are in it, however large the tables are.
    """
    every = F.lit(max(1, labels.count() // most))

    def chosen(df: DataFrame) -> DataFrame:
        return df.where(F.pmod(F.xxhash64(F.col("doc_id").cast("long")), every) == 0)

    return chosen(docs).join(chosen(labels).dropDuplicates(["doc_id"]), "doc_id", "left")
