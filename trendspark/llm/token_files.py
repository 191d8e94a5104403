"""Token ids as Parquet list columns.

Documents are range-partitioned and sorted by ``doc_id`` before they are
encoded, so file order is document order.  The list column is dictionary
encoded (a vocabulary's ids fit the dictionary), row groups and pages have set
sizes, and the page index lets a reader fetch a few documents, or only the
metadata columns, without the rest.

Defined cases: a missing or empty text is its end token alone; missing ids come first;
rows that repeat an id follow each other; an empty table gives an empty result.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendspark.llm.tokens import BATCH, encoder, share_vocabulary
from trendspark.llm.words import map_batches
from trendspark.session import ship_package


def write_token_files(docs: DataFrame, path: str, vocabulary_file: str, end_id: int = 2,
                      row_group_bytes: int = 32 << 20, page_bytes: int = 256 << 10) -> None:
    """Write ``doc_id``, ``part``, ``n_tokens`` and ``ids`` in ascending ``doc_id`` order."""
    ship_package(docs.sparkSession)
    vocabulary = share_vocabulary(docs.sparkSession, vocabulary_file)

    def encode(batch):
        ids = encoder(vocabulary)(batch["text"], end_id)
        ids = pa.ListArray.from_arrays(ids.offsets.cast(pa.int32()), ids.values.view(pa.int32()))
        return {"doc_id": batch["doc_id"], "n_tokens": pc.list_value_length(ids), "ids": ids}

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    (map_batches(ordered, encode, "doc_id long, n_tokens long, ids array<int>", rows=BATCH)
     .withColumn("part", F.spark_partition_id())
     .write.option("parquet.block.size", row_group_bytes).option("parquet.page.size", page_bytes)
     .option("parquet.enable.dictionary", "true").option("parquet.dictionary.page.size", 1 << 20)
     .option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids before the document), ``n_tokens`` and ``ids``."""
    files = spark.read.parquet(path)
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    return files.join(F.broadcast(bases), "part")  # a row per file; the ids stay where they are read


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document, read from the files: its place, length and the checksum of its ids."""
    def check(batch):
        lists = batch["ids"]
        values = lists.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)
        ends = lists.offsets.to_numpy()
        return {"doc_id": batch["doc_id"], "part": batch["part"], "base": batch["base"], "n_tokens": ends[1:].astype(np.int64) - ends[:-1],
                "ids_crc32": [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]}

    rows = map_batches(read_token_files(spark, path), check,
                       "doc_id long, part int, base long, n_tokens long, ids_crc32 long")
    before = Window.partitionBy("part").orderBy("doc_id", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    return rows.select("doc_id", (F.col("base") + F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).alias("start"),
                       "n_tokens", "ids_crc32")
