"""Token counts of whole texts without moving their words between machines.

Counts are looked up in two tiers where the texts are read.  The first is a small table of
the corpus' most frequent words with their numbers of tokens, sent to all workers.  Words that it
does not hold are encoded once by each worker, which remembers the words it met lately.  The table is made from
all texts: every task sums up its most frequent words in one row of bounded size, and only these rows meet.

Defined cases: a missing or empty text has no tokens; repeated rows are counted each; further columns
are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.llm.tokens import BATCH, Encoder, encoder, share_vocabulary
from trendspark.llm.words import map_batches
from trendspark.session import ship_package

SUMMARY = "words array<string>, counts array<long>"
MERGERS = 64  # tasks that merge the summaries of all others


def _row(counts: Counter, most: int) -> pa.RecordBatch:
    words, numbers = zip(*counts.most_common(most)) if counts else ((), ())
    return pa.RecordBatch.from_arrays([pa.array([words], pa.list_(pa.string())), pa.array([numbers], pa.list_(pa.int64()))], ["words", "counts"])


def frequent_words(texts: DataFrame, vocabulary, most: int) -> list[str]:
    """About the ``most`` most frequent words of all texts; what it misses costs time only."""
    def tally(batches):
        counts: Counter = Counter()
        for batch in (whole.slice(k, BATCH) for whole in batches for k in range(0, whole.num_rows, BATCH)):
            words = encoder(vocabulary).split(batch["text"])[1]
            numbers = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
            top = np.argsort(-numbers, kind="stable")[:most]
            counts.update(dict(zip(words.dictionary.take(pa.array(top)).to_pylist(), numbers[top].tolist())))
            if len(counts) > 4 * most:
                counts = Counter(dict(counts.most_common(2 * most)))
        yield _row(counts, most)

    def merge(batches):
        counts: Counter = Counter()
        for batch in batches:
            for words, numbers in zip(batch["words"].to_pylist(), batch["counts"].to_pylist()):
                counts.update(dict(zip(words, numbers)))
                if len(counts) > 4 * most:
                    counts = Counter(dict(counts.most_common(2 * most)))
        yield _row(counts, most)

    summaries = texts.select("text").mapInArrow(tally, SUMMARY)
    for tasks in (MERGERS, 1):
        summaries = summaries.repartition(tasks).mapInArrow(merge, SUMMARY)
    return [w for row in summaries.collect() for w in row["words"] if w]


def count_tokens(docs: DataFrame, vocabulary_file: str, limit: int = 2048, table_words: int = 1 << 14) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and whether these exceed ``limit``.

    ``table_words`` bounds the table of frequent words.
    """
    spark = docs.sparkSession
    ship_package(spark)
    vocabulary = share_vocabulary(spark, vocabulary_file)
    names = frequent_words(docs, vocabulary, table_words)
    lengths = Encoder(vocabulary.value).lengths(pa.array(names, pa.large_string()))
    table = spark.sparkContext.broadcast((" ".join(["", *names]), np.append(0, lengths).astype("<u4").tobytes()))

    def count(batch):
        words, numbers = table.value[0].split(" "), np.frombuffer(table.value[1], "<u4")
        encode = encoder(vocabulary)
        starts, found, first = encode.split(batch["text"])
        places = pc.index_in(found.dictionary, value_set=pa.array(words, pa.large_string()))
        missing = places.is_null().to_numpy(zero_copy_only=False)
        sizes = numbers[places.fill_null(0).to_numpy()].astype(np.int64)
        sizes[missing] = encode.lengths(found.dictionary.filter(places.is_null()))
        sizes = sizes[found.indices.to_numpy()]
        sizes[starts[:-1]] = [len(encode.text(t)) // 4 for t in first]
        tokens = np.add.reduceat(sizes, starts[:-1]) if len(first) else sizes
        return {"doc_id": batch["doc_id"], "n_bytes": pc.fill_null(pc.binary_length(batch["text"]), 0), "n_tokens": tokens,
                "over_limit": tokens > limit}

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), count,
                       "doc_id long, n_bytes long, n_tokens long, over_limit boolean", rows=BATCH)
