"""Exact deduplication by Grace hash partitioning.

Records are dealt to buckets by a digest of their content.  A task reads its
bucket into an open-addressing table (a Python ``dict``) whose keys are the
complete contents.  A bucket beyond the memory limit is split into spill files
by further digits of the digest, and each of them is treated in the same way.
Copies within one Arrow batch are merged before the shuffle, so a text that
fills a third of the corpus sends one record per batch.

Defined cases: a missing text is an empty one; texts without visible
characters are copies of each other; of equal texts the longest original
stays, then the smallest ``doc_id`` (missing ids last); of rows repeated in full
one stays; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendspark.llm.words import SPACE
from trendspark.session import ship_package

FAN_OUT = 16


def _fold(batches: list[pa.RecordBatch]) -> pa.RecordBatch | None:
    """One record per distinct content: the best row, with all copies counted."""
    rows = pa.Table.from_batches(batches).combine_chunks()
    if not rows.num_rows:
        return None
    docs = rows["doc"].chunk(0)
    texts = docs.field("text")
    lengths = pc.fill_null(pc.utf8_length(texts), 0).to_pylist()
    table: dict[bytes, list] = {}
    for i, (text, length, doc_id, copies) in enumerate(zip(
            texts.cast(pa.large_binary()).to_pylist(), lengths, docs.field("doc_id").to_pylist(),
            rows["copies"].to_pylist())):
        content = (text or b"").translate(None, SPACE)
        rank = (-length, doc_id is None, doc_id)
        entry = table.get(content)
        if entry is None:
            table[content] = [rank, i, copies]
        else:
            entry[2] += copies
            if rank[:2] < entry[0][:2] or rank[:2] == entry[0][:2] and doc_id is not None and doc_id < entry[0][2]:
                entry[:2] = rank, i
    best = rows.take(pa.array([e[1] for e in table.values()])).combine_chunks()
    return pa.RecordBatch.from_arrays(
        [best["doc"].chunk(0), pa.array([hashlib.sha256(c).digest() for c in table], pa.binary()),
         pa.array([e[2] for e in table.values()], pa.int64())], names=["doc", "digest", "copies"])


def _bucket(batches: Iterable[pa.RecordBatch], limit: int, digit: int = 31) -> Iterator[pa.RecordBatch]:
    """Resolve one bucket in memory, or in parts through spill files."""
    held, size = [], 0
    batches = iter(batches)
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size > limit and digit >= 0:
            break
    else:
        if held and (out := _fold(held)) is not None:
            yield out
        return
    if folded := _fold(held):
        held = [folded]
    with tempfile.TemporaryDirectory(prefix="buckets-") as folder:
        paths = [os.path.join(folder, str(k)) for k in range(FAN_OUT)]
        writers = [pa.ipc.new_stream(p, held[0].schema) for p in paths]
        for source in (held, batches):
            for batch in source:
                places: list[list[int]] = [[] for _ in range(FAN_OUT)]
                for i, digest in enumerate(batch.column("digest").to_pylist()):
                    places[digest[digit] % FAN_OUT].append(i)
                for writer, place in zip(writers, places):
                    if place:
                        writer.write_batch(batch.take(pa.array(place)).cast(held[0].schema))
        held.clear()
        for writer in writers:
            writer.close()
        for path in paths:
            with pa.OSFile(path) as file:
                yield from _bucket(pa.ipc.open_stream(file), limit, digit - 1)


def survivors(docs: DataFrame, table_bytes: int = 96 << 20) -> DataFrame:
    """``doc`` (the row that stays), ``digest`` and ``copies`` of each distinct text."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.struct("*").alias("doc"), F.lit(b"").alias("digest"), F.lit(1).cast("long").alias("copies"))
    schema = T.StructType([T.StructField("doc", rows.schema["doc"].dataType),
                           T.StructField("digest", T.BinaryType()), T.StructField("copies", T.LongType())])

    def merge(batches):
        for batch in batches:
            if (out := _fold([batch])) is not None:
                yield out

    return (rows.mapInArrow(merge, schema).repartition("digest")
            .mapInArrow(lambda batches: _bucket(batches, table_bytes), schema))


def deduplicate(docs: DataFrame) -> DataFrame:
    """The documents with one row left of each group of equal texts."""
    return survivors(docs).select("doc.*")


def duplicate_report(docs: DataFrame) -> DataFrame:
    """Per document: the row that stays for its text, and the number of copies.

    Rows that repeat one ``doc_id`` are reported alike.
    """
    docs = docs.select("doc_id", "text")
    visible = F.translate(F.coalesce("text", F.lit("")), SPACE.decode(), "")
    digests = docs.select("doc_id", F.sha2(visible.cast("binary"), 256).alias("text_sha256"))
    groups = survivors(docs).select(F.lower(F.hex("digest")).alias("text_sha256"),
                                    F.col("doc.doc_id").alias("keep_id"), F.col("copies").alias("group_size"))
    return (digests.join(groups, "text_sha256")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))
