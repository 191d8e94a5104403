"""Packing documents into fixed-length training sequences.

Token counts are packed by best-fit decreasing in partitions of bounded size.
Dual-feasible functions give each partition a lower bound on its number of
sequences.  A partition that meets its bound is certified and gives up only
its emptiest sequence; one with a gap gives up its emptiest sequences in
proportion to the gap.  The released pieces of all partitions are exchanged and
packed again, until they fit into one partition.

Defined cases: a missing or empty text is its end token alone; a document
longer than a sequence is cut into full pieces and a rest; repeated rows are packed
each on its own; an empty table gives an empty result.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.llm.tokens import BATCH, encoder, share_vocabulary
from trendspark.llm.words import map_batches
from trendspark.plans.common import write_table
from trendspark.session import scratch_path, ship_package

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, vocabulary_file: str, capacity: int, end_id: int) -> DataFrame:
    """Encode whole texts and cut those longer than ``capacity`` into pieces."""
    ship_package(docs.sparkSession)
    vocabulary = share_vocabulary(docs.sparkSession, vocabulary_file)

    def cut(batch):
        ids, rows = encoder(vocabulary)(batch["text"], end_id), []
        values, ends = ids.values.to_numpy(), ids.offsets.to_numpy().tolist()
        for doc_id, first, end in zip(batch["doc_id"].to_pylist(), ends, ends[1:]):
            for k, at in enumerate(range(first, end, capacity)):
                part = values[at : min(at + capacity, end)]
                rows.append((doc_id, k, at - first, len(part), zlib.crc32(part)))
        return dict(zip(("doc_id", "piece", "start", "length", "ids_crc32"), map(list, zip(*rows))))

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), cut, PIECES, rows=BATCH)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: each item's bin and offset, and every bin's free space."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_spaces, free = 0, []  # bit s of open_spaces: a bin has s free places
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        if fitting := open_spaces >> need:
            space = need + (fitting & -fitting).bit_length() - 1
            b = by_space[space].pop()
            if not by_space[space]:
                open_spaces ^= 1 << space
        else:
            b, space = len(free), capacity
            free.append(capacity)
        bins[i], offsets[i] = b, capacity - space
        free[b] = space - need
        if free[b]:
            by_space[free[b]].append(b)
            open_spaces |= 1 << free[b]
    return bins, offsets, np.array(free, np.int64)


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """Lower bound on the number of bins from two families of dual-feasible functions."""
    sizes, counts = np.unique(lengths, return_counts=True)
    best = -(-int(lengths.sum()) // capacity)
    for k in range(1, 21):  # rounds sizes down to multiples of 1 / (k + 1), exact multiples excepted
        scaled = sizes * (k + 1)
        exact = scaled % capacity == 0
        value = np.where(exact, sizes * k, scaled // capacity * capacity)
        best = max(best, -(-int((value * counts).sum()) // (capacity * k)))
    for small in np.unique(sizes[sizes <= capacity // 2])[:: max(1, len(sizes) // 64)]:
        value = np.where(sizes > capacity - small, capacity, np.where(sizes < small, 0, sizes))
        best = max(best, -(-int((value * counts).sum()) // capacity))
    return best


def _packer(columns: list[str], capacity: int, level: int, last: bool):
    """Packs one partition and marks the pieces that it gives up for exchange."""
    def pack_slot(key: tuple, items: pd.DataFrame) -> pd.DataFrame:
        lengths = items["length"].to_numpy(np.int64)
        bins, items["offset"], free = best_fit(lengths, capacity)
        gap = len(free) - fewest_bins(lengths, capacity)
        give = 0 if last else min(len(free) // 2, 1 + 16 * gap)
        emptiest = np.argsort(-free, kind="stable")[:give]
        items["released"] = np.isin(bins, emptiest[free[emptiest] > 0])
        items["sequence_id"] = (level << 52) + (int(key[0]) << 24) + bins
        return items[[*columns, "sequence_id", "offset", "released"]]

    return pack_slot


def pack(pieces: DataFrame, capacity: int, partition_pieces: int = 50_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length``."""
    spark = pieces.sparkSession
    columns = pieces.columns
    schema = ", ".join(f"{n} {t}" for n, t in pieces.dtypes) + ", sequence_id long, offset long, released boolean"
    folder, settled, level = scratch_path(spark, "packing"), [], 0
    waiting = pieces
    while True:
        slots = max(1, math.ceil(waiting.count() / partition_pieces))

        slot = F.pmod(F.xxhash64(*columns, F.lit(level)), F.lit(slots))
        packed = write_table(waiting.groupBy(slot.alias("slot")).applyInPandas(_packer(columns, capacity, level, slots == 1), schema), f"{folder}/{level}")
        settled.append(packed.where(~F.col("released")).drop("released"))
        if slots == 1:
            break
        waiting, level = packed.where("released").select(*columns), level + 1
    result = settled[0]
    for part in settled[1:]:
        result = result.unionByName(part)
    return result


def pack_documents(docs: DataFrame, vocabulary_file: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    pieces = token_pieces(docs, vocabulary_file, capacity, end_id)
    return pack(write_table(pieces, scratch_path(docs.sparkSession, "pieces")), capacity)
