"""Words of texts inside Arrow batches.

A word is a run of bytes other than space and the controls tab to carriage
return.  ``bytes.split`` and ``bytes.lower`` follow exactly that rule (they know
ASCII only), so texts are handled as UTF-8 bytes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from trendspark.session import ship_package

SPACE = b" \t\n\x0b\x0c\r"
_MIX = np.uint64(0x9E3779B97F4A7C15)


def text_bytes(docs: DataFrame, *columns: str) -> DataFrame:
    """The named columns with ``text`` as UTF-8 bytes, a missing text being empty."""
    ship_package(docs.sparkSession)
    return docs.select(*columns, F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], dict | None], schema: str, rows: int = 1 << 20) -> DataFrame:
    """Apply ``function`` to every Arrow batch, in parts of ``rows`` rows; it returns columns by name."""
    fields = to_arrow_schema(T.StructType.fromDDL(schema))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(k, rows) for whole in batches for k in range(0, whole.num_rows, rows)):
            if (columns := function(batch)) is not None:
                yield pa.RecordBatch.from_arrays(
                    [c.cast(f.type) if isinstance(c := columns[f.name], pa.Array) else pa.array(c, f.type)
                     for f in fields], schema=fields)

    return df.mapInArrow(run, schema)


class Numbering:
    """Gives each distinct word a number, in order of first sight."""

    def __init__(self) -> None:
        self.table: defaultdict[bytes, int] = defaultdict(count().__next__)

    def __call__(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.table.__getitem__, words), np.int64, len(words))


class WordHashes:
    """64-bit hashes of words, remembered for the words seen lately."""

    def __init__(self, most: int = 400_000) -> None:
        self.most = most
        self.table: dict[bytes, int] = {}

    def __call__(self, words: list[bytes]) -> np.ndarray:
        table = self.table
        if missing := set(words).difference(table):
            if len(table) + len(missing) > self.most:
                table.clear()
                missing = set(words)
            table.update((w, xxhash.xxh3_64_intdigest(w)) for w in missing)
        return np.fromiter(map(table.__getitem__, words), np.uint64, len(words))


def window_keys(codes: np.ndarray, width: int) -> np.ndarray:
    """One 64-bit key for each run of ``width`` consecutive codes."""
    n = len(codes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    codes = codes.astype(np.uint64)
    keys = codes[:n].copy()
    for k in range(1, width):
        keys = (keys ^ (keys >> np.uint64(29))) * _MIX + codes[k : k + n]
    return (keys ^ (keys >> np.uint64(32))) * _MIX


def sum_counts(df: DataFrame, count: Callable[[Iterable[pa.RecordBatch]], np.ndarray], size: int,
               part: int = 1 << 14, kind: type = np.int32) -> np.ndarray:
    """Add up an array of ``size`` counts, fixed whatever the data, over all partitions.

    ``count`` makes a partition's array from its batches; the arrays are added in parts
    on the executors, and only the sum comes to the driver.  ``kind`` holds one partition's counts.
    """
    schema = "part int, counts binary"

    def send(batches):
        counts = np.asarray(count(batches)).astype(kind)  # one partition's
        parts = [k for k in range(0, size, part) if counts[k : k + part].any()]
        yield pa.RecordBatch.from_pydict({"part": pa.array(parts, pa.int32()),
                                          "counts": pa.array([counts[k : k + part].tobytes() for k in parts], pa.binary())})

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(batch["part"].to_pylist(), batch["counts"].to_pylist()):
                sums[k] = sums.get(k, 0) + np.frombuffer(counts, kind).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"part": pa.array(list(sums), pa.int32()),
                                          "counts": pa.array([x.tobytes() for x in sums.values()], pa.binary())})

    total = np.zeros(size, np.int64)
    for row in df.mapInArrow(send, schema).repartition("part").mapInArrow(add, schema).collect():
        total[row["part"] : row["part"] + part] = np.frombuffer(row["counts"], np.int64)
    return total
