"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

Codebooks are fitted on all vectors in a fixed number of rounds.  Each round finds the nearest entry of every part and replaces
the entries by the mean of their parts; tasks send back one sum per entry.  Nearest entries are found by
Orchard's search: every entry has a list of all entries by distance.  A search walks along the list of the best entry so
far, jumps to the list of any better entry it meets, skips entries met before, and stops
where the list is beyond twice the current distance.  No nearer entry can follow there, so results are exact.

Defined cases: vectors that are missing, empty or hold a component that is no finite number are left out; components are
held within 2**24 after scaling; vectors of unequal length raise an error; of entries equally near the first is taken; repeated rows count and
return each; rows without a label form a group of their own; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.llm.vectors import usable, whole_numbers
from trendspark.llm.words import map_batches, sum_counts
from trendspark.plans.common import write_table
from trendspark.session import scratch_path, ship_package

SCALE = 1024


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every part and its squared distance."""
    gaps = ((entries[:, None] - entries) ** 2).sum(2)
    lists = np.argsort(gaps, axis=1, kind="stable")
    reach = np.take_along_axis(gaps, lists, axis=1)
    k = len(entries)
    middle = int(gaps.sum(1).argmin())  # all searches start at the entry closest to the others
    best = np.full(len(parts), middle)
    distance = ((parts - entries[middle]) ** 2).sum(1)
    place = np.zeros(len(parts), np.int64)
    met = np.zeros((len(parts), k), bool)
    met[:, middle] = True
    active = np.arange(len(parts))
    while len(active):
        active = active[place[active] < k]
        active = active[reach[best[active], place[active]] <= 4 * distance[active]]
        entry = lists[best[active], place[active]]
        place[active] += 1
        new = ~met[active, entry]
        at, entry = active[new], entry[new]
        met[at, entry] = True
        found = ((parts[at] - entries[entry]) ** 2).sum(1)
        better = (found < distance[at]) | ((found == distance[at]) & (entry < best[at]))
        at = at[better]
        best[at], distance[at], place[at] = entry[better], found[better], 0
    return best, distance


def fit_codebooks(vectors: DataFrame, parts: int, entries: int, rounds: int) -> np.ndarray | None:
    """Codebooks by part, entry and component; the first vectors by ``vec_id`` are the first entries."""
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).select("embedding").toArrow()["embedding"].combine_chunks()
    if not len(first):
        return None
    books = whole_numbers(first, SCALE)
    if books.shape[1] % parts:
        raise ValueError(f"vectors of {books.shape[1]} components cannot be cut into {parts} equal parts")
    books = np.ascontiguousarray(books.reshape(len(books), parts, -1).swapaxes(0, 1))
    k, size = books.shape[1:]

    def add_up(books: np.ndarray):
        def run(batches):
            sums = np.zeros((parts, k, size + 1), np.int64)
            for batch in batches:
                rows = whole_numbers(batch["embedding"], SCALE).reshape(-1, parts, size)
                for p in range(parts):
                    best, _ = nearest_entries(rows[:, p], books[p])
                    np.add.at(sums[p], best, np.pad(rows[:, p], ((0, 0), (0, 1)), constant_values=1))
            return sums.ravel()
        return run

    for _ in range(rounds):
        sums = sum_counts(vectors.select("embedding"), add_up(books), parts * k * (size + 1), kind=np.int64).reshape(parts, k, size + 1)
        counts = sums[..., -1:]
        books = np.where(counts > 0, sums[..., :-1] // np.maximum(counts, 1), books)
    return books


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> DataFrame:
    """``vec_id``, ``label``, ``code``, ``error`` and ``label_error`` of every vector, and the checksum of all codebooks."""
    ship_package(vectors.sparkSession)
    vectors = vectors.where(usable()).select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding")
    books = fit_codebooks(vectors, parts, entries, rounds)

    def assign(batch):
        rows = whole_numbers(batch["embedding"], SCALE).reshape(batch.num_rows, parts, -1)
        found = [nearest_entries(rows[:, p], books[p]) for p in range(parts)]
        codes = np.stack([best for best, _ in found], 1).astype(np.uint8)
        return {"vec_id": batch["vec_id"], "label": batch["label"], "code": [c.tobytes().hex() for c in codes],
                "error": sum(distance for _, distance in found)}

    label = dict(vectors.dtypes)["label"]
    coded = write_table(map_batches(vectors, assign, f"vec_id long, label {label}, code string, error long"),
                        scratch_path(vectors.sparkSession, "codes"))
    totals = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    checksum = hashlib.sha256(",".join(map(str, [] if books is None else books.ravel().tolist())).encode()).hexdigest()
    return (coded.join(totals, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "label", "code", "error", "label_error", F.lit(checksum).alias("codebooks_sha256")))
