"""Hard negatives: rows of another label that an anchor resembles almost as much as its own kind.

Anchors are taken in blocks of bounded size, and each block is compared with all rows where these are
read.  A task sends on only those scores that can matter: an anchor's best rows of its own label, and the
best rows of other labels below each of these positives.  The scores are dealt out by anchor and sorted by
(anchor, descending score, id) in the same shuffle.  So an anchor's rows stream by in order: a
positive opens its window, and every row of another label goes to the windows that still want it.
No anchor's rows are ever held together.

Defined cases: rows without id or label, and those whose vector is missing, empty or holds a component that is no finite
number, take no part; all rows with an anchor's id count as the anchor itself; other repeated rows
count each; a positive that no row follows closely enough has no negatives; an empty table gives an empty result.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendspark.llm.vectors import usable, whole_numbers
from trendspark.llm.words import map_batches
from trendspark.plans.common import write_table
from trendspark.session import scratch_path, ship_package

SCALE = 256
SIDE = 512  # anchors scored at a time against ROWS rows
ROWS = 4096
SCORES = "anchor int, score long, negative boolean, vec_id long"
FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact sums of products; as floating-point numbers where these are exact, which is much faster."""
    largest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    return (left.astype(float) @ right.T.astype(float)).astype(np.int64) if largest < 1 << 53 else left @ right.T


def _best(scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of each row's ``most`` greatest values, the first of equal ones; the lowest number marks what cannot be taken."""
    nothing, every, found = np.iinfo(np.int64).min, np.arange(len(scores)), []
    for _ in range(min(most, scores.shape[1])):
        top = scores.argmax(1)
        taken = scores[every, top] > nothing
        found.append((every[taken], top[taken]))
        scores[every, top] = nothing
    return tuple(np.concatenate(x) for x in zip(*found))


def _scores(rows: DataFrame, anchors, most: int, bars: tuple[np.ndarray, np.ndarray] | None) -> DataFrame:
    """Scores of a block of anchors with rows of their own label or, given ``bars``, with rows of other labels between these."""
    nothing = np.iinfo(np.int64).min

    def compare(batch):
        ids, labels, vectors = anchors.value
        row_ids, row_labels = (batch[c].to_numpy(zero_copy_only=False) for c in ("vec_id", "label"))
        order = np.argsort(row_ids, kind="stable")  # the first of equal scores has the smallest id
        row_ids, row_labels, numbers = row_ids[order], row_labels[order], whole_numbers(batch["embedding"], SCALE)[order]
        out = [(np.empty(0, np.int64),) * 3]
        for at in range(0, len(ids), SIDE):
            scores = inner_products(vectors[at : at + SIDE], numbers)
            same = labels[at : at + SIDE, None] == row_labels
            if bars is None:
                picked = _best(np.where(same & (ids[at : at + SIDE, None] != row_ids), scores, nothing), most)
                out.append((picked[0] + at, scores[picked], row_ids[picked[1]]))
                continue
            scores[same] = nothing
            places = [np.empty(0, np.int64)]
            for low, high in zip(*(b[at : at + SIDE].T for b in bars)):
                near = np.flatnonzero(scores.max(1) >= low)
                some = scores[near]
                picked = _best(np.where((some >= low[near, None]) & (some <= high[near, None]), some, nothing), most)
                places.append(near[picked[0]] * len(row_ids) + picked[1])
            picked = np.divmod(np.unique(np.concatenate(places)), len(row_ids))
            out.append((picked[0] + at, scores[picked], row_ids[picked[1]]))
        anchor, score, vec_id = (np.concatenate(x) for x in zip(*out))
        return {"anchor": anchor, "score": score, "negative": np.full(len(anchor), bars is not None), "vec_id": vec_id}

    return map_batches(rows.select("vec_id", "label", "embedding"), compare, SCORES, rows=ROWS)


def _open_windows(anchors, most: int, lowest: int, highest: int):
    """Reads scores in order and sends each row of another label to the windows of the positives before it."""
    def run(batches):
        current, windows = None, []
        for batch in batches:
            rows = []
            for anchor, score, negative, vec_id in zip(*(batch[c].to_pylist() for c in ("anchor", "score", "negative", "vec_id"))):
                if anchor != current:
                    current, windows = anchor, []
                if not negative:
                    windows.append([vec_id, score, 0])
                    continue
                for window in windows:
                    positive_id, positive, taken = window
                    if taken < most and lowest * positive <= 100 * score <= highest * positive:
                        window[2] += 1
                        rows.append((int(anchors.value[0][anchor]), positive_id, taken + 1, vec_id, positive, score))
            yield _record(rows)
    return run


def _record(rows: list[tuple]):
    import pyarrow as pa
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    columns = list(zip(*rows)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [f.split()[0] for f in FOUND.split(", ")])


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, lowest: int = 50, highest: int = 95,
         block: int = 1 << 14) -> DataFrame:
    """For every anchor and each of its best ``positives``, the best ``negatives`` within a range of the positive's score.

    The range runs from ``lowest`` to ``highest`` percent.  ``block`` bounds the anchors sent to all tasks at once.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable())
    chosen = write_table(rows.where(is_anchor).select("vec_id", "label", "embedding"), scratch_path(spark, "anchors"))
    blocks = math.ceil(chosen.count() / block)
    folder = scratch_path(spark, "hard-negatives")
    best_first = [F.desc("score"), "negative", "vec_id"]
    parts = []
    for k in range(blocks):
        some = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == k).toArrow().combine_chunks()
        if not some.num_rows:
            continue
        anchors = spark.sparkContext.broadcast((some["vec_id"].to_numpy(), some["label"].to_numpy(),
                                                whole_numbers(some["embedding"].combine_chunks(), SCALE)))
        place = F.row_number().over(Window.partitionBy("anchor").orderBy(*best_first))
        own = write_table(_scores(rows, anchors, positives, None).withColumn("place", place).where(F.col("place") <= positives),
                          f"{folder}/positives-{k}")
        found = own.select("anchor", "place", "score").toArrow()
        at, score = (found["anchor"].to_numpy(), found["place"].to_numpy() - 1), found["score"].to_numpy()
        low = np.full((some.num_rows, positives), np.iinfo(np.int64).max)
        high = np.full((some.num_rows, positives), np.iinfo(np.int64).min)
        low[at], high[at] = -(-lowest * score // 100), highest * score // 100
        scores = own.drop("place").unionByName(_scores(rows, anchors, negatives, (low, high)))
        ordered = scores.repartition("anchor").sortWithinPartitions("anchor", *best_first)
        parts.append(f"{folder}/found-{k}")
        ordered.mapInArrow(_open_windows(anchors, negatives, lowest, highest), FOUND).write.parquet(parts[-1])
    return spark.read.schema(FOUND).parquet(*parts) if parts else spark.createDataFrame([], FOUND)
