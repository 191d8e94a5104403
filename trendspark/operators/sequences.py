"""Ordered sequences as distributed window computations.

Burst detection walks each sequence of records in order: the gap between a
record and the one ``n - 1`` places before it, then a two-threshold state
machine over those gaps.  A plain ``Window.partitionBy(group)`` would put a
whole sequence into one task, and one topic partition (or one hot channel)
can hold a large share of all records.  Every step here therefore works on
bounded pieces of a sequence and carries what crosses a piece boundary
through a small per-piece table:

1. **Numbering.**  Records are cut into *chunks* that follow the order (a
   range of offsets, or a range partition of the order key).  Position in the
   sequence is the row number within the chunk plus the sizes of earlier
   chunks of the same group.
2. **Blocks.**  Positions are cut into blocks of exactly ``block_rows``
   records.  The last ``n - 1`` records of each block are copied into the next
   block, so ``lag`` inside a block sees the whole window.
3. **State.**  The hysteresis state is a prefix scan.  Each block reports its
   number of flips and its last forced state; a running scan over the (small)
   block table gives each block the state it starts in.
4. **Numbering bursts** is one more prefix sum of starts per block.

Shuffles: one to number the records, one to group them by block; the block
tables are small (one row per ``block_rows`` records).  Every frame that is
read twice (by a per-piece table and by the rows themselves) is written once
as a reliable checkpoint in the shared checkpoint folder, so the source is
scanned once and each stage restarts from its own output after a failure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendspark.session import cut_lineage

DEFAULT_CHUNK_OFFSETS = 1 << 20
DEFAULT_BLOCK_ROWS = 1 << 18


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in names]


def number_sequence(df: DataFrame, group: Sequence[str], order: Sequence[str],
                    chunk: Column, seq_col: str = "seq_no") -> DataFrame:
    """Add the 1-based position of each row within its group, in ``order``.

    ``chunk`` must be non-decreasing along ``order`` within a group (for
    example ``offset div 2^20``); it bounds the size of every window.
    """
    group = list(group)
    framed = cut_lineage(df.withColumn("_chunk", chunk))
    local = framed.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*group, "_chunk").orderBy(*_cols(order))))
    sizes = framed.groupBy(*group, "_chunk").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select(*group, "_chunk",
                         F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_base"))
    return cut_lineage(local.join(bases, [*group, "_chunk"])
                       .withColumn(seq_col, (F.col("_base") + F.col("_local")).cast("long"))
                       .drop("_chunk", "_local", "_base"))


def with_window_start(seq: DataFrame, group: Sequence[str], n: int, carry: Sequence[str],
                      block_rows: int = DEFAULT_BLOCK_ROWS, seq_col: str = "seq_no") -> DataFrame:
    """For each row, the values of ``carry`` from the row ``n - 1`` places before.

    The new columns are named ``first_<c>``; they are null for the first
    ``n - 1`` rows of a group.  The result is partitioned by ``(group,
    _block)`` and keeps the ``_block`` column for the scans that follow.
    """
    if n < 1:
        raise ValueError("window size n must be at least 1")
    group = list(group)
    block_rows = max(block_rows, n)
    blocked = seq.withColumn("_block", F.floor((F.col(seq_col) - 1) / block_rows).cast("long"))
    blocked = blocked.withColumn("_ghost", F.lit(False))
    tail = (blocked.where(((F.col(seq_col) - 1) % block_rows) >= block_rows - (n - 1))
            .withColumn("_block", F.col("_block") + 1)
            .withColumn("_ghost", F.lit(True)))
    both = blocked.unionByName(tail) if n > 1 else blocked
    w = Window.partitionBy(*group, "_block").orderBy(seq_col)
    out = both.select("*", *[F.lag(c, n - 1).over(w).alias(f"first_{c}") for c in carry])
    return out.where(~F.col("_ghost")).drop("_ghost")


def hysteresis(blocked: DataFrame, group: Sequence[str], gap_col: str, start_gap: int,
               end_gap: int, seq_col: str = "seq_no") -> DataFrame:
    """Two-threshold state per row, with burst numbers.

    Idle and ``gap <= start_gap``: a burst starts.  In a burst and
    ``gap >= end_gap``: it ends.  Otherwise (or with a null gap) nothing
    changes, and a row changes the state at most once.  Adds ``in_burst``
    (the state after the row), ``burst_id`` (starts so far in the group) and
    ``change`` ('START', 'END' or null).

    Rows are classified as forcing the state on, forcing it off, flipping it
    (possible only when ``end_gap <= start_gap``) or holding it.  The state is
    then ``(last forced value - flips before it + flips so far) mod 2``, a
    prefix scan that is computed per block and stitched through the block
    table.
    """
    group = list(group)
    g = F.col(gap_col)
    S, E = F.lit(start_gap), F.lit(end_gap)
    forced = (F.when(g.isNull(), F.lit(None))
              .when((g <= S) & (g < E), F.lit(1))
              .when((g >= E) & (g > S), F.lit(0)))
    flip = F.when(g.isNotNull() & (g >= E) & (g <= S), 1).otherwise(0)
    w = Window.partitionBy(*group, "_block").orderBy(seq_col)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)

    local = cut_lineage(blocked.withColumn("_forced", forced).withColumn("_flip", flip)
                        .withColumn("_flips", F.sum("_flip").over(upto))
                        .withColumn("_adj", F.col("_forced") - F.col("_flips"))
                        .withColumn("_last_adj", F.last("_adj", ignorenulls=True).over(upto)))

    blocks = local.groupBy(*group, "_block").agg(
        F.sum("_flip").alias("_b_flips"),
        F.max_by("_last_adj", seq_col).alias("_b_last_adj"))
    before = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (blocks
              .withColumn("_base", F.coalesce(F.sum("_b_flips").over(before), F.lit(0)))
              .withColumn("_b_global", F.col("_b_last_adj") - F.col("_base"))
              .withColumn("_carry", F.last("_b_global", ignorenulls=True).over(before))
              .withColumn("_start_state",
                          F.pmod(F.coalesce(F.col("_carry"), F.lit(0)) + F.col("_base"), F.lit(2)))
              .select(*group, "_block", "_base", "_carry", "_start_state"))

    state = F.pmod(F.coalesce(F.col("_last_adj") - F.col("_base"), F.col("_carry"), F.lit(0))
                   + F.col("_base") + F.col("_flips"), F.lit(2))
    stated = cut_lineage(local.join(blocks, [*group, "_block"])
                         .withColumn("_state", state)
                         .withColumn("_prev", F.lag("_state", 1).over(w))
                         .withColumn("_prev", F.coalesce(F.col("_prev"), F.col("_start_state")))
                         .withColumn("_start", ((F.col("_state") == 1) & (F.col("_prev") == 0))
                                     .cast("int")))

    starts = stated.groupBy(*group, "_block").agg(F.sum("_start").alias("_b_starts"))
    starts = starts.select(*group, "_block", F.coalesce(F.sum("_b_starts").over(before), F.lit(0))
                           .alias("_starts_before"))
    change = (F.when((F.col("_state") == 1) & (F.col("_prev") == 0), F.lit("START"))
              .when((F.col("_state") == 0) & (F.col("_prev") == 1), F.lit("END")))
    return (stated.join(starts, [*group, "_block"])
            .withColumn("in_burst", F.col("_state") == 1)
            .withColumn("burst_id", (F.col("_starts_before") + F.sum("_start").over(upto)).cast("long"))
            .withColumn("change", change)
            .drop("_forced", "_flip", "_flips", "_adj", "_last_adj", "_base", "_carry",
                  "_start_state", "_state", "_prev", "_start", "_starts_before"))
