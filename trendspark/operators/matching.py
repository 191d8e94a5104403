"""Joins over time: the latest row at or before a moment, and how many rows a span of time holds.

Neither lists pairs of rows.  Both sides are merged in time order within pieces of a month, and what a piece
ends with is carried to the pieces after it.  So no task needs the whole history of one large country or keyword.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIECE = "month"


def latest_before(left: DataFrame, right: DataFrame, by: Sequence[str], left_time: str, right_time: str, name: str) -> DataFrame:
    """Add to each left row, as struct ``name``, the right row with equal ``by`` that is the latest at or before its time.

    Rows without a match get null.  Of right rows at the same time the greatest one by its columns counts.
    """
    keys = [f"_by{k}" for k in range(len(by))]
    piece = F.date_trunc(PIECE, "_time").alias("_piece")
    rows = right.dropna(subset=[*by, right_time])
    events = (left.select(*(F.col(c).alias(k) for c, k in zip(by, keys)), F.col(left_time).alias("_time"), F.struct("*").alias("_left"))
              .unionByName(rows.select(*(F.col(c).alias(k) for c, k in zip(by, keys)), F.col(right_time).alias("_time"),
                                       F.struct("*").alias("_right")), allowMissingColumns=True)
              .select("*", piece))
    in_piece = Window.partitionBy(*keys, "_piece").orderBy("_time", F.col("_left").isNotNull(), "_right")
    seen = events.withColumn("_seen", F.last("_right", ignorenulls=True).over(in_piece.rowsBetween(Window.unboundedPreceding, 0)))
    last = F.max(F.when(F.col("_right").isNotNull(), F.struct("_time", "_right")))
    earlier = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    carried = (events.groupBy(*keys, "_piece").agg(last.alias("_last"))  # a row per piece
               .select(*keys, "_piece", F.last("_last", ignorenulls=True).over(earlier)["_right"].alias("_carried")))
    return (seen.where(F.col("_left").isNotNull()).join(carried, [*keys, "_piece"], "left")
            .select("_left.*", F.coalesce("_seen", "_carried").alias(name)))


def running_counts(events: DataFrame, by: str, time: str) -> DataFrame:
    """For each moment with events: ``total``, the number of events of its ``by`` up to and with it."""
    counts = events.groupBy(by, time).agg(F.count(F.lit(1)).alias("_n")).withColumn("_piece", F.date_trunc(PIECE, time))
    before = Window.partitionBy(by).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (counts.groupBy(by, "_piece").agg(F.sum("_n").alias("_sum"))
              .select(by, "_piece", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before")))
    in_piece = Window.partitionBy(by, "_piece").orderBy(time)
    return counts.join(pieces, [by, "_piece"]).select(by, time, (F.col("_before") + F.sum("_n").over(in_piece)).alias("total"))


def count_within(spans: DataFrame, events: DataFrame, by: str, time: str, bounds: dict[str, tuple[Column, Column]]) -> DataFrame:
    """Add to each span, for each name in ``bounds``, the events of its ``by`` from the first moment on and before the second."""
    edges = F.array(*(F.struct(F.lit(f"{name}{k}").alias("edge"), (edge - F.expr("INTERVAL 1 MICROSECOND")).alias("_at"))
                      for name, pair in bounds.items() for k, edge in enumerate(pair)))
    asked = spans.select(by, F.struct(*spans.columns).alias("span"), F.inline(edges))
    found = latest_before(asked, running_counts(events, by, time), [by], "_at", time, "found")
    totals = found.groupBy("span").agg(*(F.coalesce(F.max(F.when(F.col("edge") == f"{name}{k}", F.col("found.total"))), F.lit(0)).alias(f"{name}{k}")
                                         for name in bounds for k in (0, 1)))
    return totals.select("span.*", *(F.greatest(F.col(f"{n}1") - F.col(f"{n}0"), F.lit(0)).alias(n) for n in bounds))
