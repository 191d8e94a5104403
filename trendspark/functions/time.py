"""Parsing and rendering of the timestamps that travel as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_leading_datetime(c: Column) -> Column:
    """Instant of the first 19 characters read as ``yyyy-MM-dd HH:mm:ss`` UTC.

    Anything after them is ignored.  A shorter text, another layout or an
    impossible date (February 30) gives null.
    """
    head = F.substring(c, 1, 19)
    return F.when(F.length(head) == 19,
                  F.try_to_timestamp(F.concat(head, F.lit("+0000")),
                                     F.lit("yyyy-MM-dd HH:mm:ssZ")))


def published_text(ts: Column) -> Column:
    """``2021-03-01 10:00:00+0000``: how publication time is written."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ssZ")


def trending_text(ts: Column) -> Column:
    """``2021-03-01 00:00:00+00:00``: how the trending day is written."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ssxxx")


def alert_time_text(ts: Column) -> Column:
    """``Mon Mar 01 10:00:00 UTC 2021``: the console date of an alert."""
    return F.date_format(ts, "EEE MMM dd HH:mm:ss zzz yyyy")
