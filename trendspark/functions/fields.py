"""Tab-separated fields of topic lines and dump lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020 at either end of a field.
EDGE_CONTROLS = r"\A[\x00-\x20]+|[\x00-\x20]+\z"


def split_fields(line: Column) -> Column:
    """Fields of a line: trailing tabs removed, then split on tab.

    A line made only of tabs has no fields at all.
    """
    stripped = F.rtrim(line, F.lit("\t"))
    return (F.when((stripped == "") & (line != ""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, "\t", -1)))


def field(fields: Column, i: int) -> Column:
    """Field ``i`` (0-based) or null when the line is shorter."""
    return F.get(fields, i)


def trim_field(c: Column) -> Column:
    """Strip characters U+0000 to U+0020 from both ends."""
    return F.regexp_replace(c, EDGE_CONTROLS, "")
