"""Cutting wide tab-separated dumps down to the columns a team needs.

A dump file's width is the field count of its first line.  A line is kept
when its field count equals that width (and reaches the dump's minimum), and
rejected otherwise.  Kept lines are projected to a few trimmed fields; geo
lines that carry no location are dropped.

The width of each file comes from one small table (one row per file),
broadcast after a row count proves it small; everything else is per line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.functions import fields as FF


@dataclass(frozen=True)
class DumpLayout:
    name: str
    min_fields: int
    columns: tuple[int, ...]
    drop_no_location: bool = False


# Minimum widths and projected 0-based fields of the three dump kinds.
TWEETS = DumpLayout("tweet", 14, (1, 2, 3, 5, 9, 10, 11, 13))
USERS = DumpLayout("user", 20, (1, 4, 5, 6, 8, 9, 10, 11, 12, 16, 17, 18, 19))
GEO = DumpLayout("geo", 34, (1, 2, 3, 28, 29, 31, 32, 33), drop_no_location=True)
LAYOUTS = {d.name: d for d in (TWEETS, USERS, GEO)}

# A geo line carries no location when exactly this many of its projected
# fields are the text NULL (counted over all projected fields).
NO_LOCATION_NULLS = 5


def file_widths(lines: DataFrame) -> DataFrame:
    """Per file, the field count of its first line."""
    return (lines.where(F.col("line_no") == 1)
            .select("file_name", F.size(FF.split_fields(F.col("line"))).alias("width")))


def classify(lines: DataFrame, layout: DumpLayout) -> DataFrame:
    """Add ``fields``, ``width``, the projected ``c<i>`` columns and ``outcome``.

    ``outcome`` is ``kept``, ``rejected`` or ``no_location``.
    """
    widths = file_widths(lines)
    # One-row generators compute the split and the trimmed fields once per
    # line; the outcome filter cannot be pushed below them and re-evaluate them.
    split = lines.select("*", F.inline(F.array(F.struct(FF.split_fields(F.col("line")).alias("_f")))))
    split = split.withColumn("fields", F.size("_f"))
    joined = split.join(widths, "file_name", "left")
    even = (F.col("fields") == F.col("width")) & (F.col("fields") >= layout.min_fields)
    projected = [FF.trim_field(FF.field(F.col("_f"), i)).alias(f"c{i}") for i in layout.columns]
    out = joined.select("*", F.inline(F.array(F.struct(*projected))))
    nulls = sum((F.col(f"c{i}") == "NULL").cast("int") for i in layout.columns)
    if layout.drop_no_location:
        outcome = (F.when(~F.coalesce(even, F.lit(False)), F.lit("rejected"))
                   .when(nulls == NO_LOCATION_NULLS, F.lit("no_location"))
                   .otherwise(F.lit("kept")))
    else:
        outcome = F.when(F.coalesce(even, F.lit(False)), F.lit("kept")).otherwise(F.lit("rejected"))
    return out.withColumn("outcome", outcome).drop("_f")


def clean_dump(lines: DataFrame, layout: DumpLayout) -> DataFrame:
    """Kept lines as ``line_id`` plus the trimmed projected fields."""
    return (classify(lines, layout).where(F.col("outcome") == "kept")
            .select("line_id", *[f"c{i}" for i in layout.columns]))


def rejected_lines(lines: DataFrame, layout: DumpLayout) -> DataFrame:
    return (classify(lines, layout).where(F.col("outcome") == "rejected")
            .select(F.lit(layout.name).alias("dump"), "line_id", "file_name", "line_no",
                    F.col("fields").cast("int").alias("fields"),
                    F.col("width").cast("int").alias("width")))


def file_summary(lines: DataFrame, layout: DumpLayout) -> DataFrame:
    return (classify(lines, layout)
            .groupBy(F.lit(layout.name).alias("dump"), "file_name")
            .agg(F.max("width").cast("int").alias("width"),
                 F.count(F.lit(1)).alias("lines"),
                 F.sum((F.col("outcome") == "kept").cast("long")).alias("kept"),
                 F.sum((F.col("outcome") == "rejected").cast("long")).alias("rejected"),
                 F.sum((F.col("outcome") == "no_location").cast("long")).alias("no_location")))


def geo_by_country(kept_geo: DataFrame) -> DataFrame:
    return (kept_geo.groupBy(F.col("c32").alias("country_code"))
            .agg(F.count(F.lit(1)).alias("tweets"),
                 F.sum(((F.col("c28") != "NULL") & (F.col("c29") != "NULL")).cast("long"))
                 .alias("with_coordinates"),
                 F.count_distinct("c3").alias("distinct_users")))


def with_authors(tweets: DataFrame, users: DataFrame) -> DataFrame:
    """Cut tweets with their author's profile as ``user_c<i>``; null where the author is unknown.

    Of several users with one id the last line counts.  The text ``NULL`` is no id.
    """
    profile = [f"c{i}" for i in USERS.columns if i != 1]
    authors = (users.where(F.col("c1") != "NULL").groupBy(F.col("c1").alias("_author"))
               .agg(F.max_by(F.struct(*profile), "line_id").alias("_profile")))
    return (tweets.join(authors, F.col("c3") == F.col("_author"), "left")
            .select(*tweets.columns, F.col("_author").isNotNull().alias("author_found"),
                    *[F.col(f"_profile.{c}").alias(f"user_{c}") for c in profile]))
