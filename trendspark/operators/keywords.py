"""Keyword tokens of clean videos and the rankings built from them.

A video's text is its title, description and tags glued together (or joined
by a separator), lower-cased and cut into tokens at spaces, double quotes,
commas, parentheses and asterisks.  Tokens equal to a stopword as stored are
dropped, and only tokens made wholly of letters are kept.

Plans: tokens are generated and filtered map-side, the stopword anti-join is
a broadcast (the list is counted first), counts use partial aggregation, and
every top-k uses ``row_number() <= k`` which Spark turns into a
``WindowGroupLimit`` on both sides of the shuffle, so only ``k`` rows per
group and map task cross the network however large a year's vocabulary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendspark.functions import text as TX
from trendspark.session import cut_lineage


def stopword_set(stopwords: DataFrame) -> DataFrame:
    """Distinct stopwords exactly as stored."""
    return stopwords.select("word").where(F.col("word").isNotNull()).distinct()


def video_tokens(clean: DataFrame, stopwords: DataFrame, sep: str | None = None,
                 keep: Sequence[str] = ()) -> DataFrame:
    """One row per kept token occurrence: ``(*keep, video_id, year, word)``."""
    text = TX.glued_text("title", "description", "tags", sep)
    toks = (clean.select(*keep, "video_id", TX.year_of("published_at").alias("year"),
                         "published_at", F.explode(TX.tokens(text)).alias("word"))
            .where(TX.is_word("word")))
    return toks.join(stopword_set(stopwords), "word", "left_anti")


def count_words(tokens: DataFrame, by: Sequence[str] = ("year",)) -> DataFrame:
    return tokens.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def top_k(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int = 10) -> DataFrame:
    """The first ``k`` rows of each ``by`` group under ``order``."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")


def top_words(counts: DataFrame, by: Sequence[str] = ("year",), k: int = 10) -> DataFrame:
    return top_k(counts, by, [F.desc("count"), F.asc("word")], k).select(*by, "word", "count")


def token_table(tokens: DataFrame) -> DataFrame:
    """Per video and word: its year and how often the word occurs."""
    return (tokens.groupBy("video_id", "year", "word")
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .select("video_id", "year", "word", "occurrences"))


def video_reach(tokens: DataFrame, k: int = 10) -> DataFrame:
    """Words found in the most distinct videos per year."""
    reach = (tokens.select("year", "word", "video_id").distinct()
             .groupBy("year", "word").agg(F.count(F.lit(1)).alias("videos")))
    return top_k(reach, ["year"], [F.desc("videos"), F.asc("word")], k).select("year", "word", "videos")


def rank_changes(counts: DataFrame, k: int = 10) -> DataFrame:
    """Each year's top-k words with their rank that year and the year before.

    The previous rank of a listed word is ``1 +`` the number of words of the
    previous year that beat it (higher count, or equal count and smaller
    word).  Only the few listed words are ranked this way, so no year's whole
    vocabulary is ever sorted in one task.
    """
    counts = cut_lineage(counts)
    top = top_k(counts, ["year"], [F.desc("count"), F.asc("word")], k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.partitionBy("year").orderBy(F.desc("count"), F.asc("word"))).cast("int"))
    prev_year = F.lpad((F.col("year").cast("int") - 1).cast("string"), 4, "0")
    probes = ranked.select(F.col("year").alias("_year"), prev_year.alias("year"), "word")
    mine = (probes.join(counts, ["year", "word"])
            .select("_year", "year", "word", F.col("count").alias("_prev_count")))
    beaten = (F.broadcast(mine).alias("m")
              .join(counts.alias("c"), F.col("m.year") == F.col("c.year"))
              .where((F.col("c.count") > F.col("m._prev_count"))
                     | ((F.col("c.count") == F.col("m._prev_count")) & (F.col("c.word") < F.col("m.word"))))
              .groupBy(F.col("m._year").alias("_year"), F.col("m.word").alias("word"))
              .agg(F.count(F.lit(1)).alias("_beaten")))
    prev = (mine.join(beaten, ["_year", "word"], "left")
            .select(F.col("_year").alias("year"), "word",
                    (F.coalesce("_beaten", F.lit(0)) + 1).cast("int").alias("prev_rank")))
    return (ranked.join(prev, ["year", "word"], "left")
            .select("year", "word", "count", "rank", "prev_rank"))


def distinctive_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """Top words per year by ``c / T(y) * ln(Y / d(w))``; words of every year never listed."""
    counts = cut_lineage(counts)
    totals = (counts.groupBy("year").agg(F.sum("count").alias("_total"))
              .withColumn("_years", F.count(F.lit(1)).over(Window.partitionBy())))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_spread"))
    scored = (counts.join(F.broadcast(totals), "year").join(spread, "word")
              .withColumn("score", F.col("count") / F.col("_total")
                          * F.log(F.col("_years") / F.col("_spread")))
              .where(F.col("_spread") < F.col("_years")))
    return top_k(scored, ["year"], [F.desc("score"), F.asc("word")], k).select(
        "year", "word", "count", "score")


def approx_distinct_words(tokens: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated vocabulary per year from mergeable HLL sketches."""
    return (tokens.groupBy("year").agg(F.hll_sketch_agg("word", lg_config_k).alias("_sketch"))
            .select("year", F.hll_sketch_estimate("_sketch").cast("double").alias("approx_words")))


def tag_videos(snapshots_best: DataFrame, k: int = 10) -> DataFrame:
    """Most used raw tags per publication year, each video counted once."""
    tags = (snapshots_best.where(F.col("publishedAt").isNotNull() & F.col("tags").isNotNull())
            .select("video_id", TX.year_of("publishedAt").alias("year"),
                    F.explode(TX.tag_set("tags")).alias("tag")))
    counts = tags.groupBy("year", "tag").agg(F.count_distinct("video_id").alias("videos"))
    return top_k(counts, ["year"], [F.desc("videos"), F.asc("tag")], k).select("year", "tag", "videos")


def pair_counts(tokens: DataFrame, k: int = 10, probe_words: int = 64) -> DataFrame:
    """The ``k`` word pairs per year found together in the most videos.

    Exact, without listing every pair of every video.  A pair occurs in at
    most as many videos as either of its words.  Pairs among each year's
    ``probe_words`` most widespread words give a floor ``L``: the k-th best
    of them.  Every pair of the true top-k occurs in at least ``L`` videos, so
    only words found in ``L`` or more videos of the year can belong to it;
    pairs are then listed among those words alone and counted exactly.
    """
    vw = cut_lineage(tokens.select("year", "video_id", "word").distinct())
    reach = vw.groupBy("year", "word").agg(F.count(F.lit(1)).alias("_reach"))

    def pairs_among(words: DataFrame) -> DataFrame:
        kept = vw.join(words.select("year", "word"), ["year", "word"], "left_semi")
        per_video = kept.groupBy("year", "video_id").agg(F.array_sort(F.collect_list("word")).alias("_w"))
        exploded = per_video.select(
            "year", "video_id",
            F.posexplode("_w").alias("_i", "word_a"), "_w")
        return (exploded.select("year", "video_id", "word_a",
                                F.explode(F.slice("_w", F.col("_i") + 2, F.size("_w"))).alias("word_b"))
                .groupBy("year", "word_a", "word_b").agg(F.count(F.lit(1)).alias("videos")))

    probe = top_k(reach, ["year"], [F.desc("_reach"), F.asc("word")], probe_words)
    floor = (top_k(pairs_among(probe), ["year"], [F.desc("videos"), F.asc("word_a"), F.asc("word_b")], k)
             .groupBy("year").agg(F.min("videos").alias("_floor"), F.count(F.lit(1)).alias("_n")))
    floor = floor.select("year", F.when(F.col("_n") >= k, F.col("_floor")).otherwise(F.lit(1))
                         .alias("_floor"))
    candidates = (reach.join(F.broadcast(floor), "year", "left")
                  .where(F.col("_reach") >= F.coalesce(F.col("_floor"), F.lit(1))))
    return top_k(pairs_among(candidates), ["year"],
                 [F.desc("videos"), F.asc("word_a"), F.asc("word_b")], k).select(
        "year", "word_a", "word_b", "videos")


def misra_gries(k: int):
    """Per-partition frequent-word summaries with at most ``k`` counters per year.

    Each summary undercounts a word by at most ``n / (k + 1)`` of the ``n``
    tokens it saw; summaries merge by adding counts, so the merged error stays
    below ``T / (k + 1)`` of a year's ``T`` tokens.
    """
    import pandas as pd

    def shrink(counts: "pd.Series") -> "pd.Series":
        # Keep the k largest counters, lowered by the (k+1)-th count.  A
        # counter lowered to zero stays (its word's true count is at most the
        # cut), so a year never drops out of its summary.
        if len(counts) <= k:
            return counts
        cut = counts.nlargest(k + 1).iloc[-1]
        return (counts.nlargest(k) - cut).clip(lower=0)

    def summarise(batches):
        summaries: dict[str, pd.Series] = {}
        for pdf in batches:
            for year, words in pdf.groupby("year")["word"]:
                counts = words.value_counts()
                if year in summaries:
                    counts = counts.add(summaries[year], fill_value=0)
                summaries[year] = shrink(counts)
        for year, counts in summaries.items():
            yield pd.DataFrame({"year": year, "word": counts.index.astype(str),
                                "approx_count": counts.values.astype("int64")})

    return summarise


def approx_top_words(tokens: DataFrame, k: int = 10, counters: int = 2000) -> DataFrame:
    """Approximate top-k words per year from bounded-memory summaries."""
    summaries = tokens.select("year", "word").mapInPandas(
        misra_gries(counters), "year string, word string, approx_count long")
    merged = summaries.groupBy("year", "word").agg(F.sum("approx_count").alias("approx_count"))
    return top_k(merged, ["year"], [F.desc("approx_count"), F.asc("word")], k).select(
        "year", "word", "approx_count")
