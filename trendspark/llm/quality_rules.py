"""Quality rules whose limits follow each language and source.

Every text is measured once.  A mergeable quantile sketch of each measure is
kept per language and source, and merged into one per language.  A
document fails when a measure lies far above its group's usual range: beyond the median
by more than ``reach`` times the distance from median to upper quartile.  Groups
with few documents use their language's sketch.

Defined cases: a missing text is an empty one and fails for want of words; a missing
language or source is a group of its own; groups of any size get limits; repeated rows are judged
alike; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.llm.words import SPACE, Numbering, map_batches, text_bytes, window_keys
from trendspark.plans.common import write_table
from trendspark.session import scratch_path

SYMBOLS = b"#*$%&|<>"
#: Each measure per document, with the least distance from the median that counts as far.
RATES = {
    "symbol_rate": ("n_symbols / word_chars", 0.05),
    "dup_line_rate": ("n_dup_lines / n_lines", 0.35),
    "repeat_rate": ("n_repeat_words / n_words", 0.25),
    "word_length": ("word_chars / n_words", 3.0),
}
FEW = 200


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice in the text."""
    keys = window_keys(Numbering()(words) + 1, 3)
    if not len(keys):
        return 0
    _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    again = counts[which] > 1
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k : k + len(again)] |= again
    return int(covered.sum())


def measure(docs: DataFrame) -> DataFrame:
    """Counts of words, characters, symbols and repetition in each whole text."""
    def count(batch):
        rows = []
        for text in batch["text"].to_pylist():
            words = text.split()
            lines = [line for line in text.split(b"\n") if line.translate(None, SPACE)]
            visible = text.translate(None, SPACE)
            rows.append((len(words), len(visible.decode()), len(text) - len(text.translate(None, SYMBOLS)),
                         len(lines) - len(set(lines)), repeated_words(words), len(lines)))
        columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
        return {c: batch[c] for c in ("doc_id", "lang", "source")} | dict(zip(columns, map(list, zip(*rows))))

    return map_batches(text_bytes(docs, F.col("doc_id").cast("long").alias("doc_id"), "lang", "source"), count,
                       "doc_id long, lang string, source string, n_words long, word_chars long, n_symbols long, "
                       "n_dup_lines long, n_repeat_words long, n_lines long")


def limits(measured: DataFrame, reach: float) -> DataFrame:
    """The greatest accepted value of each rate per language and source."""
    rated = measured.where("n_words > 0").select("lang", "source", *(F.expr(f"double({e})").alias(r) for r, (e, _) in RATES.items()))
    groups = rated.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(r).alias(r) for r in RATES))
    languages = groups.groupBy("lang").agg(*(F.kll_merge_agg_double(r).alias(f"{r}_all") for r in RATES))

    def limit(rate: str) -> F.Column:
        sketch = F.when(F.col("n") < FEW, F.col(f"{rate}_all")).otherwise(F.col(rate))
        middle, upper = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.5, 0.75))
        return (middle + F.greatest(reach * (upper - middle), F.lit(RATES[rate][1]))).alias(f"{rate}_limit")

    return (groups.alias("g").join(languages.alias("l"), F.col("g.lang").eqNullSafe(F.col("l.lang")))
            .select("g.lang", "g.source", *(limit(r) for r in RATES)))


def judge(docs: DataFrame, reach: float = 8.0) -> DataFrame:
    """Measures of every document with ``base_failed`` (fixed rules) and ``kept`` (all rules)."""
    measured = write_table(measure(docs), scratch_path(docs.sparkSession, "measures"))
    bounds = limits(measured, reach)
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    usual = F.lit(True)
    for rate, (expression, _) in RATES.items():
        usual &= F.coalesce(F.expr(f"try_divide({expression.replace(' / ', ', ')})") <= F.col(f"{rate}_limit"), F.lit(True))
    return (measured.alias("d").join(bounds.alias("b"), F.col("d.lang").eqNullSafe(F.col("b.lang"))
                                     & F.col("d.source").eqNullSafe(F.col("b.source")), "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), (~failed & usual).alias("kept")))
