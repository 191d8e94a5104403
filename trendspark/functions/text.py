"""Text rules of the cleaning and keyword jobs, as native column expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the cleaning keeps: printable ASCII (U+0020 to U+007E), tab, newline.
NOT_PRINTABLE = r"[^\x20-\x7E\t\n]"
# A token is a maximal run of characters other than these six separators:
# space, double quote, comma, '(', ')' and '*'.  Tab and newline are not separators.
TOKEN = r'[^ ",()*]+'
# A kept keyword is made wholly of letters (anchored at the very ends, so a
# trailing newline never sneaks through).
ALL_LETTERS = r"\A\p{L}+\z"
ASCII_LETTER = r"[A-Za-z]"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_tags(c: str | Column) -> Column:
    """``[None]`` becomes one space; every pipe becomes a space."""
    c = col(c)
    return F.translate(F.when(c == "[None]", F.lit(" ")).otherwise(c), "|", " ")


def keep_printable(c: str | Column) -> Column:
    """Delete all but printable ASCII, tab and newline; nothing is trimmed."""
    return F.regexp_replace(col(c), NOT_PRINTABLE, "")


def has_ascii_letter(c: str | Column) -> Column:
    return col(c).rlike(ASCII_LETTER)


def glued_text(title: str | Column, description: str | Column, tags: str | Column,
               sep: str | None = None) -> Column:
    """Text a video's keywords come from.

    Without ``sep`` the three fields are glued with nothing between them, and
    a video with an empty field yields no text at all (null), the way the
    loader of the exported file treats empty fields.  With ``sep`` the fields
    are joined by it and empty fields are simply empty.
    """
    parts = [col(title), col(description), col(tags)]
    if sep is None:
        return F.concat(*[F.nullif(p, F.lit("")) for p in parts])
    return F.concat_ws(sep, *[F.coalesce(p, F.lit("")) for p in parts])


def tokens(text: str | Column) -> Column:
    """Lower-case ``text`` and cut it into an array of tokens."""
    return F.regexp_extract_all(F.lower(col(text)), F.lit(TOKEN), 0)


def is_word(c: str | Column) -> Column:
    return col(c).rlike(ALL_LETTERS)


def year_of(ts: str | Column) -> Column:
    """Four-digit UTC year of a timestamp, as text."""
    return F.date_format(col(ts), "yyyy")


def month_of(ts: str | Column) -> Column:
    return F.date_format(col(ts), "yyyy-MM")


def _literals(words: Iterable[str]) -> Column:
    return F.array(*[F.lit(k) for k in dict.fromkeys(words)]).cast("array<string>")


def contains_any(text: str | Column, keywords: Iterable[str]) -> Column:
    """True when the lower-cased text holds any keyword as a literal substring.

    Keywords are used as given: they are not lower-cased, so one holding an
    upper-case letter can never match.  The text is lowered once, as the one
    element of an array, and not once per keyword.
    """
    words = _literals(keywords)
    return F.exists(F.array(F.lower(col(text))), lambda low: F.exists(words, lambda k: F.contains(low, k)))


def matched_keywords(text: str | Column, keywords: Iterable[str]) -> Column:
    """Array of the keywords the lower-cased text contains (each once)."""
    words = _literals(keywords)
    return F.flatten(F.transform(F.array(F.lower(col(text))), lambda low: F.filter(words, lambda k: F.contains(low, k))))


def tag_set(tags: str | Column) -> Column:
    """Distinct tags of a raw tag list: split on pipes, trimmed of spaces,
    lower-cased, without empty pieces and the ``[none]`` marker."""
    pieces = F.transform(F.split(col(tags), r"\|", -1),
                         lambda p: F.lower(F.btrim(p, F.lit(" "))))
    return F.array_distinct(F.filter(pieces, lambda p: (p != "") & (p != "[none]")))
