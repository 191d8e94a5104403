"""License scan by ordered signature rules, in Spark functions only.

Texts become lower-case words with single spaces.  A rule is a pattern over such
words with a keyword and a priority.  Texts without any keyword skip all rules, and
the others try only the rules whose keyword they hold.  A match inside a match of
better priority (or of equal priority and greater length) is suppressed, so that "licensed under
the apache license version 2 0" is one finding and not four.

A license is found by its name, by its short identifier after "SPDX-License-Identifier:" or
"licensed under" (alone, "mit" and "php" are ordinary words), and by the wording of its text.

Defined cases: a missing or empty text has no words and no licenses; repeated rows are
scanned alike; an empty table gives an empty result.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CODES = [*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]
_FROM = "".join(map(chr, _CODES))
_TO = "".join(chr(c + 32) if 65 <= c < 91 else " " for c in _CODES)

#: Phrases that always count, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Licenses: label, keyword that a text must hold, pattern of the name.
NAMES = [
    ("0bsd", "0bsd", r"0bsd"),
    ("afl", "academic free", r"academic free licen[sc]e"),
    ("agpl", "affero", r"(gnu )?affero general public licen[sc]e"),
    ("agpl", "agpl", r"(gnu )?agpl(v?\d)?"),
    ("apache", "apache", r"apache (software )?licen[sc]e"),
    ("apache", "apache 2", r"apache 2( 0)?"),
    ("apsl", "apple public source", r"apple public source licen[sc]e"),
    ("artistic", "artistic", r"(perl )?artistic licen[sc]e"),
    ("beerware", "beer", r"beer ?ware( licen[sc]e)?"),
    ("bsd-2-clause", "bsd", r"(simplified bsd|bsd 2 clause|2 clause bsd|two clause bsd)( licen[sc]e)?"),
    ("bsd-2-clause", "freebsd licen", r"freebsd licen[sc]e"),
    ("bsd-3-clause", "bsd", r"(new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd|three clause bsd)( licen[sc]e)?"),
    ("bsd", "bsd", r"bsd( style)? licen[sc]e"),
    ("bsl", "boost", r"boost software licen[sc]e"),
    ("busl", "business source", r"business source licen[sc]e"),
    ("cc-by", "creative commons attribution", r"creative commons attribution( international)?"),
    ("cc-by", "cc by", r"cc by"),
    ("cc-by-nc", "noncommercial", r"creative commons attribution non ?commercial"),
    ("cc-by-nc", "non commercial", r"creative commons attribution non commercial"),
    ("cc-by-nc", "cc by nc", r"cc by nc"),
    ("cc-by-nc-nd", "cc by nc nd", r"cc by nc nd"),
    ("cc-by-nc-sa", "cc by nc sa", r"cc by nc sa"),
    ("cc-by-nd", "cc by nd", r"cc by nd"),
    ("cc-by-sa", "cc by sa", r"cc by sa"),
    ("cc-by-sa", "share", r"creative commons attribution share ?alike"),
    ("cc0", "cc0", r"cc0( universal)?"),
    ("cc0", "creative commons zero", r"creative commons zero"),
    ("cddl", "common development", r"common development and distribution licen[sc]e"),
    ("cecill", "cecill", r"cecill( [abc])?"),
    ("cpl", "common public", r"common public licen[sc]e"),
    ("ecl", "educational community", r"educational community licen[sc]e"),
    ("epl", "eclipse", r"eclipse public licen[sc]e"),
    ("eupl", "european union", r"european union public licen[sc]e"),
    ("gfdl", "free documentation", r"(gnu )?free documentation licen[sc]e"),
    ("gpl", "general public", r"(gnu )?general public licen[sc]e"),
    ("gpl", "gpl", r"(gnu )?gpl(v?\d)?"),
    ("isc", "isc", r"isc licen[sc]e"),
    ("lgpl", "lesser general", r"(gnu )?lesser general public licen[sc]e"),
    ("lgpl", "library general", r"(gnu )?library general public licen[sc]e"),
    ("lgpl", "lgpl", r"(gnu )?lgpl(v?\d)?"),
    ("mit", "expat licen", r"(the )?expat licen[sc]e"),
    ("mit", "mit licen", r"(the )?mit licen[sc]ed?"),
    ("mit", "x11 licen", r"(the )?x11 licen[sc]e"),
    ("mpl", "mozilla", r"mozilla public licen[sc]e"),
    ("ms-pl", "microsoft public", r"microsoft public licen[sc]e"),
    ("ms-rl", "microsoft reciprocal", r"microsoft reciprocal licen[sc]e"),
    ("ncsa", "ncsa", r"(university of illinois )?ncsa( open source)? licen[sc]e"),
    ("odbl", "open database", r"open (data commons open )?database licen[sc]e"),
    ("ofl", "open font", r"(sil )?open font licen[sc]e"),
    ("osl", "open software", r"open software licen[sc]e"),
    ("php", "php", r"php licen[sc]e"),
    ("postgresql", "postgresql", r"postgresql licen[sc]e"),
    ("psf", "python software", r"python software foundation licen[sc]e"),
    ("public-domain", "public domain", r"(the )?public domain"),
    ("sspl", "server side", r"server side public licen[sc]e"),
    ("unlicense", "unlicense", r"(the )?unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("zlib", "zlib", r"zlib( libpng)? licen[sc]e"),
    ("zpl", "zope", r"zope public licen[sc]e"),
]
_GRANT = r"(licen[sc]ed|released|distributed|published|available|provided|dedicated|placed) (under|in|to) (the )?((terms|conditions) of )?(the )?"
_VERSION = r"( (version|v))? v?\d( \d)?( or (any )?later( version)?)?"
#: Ways to state a license, best first: what stands around the name, and how far it is to be trusted.
FORMS = [(_GRANT + r"{}" + _VERSION, 1.0), (_GRANT + r"{}", 0.95), (r"spdx license identifier {}" + _VERSION, 1.0),
         (r"{}" + _VERSION, 0.7), (r"{}", 0.5)]
#: Short identifiers by label, without versions.
IDENTIFIERS = {
    "0bsd": ["0bsd"], "afl": ["afl"], "agpl": ["agpl"], "apache": ["apache"], "apsl": ["apsl"], "artistic": ["artistic"],
    "beerware": ["beerware"], "bsd": ["bsd"], "bsd-2-clause": ["bsd 2 clause", "freebsd"], "bsd-3-clause": ["bsd 3 clause"],
    "bsl": ["bsl"], "busl": ["busl"], "cc-by": ["cc by"], "cc-by-nc": ["cc by nc"], "cc-by-nc-nd": ["cc by nc nd"],
    "cc-by-nc-sa": ["cc by nc sa"], "cc-by-nd": ["cc by nd"], "cc-by-sa": ["cc by sa"], "cc0": ["cc0"], "cddl": ["cddl"],
    "cecill": ["cecill"], "cpl": ["cpl"], "ecl": ["ecl"], "epl": ["epl"], "eupl": ["eupl"], "gfdl": ["gfdl"], "gpl": ["gpl"],
    "isc": ["isc"], "lgpl": ["lgpl"], "mit": ["mit", "expat", "x11"], "mpl": ["mpl"], "ms-pl": ["ms pl"], "ms-rl": ["ms rl"],
    "ncsa": ["ncsa"], "odbl": ["odbl"], "ofl": ["ofl"], "osl": ["osl"], "php": ["php"], "postgresql": ["postgresql"],
    "psf": ["psf", "python"], "sspl": ["sspl"], "unlicense": ["unlicense"], "wtfpl": ["wtfpl"], "zlib": ["zlib"], "zpl": ["zpl"],
}
#: What may stand before an identifier in "MIT OR GPL-2.0-or-later WITH Classpath-exception-2.0" and the like.
_BEFORE = "|".join(sorted({word for ids in IDENTIFIERS.values() for i in ids for word in i.split()} | set(
    "and both classpath either exception later linux llvm note of only or syscall the with".split()))) + r"|v?\d{1,2}"
#: Up to twelve such words; nested, because a lookbehind takes no repeated group.
_EXPRESSION = f"(?:(?:{_BEFORE}) " * 12 + ")?" * 12
#: Ways to introduce an identifier: phrase that a text must hold, what stands before, priority and trust.
LEADS = [(" under ", r"(?:licen[sc]ed|released|distributed|published|available|provided) under (?:the )?(?:(?:terms|conditions) of )?", 1, 0.95),
         (" spdx license identifier ", "spdx license identifier ", 2, 1.0)]

_BSD = "redistribution and use in source and binary forms"
_FREE = "permission is hereby granted free of charge"
_ISC = r"permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted"


def _until(end: str, without: str) -> str:
    """At most 250 words up to ``end``, none of which starts with ``without``."""
    return f"(?: (?!{without})[^ ]++){{0,250}}? {end}"


#: Wording of license texts: label, phrase that a text must hold, pattern.  The longest match counts.
WORDINGS = [
    ("0bsd", "permission to use copy modify and", _ISC + "(?! provided)"),
    ("apache", "terms and conditions for use reproduction", "terms and conditions for use reproduction and distribution"),
    ("artistic", "the intent of this document is to state", "the intent of this document is to state the conditions under which a package may be copied"),
    ("beerware", "as long as you retain this notice", "as long as you retain this notice you can do whatever you want with this stuff"),
    ("bsd", _BSD, _BSD),
    ("bsd-2-clause", _BSD, _BSD + _until("this software is provided", "neither |endorse |advertising ")),
    ("bsd-3-clause", _BSD, _BSD + _until("endorse or promote products", "advertising ")),
    ("bsl", _FREE, _FREE + " to any person or organization obtaining a copy of the software"),
    ("cc0", "the person who associated a work with this deed", "the person who associated a work with this deed"),
    ("isc", "permission to use copy modify and", _ISC + " provided"),
    ("mit", _FREE, _FREE + "( to any person obtaining a copy of this software)?"),
    ("ncsa", _FREE, _FREE + _until("to deal with the software", "deal in ")),
    ("ofl", _FREE, _FREE + " to any person obtaining a copy of the font software"),
    ("postgresql", "permission to use copy modify and", "permission to use copy modify and distribute this software and its documentation "
     "for any purpose without fee and without a written agreement is hereby granted"),
    ("psf", "this license agreement is between", "this license agreement is between the python software foundation"),
    ("unlicense", "this is free and unencumbered software", "this is free and unencumbered software( released into the public domain)?"),
    ("wtfpl", "do what the fuck you want to", "do what the fuck you want to"),
    ("zlib", "the origin of this software must not be", "the origin of this software must not be misrepresented"),
]


def _rule(need: str, keyword: str, priority: int, label: str, trust: float, pattern: str) -> dict:
    return {"need": need, "keyword": keyword, "priority": priority, "label": label, "trust": trust, "pattern": f"(?<= ){pattern}(?= )"}


RULES = [
    *(_rule("", f" {keyword}", priority, label, trust, form.format(f"({name})"))
      for priority, (form, trust) in enumerate(FORMS) for label, keyword, name in NAMES),
    *(_rule(need, f" {i} ", priority, label, trust, f"(?<={lead}{_EXPRESSION}){i}({_VERSION})?")
      for need, lead, priority, trust in LEADS for label, ids in IDENTIFIERS.items() for i in ids),
    *(_rule("", f" {keyword}", len(FORMS), label, 0.9, pattern) for label, keyword, pattern in WORDINGS),
]


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" ")))


def _places(text: Column, pattern: Column) -> Column:
    """First word and end word of every match, from the words between and inside matches."""
    steps = F.arrays_zip(F.transform(F.split(text, pattern, -1), _spaces).alias("gap"),
                         F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), _spaces).alias("inner"))
    none = F.array().cast("array<struct<first:int,end:int>>")

    def step(state: Column, x: Column) -> Column:
        first = state["at"] + x["gap"]
        place = F.struct(first.alias("first"), (first + x["inner"] + 1).alias("end"))
        return F.struct((first + F.coalesce(x["inner"], F.lit(0))).alias("at"),
                        F.when(x["inner"].isNull(), state["places"]).otherwise(F.concat(state["places"], F.array(place))).alias("places"))

    return F.aggregate(steps, F.struct(F.lit(-1).alias("at"), none.alias("places")), step, lambda state: state["places"])


def _once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that later expressions read instead of evaluating it again."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def scan(docs: DataFrame) -> DataFrame:
    """Licenses named in every document, with the places of the three plain phrases."""
    needs: dict[str, dict[str, list[dict]]] = {}
    for r in RULES:
        needs.setdefault(r["need"], {}).setdefault(r["keyword"], []).append(r)
    groups = [{"need": need, "keyword": keyword, "rules": rules} for need, keywords in needs.items() for keyword, rules in keywords.items()]
    groups = F.from_json(F.lit(json.dumps(groups)), "array<struct<need:string,keyword:string,rules:array<struct<"
                         "priority:int,label:string,trust:double,pattern:string>>>>")
    words = F.regexp_replace(F.concat(F.lit(" "), F.translate(F.coalesce("text", F.lit("")), _FROM, _TO), F.lit(" ")), " +", " ")
    df = _once(docs.select("doc_id", "text"), "words", words).drop("text")
    gated = F.lit(False)
    for need, keywords in needs.items():
        held = F.lit(False)
        for keyword in keywords:
            held |= F.contains("words", F.lit(keyword))
        gated |= F.contains("words", F.lit(need)) & held
    df = df.select("doc_id", (_spaces(F.col("words")) - 1).cast("long").alias("n_words"), F.when(gated, F.col("words")).alias("words"))

    def phrase_places(phrase: str, label: str) -> Column:
        return F.transform(_places(F.col("words"), F.lit(f"(?<= ){phrase}(?= )")),
                           lambda p: F.struct(p["first"].alias("first"), F.lit(label).alias("label")))

    base = F.concat(*(phrase_places(*phrase) for phrase in PHRASES.items()))
    df = _once(df, "base", F.coalesce(F.when(F.contains("words", F.lit("license")), base), F.array().cast("array<struct<first:int,label:string>>")))
    tried = F.flatten(F.transform(F.filter(groups, lambda g: F.contains(F.col("words"), g["need"]) & F.contains(F.col("words"), g["keyword"])),
                                  lambda g: g["rules"]))
    matches = F.flatten(F.transform(tried, lambda r: F.transform(_places(F.col("words"), r["pattern"]), lambda p: F.struct(
        p["first"].alias("first"), p["end"].alias("end"), r["priority"].alias("priority"), r["label"].alias("label"), r["trust"].alias("trust")))))
    df = _once(df, "matches", F.coalesce(matches, F.array().cast("array<struct<first:int,end:int,priority:int,label:string,trust:double>>")))

    def suppressed(m: Column) -> Column:
        def better(o: Column) -> Column:
            longer = (o["end"] - o["first"]) > (m["end"] - m["first"])
            return ((o["first"] <= m["first"]) & (o["end"] >= m["end"])
                    & ((o["priority"] < m["priority"]) | (o["priority"] == m["priority"]) & longer))
        return F.exists("matches", better)

    df = _once(df, "findings", F.filter("matches", lambda m: ~suppressed(m)))
    starts = F.transform("base", lambda b: b["first"].cast("long"))
    labels = F.array_sort(F.array_distinct(F.col("base.label")))
    return df.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(labels, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(F.concat(labels, F.transform("findings", lambda m: m["label"])))), ",").alias("labels"),
        F.coalesce(F.array_max("findings.trust"), F.lit(0.0)).alias("score"))
