"""Corpus operators on small documents: odd rows, and brute-force versions of their results.

All texts, credentials and license lines below are made up for these tests.
"""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trendspark.llm import (class_model, cotraining, exact_dedup, jobs, licenses, mixing, ngram_join, packing, quality_rules,
                            secrets, token_counts, token_files, tokens)
from trendspark.llm.tokens import Encoder, default_vocabulary
from trendspark.llm.words import text_bytes

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies int, words string"


def prose(seed: int, n: int = 120) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice("stone river walks under green hills while quiet birds sing about early light".split())
                    + str(pick.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, missing values, a long text and columns named like the operators' own."""
    base = prose(1)
    texts = [base, base.replace(" ", "\n"), base + " end", prose(2), prose(3, 30_000), "", None, " \n", "one", "One",
             f'{prose(4)} api_key = "a8F3kd93KfLs02mX" {prose(5)}', f"{prose(6)} Licensed under the Apache License, Version 2.0."]
    rows = [(i, t, None if i == 3 else "en", None if i == 4 else "web", None, 7, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[3]], SCHEMA).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def pairs(df, *columns):
    return {r[0]: tuple(r)[1:] for r in df.select(*columns).collect()}


def test_exact_dedup(docs, nothing):
    report = pairs(exact_dedup.duplicate_report(docs), "doc_id", "keep_id", "group_size")
    assert report[0] == report[1] == (0, 2)
    assert report[3] == (3, 2)
    assert report[5] == report[6] == report[7] == (7, 3)
    left = exact_dedup.deduplicate(docs)
    assert left.columns == docs.columns and left.count() == 9
    assert exact_dedup.duplicate_report(nothing).count() == 0


def test_exact_dedup_through_spill_files(docs):
    small = {r.doc.doc_id: r.copies for r in exact_dedup.survivors(docs, table_bytes=1).collect()}
    assert small == {r.doc.doc_id: r.copies for r in exact_dedup.survivors(docs).collect()}


def test_near_copies(docs, nothing):
    got = pairs(ngram_join.link_documents(docs, 3, 90), "doc_id", "n_shingles", "component_id")
    assert [got[i][1] for i in range(10)] == [0, 0, 0, 3, 4, 5, 6, 7, 8, 8]
    assert got[5][0] == got[6][0] == 0 and got[8][0] == 1
    assert ngram_join.link_documents(nothing).count() == 0


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80), (2, 60)])
def test_linked_documents_equal_a_full_comparison(spark, docs, monkeypatch, width, percent):
    """Copies that drift away from their original word by word, so that some are linked only through others."""
    monkeypatch.setattr(ngram_join, "GROUP", 8)
    pick, texts = random.Random(8), [r.text for r in docs.collect()]
    for seed in range(6):
        words = prose(seed, 60).split()
        for _ in range(5 + 12 * seed):
            words[pick.randrange(len(words))] = f"new{pick.randrange(99)}"
            texts.append(" ".join(words if pick.random() < 0.7 else words[: pick.randrange(60)]).replace("new1", "NEW1"))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k : k + width]) for k in range(max(len(words) - width + 1, min(len(words), 1)))})
    want = list(range(len(sets)))
    for a, b in [(a, b) for b in range(len(sets)) for a in range(b) if sets[a] and sets[b]]:
        common = len(sets[a] & sets[b])
        if 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common) and want[a] != want[b]:
            low, high = sorted((want[a], want[b]))
            want = [low if x == high else x for x in want]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    got = pairs(ngram_join.link_documents(table, width, percent), "doc_id", "n_shingles", "component_id")
    assert got == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, want))}


def test_quality_rules(docs, nothing):
    got = pairs(quality_rules.judge(docs), "doc_id", "n_words", "base_failed", "kept")
    assert got[0] == (120, False, True) and got[6] == (0, True, False)
    assert quality_rules.repeated_words("a b c x a b c".encode().split()) == 6
    assert quality_rules.judge(nothing).count() == 0


def test_secrets(docs, nothing):
    got = pairs(secrets.scan(docs), "doc_id", "n_assign", "spans")
    assert got[10][0] == 1 and got[10][1].startswith("assign:") and got[6] == (0, "")
    assert secrets.scan(nothing).count() == 0


def test_viterbi_equals_all_paths():
    pick = np.random.default_rng(1)
    sizes = np.array([3, 0, 5, 1])
    starts, scores, steps = np.cumsum(sizes) - sizes, pick.normal(size=(9, 3)), pick.normal(size=(3, 3))
    tags = secrets.viterbi(scores, starts, sizes, steps)
    for a, n in zip(starts, sizes):
        def total(path):
            return sum(scores[a + i, t] for i, t in enumerate(path)) + sum(steps[x, y] for x, y in zip(path, path[1:]))
        if n:
            assert total(tags[a : a + n]) == pytest.approx(max(total(p) for p in np.ndindex(*[3] * n)))


def test_licenses(docs, nothing):
    got = pairs(licenses.scan(docs), "doc_id", "n_words", "n_base", "first_word", "base_labels", "labels")
    assert got[11] == (128, 1, 123, "apache", "apache") and got[6] == (0, 0, None, "", "")
    assert licenses.scan(nothing).count() == 0


#: One statement or passage per line with the label it must get; all are invented or shortened for this test.
STATEMENTS = """
mit|Released under the X11 License.
mit|This is the Expat license
mit|SPDX-License-Identifier: MIT
mit|Licensed under MIT.
mit|The parser is MIT licensed.
mit|Permission is hereby granted, free of charge, to any person
mit|Permission is hereby granted, free of charge, to any person obtaining a copy of this software to deal in the Software
bsd-2-clause|see the FreeBSD license
mpl|SPDX-License-Identifier: MPL-2.0
epl|// SPDX-License-Identifier: EPL-2.0
isc|SPDX-License-Identifier: ISC
mpl|distributed under the terms of the MPL 2.0
apache,mit|SPDX-License-Identifier: MIT OR Apache-2.0
gpl,mit|SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT
apache,mit|Licensed under either of Apache-2.0 or MIT
cc-by-nc-sa|SPDX-License-Identifier: CC-BY-NC-SA-4.0
bsd-3-clause|SPDX-License-Identifier: BSD-3-Clause
bsd|Redistribution and use in source and binary forms, with or without modification, are permitted
bsd-2-clause|Redistribution and use in source and binary forms are permitted if the notice stays. THIS SOFTWARE IS PROVIDED "AS IS"
bsd-3-clause|Redistribution and use in source and binary forms are permitted. Neither the name of the owner may be used to endorse or promote products. THIS SOFTWARE IS PROVIDED "AS IS"
isc|Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that
0bsd|Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.
postgresql|Permission to use, copy, modify, and distribute this software and its documentation for any purpose, without fee, and without a written agreement is hereby granted
bsl|Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software
ofl|Permission is hereby granted, free of charge, to any person obtaining a copy of the Font Software
ncsa|Permission is hereby granted, free of charge, to any person obtaining a copy of this software, to deal with the Software without restriction
apache|TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION
artistic|The intent of this document is to state the conditions under which a Package may be copied
beerware|As long as you retain this notice you can do whatever you want with this stuff.
cc0|The person who associated a work with this deed has waived all rights
psf|This LICENSE AGREEMENT is between the Python Software Foundation and the user
wtfpl|You just DO WHAT THE FUCK YOU WANT TO.
zlib|The origin of this software must not be misrepresented
unlicense|This is free and unencumbered software
|Er kam mit dem Hund under PHP und FreeBSD
""".strip("\n").split("\n")


def test_license_statements(spark):
    rows = [(i, line.split("|")[1]) for i, line in enumerate(STATEMENTS)]
    found = pairs(licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")), "doc_id", "labels", "score")
    assert [f"{found[i][0]}|{text}" for i, text in rows] == STATEMENTS
    assert all((found[i][1] > 0) == (not line.startswith("|")) for i, line in enumerate(STATEMENTS))


def test_every_license_identifier(spark):
    ids = [(label, i.replace(" ", "-").upper()) for label, names in licenses.IDENTIFIERS.items() for i in names]
    rows = [(k, lead + i) for k, (_, i) in enumerate(ids) for lead in ["SPDX-License-Identifier: ", "licensed under "]]
    found = licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.labels == ids[r.doc_id][0] for r in found)


def test_language_model(docs, nothing):
    rows = class_model.score(docs, classes=4).collect()
    assert len(rows) == 13 and all(r.score <= 0 and r.base_score <= 0 for r in rows)
    learned = [r for r in rows if not r.held_out]
    assert sum(r.score for r in learned) > sum(r.base_score for r in learned)
    assert class_model.score(nothing).count() == 0


def test_base_scores_equal_plain_counts(spark, docs):
    """One word fills a large part of many texts; chunks are small, so its counts come from many places."""
    rows = [(r.doc_id, r.text) for r in docs.collect()] + [(100 + i, "the " * 300 + prose(i % 9, 20)) for i in range(60)]
    tokens = [[*(text or "").lower().encode().split(), b"end of text"] for _, text in rows]
    held = [zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in rows]
    counts = Counter(w for words, h in zip(tokens, held) if not h for w in words)
    total, size = sum(counts.values()), len(counts)
    got = sorted(class_model.score(spark.createDataFrame(rows, "doc_id long, text string").repartition(7), classes=4).collect())
    for r, (i, words, h) in zip(got, sorted(zip([i for i, _ in rows], tokens, held)), strict=True):
        assert (r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i, h, len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + size + 1)) for w in words))


def test_words_in_one_bucket_have_their_own_classes(spark):
    """Two rare words share a hash bucket; one is used like "apple", the other like "river"."""
    seen = {}
    for i in range(10_000):
        first = seen.setdefault(xxhash.xxh3_64_intdigest(f"w{i}") % class_model.BUCKETS, i)
        if first != i:
            break
    rows = [(k, "red apple fish " * 9 + f"red w{first} fish" if k % 2 else "blue river bird " * 9 + f"blue w{i} bird") for k in range(200)]
    texts = text_bytes(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id")
    chunks = class_model.number_words(texts, 7, 2).cache()
    own, steps = class_model.choose_classes(chunks, *class_model.exchange_classes(chunks, 8, 2), 2)
    found = {}
    for row in chunks.join(own, "chunk").collect():
        for word, group in zip(row.words, class_model.join_parts(row.chosen, "classes", "u1"), strict=True):
            found.setdefault(bytes(word).decode(), set()).add(group)
    assert all(len(groups) == 1 for groups in found.values())
    assert found[f"w{first}"] == found["apple"] != found["river"] == found[f"w{i}"]
    assert steps.sum() == sum(sum(row.counts) for row in chunks.collect())


def test_packing(docs, nothing):
    rows = packing.pack_documents(docs, default_vocabulary("word_bpe_49k.json"), capacity=512).collect()
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in places.values():
        ends = [a + n for a, n in sorted(parts)]
        assert [a for a, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 512
    assert packing.pack_documents(nothing, default_vocabulary("word_bpe_49k.json")).count() == 0


def test_packing_exchanges_between_partitions(spark):
    pick = random.Random(3)
    sizes = [pick.randrange(1, 700) for _ in range(2000)]
    pieces = spark.createDataFrame(list(enumerate(sizes)), "doc_id long, length long")
    packed = packing.pack(pieces, 1000, partition_pieces=200)
    assert packed.count() == 2000
    assert packed.select("sequence_id").distinct().count() <= 1.01 * packing.fewest_bins(np.array(sizes), 1000)


def test_token_files(spark, docs, nothing, scratch):
    path = default_vocabulary("byte_bpe_50k.json")
    token_files.write_token_files(docs, f"{scratch}/ids", path)
    got, plain, start = token_files.token_index(spark, f"{scratch}/ids").orderBy("start").collect(), Tokenizer.from_file(path), 0
    for row, (_, text) in zip(got, sorted((r.doc_id, r.text or "") for r in docs.collect()), strict=True):
        ids = [*plain.encode(text, add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    token_files.write_token_files(nothing, f"{scratch}/none", path)
    assert token_files.token_index(spark, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_encode_like_whole_texts(name):
    with open(default_vocabulary(name), encoding="utf-8") as file:
        vocabulary = file.read()
    ours, plain, pick = Encoder(vocabulary), Tokenizer.from_str(vocabulary), random.Random(5)
    parts = ["a", "b", "é", "'s", "don't", " ", "  ", "\n", "\t", "1", "²", "γ", "́", "!", "\xa0", "\x1c", "中", "\x85", "İ", " word", " W", "..."]
    texts = ["".join(pick.choices(parts, k=k % 30)) for k in range(6000)]
    special = "<|endoftext|>"
    texts += [special, f"{special} start", f"in the{special}middle", f"in the {special} middle", f"at the end {special}", f"{special[:-1]} cut"]
    assert ours(pa.array([*texts, None])).to_pylist() == [[*plain.encode(t, add_special_tokens=False).ids] for t in [*texts, ""]]
    assert len(ours(pa.array([special]))[0]) == 1
    assert ours(pa.array(texts[:9]), 7).to_pylist() == [[*plain.encode(t, add_special_tokens=False).ids, 7] for t in texts[:9]]
    assert ours(pa.array([], pa.string())).to_pylist() == []


def test_words_forgotten_by_a_worker_are_encoded_again(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 50)
    with open(default_vocabulary("word_bpe_49k.json"), encoding="utf-8") as file:
        ours = Encoder(file.read())
    texts = [prose(k % 7, 30) for k in range(40)]
    for at in range(0, 40, 4):
        assert ours(pa.array(texts[at : at + 4])).to_pylist() == [ours.tokenizer.encode(t).ids for t in texts[at : at + 4]]


def test_words_are_not_remembered_as_python_objects():
    with open(default_vocabulary("word_bpe_49k.json"), encoding="utf-8") as file:
        ours = Encoder(file.read())
    words = ["".join(w) for w in product("abcdefghij", repeat=3)]
    texts = [" ".join(words), ", ".join(words), ". ".join(reversed(words))]
    assert ours(pa.array(texts)).to_pylist() == [ours.tokenizer.encode(t).ids for t in texts]
    assert len(ours.known) + len(ours.older) < 10


def test_token_ids_are_not_shuffled_when_read(spark, docs, scratch, capsys):
    """Only the numbers of ids per file move between machines, however large the files are."""
    token_files.write_token_files(docs, f"{scratch}/large", default_vocabulary("byte_bpe_50k.json"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if all tables were large
    try:
        token_files.read_token_files(spark, f"{scratch}/large").explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_token_counts(docs, nothing):
    path = default_vocabulary("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    want = sorted((r.doc_id, len((r.text or "").encode()), len(plain.encode(r.text or "", add_special_tokens=False).ids)) for r in docs.collect())
    for table_words in (20, 1 << 14):  # most words are missing from the small table
        got = token_counts.count_tokens(docs, path, limit=300, table_words=table_words).collect()
        assert sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in got) == want
        assert all(r.over_limit == (r.n_tokens > 300) for r in got)
    assert token_counts.count_tokens(nothing, path).count() == 0


def test_join_removes_shuffle_files_after_each_step(spark, docs, monkeypatch):
    setting, seen = "spark.sql.classic.shuffleDependency.fileCleanup.enabled", []
    write = ngram_join.write_table
    monkeypatch.setattr(ngram_join, "write_table", lambda *a: seen.append(spark.conf.get(setting, None)) or write(*a))
    before = spark.conf.get(setting, None)
    assert ngram_join.link_documents(docs).count() == 13
    assert set(seen) == {"true"} and spark.conf.get(setting, None) == before


def test_mixing_meets_targets(spark, nothing):
    words = {"de": "der und nicht", "en": "the and not", "fr": "les pas dans"}
    rows = [(i, f"{words[d]} {i % 7} " * 20, d) for i, d in enumerate(["en"] * 60 + ["de"] * 20 + ["fr"] * 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    rated, _, _ = mixing.mix(docs, docs, weights=[1, 1, 1], least=0.0)
    totals = rated.agg(*(F.sum(F.col("chances")[k] * F.col("n_tokens") * F.col("rate")) for k in range(3))).first()
    assert max(totals) / min(totals) < 1.01
    assert mixing.mix(nothing, docs)[0].count() == 0
    assert {r.rate for r in mixing.mix(docs, nothing.withColumn("domain", F.lit("en")))[0].collect()} == {1.0}


def test_mixing_gives_sources_equal_shares(spark, scratch):
    """One source holds most documents, and all share one language; some documents name no source."""
    words = {"forum": "hello thanks reply", "news": "minister said today", "wiki": "born in history"}
    rows = [(i, f"{words[s]} {i % 7} " * 20, "en", s if i % 20 else None) for i, s in enumerate(["forum"] * 150 + ["news"] * 50 + ["wiki"] * 25)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{scratch}/sources/documents.parquet")
    rates = jobs.mixing_rates(spark, f"{scratch}/sources").collect()
    origin = ["forum"] * 150 + ["news"] * 50 + ["wiki"] * 25
    totals = {s: sum(r.n_tokens * r.rate for r in rates if origin[r.doc_id] == s) for s in words}
    assert len(rates) == 225 and max(totals.values()) / min(totals.values()) < 1.05
    assert sum(totals.values()) == pytest.approx(sum(r.n_tokens for r in rates), rel=1e-2)


def test_mixing_reads_texts_of_named_sources(spark):
    """All documents name a source, but the last one reads like another: it counts for both."""
    words = {"forum": "hello thanks reply", "wiki": "born in history"}
    rows = [(i, f"{words[s]} {i % 7} " * 20, s) for i, s in enumerate(["forum"] * 60 + ["wiki"] * 20)]
    docs = spark.createDataFrame([*rows, (80, rows[70][1], "forum"), (81, None, "wiki")], "doc_id long, text string, source string")
    rated, _, domains = mixing.mix(docs, docs.withColumn("domain", F.col("source")), 1.0, 0.0, "source")
    got = {r.doc_id: r for r in rated.collect()}
    assert domains.names == ["forum", "wiki"] and len(got) == 82
    assert got[80].chances[0] < 0.9 < got[0].chances[0] and all(sum(r.chances) == pytest.approx(1) for r in got.values())
    totals = [sum(r.chances[k] * r.n_tokens * r.rate for r in got.values()) for k in range(2)]
    assert totals[0] == pytest.approx(totals[1], rel=5e-3)


def test_cotraining(spark, docs, nothing):
    rows = [(i, prose(i, 60) if i % 3 else prose(i, 60).replace(" ", "*** "), "en", "web") for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = table.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("good"))
    model = cotraining.train(table, labels)
    got = cotraining.classify(table.where("doc_id >= 200"), model).select("doc.doc_id", "kept").collect()
    assert sum(r.kept == (r.doc_id % 3 > 0) for r in got) >= 97
    assert cotraining.classify(docs, model).count() == 13 and cotraining.classify(nothing, model).count() == 0
    assert cotraining.train(table, labels.where("good = 1")) is None
