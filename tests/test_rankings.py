"""Rankings, sketches and clusters checked against brute force over the token table."""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from trendspark.operators import graph as G
from trendspark.operators import keywords as K
from trendspark.operators import snapshots as SN
from trendspark.plans import keywords, videos
from trendspark.sources import tables


@pytest.fixture(scope="module")
def token_rows(spark, data_root):
    toks = keywords.tokens(spark, f"{data_root}/sf0.01")
    return [(r.video_id, r.year, r.word) for r in toks.collect()]


def counts_of(token_rows):
    return Counter((y, w) for _, y, w in token_rows)


def ranked(counts_by_year):
    out = {}
    for year, words in counts_by_year.items():
        out[year] = sorted(words.items(), key=lambda kv: (-kv[1], kv[0]))
    return out


def by_year(counts):
    per = defaultdict(dict)
    for (y, w), c in counts.items():
        per[y][w] = c
    return per


def test_rank_changes(spark, data_root, token_rows):
    order = ranked(by_year(counts_of(token_rows)))
    rank = {(y, w): i + 1 for y, lst in order.items() for i, (w, _) in enumerate(lst)}
    expected = sorted((y, w, c, i + 1, rank.get((f"{int(y) - 1:04d}", w)))
                      for y, lst in order.items() for i, (w, c) in enumerate(lst[:10]))
    got = sorted(tuple(r) for r in keywords.keyword_rank_changes(spark, f"{data_root}/sf0.01").collect())
    assert got == expected


def test_distinctive_words(spark, data_root, token_rows):
    per = by_year(counts_of(token_rows))
    years = len(per)
    spread = Counter(w for y in per for w in per[y])
    expected = []
    for y, words in per.items():
        total = sum(words.values())
        scored = [(w, c, c / total * math.log(years / spread[w])) for w, c in words.items()
                  if spread[w] < years]
        scored.sort(key=lambda t: (-t[2], t[0]))
        expected += [(y, w, c) for w, c, _ in scored[:10]]
    got = keywords.distinctive_keywords_by_year(spark, f"{data_root}/sf0.01").collect()
    assert sorted((r.year, r.word, r["count"]) for r in got) == sorted(expected)


def test_pairs_exact(spark, data_root, token_rows):
    sets = defaultdict(set)
    year_of = {}
    for v, y, w in token_rows:
        sets[v].add(w)
        year_of[v] = y
    pairs = Counter()
    for v, words in sets.items():
        for a, b in itertools.combinations(sorted(words), 2):
            pairs[(year_of[v], a, b)] += 1
    per = defaultdict(list)
    for (y, a, b), c in pairs.items():
        per[y].append((-c, a, b))
    expected = sorted((y, a, b, -c) for y, lst in per.items() for c, a, b in sorted(lst)[:10])
    got = keywords.keyword_pairs_by_year(spark, f"{data_root}/sf0.01").collect()
    assert sorted(tuple(r) for r in got) == expected


def test_approx_keywords_within_bounds(spark, data_root, token_rows):
    counts = counts_of(token_rows)
    per = by_year(counts)
    distinct = dict((r.year, r.approx_words)
                    for r in keywords.approx_distinct_keywords_by_year(spark, f"{data_root}/sf0.01").collect())
    for y, words in per.items():
        assert abs(distinct[y] - len(words)) <= 0.05 * len(words)
    approx = keywords.approx_top_keywords(spark, f"{data_root}/sf0.01").collect()
    listed = defaultdict(dict)
    for r in approx:
        listed[r.year][r.word] = r.approx_count
    for y, words in per.items():
        total = sum(words.values())
        c10 = sorted(words.values(), reverse=True)[min(9, len(words) - 1)]
        assert len(listed[y]) <= 10
        for w, a in listed[y].items():
            assert abs(a - words[w]) <= 0.001 * total
            assert words[w] >= c10 - 0.002 * total
        for w, c in words.items():
            if c >= c10 + 0.002 * total:
                assert w in listed[y]


def test_misra_gries_bound_with_few_counters(spark):
    rows = [("2021", f"w{i % 50}") for i in range(5000)] + [("2021", "hot")] * 3000
    df = spark.createDataFrame(rows, "year string, word string").repartition(4)
    got = dict((r.word, r.approx_count) for r in K.approx_top_words(df, k=3, counters=20).collect())
    assert "hot" in got and 3000 - 8000 / 21 <= got["hot"] <= 3000


def test_view_percentiles_ranks(spark, data_root):
    best = SN.most_viewed_snapshot(tables.snapshots(spark, f"{data_root}/sf0.01"))
    views = defaultdict(list)
    for r in best.where(F.col("categoryId").isNotNull()).select("categoryId", "view_count").collect():
        views[r.categoryId].append(r.view_count)
    for r in SN.view_percentiles(best).collect():
        vals = sorted(views[r.category_id])
        assert r.videos == len(vals)
        for q, p in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(vals))
            ranks = [i + 1 for i, v in enumerate(vals) if v == p]
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(vals))
        assert r.p50 <= r.p90 <= r.p99


def test_tag_components_match_union_find(spark, data_root):
    best = SN.most_viewed_snapshot(tables.snapshots(spark, f"{data_root}/sf0.01"))
    tag_lists = [r.t for r in best.select(K.TX.tag_set("tags").alias("t")).where("t IS NOT NULL").collect()]
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for tags in tag_lists:
        for t in tags:
            parent.setdefault(t, t)
        for t in tags[1:]:
            a, b = find(tags[0]), find(t)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for t in parent:
        members[find(t)].append(t)
    expected = sorted((t, min(m), len(m)) for m in members.values() for t in m)
    got = G.component_sizes(G.components(G.tag_edges(best))).collect()
    assert sorted(tuple(r) for r in got) == expected


def test_summary_keeps_years_of_tied_words(spark):
    rows = [("2019", f"w{i:04d}") for i in range(300)] + [("2020", "a"), ("2020", "b")]
    df = spark.createDataFrame(rows, "year string, word string").coalesce(1)
    got = K.approx_top_words(df, k=10, counters=20).collect()
    assert {r.year for r in got} == {"2019", "2020"}
    assert all(r.approx_count <= 1 for r in got)


def test_daily_video_sketches_within_bounds(spark, data_root):
    for folder in ("sf0.01", "odd"):
        raw = tables.snapshots(spark, f"{data_root}/{folder}")
        exact = dict(((r.country, r.trending_date), r.videos) for r in SN.daily_counts(raw).collect())
        approx = SN.approx_daily_videos(raw).collect()
        assert len(approx) == len(exact)
        for r in approx:
            n = exact[(r.country, r.trending_date)]
            assert abs(r.approx_videos - n) <= 0.05 * n


def test_components_of_a_long_chain(spark):
    names = [f"t{i:03d}" for i in range(300)]
    pairs = [(a, b) for a, b in zip(names, names[1:])] + [("x1", "x2")]
    edges = spark.createDataFrame(pairs + [(b, a) for a, b in pairs], "src string, dst string")
    got = dict((r.tag, r.component) for r in G.components(edges).collect())
    assert all(got[n] == "t000" for n in names)
    assert got["x1"] == got["x2"] == "x1"


def test_daily_estimate_does_not_depend_on_row_order(spark):
    rows = spark.range(20_000).selectExpr("string(id) AS video_id", "'US' AS country", "timestamp'2021-01-01' AS trending_date", "id")
    orders = ["id", "id DESC", "hash(id)"]
    got = {SN.approx_daily_videos(rows.coalesce(1).sortWithinPartitions(F.expr(o) if "DESC" not in o else F.desc("id"))).first()[2] for o in orders}
    assert len(got) == 1


def test_rows_without_a_load_time_clean_alike(spark, data_root):
    from trendspark.operators import cleaning as C
    raw = tables.snapshots(spark, f"{data_root}/sf0.001")
    with_time, without = C.clean_videos(raw), C.clean_videos(raw.drop("loaded_at"))
    assert with_time.count() == without.count() > 0
    assert with_time.select("video_id").exceptAll(without.select("video_id")).count() == 0
