"""Vector codes and hard negatives against plain versions that compare everything with everything."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendspark.llm import hard_negatives, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, score int"


@pytest.fixture(scope="module")
def rows():
    """Three kinds of vectors, with copies, scores that tie, missing and unusable values and columns named like results."""
    pick = np.random.default_rng(4)
    centres = pick.normal(size=(3, 8))
    rows = [(i, [float(x) for x in np.round(centres[i % 3] + pick.normal(size=8) * 0.6, 1)], i % 3 if i % 11 else None) for i in range(400)]
    rows += [(400 + i, rows[7][1], i % 3) for i in range(60)]
    rows += [(500, None, 1), (501, [1.0, None] * 4, 1), (502, [math.nan] * 8, 2), (503, [math.inf] * 8, 0), (504, [], 0)]
    return [(*r, "x", 5) for r in rows]


def usable(rows):
    return [r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])]


def test_nearest_entries_equal_a_full_search():
    pick = np.random.default_rng(2)
    parts, entries = pick.integers(-9, 9, (500, 3)), pick.integers(-9, 9, (60, 3))  # small numbers make many ties
    distance = ((parts[:, None] - entries) ** 2).sum(2)
    best, found = vector_codes.nearest_entries(parts, entries)
    assert (best == distance.argmin(1)).all() and (found == distance.min(1)).all()


@pytest.mark.parametrize("entries", [16, 256])
def test_codes_equal_plain_rounds(spark, rows, entries):
    good = sorted(usable(rows))
    numbers = np.floor(np.array([np.float32(r[1]) for r in good]).astype(float) * 1024).astype(int).reshape(-1, 4, 2)
    books = numbers[:entries].swapaxes(0, 1).copy()
    for last in [False] * 4 + [True]:
        distance = ((numbers[:, :, None] - books[None]) ** 2).sum(3)
        best = distance.argmin(2)
        for part in range(4):
            for k in set(best[:, part]) if not last else ():
                books[part, k] = numbers[best[:, part] == k, part].sum(0) // (best[:, part] == k).sum()
    errors = distance.min(2).sum(1)
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = {r.vec_id: r for r in vector_codes.compress(table, entries=entries).collect()}
    assert {i: (r.code, r.error) for i, r in got.items()} == {
        r[0]: (bytes(b.tolist()).hex(), e) for r, b, e in zip(good, best, errors)}
    assert {r.label: r.label_error for r in got.values()} == {
        x: sum(e for r, e in zip(good, errors) if r[2] == x) for x in (None, 0, 1, 2)}
    assert {r.codebooks_sha256 for r in got.values()} == {hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()}


def plain_negatives(rows, every):
    rows = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label, *_ in usable(rows) if label is not None]
    for anchor, vector, label in rows:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, x) for i, v, x in rows if i != anchor)
        for minus, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [(i, -s) for s, i, x in scored if x != label and -50 * minus <= -100 * s <= -95 * minus]
            yield from ((anchor, positive, k, i, -minus, s) for k, (i, s) in enumerate(near[:3], 1))


@pytest.mark.parametrize("block", [3, 1 << 14])
def test_hard_negatives_equal_a_full_comparison(spark, rows, block):
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = hard_negatives.mine(table, F.col("vec_id") % 20 == 0, block=block).collect()
    want = sorted(plain_negatives(rows, 20))
    assert len(want) > 50 and sorted(map(tuple, got)) == want


def test_no_vectors(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert vector_codes.compress(nothing).count() == 0
    assert hard_negatives.mine(nothing, F.lit(True)).count() == 0


def test_large_components_stay_exact():
    left, right = np.array([[1 << 24, 3]]), np.array([[1 << 24, 1], [(1 << 24) - 1, 1]])
    assert hard_negatives.inner_products(left * 8, right * 8).tolist() == [[64 * ((1 << 48) + 3), 64 * ((1 << 48) - (1 << 24) + 3)]]
