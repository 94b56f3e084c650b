"""Hard negatives against a comparison of all rows, over made-up vectors."""

import numpy as np
from pyspark.sql import functions as F

from lakeloom.llm.hard_negatives import HyperplaneTree, mine_hard_negatives

ROWS = "vec_id long, embedding array<float>, label int, id long, region string"


def expected(rows, k=5):
    usable = {(i, tuple(v), label) for i, v, label, *_ in rows if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    rows = sorted((i, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int), label) for i, v, label in usable)
    out = set()
    for i, v, label in rows:
        if i % 10:
            continue
        n = [min(len(v), len(w)) for _, w, _ in rows]
        scored = sorted((-int(v[:m] @ w[:m]), j, other) for (j, w, other), m in zip(rows, n) if j != i)
        for p, j, _ in [s for s in scored if s[2] == label][:k]:
            fitting = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:k]
            out |= {(i, j, rank, s[1], -p, -s[0]) for rank, s in enumerate(fitting, 1)}
    return out


def mined(spark, rows, **options):
    found = mine_hard_negatives(spark.createDataFrame(rows, ROWS), F.col("vec_id") % 10 == 0, **options)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got))
    return set(got)


def test_equals_comparing_all_rows(spark):
    pick = np.random.default_rng(3)
    centres = pick.normal(size=(12, 6))
    rows = [(i, (centres[i % 12] + 0.3 * pick.normal(size=6)).tolist(), int(i % 5 == 0) + int(i % 3), -i, "x") for i in range(900)]
    # A vector that very many rows share, ties across labels, repeated rows and unusable ones.
    rows += [(1000 + i, [1.0, 0.5, 0.0, 0.0, 0.0, 0.0], i % 2, None, None) for i in range(300)]
    rows += rows[:20]
    rows += [(2000, None, 1, 0, ""), (2010, [1.0, None], 1, 0, ""), (2020, [float("nan")] * 6, 1, 0, ""), (2030, [2.0, 1.0], None, 0, ""), (None, [1.0, 1.0], 1, 0, "")]
    rows += [(2040, [2.0, 1.0], 1, 0, ""), (2050, [0.0] * 6, 1, 0, "")]
    want = expected(rows)
    assert len(want) > 500
    assert mined(spark, rows) == want
    # Small trees and few sampled rows change nothing.
    assert mined(spark, rows, tree_size=50, sample=3) == want


def test_few_rows_and_none(spark):
    assert mined(spark, []) == set()
    pair = [(0, [1.0], 1, 0, ""), (1, [1.0], 1, 0, ""), (2, [0.9], 2, 0, "")]
    assert mined(spark, pair[:2]) == set()
    assert mined(spark, pair) == {(0, 1, 1, 2, 65536, 256 * 230)}


def test_ranges_rule_out_most_rows_of_clustered_vectors():
    pick = np.random.default_rng(4)
    vectors = np.floor(256 * (pick.normal(size=(40, 16))[pick.integers(0, 40, 8000)] + 0.05 * pick.normal(size=(8000, 16))))
    tree = HyperplaneTree(np.arange(8000), vectors)
    queries = np.arange(0, 8000, 100)
    scores = vectors[queries] @ vectors.T
    top = scores.max(axis=1)
    low, high = np.ceil(0.8 * top), top
    best, ids = tree.search(queries, vectors[queries], low.copy(), high.copy(), 5)
    for q, row, names in zip(range(len(queries)), best, ids):
        fits = sorted((-int(s), i) for i, s in enumerate(scores[q]) if low[q] <= s <= high[q] and i != queries[q])[:5]
        assert [(-s, i) for s, i in fits] == [(s, i) for s, i in zip(row.tolist(), names.tolist()) if s > 0]
    assert tree.compared < 0.25 * len(queries) * 8000
