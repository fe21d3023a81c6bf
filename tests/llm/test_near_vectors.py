"""Nearest neighbours against all cosines: exact while the forest looks at everything, 0.9 recall beyond."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from vidlake.llm import near_vectors


def all_cosines(vectors: list[tuple[int, list[float]]], every: int, k: int):
    ids, v = np.array([i for i, _ in vectors]), np.array([x for _, x in vectors])
    v = v / np.linalg.norm(v, axis=1, keepdims=True)
    for q in np.flatnonzero(ids % every == 0):
        scores = v @ v[q]
        ranked = [i for i in np.lexsort((ids, -scores.round(12))) if i != q][:k]
        yield from (((int(ids[q]), n), (int(ids[i]), scores[i])) for n, i in enumerate(ranked, 1))


def test_small_tables_are_searched_exactly(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "SHARD_VECTORS", 150)
    monkeypatch.setattr(near_vectors, "QUERY_BLOCK", 5)
    r = np.random.default_rng(4)
    stored = [(i, r.normal(size=5).tolist()) for i in range(300)] + [(i, [0.25, 0.0, 0.5, 1.0, -0.0]) for i in range(300, 420)]
    odd = [(450, None), (500, [math.nan] * 5), (550, [None] + [1.0] * 4), (600, [math.inf] * 5), (650, [0.0] * 5), (700, []), (750, [1.0, 2.0]), (None, [1.0] * 5)]
    df = spark.createDataFrame([(k, v, 1, "x") for k, v in stored + odd], "vec_id long, embedding array<double>, v int, asks string").repartition(4)
    got = {(x.query_id, x.rank): (x.vec_id, x.score) for x in near_vectors.nearest_by_angle(df, F.col("vec_id") % 50 == 0).collect()}
    expected = dict(all_cosines(stored, 50, 5))
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in expected.items()}
    assert all(abs(got[k][1] - expected[k][1]) < 1e-12 for k in got)
    assert near_vectors.nearest_by_angle(df.limit(0), F.lit(True)).collect() == []
    assert near_vectors.nearest_by_angle(df, F.lit(None).cast("boolean")).collect() == []


def test_recall_where_the_forest_looks_at_a_part(spark, sf_small):
    r = np.random.default_rng(6)
    centers = r.normal(size=(40, 24))
    spread = [(i, (centers[i % 40] * (i % 3) + r.normal(size=24)).tolist()) for i in range(9000)]
    hot = [(i, [1.0] * 24) for i in range(9000, 13_000)]  # a third of all vectors are copies
    df = spark.createDataFrame(spread + hot, "vec_id long, embedding array<double>")
    got = near_vectors.nearest_by_angle(df, F.col("vec_id") % 50 == 0, least=500).collect()
    expected = dict(all_cosines(spread + hot, 50, 5))
    assert len(got) == len(expected)
    true = {(q, i) for (q, _), (i, _) in expected.items()}
    assert len(true & {(x.query_id, x.vec_id) for x in got}) >= 0.9 * len(true)


def test_repeated_keys_are_rows_of_their_own(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (0, [1.0, 0.1]), (7, [0.0, 1.0])], "vec_id int, embedding array<float>")
    rows = near_vectors.nearest_by_angle(df, F.col("vec_id") == 0, k=1).collect()
    assert [(x.query_id, x.rank, x.vec_id) for x in rows] == [(0, 1, 0)] * 2
