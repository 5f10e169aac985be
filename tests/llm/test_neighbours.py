"""Neighbours against a comparison with all vectors."""

import numpy as np
from pyspark.sql import functions as F

from quoteflow.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


def test_recall_and_exact_scores(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 100)
    rng = np.random.default_rng(8)
    x = rng.normal(size=(3000, 32)).astype(np.float32)
    x[200:1400] = x[200]  # a crowded cell full of ties
    df = spark.createDataFrame([(i, v.tolist(), None) for i, v in enumerate(x)], SCHEMA)
    out = neighbours.nearest_neighbours(df, F.col("vec_id") % 20 == 0).collect()
    exact, hits = x.astype(np.float64), 0
    by = {}
    for r in sorted(out, key=lambda r: (r.query_id, r.rank)):
        by.setdefault(r.query_id, []).append(r)
    assert sorted(by) == list(range(0, 3000, 20))
    for q, found in by.items():
        scores = (exact * exact[q]).sum(1)
        best = [i for i in np.lexsort((np.arange(3000), -scores)) if i != q][:20]
        assert [r.rank for r in found] == list(range(1, 21))
        assert np.allclose([r.score for r in found], scores[[r.vec_id for r in found]], atol=1e-12)
        assert [(-r.score, r.vec_id) for r in found] == sorted((-r.score, r.vec_id) for r in found)
        hits += len({r.vec_id for r in found} & set(best))
    assert hits / (20 * len(by)) > 0.9
    assert [r.vec_id for r in by[400]] == list(range(200, 220))


def test_odd_vectors_and_few_candidates(spark):
    rows = [(0, [1.0, 2.0], "a"), (20, [2.0, 0.0], "b"), (1, [0.0, 1.0], None), (2, [0.0, 0.0], None), (3, None, None), (4, [1.0], None),
            (5, [float("nan"), 1.0], None), (6, [float("inf"), 1.0], None), (7, [None, 1.0], None), (None, [1.0, 1.0], None), (8, [], None)]
    out = neighbours.nearest_neighbours(spark.createDataFrame(rows, SCHEMA).coalesce(1), F.col("vec_id") % 20 == 0).collect()
    assert {tuple(r) for r in out} == {(0, 1, 1, 2.0), (0, 2, 20, 2.0), (20, 1, 0, 2.0), (20, 2, 1, 0.0)}
    assert neighbours.nearest_neighbours(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 20 == 0).collect() == []


def test_one_vector_of_another_length_leaves_the_others_in(spark):
    odd = spark.range(30).orderBy(F.xxhash64("id"), "id").first().id
    rows = [(i, [1.0, float(i)] + [1.0] * (i == odd), None) for i in range(30)]
    out = neighbours.nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.lit(True), k=3, share=1.0).collect()
    assert {r.query_id for r in out} == set(range(30)) - {odd} and len(out) == 29 * 3
