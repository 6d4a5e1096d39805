"""The forest search against brute force, on vectors made up for the test."""

from __future__ import annotations

import numpy as np

from barwise.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, rank string, score string"


def test_search_finds_most_neighbours(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 16))
    vectors = (centres[rng.integers(0, 12, 3000)] + 0.4 * rng.normal(size=(3000, 16))) * rng.uniform(0.5, 2, (3000, 1))
    vectors[:900] = vectors[0]                                  # a third are copies of one vector
    vectors = vectors.astype(np.float32)
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (5004, [1.0, 2.0]), (None, [1.0] * 16), (7, vectors[7].tolist())]
    rows = [(i, v) for i, v in enumerate(vectors.tolist())] + odd
    df = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA).repartition(5)
    found: dict = {}
    for r in nearest_neighbours(df, df.where("vec_id % 50 = 0"), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 3000, 50))
    hits, exact = 0, vectors.astype(float)
    for q, got in found.items():
        scores = exact @ exact[q]
        order = [int(i) for i in np.lexsort((np.arange(3000), -scores)) if i != q][:10]
        hits += len(set(order) & {i for i, _ in got})
        assert len(got) == 10 and np.allclose([s for _, s in got], scores[[i for i, _ in got]], rtol=1e-12)
        if q < 900:     # copies score alike, so the lowest ids come first
            best = [i for i in range(900) if i != q][:10]
            assert scores[order[0]] > scores[q] + 1e-9 or [i for i, _ in got] == best
    assert hits >= 0.9 * 10 * len(found)


def test_few_vectors_are_all_found(spark):
    df = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(1, 6)], "vec_id long, embedding array<double>")
    got = nearest_neighbours(df, df.where("vec_id = 2")).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(2, 1, 5, 11.0), (2, 2, 4, 9.0), (2, 3, 3, 7.0), (2, 4, 1, 3.0)]
    assert nearest_neighbours(df.limit(0), df.limit(0)).count() == 0
