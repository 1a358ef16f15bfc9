"""Recall and scores against comparing every query with every vector."""

import os

import numpy as np
import pytest

from farebox.llm import nearest_vectors as nearest
from farebox.llm.corpus import read_table


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_recall(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    vectors = {r["vec_id"]: np.array(r["embedding"], float) for r in read_table(spark, folder, "embeddings").collect()
               if r["embedding"] and None not in r["embedding"]}
    vectors = {i: v for i, v in vectors.items() if np.isfinite(v).all() and v.any()}
    got = {}
    for r in nearest.neighbours_of_vectors(spark, folder).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    assert set(got) == {i for i in vectors if i % 20 == 0}
    hits = []
    for i, found in got.items():
        assert sorted(found) == list(range(1, 21))
        for j, score in found.values():
            assert score == pytest.approx(vectors[i] @ vectors[j], abs=1e-12)
        best = sorted((j for j in vectors if j != i), key=lambda j: (-round(vectors[i] @ vectors[j], 12), j))[:20]
        hits.append(len({j for j, _ in found.values()} & set(best)) / 20)
    assert np.mean(hits) > 0.9, np.mean(hits)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [1.0, 0.0]), (3, [1.0, 0.0]), (4, None), (5, [0.0, 0.0]), (6, [nan, 1.0]),
            (7, [None, 1.0]), (8, [inf, 1.0]), (9, [1.0]), (None, [1.0, 1.0]), (3, [1.0, 0.0]), (10, [-1.0, 0.0]), (11, [])]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, rank int")
    got = nearest.nearest_vectors(vectors, vectors.filter("vec_id = 0"), k=4).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2.0), (0, 2, 2, 1.0), (0, 3, 3, 1.0), (0, 4, 10, -1.0)]
    assert nearest.nearest_vectors(vectors.limit(0), vectors, k=4).count() == 0


def test_tiny_values_are_ranked_exactly(spark):
    rows = [(i, [1e-7 * (i + 1), 1e-9]) for i in range(60)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest.nearest_vectors(table, table.filter("vec_id = 0"), 5).orderBy("rank").collect()
    assert [r["vec_id"] for r in got] == [59, 58, 57, 56, 55]
