"""Nearest vectors against a comparison of all pairs."""

import math

import numpy as np
from pyspark.sql import functions as F

from maitred.llm.nearest_neighbours import nearest_vectors

SCHEMA = "vec_id bigint, embedding array<float>, score int"


def all_pairs(rows, count):
    """The exact answer for ids divisible by 20."""
    ids = np.array([r[0] for r in rows])
    vectors = np.array([r[1] for r in rows], np.float32).astype(float)
    out = {}
    for k in np.flatnonzero(ids % 20 == 0):
        score = vectors @ vectors[k]
        order = [j for j in np.lexsort((ids, -score)) if j != k][:count]
        out[int(ids[k])] = [(int(ids[j]), float(score[j])) for j in order]
    return out


def answers(spark, rows, count):
    frame = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA).repartition(3)
    out = {}
    for r in nearest_vectors(frame, F.col("vec_id") % 20 == 0, count).orderBy("rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def test_recall_with_many_copies_and_vectors_of_any_length(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((6000, 24)) * rng.uniform(0.5, 2, (6000, 1))
    vectors[1::3] = vectors[1]  # a third of all rows are equal
    rows = [(k, v.astype(np.float32).tolist()) for k, v in enumerate(vectors)]
    got, exact = answers(spark, rows, 20), all_pairs(rows, 20)
    assert got.keys() == exact.keys()
    found = sum(len({i for i, _ in got[q]} & {i for i, _ in exact[q]}) for q in exact)
    assert found >= 0.95 * 20 * len(exact)
    for q, near in got.items():
        assert len(near) == 20 and q not in dict(near)
        assert near == sorted(near, key=lambda x: (-x[1], x[0]))
    # Of the copies, those with the smallest ids are returned.
    copy = next(q for q in got if q % 3 == 1)
    assert [i for i, _ in got[copy]][:3] == [i for i, _ in exact[copy]][:3]


def test_few_rows_return_all_others_and_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (20, [1.0, 0.0]), (3, [0.5, 2.0]), (40, None), (60, [0.0, 0.0]),
            (80, [math.nan, 1.0]), (5, [None, 1.0]), (6, [math.inf, 1.0]), (7, [1.0, 2.0, 3.0]),
            (None, [1.0, 1.0]), (3, [0.5, 2.0]), (8, [])]
    assert answers(spark, rows, 20) == {0: [(20, 1.0), (3, 0.5)], 20: [(0, 1.0), (3, 0.5)]}
    assert answers(spark, [(0, None)], 20) == {}
