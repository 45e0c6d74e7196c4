import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagetally.llm.neighbours import nearest_neighbours
from pagetally.llm.products import prune_and_verify, top_products

NAN, INF = float("nan"), float("inf")


def made_up_vectors(count, size, seed=0):
    """Clusters, copies, ties, long and short vectors, and rows that can't be searched."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, size))
    rows = (centres[rng.integers(0, 12, count)] + 0.4 * rng.normal(size=(count, size))) * rng.choice([0.2, 1, 1, 3], (count, 1))
    rows[: count // 4] = rows[0]
    vectors = [[float(np.float32(x)) for x in row] for row in rows]
    odd = [None, [], [NAN] * size, [INF] + [0.0] * (size - 1), [None] + [1.0] * (size - 1), [0.0] * size]
    return vectors + odd


def frame(spark, vectors):
    rows = [(i, v, i) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, id int").repartition(4)


def usable(v, zero):
    return bool(v) and all(x is not None and math.isfinite(x) for x in v) and (zero or any(v))


def all_products(vectors, every, k, zero, scale=None):
    ids = [i for i, v in enumerate(vectors) if usable(v, zero)]
    table = np.array([vectors[i] for i in ids])
    table = np.floor(table * scale) if scale else table
    out = {}
    for place, i in enumerate(ids):
        if i % every == 0:
            scores = np.einsum("ij,ij->i", np.broadcast_to(table[place], table.shape), table)
            out[i] = sorted(((-s, j) for s, j in zip(scores.tolist(), ids) if j != i))[:k]
    return out


def by_query(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r["rank"])):
        assert r["rank"] == len(out.setdefault(r.query_id, [])) + 1
        out[r.query_id].append((-r.score, r.vec_id))
    return out


@pytest.mark.parametrize("count", [3, 900])
def test_top_products_equal_all_products(spark, count):
    vectors = made_up_vectors(count, 8)
    found = top_products(frame(spark, vectors), F.col("vec_id") % 3 == 0)
    assert dict(found.dtypes)["score"] == "bigint"
    assert by_query(found) == all_products(vectors, 3, 5, True, 256)


def test_pruning_loses_nothing_at_any_floor():
    rng = random.Random(1)
    v = np.floor(np.array([x for x in made_up_vectors(300, 6, 2) if usable(x, True)]) * 20)
    q = v[::7]
    scores = q @ v.T
    for _ in range(40):
        floors = np.array([rng.choice([-INF, *row]) for row in scores.tolist()])
        at, to, score = prune_and_verify(q, v, floors)
        assert sorted(zip(at.tolist(), to.tolist(), score.tolist())) == [
            (i, j, scores[i, j]) for i, j in zip(*map(np.ndarray.tolist, np.nonzero(scores >= floors[:, None])))
        ]


@pytest.mark.parametrize("count", [3, 3000])
def test_nearest_neighbours_reach_the_recall(spark, count):
    vectors = made_up_vectors(count, 16)
    expected, found = all_products(vectors, 20, 20, False), by_query(nearest_neighbours(frame(spark, vectors), F.col("vec_id") % 20 == 0))
    assert found.keys() == expected.keys()
    hits = sum(len({round(s, 9) for s, _ in found[i]} & {round(s, 9) for s, _ in best}) for i, best in expected.items())
    assert hits >= 0.9 * sum(len({round(s, 9) for s, _ in best}) for best in expected.values())
    assert found[0] == expected[0]  # a quarter of all vectors are its copies: ties go to the smaller ids
    for i, rows in found.items():
        for score, j in rows:
            assert -score == np.einsum("ij,ij->i", np.array([vectors[i]]), np.array([vectors[j]]))[0]


def test_no_vectors(spark):
    empty = frame(spark, [[1.0, 2.0]]).where("false")
    assert nearest_neighbours(empty, F.col("vec_id") % 20 == 0).collect() == []
    assert top_products(empty, F.col("vec_id") % 50 == 0).collect() == []


def test_every_query_gets_all_its_neighbours_whatever_the_lengths(spark):
    """Long vectors are everyone's nearest, but mostly stand in leaves that a query does not visit."""
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(3000, 8)) * np.exp(rng.normal(size=(3000, 1)))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(df, F.col("vec_id") % 20 == 0, k=20).groupBy("query_id").count().collect()
    assert len(found) == 150 and {r["count"] for r in found} == {20}
