"""Exact search for the largest integer inner products, in buckets of vectors of similar length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from pagetally.llm.vectors import best_products, exact_products, finite_vectors, floors_from_sample, matrix, pack, ranked, sample_vectors

#: Vectors from which each query gets its first floor.
SAMPLE_ROWS = 10_000
#: From this local cosine on, a few coordinates rule out more vectors than lengths do.
COORDINATE_COSINE = 0.8
FOCUS = 4
QUERIES_AT_ONCE = 256


def prune_and_verify(q: np.ndarray, v: np.ndarray, floors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All products of a query block and a bucket that reach their query's floor.

    A query's floor, over its length and the bucket's largest, is the local
    cosine that a vector must reach.  Above 1, the bucket is skipped.  Near 1, a
    vector is ruled out by the query's largest coordinates: each of its own must
    lie in the range that the cosine leaves.  Below, it is ruled out by its
    length.  What remains is multiplied out.
    """
    lengths, reach = np.sqrt((v * v).sum(1)), np.sqrt((q * q).sum(1))
    longest = lengths.max(initial=0.0)
    with np.errstate(divide="ignore", invalid="ignore"):
        needed = np.where(reach > 0, floors / reach, np.where(floors > 0, np.inf, -np.inf)) * (1 - 1e-12) - 1e-9
        cosine = np.where(longest > 0, needed / longest, np.where(needed > 0, np.inf, -np.inf))
        units = np.where(lengths[:, None] > 0, v / lengths[:, None], 0.0)
    found = []
    by_length = np.flatnonzero(cosine < COORDINATE_COSINE)
    if len(by_length):
        long_enough = np.flatnonzero(lengths >= needed[by_length].min())
        at, to = np.nonzero(q[by_length] @ v[long_enough].T >= floors[by_length, None])
        found.append((by_length[at], long_enough[to]))
    for i in np.flatnonzero((cosine >= COORDINATE_COSINE) & (cosine <= 1)):
        direction, left = q[i] / reach[i], np.flatnonzero(lengths >= needed[i])
        for f in np.argsort(-np.abs(direction))[:FOCUS]:
            x, spread = direction[f], np.sqrt((1 - cosine[i] ** 2) * max(0.0, 1 - direction[f] ** 2)) + 1e-9
            high = 1.0 if x >= cosine[i] else cosine[i] * x + spread
            low = -1.0 if -x >= cosine[i] else cosine[i] * x - spread
            left = left[(units[left, f] >= low - 1e-9) & (units[left, f] <= high + 1e-9)]
        found.append((np.full(len(left), i), left))
    at = np.concatenate([x[0] for x in found]) if found else np.empty(0, np.int64)
    to = np.concatenate([x[1] for x in found]) if found else np.empty(0, np.int64)
    score = exact_products(q[at], v[to])
    enough = score >= floors[at]
    return at[enough], to[enough], score[enough]


def top_products(
    df: DataFrame, queries: Column, k: int = 5, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``k`` largest integer inner products of every query row with all other rows, found exactly.

    Components become ``floor(scale * x)``.  Returns ``query_id``, ``rank`` (from
    1), ``vec_id`` and ``score`` (long); equal scores go to the smaller id.
    ``queries`` marks the query rows of ``df``.  Vectors that are null, empty,
    hold a null or non-finite component, or differ from the usual dimension take
    no part; zero vectors do.  Scores are exact below 2**53.

    Vectors are sorted by length into buckets.  A bounded sample gives each query
    a score that its results must reach; query blocks only meet buckets long
    enough for it, and `prune_and_verify` rules out most of the rest.  Buckets are
    dealt to as many lanes as the session has shuffle partitions, and each query
    block goes to every lane, so the comparison uses the whole cluster.
    """
    lanes = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
    vectors = finite_vectors(df, id_column, vector_column).withColumn("vector", whole)
    sample_ids, sample = sample_vectors(vectors, SAMPLE_ROWS)
    same_size = F.size("vector") == sample.shape[1]
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))

    def with_floors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, QUERIES_AT_ONCE):
                part = batch.slice(start, QUERIES_AT_ONCE)
                points = matrix(part.column(1), sample.shape[1])
                floors = floors_from_sample(points, part.column(0).to_numpy(), sample_ids, sample, k)
                yield pa.record_batch([*part.columns, pa.array(floors)], names=["id", "vector", "floor"])

    asked = finite_vectors(df.where(queries), id_column, vector_column).withColumn("vector", whole).where(same_size)
    asked = asked.mapInArrow(with_floors, "id long, vector array<double>, floor double").withColumn("length", length)
    needed = F.when(F.col("length") > 0, F.col("floor") / F.col("length") * (1 - 1e-9) - 1e-6).otherwise(F.lit(float("-inf")))
    questions = pack(asked, F.lit(0), F.col("floor"), needed).select(
        F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"), F.col("ids").alias("query_ids"),
        F.col("vectors").alias("queries"), F.col("extras").alias("floors"), F.col("least").alias("needed"))
    by_length = vectors.where(same_size).withColumn("length", length).repartitionByRange(F.col("length").desc(), "id")
    buckets = pack(by_length.sortWithinPartitions(F.col("length").desc()), F.lit(0), bound=F.col("length"))
    buckets = buckets.withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(lanes)).cast("int"))
    pairs = questions.join(buckets, (questions["lane"] == buckets["lane"]) & (buckets["most"] >= questions["needed"]))
    return ranked(best_products(pairs, k, prune_and_verify), k).withColumn("score", F.col("score").cast("long"))
