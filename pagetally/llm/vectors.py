"""Vectors in packed blocks, and the best inner products between blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

#: Vectors packed into one row.
BLOCK_ROWS = 2048


def finite_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` (long) and ``vector`` (doubles) of the rows that can be searched.

    Left out are vectors that are null, empty, or hold a null or non-finite
    component.
    """
    rows = df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("id").isNotNull() & (F.size("vector") > 0) & usable)


def sample_vectors(vectors: DataFrame, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of the ``rows`` rows with the smallest hashed ids, of the commonest dimension there."""
    taken = vectors.orderBy(F.xxhash64("id"), "id").limit(rows).toArrow()
    ids, lists = taken.column("id").to_numpy(), taken.column("vector").combine_chunks()
    if not len(ids):
        return np.empty(0, np.int64), np.empty((0, 1))
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.chunk(0)
    sizes = lists.value_lengths().to_numpy()
    size = int(np.bincount(sizes).argmax())
    at = np.flatnonzero(sizes == size)
    return ids[at], matrix(lists.take(pa.array(at)), size)


def matrix(lists: pa.ListArray, size: int) -> np.ndarray:
    """The rows of a list column whose lists all have ``size`` doubles."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def pack(rows: DataFrame, key: str | Column, extra: Column | None = None, bound: Column | None = None) -> DataFrame:
    """Packs the ``id``, ``vector`` and an extra double of rows that follow each other with equal keys.

    ``rows`` must lie sorted by ``key`` (a long) within partitions.  Returns
    ``key``; ``ids``, ``vectors`` and ``extras`` as bytes; and ``least`` and ``most``,
    the smallest and largest ``bound`` of the block's rows.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids, vectors, extras, bounds = batch.columns
            keys, bounds = keys.to_numpy(), bounds.to_numpy()
            cuts = np.union1d(np.flatnonzero(keys[1:] != keys[:-1]) + 1, np.arange(0, len(keys), BLOCK_ROWS)).astype(int).tolist()
            for a, b in zip(cuts, [*cuts[1:], len(keys)]):
                at = slice(a, b)
                yield pa.RecordBatch.from_pylist([{
                    "key": int(keys[a]),
                    "ids": ids.to_numpy()[at].tobytes(),
                    "vectors": vectors.slice(a, b - a).flatten().to_numpy().tobytes(),
                    "extras": extras.to_numpy()[at].tobytes(),
                    "least": float(bounds[at].min()),
                    "most": float(bounds[at].max()),
                }])

    key = F.col(key) if isinstance(key, str) else key
    extra, bound = (F.lit(0.0) if column is None else column.cast("double") for column in (extra, bound))
    columns = rows.select(key.cast("long").alias("key"), "id", "vector", extra.alias("extra"), bound.alias("bound"))
    return columns.mapInArrow(build, "key long, ids binary, vectors binary, extras binary, least double, most double")


def best_products(
    pairs: DataFrame, k: int, compare: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]
) -> DataFrame:
    """``query_id``, ``vec_id`` and ``score``: each query's ``k`` best partners in each pair of blocks.

    ``pairs`` has ``query_ids``, ``queries``, ``floors`` and ``ids``, ``vectors`` of
    `pack`.  ``compare(queries, vectors, floors)`` returns places of queries,
    places of vectors and scores for all products that reach the query's floor.
    A query is never its own partner.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                query_ids, queries, floors, ids, vectors = (c[row].as_buffer() for c in batch.columns)
                query_ids, ids, floors = np.frombuffer(query_ids, np.int64), np.frombuffer(ids, np.int64), np.frombuffer(floors)
                q = np.frombuffer(queries).reshape(len(query_ids), -1)
                v = np.frombuffer(vectors).reshape(len(ids), -1)
                at, to, score = compare(q, v, floors)
                other = query_ids[at] != ids[to]
                at, to, score = at[other], to[other], score[other]
                order = np.lexsort((ids[to], -score, at))
                at, to, score = at[order], to[order], score[order]
                rank = np.arange(len(at)) - np.searchsorted(at, at)
                at, to, score = at[rank < k], to[rank < k], score[rank < k]
                yield pa.record_batch([pa.array(query_ids[at]), pa.array(ids[to]), pa.array(score)], names=["query_id", "vec_id", "score"])

    return pairs.select("query_ids", "queries", "floors", "ids", "vectors").mapInArrow(search, "query_id long, vec_id long, score double")


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query with their ``rank`` from 1; equal scores go to the smaller ``vec_id``."""
    best_first = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    rows = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return rows.select("query_id", "rank", "vec_id", "score")


def exact_products(q: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Row-wise inner products; equal rows give equal results, whatever rows stand next to them."""
    return np.einsum("ij,ij->i", q, v)


def floors_from_sample(
    queries: np.ndarray, ids: np.ndarray, sample_ids: np.ndarray, sample: np.ndarray, k: int, met: np.ndarray | None = None
) -> np.ndarray:
    """A score that each query's ``k``-th best partner reaches for certain: that of its ``k``-th best in the sample.

    ``met`` tells which vectors of the sample (columns) each query (rows) will meet; all, if not given.
    """
    if len(sample_ids) <= k:
        return np.full(len(queries), -np.inf)
    scores = queries @ sample.T
    scores[ids[:, None] == sample_ids[None, :]] = -np.inf
    if met is not None:
        scores[~met] = -np.inf
    kth = np.partition(scores, -k, axis=1)[:, -k]
    return kth - 1e-9 * np.maximum(1, np.abs(kth))
