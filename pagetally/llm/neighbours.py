"""Approximate nearest neighbours by a hierarchical k-means tree."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from pagetally.llm.vectors import best_products, exact_products, finite_vectors, floors_from_sample, matrix, pack, ranked, sample_vectors

#: Vectors that the tree is fitted on: those with the smallest hashed ids.  Every vector is indexed.
SAMPLE_ROWS = 10_000
BRANCHES, LEAF_ROWS, ROUNDS = 8, 200, 8
#: Sampled queries that set how many leaves to visit, and the recall they must reach.
CALIBRATION_QUERIES, TARGET_RECALL = 400, 0.97
#: Vectors of one leaf that a task searches together; fuller leaves are dealt into lanes.
LANE_ROWS = 32_768
QUERIES_AT_ONCE = 256


def k_means(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """The cluster of each point after a few rounds of k-means."""
    centres = points[rng.choice(len(points), k, replace=False)]
    for _ in range(ROUNDS):
        label = nearest_centre(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, label, points)
        counts = np.bincount(label, minlength=k)[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return nearest_centre(points, centres)


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(1) - 2 * (points @ centres.T), axis=1)


class Tree:
    """A tree of k-means centres: ``centres[i]`` is node i's, ``children[i]`` its nodes; leaves have none."""

    def __init__(self, points: np.ndarray, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.children: list[list[int]] = [[]]
        centres = [points.mean(0) if len(points) else np.zeros(points.shape[1])]
        waiting = [(0, np.arange(len(points)))]
        while waiting:
            node, members = waiting.pop()
            if len(members) <= LEAF_ROWS:
                continue
            label = k_means(points[members], BRANCHES, rng)
            groups = [members[label == c] for c in np.unique(label)]
            if len(groups) < 2:  # equal points
                continue
            for group in groups:
                self.children[node].append(len(centres))
                waiting.append((len(centres), group))
                centres.append(points[group].mean(0))
                self.children.append([])
        self.centres = np.array(centres)
        leaves = [i for i, below in enumerate(self.children) if not below]
        self.leaf_of = {node: leaf for leaf, node in enumerate(leaves)}
        self.leaves = len(leaves)

    def leaf(self, points: np.ndarray) -> np.ndarray:
        """The leaf of each point, by the nearest centre at every level."""
        node, inner = np.zeros(len(points), np.int64), [i for i, below in enumerate(self.children) if below]
        for parent in inner:  # parents stand before their children
            at = np.flatnonzero(node == parent)
            if len(at):
                below = np.array(self.children[parent])
                node[at] = below[nearest_centre(points[at], self.centres[below])]
        return np.array([self.leaf_of[n] for n in node.tolist()], np.int64)

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """Leaves from the most promising on: the queue always goes on with the centre of the largest product."""
        promise = (self.centres @ query).tolist()
        queue = [(-promise[0], 0)]
        while queue:
            _, node = heappop(queue)
            if not self.children[node]:
                yield self.leaf_of[node]
            for child in self.children[node]:
                heappush(queue, (-promise[child], child))


def calibrate(tree: Tree, ids: np.ndarray, points: np.ndarray, k: int) -> int:
    """Leaves to visit so that sampled queries find `TARGET_RECALL` of their true neighbours in the sample.

    Starts from one leaf and widens until the recall is reached.  In the whole
    table neighbours are nearer than in the sample, so they are no harder to find.
    """
    queries = points[:CALIBRATION_QUERIES]
    if len(points) <= k + 1:
        return tree.leaves
    scores = queries @ points.T
    scores[np.arange(len(queries)), np.arange(len(queries))] = -np.inf
    best = np.argpartition(-scores, k, axis=1)[:, :k]
    leaf, found = tree.leaf(points), np.zeros(tree.leaves + 1)
    for query, neighbours in zip(queries, best):
        order = np.empty(tree.leaves, np.int64)
        order[list(tree.visits(query))] = np.arange(tree.leaves)
        np.add.at(found, order[leaf[neighbours]] + 1, 1)
    recall = np.cumsum(found) / found.sum()
    return int(np.argmax(recall >= TARGET_RECALL))


def leaves_to_visit(tree: Tree, query: np.ndarray, visits: int, in_leaf: np.ndarray, k: int) -> list[int]:
    """The first ``visits`` leaves, and more until they hold ``k`` vectors of the sample besides the query."""
    leaves, held = [], 0
    for leaf in tree.visits(query):
        if len(leaves) >= visits and held > k:
            break
        leaves.append(leaf)
        held += int(in_leaf[leaf])
    return leaves


def reach_floor(q: np.ndarray, v: np.ndarray, floors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All products between two blocks that reach their query's floor."""
    at, to = np.nonzero(q @ v.T >= floors[:, None])
    return at, to, exact_products(q[at], v[to])


def nearest_neighbours(
    df: DataFrame, queries: Column, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``k`` largest inner products found for every query row, over all other rows.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal scores
    go to the smaller id.  ``queries`` marks the query rows of ``df``.  Vectors
    that are null, empty, zero, hold a null or non-finite component, or differ
    from the usual dimension take no part.

    Every vector is put into the leaf of a k-means tree.  A query visits the
    leaves in best-bin-first order, as many as the calibration asks for.  The
    tree is fitted on at most `SAMPLE_ROWS` vectors, so it can be sent to every
    task.  The sample's vectors in the visited leaves also give each query a floor
    that its results must reach, so a leaf reports only vectors that can matter
    and every query still gets ``k``.  A leaf that holds a
    third of all vectors is dealt into lanes.
    """
    not_zero = F.exists("vector", lambda x: x != 0)
    vectors = finite_vectors(df, id_column, vector_column).where(not_zero)
    sample_ids, sample = sample_vectors(vectors, SAMPLE_ROWS)
    tree, size = Tree(sample), sample.shape[1]
    visits = calibrate(tree, sample_ids, sample, k)
    sample_leaf = tree.leaf(sample)
    in_leaf = np.bincount(sample_leaf, minlength=tree.leaves)
    vectors = vectors.where(F.size("vector") == size)

    def to_leaf(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = tree.leaf(matrix(batch.column(1), size))
            yield pa.record_batch([pa.array(leaf), batch.column(0), batch.column(1)], names=["leaf", "id", "vector"])

    def to_visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, ids = matrix(batch.column(1), size), batch.column(0).to_numpy()
            for start in range(0, len(ids), QUERIES_AT_ONCE):
                at = range(start, min(start + QUERIES_AT_ONCE, len(ids)))
                leaves = [leaves_to_visit(tree, points[i], visits, in_leaf, k) for i in at]
                visited = np.zeros((len(at), tree.leaves), bool)
                for row, found in enumerate(leaves):
                    visited[row, found] = True
                floors = floors_from_sample(points[at], ids[at], sample_ids, sample, k, visited[:, sample_leaf])
                rows = pa.array(np.repeat(list(at), [len(x) for x in leaves]))
                yield pa.record_batch(
                    [pa.array(np.concatenate(leaves).astype(np.int64)), batch.column(0).take(rows), batch.column(1).take(rows), pa.array(np.repeat(floors, [len(x) for x in leaves]))],
                    names=["leaf", "id", "vector", "floor"],
                )

    placed = vectors.mapInArrow(to_leaf, "leaf long, id long, vector array<double>")
    counts = {r["leaf"]: r["count"] for r in placed.groupBy("leaf").count().collect()}
    lanes = F.array(*[F.lit(-(-counts.get(leaf, 0) // LANE_ROWS)) for leaf in range(tree.leaves)])
    lane_count = F.element_at(lanes, (F.col("leaf") + 1).cast("int"))
    key = lambda lane: F.col("leaf") * F.lit(1 << 32) + lane
    dealt = placed.withColumn("key", key(F.pmod(F.xxhash64("id"), lane_count)))
    asked = finite_vectors(df.where(queries), id_column, vector_column).where(not_zero & (F.size("vector") == size))
    asked = asked.mapInArrow(to_visits, "leaf long, id long, vector array<double>, floor double")
    asked = asked.where(lane_count > 0).withColumn("lane", F.explode(F.sequence(F.lit(0), lane_count - 1))).withColumn("key", key(F.col("lane")))
    blocks = pack(dealt.repartition("key").sortWithinPartitions("key"), "key")
    questions = pack(asked.repartition("key").sortWithinPartitions("key"), "key", F.col("floor")).select(
        "key", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), F.col("extras").alias("floors"))
    return ranked(best_products(questions.join(blocks, "key"), k, reach_floor), k)
