"""Dealing documents into shards of nearly equal bytes."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heapreplace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from pagetally.llm.scratch import written

#: Groups that one task differences together; each such batch sends one set of shard sums to the driver.
GROUPS_AT_ONCE = 100_000


def difference(partitions: np.ndarray) -> np.ndarray:
    """Combines partial partitions by Karmarkar-Karp differencing.

    ``partitions`` has a row for each partial partition: the sums of its parts.
    The two with the largest spread are combined again and again, the largest
    part of one with the smallest of the other, until one is left.  Returns, for
    each partial partition, the final part in which each of its parts ends up.
    """
    count, parts = partitions.shape
    order = np.argsort(partitions, axis=1, kind="stable")
    sums = [row[o] - row[o[0]] for row, o in zip(partitions, order)]  # ascending, as excess over the smallest
    heap = [(-int(s[-1]), i) for i, s in enumerate(sums)]
    heapify(heap)
    joined: list[tuple[int, int, np.ndarray]] = []
    while len(heap) > 1:
        _, a = heappop(heap)
        _, b = heap[0]
        both = sums[a] + sums[b][::-1]
        order_now = np.argsort(both, kind="stable")
        both = both[order_now]
        joined.append((a, b, order_now))
        sums[a] = both - both[0]
        sums[b] = None
        heapreplace(heap, (-int(sums[a][-1]), a))
    # Undo the steps: where each node's parts, in ascending order, end up.
    at = {heap[0][1]: np.arange(parts)} if heap else {}
    for a, b, order_now in reversed(joined):
        place = np.empty(parts, np.int64)
        place[order_now] = at[a]
        at[a], at[b] = place, place[::-1]
    out = np.empty((count, parts), np.int64)
    for i in range(count):
        out[i, order[i]] = at[i]
    return out


def difference_items(sizes: np.ndarray, parts: int) -> np.ndarray:
    """The part of each indivisible item, by Karmarkar-Karp differencing."""
    if parts == 1 or not len(sizes):
        return np.zeros(len(sizes), np.int64)
    partitions = np.zeros((len(sizes), parts), np.int64)
    partitions[:, -1] = sizes
    return difference(partitions)[:, -1]


def balance_groups(groups: DataFrame, shards: int) -> DataFrame:
    """``groups`` with ``shard``: near-equal sums of ``bytes``, no group divided.

    Each task differences its own groups into one partial partition of all
    shards.  These are then differenced with each other; the driver sees only
    their sums, one row for every `GROUPS_AT_ONCE` groups.
    """

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in gathered(batches, GROUPS_AT_ONCE):
            yield batch.assign(part=difference_items(batch["bytes"].to_numpy(np.int64), shards), batch=batch["id"].iloc[0])

    rows = groups.withColumn("id", F.monotonically_increasing_id())
    schema = rows.withColumns({"part": F.lit(0).cast("long"), "batch": F.lit(0).cast("long")}).schema
    dealt = written(rows.mapInPandas(deal, schema), "groups")
    sums = dealt.groupBy("batch", "part").agg(F.sum("bytes").alias("bytes")).toPandas()
    table = sums.pivot(index="batch", columns="part", values="bytes").reindex(columns=range(shards)).fillna(0)
    final = difference(table.to_numpy(np.int64)) if len(table) else np.zeros((0, shards), np.int64)
    places = pd.DataFrame({"batch": np.repeat(table.index.to_numpy(np.int64), shards),
                           "part": np.tile(np.arange(shards), len(table)), "shard": final.ravel()})
    places = dealt.sparkSession.createDataFrame(places, "batch long, part long, shard int")
    return dealt.join(places, ["batch", "part"]).drop("batch", "part", "id")


def gathered(batches: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    """The same rows in frames of at least ``rows``, but for the last."""
    waiting: list[pd.DataFrame] = []
    for batch in batches:
        if len(batch):
            waiting.append(batch)
        if sum(map(len, waiting)) >= rows:
            yield pd.concat(waiting, ignore_index=True)
            waiting = []
    if waiting:
        yield pd.concat(waiting, ignore_index=True)


def number_in_shards(rows: DataFrame, order: Column, stretches: int = 1024) -> DataFrame:
    """``rows`` with ``slot``: a number from 0 without gaps within each ``shard``.

    Rows are counted per stretch of hashed keys first, so that no task holds a
    whole shard.
    """
    rows = rows.withColumn("stretch", F.pmod(F.xxhash64(order), F.lit(stretches)))
    counts = rows.groupBy("shard", "stretch").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "stretch", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "stretch").orderBy(order)) - 1
    return rows.withColumn("within", within).join(starts, ["shard", "stretch"]).withColumn(
        "slot", F.col("start") + F.col("within")).drop("stretch", "within", "start")


def shard_documents(docs: DataFrame, shards: int = 40, overhead: int = 16) -> DataFrame:
    """Deals documents into shards of nearly equal bytes, equal texts together.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus ``overhead``),
    ``text_crc32``, ``shard`` and ``slot`` (from 0 within the shard).  A null
    text is stored like an empty one and shares its shard.  Texts travel as
    checksums; a group of copies is summed before its rows meet.
    """
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + overhead
    rows = written(
        docs.select("doc_id", size.alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("hash")),
        "sizes",
    )
    group = ["hash", "text_crc32", "size"]
    groups = rows.groupBy(*group).agg(F.sum("size").alias("bytes"))
    placed = rows.join(balance_groups(groups, shards).drop("bytes"), group)
    return number_in_shards(placed, F.col("doc_id")).select("doc_id", "size", "text_crc32", "shard", "slot")
