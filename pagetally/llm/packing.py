"""Packing documents into training sequences of a fixed length, best fit first."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from pagetally.llm.scratch import written
from pagetally.llm.tokens import encoded_rows, filled_texts

#: Lengths and ranks share one sortable key: length * RANKS + rank.
RANKS = 1 << 45


class OpenBins:
    """Open bins by remaining capacity, with a segment tree that finds the tightest fit.

    A tree node is true if any capacity below it has an open bin, so the
    smallest capacity of at least a given length is found in logarithmic time.
    Bins of equal remaining capacity are kept as runs ``(first bin, count)``.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.any = bytearray(2 * self.leaves)
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(self.leaves)]

    def _mark(self, remaining: int) -> None:
        node = remaining + self.leaves
        self.any[node] = bool(self.runs[remaining])
        while node > 1:
            node //= 2
            self.any[node] = self.any[2 * node] | self.any[2 * node + 1]

    def add(self, remaining: int, first: int, count: int) -> None:
        if remaining > 0 and count > 0:
            self.runs[remaining].append((first, count))
            self._mark(remaining)

    def take(self, remaining: int) -> tuple[int, int]:
        run = self.runs[remaining].pop()
        self._mark(remaining)
        return run

    def tightest(self, length: int) -> int | None:
        """The smallest remaining capacity of at least ``length`` that an open bin has."""
        node = length + self.leaves
        while not self.any[node]:
            while node & 1:  # up, until there is a right neighbour
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.any[2 * node])
        return node - self.leaves


class Plan(NamedTuple):
    """Where the items of each length go: one entry for each stretch of equal items and bins.

    The items ``key``, ``key + 1``, ... fill bin ``first`` from ``offset`` on,
    ``per_bin`` of them, then the next bin, and so on.
    """

    key: np.ndarray
    first: np.ndarray
    per_bin: np.ndarray
    offset: np.ndarray

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bin and offset of the items with these lengths and ranks within their length."""
        key = length * RANKS + rank
        at = np.searchsorted(self.key, key, "right") - 1
        bins, within = np.divmod(key - self.key[at], self.per_bin[at])
        return self.first[at] + bins, self.offset[at] + within * length


def plan_best_fit(counts: dict[int, int], capacity: int) -> Plan:
    """Best-fit decreasing over all items, of which there are ``counts[length]`` of each length.

    The longest items go first, each into the open bin with the least room that
    still holds it.  Items of one length are alike, so those that would meet
    equal bins one after another are placed in one step: the result is that of
    placing each item by itself, while time and memory depend on the capacity
    and not on the number of items.
    """
    bins, opened, steps = OpenBins(capacity), 0, []
    for length in sorted(counts, reverse=True):
        placed = 0
        while (left := counts[length] - placed) > 0:
            room = bins.tightest(length)
            if room is None:
                room, per_bin = capacity, capacity // length
                first, count = opened, -(-left // per_bin)
                opened += count
            else:
                per_bin = room // length
                first, count = bins.take(room)
            used = min(count, -(-left // per_bin))
            items = min(left, used * per_bin)
            steps.append((length * RANKS + placed, first, per_bin, capacity - room))
            bins.add(room, first + used, count - used)
            full, rest = divmod(items, per_bin)
            bins.add(room - per_bin * length, first, full)
            bins.add(room - rest * length, first + full, 1 if rest else 0)
            placed += items
    return Plan(*np.array(sorted(steps), np.int64).reshape(-1, 4).T)


def pack_best_fit(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: as few sequences of ``capacity`` as best fit needs.

    ``pieces`` has a ``length``; all its other columns are kept, and columns
    named ``sequence_id`` or ``offset`` are replaced.  A piece with a length
    that is null, below 1 or above the capacity fits nowhere and gets nulls.
    Sequence ids are any numbers; offsets within a sequence leave no gap.

    The driver sees one count for each length.  Items are numbered within their
    length from per-partition counts, so a length that a third of the pieces
    share is still numbered by many tasks.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    fits = F.col("length").between(1, capacity)
    numbered = written(
        pieces.select(F.struct(*kept).alias("piece"), F.when(fits, F.col("length").cast("long")).alias("length"),
                      F.monotonically_increasing_id().alias("id")),
        "pieces",
    ).withColumn("part", F.shiftright("id", 33))
    per_part = numbered.where("length is not null").groupBy("length", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_best_fit(counts, capacity)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = length.notna().to_numpy()
        out = {name: pd.array(np.zeros(len(at)), "Int64") for name in ("sequence_id", "offset")}
        if at.any():
            found = plan.place(length[at].to_numpy(np.int64), rank[at].to_numpy(np.int64))
            for column, values in zip(out.values(), found):
                column[at] = values
        for column in out.values():
            column[~at] = pd.NA
        return pd.DataFrame(out)

    ranked = numbered.withColumn(
        "rank", F.row_number().over(Window.partitionBy("length", "part").orderBy("id")) - 1
    ).join(before, ["length", "part"], "left")
    placed = ranked.withColumn("place", place("length", F.col("rank") + F.col("before")))
    return placed.select("piece.*", "place.sequence_id", "place.offset")


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int | None = 0) -> DataFrame:
    """The token ids of whole documents in pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids before it in its
    document), ``length`` and ``tokens`` (little-endian unsigned 32-bit ids).
    Only documents longer than the capacity are cut, into full pieces but for
    the first, which may be shorter.  A null text counts as empty and still has
    its end id.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, found in encoded_rows(batches, tokenizer_path, end_id):
            rows = []
            for i, tokens in enumerate(found):
                n = len(tokens) // 4
                first = (n - 1) % capacity + 1 if n else 0
                for piece, end in enumerate(range(first, n + 1, capacity)):
                    start = max(0, end - capacity) if piece else 0
                    rows.append((i, piece, start, end - start, tokens[4 * start : 4 * end]))
            at, piece, start, length, tokens = zip(*rows) if rows else [()] * 5
            ids = doc_ids.take(pa.array(at, pa.int64()))
            yield pa.record_batch(
                [ids, pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(tokens, pa.binary())],
                names=["doc_id", "piece", "start", "length", "tokens"],
            )

    texts = filled_texts(docs)
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, tokens binary")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int | None = 0) -> DataFrame:
    """Packs whole documents into sequences and says where each piece stands.

    The columns of `cut_documents`, with ``ids_crc32`` (the checksum of the
    piece's ids) in place of the ids, and those of `pack_best_fit`.
    """
    pieces = cut_documents(docs, tokenizer_path, capacity, end_id)
    return pack_best_fit(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"), capacity)


def build_sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id`` and ``tokens``: the ids of each sequence, from pieces with ``tokens`` that `pack_best_fit` placed."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "tokens")))
    return packed.where("sequence_id is not null").groupBy("sequence_id").agg(pieces.alias("pieces")).select(
        "sequence_id", F.expr("aggregate(pieces, cast('' as binary), (a, x) -> concat(a, x.tokens))").alias("tokens")
    )
