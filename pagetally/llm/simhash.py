"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from xxhash import xxh64_intdigest

from pagetally.llm.components import connected_components
from pagetally.llm.scratch import written
from pagetally.llm.words import lower_words

SEED = 42
BITS = 64
#: Every second bit, from the lowest.
LOW_BITS = 0x5555555555555555
#: Each eighth bit: adding hashes under this mask counts eight bits at once in eight bytes.
BYTE_LANES = np.uint64(0x0101010101010101)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles: a bit is 1 if set in over half of their 64-bit hashes.

    Repeated shingles count each time.  A text with fewer words is one shingle;
    one without words, or null, has fingerprint 0.
    """
    words = lower_words(text)
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle_words + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[: n - 1]]).tolist()
    stops = (ends[-n:] - 1).tolist()
    hashes = np.fromiter([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, stops)], np.uint64, n)
    ones = np.empty(BITS, np.int64)
    blocks = np.arange(0, n, 255)  # a byte counts to 255
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & BYTE_LANES, blocks)
        ones[bit::8] = lanes.astype("<u8").view(np.uint8).reshape(-1, 8).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed long with the fingerprint's bits) of each whole text."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), shingle_words) for text in batch.column(1)], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(compute, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def segment_counts(fingerprint: Column) -> Column:
    """The fingerprint's embedding: the number of ones in each of its 32 two-bit segments.

    Each count is written in unary (0, 1, 2 as 00, 01, 11), so the Manhattan
    distance of two embeddings is the number of bits in which they differ.  It
    is never more than the number of differing fingerprint bits.
    """
    low = fingerprint.bitwiseAND(F.lit(LOW_BITS))
    high = F.shiftrightunsigned(fingerprint, 1).bitwiseAND(F.lit(LOW_BITS))
    return F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseOR(high))


def grid_cells(counts: Column, max_distance: int) -> Column:
    """The grid cells of an embedding; embeddings within Manhattan distance ``max_distance`` share at least one.

    The grid has ``2 * max_distance`` axes (at most 32), each the counts of some
    neighbouring segments.  Within that distance, at most ``max_distance`` axes
    differ, so the others agree: there is one cell for each choice of them.
    """
    axes = np.array_split(np.arange(32), min(32, max(2, 2 * max_distance)))
    masks = [sum(3 << 2 * int(segment) for segment in axis) for axis in axes]
    choices = combinations(masks, len(masks) - max_distance) if max_distance else [masks]
    signed = [int(np.uint64(sum(choice)).view(np.int64)) for choice in choices]
    return F.array(*[F.xxhash64(counts.bitwiseAND(F.lit(mask)), F.lit(i)) for i, mask in enumerate(signed)])


def links_in_cell(values: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Enough links among one cell's fingerprints to join all that are linked there, never all pairs.

    A walk from each fingerprint takes those near it out of the rest, so a dense
    group of near copies is used up in a few steps.
    """
    links, rest = [], values
    while len(rest):
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            value = front.pop()
            near = np.bitwise_count(rest ^ value) <= max_distance
            links += [(value, other) for other in rest[near]]
            front += list(rest[near])
            rest = rest[~near]
    return links


def cell_links(cell: np.ndarray, value: np.ndarray, max_distance: int) -> np.ndarray:
    """Links, as pairs of signed longs, within each cell of a sorted column of cells."""
    starts = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]])) if len(cell) else np.empty(0, np.int64)
    sizes = np.diff(np.append(starts, len(cell)))
    two = starts[sizes == 2]
    two = two[np.bitwise_count(value[two] ^ value[two + 1]) <= max_distance]
    links = [np.stack([value[two], value[two + 1]], 1)]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
        if found := links_in_cell(value[start : start + size], max_distance):
            links.append(np.array(found, np.uint64))
    return np.sort(np.concatenate(links).view(np.int64), axis=1)


def fingerprint_links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints at most ``max_distance`` bits apart, directly or by way of others.

    A range join on the grid of segment counts: fingerprints meet in the cells
    that they share and are then compared bit by bit.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, value = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                cell = np.concatenate([cell, batch.column(0).to_numpy()])
                value = np.concatenate([value, batch.column(1).to_numpy()])
            if not len(cell):
                continue
            # The last cell may go on in the next batch.
            done = len(cell) if batch is None else int(np.searchsorted(cell, cell[-1]))
            found = cell_links(cell[:done], value[:done].view(np.uint64), max_distance)
            cell, value = cell[done:], value[done:]
            yield pa.record_batch([pa.array(found[:, 0].copy()), pa.array(found[:, 1].copy())], names=["a", "b"])

    # A few tasks could hold all fingerprints, but each of these makes many cells.  The key differs from
    # that of the rows' own grouping, which Spark would otherwise keep and merge into few tasks.
    tasks = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = distinct.repartition(tasks, F.xxhash64("fingerprint"))
    cells = spread.select(F.explode(grid_cells(segment_counts(F.col("fingerprint")), max_distance)).alias("cell"), "fingerprint")
    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every document.

    Documents are linked if their fingerprints differ in at most
    ``max_distance`` bits; ``component_id`` is the smallest ``doc_id`` that a
    document reaches over links.  Texts that are null, empty or blank have
    fingerprint 0 and are linked like any other.  Rows that repeat a ``doc_id``
    each stay.  Equal fingerprints are merged before any comparison, so a group
    of copies costs no more than one document.
    """
    rows = written(fingerprints(docs, shingle_words), "fingerprints")
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = connected_components(fingerprint_links(distinct, max_distance))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    rooted = written(rooted, "roots")
    components = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    by_fingerprint = rooted.join(components, "root").select("fingerprint", "component_id")
    return rows.join(by_fingerprint, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_each(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``docs`` with one row of each component of near copies: the one with the smallest ``doc_id``.

    A row without an id stays only if no near copy has one.  Of rows that repeat an
    id, or have none, one is kept for each component.
    """
    rows = written(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered")
    by_id = F.struct(F.col("doc.doc_id").isNull().alias("missing"), F.col("doc.doc_id").alias("id"), "row")
    found = near_duplicates(rows.select(by_id.alias("doc_id"), "doc.text"), shingle_words, max_distance)
    first = found.where("doc_id = component_id").select("doc_id.row")
    return rows.join(first, "row", "left_semi").select("doc.*")
