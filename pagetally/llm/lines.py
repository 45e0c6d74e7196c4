"""Dropping lines whose template recurs across documents.

A line's leaf in the template tree is its number of words and its first `LEADING`
words.  There it is compared with other lines word by word: lines are alike if most
of their words are equal, and the words that differ are the template's variable
fields.  Words that hold a digit are always variable; they never count as equal, so
lines of figures are alike only if they are the same.

In a leaf with many lines, only those are compared that share a stretch of words.
Lines that are alike differ in few words, so a line is cut into more stretches than
these can touch: no pair is missed, and lines that are all different cost little.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from pagetally.llm.hashing import chunks, hash_words, mix, multipliers, places_within
from pagetally.llm.scratch import written

LEADING = 2
#: Lines are alike if so much of their words without digits, and at least half of all and two words, are equal.
EQUAL_SHARE, EQUAL_WORDS = 0.6, 2
#: A template, a line with all that are like it, recurs if its words in documents besides the first of that line add up to this number.
REPEATED_WORDS = 10
#: A leaf with more lines is compared by stretches of words, and one with more than the second number also by many tasks.
SMALL_LEAF, LARGE_LEAF = 32, 100_000
DIGITS = np.zeros(256, np.uint8)
DIGITS[0x30:0x3A] = 1


class Lines(NamedTuple):
    """The words of some lines."""

    ids: np.ndarray  # of each line; 0 without words
    ends: np.ndarray  # for each line, the number of words up to its end
    hashes: np.ndarray  # of all words, each made to depend on its place
    fixed: np.ndarray  # whether a word holds no digit


def parse_lines(lines: pa.Array) -> Lines:
    words = hash_words(lines)
    counts, within = np.diff(words.ends, prepend=0), places_within(words.ends)
    filled, own = np.flatnonzero(counts), np.zeros(len(lines), np.uint64)
    if not len(filled):
        return Lines(own, words.ends, words.hashes, np.zeros(0, bool))
    hashes = words.hashes * multipliers(within)
    own[filled] = mix(np.add.reduceat(hashes, (words.ends - counts)[filled]) + counts[filled].astype(np.uint64))
    return Lines(own, words.ends, hashes, np.bitwise_or.reduceat(DIGITS[words.data], words.places) == 0)


def leaves(lines: Lines) -> np.ndarray:
    """The leaf of each line.  Lines with too few fixed words get one of their own, where they meet only their equals."""
    counts = np.diff(lines.ends, prepend=0)
    fixed = np.concatenate([[0], np.cumsum(lines.fixed)])
    starts = lines.ends - counts
    known = fixed[lines.ends] - fixed[starts]
    open_ = np.flatnonzero((counts > LEADING) & (known >= EQUAL_WORDS) & (2 * known >= counts))
    # The two leading words of open lines; a variable one is the same in all.
    words = np.where(lines.fixed, lines.hashes, np.uint64(1))
    leaf = lines.ids.copy()
    leaf[open_] = mix(words[starts[open_]] + words[starts[open_] + 1] + counts[open_].astype(np.uint64))
    return leaf


def stretches(n: np.ndarray) -> np.ndarray:
    """Into how many stretches lines of ``n`` words are cut: one more than the words in which two that are alike may differ."""
    return np.where(n > LEADING + 1, (n * (1 - EQUAL_SHARE) + 1e-9).astype(np.int64) + 1, 1)


def by_stretch(place: np.ndarray, codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places where lines of the same leaves share a stretch of words, and the row that stands in each."""
    counts = np.diff(ends, prepend=0)
    values = mix(codes.astype(np.uint64) + np.uint64(1)) * multipliers(places_within(ends))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(values)])
    cuts = stretches(counts)
    rows, nth = np.repeat(np.arange(len(place)), cuts), places_within(np.cumsum(cuts))
    first, rest = (ends - counts + LEADING)[rows], (counts - LEADING)[rows]
    a, b = (first + rest * i // cuts[rows] for i in (nth, nth + 1))
    return mix(place.view(np.uint64)[rows] + mix(sums[b] - sums[a] + nth.astype(np.uint64))), rows


class Compared(NamedTuple):
    """Rows of some places, and where each is compared with others.  Both are in order of place and document."""

    doc: np.ndarray
    line: np.ndarray
    counts: np.ndarray  # words of each row
    ends: np.ndarray
    codes: np.ndarray  # of all words
    at: np.ndarray  # the places, those of many rows cut into one for each stretch of words
    row: np.ndarray  # the row that stands in each

    def alike(self, rows: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Whether each row's line is like the other's.  Both have the same number of words."""
        n = self.counts[rows]
        upto = np.cumsum(n)
        one, other = codes_of(self, rows), codes_of(self, others)
        equal = np.add.reduceat((one == other) & (one > 0), upto - n, dtype=np.int64)
        either = np.add.reduceat((one > 0) | (other > 0), upto - n, dtype=np.int64)
        return (equal >= EQUAL_SHARE * either) & (equal >= EQUAL_WORDS) & (2 * equal >= n) | (self.line[rows] == self.line[others])


def codes_of(lines: Compared, rows: np.ndarray) -> np.ndarray:
    n = lines.counts[rows]
    return lines.codes[np.repeat((lines.ends - lines.counts)[rows], n) + places_within(np.cumsum(n))]


def compared(place: np.ndarray, doc: np.ndarray, line: np.ndarray, words: pa.Array) -> Compared:
    ends = np.cumsum(pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64))
    rows = Compared(doc, line, np.diff(ends, prepend=0), ends, np.frombuffer(b"".join(words.to_pylist()), np.uint8),
                    place.view(np.uint64), np.arange(len(place)))
    sizes = np.diff(np.flatnonzero(first_of_each(rows.at)), append=len(place))
    many = np.flatnonzero(np.repeat(sizes > SMALL_LEAF, sizes))
    if not len(many):
        return rows
    shared, of = by_stretch(place[many], codes_of(rows, many), np.cumsum(rows.counts[many]))
    order = np.lexsort((of, shared))
    few = np.flatnonzero(np.repeat(sizes <= SMALL_LEAF, sizes))
    return rows._replace(at=np.concatenate([rows.at[few], shared[order]]), row=np.concatenate([few, many[of[order]]]))


def first_of_each(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    return np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]


def documents_alike(
    place: np.ndarray, doc: np.ndarray, line: np.ndarray, words: pa.Array, asked: np.ndarray, repeated_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """For the rows asked for, rows in other documents that are like them: one for each document, and no more than make a template recur.

    Each row asked for in turn meets the one after it, the second after it and so
    on, and after the last of its place the first.
    """
    rows = compared(place, doc, line, words)
    starts = np.flatnonzero(first_of_each(rows.at))
    sizes = np.diff(starts, append=len(rows.at))
    start, size = np.repeat(starts, sizes), np.repeat(sizes, sizes)
    left = np.flatnonzero(asked[rows.row] & (size > 1))
    last, missing = rows.row[left], repeated_words - np.zeros(len(left), np.int64)
    found, others, step = [np.empty(0, np.int64)], [np.empty(0, np.int64)], 1
    while len(left):
        own, other = rows.row[left], rows.row[start[left] + (left - start[left] + step) % size[left]]
        # Documents stand together, so one that was counted can only be the last.
        new = np.flatnonzero((doc[other] != doc[own]) & (doc[other] != doc[last]))
        new = new[rows.alike(own[new], other[new])]
        found.append(own[new])
        others.append(other[new])
        last[new] = other[new]
        missing[new] -= rows.counts[own[new]]
        step += 1
        kept = (missing > 0) & (step < size[left])
        left, last, missing = left[kept], last[kept], missing[kept]
    return np.concatenate(found), np.concatenate(others)


def recurring_in_places(
    place: np.ndarray, doc: np.ndarray, line: np.ndarray, words: pa.Array, repeated_words: int, recurs: np.ndarray | bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose line recurs, and for each the row of the first line that is like it and whose template recurs.

    A line of ``repeated_words`` words recurs with any that is like it; ``recurs``
    tells which shorter ones do.  Rows are in order of their place and document.
    Each is compared with those before it in turn, in all places at once.
    """
    rows = compared(place, doc, line, words)
    leads = ((rows.counts >= repeated_words) | recurs)[rows.row]
    # For each place in the order, the next one at or after it whose row leads.
    following = np.append(np.where(leads, np.arange(len(leads)), len(leads)), len(leads))
    following = np.minimum.accumulate(following[::-1])[::-1]
    starts = np.flatnonzero(first_of_each(rows.at))
    left, lead = np.arange(len(rows.at)), following[np.repeat(starts, np.diff(starts, append=len(rows.at)))]
    found, firsts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    while True:
        later = left > lead
        left, lead = left[later], lead[later]
        if not len(left):
            break
        own, other = rows.row[left], rows.row[lead]
        recurring = rows.alike(own, other) & (doc[own] != doc[other])
        found.append(own[recurring])
        firsts.append(other[recurring])
        left, lead = left[~recurring], following[lead[~recurring] + 1]
    return np.concatenate(found), np.concatenate(firsts)


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All lines of the texts, and the place of each line's text."""
    lists = pc.split_pattern(texts.fill_null(""), "\n")
    return lists.flatten(), np.repeat(np.arange(len(texts)), lists.value_lengths().to_numpy())


def in_text(ids: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Ids that differ between texts."""
    return mix(ids + multipliers(text))


def _places() -> Column:
    """Where a line is compared: at its leaf, or for a large leaf once for each stretch of words, as in `by_stretch`."""
    n = F.length("words")
    cuts = F.floor(n * (1 - EQUAL_SHARE) + 1e-9).cast("int") + 1
    bound = lambda i: F.floor((n - LEADING) * i / cuts).cast("int")
    stretch = lambda i: F.xxhash64("leaf", i, F.substring(F.col("words"), bound(i) + LEADING + 1, bound(i + 1) - bound(i)))
    return F.when(F.col("large") & (n > LEADING + 1), F.transform(F.sequence(F.lit(0), cuts - 1), stretch)).otherwise(F.array("leaf"))


def whole_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in order of their first column, the place, cut only between places."""
    held: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        if batch is not None and batch.num_rows:
            held.append(batch)
            # The last place may go on in the next batch.
            if held[0].column(0)[0] == batch.column(0)[-1]:
                continue
        if not held or batch is not None and not batch.num_rows:
            continue
        rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        place = rows.column(0).to_numpy()
        done = len(place) if batch is None else int(np.searchsorted(place, place[-1]))
        held = [rows.slice(done)] if done < len(place) else []
        yield rows.slice(0, done)


def recurring_lines(docs: DataFrame, repeated_words: int) -> DataFrame:
    """``doc_id`` and ``lines``: ids of the lines that recur and stood in a document with a smaller id before."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in chunks(batch.column(1)):
                lines, text = split_lines(batch.column(1).slice(a, b - a))
                parsed = parse_lines(lines)
                once = np.unique(in_text(parsed.ids, text), return_index=True)[1]
                once = once[parsed.ids[once] != 0]
                # One byte for each word, 0 for a variable field, tells nearly all different words apart.
                codes = np.where(parsed.fixed, parsed.hashes >> np.uint64(32), np.uint64(0)) % np.uint64(255) + parsed.fixed
                words = pa.Array.from_buffers(pa.large_binary(), len(lines), [
                    None, pa.py_buffer(np.concatenate([[0], parsed.ends]).astype(np.int64)), pa.py_buffer(codes.astype(np.uint8))])
                yield pa.record_batch(
                    [batch.column(0).take(pa.array(a + text[once])), pa.array(parsed.ids[once].view(np.int64)),
                     words.take(pa.array(once)).cast(pa.binary()), pa.array(leaves(parsed)[once].view(np.int64))], names=["doc_id", "line", "words", "leaf"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_places(batches):
            place, ids, line, words, asked = part.columns
            found, others = documents_alike(
                place.to_numpy(), ids.to_numpy(zero_copy_only=False), line.to_numpy(), words, asked.to_numpy(zero_copy_only=False), repeated_words)
            yield pa.record_batch([line.take(pa.array(found)), ids.take(pa.array(others)), pc.binary_length(words).take(pa.array(found))], names=["line", "other", "n"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_places(batches):
            place, ids, line, words, recurs = part.columns
            found, first = recurring_in_places(
                place.to_numpy(), ids.to_numpy(zero_copy_only=False), line.to_numpy(), words, repeated_words, recurs.to_numpy(zero_copy_only=False))
            yield pa.record_batch([line.take(pa.array(found)), ids.take(pa.array(first))], names=["line", "first"])

    rows = docs.where("doc_id is not null").select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    parsed = written(rows.mapInArrow(parse, f"doc_id {kind}, line long, words binary, leaf long"), "lines")
    # So many documents are enough to tell that a line recurs, however common it is.
    most = max(2, repeated_words + 1)
    nth = F.dense_rank().over(Window.partitionBy("line").orderBy("doc_id"))
    enough = F.greatest(F.lit(2), F.ceil(F.lit(repeated_words) / F.greatest(F.length("words"), F.lit(1))) + 1)
    few = parsed.withColumn("nth", nth).where(F.col("nth") <= most).where(F.col("nth") <= enough)
    few = few.withColumn("repeated", F.max("nth").over(Window.partitionBy("line")) >= enough)
    large = written(parsed.groupBy("leaf").count().where(F.col("count") > LARGE_LEAF).select("leaf", F.lit(True).alias("large")), "large-leaves")

    def placed(rows: DataFrame, flag: Column) -> DataFrame:
        rows = rows.join(large, "leaf", "left").select(F.explode(_places()).alias("place"), "doc_id", "line", "words", flag.alias("flag"))
        return rows.repartition("place").sortWithinPartitions("place", "doc_id", "line")

    # A short line needs several documents with lines like it, which may meet it in different places.
    short = few.where((F.length("words") < repeated_words) & (F.col("leaf") != F.col("line")))
    met = placed(short, (F.col("nth") == 1) & ~F.col("repeated")).mapInArrow(count, f"line long, other {kind}, n int")
    templates = met.distinct().groupBy("line").agg(F.sum("n").alias("repeats")).where(F.col("repeats") >= repeated_words)
    recurs = F.col("repeated") | F.col("repeats").isNotNull()
    compared = placed(few.join(templates, "line", "left"), recurs).mapInArrow(compare, f"line long, first {kind}")
    recurring = compared.groupBy("line").agg(F.min("first").alias("first"))
    later = parsed.select("doc_id", "line").join(recurring, "line").where("doc_id > first")
    return later.groupBy("doc_id").agg(F.collect_set("line").alias("lines"))


@F.arrow_udf(StructType([StructField("text", StringType()), StructField("dropped", IntegerType())]))
def without_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    """Each text without the lines whose ids are given, and the number of them."""
    kept, counts = [], []
    for a, b in chunks(texts):
        part, ids = texts.slice(a, b - a), dropped.slice(a, b - a)
        lines, text = split_lines(part)
        own = parse_lines(lines).ids
        of = np.repeat(np.arange(len(part)), ids.value_lengths().fill_null(0).to_numpy())
        gone = np.isin(in_text(own, text), in_text(ids.flatten().to_numpy().view(np.uint64), of))
        left = lines.filter(pa.array(~gone))
        ends = np.cumsum(np.bincount(text[~gone], minlength=len(part)))
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), left)
        joined = pc.binary_join(lists, "\n")
        kept.append(pc.if_else(part.is_valid(), joined, pa.scalar(None, joined.type)))
        counts.append(np.bincount(text[gone], minlength=len(part)))
    if not kept:
        kept, counts = [pa.array([], pa.string())], [np.empty(0)]
    return pa.StructArray.from_arrays([pa.concat_arrays(kept), pa.array(np.concatenate(counts).astype(np.int32))], ["text", "dropped"])


def quoted(column: str) -> str:
    """A column's name for expressions, whatever characters it holds."""
    return "`" + column.replace("`", "``") + "`"


def drop_recurring_lines(docs: DataFrame, repeated_words: int = REPEATED_WORDS) -> DataFrame:
    """``docs`` without the lines whose template recurs, and ``dropped_lines``, their number in each document.

    A line goes if a document with a smaller ``doc_id`` holds one like it whose
    template recurs, even if that one goes because of a third.  So of lines that are
    linked by likeness, directly or by way of others, the first always stays.
    ``repeated_words`` says how many words the lines like one must have in other
    documents for its template to recur, which protects short lines that are alike
    by chance.  Blank lines stay.  A document whose every line
    goes stays with an empty text; null texts and rows without an id stay as
    they are.  Rows that share an id count as one document where their lines are
    compared.
    """
    found = recurring_lines(docs, repeated_words).select(F.col("doc_id").alias("id"), "lines")
    rows = docs.select(F.struct("*").alias("doc")).join(found, F.col("doc.doc_id") == F.col("id"), "left")
    cut = F.when(F.col("lines").isNotNull(), without_lines(F.col("doc.text"), F.coalesce("lines", F.array().cast("array<long>"))))
    rows = rows.select("doc", cut.alias("cut"))
    text = F.when(F.col("cut").isNull(), F.col("doc.text")).otherwise(F.col("cut.text"))
    columns = [text.alias(c) if c == "text" else F.col(f"doc.{quoted(c)}").alias(c) for c in docs.columns if c != "dropped_lines"]
    return rows.select(*columns, F.coalesce("cut.dropped", F.lit(0)).alias("dropped_lines"))
