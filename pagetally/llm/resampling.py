"""Drawing the documents that most resemble a target text collection.

Every run of one to three words is hashed into a bucket.  A bucket's gain is the
logarithm of how much more often the target holds it than the documents do, and a
document's weight is the sum of its gains.  With noise added that is fixed by the
document's id, the highest scores are a random sample without replacement in
which documents like the target are likelier.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from pagetally.llm.scratch import written

#: A-Z as a-z; digits, a-z and bytes of characters beyond ASCII as they are; all others as blanks.
WORD_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))
BUCKETS = 10_000
#: Bytes of a text that are hashed together, and bucket numbers that are counted together.
STRETCH_BYTES, COUNTED_AT_ONCE = 1 << 20, 1 << 20
#: The quantile sketch keeps ranks to one part in so many.
SKETCH_ACCURACY = 10_000


def hashed_features(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """The number of words and the buckets of all runs of one to three words, for each stretch of the text."""
    text, start, before = text.translate(WORD_BYTES), 0, []
    while start < len(text):
        end = text.find(b" ", start + STRETCH_BYTES)
        end = len(text) if end < 0 else end
        words, old, start = before + text[start:end].split(), len(before), end
        # A checksum can go on from that of the words before, so no run is put together.
        after = [b" " + word for word in words]
        single = list(map(crc32, words))
        double = list(map(crc32, after[1:], single))
        triple = list(map(crc32, after[2:], double))
        new = single[old:] + double[max(0, old - 1):] + triple[max(0, old - 2):]
        yield len(words) - old, np.array(new, np.int64) % BUCKETS
        before = words[-2:]


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many runs of words of all ``text`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held, size = np.zeros(BUCKETS, np.int64), [], 0
        for batch in batches:
            for text in batch.column(0):
                for _, buckets in hashed_features(text.as_py()):
                    held.append(buckets)
                    size += len(buckets)
                if size >= COUNTED_AT_ONCE:
                    total += np.bincount(np.concatenate(held), minlength=BUCKETS)
                    held, size = [], 0
        if held:
            total += np.bincount(np.concatenate(held), minlength=BUCKETS)
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found])], names=["bucket", "n"])

    found = texts.select(F.coalesce("text", F.lit("")).cast("binary").alias("text")).mapInArrow(count, "bucket long, n long")
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What one run of words adds to a document's weight, in thousandths, by bucket."""
    all_documents, all_target = int(documents.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    ratios = ((t + 1) * all_documents / ((s + 1) * all_target) for s, t in zip(documents.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``: the sum of the gains of a text's features."""

    def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((3, batch.num_rows), np.int64)
            for i, text in enumerate(batch.column(1)):
                for words, buckets in hashed_features(text.as_py()):
                    rows[:, i] += words, len(buckets), gains[buckets].sum()
            yield pa.record_batch([batch.column(0), *map(pa.array, rows)], names=["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(weights, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words long, n_features long, weight long")


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def cutoff_bracket(scores: DataFrame, wanted: int, total: int) -> tuple[int, int, int]:
    """Two scores between which the ``wanted``-th highest lies, and how many rows are above both.

    A quantile sketch proposes them.  The rows above and between are counted
    exactly, and the bracket is widened until it holds the one sought.
    """
    margin = 2 / SKETCH_ACCURACY
    while True:
        at = 1 - wanted / total
        sketch = F.percentile_approx("score", [max(0.0, at - margin), min(1.0, at + margin)], SKETCH_ACCURACY)
        (low, high), least, most = scores.agg(sketch, F.min("score"), F.max("score")).first()
        low, high = least if at <= margin else low, most if at + margin >= 1 else high
        above, inside = scores.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).first()
        if above < wanted <= above + inside:
            return low, high, above
        margin *= 8


def numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with their ``number`` from 1 in this order, dealt by ranges of it so that no task sorts them all."""
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("number", F.monotonically_increasing_id())
    dealt = written(dealt, "numbered").withColumn("part", F.shiftright("number", 33))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = F.col("number").bitwiseAND((1 << 33) - 1)
    return dealt.join(before, "part").select(*rows.columns, (F.col("before") + within + 1).alias("number"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Draws ``percent`` of the documents with at least ``least_words`` words, likelier the more they resemble ``target``.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every
    row of ``docs``; the rank counts the drawn ones from 1, highest score first,
    then smallest id, and is null for all others.  A null text has no words.  Rows
    that repeat an id are drawn each by itself.  Both tables have a ``text``; an
    empty target makes all gains depend on the documents alone.

    Only the scores near the cutoff are sorted to find it, and the drawn rows to rank them.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    score = (F.col("weight") + noise(F.col("doc_id"), seed)).alias("score")
    rows = written(weigh(docs, gains).select("doc_id", "n_features", "weight", score, (F.col("n_words") >= least_words).alias("fit")), "scores")
    fit = rows.where("fit")
    total = fit.count()
    wanted = percent * total // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    undrawn = F.lit(None).cast("long").alias("rank")
    if not wanted:
        return rows.select(*columns, undrawn)
    low, high, above = cutoff_bracket(fit, wanted, total)
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    near = numbered(fit.where(F.col("score").between(low, high)), *order).withColumn("rank", F.col("number") + above)
    near = near.select(*columns, F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank"))
    best = numbered(fit.where(F.col("score") > high), *order).select(*columns, F.col("number").alias("rank"))
    return best.union(near).union(rows.where(~F.col("fit") | (F.col("score") < low)).select(*columns, undrawn))
