"""A quality classifier: logistic regression on hashed word n-grams, trained online."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pagetally.llm.hashing import PUNCTUATED, chunks, hash_words, mix, places_within

BUCKET_BITS = 18
#: Labelled documents that the classifier learns from at most: those with the smallest hashed ids.
TRAINING_DOCUMENTS = 8_000
EPOCHS = 3
#: Follow-the-regularised-leader: learning rate, its smoothing, and the weights of the two penalties.
RATE, SMOOTHING, L1, L2 = 0.5, 1.0, 0.02, 0.02
#: Features are shares of a text's n-grams, so they are small; this brings them near 1.
SCALE = 30.0
#: Stand for a word that repeats the one before it, and the one before that.
REPEATED = np.array([0x5EED << 40, 0x5EEE << 40], np.uint64)


class Classifier(NamedTuple):
    weights: np.ndarray
    bias: float


def ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs of each text, and the number of them up to each text's end.

    Punctuation next to a word is a word of its own.  A word that was there one
    or two words ago counts as a repetition, whichever word it is.  The first
    pair of a text begins at its start.
    """
    words = hash_words(texts, PUNCTUATED)
    within, single = places_within(words.ends), words.hashes.copy()
    before, earlier = (np.where(within >= back, np.roll(words.hashes, back), np.uint64(0)) for back in (1, 2))
    single[words.hashes == earlier] = REPEATED[1]
    single[words.hashes == before] = REPEATED[0]
    pairs = mix(before * np.uint64(3) + single)
    both = np.stack([single, pairs], 1).ravel() >> np.uint64(64 - BUCKET_BITS)
    return both.astype(np.int64), 2 * words.ends


def train(examples: DataFrame) -> Classifier:
    """Learns from ``doc_id``, ``text`` and ``label`` (1 is good, 0 is bad; other labels are left out).

    At most `TRAINING_DOCUMENTS` whole texts are used.  Tasks turn them into
    shares of hashed n-grams; the updates then go through them one by one.
    Without any example, every text scores one half.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                buckets, _ = ngram_buckets(batch.column(0).slice(i, 1))
                at, counts = np.unique(buckets, return_counts=True)
                values = (SCALE / max(1, len(buckets)) * counts).astype(np.float32)
                yield pa.RecordBatch.from_pylist(
                    [{"at": at.astype(np.int32).tobytes(), "values": values.tobytes(), "label": batch.column(1)[i].as_py()}],
                    pa.schema([("at", pa.binary()), ("values", pa.binary()), ("label", pa.int32())]))

    known = examples.where(F.col("label").isin(0, 1)).select("doc_id", "text", F.col("label").cast("int").alias("label"))
    order = [F.xxhash64("doc_id"), F.col("doc_id"), F.xxhash64("text"), F.col("label")]
    chosen = known.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    rows = known.join(chosen, "doc_id", "left_semi").orderBy(*order).select("text", "label")
    found = rows.mapInArrow(features, "at binary, values binary, label int").toArrow()
    examples = [(np.frombuffer(a, np.int32), np.frombuffer(x, np.float32), y) for a, x, y in zip(*(c.to_pylist() for c in found.columns))]
    return follow_the_leader(examples)


def follow_the_leader(examples: list[tuple[np.ndarray, np.ndarray, int]]) -> Classifier:
    """Weights after `EPOCHS` passes of FTRL-proximal updates over sparse examples (buckets, values, label)."""
    size = 1 << BUCKET_BITS  # the bias stands behind the buckets
    z, n = np.zeros(size + 1), np.zeros(size + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        step = (SMOOTHING + np.sqrt(n[at])) / RATE + L2
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0) / step

    for _ in range(EPOCHS):
        for at, values, label in examples:
            at, values = np.append(at, size), np.append(values, np.float32(1))
            w = weights(at)
            slope = (probability(w @ values) - label) * values
            squares = slope * slope
            z[at] += slope - (np.sqrt(n[at] + squares) - np.sqrt(n[at])) / RATE * w
            n[at] += squares
    learnt = weights(slice(None))
    return Classifier(learnt[:-1].astype(np.float32), float(learnt[-1]))


def probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -50, 50)))


def score(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """``docs`` with ``score``: how likely each whole text is good, from 0 to 1.

    Null, empty and blank texts get the score of the bias alone.  A column that
    is already named ``score`` is replaced.
    """

    @F.arrow_udf("double")
    def of_text(texts: pa.Array) -> pa.Array:
        found = [np.empty(0)]
        for a, b in chunks(texts):
            buckets, ends = ngram_buckets(texts.slice(a, b - a))
            sums = np.concatenate([[0.0], np.cumsum(classifier.weights[buckets], dtype=np.float64)])
            counts = np.diff(ends, prepend=0)
            margins = SCALE * (sums[ends] - sums[ends - counts]) / np.maximum(1, counts)
            found.append(probability(margins + classifier.bias))
        return pa.array(np.concatenate(found))

    return docs.withColumn("score", of_text(F.col("text")))


def keep_good(docs: DataFrame, classifier: Classifier, least: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more."""
    scored = score(docs.select(F.struct("*").alias("doc"), F.col("text")), classifier)
    return scored.where(F.col("score") >= least).select("doc.*")
