"""A hashed maximum-entropy language model with a class-factored softmax.

The model predicts each word from the two words before it.  First comes the
word's class, then the word within its class.  The commonest words form classes
by frequency; the more tokens there are to learn from, the more words these are
and the larger the tables of features.  All other words form `REST` classes by
their first two bytes; within these a word's share follows its count, and unseen
words share what one count of `PSEUDO_COUNT` gives them.  So every probability
is proper, however large the vocabulary is.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from pagetally.llm.hashing import SPACED, chunks, hash_words, mix, places_within
from pagetally.llm.scratch import written

PSEUDO_COUNT = 0.1
REST = 32
#: The commonest words form at least so many classes of as many words.
LEAST_CLASSES = 32
#: Words with at least one in so many of all tokens are known to every task, so there are no more than that.
KNOWN_WORDS = 1_000_000
#: Rows of hashed context features, for each class of common words: those for classes and those for words within them.
CLASS_ROWS, WORD_ROWS = 128, 512
#: Each round learns from another part of the documents; all tasks' weights are averaged after it.
ROUNDS = 2
#: Each task learns from at least so many tokens for each weight, so what tasks hand on stays small beside the texts.
TOKENS_PER_WEIGHT = 3
#: Tokens for one update, and its rate.
UPDATE_TOKENS, RATE = 4096, 0.3
#: Distinct words that a task counts before it hands them on.
COUNT_TOKENS = 4_000_000
#: Stands for the end of a text, which is a token.  Its class is that of the other hashes that end alike.
END = np.uint64(0xE4D << 5)


def class_count(tokens: int) -> int:
    """Classes of common words, and words in each: together a quarter of the root of the training tokens, if that is more.

    The distinct words of a corpus grow about as fast, so the share of them that is
    predicted one by one stays.
    """
    return max(LEAST_CLASSES, int(tokens**0.25 / 2))


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and one end for each text, and the number of tokens up to each text's end.

    The lowest bits of a hash, modulo `REST`, are the word's class among the rare words.
    """
    words = hash_words(texts)
    initials = words.data[words.places].astype(np.uint64)
    if len(initials):
        longer = np.flatnonzero(np.add.reduceat(SPACED[words.data], words.places, dtype=np.int64) > 1)
        initials[longer] += np.uint64(256) * words.data[words.places[longer] + 1]
    hashes = words.hashes & ~np.uint64(REST - 1) | mix(initials) & np.uint64(REST - 1)
    return np.insert(hashes, words.ends, END), words.ends + np.arange(1, len(texts) + 1)


def count_tokens(docs: DataFrame) -> DataFrame:
    """``word`` (hash as a signed long) and ``count`` of every distinct token of the texts."""

    def distinct(held: list[np.ndarray]) -> pa.RecordBatch:
        words, counts = np.unique(np.concatenate(held), return_counts=True)
        return pa.record_batch([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "count"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for a, b in chunks(batch.column(0)):
                held.append(tokens(batch.column(0).slice(a, b - a))[0])
                if sum(map(len, held)) >= COUNT_TOKENS:
                    yield distinct(held)
                    held = []
        if held:
            yield distinct(held)

    return docs.select("text").mapInArrow(count, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


class Vocabulary(NamedTuple):
    """What every task knows of the counted words."""

    words: np.ndarray  # hashes of the common words, ascending
    counts: np.ndarray
    classes: int  # of common words, with as many words each
    symbols: np.ndarray  # below `top`: class * classes + place; above: the class among the rest
    total: int  # training tokens
    distinct: int
    class_bias: np.ndarray
    word_bias: np.ndarray
    rest_mass: np.ndarray  # counts of each class among the rest, pseudo-counts included

    @property
    def top(self) -> int:
        """The number of common words, which is also the first symbol of the rest."""
        return self.classes**2

    def class_of(self, symbols: np.ndarray) -> np.ndarray:
        return np.where(symbols < self.top, symbols // self.classes, symbols - self.top + self.classes)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbol and count of each token; the count of words not known here is 0."""
        if not len(self.words):
            return (self.top + (hashes & np.uint64(REST - 1))).astype(np.int64), np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[at] == hashes
        rest = self.top + (hashes & np.uint64(REST - 1)).astype(np.int64)
        return np.where(known, self.symbols[at], rest), np.where(known, self.counts[at], 0)


def vocabulary(counts: DataFrame) -> Vocabulary:
    """Gathers the common words, at most `KNOWN_WORDS`, and the mass of each class."""
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    common = counts.where(F.col("count") * KNOWN_WORDS >= total).toArrow()
    words, seen = common.column("word").to_numpy().view(np.uint64), common.column("count").to_numpy()
    order = np.argsort(words)
    words, seen = words[order], seen[order]
    classes = class_count(total)
    symbols = classes**2 + (words & np.uint64(REST - 1)).astype(np.int64)
    top = np.lexsort((words, -seen))[: classes**2]
    symbols[top] = np.arange(len(top))
    by_class = counts.groupBy(F.col("word").bitwiseAND(F.lit(REST - 1)).alias("class")).agg(F.sum("count").alias("n"), F.count("*").alias("words"))
    mass = np.full(REST, PSEUDO_COUNT)
    for row in by_class.collect():
        mass[row["class"]] += row["n"] + PSEUDO_COUNT * row["words"]
    np.subtract.at(mass, (words[top] & np.uint64(REST - 1)).astype(np.int64), seen[top] + PSEUDO_COUNT)
    mass = np.maximum(mass, PSEUDO_COUNT)
    inside = np.full(classes**2, 1e-9)
    inside[: len(top)] = seen[top]
    inside = inside.reshape(classes, classes)
    shares = np.concatenate([inside.sum(1), mass])
    return Vocabulary(words, seen, classes, symbols, total, distinct, np.log(shares / shares.sum()).astype(np.float32),
                      np.log(inside / inside.sum(1, keepdims=True)).astype(np.float32), mass)


class Weights(NamedTuple):
    """Weights of the hashed features: a row of class scores, and of word scores within a class, for each."""

    classes: np.ndarray
    words: np.ndarray


def no_weights(known: Vocabulary) -> Weights:
    n = known.classes
    return Weights(np.zeros((CLASS_ROWS * n, n + REST), np.float32), np.zeros((WORD_ROWS * n, n), np.float32))


def contexts(known: Vocabulary, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of each token's features: the word before, the one before that (a skip), and both."""
    within, start = places_within(ends), known.top + REST
    one, two = (np.where(within >= back, np.roll(symbols, back), start).astype(np.uint64) for back in (1, 2))
    return mix(np.stack([one << np.uint64(2), two << np.uint64(2) | np.uint64(1), one << np.uint64(34) | two << np.uint64(2) | np.uint64(2)]))


def rows_of(features: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The row of each hash in a table, by its highest bits."""
    return ((features >> np.uint64(32)) * np.uint64(len(table)) >> np.uint64(32)).astype(np.int64)


def word_rows(features: np.ndarray, classes: np.ndarray, table: np.ndarray) -> np.ndarray:
    return rows_of(mix(features + classes.astype(np.uint64)), table)


def exponentials(bias: np.ndarray, table: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exponentials of all choices' scores for each column of feature ``rows``, and their sums."""
    scores = table.take(rows[0], 0)
    for row in rows[1:]:
        scores += table.take(row, 0)
    scores += bias
    if scores.size and max(scores.max(), -scores.min()) > 40:  # their exponentials could leave the range of floats
        scores -= scores.max(1, keepdims=True)
    np.exp(scores, out=scores)
    return scores, scores @ np.ones(scores.shape[1], np.float32)


def log_chosen(bias: np.ndarray, table: np.ndarray, rows: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Log probability of each token's choice."""
    scores, sums = exponentials(bias, table, rows)
    return np.log(np.maximum(scores[np.arange(len(chosen)), chosen], np.finfo(np.float32).tiny) / sums)


def log_probabilities(known: Vocabulary, weights: Weights, symbols: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Natural log of each token's class probability, times that of the word within it for the commonest words."""
    out = np.empty(len(symbols))
    for a in range(0, len(symbols), UPDATE_TOKENS):
        part, found = symbols[a : a + UPDATE_TOKENS], features[:, a : a + UPDATE_TOKENS]
        classes, top = known.class_of(part), np.flatnonzero(part < known.top)
        out[a : a + len(part)] = log_chosen(known.class_bias, weights.classes, rows_of(found, weights.classes), classes)
        rows = word_rows(found[:, top], classes[top], weights.words)
        out[a + top] += log_chosen(known.word_bias[classes[top]], weights.words, rows, part[top] % known.classes)
    return out


def sums_by_row(row: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct numbers in ``row`` and the sum of the ``values`` of each, added up in pairs."""
    order = np.argsort(row)
    row, values = row[order], values.take(order, 0)
    starts = np.concatenate([[0], np.flatnonzero(row[1:] != row[:-1]) + 1])
    sizes = np.diff(starts, append=len(row))
    within = np.arange(len(row)) - np.repeat(starts, sizes)
    after, step = np.repeat(sizes, sizes) - within, 1
    left = np.flatnonzero((after > 1) & (within % 2 == 0))
    while len(left):
        values[left] += values.take(left + step, 0)
        step *= 2
        left = left[(after[left] > step) & (within[left] % (2 * step) == 0)]
    return row[starts], values.take(starts, 0)


def update(bias: np.ndarray, table: np.ndarray, squares: np.ndarray, rows: np.ndarray, target: np.ndarray) -> None:
    """One gradient step on the features of some tokens, with a rate that falls for each feature as it is seen."""
    slope, sums = exponentials(bias, table, rows)
    slope /= sums[:, None]
    slope[np.arange(len(target)), target] -= 1
    for row in rows:
        at, sums = sums_by_row(row, slope)
        squares[at] += np.einsum("ij,ij->i", sums, sums) / table.shape[1]
        sums *= (RATE / np.sqrt(squares[at] + 1e-6))[:, None]
        table[at] -= sums


def learn(known: Vocabulary, weights: Weights, squares: Weights, symbols: np.ndarray, features: np.ndarray) -> None:
    """Updates ``weights`` with some tokens, in steps of `UPDATE_TOKENS`."""
    for a in range(0, len(symbols), UPDATE_TOKENS):
        part, found = symbols[a : a + UPDATE_TOKENS], features[:, a : a + UPDATE_TOKENS]
        classes, top = known.class_of(part), np.flatnonzero(part < known.top)
        update(known.class_bias, weights.classes, squares.classes, rows_of(found, weights.classes), classes)
        if len(top):
            rows = word_rows(found[:, top], classes[top], weights.words)
            update(known.word_bias[classes[top]], weights.words, squares.words, rows, part[top] % known.classes)


def train_round(docs: DataFrame, known: Vocabulary, weights: Weights) -> Weights:
    """The average of what each task learns from its documents, weighted by their tokens.

    Tasks hand on their weights in slices, which are added up as they arrive.
    """
    slices = 64

    def learn_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = Weights(*(w.copy() for w in weights)), 0
        squares = Weights(*(np.zeros(len(w), np.float32) for w in weights))
        for batch in batches:
            for a, b in chunks(batch.column(0)):
                hashes, ends = tokens(batch.column(0).slice(a, b - a))
                symbols, _ = known.find(hashes)
                learn(known, own, squares, symbols, contexts(known, symbols, ends))
                seen += len(hashes)
        if seen:
            parts = np.array_split(np.concatenate([w.ravel() for w in own]), slices)
            yield pa.record_batch([pa.array(range(slices), pa.int32()), pa.array([float(seen)] * slices), pa.array([p.tobytes() for p in parts])],
                                  names=["slice", "seen", "weights"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list] = {}
        for batch in batches:
            for at, seen, part in zip(*(c.to_pylist() for c in batch.columns)):
                held = sums.setdefault(at, [0.0, 0.0])
                held[0] += seen
                held[1] = held[1] + seen * np.frombuffer(part, np.float32).astype(np.float64)
        for at, (seen, part) in sums.items():
            yield pa.record_batch([pa.array([at], pa.int32()), pa.array([(part / seen).astype(np.float32).tobytes()])], names=["slice", "weights"])

    learnt = docs.select("text").mapInArrow(learn_all, "slice int, seen double, weights binary")
    added = learnt.repartition("slice").mapInArrow(add, "slice int, weights binary").collect()
    if not added:
        return weights
    flat = np.concatenate([np.frombuffer(r["weights"], np.float32) for r in sorted(added, key=lambda r: r["slice"])])
    size = weights.classes.size
    return Weights(flat[:size].reshape(weights.classes.shape), flat[size:].reshape(weights.words.shape))


def score_texts(docs: DataFrame, learns: Column) -> DataFrame:
    """Log10 probabilities of every whole text, by a model trained on the documents that ``learns`` marks.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those seen
    in training), ``train_tokens``, ``base_score`` (by token counts alone) and
    ``score`` (by the model).  Null and empty texts hold just their end.  A row
    that repeats a ``doc_id`` is scored by itself.

    Counts cover all training documents, and each of them is learnt from once.
    Common words are known to every task; the others are joined with their counts.
    """
    training = docs.where(learns)
    counts = written(count_tokens(training), "word-counts")
    known = vocabulary(counts)
    weights = no_weights(known)
    tasks = max(1, round(known.total / ROUNDS / TOKENS_PER_WEIGHT / sum(w.size for w in weights)))
    for i in range(ROUNDS):
        share = F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == i
        weights = train_round(training.where(share).coalesce(tasks), known, weights)
    base_total = np.log10(known.total + PSEUDO_COUNT * (known.distinct + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in chunks(batch.column(1)):
                hashes, ends = tokens(batch.column(1).slice(a, b - a))
                symbols, seen = known.find(hashes)
                rest = symbols >= known.top
                model = log_probabilities(known, weights, symbols, contexts(known, symbols, ends)) / np.log(10)
                model[rest] -= np.log10(known.rest_mass[symbols[rest] - known.top])
                # Of words not known here, the logarithm of their count is still missing.
                count_part = np.where(seen > 0, np.log10(seen + PSEUDO_COUNT), 0.0)
                text = np.repeat(np.arange(b - a), np.diff(ends, prepend=0))
                base = np.bincount(text, count_part - base_total, b - a)
                full = np.bincount(text, model + np.where(rest, count_part, 0.0), b - a)
                rare = np.flatnonzero(seen == 0)
                rows, ids = batch.column(0).slice(a, b - a), batch.column(2).slice(a, b - a)
                sums = [np.diff(ends, prepend=0), np.bincount(text, seen > 0, b - a).astype(np.int64), base, full]
                yield pa.RecordBatch.from_arrays([rows, ids, pa.nulls(b - a, pa.int64()), *map(pa.array, sums)], names)
                yield pa.RecordBatch.from_arrays(
                    [rows.take(pa.array(text[rare])), pa.nulls(len(rare), ids.type), pa.array(hashes[rare].view(np.int64)),
                     *(pa.nulls(len(rare), pa.array(x).type) for x in sums)], names)

    names = ["row", "doc_id", "word", "n_tokens", "n_known", "base_score", "score"]
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "text", "doc_id")
    kind = numbered.schema["doc_id"].dataType.simpleString()
    parts = numbered.mapInArrow(score, f"row long, doc_id {kind}, word long, n_tokens long, n_known long, base_score double, score double")
    # The sums of a text have no word; a number of their own spreads them over the join's partitions.
    parts = parts.withColumns({"is_word": F.col("word").isNotNull(), "word": F.coalesce("word", F.xxhash64("row"))})
    seen = counts.withColumnRenamed("word", "counted")
    joined = parts.join(seen, (F.col("word") == F.col("counted")) & F.col("is_word"), "left")
    count_part = F.when(F.col("is_word"), F.log10(F.coalesce("count", F.lit(0)) + PSEUDO_COUNT)).otherwise(0.0)
    is_known = (F.col("is_word") & F.col("count").isNotNull()).cast("long")
    sums = joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_tokens").alias("n_tokens"), F.sum(F.coalesce("n_known", F.lit(0)) + is_known).alias("n_known"),
        F.lit(int(known.total)).cast("long").alias("train_tokens"),
        F.sum(F.coalesce("base_score", F.lit(0.0)) + count_part).alias("base_score"),
        F.sum(F.coalesce("score", F.lit(0.0)) + count_part).alias("score"))
    return sums.drop("row")
