import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from pagetally.llm import language_model as lm
from tests.llm.conftest import ODD_TEXTS


def plain_scores(texts, learns):
    """Token counts and base scores by plain code."""
    tokens = [[*(text or "").encode().lower().split(), None] for text in texts]
    counts = Counter(t for i, row in enumerate(tokens) if learns(i) for t in row)
    total = sum(counts.values())
    share = math.log10(total + 0.1 * (len(counts) + 1))
    return [(len(row), sum(t in counts for t in row), total, sum(math.log10(counts[t] + 0.1) - share for t in row)) for row in tokens]


def test_counts_and_base_scores_match_plain_code(spark, odd_docs):
    for learns, plain in ((F.col("doc_id") % 3 > 0, lambda i: i % 3 > 0), (F.lit(False), lambda i: False)):
        found = {r.doc_id: r for r in lm.score_texts(odd_docs, learns).collect()}
        for i, (n, known, total, base) in enumerate(plain_scores(ODD_TEXTS, plain)):
            row = found[i]
            assert (row.n_tokens, row.n_known, row.train_tokens) == (n, known, total)
            assert math.isclose(row.base_score, base, rel_tol=1e-9, abs_tol=1e-9) and math.isfinite(row.score)
    assert lm.score_texts(odd_docs.where("false"), F.lit(True)).collect() == []


def test_common_and_rare_words_are_counted_alike(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(lm, "KNOWN_WORDS", 20)
    found = {r.doc_id: r.base_score for r in lm.score_texts(odd_docs, F.lit(True)).collect()}
    assert all(math.isclose(found[i], x[3], rel_tol=1e-9) for i, x in enumerate(plain_scores(ODD_TEXTS, lambda i: True)))


def test_context_helps_on_held_out_texts(spark):
    rng = random.Random(3)
    follows = {w: rng.sample("abcdefghijklmnopqrst", 2) for w in "abcdefghijklmnopqrst"}
    rows = []
    for i in range(400):
        text = ["a"]
        while len(text) < 60:
            text.append(rng.choice(follows[text[-1]]))
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    sums = lm.score_texts(docs, F.col("doc_id") % 10 > 0).where("doc_id % 10 = 0").agg(F.sum("score"), F.sum("base_score")).first()
    assert sums[0] > 0.6 * sums[1]  # both are negative


def test_the_word_before_the_last_helps_too(spark):
    """Two chains of words take turns, so only the word before the last says what comes next."""
    rng = random.Random(4)
    follows = dict(zip("abcdefghijklmnopqrst", rng.sample("abcdefghijklmnopqrst", 20)))
    rows = []
    for i in range(400):
        text = rng.choices("abcdefghijklmnopqrst", k=2)
        while len(text) < 60:
            text.append(follows[text[-2]])
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    sums = lm.score_texts(docs, F.col("doc_id") % 10 > 0).where("doc_id % 10 = 0").agg(F.sum("score"), F.sum("base_score")).first()
    assert sums[0] > 0.6 * sums[1]  # both are negative


def test_more_tokens_give_more_common_words_and_features():
    counts = [lm.class_count(n) for n in (0, 10**6, 10**8, 10**10)]
    assert counts[0] == counts[1] == 32 < counts[2] < counts[3]


def test_probabilities_add_up_to_one(spark):
    """After any context, all known words, the end and one unseen word in each class share the whole."""
    text = " ".join(f"w{i % 1500}" for i in range(9000)) + " " + " ".join(f"{chr(97 + i % 26)}{i}" for i in range(3000))
    counts = lm.count_tokens(spark.createDataFrame([(text,)], "text string"))
    known = lm.vocabulary(counts)
    rng = np.random.default_rng(1)
    weights = lm.Weights(*(rng.normal(size=w.shape).astype(np.float32) for w in lm.no_weights(known)))
    before, _ = lm.tokens(pa.array(["w1 w2"]))
    found = lm.contexts(known, np.append(known.find(before[:2])[0], 0), np.array([3]))
    symbols = np.concatenate([known.symbols, known.top + np.arange(lm.REST)])
    seen = np.concatenate([known.counts, np.zeros(lm.REST)])
    logs = lm.log_probabilities(known, weights, symbols, np.repeat(found[:, 2:], len(symbols), 1))
    rest = symbols >= known.top
    logs[rest] += np.log((seen[rest] + lm.PSEUDO_COUNT) / known.rest_mass[symbols[rest] - known.top])
    assert math.isclose(np.exp(logs).sum(), 1, rel_tol=1e-3)
