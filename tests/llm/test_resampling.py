import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from pagetally.llm import resampling
from tests.llm.conftest import ODD_TEXTS

ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def plain_features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [crc32(run.encode()) % 10_000 for run in runs]


def plain_draw(docs, target, percent, least_words):
    """Every document's number of features, weight, score and rank, one at a time."""
    features = {i: plain_features(text) for i, text in docs}
    s, t = Counter(b for _, x in features.values() for b in x), Counter(b for text in target for b in plain_features(text)[1])
    all_s, all_t = s.total() + 10_000, t.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t)))
    rows = {}
    for i, (_, buckets) in features.items():
        h, weight = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16), sum(map(gain, buckets))
        rows[i] = (len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    fit = sorted((i for i in rows if features[i][0] >= least_words), key=lambda i: (-rows[i][2], i))
    ranks = {i: rank for rank, i in enumerate(fit[: percent * len(fit) // 100], 1)}
    return {i: (*row, ranks.get(i)) for i, row in rows.items()}


TARGET = ["alpha beta gamma", "Beta GAMMA 12 delta", None]


@pytest.mark.parametrize("percent, least_words", [(5, 2), (50, 0), (100, 1), (0, 0), (30, 10**6)])
def test_draw_equals_plain_code(spark, percent, least_words):
    words = ["alpha", "Beta", "gamma", "12", "delta", "x", "é", "y-z"]
    made = [" ".join(words[(i * j) % len(words)] for j in range(i % 11)) for i in range(300)]
    docs = list(enumerate(ODD_TEXTS + made))
    frame = spark.createDataFrame([(i, text, 1) for i, text in docs], "doc_id long, text string, score int")
    got = resampling.resample(frame, spark.createDataFrame([(t,) for t in TARGET], "text string"), percent, least_words).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == plain_draw(docs, TARGET, percent, least_words) and len(got) == len(docs)


def test_long_texts_are_hashed_in_stretches_without_losing_runs(monkeypatch):
    text = "one two  three-four five six seven eight nine ten " * 3
    monkeypatch.setattr(resampling, "STRETCH_BYTES", 7)
    found = list(resampling.hashed_features(text.encode()))
    words, buckets = plain_features(text)
    assert len(found) > 5 and sum(n for n, _ in found) == words
    assert sorted(np.concatenate([b for _, b in found]).tolist()) == sorted(buckets)


def test_ties_repeated_ids_and_empty_tables(spark):
    # Equal ids have equal noise, so all scores tie; the bracket then holds every row.
    same = spark.createDataFrame([(1, "a b")] * 50 + [(None, "a b")] * 2, "doc_id long, text string")
    ranks = [r["rank"] for r in resampling.resample(same, same.limit(0), 50, 0).collect()]
    assert sorted(r for r in ranks if r) == list(range(1, 27)) and ranks.count(None) == 26
    assert resampling.resample(same.limit(0), same, 50, 0).collect() == []
