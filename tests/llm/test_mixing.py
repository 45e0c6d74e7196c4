from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pagetally.llm.mixing import mix_sources, mixed_documents
from pagetally.llm.words import word_count


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    """Shares by weight, cut at the limit, the excess shared again until no target is above."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    target, open_ = {}, set(names)
    while True:
        left = sum(sizes.values()) - sum(target.values())
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        above = {s for s in open_ if share[s] > most * sizes[s]}
        if not above:
            return target | share
        target |= {s: most * sizes[s] for s in above}
        open_ -= above


CASES = [
    [("a", 100), ("b", 1000), ("c", 5000), ("d", 3), (None, 40)],
    [("a", 10)],
    [("a", 0), ("b", 0)],
    [(None, 7), ("z", 0), ("a", 900)],
    [],
]


@pytest.mark.parametrize("sources", CASES)
def test_taken_words_meet_the_targets(spark, sources):
    rows, doc_id = [], 0
    for source, words in sources:
        while words or not any(r[1] == source for r in rows):
            n = min(words, doc_id % 9 + 1)
            rows.append((doc_id, source, "w " * n if n else [None, "", " \t"][doc_id % 3], -1))
            words, doc_id = words - n, doc_id + 1
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size int").repartition(3)
    found = mix_sources(docs, word_count(F.col("text"))).collect()
    assert sorted(r.doc_id for r in found) == list(range(doc_id))
    taken, targets = defaultdict(int), plain_targets(dict(sources)) if sources else {}
    for r in found:
        assert 0 <= r.taken <= 3 * r.size
        assert r.source_size == dict(sources)[r.source]
        assert r.target == pytest.approx(targets[r.source])
        taken[r.source] += r.taken
    for source, words in taken.items():
        assert abs(words - targets[source]) <= 0.5 + 1e-6
    assert {r.doc_id: r.taken for r in found} == {r.doc_id: r.taken for r in mix_sources(docs.repartition(5), word_count(F.col("text"))).collect()}


def test_mixed_documents_are_whole_and_repeat(spark, odd_docs):
    size = word_count(F.col("text"))
    mixed = mixed_documents(odd_docs, size)
    assert mixed.columns == odd_docs.columns
    times = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    for r in mix_sources(odd_docs, size).collect():
        assert times.get(r.doc_id, 0) == (int(r.taken / r.size + 0.5) if r.size else 1)


def test_rows_with_repeated_ids_or_none_are_taken_each_by_itself(spark):
    rows = [(None, "a", "one"), (None, "a", "two"), (1, "a", "three"), (1, "a", "four"), (1, "a", "five")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    assert sorted(map(tuple, mixed_documents(docs, word_count(F.col("text"))).collect()), key=str) == sorted(rows, key=str)
