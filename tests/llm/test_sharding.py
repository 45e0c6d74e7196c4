import random
from collections import defaultdict
from itertools import product
from zlib import crc32

import numpy as np
from hypothesis import given, settings, strategies as st

from pagetally.llm.sharding import difference_items, shard_documents
from tests.llm.conftest import ODD_TEXTS


@given(st.lists(st.integers(0, 50), max_size=7), st.integers(1, 3))
@settings(max_examples=200, deadline=None)
def test_differencing_is_near_the_best_split(sizes, parts):
    shards = difference_items(np.array(sizes, np.int64), parts)
    sums = [sum(s for s, p in zip(sizes, shards) if p == part) for part in range(parts)]
    assert sum(sums) == sum(sizes)
    best = min(max(sum(s for s, p in zip(sizes, way) if p == part) for part in range(parts)) for way in product(range(parts), repeat=len(sizes)))
    assert max(sums) <= 4 / 3 * best


def test_differencing_beats_greedy_filling():
    rng = random.Random(3)
    sizes = np.array([rng.randint(1, 10**6) for _ in range(2000)])
    sums = np.bincount(difference_items(sizes, 40), weights=sizes, minlength=40)
    greedy = np.zeros(40)
    for size in sorted(sizes, reverse=True):
        greedy[greedy.argmin()] += size
    assert np.ptp(sums) < np.ptp(greedy)


def test_shards_hold_all_documents_and_keep_copies_together(spark, odd_docs):
    rows = shard_documents(odd_docs, shards=4).collect()
    shard_of, slots = {}, defaultdict(list)
    assert sorted(r.doc_id for r in rows) == list(range(len(ODD_TEXTS)))
    for r in rows:
        data = (ODD_TEXTS[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 16, crc32(data))
        assert shard_of.setdefault(data, r.shard) == r.shard
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_documents(odd_docs.where("false")).collect() == []
