import random

import numpy as np
import xxhash
from hypothesis import given, settings, strategies as st

from pagetally.llm.components import connected_components
from pagetally.llm.simhash import fingerprint_links, keep_one_each, near_duplicates
from tests.llm.conftest import ODD_TEXTS


def plain_fingerprint(text, width=4):
    lowered = "".join(c.lower() if c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else c for c in text or "")
    for space in "\t\n\v\f\r":
        lowered = lowered.replace(space, " ")
    words = [w for w in lowered.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64(s.encode(), 42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_fingerprints_and_components_match_plain_code(spark, odd_docs):
    rows = {r.doc_id: r for r in near_duplicates(odd_docs).collect()}
    prints = {i: plain_fingerprint(text) for i, text in enumerate(ODD_TEXTS)}
    assert {i: r.fingerprint for i, r in rows.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    roots = smallest_reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {i: r.component_id for i, r in rows.items()} == roots
    kept = keep_one_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.collect()} == set(roots.values())


def test_links_join_exactly_the_near_fingerprints(spark):
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(60)}
    for value in list(values)[:40]:  # dense groups and chains
        for _ in range(8):
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                value ^= 1 << bit
            values.add(value)
    signed = [int(np.uint64(v).view(np.int64)) for v in values]
    links = fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 4)
    pairs = links.collect()
    assert all(((r.a ^ r.b) & (1 << 64) - 1).bit_count() <= 4 for r in pairs)
    found = {r.node: r.root for r in connected_components(links).collect()}
    unsigned = np.array(signed).view(np.uint64)
    near = np.bitwise_count(unsigned[:, None] ^ unsigned) <= 4
    root = np.array(signed)
    while (new := np.where(near, root, np.iinfo(np.int64).max).min(1)).tolist() != root.tolist():
        root = new
    assert {v: found.get(v, v) for v in signed} == dict(zip(signed, root.tolist()))


def test_no_documents(spark, odd_docs):
    assert near_duplicates(odd_docs.where("false")).collect() == []


@given(st.lists(st.tuples(st.integers(0, 25), st.integers(0, 25)), max_size=25))
@settings(max_examples=4, deadline=None)
def test_components_of_any_graph(spark, links):
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    both = {*links, *[(b, a) for a, b in links]}
    assert found == smallest_reachable(sorted({n for pair in links for n in pair}), lambda a, b: (a, b) in both)


def test_one_row_stays_whatever_its_id(spark):
    """Rows with repeated ids or none: copies go, other texts stay."""
    rows = [(None, "a text of its own without an id"), (None, "the same words twice"), (1, "the same words twice"), (1, "the same words twice"),
            (2, "another text that two rows hold"), (2, "yet one more that shares its id only")]
    kept = keep_one_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[2], rows[4], rows[5]], key=str)
