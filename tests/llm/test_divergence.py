import re
from collections import Counter, defaultdict

import pytest

from pagetally.llm.divergence import audit_sources
from tests.llm.conftest import ODD_TEXTS

ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def plain_audit(rows, least_docs, top_terms=10):
    """The same audit, one number at a time."""
    groups, held = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = [t.translate(ASCII_LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    found = set()
    for lang in held:
        kept = sorted(t for t, n in held[lang].items() if n >= least_docs)
        sources = {s: c for (l, s), c in groups.items() if l == lang}

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def f(p, q):
            return (p - q) ** 2 // (p + q)

        of, whole = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for s in sources:
            pairs = [(-sum(f(of[s][t], of[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(-f(of[s][t], whole[t]), t) for t in kept if sources[s][t] and of[s][t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:top_terms])):
                found |= {(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return found


def check(spark, rows, least_docs):
    docs = spark.createDataFrame(rows, "lang string, source string, text string, term string, docs long" if rows and len(rows[0]) == 5 else "lang string, source string, text string")
    got = audit_sources(docs, least_docs)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    got = [tuple(r) for r in got.collect()]
    assert len(got) == len(set(got)) and set(got) == plain_audit([r[:3] for r in rows], least_docs)
    return got


@pytest.mark.parametrize("least_docs", [1, 2, 100])
def test_audit_equals_plain_arithmetic(spark, least_docs):
    texts = ["The cat sat", "the dog's CAT ran", "Ünder die Katze", "a b c d a", None, "", "123 !", "cat cat cat é É"]
    rows = [(lang, source, texts[(i * 5 + j) % len(texts)]) for i, lang in enumerate(["en", "de", None, ""]) for j, source in enumerate(["a", "b", None, "c", "a", "b"])]
    rows += [("fr", "alone", text) for text in ODD_TEXTS] + [("fr", "empty", None), ("it", "x", "1"), ("it", "y", None)]
    assert check(spark, rows, least_docs)


def test_clashing_columns_and_no_rows(spark):
    check(spark, [("en", "a", "one two", "x", 5), ("en", "b", "two three", "y", 6)], 1)
    assert check(spark, [], 1) == []
