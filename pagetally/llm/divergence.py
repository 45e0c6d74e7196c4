"""How far the words of sources of one language differ, and which words set a source apart.

Each text is turned into terms by one translation of its bytes and one split.
A document's terms are counted by themselves, and only terms that occur are
carried on.  A term's share in a source is smoothed and held in billionths, so
that every sum is exact and any number of tasks gives the same result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from pagetally.llm.scratch import written

#: A-Z as a-z; a-z and bytes of characters beyond ASCII as they are; all others as blanks.
TERM_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))
#: Terms of single documents that a task adds up at once.
TERMS_AT_ONCE = 1 << 19
#: Shares are counted in billionths.
WHOLE = 1_000_000_000


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``docs`` that hold it and its ``count`` in them.

    The empty term stands for the source itself: it has one row, with count 0,
    for every source, even one without any term.
    """

    def added_up(groups: list[tuple], sizes: list[int], terms: list[bytes], counts: list[int]) -> pa.RecordBatch:
        group = pa.array(np.repeat(np.arange(len(groups)), sizes))
        named = pa.table({"lang": pa.array([g[0] for g in groups], pa.string()), "source": pa.array([g[1] for g in groups], pa.string())})
        rows = named.take(group).append_column("term", pa.array(terms, pa.binary())).append_column("count", pa.array(counts, pa.int64()))
        sums = rows.group_by(["lang", "source", "term"]).aggregate([("count", "count"), ("count", "sum")])
        return sums.select(["lang", "source", "term", "count_count", "count_sum"]).combine_chunks().to_batches()[0]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, sizes, terms, counts = [], [], [], []
        for batch in batches:
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                found = Counter(text.as_py().translate(TERM_BYTES).split())
                found[b""] = 0
                groups.append((lang, source))
                sizes.append(len(found))
                terms.extend(found)
                counts.extend(found.values())
                if len(terms) >= TERMS_AT_ONCE:
                    yield added_up(groups, sizes, terms, counts)
                    groups, sizes, terms, counts = [], [], [], []
        if groups:
            yield added_up(groups, sizes, terms, counts)

    texts = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")], F.coalesce("text", F.lit("")).cast("binary"))
    found = texts.mapInArrow(count, "lang string, source string, term binary, docs long, count long")
    return found.groupBy("lang", "source", F.col("term").cast("string").alias("term")).agg(F.sum("docs").alias("docs"), F.sum("count").alias("count"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term that occurs ``count`` times among ``total`` occurrences of ``terms`` terms, in billionths, from 1 up."""
    part = F.lit(WHOLE).cast("decimal(10,0)") * (count + 2).cast("decimal(20,0)")
    return F.call_function("div", part, F.greatest(total + 2 * terms, F.lit(1)).cast("decimal(20,0)")) + 1


def distance(p: Column, q: Column) -> Column:
    """Squared difference of two shares over their sum, rounded down."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def _pair_distances(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``a``, ``b`` and ``value`` for every two sources ``a`` < ``b`` of a language.

    Most sources lack most terms.  A pair's sum is first taken as if no term
    occurred in both sources, from the number of terms that have each count in
    one of them; then the terms that do occur in both are set right.
    """
    one, other = (groups.select("lang", "terms", *[F.col(c).alias(f"{name}_{c}") for c in ("source", "total", "held", "absent")]) for name in "ab")
    pairs = one.join(other.drop("terms"), "lang")
    neither = pairs.where("a_source < b_source").select(
        "lang", F.col("a_source").alias("a"), F.col("b_source").alias("b"),
        ((F.col("terms") - F.col("a_held") - F.col("b_held")) * distance(F.col("a_absent"), F.col("b_absent"))).alias("value"),
    )
    in_source = kept.select("lang", F.explode("sources").alias("in")).groupBy("lang", F.col("in.source").alias("a_source"), F.col("in.count").alias("count"))
    in_one = in_source.agg(F.count("*").alias("n")).join(pairs.where("a_source != b_source"), ["lang", "a_source"]).select(
        "lang", F.least("a_source", "b_source").alias("a"), F.greatest("a_source", "b_source").alias("b"),
        (F.col("n") * distance(share(F.col("count"), F.col("a_total"), F.col("terms")), F.col("b_absent"))).alias("value"),
    )
    met = kept.select("lang", "sources", F.explode("sources").alias("a")).select(
        "lang", "a", F.explode(F.filter("sources", lambda x: x["source"] > F.col("a.source"))).alias("b"))
    met = met.groupBy("lang", *[F.col(f"{name}.{c}").alias(f"{name}_{c}") for name in "ab" for c in ("source", "count")]).agg(F.count("*").alias("n"))
    a, b = (share(F.col(f"{name}_count"), F.col(f"{name}_total"), F.col("terms")) for name in "ab")
    no_a, no_b = F.col("a_absent"), F.col("b_absent")
    in_both = met.join(pairs, ["lang", "a_source", "b_source"]).select(
        "lang", F.col("a_source").alias("a"), F.col("b_source").alias("b"),
        (F.col("n") * (distance(a, b) - distance(a, no_b) - distance(no_a, b) + distance(no_a, no_b))).alias("value"),
    )
    return neither.union(in_one).union(in_both).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, least_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """Compares the sources of each language by the terms that at least ``least_docs`` of its documents hold.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  In
    part ``pair``, ``item`` is another source of the language and ``value`` their
    distance: 0 for equal shares of all terms, about two billion for no term in
    common.  In part ``term``, ``item`` is one of the ``top_terms`` terms that set
    the source apart from its whole language.  Ranks start at 1 with the largest
    value; ties go by code point.

    A null text, lang or source counts as empty.  A language without terms has
    pairs of value 0.  Repeated rows count each.
    """
    sums = written(count_terms(docs), "terms")
    found = sums.where("term != ''").groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("count").alias("count"), F.collect_list(F.struct("source", "count")).alias("sources"))
    kept = written(found.where(F.col("docs") >= least_docs).drop("docs"), "kept-terms")
    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("count").alias("lang_total"))
    held = kept.select("lang", F.explode("sources").alias("in")).groupBy("lang", F.col("in.source").alias("source")).agg(
        F.count("*").alias("held"), F.sum("in.count").alias("total"))
    groups = sums.where("term = ''").select("lang", "source").join(languages, "lang", "left").join(held, ["lang", "source"], "left").na.fill(0)
    groups = written(groups.withColumn("absent", share(F.lit(0), F.col("total"), F.col("terms"))), "sources")

    pairs = _pair_distances(kept, groups).select("lang", F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair"), "value")
    pairs = pairs.select("lang", F.col("pair.a").alias("source"), F.lit("pair").alias("part"), F.col("pair.b").alias("item"), "value")
    shares = kept.select("lang", "term", F.col("count").alias("lang_count"), F.explode("sources").alias("in")).select("lang", "term", "lang_count", "in.*").join(
        groups, ["lang", "source"]).select(
        "lang", "source", "term", share(F.col("count"), F.col("total"), F.col("terms")).alias("p"),
        share(F.col("lang_count"), F.col("lang_total"), F.col("terms")).alias("q"))
    terms = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), distance(F.col("p"), F.col("q")).alias("value"))
    largest_first = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", largest_first).union(terms.withColumn("rank", largest_first).where(F.col("rank") <= top_terms))
