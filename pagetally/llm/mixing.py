"""Mixing sources of documents to target shares of a token budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from pagetally.llm.scratch import written

#: Stretches into which each source's random keys are dealt.  Each is summed and numbered by itself.
STRETCHES = 4096
SEED = 7


def source_targets(sizes: DataFrame, weights: list[float], max_epochs: float, budget: Column | None = None) -> DataFrame:
    """``target`` of each source of ``sizes`` (``source``, ``source_size``): its share of the budget.

    ``weights`` go to the sources in code-point order, null last, and repeat.
    The budget, all sizes together unless given, is shared by weight.  No target
    is above ``max_epochs`` times its source's size; what is cut off is shared
    among the others by weight, until none is above.  At the end all sources
    below their limit have the same target per weight: the largest level found
    by going through the sources from the lowest limit per weight up.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    by_weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    ranked = sizes.withColumn("weight", by_weight).withColumn("limit", F.col("source_size") * F.lit(float(max_epochs)))
    everything = Window.partitionBy()
    lowest_first = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = lowest_first.rowsBetween(Window.unboundedPreceding, -1)
    onward = lowest_first.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything) if budget is None else budget
    left = total - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    levels = ranked.withColumn("level", left / F.sum("weight").over(onward))
    level = F.max("level").over(everything)
    return levels.select("source", "source_size", F.least("limit", F.col("weight") * level).alias("target"))


def mix_sources(
    docs: DataFrame, size: Column, weights: list[float] = [5, 2, 1], max_epochs: float = 3, seed: int = SEED, carried: list[str] = []
) -> DataFrame:
    """How much of each document a mix takes so that every source meets its target.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``,
    ``taken`` and the ``carried`` columns of ``docs``.  Each source's documents stand in the order of a random key made
    from their id.  The mix takes the whole source as often as its target
    holds it, then documents in that order until the rest of the target is
    used up, to the word: the last document is taken in part.  The same input
    gives the same mix.

    ``size`` is an expression over ``docs``; a null size counts as 0.  A null
    source is a source of its own.  Documents with the same id and source keep
    a fixed order by size; equal ones are interchangeable.  Sizes are summed per
    stretch of keys first, so a source with a third of all rows is dealt to many
    tasks.
    """
    key = F.xxhash64(F.lit(seed), "doc_id")
    rows = docs.select("doc_id", "source", F.coalesce(size, F.lit(0)).cast("long").alias("size"), *carried).withColumns(
        {"key": key, "stretch": F.pmod(F.shiftrightunsigned(key, 40), F.lit(STRETCHES)).cast("int")}
    )
    stretches = rows.groupBy("source", "stretch").agg(F.sum("size").alias("stretch_size"))
    targets = source_targets(stretches.groupBy("source").agg(F.sum("stretch_size").alias("source_size")), weights, max_epochs)
    by_stretch = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = stretches.withColumn("start", F.coalesce(F.sum("stretch_size").over(by_stretch), F.lit(0)))
    starts = starts.join(targets, starts["source"].eqNullSafe(targets["source"])).select(
        starts["source"].alias("of"), F.col("stretch").alias("at"), "start", "source_size", "target"
    )
    by_key = Window.partitionBy("source", "stretch").orderBy("key", "doc_id", "size", *carried).rowsBetween(Window.unboundedPreceding, -1)
    ordered = rows.withColumn("before", F.coalesce(F.sum("size").over(by_key), F.lit(0)))
    placed = ordered.join(starts, ordered["source"].eqNullSafe(starts["of"]) & (ordered["stretch"] == starts["at"]))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    rest = budget - epochs * F.col("source_size") - F.col("start") - F.col("before")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))
    return placed.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"), *carried)


def mixed_documents(docs: DataFrame, size: Column, weights: list[float] = [5, 2, 1], max_epochs: float = 3) -> DataFrame:
    """``docs`` as the mix takes them: each whole document as often as `mix_sources` takes it, rounded.

    A document repeated over several passes is repeated as a row; one that is
    not taken is gone.  Documents without words take no budget and stay once.
    Each source's words are within one document of its target.  Rows that repeat a
    ``doc_id``, or have none, are taken each by itself.
    """
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"), size.alias("size"))
    rows = written(numbered, "numbered")
    sizes = rows.select("row", "doc.doc_id", "doc.source", "size")
    times = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(1).cast("int")
    copies = mix_sources(sizes, F.col("size"), weights, max_epochs, carried=["row"]).where(times > 0).select("row", times.alias("times"))
    repeated = rows.join(copies, "row")
    return repeated.withColumn("copy", F.explode(F.sequence(F.lit(1), "times"))).select("doc.*")
