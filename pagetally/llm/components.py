"""Connected components of a graph of links, found by Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pagetally.llm.scratch import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it reaches) for every node of ``links`` (``a``, ``b``).

    Each pass hangs the larger neighbours of every node, then the smaller ones,
    on the smallest node known there, until every node hangs on its root.  The
    number of passes grows with the logarithm of the longest chain.  Links with
    a null end are left out; a link from a node to itself makes it a component.
    """
    links = written(links.where("a is not null and b is not null"), "links")
    loops = links.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("root"))
    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(smallest, "a")
        hung = smaller.select(F.col("b").alias("a"), F.col("least").alias("b")).union(smallest.select("a", "least"))
        after = written(hung.where("a <> b").distinct(), "links")
        changed = after.exceptAll(edges).limit(1).count() or edges.exceptAll(after).limit(1).count()
        edges = after
        if not changed:
            break
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(edges.select("b", "b")).union(loops).groupBy("node").agg(F.min("root").alias("root"))
