"""Reports on how pages do over time: what breaks out of its daily rhythm, and what stays on top."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetally.functions import hour_number
from pagetally.operators.facts import distinct_facts, with_label_value
from pagetally.operators.ranking import RANK_PAGES_SQL, TOP_N, top_pages

#: Hours before an hour that its views are compared with.
DAY_HOURS = 24


def trending_pages(facts: DataFrame, n: int = TOP_N) -> DataFrame:
    """Per language and hour, the ``n`` pages whose views most exceed their own peak of the 24 hours before.

    A page without views in those hours has a peak of 0; only pages above their
    peak are listed.  Hours less than a day after the table's first hour have no
    full day before them and are not reported.  Identical fact rows count once,
    different totals of a page-hour add up.  Rows whose label is no valid hour are
    left out.

    The views of a page are gathered once, where a window over its hours finds the
    peak; such a group has one row an hour.  The ranking is trimmed to ``n`` rows in
    every task before its shuffle.
    """
    number = hour_number(F.col("Date_time"))
    # The window without a key runs over the distinct hours only.
    at = F.struct(number.alias("number"), F.min(number).over(Window.partitionBy()).alias("first"))
    rows = with_label_value(distinct_facts(facts), at, "at").where(F.col("at.number").isNotNull())
    hourly = (
        rows.repartition("Language", "Page")
        .groupBy("Language", "Page", "Date_time", "at")
        .agg(F.sum("Total_views").alias("views"))
    )
    day_before = Window.partitionBy("Language", "Page").orderBy("at.number").rangeBetween(-DAY_HOURS, -1)
    surging = (
        hourly.withColumn("previous_peak", F.coalesce(F.max("views").over(day_before), F.lit(0)))
        .withColumn("surge", F.col("views") - F.col("previous_peak"))
        .where((F.col("surge") > 0) & (F.col("at.number") - F.col("at.first") >= DAY_HOURS))
    )
    order = Window.partitionBy("Language", "Date_time").orderBy(F.desc("surge"), F.asc("Page"))
    ranked = surging.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select("Date_time", "Language", F.col("rank").cast("long").alias("rank"), "Page", "views", "previous_peak", "surge")


def top_page_stays(facts: DataFrame, n: int = TOP_N) -> DataFrame:
    """Each unbroken stretch of hours in which a page is among the ``n`` most viewed of its language.

    An hour that the table lacks ends a stay.  A label that is no valid hour is a
    stay of its own.  Only the pages on top, a few rows per language and hour, are
    gathered by page.
    """
    keys = ["Language", "Page"]
    top = top_pages(facts, n).groupBy(*keys, "Date_time").agg(F.min("rank").alias("rank"))
    # Consecutive hours grow as the row number does, so their difference names the stay.
    hour, place = hour_number(F.col("Date_time")), F.row_number().over(Window.partitionBy(*keys).orderBy("hour", "Date_time"))
    placed = top.withColumn("hour", hour).withColumn("stay", F.coalesce((F.col("hour") - place).cast("string"), "Date_time"))
    return placed.groupBy(*keys, "stay").agg(
        F.min("Date_time").alias("first_hour"), F.max("Date_time").alias("last_hour"),
        F.count(F.lit(1)).alias("hours"), F.min("rank").alias("best_rank"),
    ).drop("stay")


# Reference SQL, over a table or view named view_facts.
TRENDING_PAGES_SQL = """
WITH d AS (SELECT DISTINCT Language, Page, Total_views, Date_time FROM view_facts),
h AS (SELECT Language, Page, Date_time, CAST(SUM(Total_views) AS BIGINT) AS views,
             CAST(epoch(strptime(Date_time, '%Y/%m/%d-%H')) AS BIGINT) // 3600 AS n
      FROM d GROUP BY Language, Page, Date_time),
p AS (SELECT *, coalesce(max(views) OVER (PARTITION BY Language, Page ORDER BY n RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING), 0) AS previous_peak
      FROM h),
r AS (SELECT *, views - previous_peak AS surge,
             ROW_NUMBER() OVER (PARTITION BY Language, Date_time ORDER BY views - previous_peak DESC, Page) AS rank
      FROM p WHERE views > previous_peak AND n >= (SELECT min(n) FROM h) + 24)
SELECT Date_time, Language, rank, Page, views, previous_peak, surge FROM r
WHERE rank <= 10 ORDER BY Date_time, Language NULLS FIRST, rank
"""

TOP_PAGE_STAYS_SQL = f"""
WITH t AS (SELECT Language, Page, Date_time, min(rank) AS rank, strptime(Date_time, '%Y/%m/%d-%H') AS h
           FROM ({RANK_PAGES_SQL}) WHERE rank <= 10 GROUP BY Language, Page, Date_time),
s AS (SELECT *, h - to_hours(ROW_NUMBER() OVER (PARTITION BY Language, Page ORDER BY h)) AS stay FROM t)
SELECT Language, Page, min(Date_time) AS first_hour, max(Date_time) AS last_hour, COUNT(*) AS hours, min(rank) AS best_rank
FROM s GROUP BY Language, Page, stay
"""
