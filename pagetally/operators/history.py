"""The fact table regrouped by page: one row holds the whole view history of a page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetally.operators.facts import distinct_facts

HISTORY_COLUMNS = ("Language", "Page", "first_hour", "last_hour", "hours", "Total_views", "history")


def page_history(facts: DataFrame, parts: int | None = None) -> DataFrame:
    """Per language and page: its views in each hour, in order, and their sum.

    ``history`` has one entry for each hour with a row.  Identical fact rows count
    once, so an hour loaded twice changes nothing; different totals of a page-hour
    add up.  Copies are dropped before the rows are gathered by page title, into
    ``parts`` partitions if given; a page then has at most one row an hour and
    total.
    """
    gathered = distinct_facts(facts).repartition(*([parts] if parts else []), "Page")
    hourly = gathered.groupBy("Language", "Page", "Date_time").agg(F.sum("Total_views").alias("Total_views"))
    entries = F.sort_array(F.collect_list(F.struct("Date_time", "Total_views")))
    pages = hourly.groupBy("Language", "Page").agg(
        F.min("Date_time").alias("first_hour"), F.max("Date_time").alias("last_hour"), F.count(F.lit(1)).alias("hours"),
        F.sum("Total_views").alias("Total_views"), entries.alias("history"),
    )
    return pages.select(*HISTORY_COLUMNS)


# Reference SQL, over a table or view named view_facts.
PAGE_HISTORY_SQL = """
WITH h AS (SELECT Language, Page, Date_time, CAST(SUM(Total_views) AS BIGINT) AS views
           FROM (SELECT DISTINCT Language, Page, Total_views, Date_time FROM view_facts)
           GROUP BY Language, Page, Date_time)
SELECT Language, Page, min(Date_time) AS first_hour, max(Date_time) AS last_hour, COUNT(*) AS hours,
       CAST(SUM(views) AS BIGINT) AS Total_views, list((Date_time, views) ORDER BY Date_time) AS history
FROM h GROUP BY Language, Page
"""
