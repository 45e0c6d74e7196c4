"""The daily table: views per language, page and day, for keeping longer than the hourly facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAY = "day"
DAILY_COLUMNS = ("Language", "Page", DAY, "Total_views", "hours", "peak_hour")


def daily_rollup(facts: DataFrame) -> DataFrame:
    """Per language, page and day: the views, the number of hours with views and the hour with the largest total.

    Identical fact rows count once, so an hour loaded twice changes nothing;
    different totals of one page-hour add up.  Of equal totals, the earliest hour
    is the peak.  The fact rows are gathered by page and day once.
    """
    keys = ["Language", "Page", DAY]
    rows = facts.withColumn(DAY, F.substring_index("Date_time", "-", 1)).repartition(*keys)
    distinct = rows.groupBy(*keys, "Date_time", "Total_views").agg(F.count(F.lit(1)).alias("copies"))
    hourly = distinct.groupBy(*keys, "Date_time").agg(F.sum("Total_views").alias("views"), F.max("Total_views").alias("most"))
    peak = F.min(F.struct((-F.col("most")).alias("least"), "Date_time"))
    daily = hourly.groupBy(*keys).agg(F.sum("views").alias("Total_views"), F.count(F.lit(1)).alias("hours"), peak.alias("peak"))
    return daily.select(*keys, "Total_views", "hours", F.col("peak.Date_time").alias("peak_hour"))


# Reference SQL, over a table or view named view_facts.
DAILY_ROLLUP_SQL = """
WITH d AS (SELECT DISTINCT Language, Page, Total_views, Date_time FROM view_facts)
SELECT Language, Page, split_part(Date_time, '-', 1) AS day, CAST(SUM(Total_views) AS BIGINT) AS Total_views,
       COUNT(DISTINCT Date_time) AS hours, arg_min(Date_time, (-Total_views, Date_time)) AS peak_hour
FROM d GROUP BY 1, 2, 3
"""
