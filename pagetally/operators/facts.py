"""Building and auditing the fact table of views per language, page and hour.

Repeated appending loads leave identical copies of a row, and a corrected
reload can leave a second, different total for the same page-hour.  Reports
therefore read :func:`distinct_facts`: identical copies count once, different
totals all stay.  Totals are never summed a second time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetally.functions import hour_label, padded_hour, parse_hour, try_parse_hour
from pagetally.schemas import FACT_COLUMNS
from pagetally.session import new_scratch_path


def sum_page_views(records: DataFrame) -> DataFrame:
    """Views summed per language, page and hour; bytes are dropped.

    This merges the rows that sister-project folding made collide.  Spark
    combines partial sums before the shuffle, so a hot page costs one row per
    task on the wire.
    """
    return (
        records.groupBy("Language", "Page", "Date_time")
        .agg(F.sum("View_count").alias("Total_views"))
        .select(*FACT_COLUMNS)
    )


def empty_language_as_null(facts: DataFrame) -> DataFrame:
    """An empty language code stored as null, as a CSV round trip stores it."""
    lang = F.when(F.col("Language") != "", F.col("Language"))
    return facts.withColumn("Language", lang)


def distinct_facts(facts: DataFrame) -> DataFrame:
    """One row per distinct (Language, Page, Total_views, Date_time); nulls compare equal."""
    return facts.select(*FACT_COLUMNS).distinct()


def in_hours(facts: DataFrame, first: str | None = None, last: str | None = None) -> DataFrame:
    """Rows whose hour label lies in [first, last]; either bound may be open.

    Bounds may omit zero padding; they are padded first, so the comparison
    with the table's labels is a plain text range that prunes the partitions
    of a table partitioned by ``Date_time``.
    """
    cond = F.lit(True)
    if first is not None:
        cond = cond & (F.col("Date_time") >= padded_hour(first))
    if last is not None:
        cond = cond & (F.col("Date_time") <= padded_hour(last))
    return facts.where(cond)


def with_label_value(rows: DataFrame, value: Column, name: str) -> DataFrame:
    """``rows`` with column ``name``, a value made from ``Date_time`` alone.

    Parsing and formatting a label costs more than all else that is done with a
    row.  So it is done once for each hour, and the small result, stored first so
    that Spark knows its size, is joined on.
    """
    path = new_scratch_path(rows.sparkSession, "hours")
    rows.select("Date_time").distinct().select("Date_time", value.alias(name)).write.parquet(path)
    return rows.join(rows.sparkSession.read.parquet(path), "Date_time", "left")


def reload_conflicts(facts: DataFrame) -> DataFrame:
    """Page-hours with two or more different totals, which reports count more than once."""
    return (
        # Gathered by page-hour once; the distinct count then needs no second shuffle.
        facts.repartition("Language", "Page", "Date_time")
        .groupBy("Language", "Page", "Date_time")
        .agg(
            F.count_distinct("Total_views").alias("n_totals"),
            F.count(F.lit(1)).alias("n_rows"),
            F.min("Total_views").alias("min_total"),
            F.max("Total_views").alias("max_total"),
        )
        .where(F.col("n_totals") >= 2)
    )


def per_page_hour(facts: DataFrame) -> DataFrame:
    """Per page and hour: its ``rows``, its distinct ``totals`` and the sum of these as ``views``.

    Both aggregations run where the page-hour's rows were gathered, so the fact
    rows are shuffled once.
    """
    keys = ["Language", "Page", "Date_time"]
    distinct = facts.repartition(*keys).groupBy(*keys, "Total_views").agg(F.count(F.lit(1)).alias("copies"))
    return distinct.groupBy(*keys).agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("totals"), F.sum("Total_views").alias("views")
    )


def hour_load_summary(facts: DataFrame) -> DataFrame:
    """Per hour: rows, distinct rows, pages, reload conflicts, and views over distinct rows.

    The fact rows are gathered by page-hour once.  There, copies of a row are
    counted first and then the page-hour's distinct totals, both by hash.  The
    per-hour step shuffles partial sums.
    """
    per_page = per_page_hour(facts)
    return (
        per_page.groupBy("Date_time")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("totals").alias("distinct_rows"),
            F.count(F.lit(1)).alias("pages"),
            F.count_if(F.col("totals") >= 2).alias("conflicts"),
            F.sum("views").alias("views"),
        )
        .select(
            "Date_time",
            F.col("rows").cast("long").alias("rows"),
            F.col("distinct_rows").cast("long").alias("distinct_rows"),
            "pages",
            "conflicts",
            (F.col("rows") > F.col("distinct_rows")).alias("reloaded"),
            F.col("views").cast("long").alias("views"),
        )
    )


def language_hour_totals(facts: DataFrame) -> DataFrame:
    """Views and distinct pages per language and hour, over distinct fact rows.

    The fact rows cross the network once; the per-hour step shuffles only
    partial sums.
    """
    return per_page_hour(facts).groupBy("Language", "Date_time").agg(
        F.sum("views").alias("views"), F.count(F.lit(1)).alias("pages")
    )


def hours_between(spark, start: str, end: str) -> DataFrame:
    """Every hour label from ``start`` to ``end``, both inclusive, in one-hour steps.

    Bounds are ``year/month/day-hour`` with optional zero padding.  The range
    is empty when start is after end.
    """
    a, b = parse_hour(F.lit(start)), parse_hour(F.lit(end))
    seq = F.when(a <= b, F.sequence(a, b, F.expr("INTERVAL 1 HOUR")))
    return spark.range(1).select(F.explode(seq).alias("hour")).select(hour_label(F.col("hour")).alias("Date_time"))


def hour_span(rows: DataFrame) -> DataFrame:
    """Every hour label from the earliest to the latest ``Date_time`` of ``rows``, both inclusive.

    Hours of the span that ``rows`` lacks are listed too, so the span is the
    range a reload or a gap check covers.  Every task reduces its rows to their
    distinct hours, so labels are parsed once and few rows cross the network; the
    output has one row per hour of the span, whatever the size of ``rows``.  Labels that are no valid hour are ignored; empty when
    ``rows`` holds no valid label.
    """
    ts = try_parse_hour(F.col("Date_time"))
    bounds = rows.select("Date_time").distinct().agg(F.min(ts).alias("lo"), F.max(ts).alias("hi")).where(F.col("lo").isNotNull())
    seq = F.sequence(F.col("lo"), F.col("hi"), F.expr("INTERVAL 1 HOUR"))
    return bounds.select(F.explode(seq).alias("hour")).select(hour_label(F.col("hour")).alias("Date_time"))


def missing_fact_hours(spark, facts: DataFrame, start: str, end: str) -> DataFrame:
    """Hours of [start, end] for which the fact table holds no row."""
    present = in_hours(facts, start, end).select("Date_time").distinct()
    return hours_between(spark, start, end).join(present, "Date_time", "left_anti")


# Reference SQL of the audits, over a table or view named view_facts.
RELOAD_CONFLICTS_SQL = """
SELECT Language, Page, Date_time,
       COUNT(DISTINCT Total_views) AS n_totals, COUNT(*) AS n_rows,
       MIN(Total_views) AS min_total, MAX(Total_views) AS max_total
FROM view_facts
GROUP BY Language, Page, Date_time
HAVING COUNT(DISTINCT Total_views) >= 2
"""

HOUR_LOAD_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT Language, Page, Total_views, Date_time FROM view_facts),
p AS (SELECT Date_time, Language, Page, COUNT(*) AS totals, SUM(Total_views) AS views
      FROM d GROUP BY Date_time, Language, Page),
r AS (SELECT Date_time, COUNT(*) AS rows FROM view_facts GROUP BY Date_time)
SELECT r.Date_time, r.rows, CAST(SUM(p.totals) AS BIGINT) AS distinct_rows, COUNT(*) AS pages,
       COUNT(*) FILTER (WHERE p.totals >= 2) AS conflicts, r.rows > SUM(p.totals) AS reloaded,
       CAST(SUM(p.views) AS BIGINT) AS views
FROM r JOIN p ON r.Date_time = p.Date_time
GROUP BY r.Date_time, r.rows
"""

LANGUAGE_HOUR_TOTALS_SQL = """
SELECT Language, Date_time, CAST(SUM(Total_views) AS BIGINT) AS views, COUNT(DISTINCT Page) AS pages
FROM (SELECT DISTINCT Language, Page, Total_views, Date_time FROM view_facts)
GROUP BY Language, Date_time
"""

DISTINCT_FACTS_SQL = "SELECT DISTINCT Language, Page, Total_views, Date_time FROM view_facts"

MISSING_FACT_HOURS_SQL = """
SELECT strftime(h, '%Y/%m/%d-%H') AS Date_time
FROM generate_series(TIMESTAMP '2012-01-01 00:00:00', TIMESTAMP '2012-01-03 23:00:00', INTERVAL 1 HOUR) t(h)
WHERE strftime(h, '%Y/%m/%d-%H') NOT IN (SELECT DISTINCT Date_time FROM view_facts)
"""

HOUR_SPAN_SQL = """
WITH b AS (SELECT min(strptime(Date_time, '%Y/%m/%d-%H')) AS lo, max(strptime(Date_time, '%Y/%m/%d-%H')) AS hi
           FROM view_facts)
SELECT strftime(h, '%Y/%m/%d-%H') AS Date_time
FROM (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS h FROM b WHERE lo IS NOT NULL)
"""
