"""The fetch log: one row per attempt to fetch an hourly dump URL.

An attempt may be logged twice as identical rows, so attempts are counted as
distinct ``fetch_id`` values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.functions import hour_label_from_file, is_page_dump
from pagetally.operators.facts import hour_span, hours_between
from pagetally.sources.fetch import manifest_of_hours


def fetch_outcomes(log: DataFrame) -> DataFrame:
    """Per file: distinct attempts, the status of the latest attempt, and whether any succeeded.

    The latest attempt is the one with the latest ``fetched_at``, ties by the
    larger ``fetch_id``.
    """
    return log.groupBy("file_name").agg(
        F.count_distinct("fetch_id").alias("attempts"),
        F.max_by("http_status", F.struct("fetched_at", "fetch_id")).alias("final_status"),
        F.bool_or(F.col("http_status") == 200).alias("fetched"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def missing_hours(spark: SparkSession, log: DataFrame, start: str, end: str) -> DataFrame:
    """Hours of [start, end] with no successful page-dump fetch, and their attempt counts."""
    per_hour = (
        log.where(is_page_dump(F.col("file_name")))
        .groupBy(hour_label_from_file(F.col("file_name")).alias("Date_time"))
        .agg(
            F.count_distinct("fetch_id").alias("attempts"),
            F.bool_or(F.col("http_status") == 200).alias("fetched"),
        )
    )
    return (
        hours_between(spark, start, end)
        .join(per_hour, "Date_time", "left")
        .where(~F.coalesce(F.col("fetched"), F.lit(False)))
        .select("Date_time", F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"))
    )


# Public location of the hourly page-count dumps, laid out as YYYY/YYYY-MM/<file>.
PUBLIC_DUMPS_BASE_URL = "https://dumps.wikimedia.org/other/pagecounts-raw"


def logged_span_manifest(log: DataFrame, base_url: str = PUBLIC_DUMPS_BASE_URL) -> DataFrame:
    """The manifest of every hour from the first to the last page dump in the log.

    These are the URLs a fetch over the logged span requests, hours never
    tried included, so a rerun over the same span can be planned from the
    log alone.  Files of other names are ignored.
    """
    hours = log.where(is_page_dump(F.col("file_name"))).select(hour_label_from_file(F.col("file_name")).alias("Date_time"))
    return manifest_of_hours(hour_span(hours), base_url)


# Reference SQL, over a table or view named dump_fetches.
FETCH_OUTCOMES_SQL = """
SELECT file_name, COUNT(DISTINCT fetch_id) AS attempts,
       arg_max(http_status, (fetched_at, fetch_id)) AS final_status,
       bool_or(http_status = 200) AS fetched,
       MIN(fetched_at) AS first_fetched_at, MAX(fetched_at) AS last_fetched_at
FROM dump_fetches GROUP BY file_name
"""

MISSING_HOURS_SQL = """
WITH h AS (
  SELECT strftime(t, '%Y/%m/%d-%H') AS Date_time
  FROM generate_series(TIMESTAMP '2012-01-01 00:00:00', TIMESTAMP '2012-01-03 23:00:00', INTERVAL 1 HOUR) s(t)),
f AS (
  SELECT regexp_replace(file_name, '^pagecounts-([0-9]{4})([0-9]{2})([0-9]{2})-([0-9]{2})[0-9]{4}(\\.gz)?$', '\\1/\\2/\\3-\\4') AS Date_time,
         COUNT(DISTINCT fetch_id) AS attempts, bool_or(http_status = 200) AS fetched
  FROM dump_fetches
  WHERE regexp_matches(file_name, '^pagecounts-([0-9]{4})([0-9]{2})([0-9]{2})-([0-9]{2})[0-9]{4}(\\.gz)?$')
  GROUP BY 1)
SELECT h.Date_time, CAST(coalesce(f.attempts, 0) AS BIGINT) AS attempts
FROM h LEFT JOIN f ON h.Date_time = f.Date_time
WHERE NOT coalesce(f.fetched, false)
"""

LOGGED_SPAN_MANIFEST_SQL = """
WITH f AS (
  SELECT strptime(regexp_replace(file_name, '^pagecounts-([0-9]{4})([0-9]{2})([0-9]{2})-([0-9]{2})[0-9]{4}(\\.gz)?$', '\\1\\2\\3\\4'),
                  '%Y%m%d%H') AS t
  FROM dump_fetches
  WHERE regexp_matches(file_name, '^pagecounts-([0-9]{4})([0-9]{2})([0-9]{2})-([0-9]{2})[0-9]{4}(\\.gz)?$')),
b AS (SELECT min(t) AS lo, max(t) AS hi FROM f),
h AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS t FROM b WHERE lo IS NOT NULL)
SELECT strftime(t, '%Y/%m/%d-%H') AS Date_time,
       strftime(t, 'pagecounts-%Y%m%d-%H0000.gz') AS file_name,
       '""" + PUBLIC_DUMPS_BASE_URL + """' || strftime(t, '/%Y/%Y-%m/pagecounts-%Y%m%d-%H0000.gz') AS url
FROM h
"""
