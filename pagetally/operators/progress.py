"""How far each hour of a range got on its way from the dump site to the fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.functions import hour_label_from_clean_file, hour_label_from_file
from pagetally.operators.facts import hours_between, in_hours


def _per_file(rows: DataFrame, **sums: Column) -> DataFrame:
    """Sums per file, so that the hour is taken from each file's name and not from each row's."""
    return rows.groupBy("file_name").agg(*[value.alias(name) for name, value in sums.items()])


def hour_progress(
    spark: SparkSession, fetches: DataFrame, dump_lines: DataFrame, csv_lines: DataFrame, facts: DataFrame, start: str, end: str
) -> DataFrame:
    """For every hour of [start, end]: whether it was fetched, the rows it has at each step, and the step to run next.

    ``next_step`` is ``none`` for an hour that is loaded or whose clean files hold
    just headers, ``load`` or ``ingest`` where rows wait for that step, else
    ``fetch``.  Each table is counted in one pass with partial sums; of the facts,
    only the range is read.
    """
    # Names of other files are no hour labels, so they meet no hour below.
    fetched = _per_file(fetches, fetched=F.bool_or(F.col("http_status") == 200))
    landed = _per_file(dump_lines, landed_lines=F.count(F.lit(1)))
    cleaned = _per_file(csv_lines, clean_rows=F.count_if(F.col("line_no") != 1))
    from_dump, from_clean = hour_label_from_file(F.col("file_name")), hour_label_from_clean_file(F.col("file_name"))
    by_hour = [
        fetched.groupBy(from_dump.alias("Date_time")).agg(F.bool_or("fetched").alias("fetched")),
        landed.groupBy(from_dump.alias("Date_time")).agg(F.sum("landed_lines").alias("landed_lines")),
        cleaned.groupBy(from_clean.alias("Date_time")).agg(F.sum("clean_rows").alias("clean_rows")),
        in_hours(facts, start, end).groupBy("Date_time").agg(F.count(F.lit(1)).alias("fact_rows")),
    ]
    hours = hours_between(spark, start, end)
    for found in by_hour:
        hours = hours.join(found, "Date_time", "left")
    step = (
        F.when(F.col("fact_rows") > 0, "none")
        .when(F.col("clean_rows") > 0, "load")
        .when(F.col("clean_rows") == 0, "none")
        .when(F.col("landed_lines") > 0, "ingest")
        .otherwise("fetch")
    )
    rows = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("landed_lines", "clean_rows", "fact_rows")]
    return hours.select("Date_time", F.coalesce("fetched", F.lit(False)).alias("fetched"), *rows, step.alias("next_step"))


# Reference SQL for 2011/12/31-18 to 2012/1/4-5, over views named dump_fetches, dump_lines, csv_lines and view_facts.
_DUMP_HOUR = r"""regexp_extract(file_name, '^pagecounts-([0-9]{8}-[0-9]{2})[0-9]{4}(\.gz)?$', 1)"""
_CLEAN_HOUR = r"""regexp_extract(file_name, '(^|/)pagecounts-([0-9]{8}-[0-9]{2})[0-9]{4}\.csv$', 2)"""
HOUR_PROGRESS_SQL = f"""
WITH h AS (
  SELECT strftime(t, '%Y/%m/%d-%H') AS Date_time, strftime(t, '%Y%m%d-%H') AS k
  FROM generate_series(TIMESTAMP '2011-12-31 18:00:00', TIMESTAMP '2012-01-04 05:00:00', INTERVAL 1 HOUR) s(t)),
f AS (SELECT {_DUMP_HOUR} AS k, bool_or(http_status = 200) AS fetched FROM dump_fetches GROUP BY 1),
l AS (SELECT {_DUMP_HOUR} AS k, COUNT(*) AS n FROM dump_lines GROUP BY 1),
c AS (SELECT {_CLEAN_HOUR} AS k, COUNT(*) FILTER (WHERE line_no <> 1) AS n FROM csv_lines GROUP BY 1),
v AS (SELECT Date_time, COUNT(*) AS n FROM view_facts GROUP BY 1)
SELECT h.Date_time, coalesce(f.fetched, false) AS fetched, coalesce(l.n, 0) AS landed_lines,
       coalesce(c.n, 0) AS clean_rows, coalesce(v.n, 0) AS fact_rows,
       CASE WHEN v.n > 0 THEN 'none' WHEN c.n > 0 THEN 'load' WHEN c.n = 0 THEN 'none'
            WHEN l.n > 0 THEN 'ingest' ELSE 'fetch' END AS next_step
FROM h LEFT JOIN f ON h.k = f.k LEFT JOIN l ON h.k = l.k LEFT JOIN c ON h.k = c.k LEFT JOIN v ON h.Date_time = v.Date_time
"""
