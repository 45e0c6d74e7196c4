"""End-to-end jobs: ingest dumps to clean CSV, load CSV to the fact table, report.

Each job is one or two Spark jobs over whole folders or tables; nothing loops
over hours or files on the driver.  Counts of rejected rows are gathered with
``DataFrame.observe`` during the same scan that writes the output, so a report
of what was dropped costs no second pass over the input.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pagetally.functions import hour_label_from_file
from pagetally.operators import change, clean, daily, facts, history, landed, languages, ranking, trends
from pagetally.plans import sinks, tables
from pagetally.schemas import CLEAN_COLUMNS
from pagetally.session import setting
from pagetally.sources import cleancsv, cleanfolder, dumps, fetch

log = logging.getLogger(__name__)
EMPTY_RELATION_RULE = "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"


@dataclass(frozen=True)
class IngestOutcome:
    """What an ingest run read and dropped, per cleaning check."""

    lines: int
    kept: int
    invalid_utf8: int
    malformed: int
    excluded: int
    bad_count: int


@dataclass(frozen=True)
class LoadOutcome:
    """What a load run did: rows with bad counts and whether facts were appended.

    ``bad_files`` is counted by the strict load only.
    """

    bad_rows: int
    bad_files: int | None
    loaded: bool
    table: str


def ingest_job(lines: DataFrame, csv_folder: str, words: tuple[str, ...] = clean.EXCLUDED_WORDS) -> IngestOutcome:
    """Cleans dump lines and writes one CSV file per hour under ``csv_folder``.

    Rerunning replaces the hours read and keeps the others; an hour whose dumps
    keep no line gets a file with just the header.  The counts of lines dropped
    by each check (bad counts included) and the hours are observed while the
    files are written.
    """
    obs = Observation("ingest")
    hour = hour_label_from_file(F.col("file_name"))
    reason = F.col("reason")
    classified = clean.classify_lines(lines, words).observe(
        obs,
        F.count(F.lit(1)).alias("lines"),
        F.count_if(reason.isNull()).alias("kept"),
        *[F.count_if(reason == r).alias(r) for r in clean.REASONS],
        F.collect_set(hour).alias("hours"),
        F.collect_set(F.when(reason.isNull(), hour)).alias("kept_hours"),
    )
    records = clean.clean_pagecounts_of(classified)
    # If no row is kept, adaptive execution would cut the observed step out of the plan.
    excluded = "spark.sql.adaptive.optimizer.excludedRules"
    rules = [rule for rule in (lines.sparkSession.conf.get(excluded, None), EMPTY_RELATION_RULE) if rule]
    with setting(lines.sparkSession, excluded, ",".join(rules)):
        sinks.write_clean_csv(records, csv_folder)
    got = obs.get
    named = [(unquote(file).rsplit("/", 1)[-1],) for file in lines.inputFiles()]
    landed = clean.page_dumps(lines.sparkSession.createDataFrame(named, "file_name string")).select(hour).distinct()
    read = {r[0] for r in landed.collect()} | set(got.get("hours") or [])
    emptied = sorted(read - set(got.get("kept_hours") or []))
    if emptied:
        sinks.write_empty_hours(lines.sparkSession, csv_folder, emptied)
    return IngestOutcome(**{k: int(got.get(k) or 0) for k in IngestOutcome.__dataclass_fields__})


def reingest_job(lines: DataFrame, folder: str, words: tuple[str, ...] = clean.EXCLUDED_WORDS) -> list[str]:
    """Ingests landed dumps into a folder of clean files of earlier runs, in place of what it had for their hours.

    The earlier files may lie in any subfolders; their hour comes from their name.
    Afterwards an hour that landed has exactly one clean file, with just a header
    if no line was kept, and all other hours have the files they had.  Nothing is
    copied or moved: the new files go to a subfolder of their own, then
    :mod:`pagetally.sources.cleanfolder` lists them instead of the old ones.  A run
    that fails before that changes nothing.  Returns the hours that landed.
    """
    spark, run = lines.sparkSession, f"{folder.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"
    version, files = cleanfolder.current_files(spark, folder)
    if not version:
        # From here on, files of a run that fails don't count.
        version = 1
        cleanfolder.write_version(files, folder, version)
        files = cleanfolder.current_files(spark, folder)[1]
    ingest_job(lines, run, words)
    new = cleanfolder.listed_files(spark, run)
    landed = sorted({r[0] for r in new.select("Date_time").collect()})
    cleanfolder.write_version(files.where(~F.col("Date_time").isin(landed)).union(new), folder, version + 1)
    return landed


def fetch_and_ingest(
    spark: SparkSession, start: str, end: str, base_url: str, landing: str, csv_folder: str
) -> tuple[DataFrame, IngestOutcome]:
    """The whole ingest of an hour range: manifest, fetch, read, clean, one CSV set per hour.

    Returns the fetch status of every hour (failed hours are skipped and
    listed there) and the cleaning counts.  The status is written next to the
    landing folder before the files are read, so the fetch runs exactly once.
    """
    status_folder = f"{landing.rstrip('/')}/_fetch_status"
    fetch.fetch_dumps(fetch.dump_manifest(spark, start, end, base_url), landing).write.mode("overwrite").parquet(
        status_folder
    )
    status = spark.read.parquet(status_folder)
    fetched = [r[0] for r in status.where("http_status = 200").select("file_name").collect()]
    if not fetched:
        return status, IngestOutcome(0, 0, 0, 0, 0, 0)
    lines = dumps.read_dump_lines(spark, [f"{landing.rstrip('/')}/{name}" for name in fetched])
    return status, ingest_job(lines, csv_folder)


def quarantine(lines: DataFrame, folder: str, words: tuple[str, ...] = clean.EXCLUDED_WORDS) -> str:
    """Writes every rejected line with its reason to ``folder`` (Parquet, by reason).

    This is a separate output from the clean files and leaves them unchanged.
    """
    clean.quarantine_lines(lines, words).write.mode("overwrite").partitionBy("reason").parquet(folder)
    return folder


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines written by :func:`quarantine`."""
    return spark.read.parquet(folder).select("file_name", "line", "reason")


def _bad_report(bad: DataFrame, folder: str | None) -> tuple[int, int]:
    """Writes bad-count rows to ``folder`` if given and returns (rows, files) counts."""
    if folder is not None:
        bad.write.mode("overwrite").parquet(folder)
        bad = bad.sparkSession.read.parquet(folder)
    got = bad.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("file_name").alias("f")).first()
    return int(got["n"]), int(got["f"])


def load_clean_csv(rows: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Types parsed clean-CSV rows and keeps them in the new ``folder``; returns the loaded rows and those dropped.

    A row with a bad count is dropped: it goes to ``folder/dropped=true`` with its
    file, line number, line and bad field, and their number is logged.  The input is
    read and checked once.
    """
    spark, checked = rows.sparkSession, cleancsv.checked_rows(cleancsv.with_count_checks(rows))
    checked.withColumn("dropped", F.col("bad_field").isNotNull()).write.partitionBy("dropped").parquet(folder)
    held = spark.read.schema(checked.schema.add("dropped", "boolean")).parquet(folder)
    dropped = held.where("dropped").select(*[c for c in ("file_name", "line_no", "line") if c in rows.columns], "fields.*", "bad_field")
    count = dropped.count()
    if count:
        log.warning("%d rows with a bad count were dropped; see %s/dropped=true", count, folder)
    return held.where("not dropped").select(*CLEAN_COLUMNS), dropped


def load_job(
    spark: SparkSession,
    rows: DataFrame,
    table: str,
    database: str,
    location: str | None = None,
    strict: bool = False,
    bad_rows_folder: str | None = None,
) -> LoadOutcome:
    """Loads parsed clean-CSV rows and appends their sums to ``database.table``.

    The database and the fact table are created if missing.  Typed rows are
    held in a staging table, summed per language, page and hour, appended
    partitioned by hour, and the staging table is dropped.  The input is read
    once: rows with a bad count are counted with ``observe`` while the
    staging table is written.

    With ``strict=True`` every row is staged with its check and nothing is
    appended when any row has a bad count; the bad rows (file, line number and
    line where known, the text of all fields and the bad field) are then read back from the staging table and written to
    ``bad_rows_folder``.  Otherwise bad rows are dropped and only counted.
    """
    tables.ensure_database(spark, database, location)
    target = f"{database}.{table}"
    obs = Observation("load")
    checked = cleancsv.with_count_checks(rows).observe(
        obs, F.count_if(F.col("bad_field").isNotNull()).alias("bad_rows")
    )
    held = cleancsv.checked_rows(checked) if strict else cleancsv.typed_rows(checked)
    with tables.staging_table(spark, database, held) as staged:
        n_bad = int(obs.get.get("bad_rows") or 0)
        if strict and n_bad:
            bad = spark.table(staged).where(F.col("bad_field").isNotNull())
            source = [c for c in ("file_name", "line_no", "line") if c in rows.columns]
            n_bad, n_files = _bad_report(bad.select(*source, "fields.*", "bad_field"), bad_rows_folder)
            return LoadOutcome(n_bad, n_files, False, target)
        tables.append_facts(facts.sum_page_views(spark.table(staged)), target)
    return LoadOutcome(n_bad, 0 if strict else None, True, target)


def staged_rows(spark: SparkSession, rows: DataFrame, database: str, location: str | None = None) -> DataFrame:
    """The content of the typed staging table of a load, kept after the table is dropped.

    The content is checkpointed to the session's checkpoint folder before the
    table is dropped.
    """
    tables.ensure_database(spark, database, location)
    with tables.staging_table(spark, database, cleancsv.load_clean_csv(rows)) as staged:
        return spark.table(staged).checkpoint(eager=True)


def report_job(spark: SparkSession, fact_rows: DataFrame, folder: str, n: int = ranking.TOP_N) -> str:
    """Exports the top-``n`` pages per language and hour as one ordered CSV file."""
    report = ranking.top_pages(fact_rows, n)
    return sinks.export_csv(report, folder, order=ranking.report_order())


def movers_report_job(
    spark: SparkSession, fact_rows: DataFrame, folder: str, before: str, after: str, n: int = change.TOP_MOVERS_N
) -> str:
    """Exports the ``n`` largest increases from ``before`` to ``after`` as one ordered CSV file."""
    report = change.top_movers(fact_rows, before, after, n)
    return sinks.export_csv(report, folder, order=change.movers_order())


def languages_report_job(
    spark: SparkSession, fact_rows: DataFrame, folder: str, n: int = languages.TOP_LANGUAGES_N
) -> str:
    """Exports up to ``n`` languages by total views as one ordered CSV file."""
    report = languages.top_languages(fact_rows, n)
    return sinks.export_csv(report, folder, order=languages.language_order())


def trending_pages_job(spark: SparkSession, fact_rows: DataFrame, folder: str, n: int = ranking.TOP_N) -> str:
    """Exports the ``n`` pages per language and hour that most exceed their peak of the day before, as one ordered CSV file."""
    return sinks.export_csv(trends.trending_pages(fact_rows, n), folder, order=ranking.report_order())


def project_traffic_job(spark: SparkSession, lines: DataFrame, folder: str) -> str:
    """Exports lines, views and bytes per project and hour of landed dumps as one ordered CSV file."""
    return sinks.export_csv(landed.project_traffic(lines), folder, order=landed.project_traffic_order())


def page_history_job(spark: SparkSession, fact_rows: DataFrame, name: str, buckets: int | None = None) -> str:
    """Stores the view history of every page under ``name`` (database and view); returns the new table behind it.

    The table is bucketed and sorted by ``Page``, so a query for one page reads one
    bucket.  ``buckets`` is the session's number of shuffle partitions unless given.
    Each run writes a table of its own, then points the view at it: readers see
    either history whole, and a rerun counts no hour twice.  Tables of earlier runs
    stay until their owner drops them.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"{name}_{uuid.uuid4().hex[:12]}"
    pages = history.page_history(fact_rows, buckets)
    pages.write.bucketBy(buckets, "Page").sortBy("Page").format("parquet").saveAsTable(table)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {table}")
    return table


def dump_to_top_pages(
    spark: SparkSession, lines: DataFrame, workdir: str, database: str, table: str = "view_facts"
) -> str:
    """Ingest, load and report in turn; returns the folder of the report file.

    Clean CSV files go to ``<workdir>/clean``, the fact table to ``database``
    (created at ``<workdir>/warehouse`` if missing) and the report to
    ``<workdir>/report``.
    """
    ingest_job(lines, f"{workdir}/clean")
    rows = cleancsv.read_clean_csv(spark, f"{workdir}/clean")
    outcome = load_job(spark, rows, table, database, location=f"{workdir}/warehouse")
    return report_job(spark, spark.table(outcome.table), f"{workdir}/report")


def backfill_job(
    spark: SparkSession,
    lines: DataFrame,
    table: str,
    start: str,
    end: str,
    words: tuple[str, ...] = clean.EXCLUDED_WORDS,
) -> list[str]:
    """Loads the hours of [start, end] that ``table`` lacks from landed dump lines.

    Missing hours are found first; their labels (at most one per hour of the
    range) are the only thing brought to the driver.  Only lines of those
    hours are cleaned: the hour filter on the file name runs before
    tokenizing.  The new hours are written with a dynamic partition
    overwrite, so a rerun after a stop neither adds an hour twice nor leaves
    one half-written.  Returns the hours that got rows.
    """
    present = tables.hours_present(spark, table, start, end)
    missing = [r[0] for r in facts.hours_between(spark, start, end).join(present, "Date_time", "left_anti").collect()]
    if not missing:
        return []
    wanted = clean.page_dumps(lines).where(hour_label_from_file(F.col("file_name")).isin(missing))
    new_facts = facts.empty_language_as_null(facts.sum_page_views(clean.clean_pagecounts(wanted, words)))
    tables.replace_hours(spark, new_facts, table)
    filled = {r[0] for r in tables.hours_present(spark, table, start, end).collect()}
    return sorted(filled & set(missing))


def replace_hours_load(spark: SparkSession, rows: DataFrame, table: str) -> None:
    """Loads parsed clean-CSV rows into ``table``, replacing each loaded hour, keeping the rest."""
    new_facts = facts.sum_page_views(cleancsv.load_clean_csv(rows))
    tables.replace_hours(spark, new_facts, table)


def daily_rollup_job(spark: SparkSession, fact_rows: DataFrame, table: str) -> str:
    """Rolls fact rows up into the daily ``table``, partitioned by day; returns its name.

    Days that ``fact_rows`` holds are replaced and others kept, so a rerun counts no
    day twice.  Pass whole days.  The table is created on first use.
    """
    tables.replace_partitions(spark, daily.daily_rollup(fact_rows).select(*[c for c in daily.DAILY_COLUMNS if c != daily.DAY], daily.DAY), table, daily.DAY)
    return table


def reconcile_load(csv_rows: DataFrame, fact_rows: DataFrame) -> DataFrame:
    """Per hour: views in the clean CSV files against views in the fact table.

    Rows with a bad count are ignored on the CSV side; identical fact rows
    count once.  An hour on one side only has null on the other.
    """
    csv_side = cleancsv.load_clean_csv(csv_rows).groupBy("Date_time").agg(F.sum("View_count").alias("csv_views"))
    fact_side = facts.distinct_facts(fact_rows).groupBy("Date_time").agg(F.sum("Total_views").alias("fact_views"))
    joined = csv_side.join(fact_side, "Date_time", "full_outer")
    same = F.coalesce(F.col("csv_views") == F.col("fact_views"), F.lit(False))
    return joined.select("Date_time", "csv_views", "fact_views", same.alias("match"))


RECONCILE_LOAD_SQL = cleancsv._CSV_PARSED + """,
c AS (SELECT Date_time, CAST(SUM(CAST(View_count AS BIGINT)) AS BIGINT) AS csv_views
      FROM r WHERE views_ok AND bytes_ok GROUP BY Date_time),
f AS (SELECT Date_time, CAST(SUM(Total_views) AS BIGINT) AS fact_views
      FROM (SELECT DISTINCT Language, Page, Total_views, Date_time FROM view_facts) GROUP BY Date_time)
SELECT coalesce(c.Date_time, f.Date_time) AS Date_time, c.csv_views, f.fact_views,
       coalesce(c.csv_views = f.fact_views, false) AS match
FROM c FULL OUTER JOIN f ON c.Date_time = f.Date_time
"""


# Reference SQL of the jobs, over views named dump_lines, view_facts and csv_lines.
LOADED_FACTS_SQL = cleancsv._CSV_PARSED + """
SELECT Language, Page, CAST(SUM(CAST(View_count AS BIGINT)) AS BIGINT) AS Total_views, Date_time
FROM r WHERE views_ok AND bytes_ok GROUP BY Language, Page, Date_time
"""

APPEND_FACTS_SQL = f"""
SELECT Language, Page, Total_views, Date_time FROM view_facts
UNION ALL
SELECT * FROM ({LOADED_FACTS_SQL})
"""

REPLACE_HOURS_LOAD_SQL = f"""
WITH n AS ({LOADED_FACTS_SQL})
SELECT Language, Page, Total_views, Date_time FROM view_facts
WHERE Date_time NOT IN (SELECT Date_time FROM n)
UNION ALL
SELECT * FROM n
"""

STRICT_LOAD_GATE_SQL = cleancsv._CSV_PARSED + """
SELECT CAST(count(*) AS BIGINT) AS bad_rows, CAST(count(DISTINCT file_name) AS BIGINT) AS bad_files,
       count(*) = 0 AS loaded
FROM r WHERE NOT (views_ok AND bytes_ok)
"""

CLEAN_CSV_ROUND_TRIP_SQL = f"""
SELECT nullif(Language, '') AS Language, Page, View_count, Bytes_transferred, Date_time
FROM ({clean.CLEAN_PAGECOUNTS_SQL})
"""

REINGESTED_HOURS_SQL = clean.CLASSIFIED_LINES_SQL + r""",
landed AS (SELECT Date_time, COUNT(*) FILTER (WHERE reason IS NULL) AS data_rows FROM c GROUP BY Date_time),
earlier AS (
  SELECT regexp_replace(file_name, '^(.*/)?pagecounts-([0-9]{4})([0-9]{2})([0-9]{2})-([0-9]{2})[0-9]{4}\.csv$', '\2/\3/\4-\5') AS Date_time,
         COUNT(DISTINCT file_name) AS files, COUNT(*) FILTER (WHERE line_no <> 1) AS data_rows
  FROM csv_lines GROUP BY 1)
SELECT Date_time, 1 AS files, data_rows, true AS replaced FROM landed
UNION ALL
SELECT Date_time, files, data_rows, false FROM earlier WHERE Date_time NOT IN (SELECT Date_time FROM landed)
"""

DUMP_TO_TOP_PAGES_SQL = f"""
WITH f AS (
  SELECT nullif(Language, '') AS Language, Page, CAST(SUM(View_count) AS BIGINT) AS Total_views, Date_time
  FROM ({clean.CLEAN_PAGECOUNTS_SQL}) GROUP BY 1, 2, 4),
r AS (
  SELECT Language, Page, Date_time, Total_views,
         CAST(ROW_NUMBER() OVER (PARTITION BY Language, Date_time ORDER BY Total_views DESC, Page) AS BIGINT) AS rank
  FROM f)
SELECT * FROM r WHERE rank <= 10 ORDER BY Date_time, Language NULLS FIRST, rank
"""

BACKFILL_SQL = f"""
WITH h AS (
  SELECT strftime(t, '%Y/%m/%d-%H') AS Date_time
  FROM generate_series(TIMESTAMP '2012-01-01 00:00:00', TIMESTAMP '2012-01-03 23:00:00', INTERVAL 1 HOUR) s(t)
  WHERE strftime(t, '%Y/%m/%d-%H') NOT IN (SELECT DISTINCT Date_time FROM view_facts)),
n AS (
  SELECT nullif(Language, '') AS Language, Page, CAST(SUM(View_count) AS BIGINT) AS Total_views, Date_time
  FROM ({clean.CLEAN_PAGECOUNTS_SQL}) WHERE Date_time IN (SELECT Date_time FROM h) GROUP BY 1, 2, 4)
SELECT Language, Page, Total_views, Date_time FROM view_facts
UNION ALL
SELECT Language, Page, Total_views, Date_time FROM n
"""
