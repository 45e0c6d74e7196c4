"""Reports and checks over a folder of Parquet tables.

The folder holds one table per dataset, ``<folder>/<name>.parquet``:

* ``dump_lines``    landed dump lines (``file_name``, ``line`` bytes)
* ``dump_fetches``  the fetch log
* ``view_facts``    the fact table of views per language, page and hour
* ``csv_lines``     clean CSV files of earlier ingest runs, one row per line
* ``ingest_outcomes``  the outcome log of ingest runs

Each function takes the session and the folder.  Reports and checks return a
lazy DataFrame, so the caller decides whether to show, count, write or export
it.  Jobs (loads, CSV writes, exports, stored results) run their writes into
fresh folders and databases under the session's shared folder and return what
they wrote, read back.  Hours and limits default to the values the reports are
usually run with and can be passed explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagetally.operators import change, clean, daily, facts, landed, languages, progress, ranking, titles, trends
from pagetally.plans import jobs, sinks, tables
from pagetally.schemas import CLEAN_COLUMNS
from pagetally.session import new_database_name, new_scratch_path
from pagetally.sources import cleancsv, fetchlog, runlog
from pagetally.sources.dumps import read_dump_table

FIRST_HOUR = "2012/01/01-00"
SECOND_HOUR = "2012/01/01-01"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _dumps(spark: SparkSession, folder: str) -> DataFrame:
    return read_dump_table(spark, f"{folder.rstrip('/')}/dump_lines.parquet")


def _facts(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "view_facts")


# Cleaning of landed dump lines.

def drop_invalid_utf8(spark: SparkSession, folder: str) -> DataFrame:
    """Page-dump lines that are valid UTF-8, decoded."""
    return clean.drop_invalid_utf8(_dumps(spark, folder))


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid page-dump lines with their tokens."""
    return clean.tokenize_lines(_dumps(spark, folder))


def drop_malformed(spark: SparkSession, folder: str) -> DataFrame:
    """Four-token page-dump lines as project, title, views and bytes."""
    return clean.drop_malformed(_dumps(spark, folder))


def exclude_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Four-token records without an excluded word in the title."""
    return clean.exclude_titles(_dumps(spark, folder))


def normalize_language(spark: SparkSession, folder: str) -> DataFrame:
    """Project codes folded to their language."""
    return clean.normalize_language(_dumps(spark, folder))


def stamp_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Hour label of each page-dump file."""
    return clean.stamp_hour(_dumps(spark, folder))


def clean_pagecounts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean typed records of the landed dump lines."""
    return clean.clean_pagecounts(_dumps(spark, folder))


def bad_count_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines a strict load would refuse for a count that is not a 64-bit integer."""
    return clean.bad_count_lines(_dumps(spark, folder))


def clean_line_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per dump file, lines read and lines removed by each check."""
    return clean.line_outcomes(_dumps(spark, folder))


def sum_page_views(spark: SparkSession, folder: str) -> DataFrame:
    """Clean records summed per language, page and hour."""
    return facts.sum_page_views(clean.clean_pagecounts(_dumps(spark, folder)))


# Reports over the fact table.

def distinct_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows with identical copies collapsed."""
    return facts.distinct_facts(_facts(spark, folder))


def rank_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct fact row numbered within its language and hour."""
    return ranking.rank_pages(_facts(spark, folder))


def top_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Ten most viewed pages per language and hour, over every hour."""
    return ranking.top_pages(_facts(spark, folder))


def sort_report(spark: SparkSession, folder: str) -> DataFrame:
    """The top-pages report in hour, language, rank order."""
    return ranking.sort_report(ranking.top_pages(_facts(spark, folder)))


def top_pages_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Ten most viewed pages per language and day, views summed over the day's hours."""
    return ranking.top_pages_per_day(_facts(spark, folder))


def top_pages_for_hours(
    spark: SparkSession, folder: str, first: str = "2012/01/02-00", last: str = "2012/01/02-23"
) -> DataFrame:
    """Ten most viewed pages per language and hour within [first, last]."""
    return ranking.top_pages(_facts(spark, folder), first=first, last=last)


def hourly_change(spark: SparkSession, folder: str, before: str = FIRST_HOUR, after: str = SECOND_HOUR) -> DataFrame:
    """Signed change per page seen in both hours."""
    return change.hourly_change(_facts(spark, folder), before, after)


def hourly_change_absolute(
    spark: SparkSession, folder: str, before: str = FIRST_HOUR, after: str = SECOND_HOUR
) -> DataFrame:
    """Size of the change per page seen in both hours."""
    return change.hourly_change(_facts(spark, folder), before, after, absolute=True)


def hourly_change_missing_zero(
    spark: SparkSession, folder: str, before: str = FIRST_HOUR, after: str = SECOND_HOUR
) -> DataFrame:
    """Signed change per page, a page absent from one hour counting zero views there."""
    return change.hourly_change(_facts(spark, folder), before, after, missing="zero")


def top_movers(spark: SparkSession, folder: str, before: str = FIRST_HOUR, after: str = SECOND_HOUR) -> DataFrame:
    """The 100 largest increases between two hours."""
    return change.top_movers(_facts(spark, folder), before, after)


def top_movers_every_hour(spark: SparkSession, folder: str) -> DataFrame:
    """For every hour, the 100 largest increases since the hour before."""
    return change.top_movers_every_hour(_facts(spark, folder))


def top_movers_for_hours(
    spark: SparkSession, folder: str, first: str = "2012/01/02-00", last: str = "2012/01/02-23"
) -> DataFrame:
    """For every hour of [first, last], the 100 pages that rose most since the hour before."""
    return change.top_movers_every_hour(_facts(spark, folder), first=first, last=last)


def language_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Views per language over all hours."""
    return languages.language_totals(_facts(spark, folder))


def language_page_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct page-hour rows per language."""
    return languages.language_totals(_facts(spark, folder), measure="pages")


def top_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 1000 languages by views, most viewed first."""
    return languages.top_languages(_facts(spark, folder))


def top_languages_for_hours(
    spark: SparkSession, folder: str, first: str = "2012/01/01-00", last: str = "2012/01/01-23"
) -> DataFrame:
    """Up to 1000 languages by views within [first, last]."""
    return languages.top_languages(_facts(spark, folder), first=first, last=last)


def language_hour_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Views and pages per language and hour."""
    return facts.language_hour_totals(_facts(spark, folder))


def reload_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Page-hours holding more than one different total."""
    return facts.reload_conflicts(_facts(spark, folder))


def hour_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-hour audit of the fact table."""
    return facts.hour_load_summary(_facts(spark, folder))


def hour_range(spark: SparkSession, folder: str) -> DataFrame:
    """Every hour from the first to the last hour of the fact table, gaps included."""
    return facts.hour_span(_facts(spark, folder))


def missing_fact_hours(spark: SparkSession, folder: str, start: str = "2012/1/1-0", end: str = "2012/1/3-23") -> DataFrame:
    """Hours of the range with no fact row."""
    return facts.missing_fact_hours(spark, _facts(spark, folder), start, end)


def merge_title_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Views per language, title and hour, percent-encoded and plain spellings of a title taken together."""
    return titles.merge_title_spellings(_facts(spark, folder))


def daily_rollup_job(spark: SparkSession, folder: str) -> DataFrame:
    """The daily table of views per language and page, rolled up from the whole fact table; returns its content."""
    db = new_database_name()
    tables.ensure_database(spark, db, new_scratch_path(spark, db))
    return spark.table(jobs.daily_rollup_job(spark, _facts(spark, folder), f"{db}.daily_views")).select(*daily.DAILY_COLUMNS)


def page_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """The view history of every page, stored from the whole fact table; returns its content."""
    db = new_database_name()
    tables.ensure_database(spark, db, new_scratch_path(spark, db))
    jobs.page_history_job(spark, _facts(spark, folder), f"{db}.page_history")
    return spark.table(f"{db}.page_history")


def top_page_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Unbroken stretches of hours in which a page is among the ten most viewed of its language."""
    return trends.top_page_stays(_facts(spark, folder))


def audit_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Page-hours whose totals in the fact table don't agree with the landed dumps."""
    return landed.audit_facts(_dumps(spark, folder), _facts(spark, folder))


def hour_progress_report(
    spark: SparkSession, folder: str, start: str = "2011/12/31-18", end: str = "2012/1/4-5"
) -> DataFrame:
    """How far the data of every hour of the range got, and the step to run next."""
    return progress.hour_progress(
        spark, table(spark, folder, "dump_fetches"), _dumps(spark, folder), table(spark, folder, "csv_lines"), _facts(spark, folder), start, end)


# The logs of fetches and of ingest runs.

def ingest_outcomes_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Per ingest run, the lines read, kept and dropped by each check."""
    return runlog.outcomes_per_run(table(spark, folder, "ingest_outcomes"))


def fetch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per dump file: attempts, final status, success."""
    return fetchlog.fetch_outcomes(table(spark, folder, "dump_fetches"))


def dump_manifest(spark: SparkSession, folder: str, base_url: str = fetchlog.PUBLIC_DUMPS_BASE_URL) -> DataFrame:
    """File name and URL of every hour from the first to the last page dump in the fetch log."""
    return fetchlog.logged_span_manifest(table(spark, folder, "dump_fetches"), base_url)


def missing_hours(spark: SparkSession, folder: str, start: str = "2012/1/1-0", end: str = "2012/1/3-23") -> DataFrame:
    """Hours of the range with no successful fetch."""
    return fetchlog.missing_hours(spark, table(spark, folder, "dump_fetches"), start, end)


# Clean CSV files held as lines.

def _csv_rows(spark: SparkSession, folder: str) -> DataFrame:
    return cleancsv.parse_csv_lines(table(spark, folder, "csv_lines"))


def load_clean_csv(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Typed data rows of all clean CSV files.

    They are kept in ``target``, a new folder unless given, beside a report of the
    rows dropped for a bad count in ``target/dropped=true``.
    """
    return jobs.load_clean_csv(_csv_rows(spark, folder), target or new_scratch_path(spark, "loaded-csv"))[0]


def bad_csv_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Data rows of the clean CSV files that a strict load would refuse."""
    return cleancsv.bad_csv_rows(_csv_rows(spark, folder))


def csv_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per clean CSV file: header, data rows, bad rows and hours."""
    return cleancsv.csv_file_summary(table(spark, folder, "csv_lines"))


def repeated_hour_files(spark: SparkSession, folder: str) -> DataFrame:
    """Hours that several clean CSV files hold, and whether those files agree."""
    return cleancsv.repeated_hour_files(table(spark, folder, "csv_lines"))


def union_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records of every clean CSV file, tagged with the file."""
    return cleancsv.union_hours(_csv_rows(spark, folder))


def reconcile_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour, views in the clean CSV files against views in the fact table."""
    return jobs.reconcile_load(_csv_rows(spark, folder), _facts(spark, folder))


def stage_table(spark: SparkSession, folder: str) -> DataFrame:
    """Content of the typed staging table of a load of the clean CSV files."""
    db = new_database_name()
    return jobs.staged_rows(spark, _csv_rows(spark, folder), db, new_scratch_path(spark, db))


def load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the clean CSV files into a new fact table; returns the appended rows."""
    db = new_database_name()
    outcome = jobs.load_job(spark, _csv_rows(spark, folder), "view_facts", db, new_scratch_path(spark, db))
    return spark.table(outcome.table)


def strict_load_gate(spark: SparkSession, folder: str) -> DataFrame:
    """The strict load of the clean CSV files: bad rows, files holding them, and whether it loaded."""
    db = new_database_name()
    outcome = jobs.load_job(
        spark, _csv_rows(spark, folder), "view_facts", db, new_scratch_path(spark, db),
        strict=True, bad_rows_folder=new_scratch_path(spark, "bad-rows"),
    )
    return spark.createDataFrame(
        [(outcome.bad_rows, outcome.bad_files or 0, outcome.loaded)], "bad_rows bigint, bad_files bigint, loaded boolean"
    )


def write_clean_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Clean records written twice as CSV per hour, read back: the second write replaces the first."""
    out = new_scratch_path(spark, "clean-csv")
    records = clean.clean_pagecounts(_dumps(spark, folder))
    sinks.write_clean_csv(records, out)
    sinks.write_clean_csv(records, out)
    return sinks.read_written_csv(spark, out).select(*CLEAN_COLUMNS)


def quarantine_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected dump lines with their reason, written to a quarantine folder and read back."""
    out = new_scratch_path(spark, "quarantine")
    return jobs.read_quarantine(spark, jobs.quarantine(_dumps(spark, folder), out))


def report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The top-pages report exported as one CSV file, read back in file order."""
    out = jobs.report_job(spark, _facts(spark, folder), new_scratch_path(spark, "top-pages"))
    return sinks.read_export(
        spark, out, "Language string, Page string, Date_time string, Total_views bigint, rank bigint"
    )


def movers_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The top-movers report exported as one CSV file, read back in file order."""
    out = jobs.movers_report_job(spark, _facts(spark, folder), new_scratch_path(spark, "movers"), FIRST_HOUR, SECOND_HOUR)
    return sinks.read_export(spark, out, "Page string, Language string, Change bigint")


def languages_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language ranking exported as one CSV file, read back in file order."""
    out = jobs.languages_report_job(spark, _facts(spark, folder), new_scratch_path(spark, "languages"))
    return sinks.read_export(spark, out, "Language string, Nums bigint")


def trending_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The trending pages exported as one CSV file, read back in file order."""
    out = jobs.trending_pages_job(spark, _facts(spark, folder), new_scratch_path(spark, "trending"))
    return sinks.read_export(
        spark, out, "Date_time string, Language string, rank bigint, Page string, views bigint, previous_peak bigint, surge bigint"
    )


def project_traffic_job(spark: SparkSession, folder: str) -> DataFrame:
    """The traffic per project and hour exported as one CSV file, read back in file order."""
    out = jobs.project_traffic_job(spark, _dumps(spark, folder), new_scratch_path(spark, "project-traffic"))
    return sinks.read_export(
        spark, out, "Date_time string, project string, Language string, lines bigint, views decimal(38,0), bytes decimal(38,0)"
    )


def export_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The language ranking exported as one CSV file, read back in file order."""
    return languages_report_job(spark, folder)


def materialize_result(spark: SparkSession, folder: str) -> DataFrame:
    """The top-movers report stored in a new table of a new database; returns its content."""
    db = new_database_name()
    tables.ensure_database(spark, db, new_scratch_path(spark, db))
    name = tables.materialize_result(
        change.top_movers(_facts(spark, folder), FIRST_HOUR, SECOND_HOUR), f"{db}.top_movers"
    )
    return spark.table(name)
