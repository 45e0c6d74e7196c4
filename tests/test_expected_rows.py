"""Reports over small made-up tables, against rows written out by hand."""

from datetime import datetime

from pyspark.sql import Observation

from pagetally.operators import clean, facts
from pagetally.plans import jobs
from pagetally.session import new_database_name
from pagetally.sources import cleancsv, fetchlog

HOUR = "pagecounts-20120101-000000.gz"
LINES = [
    (HOUR, b"en Good 1 2"), (HOUR, b"en Bad 1.5 2"), (HOUR, b"en Long 1 99999999999999999999"), (HOUR, b"en Special:X 1 2"),
    (HOUR, b"en Too few"), (HOUR, b"\xff A 1 2"), (HOUR, b""), ("projectcounts-20120101-000000", b"en - x 1"),
]
CSV = [
    ("a.csv", 1, "Language,Page,View_count,Bytes_transferred,Data_time"), ("a.csv", 2, "en,A,3,1,2012/01/01-00"),
    ("a.csv", 3, "en,B,x,1,2012/01/01-00"), ("a.csv", 4, ",C,4,1,2012/01/01-01"),
    ("b.csv", 1, "Language,Page,View_count,Bytes_transferred,Date_time"), ("b.csv", 2, "en,A,3,1,2012/01/01-00"),
]
FACTS = [
    ("en", "A", 6, "2012/01/01-00"), ("en", "A", 6, "2012/01/01-00"), ("en", "B", 9, "2012/01/01-01"), ("de", "A", 5, "2012/01/01-00"),
    ("de", "A", 8, "2012/01/01-01"), ("en", "A", 7, "2012/01/01-01"), (None, "C", 1, "2012/01/01-02"),
]


def lines(spark):
    return spark.createDataFrame([(f, bytearray(b)) for f, b in LINES], "file_name string, line binary")


def csv_rows(spark):
    return cleancsv.parse_csv_lines(spark.createDataFrame(CSV, "file_name string, line_no long, line string"))


def fact_rows(spark):
    return spark.createDataFrame(FACTS, "Language string, Page string, Total_views long, Date_time string")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_rejected_lines(spark):
    assert rows(clean.bad_count_lines(lines(spark))) == [(HOUR, "en Bad 1.5 2", "views"), (HOUR, "en Long 1 99999999999999999999", "bytes")]
    reasons = {bytes(r.line): r.reason for r in clean.quarantine_lines(lines(spark)).collect()}
    assert reasons == {
        b"en Bad 1.5 2": "bad_count", b"en Long 1 99999999999999999999": "bad_count", b"en Special:X 1 2": "excluded",
        b"en Too few": "malformed", b"\xff A 1 2": "invalid_utf8", b"": "malformed",
    }


def test_clean_csv_records(spark, tmp):
    kept = [("en", "A", 3, 1, "2012/01/01-00"), ("en", "A", 3, 1, "2012/01/01-00"), (None, "C", 4, 1, "2012/01/01-01")]
    files = ["a.csv", "b.csv", "a.csv"]
    assert rows(cleancsv.union_hours(csv_rows(spark))) == sorted([(f, *r) for f, r in zip(files, kept)], key=str)
    assert rows(jobs.staged_rows(spark, csv_rows(spark), new_database_name("t"), f"{tmp}/db")) == sorted(kept, key=str)
    dropped = Observation("dropped")
    assert rows(cleancsv.load_clean_csv(csv_rows(spark), dropped)) == sorted(kept, key=str)
    assert dropped.get == {"bad_rows": 1}


def test_reconciled_hours(spark):
    assert rows(jobs.reconcile_load(csv_rows(spark), fact_rows(spark))) == [
        ("2012/01/01-00", 6, 11, False), ("2012/01/01-01", 4, 24, False), ("2012/01/01-02", None, 1, False)]
    only_en = fact_rows(spark).where("Language = 'en' and Date_time = '2012/01/01-00'")
    assert ("2012/01/01-00", 6, 6, True) in rows(jobs.reconcile_load(csv_rows(spark), only_en))


def test_fetch_log(spark):
    at = [datetime(2012, 1, 2, hour) for hour in range(4)]
    log = spark.createDataFrame(
        [(1, HOUR, 503, at[0]), (2, HOUR, 200, at[1]), (2, HOUR, 200, at[1]), (3, "pagecounts-20120101-010000.gz", 404, at[2])],
        "fetch_id long, file_name string, http_status int, fetched_at timestamp_ntz",
    )
    assert rows(fetchlog.fetch_outcomes(log)) == [
        (HOUR, 2, 200, True, at[0], at[1]), ("pagecounts-20120101-010000.gz", 1, 404, False, at[2], at[2])]
    assert rows(fetchlog.missing_hours(spark, log, "2012/1/1-0", "2012/1/1-2")) == [("2012/01/01-01", 1), ("2012/01/01-02", 0)]


def test_missing_hours_read_only_their_range(spark, tmp):
    fact_rows(spark).write.partitionBy("Date_time").parquet(f"{tmp}/facts")
    found = facts.missing_fact_hours(spark, spark.read.parquet(f"{tmp}/facts"), "2012/1/1-1", "2012/1/1-3")
    assert rows(found) == [("2012/01/01-03",)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(Date_time" in plan and "2012/01/01-01" in plan
