"""Table jobs: load, strict load, append, replace hours, compact, backfill, stored results."""

import gzip
import os
import threading

import pytest
from pagetally.plans import jobs, tables
from pagetally.session import new_database_name
from pagetally.sources import cleancsv, dumps

FACT = "Language string, Page string, Total_views bigint, Date_time string"
CSV_SCHEMA = "file_name string, line_no bigint, line string"
HEADER = "Language,Page,View_count,Bytes_transferred,Date_time"


def csv_rows(spark, lines_by_file):
    rows = [(f, i + 1, line) for f, lines in lines_by_file.items() for i, line in enumerate([HEADER] + lines)]
    return cleancsv.parse_csv_lines(spark.createDataFrame(rows, CSV_SCHEMA))


def new_db(spark, tmp):
    name = new_database_name("t")
    tables.ensure_database(spark, name, f"{tmp}/{name}")
    return name


def nsorted(rows):
    """Rows sorted with nulls first, so rows holding None can be compared."""
    return sorted(rows, key=lambda t: tuple((v is not None, str(v)) for v in t))


def rows_of(df):
    return nsorted(tuple(r) for r in df.collect())


def test_load_job_sums_across_files_and_drops_staging(spark, tmp):
    rows = csv_rows(
        spark,
        {"a/x.csv": ["en,A,1,1,2012/01/01-00", "en,A,2,1,2012/01/01-00", "en,B,x,1,2012/01/01-00"],
         "b/x.csv": ["en,A,4,1,2012/01/01-00", "de,A,1,1,2012/01/01-01"]},
    )
    db = new_db(spark, tmp)
    outcome = jobs.load_job(spark, rows, "facts", db)
    assert outcome.loaded and outcome.bad_rows == 1
    assert rows_of(spark.table(outcome.table)) == [("de", "A", 1, "2012/01/01-01"), ("en", "A", 7, "2012/01/01-00")]
    assert [t.name for t in spark.catalog.listTables(db)] == ["facts"]
    jobs.load_job(spark, rows, "facts", db)
    assert spark.table(outcome.table).count() == 4


def test_strict_load_appends_nothing_on_bad_rows(spark, tmp):
    rows = csv_rows(spark, {"a/x.csv": ["en,A,1,1,2012/01/01-00", "en,B,1,1.5,2012/01/01-00"]})
    db = new_db(spark, tmp)
    outcome = jobs.load_job(spark, rows, "facts", db, strict=True, bad_rows_folder=f"{tmp}/bad")
    assert (outcome.bad_rows, outcome.bad_files, outcome.loaded) == (1, 1, False)
    assert not spark.catalog.tableExists(outcome.table)
    bad = spark.read.parquet(f"{tmp}/bad").collect()
    assert [(r.file_name, r.line_no, r.Page, r.Bytes_transferred, r.bad_field) for r in bad] == [("a/x.csv", 3, "B", "1.5", "Bytes_transferred")]
    good = csv_rows(spark, {"a/x.csv": ["en,A,1,1,2012/01/01-00"]})
    assert jobs.load_job(spark, good, "facts", db, strict=True).loaded


def seeded(spark, tmp, rows):
    db = new_db(spark, tmp)
    name = f"{db}.facts"
    tables.append_facts(spark.createDataFrame(rows, FACT), name)
    return name


OLD = [("en", "A", 1, "2012/01/01-00"), ("en", "A", 1, "2012/01/01-00"), ("en", "B", 2, "2012/01/01-01")]


def test_replace_hours_keeps_other_hours(spark, tmp):
    name = seeded(spark, tmp, OLD)
    jobs.replace_hours_load(spark, csv_rows(spark, {"x.csv": ["en,C,5,1,2012/01/01-00"]}), name)
    assert rows_of(spark.table(name)) == [("en", "B", 2, "2012/01/01-01"), ("en", "C", 5, "2012/01/01-00")]


def test_compact_collapses_only_identical_rows(spark, tmp):
    name = seeded(spark, tmp, OLD + [("en", "A", 3, "2012/01/01-00")])
    tables.compact_table(spark, name)
    assert rows_of(spark.table(name)) == [
        ("en", "A", 1, "2012/01/01-00"), ("en", "A", 3, "2012/01/01-00"), ("en", "B", 2, "2012/01/01-01")
    ]
    assert len([t for t in spark.catalog.listTables(name.split(".")[0])]) == 1


def files_read(spark, name):
    return set(spark.table(name).inputFiles())


def test_compact_rewrites_only_hours_with_copies(spark, tmp):
    name = seeded(spark, tmp, OLD)
    before = files_read(spark, name)
    for _ in range(3):
        tables.compact_table(spark, name)
    after = files_read(spark, name)
    assert len(after) == 2 and len(before & after) == 1 and all("01-01/" in f for f in before & after)
    spark.createDataFrame(OLD[:1], FACT).write.insertInto(name)
    assert spark.table(name).count() == 3
    tables.replace_hours(spark, spark.createDataFrame(OLD[:1], FACT), name)
    assert spark.table(name).count() == 2


@pytest.mark.parametrize("step", ["table_location", "_hour_partition"])
def test_compact_keeps_rows_appended_while_it_runs(spark, tmp, monkeypatch, step):
    """Rows that arrive before the new files are written, and between the last look and the switch."""
    name, late = seeded(spark, tmp, OLD), [("en", "Late", 9, "2012/01/01-00")]
    plain = getattr(tables, step)

    def append_first(*args):
        if late:
            tables.append_facts(spark.createDataFrame([late.pop()], FACT), name)
        return plain(*args)

    monkeypatch.setattr(tables, step, append_first)
    tables.compact_table(spark, name)
    assert rows_of(spark.table(name)) == [
        ("en", "A", 1, "2012/01/01-00"), ("en", "B", 2, "2012/01/01-01"), ("en", "Late", 9, "2012/01/01-00")
    ]


def test_readers_find_every_hour_while_a_table_is_compacted(spark, tmp):
    hours = [f"2012/01/01-{h:02d}" for h in range(12)] + [None, "it's \\ odd"]
    name = seeded(spark, tmp, [("en", f"P{i}", i, hour) for hour in hours for i in (1, 1, 2)])
    seen, done = [], threading.Event()

    def look():
        while not done.is_set():
            seen.append({r[0] for r in spark.table(name).select("Date_time").distinct().collect()})

    reader = threading.Thread(target=look)
    reader.start()
    tables.compact_table(spark, name)
    done.set()
    reader.join()
    assert len(seen) > 3 and all(found == set(hours) for found in seen)
    assert spark.table(name).count() == 2 * len(hours)


def test_daily_table_counts_no_day_twice(spark, tmp):
    name = f"{new_db(spark, tmp)}.daily"
    day = [("en", "A", 1, "2012/01/01-00"), ("en", "A", 1, "2012/01/01-00"), ("en", "A", 4, "2012/01/01-00"), ("en", "A", 4, "2012/01/01-07"), (None, "a ", 2, "2012/01/01-01")]
    jobs.daily_rollup_job(spark, spark.createDataFrame(day + [("en", "A", 5, "2012/01/02-00")], FACT), name)
    for _ in range(2):
        jobs.daily_rollup_job(spark, spark.createDataFrame(day, FACT), name)
    rows = {(r.Language, r.Page, r.day): (r.Total_views, r.hours, r.peak_hour) for r in spark.table(name).collect()}
    assert rows == {("en", "A", "2012/01/01"): (9, 2, "2012/01/01-00"), (None, "a ", "2012/01/01"): (2, 1, "2012/01/01-01"), ("en", "A", "2012/01/02"): (5, 1, "2012/01/02-00")}
    assert spark.table(name).count() == 3


def test_materialize_refuses_existing_name(spark, tmp):
    db = new_db(spark, tmp)
    df = spark.createDataFrame(OLD, FACT)
    assert tables.materialize_result(df, f"{db}.r") == f"{db}.r"
    with pytest.raises(Exception):
        tables.materialize_result(df.limit(1), f"{db}.r")
    assert spark.table(f"{db}.r").count() == 3


def lines(spark, rows):
    return spark.createDataFrame([(f, bytearray(b)) for f, b in rows], "file_name string, line binary")


def test_backfill_fills_only_missing_hours(spark, tmp):
    name = seeded(spark, tmp, OLD)
    dump = lines(
        spark,
        [("pagecounts-20120101-000000.gz", b"en A 100 1"),
         ("pagecounts-20120101-020000.gz", b"en A 7 1"), ("pagecounts-20120101-020000.gz", b".b A 1 1")],
    )
    filled = jobs.backfill_job(spark, dump, name, "2012/1/1-0", "2012/1/1-3")
    assert filled == ["2012/01/01-02"]
    assert rows_of(spark.table(name).where("Date_time = '2012/01/01-02'")) == nsorted(
        [("en", "A", 7, "2012/01/01-02"), (None, "A", 1, "2012/01/01-02")]
    )
    jobs.backfill_job(spark, dump, name, "2012/1/1-0", "2012/1/1-3")
    assert spark.table(name).count() == 5


def write_gz(path, data):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wb") as f:
        f.write(data)


def test_dump_to_top_pages(spark, tmp):
    write_gz(f"{tmp}/land/pagecounts-20120101-000000.gz", b"en A 1 1\nen.b A 2 1\nen B 2 1\n.b C 9 1\nen Special:X 99 1")
    folder = jobs.dump_to_top_pages(spark, dumps.read_dump_lines(spark, f"{tmp}/land"), f"{tmp}/work", new_database_name("t"))
    got = [tuple(r) for r in spark.read.option("header", True).csv(folder).collect()]
    assert got == [
        (None, "C", "2012/01/01-00", "9", "1"),
        ("en", "A", "2012/01/01-00", "3", "1"),
        ("en", "B", "2012/01/01-00", "2", "2"),
    ]


def test_fact_writes_gather_each_hour_into_few_files(spark, tmp):
    db = new_db(spark, tmp)
    hours = [f"2012/01/01-{h:02d}" for h in range(3)]
    rows = [("en", f"P{i}", i, hours[i % 3]) for i in range(300)]
    facts = spark.createDataFrame(rows, FACT).repartition(8)
    tables.append_facts(facts, f"{db}.f")
    tables.replace_hours(spark, facts, f"{db}.f")
    location = tables.table_location(spark, f"{db}.f").removeprefix("file:")
    per_hour = {}
    for folder, _, files in os.walk(location):
        n = sum(1 for f in files if f.endswith(".parquet"))
        if n:
            per_hour[os.path.basename(folder)] = n
    assert len(per_hour) == 3
    assert all(n == 1 for n in per_hour.values()), per_hour
    assert spark.table(f"{db}.f").count() == 300
