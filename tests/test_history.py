"""Title spellings, repeated hour files, hour progress, run outcomes and re-ingests, over small made-up tables."""

import logging
import os
from datetime import datetime
from urllib.parse import unquote_to_bytes

import pytest

from pagetally.operators import progress, titles
from pagetally.plans import jobs
from pagetally.sources import cleancsv, runlog

FACT = "Language string, Page string, Total_views long, Date_time string"
HEADER = "Language,Page,View_count,Bytes_transferred,Date_time"


def csv_lines(spark, files):
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate([HEADER, *lines], 1)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_titles_are_decoded_once_byte_by_byte(spark):
    pages = ["Caf%c3%A9%20Noir", "%2541", "a+b", "100%", "%zz%4", "%%41", "%E2%82", "bad%FFbyte kept", "%EF%BF%BD", "é%C3%A9 x", "%C3é%A9", "%00%0a", "", "%" * 5, "%25" * 500]
    got = {r.Page: r.Title for r in spark.createDataFrame([(p,) for p in pages], "Page string").select("Page", titles.plain_title(titles.F.col("Page")).alias("Title")).collect()}
    for page in pages:
        try:
            assert got[page] == unquote_to_bytes(page).decode().replace(" ", "_")
        except UnicodeDecodeError:
            assert got[page] == page


def test_spellings_of_a_title_are_added_up(spark):
    h = "2012/01/01-00"
    rows = [("en", "A b", 1, h), ("en", "A b", 1, h), ("en", "A%20b", 1, h), ("en", "A_b", 5, h), ("en", "A_b", 7, h), (None, "A_b", 2, h), ("en", "a_b", 3, h)]
    got = {tuple(r) for r in titles.merge_title_spellings(spark.createDataFrame(rows, FACT)).collect()}
    assert got == {("en", "A_b", h, 14, 3), (None, "A_b", h, 2, 1), ("en", "a_b", h, 3, 1)}


def test_repeated_hour_files_compare_lines_as_multisets(spark):
    name = "pagecounts-201201{}-{}0000.csv".format
    lines = csv_lines(spark, {
        f"run-1a/{name('01', '00')}": ["x", "y", "y"], f"run-1b/{name('01', '00')}": ["y", "x", "y"],      # another order
        f"run-1a/{name('01', '01')}": ["x", "y", "y"], f"run-1b/{name('01', '01')}": ["x", "x", "y"],      # other repeats
        name("01", "02"): [], f"run-1b/{name('01', '02')}": [],                                            # just headers
        f"run-1a/{name('01', '03')}": ["x"], f"run-1b/{name('01', '03')}": [],
        f"run-1a/{name('01', '04')}": ["x"], "other.csv": ["x"], f"run-1b/{name('01', '04')}.bak": ["x"],
    })
    got = {r.Date_time[-2:]: tuple(r)[1:] for r in cleancsv.repeated_hour_files(lines).collect()}
    assert got == {"00": (2, 3, 3, True), "01": (2, 3, 3, False), "02": (2, 0, 0, True), "03": (2, 0, 1, False)}


def test_every_next_step(spark):
    dump, clean = "pagecounts-20120101-{:02d}0000.gz".format, "run/pagecounts-20120101-{:02d}0000.csv".format
    fetches = spark.createDataFrame([(dump(h), 200 if h % 2 else 404) for h in range(5)], "file_name string, http_status int")
    landed = spark.createDataFrame([(dump(h), bytearray(b"x")) for h in (0, 0, 1, 2, 3)] + [("projectcounts-20120101-040000", bytearray(b"x"))], "file_name string, line binary")
    cleaned = csv_lines(spark, {clean(0): ["x"], clean(1): ["x", "y"], clean(2): []})
    loaded = spark.createDataFrame([("en", "A", 1, "2012/01/01-00")] * 3, FACT)
    got = [tuple(r) for r in progress.hour_progress(spark, fetches, landed, cleaned, loaded, "2012/1/1-0", "2012/1/1-5").orderBy("Date_time").collect()]
    assert [r[0][-2:] for r in got] == ["00", "01", "02", "03", "04", "05"]
    assert [r[1:] for r in got] == [
        (False, 2, 1, 3, "none"), (True, 1, 2, 0, "load"), (False, 1, 0, 0, "none"), (True, 1, 0, 0, "ingest"), (False, 0, 0, 0, "fetch"), (False, 0, 0, 0, "fetch")]


def test_unrecorded_checks_are_not_zero(spark):
    at = [datetime(2011, 1, 1, hour) for hour in range(3)]
    rows = [(1, 7, at[1], "h0", 10, 1, 1, 1, None, 7), (1, 7, at[1], "h0", 10, 1, 1, 1, None, 7), (2, 7, at[0], "h0", 10, 1, 1, 1, None, 7),
            (3, 8, at[2], "h0", 5, 0, 0, 0, 2, 3), (4, 8, at[2], "h1", 5, 0, 0, 0, None, 5)]
    log = spark.createDataFrame(rows, "outcome_id long, run_id long, recorded_at timestamp_ntz, Date_time string, lines long, invalid_utf8 long, malformed long, excluded long, bad_count long, kept long")
    assert {tuple(r) for r in runlog.outcomes_per_run(log).collect()} == {(7, at[0], 1, 20, 2, 2, 2, None, 14), (8, at[2], 2, 10, 0, 0, 0, 2, 8)}


def test_loading_reports_dropped_rows(spark, tmp, caplog):
    parsed = cleancsv.parse_csv_lines(csv_lines(spark, {"a.csv": ["en,A,3,1,h", "en,B,x,1,h", 'en,"C,""c""",4,,h', ",D,5,6,h"]}))
    with caplog.at_level(logging.WARNING):
        loaded, dropped = jobs.load_clean_csv(parsed, f"{tmp}/loaded")
    assert {tuple(r) for r in loaded.collect()} == {("en", "A", 3, 1, "h"), (None, "D", 5, 6, "h")}
    report = {(r.file_name, r.line_no, r.Page, r.bad_field) for r in dropped.collect()}
    assert report == {("a.csv", 3, "B", "View_count"), ("a.csv", 4, 'C,"c"', "Bytes_transferred")}
    assert "2 rows" in caplog.text and os.path.isdir(f"{tmp}/loaded/dropped=true")
    nothing, none = jobs.load_clean_csv(parsed.limit(0), f"{tmp}/none")
    assert nothing.collect() == none.collect() == []


def dumps(spark, rows):
    return spark.createDataFrame([(f"pagecounts-20120101-{hour}0000.gz", bytearray(line)) for hour, line in rows], "file_name string, line binary")
