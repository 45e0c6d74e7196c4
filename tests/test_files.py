"""Files: gzip dumps in, clean CSV round trips, exported reports, the fetch."""

import csv
import gzip
import io
import os
import urllib.error

import pytest

from pagetally.operators import clean
from pagetally.sources import cleancsv, dumps

CSV_SCHEMA = "file_name string, line_no bigint, line string"


def nsorted(rows):
    """Rows sorted with nulls first, so rows holding None can be compared."""
    return sorted(rows, key=lambda t: tuple((v is not None, str(v)) for v in t))


def write_gz(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wb") as f:
        f.write(data)


def test_read_dump_lines_keeps_every_line(spark, tmp):
    write_gz(f"{tmp}/in/pagecounts-20120101-000000.gz", b"en A 1 2\n\xff bad\n\nen A 1 2\nen B 3 4")
    write_gz(f"{tmp}/in/sub/pagecounts-20120101-010000.gz", b"de C 1 1\r\n")
    write_gz(f"{tmp}/in/projectcounts-20120101-000000.gz", b"en - 1 1\n")
    got = sorted((r.file_name, bytes(r.line)) for r in dumps.read_dump_lines(spark, f"{tmp}/in").collect())
    assert got == sorted(
        [
            ("pagecounts-20120101-000000.gz", b"en A 1 2"),
            ("pagecounts-20120101-000000.gz", b"\xff bad"),
            ("pagecounts-20120101-000000.gz", b""),
            ("pagecounts-20120101-000000.gz", b"en A 1 2"),
            ("pagecounts-20120101-000000.gz", b"en B 3 4"),
            ("pagecounts-20120101-010000.gz", b"de C 1 1\r"),
        ]
    )


def csv_lines(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, CSV_SCHEMA)


FILES = {
    "run-000a/pagecounts-20120101-000000.csv": [
        "Language,Page,View_count,Bytes_transferred,Data_time",
        'en,"Comma,_""quoted""",3,10,2012/01/01-00',
        ",Empty_language,2,5,2012/01/01-00",
        "en,x,1.5,5,2012/01/01-00",
        "en,y,1,,2012/01/01-00",
        "en,z,1,99999999999999999999,2012/01/01-00",
        "en,Comma,_x,1,1",
    ],
    "run-000b/pagecounts-20120101-000000.csv": [
        "Language,Page,View_count,Bytes_transferred,Date_time",
        'en,"Comma,_""quoted""",3,10,2012/01/01-00',
    ],
    "run-000a/pagecounts-20120101-010000.csv": ["Language,Page,View_count,Bytes_transferred,Data_time"],
}


def test_csv_lines_parse_and_check(spark):
    rows = cleancsv.parse_csv_lines(csv_lines(spark, FILES))
    good = nsorted(tuple(r) for r in cleancsv.load_clean_csv(rows).collect())
    assert good == nsorted(
        [
            ("en", 'Comma,_"quoted"', 3, 10, "2012/01/01-00"),
            ("en", 'Comma,_"quoted"', 3, 10, "2012/01/01-00"),
            (None, "Empty_language", 2, 5, "2012/01/01-00"),
        ]
    )
    bad = {(r.file_name, r.line_no): r.bad_field for r in cleancsv.bad_csv_rows(rows).collect()}
    assert bad == {
        ("run-000a/pagecounts-20120101-000000.csv", 4): "View_count",
        ("run-000a/pagecounts-20120101-000000.csv", 5): "Bytes_transferred",
        ("run-000a/pagecounts-20120101-000000.csv", 6): "Bytes_transferred",
        ("run-000a/pagecounts-20120101-000000.csv", 7): "View_count",
    }


def test_csv_file_summary(spark):
    got = {r.file_name: r for r in cleancsv.csv_file_summary(csv_lines(spark, FILES)).collect()}
    a = got["run-000a/pagecounts-20120101-000000.csv"]
    assert (a.header_ok, a.data_rows, a.bad_rows, a.hours) == (True, 6, 4, 2)
    empty = got["run-000a/pagecounts-20120101-010000.csv"]
    assert (empty.data_rows, empty.bad_rows, empty.hours) == (0, 0, 0)


class FakeResponse(io.BytesIO):
    status = 200


def fake_opener(marks):
    """A stand-in for the network: hour 01 is missing, hour 02 fails once with 503."""

    def opener(url, timeout):
        if "-010000" in url:
            raise urllib.error.HTTPError(url, 404, "not found", None, None)
        mark = os.path.join(marks, url.rsplit("/", 1)[-1])
        if "-020000" in url and not os.path.exists(mark):
            open(mark, "w").close()
            raise urllib.error.HTTPError(url, 503, "busy", None, None)
        return FakeResponse(b"gzip bytes")

    return opener


class CutResponse(FakeResponse):
    headers = {"Content-Length": "99"}


def flaky_opener(url, timeout):
    """A stand-in for the network: hour 00 always ends early, hour 01 is told to wait once."""
    if "-000000" in url:
        return CutResponse(b"half a file")
    if not flaky_opener.__dict__.setdefault("asked", 0):
        flaky_opener.asked = 1
        raise urllib.error.HTTPError(url, 429, "too many requests", None, None)
    return FakeResponse(b"gzip bytes")


def test_clean_ignores_other_dumps(spark):
    df = spark.createDataFrame(
        [("projectcounts-20120101-000000", bytearray(b"en A 1 1")), ("pagecounts-20120101-000000.gz", bytearray(b"en A 1 1"))],
        "file_name string, line binary",
    )
    assert clean.clean_pagecounts(df).count() == 1


def test_manifest_of_the_logged_span(spark):
    from pagetally.sources import fetchlog

    log = spark.createDataFrame(
        [
            (1, "pagecounts-20120101-230000.gz", 200),
            (2, "pagecounts-20120102-010005.gz", 404),
            (3, "projectcounts-20120103-000000", 200),
            (4, "pagecounts-20120101-230000.gz", 200),
        ],
        "fetch_id long, file_name string, http_status int",
    )
    rows = fetchlog.logged_span_manifest(log, "https://example.org/dumps/").orderBy("Date_time").collect()
    assert [r.Date_time for r in rows] == ["2012/01/01-23", "2012/01/02-00", "2012/01/02-01"]
    assert rows[1].file_name == "pagecounts-20120102-000000.gz"
    assert rows[1].url == "https://example.org/dumps/2012/2012-01/pagecounts-20120102-000000.gz"
    assert fetchlog.logged_span_manifest(log.where("fetch_id = 3"), "b").count() == 0
