"""Hour labels.

An hour is carried as the zone-free label ``YYYY/MM/DD-HH``.  Zero padding
makes text order equal time order, so ranges are plain string comparisons.
Labels are built from date parts rather than with ``date_format``, which would
pass a zone-free value through the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Name of an hourly page dump: pagecounts-YYYYMMDD-HHMMSS, optionally .gz.
PAGE_DUMP_NAME = r"^pagecounts-([0-9]{4})([0-9]{2})([0-9]{2})-([0-9]{2})[0-9]{4}(\.gz)?$"


def is_page_dump(file_name: Column) -> Column:
    """True for names of hourly page dumps; other files in a landing folder are ignored."""
    return file_name.rlike(PAGE_DUMP_NAME)


def hour_label_from_file(file_name: Column) -> Column:
    """``pagecounts-20120102-020001.gz`` -> ``2012/01/02-02``; minutes and seconds are ignored."""
    return F.regexp_replace(file_name, PAGE_DUMP_NAME, "$1/$2/$3-$4")


# Path of a clean CSV file, named after its dump or in a folder of its hour: the run's folders before it don't matter.
CLEAN_FILE_PATH = (
    r"^(?:.*/)?(?:pagecounts-([0-9]{4})([0-9]{2})([0-9]{2})-([0-9]{2})[0-9]{4}"
    r"|hour=([0-9]{4})([0-9]{2})([0-9]{2})([0-9]{2})/[^/]*)\.csv$"
)


def hour_label_from_clean_file(path: Column) -> Column:
    """``run-1/pagecounts-20120102-020001.csv`` and ``run-2/hour=2012010202/part-0.csv`` -> ``2012/01/02-02``; null for other files."""
    return F.when(path.rlike(CLEAN_FILE_PATH), F.regexp_replace(path, CLEAN_FILE_PATH, "$1$5/$2$6/$3$7-$4$8"))


# An hour label with optional zero padding: year/month/day-hour.
HOUR_LABEL_PARTS = r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})-([0-9]{1,2})$"


def padded_hour(label: str) -> str:
    """A caller's hour bound as a zero-padded label: ``2012/1/2-3`` -> ``2012/01/02-03``.

    Bounds compared with table labels as text must be padded; an invalid
    bound raises ``ValueError``.
    """
    return datetime.strptime(label.strip(), "%Y/%m/%d-%H").strftime("%Y/%m/%d-%H")


def parse_hour(text: Column) -> Column:
    """Parse ``year/month/day-hour`` to TIMESTAMP_NTZ; zero padding is optional.

    Invalid text fails the query, which is what a range given by a caller
    needs.  Labels read from tables go through :func:`try_parse_hour`.
    """
    return F.to_timestamp_ntz(text, F.lit("yyyy/M/d-H"))


def try_parse_hour(text: Column) -> Column:
    """Like :func:`parse_hour`, but null for text that is no hour, such as ``2012/13/01-00``.

    A malformed label in a table then falls out of hour arithmetic instead of
    failing the whole job.
    """
    parts = [F.regexp_extract(text, HOUR_LABEL_PARTS, i).try_cast("int") for i in range(1, 5)]
    return F.try_make_timestamp_ntz(*parts, F.lit(0), F.lit(0))


def hour_label(ts: Column) -> Column:
    """Zero-padded label of a TIMESTAMP_NTZ hour; null for a null hour."""
    label = F.format_string("%04d/%02d/%02d-%02d", F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts))
    return F.when(ts.isNotNull(), label)


def next_hour_label(label: Column) -> Column:
    """Label of the clock hour after ``label``: ``2012/01/01-23`` -> ``2012/01/02-00``.

    Null when ``label`` is no valid hour.
    """
    return hour_label(F.timestamp_add("HOUR", F.lit(1), try_parse_hour(label)))


def hour_number(label: Column) -> Column:
    """Hours from 1970/01/01-00 to ``label``, so consecutive hours differ by 1; null when it is no valid hour."""
    ts = try_parse_hour(label)
    return (F.unix_date(ts.cast("date")) * 24 + F.hour(ts)).cast("long")
