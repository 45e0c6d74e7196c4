"""Clean CSV files: one file per hour, written by the ingest job and read by the load.

A clean CSV file has a header line and then one line per clean record, with
the columns Language, Page, View_count, Bytes_transferred, Date_time bound by
position.  Older files spell the last header field ``Data_time``; since
columns bind by position, both spellings load.  Fields holding commas or
quotes are double-quoted with inner quotes doubled, and an empty field is null.

Two readers share the same checks:

* :func:`read_clean_csv` reads the files themselves from a folder;
* :func:`parse_csv_lines` reads files already landed as a table of lines
  (``file_name``, ``line_no``, ``line``), where line 1 of each file is its
  header.

Counts stay text until both are checked, so a bad byte count is found even
though the fact table keeps no bytes (a cast on a pruned column never runs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pagetally.functions import hour_label_from_clean_file, is_int64
from pagetally.schemas import CLEAN_COLUMNS, CLEAN_CSV_TEXT, CSV_HEADER, CSV_HEADER_OLD

# Python's default CSV dialect as far as reading is concerned: comma, double
# quote, quotes doubled inside quoted fields; an empty field is null.
CSV_READ_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}

# The five fields as text, for parsing one line at a time.
CLEAN_CSV_TEXT_DDL = ", ".join(f"{c} STRING" for c in CLEAN_COLUMNS)


def read_clean_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Every data row of every clean CSV file under ``path``, as text, with its file name.

    Headers are skipped whatever their spelling.  The folder is read
    recursively, so hour subfolders written by the ingest job do not become
    columns.  Each file is read by many tasks when it is large.
    """
    rows = (
        spark.read.schema(CLEAN_CSV_TEXT)
        .options(**CSV_READ_OPTIONS)
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .csv(path)
    )
    return rows.select(F.col("_metadata.file_path").alias("file_name"), *CLEAN_COLUMNS)


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Data rows of clean CSV files held as lines, split into text fields by position.

    Line 1 of every file is its header and is skipped.  Keeps ``file_name``,
    ``line_no`` and the raw ``line`` beside the five fields.
    """
    fields = F.from_csv(F.col("line"), CLEAN_CSV_TEXT_DDL, CSV_READ_OPTIONS)
    return (
        lines.where(F.col("line_no") > 1)
        .select("file_name", "line_no", "line", fields.alias("f"))
        .select("file_name", "line_no", "line", *[F.col(f"f.{c}").alias(c) for c in CLEAN_COLUMNS])
    )


def with_count_checks(rows: DataFrame) -> DataFrame:
    """Adds ``bad_field``: null when both counts are 64-bit integers, else the first that is not."""
    bad = (
        F.when(~is_int64(F.col("View_count")), F.lit("View_count"))
        .when(~is_int64(F.col("Bytes_transferred")), F.lit("Bytes_transferred"))
    )
    return rows.withColumn("bad_field", bad)


def typed_rows(checked: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows whose counts passed the check, with the counts cast to bigint."""
    return checked.where(F.col("bad_field").isNull()).select(
        *keep,
        "Language",
        "Page",
        F.col("View_count").cast("long").alias("View_count"),
        F.col("Bytes_transferred").cast("long").alias("Bytes_transferred"),
        "Date_time",
    )


def checked_rows(checked: DataFrame) -> DataFrame:
    """All rows with their check: counts cast to bigint where valid, the source kept where not.

    ``file_name``, ``line_no`` and ``line`` (those present) and the text of all
    ``fields`` are kept for rows with a bad count only and are null elsewhere, so
    holding every row costs little beyond the typed records themselves.
    """
    bad = F.col("bad_field")
    source = [c for c in ("file_name", "line_no", "line") if c in checked.columns]
    return checked.select(
        *[F.when(bad.isNotNull(), F.col(c)).alias(c) for c in source],
        "Language",
        "Page",
        F.when(bad.isNull(), F.col("View_count").cast("long")).alias("View_count"),
        F.when(bad.isNull(), F.col("Bytes_transferred").cast("long")).alias("Bytes_transferred"),
        "Date_time",
        F.when(bad.isNotNull(), F.struct(*CLEAN_COLUMNS)).alias("fields"),
        "bad_field",
    )


def load_clean_csv(rows: DataFrame, dropped: Observation | None = None) -> DataFrame:
    """Typed clean records of the parsed rows; rows with a bad count are dropped.

    ``dropped`` counts these rows as ``bad_rows`` while the result is read.
    :func:`bad_csv_rows` lists them.
    """
    checked = with_count_checks(rows)
    if dropped is not None:
        checked = checked.observe(dropped, F.count_if(F.col("bad_field").isNotNull()).alias("bad_rows"))
    return typed_rows(checked)


def union_hours(rows: DataFrame) -> DataFrame:
    """Typed records of every file, each tagged with its file; duplicates across files stay."""
    return typed_rows(with_count_checks(rows), keep=("file_name",))


def bad_csv_rows(rows: DataFrame) -> DataFrame:
    """Data rows whose View_count or Bytes_transferred is not a 64-bit integer (null included)."""
    return (
        with_count_checks(rows)
        .where(F.col("bad_field").isNotNull())
        .select("file_name", "line_no", "line", "bad_field")
    )


def csv_file_summary(lines: DataFrame) -> DataFrame:
    """Per file: header text, whether it is a known header, data rows, bad rows and hours.

    The data rows are counted with fixed-width partial aggregates (hash
    aggregation, combined before the shuffle); the header lines, one per file,
    are joined on afterwards, so no string buffer forces a sort-based
    aggregation over the data.
    """
    data = (
        with_count_checks(parse_csv_lines(lines))
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("data_rows"),
            F.count_if(F.col("bad_field").isNotNull()).alias("bad_rows"),
            F.count_distinct("Date_time").alias("hours"),
        )
    )
    headers = lines.where(F.col("line_no") == 1).select("file_name", F.col("line").alias("header"))
    zero = F.lit(0).cast("long")
    return headers.join(data, "file_name", "left").select(
        "file_name",
        "header",
        F.coalesce(F.col("header").isin(CSV_HEADER, CSV_HEADER_OLD), F.lit(False)).alias("header_ok"),
        F.coalesce("data_rows", zero).alias("data_rows"),
        F.coalesce("bad_rows", zero).alias("bad_rows"),
        F.coalesce("hours", zero).alias("hours"),
    )


def repeated_hour_files(lines: DataFrame) -> DataFrame:
    """Hours that several files hold: how many, their smallest and largest number of data lines, and whether they are alike.

    ``identical`` files hold the same data lines equally often, in any order.  A
    file's lines are compared by their number and by the sums of two 64-bit hashes
    of each line, so files are neither sorted nor sent over the network.
    """
    data = F.col("line_no") != 1
    hashes = [F.when(data, F.xxhash64(F.lit(seed), "line")).cast("decimal(20,0)") for seed in (1, 2)]
    files = lines.groupBy("file_name").agg(F.count_if(data).alias("rows"), *[F.sum(h).alias(f"sum{i}") for i, h in enumerate(hashes)])
    alike = [F.min(c).eqNullSafe(F.max(c)) for c in ("rows", "sum0", "sum1")]
    return (
        files.withColumn("Date_time", hour_label_from_clean_file(F.col("file_name")))
        .where(F.col("Date_time").isNotNull())
        .groupBy("Date_time")
        .agg(F.count(F.lit(1)).alias("files"), F.min("rows").alias("min_rows"), F.max("rows").alias("max_rows"),
             (alike[0] & alike[1] & alike[2]).alias("identical"))
        .where(F.col("files") > 1)
    )


# Reference SQL over a table or view named csv_lines: fields split by a regular
# expression and unquoted, then the same checks.
_CSV_PARSED = r"""
WITH s AS (
  SELECT file_name, line_no, line,
    list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"]*)', 1),
      lambda f: CASE WHEN f = '' OR f = '""' THEN NULL
                     WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS f
  FROM csv_lines WHERE line_no > 1),
r AS (
  SELECT file_name, line_no, line, f[1] AS Language, f[2] AS Page, f[3] AS View_count,
         f[4] AS Bytes_transferred, f[5] AS Date_time,
    coalesce(regexp_full_match(f[3], '-?[0-9]+') AND try_cast(f[3] AS BIGINT) IS NOT NULL, false) AS views_ok,
    coalesce(regexp_full_match(f[4], '-?[0-9]+') AND try_cast(f[4] AS BIGINT) IS NOT NULL, false) AS bytes_ok
  FROM s)
"""

LOAD_CLEAN_CSV_SQL = _CSV_PARSED + """
SELECT Language, Page, CAST(View_count AS BIGINT) AS View_count,
       CAST(Bytes_transferred AS BIGINT) AS Bytes_transferred, Date_time
FROM r WHERE views_ok AND bytes_ok
"""

UNION_HOURS_SQL = _CSV_PARSED + """
SELECT file_name, Language, Page, CAST(View_count AS BIGINT) AS View_count,
       CAST(Bytes_transferred AS BIGINT) AS Bytes_transferred, Date_time
FROM r WHERE views_ok AND bytes_ok
"""

BAD_CSV_ROWS_SQL = _CSV_PARSED + """
SELECT file_name, line_no, line, CASE WHEN NOT views_ok THEN 'View_count' ELSE 'Bytes_transferred' END AS bad_field
FROM r WHERE NOT (views_ok AND bytes_ok)
"""

CSV_FILE_SUMMARY_SQL = _CSV_PARSED + """
SELECT h.file_name, h.line AS header,
       h.line IN ('Language,Page,View_count,Bytes_transferred,Date_time',
                  'Language,Page,View_count,Bytes_transferred,Data_time') AS header_ok,
       CAST(count(r.line_no) AS BIGINT) AS data_rows,
       CAST(count(r.line_no) FILTER (WHERE NOT (r.views_ok AND r.bytes_ok)) AS BIGINT) AS bad_rows,
       CAST(count(DISTINCT r.Date_time) AS BIGINT) AS hours
FROM (SELECT file_name, line FROM csv_lines WHERE line_no = 1) h
LEFT JOIN r ON r.file_name = h.file_name
GROUP BY h.file_name, h.line
"""

REPEATED_HOUR_FILES_SQL = r"""
WITH l AS (
  SELECT regexp_replace(file_name, '^(.*/)?pagecounts-([0-9]{4})([0-9]{2})([0-9]{2})-([0-9]{2})[0-9]{4}\.csv$', '\2/\3/\4-\5') AS Date_time,
         file_name, CASE WHEN line_no <> 1 THEN line END AS line
  FROM csv_lines WHERE regexp_matches(file_name, '^(.*/)?pagecounts-[0-9]{8}-[0-9]{6}\.csv$')),
f AS (SELECT Date_time, file_name, COUNT(line) AS n, list_sort(list(line) FILTER (WHERE line IS NOT NULL)) AS held FROM l GROUP BY 1, 2)
SELECT Date_time, COUNT(*) AS files, MIN(n) AS min_rows, MAX(n) AS max_rows, COUNT(DISTINCT coalesce(held, [])) = 1 AS identical
FROM f GROUP BY 1 HAVING COUNT(*) > 1
"""
