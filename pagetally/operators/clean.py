"""Cleaning of landed dump lines.

Input is a DataFrame of ``file_name`` and ``line`` (the raw bytes of one line,
without its line end), as produced by :func:`pagetally.sources.dumps.read_dump_lines`.
A line is kept when all checks pass, in this order:

1. ``invalid_utf8``  the bytes are valid UTF-8 (only the bad line is dropped,
   never its neighbours);
2. ``malformed``     it has exactly four tokens: project, title, views, bytes;
3. ``excluded``      the title contains none of the excluded words;
4. ``bad_count``     both counts are 64-bit integers.

Everything is a column expression in one projection: no UDF, no shuffle.  The
token list is produced by a generator so that filters on it are not pushed
below it and the regular expression runs once per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetally.functions import (
    EXCLUDED_WORDS,
    contains_any,
    hour_label_from_file,
    is_int64,
    is_page_dump,
    language_of,
    tokens,
)

REASONS = ("invalid_utf8", "malformed", "excluded", "bad_count")


def page_dumps(lines: DataFrame) -> DataFrame:
    """Only lines of hourly page dumps; other files that landed in the folder are ignored."""
    return lines.where(is_page_dump(F.col("file_name")))


def _decoded(lines: DataFrame) -> DataFrame:
    """Adds ``text`` (the line as a string) and ``valid`` (it is valid UTF-8)."""
    text = F.col("line").cast("string")
    return lines.select("file_name", "line", text.alias("text"), F.is_valid_utf8(text).alias("valid"))


def _tokenized(lines: DataFrame) -> DataFrame:
    """Adds ``tokens`` to decoded lines, computed once per line."""
    toks = F.when(F.col("valid"), tokens(F.col("text")))
    return _decoded(lines).select(
        "file_name", "line", "text", "valid", F.explode(F.array(toks)).alias("tokens")
    )


def drop_invalid_utf8(lines: DataFrame) -> DataFrame:
    """Lines whose bytes are valid UTF-8, decoded to text; blank lines and U+FFFD stay."""
    return (
        _decoded(page_dumps(lines))
        .where("valid")
        .select("file_name", F.col("text").alias("line"))
    )


def tokenize_lines(lines: DataFrame) -> DataFrame:
    """Valid lines with their whitespace-separated tokens; a blank line gives an empty list."""
    return _tokenized(page_dumps(lines)).where("valid").select(
        "file_name", F.col("text").alias("line"), "tokens"
    )


def _fields(toks: str = "tokens") -> list:
    t = F.col(toks)
    return [
        F.get(t, 0).alias("project"),
        F.get(t, 1).alias("title"),
        F.get(t, 2).alias("views"),
        F.get(t, 3).alias("bytes"),
    ]


def drop_malformed(lines: DataFrame) -> DataFrame:
    """Valid lines of exactly four tokens, split into project, title, views and bytes."""
    return (
        _tokenized(page_dumps(lines))
        .where(F.col("valid") & (F.size("tokens") == 4))
        .select("file_name", *_fields())
    )


def exclude_titles(lines: DataFrame, words: tuple[str, ...] = EXCLUDED_WORDS) -> DataFrame:
    """Four-token records whose title contains none of ``words`` (case-sensitive, anywhere)."""
    return drop_malformed(lines).where(~contains_any(F.col("title"), words))


def normalize_language(lines: DataFrame) -> DataFrame:
    """Four-token records with ``Language``, the project code cut at its first dot."""
    return drop_malformed(lines).select("file_name", "project", language_of(F.col("project")).alias("Language"))


def stamp_hour(lines: DataFrame) -> DataFrame:
    """One row per page-dump file with its hour label ``YYYY/MM/DD-HH``."""
    return (
        page_dumps(lines)
        .select("file_name")
        .distinct()
        .select("file_name", hour_label_from_file(F.col("file_name")).alias("Date_time"))
    )


def classify_lines(lines: DataFrame, words: tuple[str, ...] = EXCLUDED_WORDS) -> DataFrame:
    """Every page-dump line with the first check it fails in ``reason`` (null when kept).

    Also carries the four fields, so that both the clean records and the
    rejects come from the same single pass.
    """
    f = _tokenized(page_dumps(lines)).select("file_name", "line", "text", "valid", "tokens", *_fields())
    views_ok = is_int64(F.col("views"))
    bytes_ok = is_int64(F.col("bytes"))
    reason = (
        F.when(~F.col("valid"), F.lit("invalid_utf8"))
        .when(F.size("tokens") != 4, F.lit("malformed"))
        .when(contains_any(F.col("title"), words), F.lit("excluded"))
        .when(~(views_ok & bytes_ok), F.lit("bad_count"))
    )
    bad_field = F.when(~views_ok, F.lit("views")).otherwise(F.lit("bytes"))
    return f.select(
        "file_name", "line", "text", "project", "title", "views", "bytes",
        reason.alias("reason"), bad_field.alias("bad_field"),
    )


def clean_pagecounts(lines: DataFrame, words: tuple[str, ...] = EXCLUDED_WORDS) -> DataFrame:
    """Clean typed records: Language, Page, View_count, Bytes_transferred, Date_time.

    One row per kept line; repeated lines stay and titles are not normalized.
    A project code that starts with a dot gives an empty Language.
    """
    return clean_pagecounts_of(classify_lines(lines, words))


def clean_pagecounts_of(classified: DataFrame) -> DataFrame:
    """Clean typed records of lines already classified by :func:`classify_lines`."""
    return (
        classified
        .where(F.col("reason").isNull())
        .select(
            language_of(F.col("project")).alias("Language"),
            F.col("title").alias("Page"),
            F.col("views").cast("long").alias("View_count"),
            F.col("bytes").cast("long").alias("Bytes_transferred"),
            hour_label_from_file(F.col("file_name")).alias("Date_time"),
        )
    )


def bad_count_lines(lines: DataFrame, words: tuple[str, ...] = EXCLUDED_WORDS) -> DataFrame:
    """Lines that pass every other check but carry a count that is not a 64-bit integer.

    ``bad_field`` is ``views`` when the views token fails, else ``bytes``.
    These are the lines a strict load would refuse.
    """
    return (
        classify_lines(lines, words)
        .where(F.col("reason") == "bad_count")
        .select("file_name", F.col("text").alias("line"), "bad_field")
    )


def quarantine_lines(lines: DataFrame, words: tuple[str, ...] = EXCLUDED_WORDS) -> DataFrame:
    """Every rejected line with its raw bytes and the first check it failed."""
    return (
        classify_lines(lines, words)
        .where(F.col("reason").isNotNull())
        .select("file_name", "line", "reason")
    )


def line_outcomes(lines: DataFrame, words: tuple[str, ...] = EXCLUDED_WORDS) -> DataFrame:
    """Per dump file: lines read and lines removed by each check, plus those kept.

    ``lines = invalid_utf8 + malformed + excluded + bad_count + kept``.  The
    counts are partial-aggregated before the shuffle, so a large file costs
    one row per task, not one task.
    """
    reason = F.col("reason")
    counts = [F.count(F.lit(1)).alias("lines")]
    counts += [F.count_if(reason == r).alias(r) for r in REASONS]
    counts += [F.count_if(reason.isNull()).alias("kept")]
    return (
        classify_lines(lines, words)
        .groupBy("file_name")
        .agg(*counts)
        .select("file_name", hour_label_from_file(F.col("file_name")).alias("Date_time"), "lines", *REASONS, "kept")
    )


# Reference SQL of the cleaning steps, over a table or view named dump_lines.
CLASSIFIED_LINES_SQL = r"""
WITH v AS (
  SELECT file_name, line, try(decode(line)) AS text FROM dump_lines
  WHERE regexp_full_match(file_name, 'pagecounts-[0-9]{8}-[0-9]{6}(\.gz)?')),
t AS (
  SELECT *, CASE WHEN text IS NOT NULL THEN regexp_extract_all(text,
    '[^\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+') END AS tokens
  FROM v),
c AS (
  SELECT *,
    CASE WHEN text IS NULL THEN 'invalid_utf8'
         WHEN len(tokens) <> 4 THEN 'malformed'
         WHEN contains(tokens[2], 'Special') OR contains(tokens[2], 'User') OR contains(tokens[2], 'File') THEN 'excluded'
         WHEN NOT (regexp_full_match(tokens[3], '-?[0-9]+') AND try_cast(tokens[3] AS BIGINT) IS NOT NULL)
           OR NOT (regexp_full_match(tokens[4], '-?[0-9]+') AND try_cast(tokens[4] AS BIGINT) IS NOT NULL) THEN 'bad_count'
    END AS reason,
    CASE WHEN NOT (regexp_full_match(tokens[3], '-?[0-9]+') AND try_cast(tokens[3] AS BIGINT) IS NOT NULL)
         THEN 'views' ELSE 'bytes' END AS bad_field,
    substr(file_name, 12, 4) || '/' || substr(file_name, 16, 2) || '/' || substr(file_name, 18, 2) || '-' || substr(file_name, 21, 2) AS Date_time
  FROM t)
"""

DROP_INVALID_UTF8_SQL = CLASSIFIED_LINES_SQL + "SELECT file_name, text AS line FROM c WHERE text IS NOT NULL\n"

TOKENIZE_LINES_SQL = CLASSIFIED_LINES_SQL + "SELECT file_name, text AS line, tokens FROM c WHERE text IS NOT NULL\n"

DROP_MALFORMED_SQL = CLASSIFIED_LINES_SQL + """
SELECT file_name, tokens[1] AS project, tokens[2] AS title, tokens[3] AS views, tokens[4] AS bytes
FROM c WHERE text IS NOT NULL AND len(tokens) = 4
"""

EXCLUDE_TITLES_SQL = CLASSIFIED_LINES_SQL + """
SELECT file_name, tokens[1] AS project, tokens[2] AS title, tokens[3] AS views, tokens[4] AS bytes
FROM c WHERE reason IS NULL OR reason = 'bad_count'
"""

NORMALIZE_LANGUAGE_SQL = CLASSIFIED_LINES_SQL + """
SELECT file_name, tokens[1] AS project, split_part(tokens[1], '.', 1) AS Language
FROM c WHERE text IS NOT NULL AND len(tokens) = 4
"""

STAMP_HOUR_SQL = CLASSIFIED_LINES_SQL + "SELECT DISTINCT file_name, Date_time FROM c\n"

CLEAN_PAGECOUNTS_SQL = CLASSIFIED_LINES_SQL + """
SELECT split_part(tokens[1], '.', 1) AS Language, tokens[2] AS Page,
       CAST(tokens[3] AS BIGINT) AS View_count, CAST(tokens[4] AS BIGINT) AS Bytes_transferred, Date_time
FROM c WHERE reason IS NULL
"""

BAD_COUNT_LINES_SQL = CLASSIFIED_LINES_SQL + "SELECT file_name, text AS line, bad_field FROM c WHERE reason = 'bad_count'\n"

QUARANTINE_LINES_SQL = CLASSIFIED_LINES_SQL + "SELECT file_name, line, reason FROM c WHERE reason IS NOT NULL\n"

CLEAN_LINE_OUTCOMES_SQL = CLASSIFIED_LINES_SQL + """
SELECT file_name, any_value(Date_time) AS Date_time, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE reason = 'invalid_utf8') AS invalid_utf8,
       COUNT(*) FILTER (WHERE reason = 'malformed') AS malformed,
       COUNT(*) FILTER (WHERE reason = 'excluded') AS excluded,
       COUNT(*) FILTER (WHERE reason = 'bad_count') AS bad_count,
       COUNT(*) FILTER (WHERE reason IS NULL) AS kept
FROM c GROUP BY file_name
"""

SUM_PAGE_VIEWS_SQL = f"""
SELECT Language, Page, CAST(SUM(View_count) AS BIGINT) AS Total_views, Date_time
FROM ({CLEAN_PAGECOUNTS_SQL}) GROUP BY Language, Page, Date_time
"""
