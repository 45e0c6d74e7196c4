"""Reading landed hourly dump files.

Dumps are gzip text files named ``pagecounts-YYYYMMDD-HHMMSS.gz``.  Spark
decompresses gzip itself; a gzip file cannot be split, so a scan runs one
task per file and many files in parallel.  Lines are split on ``\\n`` only and
kept as raw bytes, so a line that is not valid UTF-8 reaches the cleaning
step intact and can be dropped on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.operators.clean import page_dumps


def read_dump_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Every line of every page-dump file under ``path``, tagged with its file name.

    Repeated and blank lines stay, and so does a last line with no newline.
    Other files in the folder (such as project-count dumps) are skipped.
    """
    lines = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(path)
        .select(
            F.col("_metadata.file_name").alias("file_name"),
            F.col("value").cast("binary").alias("line"),
        )
    )
    return page_dumps(lines)


def stream_dump_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of page-dump files as they land under ``path``, as a stream.

    The same rows as :func:`read_dump_lines`, file by file: every file that
    appears is read once, whole, in some micro-batch.  Files count as new
    whatever their modification time is: copies often keep the time of the
    original, and a late dump can be weeks older than the newest file.
    """
    reader = (
        spark.readStream.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", "36500d")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.text(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").cast("binary").alias("line"),
    )
    return page_dumps(lines)


def read_dump_table(spark: SparkSession, path: str) -> DataFrame:
    """Dump lines already landed as a Parquet table of ``file_name`` and ``line`` (bytes)."""
    return spark.read.parquet(path).select("file_name", "line")


# Reference SQL, over a table or view named dump_lines.
READ_DUMP_LINES_SQL = r"""
SELECT file_name, line FROM dump_lines
WHERE regexp_full_match(file_name, 'pagecounts-[0-9]{8}-[0-9]{6}(\.gz)?')
"""
