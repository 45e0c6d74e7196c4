"""A folder of clean CSV files that many ingest runs wrote, and which of its files count.

Each run writes into a subfolder of its own, so it never touches the files of other
runs.  ``current-files/version=N`` lists the files that count after the N-th change;
the highest version is the truth.  A new version appears as one file, so readers see
either the files from before a run or those from after it.  Files that no longer
count stay in storage until its owner removes them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.functions import hour_label_from_clean_file

LISTS = "current-files"


def listed_files(spark: SparkSession, folder: str) -> DataFrame:
    """``Date_time`` and ``path`` of every clean CSV file below ``folder``, by their names; none is opened."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").load(folder)
    return found.select(hour_label_from_clean_file(F.col("path")).alias("Date_time"), "path").where("Date_time is not null")


def _versions(spark: SparkSession, folder: str) -> DataFrame | None:
    try:
        return spark.read.schema("Date_time string, path string, version long").parquet(f"{folder}/{LISTS}")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def current_files(spark: SparkSession, folder: str) -> tuple[int, DataFrame]:
    """The version of ``folder`` and the files that count in it; in version 0, before any list, these are all files."""
    lists = _versions(spark, folder)
    if lists is None:
        return 0, listed_files(spark, folder)
    version = lists.agg(F.max("version")).first()[0]
    return version, lists.where(F.col("version") == version).drop("version")


def write_version(files: DataFrame, folder: str, version: int) -> None:
    """Makes ``files`` those that count.  Fails if another run has written this version."""
    files.select("Date_time", "path").coalesce(1).write.mode("errorifexists").parquet(f"{folder}/{LISTS}/version={version}")


def current_paths(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the clean files that count, to be read with :func:`pagetally.sources.cleancsv.read_clean_csv`."""
    return [r.path for r in current_files(spark, folder)[1].collect()]


def hour_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour with a clean file that counts: the number of ``files`` and of their ``data_rows``, headers left out."""
    paths = current_paths(spark, folder)
    if not paths:
        return spark.createDataFrame([], "Date_time string, files long, data_rows long")
    per_file = spark.read.text(paths).groupBy(F.col("_metadata.file_path").alias("path")).agg((F.count(F.lit(1)) - 1).alias("rows"))
    return per_file.groupBy(hour_label_from_clean_file(F.col("path")).alias("Date_time")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("rows").alias("data_rows"))
