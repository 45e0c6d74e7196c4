"""Tables of the job's database: staging, the fact table and stored results.

The fact table is partitioned by ``Date_time``, so every report that names an
hour range reads only those hours, and a reload of an hour can replace just
that partition.  Databases are created with an explicit location when one is
given, so that tables live in storage every executor can reach.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.operators.facts import in_hours
from pagetally.schemas import FACT_COLUMNS
from pagetally.session import setting

HOUR = "Date_time"
log = logging.getLogger(__name__)


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Creates database ``name`` if it does not exist; returns the name."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(name)}{where}")
    return name


@contextmanager
def staging_table(spark: SparkSession, database: str, rows: DataFrame, label: str = "staging") -> Iterator[str]:
    """Writes ``rows`` to a new typed table of ``database`` and drops it on exit.

    The table is made by this call under a fresh name, so dropping it never
    touches data of anyone else.  Staging cuts the lineage back to the raw
    files: later steps read the typed rows once instead of parsing again.
    """
    name = f"{database}.{label}_{uuid.uuid4().hex[:12]}"
    rows.write.mode("errorifexists").saveAsTable(name)
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")


def by_hour(facts: DataFrame) -> DataFrame:
    """Fact rows gathered by hour ahead of a write partitioned by hour.

    Facts come out of aggregations keyed by page as well as hour, so every
    task holds rows of every hour and would write one file per hour: tasks
    times hours small files.  A rebalance by hour brings each hour's rows
    together; adaptive execution splits a large hour over several tasks and
    packs small hours into one, so each hour gets a few files of similar size
    and a hot hour does not become one huge task.
    """
    return facts.select(*FACT_COLUMNS).hint("rebalance", HOUR)


def append_facts(facts: DataFrame, table: str) -> None:
    """Appends fact rows to ``table``, creating it partitioned by hour on first use.

    Nothing is merged: a key already present gets a second row.
    """
    by_hour(facts).write.mode("append").partitionBy(HOUR).format("parquet").saveAsTable(table)


def replace_hours(spark: SparkSession, facts: DataFrame, table: str) -> None:
    """Replaces the hours present in ``facts`` and keeps every other hour of ``table``.

    The table is created on first use.
    """
    replace_partitions(spark, facts.select(*FACT_COLUMNS), table, HOUR)


def replace_partitions(spark: SparkSession, rows: DataFrame, table: str, column: str) -> None:
    """Replaces the partitions of ``table`` that ``rows`` hold; ``column``, the last one, is that of the partitions.

    Uses a dynamic partition overwrite.  The mode must be the session setting:
    ``insertInto`` with only the writer option overwrites the whole table.
    The table is created on first use.
    """
    gathered = rows.hint("rebalance", column)
    if not spark.catalog.tableExists(table):
        gathered.write.mode("append").partitionBy(column).format("parquet").saveAsTable(table)
        return
    with setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        gathered.write.insertInto(table, overwrite=True)


def table_location(spark: SparkSession, table: str) -> str:
    """Storage location of ``table`` as recorded in the catalog."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(table)}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"].rstrip("/")


def _hour_partition(hour: str | None) -> str:
    """The partition of an hour label, as SQL."""
    return f"PARTITION ({HOUR} = " + ("null" if hour is None else "'" + hour.replace("\\", "\\\\").replace("'", "\\'") + "'") + ")"


def compact_table(spark: SparkSession, table: str) -> str:
    """Collapses identical rows of ``table``, rewriting only the hours that hold any; returns its name.

    The distinct rows of an hour are written to a new folder within the table's own,
    then the hour is switched to that folder in the catalog.  So a reader sees each
    hour whole, either with its copies or without them.  If one of the hours gains
    files while the rows are written, the compaction starts again, and rows that
    reach an old folder until the switch are added to the new one.

    Old folders stay, since readers may still use them.  Their paths are logged, for
    whoever owns the table to remove later.
    """
    while True:
        spark.catalog.refreshTable(table)
        stored = spark.table(table).select(*FACT_COLUMNS)
        hours = [r[0] for r in stored.groupBy(*FACT_COLUMNS).count().where("count > 1").select(HOUR).distinct().collect()]
        if not hours:
            return table
        copied = F.col(HOUR).isin([hour for hour in hours if hour is not None])
        rows = stored.where(copied | F.col(HOUR).isNull() if None in hours else copied)
        files = set(rows.inputFiles())
        folder = f"{table_location(spark, table)}/_compacted-{uuid.uuid4().hex[:12]}"
        # A hash of the label is safe as the name of a folder.
        named = rows.distinct().withColumn("hour", F.md5(F.coalesce(F.col(HOUR), F.lit("")).cast("binary"))).drop(HOUR)
        named.hint("rebalance", "hour").write.partitionBy("hour").parquet(folder)
        spark.catalog.refreshTable(table)
        if set(spark.table(table).where(copied | F.col(HOUR).isNull() if None in hours else copied).inputFiles()) == files:
            break
    left = {}
    for hour in hours:
        described = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(table)} {_hour_partition(hour)}").where("col_name = 'Location'")
        left[described.first()["data_type"].rstrip("/")] = hour
        new = f"{folder}/hour={hashlib.md5((hour or '').encode()).hexdigest()}"
        spark.sql(f"ALTER TABLE {_quote(table)} {_hour_partition(hour)} SET LOCATION '{new}'")
    _add_late_files(spark, table, left, {unquote(file).rsplit("/", 1)[-1] for file in files})
    log.info("compacted %d hours of %s; no longer used: %s", len(hours), table, sorted(left))
    return table


def _add_late_files(spark: SparkSession, table: str, folders: dict[str, str | None], known: set[str]) -> None:
    """Appends the rows of files that reached an hour's old folder after the ``known`` ones were read."""
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(list(folders)).select("path").collect()
    for path in (r.path for r in listed if r.path.rsplit("/", 1)[-1] not in known):
        late = spark.read.parquet(path).withColumn(HOUR, F.lit(folders[path.rsplit("/", 1)[0]]).cast("string"))
        append_facts(late, table)


def materialize_result(result: DataFrame, table: str) -> str:
    """Stores ``result`` in the new table ``table`` and returns its name.

    An existing table of that name is an error and stays as it was.
    """
    result.write.mode("errorifexists").format("parquet").saveAsTable(table)
    return table


def hours_present(spark: SparkSession, table: str, first: str, last: str) -> DataFrame:
    """Hours of [first, last] that ``table`` holds rows of; only their partitions are read."""
    if not spark.catalog.tableExists(table):
        return spark.createDataFrame([], f"{HOUR} string")
    return in_hours(spark.table(table), first, last).select(HOUR).distinct()
