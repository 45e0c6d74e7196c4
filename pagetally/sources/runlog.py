"""The outcome log of ingest runs: one record per run and dump file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNTS = ("lines", "invalid_utf8", "malformed", "excluded", "bad_count", "kept")


def outcomes_per_run(log: DataFrame) -> DataFrame:
    """Per run: when it began to record, its hours, and the lines it read, kept and dropped by each check.

    A record written twice counts once.  Runs of some time ago did not record
    ``bad_count``: records without it are left out of its sum, and a run that has
    none gets null, not 0.
    """
    records = log.select("outcome_id", "run_id", "recorded_at", "Date_time", *COUNTS).distinct()
    return records.groupBy("run_id").agg(
        F.min("recorded_at").alias("first_recorded_at"), F.count_distinct("Date_time").alias("hours"), *[F.sum(c).alias(c) for c in COUNTS]
    )


# Reference SQL, over a table or view named ingest_outcomes.
OUTCOMES_PER_RUN_SQL = f"""
SELECT run_id, MIN(recorded_at) AS first_recorded_at, COUNT(DISTINCT Date_time) AS hours,
       {", ".join(f"CAST(SUM({c}) AS BIGINT) AS {c}" for c in COUNTS)}
FROM (SELECT DISTINCT ON (outcome_id) * FROM ingest_outcomes) GROUP BY run_id
"""
