"""Intermediate tables that outlive a lost executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pagetally.session import new_scratch_path


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to the cluster's shared folder and read again.

    This cuts the lineage: later steps see the same rows, in the same files,
    even if an executor is lost or a task runs twice.
    """
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
