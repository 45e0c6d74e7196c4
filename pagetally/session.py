"""Session helpers: the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Intermediate tables and landed files must be visible to every executor and
    survive the loss of one, so they live under this folder rather than on a
    machine-local disk.  The setting is read from the session.  Only a
    local-mode session (tests, a laptop) without the setting gets a fresh
    folder of its own; a cluster session without it is an error.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        folder = tempfile.mkdtemp(prefix="pagetally-")
        spark.sparkContext.setCheckpointDir(folder)
        folder = spark.sparkContext.getCheckpointDir() or folder
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused path under the shared folder for one run's intermediate output."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Gives a session setting another value for a while."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, partition by partition."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def new_database_name(label: str = "pagetally") -> str:
    """A fresh database name for one run."""
    return f"{label}_{uuid.uuid4().hex[:12]}"
