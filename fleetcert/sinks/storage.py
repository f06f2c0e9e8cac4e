"""Where jobs keep the files they write when the caller names no location.

Everything lands in the shared folder the cluster names in
``spark.checkpoint.dir`` (the same place Spark keeps reliable checkpoints), so
that every executor and a restarted driver see the same files. A job never
falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named in ``spark.checkpoint.dir``; an error if none is set."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return folder.rstrip("/")


def kept_folder(spark: SparkSession, purpose: str) -> str:
    """The same folder under the shared folder on every run, for results that replace the last ones."""
    return f"{shared_dir(spark)}/fleetcert/{purpose}"


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder under the shared folder, one per call."""
    return f"{shared_dir(spark)}/fleetcert/{purpose}/{uuid.uuid4().hex}"


@contextmanager
def computed_once(*frames: DataFrame) -> Iterator[None]:
    """Queries run inside read ``frames``, wherever their plans contain one, from a copy on the executors' disks.

    The copy is made when it is first read, and takes no memory from the tasks.
    Frames that the session keeps already stay as they are.
    """
    new = [frame for frame in frames if frame.storageLevel == StorageLevel.NONE]
    for frame in new:
        frame.persist(StorageLevel.DISK_ONLY)
    try:
        yield
    finally:
        for frame in new:
            frame.unpersist()


@contextmanager
def passing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries built and run inside leave no shuffle files; what is read again later must be stored or checkpointed."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)
