"""Session settings shared by every job.

Event times carry no zone on the wire and mean UTC, so every plan runs with
the session zone pinned to UTC. Scratch output (streaming checkpoints, tables
written to cut lineage) goes under the folder the cluster names in
``spark.checkpoint.dir``, or the session's checkpoint folder if one was set in
code. With neither, a local session takes a fresh temporary folder; a cluster
session is refused, since its executors share no local folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, the zone of all event times."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; a new local one only for a local session without any."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="vitrine-")
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and read it from there.

    For small intermediates that a plan uses several times (per-customer rows,
    the stock-update subset): later branches read the stored rows instead of
    decoding the source again, and the lineage is cut for recovery.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Give a session setting a value for a while, then its former one back."""
    previous = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous)


@contextmanager
def shuffle_partitions(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Use ``partitions`` shuffle partitions while a streaming query starts.

    A stateful streaming query fixes its number of state partitions at its
    first start and keeps it in the checkpoint; adaptive execution does not
    coalesce them. The setting is taken when the query starts, so it is set
    only around ``start()`` and the session's own value is restored after.
    """
    if partitions is None:
        yield
        return
    with session_setting(spark, "spark.sql.shuffle.partitions", str(partitions)):
        yield
