"""Spark session setup and shared storage for intermediate results."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from urllib.parse import urlparse

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows are expensive to process relative to their size, so keep more partitions for small shuffles.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # These jobs use neither feature, and both add overhead to every query plan.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Any Spark 4.1 session produces the same results."""
    builder = SparkSession.builder.appName("leaksieve").config(
        map=_DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporarily(spark: SparkSession, setting: str, value: int | str) -> Iterator[None]:
    """Override a session setting within a ``with`` block and restore it on exit."""
    previous_value = spark.conf.get(setting, None)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, previous_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(PARTITIONS_SETTING))


def get_checkpoint_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session that runs in a single process may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if current_dir and urlparse(configured_dir or "").path in current_dir:
        return current_dir
    if not configured_dir and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="leaksieve-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch directory path under the checkpoint root."""
    return f"{get_checkpoint_root(spark)}/work-{uuid.uuid4().hex}"


def checkpoint_frame(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage so that it survives executor loss."""
    get_checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def materialize_as_parquet(frame: DataFrame) -> DataFrame:
    """Materialise ``frame`` as Parquet in shared storage. Use this instead of ``checkpoint_frame`` in loops.

    A checkpoint inherits its plan's size estimate, and joins multiply these estimates until query
    planning alone takes hours. Files provide accurate size statistics.
    """
    scratch_dir = new_scratch_dir(frame.sparkSession)
    frame.write.parquet(scratch_dir)
    return frame.sparkSession.read.schema(frame.schema).parquet(scratch_dir)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` within a ``with`` block. Partitions lost with an executor are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, so small jobs can use cores that large ones leave idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def ship_with_tasks(module_name: str) -> None:
    """Register a module to be pickled by value, so it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
