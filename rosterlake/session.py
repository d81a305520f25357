"""Helpers for Spark session setup, job sizing and running concurrent actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Let AQE replace a sort-merge join with a shuffled hash join when all partitions of one side are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Capturing the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SLICES_PER_TASK = 4
# Caps the size of every broadcast list of hot keys, regardless of data volume.
MAX_SLICES = 16_384


def build_session() -> SparkSession:
    """Return the active session or create one with `SPARK_CONF`, leaving master and resources to spark-submit.

    No credentials are set here: the Hadoop and Arrow object store clients both resolve them from the
    environment or the instance role.
    """
    builder = SparkSession.builder.appName("rosterlake").config(map=SPARK_CONF)
    return SparkSession.getActiveSession() or builder.getOrCreate()


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply `settings` for the duration of the block, skipping keys that are already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def runs_in_one_process(spark: SparkSession) -> bool:
    """Return whether the session is in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_slice_count(spark: SparkSession) -> int:
    """Return the number of equal-sized slices planned per shuffle. A key that exceeds one slice is a hot key."""
    return min(
        SLICES_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions")),
        MAX_SLICES,
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, based on file sizes, without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(df: DataFrame) -> bool:
    """Whether `rows` is estimated to be within `spark.sql.autoBroadcastJoinThreshold`."""
    settings = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= settings.autoBroadcastJoinThreshold()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results.

    This keeps small actions from leaving cores idle. If one fails, its error is raised after all have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
