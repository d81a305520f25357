"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession

from rosterlake.session import can_broadcast, runs_in_one_process
from rosterlake.sinks.parquet import WriteResult, write_dataset
from rosterlake.storage.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder under `spark.checkpoint.dir` that lasts as long as the application."""
    name = f"rosterlake-{label}-{uuid.uuid4().hex}"
    return Folder(spark, _get_scratch_root(spark)).create_temporary(name)


def write_scratch(rows: DataFrame, label: str, **metrics: Column) -> WriteResult:
    """Write `rows` to a new scratch folder, collecting any aggregate `metrics` during the write."""
    return write_dataset(
        rows, create_scratch_folder(rows.sparkSession, label), **metrics
    )


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` as scratch Parquet to truncate the lineage and get accurate size statistics."""
    return write_scratch(rows, label).read()


def materialize_unless_small(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` unless already broadcastable, so that a join can broadcast them based on actual size.

    Spark estimates the output of a filter or an aggregation to be about as large as its input.
    """
    return rows if can_broadcast(rows) else materialize(rows, label)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if not runs_in_one_process(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rosterlake-"))
    return sc.getCheckpointDir()
