"""Writers for Parquet datasets."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterlake.operators.clean import project_to_schema


@dataclass(frozen=True)
class WriteResult:
    """The location and schema of a written dataset, with the metrics observed during the write."""

    spark: SparkSession
    uri: str
    schema: StructType
    metrics: dict[str, Any]

    @property
    def n_rows(self) -> int:
        """The number of rows written."""
        return self.metrics["n_rows"]

    def read(self) -> DataFrame:
        """Read back the full dataset."""
        return self.spark.read.schema(self.schema).parquet(self.uri)


def write_dataset(
    rows: DataFrame,
    uri: str,
    partition_by: str | None = None,
    schema: StructType | None = None,
    **metrics: Column,
) -> WriteResult:
    """Overwrite the dataset at `uri` with `rows`, projected onto `schema` if given.

    The row count and aggregate `metrics` need no extra pass. Metrics may reference any input column.
    """
    rows, observation = _observe_metrics(rows, metrics)
    return _write(
        rows if schema is None else project_to_schema(rows, schema),
        uri,
        partition_by,
        "static",
        observation,
    )


def write_small_dataset(rows: DataFrame, uri: str) -> WriteResult:
    """Rebalance a small, heavily filtered result before `write_dataset` to avoid one tiny file per task."""
    return write_dataset(rows.hint("rebalance"), uri)


def overwrite_partitions(rows: DataFrame, uri: str, partition_by: str) -> WriteResult:
    """Overwrite only the partitions whose `partition_by` value occurs in `rows`.

    Rebalancing produces a few full-sized files per partition and splits large partitions across tasks.
    """
    rows, observation = _observe_metrics(rows.hint("rebalance", partition_by), {})
    return _write(rows, uri, partition_by, "dynamic", observation)


def _observe_metrics(
    rows: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    # Observe in the write stage, where Spark counts each partition once even if its task is retried.
    observation = Observation()
    metric_exprs = [
        expr.alias(name) for name, expr in {"n_rows": F.count("*"), **metrics}.items()
    ]
    return rows.observe(observation, *metric_exprs), observation


def _write(
    rows: DataFrame,
    uri: str,
    partition_by: str | None,
    mode: str,
    observation: Observation,
) -> WriteResult:
    rows.write.option("partitionOverwriteMode", mode).parquet(
        uri, mode="overwrite", partitionBy=partition_by
    )
    return WriteResult(rows.sparkSession, uri, rows.schema, observation.get)
