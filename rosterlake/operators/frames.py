"""Helpers for inputs that are too small for Spark's defaults."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterlake.session import estimate_size_bytes

# Below this size a table may be a single Parquet row group, which only one task can read.
SMALL_INPUT_BYTES = 256 * 1024 * 1024


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small local DataFrame, such as counts or model parameters, that needs no Spark task to read."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def repartition_small_input(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are unchanged."""
    if estimate_size_bytes(df) > SMALL_INPUT_BYTES:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *unique_key)
