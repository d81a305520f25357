"""Row-level cleaning transformations that require no shuffle."""

from collections.abc import Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from rosterlake.functions.text import empty_to_null
from rosterlake.functions.times import format_timestamp, get_run_timestamp

AUDIT_COLUMN = "ingestion_timestamp"


def fill_null(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Replace nulls with each column's default. Empty strings, whitespace and the string `null` are kept."""
    filled = {
        name: F.coalesce(name, F.lit(default)) for name, default in defaults.items()
    }
    return df.withColumns(filled)


def fill_blank(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Replace nulls and empty strings with each column's default, and add any missing columns."""
    types = dict(df.dtypes)

    def fill_column(name: str, default: Any) -> Column:
        if name not in types:
            return F.lit(default)
        if types[name] == "string":
            return F.coalesce(empty_to_null(F.col(name)), F.lit(str(default)))
        return F.coalesce(name, F.lit(default))

    return df.withColumns(
        {name: fill_column(name, default) for name, default in defaults.items()}
    )


def add_audit_timestamp(
    df: DataFrame,
    run_at: datetime | None = None,
    name: str = AUDIT_COLUMN,
    as_text: bool = False,
) -> DataFrame:
    """Add an audit column with the run timestamp, or the current time if none is given."""
    timestamp = get_run_timestamp(run_at)
    return df.withColumn(name, format_timestamp(timestamp) if as_text else timestamp)


def project_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match `schema`, filling missing columns with null."""
    types = {field.name: field.dataType for field in df.schema}

    def project_field(field: StructField) -> Column | str:
        if types.get(field.name) == field.dataType:
            return field.name
        source = F.col(field.name) if field.name in types else F.lit(None)
        return source.cast(field.dataType).alias(field.name)

    return df.select(*map(project_field, schema))
