"""Warehouse tables backed by a SQL database over JDBC or by Parquet in the lake."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from rosterlake.schemas import WAREHOUSE, WAREHOUSE_WIDTHS
from rosterlake.warehouse.jdbc import JdbcTable
from rosterlake.warehouse.parquet import ParquetTable
from rosterlake.warehouse.table import TableDefinition, WarehouseTable

EMPLOYEES_TABLE = "staff.employees"


def connect(
    spark: SparkSession,
    location: str,
    name: str = EMPLOYEES_TABLE,
    properties: Mapping[str, str] | None = None,
    widths: Mapping[str, int] = WAREHOUSE_WIDTHS,
) -> WarehouseTable:
    """Return the employee table `name` (`database.table`) at `location`, a JDBC URL or folder path."""
    definition = TableDefinition(name, WAREHOUSE, widths)
    if location.startswith("jdbc:"):
        return JdbcTable(spark, location, definition, properties)
    return ParquetTable(spark, location, definition)
