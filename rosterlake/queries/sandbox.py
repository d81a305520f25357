"""Temporary data lakes and warehouses for running queries."""

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from rosterlake.jobs.landing import land, source_files_from_tables
from rosterlake.jobs.load import restore_snapshot
from rosterlake.session import runs_in_one_process
from rosterlake.sources.tables import SourceTables
from rosterlake.storage.lake import DataLake
from rosterlake.storage.scratch import create_scratch_folder
from rosterlake.warehouse import EMPLOYEES_TABLE, connect
from rosterlake.warehouse.table import WarehouseTable

# Fixed timestamps keep query results deterministic.
RUN_AT = datetime(2024, 2, 1, 2, 0, 0, 250_000, tzinfo=timezone.utc)
NEXT_RUN_AT = datetime(2024, 2, 2, 2, tzinfo=timezone.utc)

# Config key for the JDBC URL of a database in which the queries may create tables.
DATABASE_URL_CONF = "spark.rosterlake.sandbox.url"


def create_lake(spark: SparkSession) -> DataLake:
    """Create an empty data lake in a scratch folder."""
    return DataLake(create_scratch_folder(spark, "lake"))


def create_lake_with_raw_files(tables: SourceTables) -> DataLake:
    """Create a data lake and land all source files in its raw zone."""
    lake = create_lake(tables.spark)
    land(source_files_from_tables(tables.employee_files, tables.department_files), lake)
    return lake


def create_warehouse(spark: SparkSession) -> WarehouseTable:
    """Return a handle to a table not yet created, in the configured database or, by default, the lake."""
    location = spark.conf.get(DATABASE_URL_CONF, None) or create_scratch_folder(
        spark, "warehouse"
    )
    return connect(spark, location, _new_table_name())


def seed_warehouse(
    tables: SourceTables, warehouse_table: WarehouseTable | None = None
) -> WarehouseTable:
    """Seed the given table, or one from `create_warehouse`, with the snapshot of earlier loads."""
    warehouse_table = warehouse_table or create_warehouse(tables.spark)
    restore_snapshot(tables.warehouse_employees, warehouse_table)
    return warehouse_table


def new_database_table(spark: SparkSession) -> WarehouseTable:
    """Return a handle to a JDBC table not yet created, using an embedded database if none is configured."""
    url = spark.conf.get(DATABASE_URL_CONF, None) or embedded_database_url(spark)
    return connect(spark, url, _new_table_name())


def embedded_database_url(spark: SparkSession) -> str:
    """Return the JDBC URL of a new database on Spark's bundled Derby engine, accessible only in-process."""
    if not runs_in_one_process(spark):
        raise RuntimeError(
            f"set {DATABASE_URL_CONF} to a database that all executors can reach"
        )
    jvm_properties = spark._jvm.java.lang.System.getProperties()
    jvm_properties.putIfAbsent("derby.stream.error.method", "java.io.Writer.nullWriter")
    scheme, _, path = create_scratch_folder(spark, "database").partition(":")
    return f"jdbc:derby:{'directory' if scheme == 'file' else 'memory'}:{path}/staff;create=true"


def _new_table_name() -> str:
    return f"{EMPLOYEES_TABLE}_{uuid.uuid4().hex}"
