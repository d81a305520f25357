"""Commands that load, update, export or restore the warehouse table."""

from argparse import Namespace

from pyspark.sql import SparkSession

from rosterlake.cli.options import WAREHOUSE, CommandRegistry, table_from_args
from rosterlake.jobs import load
from rosterlake.jobs.publish import publish_changes
from rosterlake.jobs.stages import Counts
from rosterlake.sources.tables import SourceTables
from rosterlake.storage.lake import (
    EMPLOYEES_JSON,
    EMPLOYEES_PARQUET,
    INTERMEDIATE,
    PROCESSED,
    SNAPSHOT,
)

commands = CommandRegistry()


@commands.add("load", "--lake", *WAREHOUSE)
def _load(spark: SparkSession, args: Namespace) -> Counts:
    """Overwrite the warehouse table with the intermediate dataset."""
    dataset = args.lake.path(INTERMEDIATE, EMPLOYEES_PARQUET)
    return load.load_parquet(
        spark, dataset, table_from_args(spark, args), args.lake.rejected_rows
    )


@commands.add("load-json", "--lake", *WAREHOUSE)
def _load_json(spark: SparkSession, args: Namespace) -> Counts:
    """Overwrite the warehouse table with the published JSON arrays."""
    folder = args.lake.path(PROCESSED, EMPLOYEES_JSON)
    return load.load_json(
        spark, folder, table_from_args(spark, args), args.lake.rejected_rows
    )


@commands.add("append", "--tables", "--lake", *WAREHOUSE)
def _append(spark: SparkSession, args: Namespace) -> Counts:
    """Append all feed records to the warehouse table as is."""
    return load.append_feed(
        SourceTables(spark, args.tables).employees,
        table_from_args(spark, args),
        args.lake.rejected_rows,
    )


@commands.add("upsert", "--tables", "--lake", *WAREHOUSE, "--run-at")
def _upsert(spark: SparkSession, args: Namespace) -> Counts:
    """Upsert each employee's latest feed record into the warehouse table."""
    tables = SourceTables(spark, args.tables)
    table = table_from_args(spark, args)
    return load.upsert_feed(
        tables.employees,
        tables.departments,
        table,
        args.lake.rejected_rows,
        args.run_at,
    )


@commands.add("restate", "--tables", "--lake", *WAREHOUSE, "--run-at")
def _restate(spark: SparkSession, args: Namespace) -> Counts:
    """Update the warehouse table's department columns, rejecting updates that exceed column limits."""
    departments = SourceTables(spark, args.tables).departments
    table = table_from_args(spark, args)
    return load.restate_departments(
        departments, table, args.lake.rejected_updates, args.run_at
    )


@commands.add("changes", "--tables", "--lake", *WAREHOUSE)
def _changes(spark: SparkSession, args: Namespace) -> Counts:
    """Publish the inserts, updates and deletes a full refresh would make, without applying them."""
    loaded = table_from_args(spark, args).read()
    return {
        "published": publish_changes(
            SourceTables(spark, args.tables).employees, loaded, args.lake
        ).n_rows
    }


@commands.add("export", "--lake", *WAREHOUSE)
def _export(spark: SparkSession, args: Namespace) -> Counts:
    """Export a snapshot of the warehouse table to the processed zone and show a preview."""
    snapshot = load.export_snapshot(
        table_from_args(spark, args), args.lake.path(PROCESSED, SNAPSHOT)
    )
    snapshot.read().show()
    return {"exported": snapshot.n_rows}


@commands.add("restore", "--lake", *WAREHOUSE)
def _restore(spark: SparkSession, args: Namespace) -> Counts:
    """Restore the warehouse table from the last exported snapshot."""
    return load.restore_stored_snapshot(
        spark, args.lake.path(PROCESSED, SNAPSHOT), table_from_args(spark, args)
    )
