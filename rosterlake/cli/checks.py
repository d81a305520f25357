"""Commands that validate input files, audit a completed run or query the data."""

from argparse import Namespace

from pyspark.sql import SparkSession

from rosterlake.cli.options import WAREHOUSE, CommandRegistry, table_from_args
from rosterlake.jobs.audit import verify_outputs
from rosterlake.jobs.gate import run_gated_refresh
from rosterlake.jobs.quarantine import split_malformed
from rosterlake.jobs.screening import screen_and_land_files
from rosterlake.jobs.stages import Counts
from rosterlake.queries.catalog import all_queries
from rosterlake.schemas import EMPLOYEE_SCHEMA
from rosterlake.sinks.parquet import write_dataset
from rosterlake.sources.csv_files import scan_csv_records
from rosterlake.sources.tables import SourceTables
from rosterlake.storage.lake import CHECKED_RECORDS, EMPLOYEES, INTERMEDIATE, RAW

commands = CommandRegistry()


@commands.add("gate", "--tables", "--lake", *WAREHOUSE, "--run-at")
def _gate(spark: SparkSession, args: Namespace) -> Counts:
    """Report all validation errors in the source files, and run the daily refresh only if there are none."""
    tables = SourceTables(spark, args.tables)
    inputs = tables.upload_manifest, tables.employee_files, tables.department_files
    result = run_gated_refresh(
        *inputs, args.lake, table_from_args(spark, args), args.run_at
    )
    if not result.passed:
        raise SystemExit(f"faults: {result.faults.n_rows}")
    return {"faults": 0}


@commands.add("screen", "--tables", "--lake")
def _screen(spark: SparkSession, args: Namespace) -> Counts:
    """Land the source CSV files, holding back those that are anomalous for their sender."""
    result = screen_and_land_files(
        SourceTables(spark, args.tables).employee_files, args.lake
    )
    return {"files": result.n_rows, "held": result.metrics["n_held"]}


@commands.add("quarantine", "--lake")
def _quarantine(spark: SparkSession, args: Namespace) -> Counts:
    """Validate raw CSV records against the declared schema and quarantine the malformed ones."""
    records = scan_csv_records(spark, args.lake.path(RAW, EMPLOYEES))
    split = split_malformed(
        records, EMPLOYEE_SCHEMA, args.lake.path(INTERMEDIATE, CHECKED_RECORDS)
    )
    return {
        "accepted": split.accepted.count(),
        "quarantined": split.quarantined.count(),
    }


@commands.add("verify", "--tables", "--lake", *WAREHOUSE)
def _verify(spark: SparkSession, args: Namespace) -> Counts:
    """Count missing and extra rows in each output compared with the typed transform of the feeds."""
    tables = SourceTables(spark, args.tables)
    loaded = table_from_args(spark, args).read()
    diff_counts = verify_outputs(
        tables.employees, tables.departments, loaded, args.lake
    ).collect()
    return {
        f"{row.target}_{kind}": row[f"n_{kind}"]
        for row in diff_counts
        for kind in ("missing", "extra")
    }


@commands.add("query", "name", "--tables", "--output")
def _query(spark: SparkSession, args: Namespace) -> Counts:
    """Run a report, check or trial run on the input tables."""
    df = all_queries()[args.name](spark, args.tables)
    if args.output:
        return {"written": write_dataset(df, args.output).n_rows}
    df.show()
    return {}
