"""Shared CLI options and helpers that build job inputs from parsed arguments."""

import os
from argparse import Namespace
from collections.abc import Callable
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rosterlake.jobs.compaction import RECORDS_PER_FILE
from rosterlake.jobs.landing import source_files_from_folder, report_missing_files
from rosterlake.jobs.stages import RETRY_ONCE, Counts, RetryPolicy
from rosterlake.plans.typed import CleaningRules
from rosterlake.queries.catalog import all_queries
from rosterlake.storage.lake import DataLake
from rosterlake.warehouse import EMPLOYEES_TABLE, connect
from rosterlake.warehouse.table import WarehouseTable

# The environment variables that hold the warehouse's JDBC properties.
CREDENTIAL_VARIABLES = {"user": "WAREHOUSE_USER", "password": "WAREHOUSE_PASSWORD"}

OPTIONS = {
    "name": dict(
        choices=sorted(all_queries()), metavar="NAME", help="one of: %(choices)s"
    ),
    "--source": dict(
        required=True, help="folder of employee CSV and department JSON files"
    ),
    "--expect": dict(
        nargs="+", default=[], metavar="FILE", help="report these files if missing"
    ),
    "--strict": dict(
        action="store_true", help="stop on a missing file or a rejected raw record"
    ),
    "--lake": dict(required=True, type=DataLake, help="root URI of the lake"),
    "--tables": dict(required=True, help="folder of the input tables"),
    "--warehouse": dict(
        required=True, help="JDBC URL, or a folder for a Parquet warehouse"
    ),
    "--table": dict(
        default=EMPLOYEES_TABLE, help="database.table (default: %(default)s)"
    ),
    "--run-at": dict(
        type=datetime.fromisoformat,
        help="audit time, UTC unless stated (default: now); repeat it to resume a failed refresh",
    ),
    "--trim-department-names": dict(
        action="store_true", help="ignore outer spaces when joining"
    ),
    "--retries": dict(type=int, default=RETRY_ONCE.times, help="default: %(default)s"),
    "--retry-delay": dict(
        type=float,
        default=RETRY_ONCE.delay.total_seconds(),
        help="seconds (default: %(default)s)",
    ),
    "--first-day": dict(type=date.fromisoformat, help="default: the first delivery"),
    "--last-day": dict(type=date.fromisoformat, help="default: the last delivery"),
    "--every": dict(
        type=int,
        metavar="SECONDS",
        help="keep running at this interval (default: catch up and stop)",
    ),
    "--dataset": dict(
        required=True, help="Parquet dataset with a folder per load_date"
    ),
    "--records-per-file": dict(
        type=int, default=RECORDS_PER_FILE, help="default: %(default)s"
    ),
    "--prefix": dict(default="", help="folder under the lake root"),
    "--output": dict(
        help="write the result here as Parquet instead of showing its first rows"
    ),
}

DELIVERY_OPTIONS = ("--source", "--expect", "--strict", "--lake")
WAREHOUSE = ("--warehouse", "--table")
TYPED_RUN_OPTIONS = ("--run-at", "--trim-department-names")
RETRY_RUN_OPTIONS = ("--run-at", "--retries", "--retry-delay")

CommandHandler = Callable[[SparkSession, Namespace], Counts]


class Command(NamedTuple):
    name: str
    run: CommandHandler
    options: tuple[str, ...]


class CommandRegistry(list[Command]):
    """Registry of the CLI commands defined in one module."""

    def add(
        self, name: str, *options: str
    ) -> Callable[[CommandHandler], CommandHandler]:
        """Register the decorated function as a command. Its docstring becomes the help text."""

        def register(handler: CommandHandler) -> CommandHandler:
            self.append(Command(name, handler, options))
            return handler

        return register


def source_files_from_args(spark: SparkSession, args: Namespace) -> DataFrame:
    """Return the source files specified by `DELIVERY_OPTIONS`."""
    if args.expect:
        report_missing_files(spark, args.source, args.expect, fail=args.strict)
    return source_files_from_folder(spark, args.source)


def table_from_args(spark: SparkSession, args: Namespace) -> WarehouseTable:
    """Connect to the table specified by `WAREHOUSE`, using credentials from the environment."""
    credentials = {
        name: os.environ[env_var]
        for name, env_var in CREDENTIAL_VARIABLES.items()
        if env_var in os.environ
    }
    return connect(spark, args.warehouse, args.table, credentials)


def cleaning_rules_from_args(args: Namespace) -> CleaningRules:
    """Build the cleaning rules specified by `TYPED_RUN_OPTIONS`."""
    return CleaningRules(trim_department_names=args.trim_department_names)


def retry_policy_from_args(args: Namespace) -> RetryPolicy:
    """Build the retry policy specified by `RETRY_RUN_OPTIONS`."""
    return RetryPolicy(args.retries, timedelta(seconds=args.retry_delay))
