"""Commands that start a stream or resume it from its checkpoint."""

from argparse import Namespace

from pyspark.sql import SparkSession

from rosterlake.cli.options import CommandRegistry
from rosterlake.jobs.stages import Counts
from rosterlake.jobs.transform import read_current_raw_departments
from rosterlake.sources.tables import SourceTables
from rosterlake.storage.lake import EMPLOYEES, RAW
from rosterlake.streaming.monitors import (
    HourlyCountStream,
    OverdueFileStream,
    PayrollStream,
)
from rosterlake.streaming.stream import AVAILABLE_NOW_TRIGGER, Stream, await_queries
from rosterlake.streaming.transform import (
    FileDropStream,
    FirstRecordStream,
    LatestRecordStream,
)

commands = CommandRegistry()

_STREAM_OPTIONS = ("--tables", "--lake", "--every")


@commands.add("stream-files", "--lake", "--every")
def _files(spark: SparkSession, args: Namespace) -> Counts:
    """Append the cleaned, enriched records of each new CSV file in the raw zone."""
    departments = read_current_raw_departments(spark, args.lake)
    return _run_stream(
        FileDropStream(spark, args.lake),
        args,
        args.lake.path(RAW, EMPLOYEES),
        departments,
    )


@commands.add("stream-first", *_STREAM_OPTIONS)
def _first(spark: SparkSession, args: Namespace) -> Counts:
    """Emit each employee's first feed record, cleaned and joined."""
    # Pending files have no guaranteed order, so process them in one micro-batch regardless of size.
    feed = SourceTables(spark, args.tables, streaming=True, batch_bytes=None).employees
    return _run_stream(
        FirstRecordStream(spark, args.lake),
        args,
        feed,
        SourceTables(spark, args.tables).departments,
    )


@commands.add("stream-latest", *_STREAM_OPTIONS)
def _latest(spark: SparkSession, args: Namespace) -> Counts:
    """Maintain a table of each employee's latest feed record."""
    return _run_stream(
        LatestRecordStream(spark, args.lake),
        args,
        _get_streaming_tables(spark, args).employees,
    )


@commands.add("stream-counts", *_STREAM_OPTIONS)
def _counts(spark: SparkSession, args: Namespace) -> Counts:
    """Count feed records and missing values per export hour and sender."""
    return _run_stream(
        HourlyCountStream(spark, args.lake),
        args,
        _get_streaming_tables(spark, args).employees,
    )


@commands.add("stream-payroll", *_STREAM_OPTIONS)
def _payroll(spark: SparkSession, args: Namespace) -> Counts:
    """Maintain headcount and payroll totals per department."""
    return _run_stream(
        PayrollStream(spark, args.lake),
        args,
        _get_streaming_tables(spark, args).employees,
    )


@commands.add("stream-overdue", *_STREAM_OPTIONS)
def _overdue(spark: SparkSession, args: Namespace) -> Counts:
    """Maintain an alert for each file in the manifest that is over an hour late."""
    tables = _get_streaming_tables(spark, args)
    return _run_stream(
        OverdueFileStream(spark, args.lake),
        args,
        tables.upload_manifest,
        tables.dropped_files,
    )


def _get_streaming_tables(spark: SparkSession, args: Namespace) -> SourceTables:
    return SourceTables(spark, args.tables, streaming=True)


def _run_stream(stream: Stream, args: Namespace, *inputs) -> Counts:
    trigger = (
        AVAILABLE_NOW_TRIGGER
        if args.every is None
        else {"processingTime": f"{args.every} seconds"}
    )
    await_queries(stream.start(*inputs, trigger))
    return {"rows": stream.read().count()}
