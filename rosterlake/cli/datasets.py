"""Commands that run a full refresh or build a single lake dataset."""

from argparse import Namespace

from pyspark.sql import SparkSession

from rosterlake.cli.options import (
    DELIVERY_OPTIONS,
    RETRY_RUN_OPTIONS,
    TYPED_RUN_OPTIONS,
    WAREHOUSE,
    CommandRegistry,
    source_files_from_args,
    retry_policy_from_args,
    cleaning_rules_from_args,
    table_from_args,
)
from rosterlake.jobs.backfill import backfill_days
from rosterlake.jobs.compaction import compact_partitions
from rosterlake.jobs.incremental import IncrementalIngest
from rosterlake.jobs.landing import land, land_manifest
from rosterlake.jobs.publish import (
    publish_history,
    publish_json,
    publish_master,
    publish_parquet,
    record_listing,
    republish_from_raw,
)
from rosterlake.jobs.refresh import FeedRefresh, run_daily_refresh, run_typed_refresh
from rosterlake.jobs.stages import Counts
from rosterlake.jobs.transform import enrich_raw_files, transform_raw_files
from rosterlake.sources.tables import SourceTables
from rosterlake.storage.lake import (
    EMPLOYEES,
    EMPLOYEES_BY_DAY,
    EMPLOYEES_JSON,
    EMPLOYEES_PARQUET,
    INGESTED,
    INTERMEDIATE,
    PROCESSED,
    RAW,
)

commands = CommandRegistry()


@commands.add("refresh", *DELIVERY_OPTIONS, *WAREHOUSE, *TYPED_RUN_OPTIONS)
def _refresh(spark: SparkSession, args: Namespace) -> Counts:
    """Land, transform, publish and load in a single run."""
    source_files = source_files_from_args(spark, args)
    table = table_from_args(spark, args)
    return run_typed_refresh(
        source_files, args.lake, table, args.run_at, cleaning_rules_from_args(args)
    )


@commands.add("daily", *DELIVERY_OPTIONS, *WAREHOUSE, *RETRY_RUN_OPTIONS)
def _daily(spark: SparkSession, args: Namespace) -> Counts:
    """Run the scheduled refresh with lookup rules, JSON output and per-stage retries."""
    source_files = source_files_from_args(spark, args)
    table = table_from_args(spark, args)
    return run_daily_refresh(
        source_files,
        args.lake,
        table,
        args.run_at,
        args.strict,
        retry_policy_from_args(args),
    )


@commands.add("refresh-feeds", "--tables", "--lake", *WAREHOUSE, *RETRY_RUN_OPTIONS)
def _refresh_feeds(spark: SparkSession, args: Namespace) -> Counts:
    """Run the typed refresh from the record feeds instead of files."""
    tables = SourceTables(spark, args.tables)
    refresh = FeedRefresh(
        tables.employees,
        tables.departments,
        args.lake,
        table_from_args(spark, args),
        args.run_at,
    )
    return refresh.run(retry_policy_from_args(args))


@commands.add("land", *DELIVERY_OPTIONS)
def _land(spark: SparkSession, args: Namespace) -> Counts:
    """Copy a folder's CSV and JSON files to the raw zone."""
    return {"files_landed": land(source_files_from_args(spark, args), args.lake)}


@commands.add("land-manifest", "--tables", "--lake")
def _land_manifest(spark: SparkSession, args: Namespace) -> Counts:
    """Copy the source files listed in the manifest to their object keys."""
    tables = SourceTables(spark, args.tables)
    return land_manifest(
        tables.upload_manifest,
        tables.employee_files,
        tables.department_files,
        args.lake,
    ).metrics


@commands.add("transform", "--lake", *TYPED_RUN_OPTIONS)
def _transform(spark: SparkSession, args: Namespace) -> Counts:
    """Clean, deduplicate and join the raw files into the intermediate dataset."""
    output = args.lake.path(INTERMEDIATE, EMPLOYEES_PARQUET)
    return transform_raw_files(
        spark, args.lake.path(RAW), output, args.run_at, cleaning_rules_from_args(args)
    )


@commands.add("publish", "--lake")
def _publish(spark: SparkSession, args: Namespace) -> Counts:
    """Publish the intermediate dataset to the processed zone."""
    dataset = args.lake.path(INTERMEDIATE, EMPLOYEES_PARQUET)
    return {"published": publish_parquet(spark, dataset, args.lake).n_rows}


@commands.add("publish-json", "--lake", "--run-at", "--strict")
def _publish_json(spark: SparkSession, args: Namespace) -> Counts:
    """Apply the lookup rules to the raw files and publish the result as JSON arrays."""
    counts = enrich_raw_files(spark, args.lake, args.run_at, args.strict)
    return {
        **counts,
        "published": publish_json(
            spark, args.lake.path(INTERMEDIATE, EMPLOYEES_JSON), args.lake
        ),
    }


@commands.add("reprocess", "--lake", *TYPED_RUN_OPTIONS)
def _reprocess(spark: SparkSession, args: Namespace) -> Counts:
    """Rebuild the processed dataset from the raw zone, for example after a rule change."""
    return {
        "published": republish_from_raw(
            spark, args.lake, args.run_at, cleaning_rules_from_args(args)
        ).n_rows
    }


@commands.add("ingest", "--lake")
def _ingest(spark: SparkSession, args: Namespace) -> Counts:
    """Incrementally ingest new employees from unprocessed raw files."""
    return IncrementalIngest(
        spark, args.lake.path(RAW, EMPLOYEES), args.lake.path(PROCESSED, INGESTED)
    ).run()


@commands.add("backfill", "--tables", "--lake", "--first-day", "--last-day")
def _backfill(spark: SparkSession, args: Namespace) -> Counts:
    """Backfill a range of load dates from the feed, writing one partition per day."""
    tables = SourceTables(spark, args.tables)
    dataset = args.lake.path(PROCESSED, EMPLOYEES_BY_DAY)
    result = backfill_days(
        tables.employees, tables.departments, dataset, args.first_day, args.last_day
    )
    return {"published": result.n_rows}


@commands.add("history", "--tables", "--lake")
def _history(spark: SparkSession, args: Namespace) -> Counts:
    """Publish every version of each employee with its validity period."""
    return {
        "published": publish_history(
            SourceTables(spark, args.tables).employees, args.lake
        ).n_rows
    }


@commands.add("consolidate", "--tables", "--lake")
def _consolidate(spark: SparkSession, args: Namespace) -> Counts:
    """Publish one master record per employee from the feed and the raw CSV files."""
    tables = SourceTables(spark, args.tables)
    return {
        "published": publish_master(
            tables.employees, tables.employee_files, args.lake
        ).n_rows
    }


@commands.add("compact", "--dataset", "--records-per-file")
def _compact(spark: SparkSession, args: Namespace) -> Counts:
    """Compact the small files in each daily partition of a Parquet dataset."""
    return compact_partitions(spark, args.dataset, args.records_per_file)


@commands.add("list", "--lake", "--prefix")
def _list(spark: SparkSession, args: Namespace) -> Counts:
    """Save a listing of all objects under a lake prefix and show a preview."""
    return {
        "objects": record_listing(
            spark, args.lake, args.prefix, parallel_levels=2
        ).n_rows
    }
