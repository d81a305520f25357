"""Publish datasets to the processed zone, replacing their previous versions."""

import logging
import uuid
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.jobs.transform import build_typed_rows_from_raw
from rosterlake.operators.audit import PREVIEW_ROWS
from rosterlake.plans.changes import compute_change_set
from rosterlake.plans.feeds import has_valid_id
from rosterlake.plans.history import employee_versions
from rosterlake.plans.lookup import INPUT_ORDER
from rosterlake.plans.master import build_master_records, union_feed_and_file_records
from rosterlake.plans.typed import STANDARD_RULES, CleaningRules
from rosterlake.schemas import EMPLOYEE_SCHEMA, PROCESSED_JSON_SCHEMA
from rosterlake.sinks.json_arrays import write_json_arrays
from rosterlake.sinks.parquet import WriteResult, write_dataset, write_small_dataset
from rosterlake.sources.csv_files import scan_csv_by_header
from rosterlake.storage.folders import Folder
from rosterlake.storage.lake import (
    EMPLOYEES,
    EMPLOYEES_JSON,
    EMPLOYEES_PARQUET,
    PROCESSED,
    RAW,
    REJECTED,
    RUNS,
    STAGED,
    SUPERSEDED,
    DataLake,
)
from rosterlake.storage.objects import list_objects
from rosterlake.storage.scratch import materialize, materialize_unless_small

log = logging.getLogger(__name__)


def publish_rows(df: DataFrame, lake: DataLake, dataset: str) -> WriteResult:
    """Replace a Parquet dataset in the processed zone with `df`, rolling back on failure.

    The data is written to a staging path and then moved into place. The previous version is moved to the
    superseded zone, where a retention policy can expire it.
    """
    spark = df.sparkSession
    attempt_id = uuid.uuid4().hex
    result = write_dataset(df, lake.path(STAGED, attempt_id, dataset))
    processed = Folder(spark, lake.path(PROCESSED))
    superseded = Folder(spark, lake.path(SUPERSEDED, attempt_id))
    if processed.has(dataset):
        processed.move_child(dataset, superseded)
    try:
        Folder(spark, lake.path(STAGED, attempt_id)).move_child(dataset, processed)
    finally:
        if superseded.has(dataset) and not processed.has(dataset):
            superseded.move_child(dataset, processed)
    log.info("published %d rows to %s", result.n_rows, lake.path(PROCESSED, dataset))
    return replace(result, uri=lake.path(PROCESSED, dataset))


def publish_parquet(
    spark: SparkSession,
    intermediate_uri: str,
    lake: DataLake,
    dataset: str = EMPLOYEES_PARQUET,
) -> WriteResult:
    """Publish an intermediate dataset unchanged and record a listing of the output files."""
    result = publish_rows(spark.read.parquet(intermediate_uri), lake, dataset)
    record_listing(spark, lake, f"{PROCESSED}/{dataset}")
    return result


def republish_from_raw(
    spark: SparkSession,
    lake: DataLake,
    run_at: datetime | None = None,
    rules: CleaningRules = STANDARD_RULES,
) -> WriteResult:
    """Rebuild the processed dataset from the existing raw files without modifying the raw zone."""
    df = build_typed_rows_from_raw(spark, lake.path(RAW), run_at, rules)
    return publish_rows(df, lake, EMPLOYEES_PARQUET)


def publish_json(spark: SparkSession, intermediate_uri: str, lake: DataLake) -> int:
    """Publish the accepted rows from the lookup transform's output as JSON arrays, in input order."""
    accepted = spark.read.parquet(intermediate_uri).where(F.col("bad_salary").isNull())
    output_uri = lake.path(PROCESSED, EMPLOYEES_JSON)
    df = accepted.select(INPUT_ORDER, *PROCESSED_JSON_SCHEMA.names)
    n_records = write_json_arrays(df, output_uri, order_by=INPUT_ORDER)
    log.info("published %d records to %s", n_records, output_uri)
    return n_records


def publish_history(employees: DataFrame, lake: DataLake) -> WriteResult:
    """Publish the feed's employee version history, which a full refresh does not retain."""
    return publish_rows(employee_versions(employees), lake, "employee_history")


def publish_changes(
    employees: DataFrame, loaded: DataFrame, lake: DataLake
) -> WriteResult:
    """Publish the change set between the feed and the `loaded` rows for incremental consumers."""
    return publish_rows(compute_change_set(employees, loaded), lake, "employee_changes")


def publish_master(
    employees: DataFrame, delivered_files: DataFrame, lake: DataLake
) -> WriteResult:
    """Publish master records built from the feed and the raw CSV files.

    `delivered_files` provides each file's delivery time. Records with a null or placeholder id are
    written to the rejected zone.
    """
    file_records = scan_csv_by_header(
        employees.sparkSession, lake.path(RAW, EMPLOYEES), EMPLOYEE_SCHEMA.names
    )
    delivery_times = materialize_unless_small(
        delivered_files.select("file_id", "dropped_at"), "drop-times"
    )
    records = materialize(
        union_feed_and_file_records(employees, file_records, delivery_times),
        "both-routes",
    )
    rejects_result = write_small_dataset(
        records.where(~has_valid_id()), lake.path(REJECTED, "unidentified_records")
    )
    log.info(
        "set aside %d records without a real id in %s",
        rejects_result.n_rows,
        rejects_result.uri,
    )
    return publish_rows(build_master_records(records), lake, "employee_master")


def record_listing(
    spark: SparkSession, lake: DataLake, prefix: str, parallel_levels: int = 0
) -> WriteResult:
    """Write a folder's full object listing under `runs/listings`, and log a preview and the file count."""
    listing = write_dataset(
        list_objects(spark, lake.root, prefix, parallel_levels),
        lake.path(RUNS, "listings", uuid.uuid4().hex),
    )
    if not listing.n_rows:
        log.warning("no files under %s", prefix)
    elif log.isEnabledFor(logging.INFO):
        for entry in listing.read().orderBy("object_key").take(PREVIEW_ROWS):
            log.info("%s (%s KB)", entry.object_key, entry.size_kb)
        log.info(
            "all %d files under %s are listed in %s",
            listing.n_rows,
            prefix,
            listing.uri,
        )
    return listing
