"""Transform raw zone files or record feeds into an intermediate Parquet dataset."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rosterlake.jobs.stages import Counts
from rosterlake.plans.feeds import get_current_departments
from rosterlake.plans.lookup import (
    INPUT_ORDER,
    department_validation_error,
    enrich_lookup_flagged,
)
from rosterlake.plans.typed import STANDARD_RULES, CleaningRules, enrich_typed
from rosterlake.schemas import DEPARTMENT_SCHEMA, EMPLOYEE_SCHEMA, LOOKUP_DEFAULTS
from rosterlake.session import run_concurrently
from rosterlake.sinks.parquet import WriteResult, write_dataset, write_small_dataset
from rosterlake.sources.csv_files import scan_csv_by_header, scan_csv_typed
from rosterlake.sources.json_files import (
    bind_by_key,
    parse_json_records,
    scan_json_files,
    scan_json_typed,
)
from rosterlake.sources.origin import FILE_ORDER
from rosterlake.storage.lake import (
    DEPARTMENTS,
    EMPLOYEES,
    EMPLOYEES_JSON,
    INTERMEDIATE,
    RAW,
    REJECTED,
    DataLake,
)
from rosterlake.storage.scratch import materialize

log = logging.getLogger(__name__)

# A department record missing one of these keys gets the same default as an unmatched lookup.
MISSING_KEY_DEFAULTS = {name: LOOKUP_DEFAULTS[name] for name in ("location", "budget")}


class InvalidInputError(ValueError):
    """Raised in strict mode when the input fails validation."""


def build_typed_rows_from_raw(
    spark: SparkSession,
    raw_root: str,
    run_at: datetime | None = None,
    rules: CleaningRules = STANDARD_RULES,
    tally: Observation | None = None,
) -> DataFrame:
    """Apply the typed transform to the CSV and JSON files in a raw zone."""
    employees = scan_csv_typed(spark, f"{raw_root}/{EMPLOYEES}", EMPLOYEE_SCHEMA)
    departments = scan_json_typed(spark, f"{raw_root}/{DEPARTMENTS}", DEPARTMENT_SCHEMA)
    return enrich_typed(employees, departments, run_at, FILE_ORDER, rules, tally)


def read_current_raw_departments(spark: SparkSession, lake: DataLake) -> DataFrame:
    """Read the current departments from the raw zone, materialized to avoid reparsing on every join."""
    records = scan_json_typed(spark, lake.path(RAW, DEPARTMENTS), DEPARTMENT_SCHEMA)
    return materialize(get_current_departments(records, FILE_ORDER), DEPARTMENTS)


def transform_raw_files(
    spark: SparkSession,
    raw_root: str,
    output_uri: str,
    run_at: datetime | None = None,
    rules: CleaningRules = STANDARD_RULES,
) -> Counts:
    """Apply the typed transform to the raw files and overwrite the dataset at `output_uri`."""
    observation = Observation()
    result = write_dataset(
        build_typed_rows_from_raw(spark, raw_root, run_at, rules, observation),
        output_uri,
    )
    log.info(
        "%d employees after deduplication, %d rows in %s",
        observation.get["deduplicated"],
        result.n_rows,
        output_uri,
    )
    return {**observation.get, "joined": result.n_rows}


def transform_feeds(
    employees: DataFrame,
    departments: DataFrame,
    output_uri: str,
    run_at: datetime | None = None,
) -> WriteResult:
    """Apply the typed transform to both record feeds and overwrite the dataset at `output_uri`."""
    return write_dataset(enrich_typed(employees, departments, run_at), output_uri)


def enrich_raw_files(
    spark: SparkSession,
    lake: DataLake,
    run_at: datetime | None = None,
    strict: bool = False,
) -> Counts:
    """Apply the lookup transform to the raw files and overwrite the daily job's intermediate dataset.

    Malformed files, departments without a name and invalid salaries are recorded in the rejected zone.
    With `strict`, the job then fails if there were any rejects.
    """
    records = parse_json_records(
        scan_json_files(spark, lake.path(RAW, DEPARTMENTS)), keep_broken=True
    )
    departments = write_dataset(
        bind_by_key(records, DEPARTMENT_SCHEMA, MISSING_KEY_DEFAULTS).withColumn(
            "reason", department_validation_error()
        ),
        lake.path(INTERMEDIATE, DEPARTMENTS),
        n_read=F.count("record_no"),
    )
    invalid_departments = departments.read().dropna(subset="reason").drop(FILE_ORDER)
    n_invalid_departments, (employees, n_invalid_salaries) = run_concurrently(
        spark,
        lambda: write_small_dataset(
            invalid_departments, lake.path(REJECTED, DEPARTMENTS)
        ).n_rows,
        lambda: _enrich_raw_employees(departments.read(), lake, run_at),
    )
    counts = {
        "employees_read": employees.metrics["n_read"],
        "departments_read": departments.metrics["n_read"],
        "departments_rejected": n_invalid_departments,
        "deduplicated": employees.n_rows,
        "salaries_rejected": n_invalid_salaries,
    }
    log.info("looked up the raw zone of %s: %s", lake.root, counts)
    if strict and n_invalid_departments + n_invalid_salaries:
        raise InvalidInputError(
            f"{n_invalid_departments + n_invalid_salaries} faults, listed under {lake.path(REJECTED)}"
        )
    return counts


def enrich_feeds(
    employees: DataFrame,
    departments: DataFrame,
    output_uri: str,
    run_at: datetime | None = None,
) -> WriteResult:
    """Apply the lookup transform to both record feeds and overwrite the dataset at `output_uri`."""
    return write_dataset(
        enrich_lookup_flagged(employees, departments, run_at), output_uri
    )


def _enrich_raw_employees(
    departments: DataFrame, lake: DataLake, run_at: datetime | None
) -> tuple[WriteResult, int]:
    """Write the enriched employees and return the write result and the number of rejected salaries."""
    records = scan_csv_by_header(
        departments.sparkSession, lake.path(RAW, EMPLOYEES), EMPLOYEE_SCHEMA.names
    )
    employees = write_dataset(
        enrich_lookup_flagged(records, departments, run_at, FILE_ORDER),
        lake.path(INTERMEDIATE, EMPLOYEES_JSON),
        n_read=F.zeroifnull(F.sum("n_copies")),
    )
    invalid_salaries = (
        employees.read()
        .dropna(subset="bad_salary")
        .select(f"{INPUT_ORDER}.*", "emp_id", "bad_salary")
    )
    return (
        employees,
        write_small_dataset(invalid_salaries, lake.path(REJECTED, "salaries")).n_rows,
    )
