"""Run auditing: row count reconciliation, stage previews and output verification."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.functions.text import normalize_key
from rosterlake.jobs.stages import Counts, counts_to_df
from rosterlake.operators.audit import (
    PREVIEW_ROWS,
    compare_rows,
    count_rows,
    preview,
    union_with_label,
)
from rosterlake.plans.feeds import FEED_ORDER
from rosterlake.plans.typed import clean_employees, enrich_typed, join_all_departments
from rosterlake.schemas import (
    DEPARTMENT_SCHEMA,
    EMPLOYEE_SCHEMA,
    PROCESSED_PARQUET_SCHEMA,
    build_schema,
)
from rosterlake.sinks.json_arrays import write_json_arrays
from rosterlake.sinks.parquet import write_dataset
from rosterlake.sources.json_files import (
    PublishedJsonArrays,
    parse_json_records,
    scan_json_files,
)
from rosterlake.storage.lake import (
    DEPARTMENTS,
    EMPLOYEES_PARQUET,
    INTERMEDIATE,
    PROCESSED,
    RAW,
    DataLake,
)
from rosterlake.warehouse.table import WarehouseTable

# All columns except the audit timestamp, which differs between runs.
COMPARISON_SCHEMA = build_schema(EMPLOYEE_SCHEMA, DEPARTMENT_SCHEMA)


def reconcile_row_counts(
    spark: SparkSession, lake: DataLake, table: WarehouseTable, run_counts: Counts
) -> DataFrame:
    """Return `n_rows` per `stage` of a completed typed refresh, given the `run_counts` it reported.

    Departments and outputs are counted from storage. A malformed department file counts as one record.
    """
    departments = scan_json_files(spark, lake.path(RAW, DEPARTMENTS))
    inputs = {"departments_read": parse_json_records(departments, keep_broken=True)}
    stage_counts = counts_to_df(
        spark,
        {
            name: run_counts[name]
            for name in ("employees_read", "deduplicated", "joined")
        },
    )
    outputs = {
        "published": lake.read(
            spark, PROCESSED, EMPLOYEES_PARQUET, schema=PROCESSED_PARQUET_SCHEMA
        ),
        "loaded": table.read(),
    }
    return count_rows(inputs).unionByName(stage_counts).unionByName(count_rows(outputs))


def preview_stages(
    employees: DataFrame, departments: DataFrame, n: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first `n` rows, in feed order, of the typed transform's `raw`, `cleaned` and `joined` stages."""
    records = employees.select(FEED_ORDER, *EMPLOYEE_SCHEMA.names)
    raw = preview(records, n, [FEED_ORDER])
    # A left join yields at least one row per record, so only the first n deduplicated records are needed.
    # Select them using just ids and feed order, then join only their matching departments.
    first_positions = (
        records.groupBy("emp_id")
        .agg(F.min(FEED_ORDER).alias(FEED_ORDER))
        .orderBy(FEED_ORDER)
    )
    deduplicated = records.where(
        F.col(FEED_ORDER).isin([row[FEED_ORDER] for row in first_positions.take(n)])
    )
    join_keys = F.broadcast(
        deduplicated.select(normalize_key("department").alias("name"))
    )
    matched_depts = departments.join(
        join_keys, normalize_key("dept_name") == F.col("name"), "left_semi"
    )
    depts_with_order = matched_depts.select(
        F.col(FEED_ORDER).alias("dept_order"), *DEPARTMENT_SCHEMA.names
    )
    joined = preview(
        join_all_departments(deduplicated, depts_with_order),
        n,
        [FEED_ORDER, "dept_order"],
    )
    stages = union_with_label(
        {"raw": raw, "cleaned": clean_employees(raw), "joined": joined}, "stage"
    )
    return stages.select("stage", "position", *COMPARISON_SCHEMA.names)


def verify_outputs(
    employees: DataFrame, departments: DataFrame, loaded: DataFrame, lake: DataLake
) -> DataFrame:
    """Compare the typed transform's output with its Parquet and JSON round trips, and with `loaded`."""
    spark = employees.sparkSession
    expected = enrich_typed(employees, departments).select(*COMPARISON_SCHEMA.names)
    parquet_df = write_dataset(
        expected, lake.path(INTERMEDIATE, "verify_parquet")
    ).read()
    json_folder = lake.path(INTERMEDIATE, "verify_json")
    write_json_arrays(parquet_df, json_folder)
    json_df = PublishedJsonArrays(spark, json_folder).records(COMPARISON_SCHEMA)
    return compare_rows(
        expected, {"parquet": parquet_df, "json": json_df, "warehouse": loaded}
    )
