"""Queries that run the transform and publish stages, individually or as part of a full refresh."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.jobs.audit import reconcile_row_counts, preview_stages, verify_outputs
from rosterlake.jobs.backfill import backfill_days, get_load_date_range
from rosterlake.jobs.incremental import IncrementalIngest
from rosterlake.jobs.landing import (
    source_files_from_dataset,
    land,
    source_files_from_tables,
)
from rosterlake.jobs.publish import publish_json, publish_parquet, republish_from_raw
from rosterlake.jobs.refresh import FeedRefresh, run_daily_refresh, run_typed_refresh
from rosterlake.jobs.stages import NO_RETRY, counts_to_df
from rosterlake.jobs.transform import (
    enrich_raw_files,
    transform_feeds,
    transform_raw_files,
)
from rosterlake.operators.clean import project_to_schema
from rosterlake.plans.typed import CleaningRules
from rosterlake.queries import sql_parts as sql
from rosterlake.queries.sandbox import (
    NEXT_RUN_AT,
    RUN_AT,
    create_lake_with_raw_files,
    seed_warehouse,
    create_lake,
    create_warehouse,
)
from rosterlake.schemas import PROCESSED_JSON_SCHEMA, PROCESSED_PARQUET_SCHEMA
from rosterlake.sources.json_files import PublishedJsonArrays, scan_json_inferred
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
from rosterlake.storage.publications import get_current_publication
from rosterlake.streaming.replay import split_at

# Run dates of the first two incremental ingests.
INGEST_DAYS = (date(2024, 1, 11), date(2024, 1, 21))


def transform_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, deduplicate, enrich and timestamp the raw file records, then read the output back."""
    lake = create_lake_with_raw_files(SourceTables(spark, folder))
    transform_raw_files(
        spark, lake.path(RAW), lake.path(INTERMEDIATE, EMPLOYEES_PARQUET), RUN_AT
    )
    return lake.read(
        spark, INTERMEDIATE, EMPLOYEES_PARQUET, schema=PROCESSED_PARQUET_SCHEMA
    )


TRANSFORMED_FILES_SQL = f"""
SELECT * FROM {sql.typed_transform(sql.CSV_BY_POSITION, sql.JSON_BY_KEY, sql.RUN_AT_TIMESTAMP)}"""


def publish_processed_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Transform the feeds, publish the result to the processed zone and read it back."""
    tables = SourceTables(spark, folder)
    lake = create_lake(spark)
    intermediate_path = lake.path(INTERMEDIATE, EMPLOYEES_PARQUET)
    transform_feeds(tables.employees, tables.departments, intermediate_path, RUN_AT)
    return publish_parquet(spark, intermediate_path, lake).read()


TRANSFORMED_FEEDS_SQL = f"""
SELECT * FROM {sql.typed_transform("employees", "departments", sql.RUN_AT_TIMESTAMP)}"""


def publish_processed_json(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the lookup transform of the raw files as JSON arrays and read them back in order."""
    return PublishedJsonArrays(
        spark, _publish_json(SourceTables(spark, folder))
    ).in_order(PROCESSED_JSON_SCHEMA)


_LOOKUP_TRANSFORM_SQL = sql.lookup_transform(sql.CSV_BY_HEADER, sql.JSON_WITH_DEFAULTS)
PUBLISHED_JSON_SQL = f"""
SELECT row_number() OVER (ORDER BY row_seq) AS position, * EXCLUDE (row_seq) FROM {_LOOKUP_TRANSFORM_SQL}"""


def read_published_json_untyped(spark: SparkSession, folder: str) -> DataFrame:
    """Read the published JSON arrays using schema inference, as a consumer without the schema would."""
    publication = get_current_publication(
        spark, _publish_json(SourceTables(spark, folder))
    )
    return project_to_schema(
        scan_json_inferred(spark, publication.uri), PROCESSED_JSON_SCHEMA
    )


PUBLISHED_RECORDS_SQL = f"SELECT * EXCLUDE (row_seq) FROM {_LOOKUP_TRANSFORM_SQL}"


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full typed refresh from source files and return the warehouse table."""
    tables = SourceTables(spark, folder)
    warehouse_table = seed_warehouse(tables)
    source_files = source_files_from_tables(
        tables.employee_files, tables.department_files
    )
    run_typed_refresh(source_files, create_lake(spark), warehouse_table, RUN_AT)
    return warehouse_table.read()


TYPED_REFRESH_SQL = f"""
SELECT * FROM {sql.typed_transform(sql.CSV_BY_POSITION, sql.JSON_BY_KEY, sql.RUN_AT_TEXT)}
WHERE {sql.FITS_WAREHOUSE}"""


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full daily refresh from source files via JSON and return the warehouse table."""
    tables = SourceTables(spark, folder)
    warehouse_table = seed_warehouse(tables)
    source_files = source_files_from_tables(
        tables.employee_files, tables.department_files
    )
    run_daily_refresh(source_files, create_lake(spark), warehouse_table, RUN_AT)
    return warehouse_table.read()


DAILY_REFRESH_SQL = sql.json_to_warehouse_rows(_LOOKUP_TRANSFORM_SQL)


def feed_refresh_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the warehouse from the record feeds and return each stage's output row count."""
    tables = SourceTables(spark, folder)
    refresh = FeedRefresh(
        tables.employees,
        tables.departments,
        create_lake(spark),
        seed_warehouse(tables),
        RUN_AT,
    )
    return counts_to_df(spark, refresh.run(NO_RETRY))


FEED_REFRESH_COUNTS_SQL = f"""
WITH joined AS ({TRANSFORMED_FEEDS_SQL})
SELECT 'records_landed' AS stage,
    (SELECT count(*) FROM employees) + (SELECT count(*) FROM departments) AS n_rows
UNION ALL SELECT 'joined', count(*) FROM joined
UNION ALL SELECT 'published', count(*) FROM joined
UNION ALL SELECT 'loaded', count(*) FROM joined WHERE {sql.FITS_WAREHOUSE}"""


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile row counts at each stage of the typed refresh, from raw files to warehouse."""
    tables = SourceTables(spark, folder)
    lake = create_lake(spark)
    warehouse_table = create_warehouse(spark)
    source_files = source_files_from_tables(
        tables.employee_files, tables.department_files
    )
    reported_counts = run_typed_refresh(source_files, lake, warehouse_table, RUN_AT)
    return reconcile_row_counts(spark, lake, warehouse_table, reported_counts)


STAGE_ROW_COUNTS_SQL = f"""
WITH records AS {sql.CSV_BY_POSITION}, joined AS ({TRANSFORMED_FILES_SQL})
SELECT 'employees_read' AS stage, count(*) AS n_rows FROM records
UNION ALL SELECT 'departments_read', coalesce(sum(coalesce(len(objects), 1)), 0)::BIGINT
    FROM {sql.JSON_FILES}
UNION ALL SELECT 'deduplicated', count(*) FROM (SELECT DISTINCT emp_id FROM records)
UNION ALL SELECT 'joined', count(*) FROM joined
UNION ALL SELECT 'published', count(*) FROM joined
UNION ALL SELECT 'loaded', count(*) FROM joined WHERE {sql.FITS_WAREHOUSE}"""


def reprocess_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Publish once, then rebuild the dataset from the raw zone with department names trimmed."""
    lake = create_lake_with_raw_files(SourceTables(spark, folder))
    republish_from_raw(spark, lake, RUN_AT)
    new_rules = CleaningRules(trim_department_names=True)
    return republish_from_raw(spark, lake, NEXT_RUN_AT, new_rules).read()


TRIMMED_TRANSFORM_SQL = "SELECT * FROM " + sql.typed_transform(
    f"(SELECT * REPLACE (trim(department, ' ') AS department) FROM {sql.CSV_BY_POSITION})",
    f"(SELECT * REPLACE (trim(dept_name, ' ') AS dept_name) FROM {sql.JSON_BY_KEY})",
    "TIMESTAMP '2024-02-02 02:00:00'",
)


def preview_stage_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first rows of the raw, cleaned and joined stages for manual inspection."""
    tables = SourceTables(spark, folder)
    return preview_stages(tables.employees, tables.departments)


STAGE_PREVIEW_SQL = f"""
SELECT * FROM (
    SELECT 'raw' AS stage, row_number() OVER (ORDER BY row_seq)::INT AS position,
        emp_id, name, department, salary, joining_date
    FROM employees
    UNION ALL BY NAME
    SELECT 'cleaned' AS stage, row_number() OVER (ORDER BY row_seq)::INT AS position,
        {sql.CLEANED_COLUMNS}
    FROM employees
    UNION ALL BY NAME
    SELECT 'joined' AS stage, row_number() OVER (ORDER BY e.row_seq, d.row_seq)::INT AS position,
        {sql.CLEANED_COLUMNS}, dept_id, {sql.DEPT_NAME_KEY} AS dept_name, location, budget
    FROM {sql.FIRST_RECORDS} e LEFT JOIN departments d ON {sql.DEPARTMENT_KEY} = {sql.DEPT_NAME_KEY}
) WHERE position <= 20"""


def verify_readback(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing and extra rows in Parquet, JSON and the warehouse relative to the transform output."""
    tables = SourceTables(spark, folder)
    return verify_outputs(
        tables.employees,
        tables.departments,
        tables.warehouse_employees,
        create_lake(spark),
    )


READBACK_DIFFERENCES_SQL = f"""
WITH expected AS (SELECT * EXCLUDE (ingestion_timestamp) FROM ({TRANSFORMED_FEEDS_SQL})),
    actual AS (SELECT * EXCLUDE (ingestion_timestamp) FROM warehouse_employees)
SELECT unnest(['parquet', 'json']) AS target, count(*) AS n_expected, count(*) AS n_actual,
    0::BIGINT AS n_missing, 0::BIGINT AS n_extra
FROM expected
UNION ALL SELECT 'warehouse', (SELECT count(*) FROM expected), (SELECT count(*) FROM actual),
    (SELECT count(*) FROM (FROM expected EXCEPT ALL FROM actual)),
    (SELECT count(*) FROM (FROM actual EXCEPT ALL FROM expected))"""


def backfill_daily_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill one partition per load date, rerun the last date and read all partitions back."""
    tables = SourceTables(spark, folder)
    output_path = create_lake(spark).path(PROCESSED, EMPLOYEES_BY_DAY)
    start_date, end_date = get_load_date_range(tables.employees)
    backfill_days(
        tables.employees, tables.departments, output_path, start_date, end_date
    )
    rerun_output = backfill_days(
        tables.employees, tables.departments, output_path, end_date, end_date
    )
    return rerun_output.read().select(*rerun_output.schema.names)


DAILY_PARTITIONS_SQL = f"""
SELECT landed_at::DATE AS load_date, {sql.CLEANED_COLUMNS}, d.*
FROM {sql.first_row_per_key("employees", "landed_at::DATE, emp_id", "row_seq")} e
LEFT JOIN {sql.CURRENT_DEPARTMENTS} d ON {sql.DEPARTMENT_KEY} = dept_name"""


def ingest_new_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the files in three incremental runs by arrival date, then run again with no new files."""
    files_df = SourceTables(spark, folder).employee_files
    lake = create_lake(spark)
    ingest = IncrementalIngest(
        spark, lake.path(RAW, EMPLOYEES), lake.path(PROCESSED, INGESTED)
    )
    for batch_df in split_at(files_df, F.col("dropped_at").cast("date"), INGEST_DAYS):
        land(source_files_from_dataset(batch_df, EMPLOYEES), lake)
        ingest.run()
    ingest.run()
    return ingest.employees.read()


INGESTED_EMPLOYEES_SQL = f"""
WITH records AS (
    SELECT r.*, 1 + (dropped_at >= '2024-01-11')::INT + (dropped_at >= '2024-01-21')::INT AS run_no
    FROM {sql.CSV_BY_POSITION} r JOIN employee_files USING (file_id)
)
SELECT {sql.CLEANED_COLUMNS}, file_id, run_no
FROM {sql.first_row_per_key("records", "emp_id", "run_no, row_seq")}"""


def _publish_json(tables: SourceTables) -> str:
    lake = create_lake_with_raw_files(tables)
    enrich_raw_files(tables.spark, lake, RUN_AT)
    publish_json(tables.spark, lake.path(INTERMEDIATE, EMPLOYEES_JSON), lake)
    return lake.path(PROCESSED, EMPLOYEES_JSON)
