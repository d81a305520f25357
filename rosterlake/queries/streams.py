"""Streaming queries that replay the source tables in batches, restarting the stream between batches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.functions.times import ntz_to_timestamp
from rosterlake.jobs.landing import source_files_from_dataset, land
from rosterlake.jobs.transform import read_current_raw_departments
from rosterlake.plans.feeds import FEED_ORDER
from rosterlake.queries import sql_parts as sql
from rosterlake.queries.sandbox import create_lake
from rosterlake.sources.tables import SourceTables
from rosterlake.storage.lake import DEPARTMENTS, EMPLOYEES, RAW
from rosterlake.streaming.monitors import (
    HourlyCountStream,
    OverdueFileStream,
    PayrollStream,
)
from rosterlake.streaming.replay import compute_split_points, replay, split_at
from rosterlake.streaming.stream import await_queries
from rosterlake.streaming.transform import (
    FileDropStream,
    FirstRecordStream,
    LatestRecordStream,
)


def stream_raw_file_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, enrich and append the records of each CSV file as it arrives."""
    tables = SourceTables(spark, folder)
    lake = create_lake(spark)
    land(source_files_from_dataset(tables.department_files, DEPARTMENTS), lake)
    current_departments = read_current_raw_departments(spark, lake)
    stream = FileDropStream(spark, lake)
    files = tables.employee_files
    dropped_at = _to_epoch_seconds("dropped_at")
    for file_batch in split_at(
        files, dropped_at, compute_split_points(files, dropped_at)
    ):
        land(source_files_from_dataset(file_batch, EMPLOYEES), lake)
        await_queries(stream.start(lake.path(RAW, EMPLOYEES), current_departments))
    return stream.read()


ENRICHED_FILE_RECORDS_SQL = f"""
SELECT e.file_id, {sql.CLEANED_COLUMNS}, dept_id, {sql.DEPT_NAME_KEY} AS dept_name, location, budget
FROM {sql.CSV_BY_POSITION} e
LEFT JOIN {sql.latest_departments(sql.JSON_BY_KEY)} d ON {sql.DEPARTMENT_KEY} = {sql.DEPT_NAME_KEY}"""


def stream_enrich_first_records(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the first record for each employee ID and join it to departments as the feed arrives."""
    tables = SourceTables(spark, folder)
    lake = create_lake(spark)
    stream = FirstRecordStream(spark, lake)
    for feed in replay(tables.employees, F.col(FEED_ORDER)):
        await_queries(stream.start(feed, tables.departments))
    return stream.read()


ENRICHED_FIRST_RECORDS_SQL = f"""
SELECT {sql.CLEANED_COLUMNS}, landed_at, dept_id, {sql.DEPT_NAME_KEY} AS dept_name, location, budget
FROM {sql.FIRST_RECORDS} e LEFT JOIN departments d ON {sql.DEPARTMENT_KEY} = {sql.DEPT_NAME_KEY}"""


def stream_upsert_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest record for each employee ID from an out-of-order feed."""
    tables = SourceTables(spark, folder)
    lake = create_lake(spark)
    stream = LatestRecordStream(spark, lake)
    for feed in replay(tables.employees):
        await_queries(stream.start(feed))
    return stream.read()


LATEST_RECORDS_SQL = f"""
SELECT {sql.CLEANED_COLUMNS}, exported_at, row_seq, n_records
FROM {sql.LATEST_RECORDS}
JOIN (SELECT emp_id, count(*) AS n_records FROM employees GROUP BY emp_id) USING (emp_id)"""


def stream_hourly_feed_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count records and null values per export hour and source system as data arrives."""
    tables = SourceTables(spark, folder)
    lake = create_lake(spark)
    stream = HourlyCountStream(spark, lake)
    for feed in replay(tables.employees, _to_epoch_seconds("landed_at")):
        await_queries(stream.start(feed))
    return stream.read()


HOURLY_COUNTS_SQL = """
SELECT date_trunc('hour', exported_at) AS hour_start, source_system, count(*) AS n_records,
    count(*) - count(emp_id) AS n_null_id, count(*) - count(name) AS n_null_name,
    count(*) - count(salary) AS n_null_salary
FROM employees WHERE landed_at <= exported_at + INTERVAL 48 HOUR GROUP BY 1, 2"""


def stream_department_payroll(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update headcount and payroll per department from an out-of-order feed."""
    tables = SourceTables(spark, folder)
    lake = create_lake(spark)
    stream = PayrollStream(spark, lake)
    for feed in replay(tables.employees):
        await_queries(stream.start(feed))
    return stream.read()


LATEST_PAYROLL_SQL = f"""
SELECT {sql.DEPARTMENT_KEY} AS department, count(*) AS headcount,
    coalesce(sum(salary), 0)::BIGINT AS payroll
FROM {sql.LATEST_RECORDS} GROUP BY 1"""


def stream_overdue_files(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert for each manifest entry whose file is missing or arrived over an hour late."""
    tables = SourceTables(spark, folder)
    lake = create_lake(spark)
    arrivals = tables.dropped_files.select("file_id", "dropped_at")
    stream = OverdueFileStream(spark, lake)
    manifest_batches = replay(tables.upload_manifest, F.col("entry_id"))
    for entries, files in zip(
        manifest_batches, replay(arrivals, _to_epoch_seconds("dropped_at")), strict=True
    ):
        await_queries(stream.start(entries, files))
    return stream.read()


OVERDUE_FILES_SQL = """
SELECT entry_id, file_id, due_at, first_drop AS dropped_at,
    CASE WHEN first_drop IS NULL THEN 'missing' ELSE 'late' END AS status
FROM upload_manifest LEFT JOIN (
    SELECT file_id, min(dropped_at) AS first_drop
    FROM (FROM employee_files UNION ALL FROM department_files) GROUP BY file_id) USING (file_id)
WHERE due_at IS NOT NULL AND (first_drop IS NULL OR first_drop > due_at + INTERVAL 1 HOUR)"""


def _to_epoch_seconds(timestamp_col: str) -> Column:
    return F.unix_seconds(ntz_to_timestamp(F.col(timestamp_col)))
