"""Queries that deduplicate feed records and enrich them with current or point-in-time data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.jobs.landing import source_files_from_dataset, land
from rosterlake.jobs.publish import publish_history, publish_master
from rosterlake.operators.dedup import deduplicate_keep_any
from rosterlake.plans.feeds import FEED_ORDER, build_department_lookup
from rosterlake.plans.history import join_departments_as_of_export
from rosterlake.plans.lookup import enrich_lookup, look_up_departments
from rosterlake.plans.typed import enrich_typed
from rosterlake.queries import sql_parts as sql
from rosterlake.queries.sandbox import RUN_AT, create_lake
from rosterlake.schemas import EMPLOYEE_SCHEMA
from rosterlake.sources.tables import SourceTables
from rosterlake.storage.lake import EMPLOYEES


def typed_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the typed transform to the feeds as a single lazy plan."""
    tables = SourceTables(spark, folder)
    return enrich_typed(tables.employees, tables.departments, RUN_AT)


TYPED_FEED_ROWS_SQL = f"""
SELECT * FROM {sql.typed_transform("employees", "departments", sql.RUN_AT_TIMESTAMP)}"""


def looked_up_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the lookup transform to the feeds as a single lazy plan."""
    tables = SourceTables(spark, folder)
    return enrich_lookup(tables.employees, tables.departments, RUN_AT)


LOOKED_UP_FEED_ROWS_SQL = f"""
SELECT * EXCLUDE (row_seq) FROM {sql.lookup_transform("employees", "departments")}"""


def dedup_any_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate by employee ID, returning one arbitrary source row and the record count per ID."""
    records_df = SourceTables(spark, folder).employees.select(
        FEED_ORDER, *EMPLOYEE_SCHEMA.names
    )
    deduplicated_df = deduplicate_keep_any(
        records_df, ["emp_id"], n_records=F.count("*")
    )
    return deduplicated_df.select(
        "emp_id", "n_records", FEED_ORDER, *EMPLOYEE_SCHEMA.names[1:]
    )


def department_lookup_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record for each department name, ignoring case."""
    return build_department_lookup(SourceTables(spark, folder).departments)


DEPARTMENT_LOOKUP_SQL = f"""
SELECT {sql.DEPT_NAME_KEY} AS dept_key, dept_id, dept_name, location, budget,
    count(*) OVER (PARTITION BY {sql.DEPT_NAME_KEY}) AS n_records
FROM departments WHERE dept_name IS NOT NULL
QUALIFY row_seq = max(row_seq) OVER (PARTITION BY {sql.DEPT_NAME_KEY})"""


def lookup_all_records(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing values and look up the department for every feed record, including duplicates."""
    tables = SourceTables(spark, folder)
    records_df = tables.employees.select(FEED_ORDER, *EMPLOYEE_SCHEMA.names)
    return look_up_departments(records_df, tables.departments)


ALL_RECORDS_LOOKED_UP_SQL = f"""
SELECT * REPLACE (salary::BIGINT AS salary) FROM {sql.join_department_lookup("employees", "departments")}"""


def employee_history(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every employee version with its validity period (SCD Type 2) and read the result back."""
    return publish_history(
        SourceTables(spark, folder).employees, create_lake(spark)
    ).read()


EMPLOYEE_VERSIONS_SQL = f"""
WITH dated AS (
    SELECT * REPLACE ({sql.DEPARTMENT_KEY} AS department) FROM employees
    WHERE emp_id IS NOT NULL AND exported_at IS NOT NULL
), changes AS (
    SELECT * FROM {sql.first_row_per_key("dated", "emp_id, exported_at", "row_seq DESC")}
    QUALIFY (name, department, salary, joining_date) IS DISTINCT FROM
        lag((name, department, salary, joining_date)) OVER (PARTITION BY emp_id ORDER BY exported_at)
)
SELECT emp_id, row_number() OVER later::INT AS version_no, name, department, salary, joining_date,
    exported_at AS valid_from, lead(exported_at) OVER later AS valid_to
FROM changes WINDOW later AS (PARTITION BY emp_id ORDER BY exported_at)"""


def enrich_as_of_export(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich every feed record with department data as of its export time."""
    tables = SourceTables(spark, folder)
    return join_departments_as_of_export(tables.employees, tables.departments)


DEPARTMENTS_AS_OF_EXPORT_SQL = f"""
SELECT e.row_seq, emp_id, e.exported_at, {sql.DEPARTMENT_KEY} AS department,
    d.row_seq AS dept_row_seq, dept_id, location, budget
FROM employees e LEFT JOIN departments d
    ON {sql.DEPARTMENT_KEY} = {sql.DEPT_NAME_KEY} AND d.exported_at <= e.exported_at
QUALIFY row_number() OVER (PARTITION BY e.row_seq ORDER BY d.exported_at DESC, d.row_seq DESC) = 1"""


def consolidate_employee_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Publish one master record per employee from the feed and source files, and read the result back."""
    tables = SourceTables(spark, folder)
    lake = create_lake(spark)
    land(source_files_from_dataset(tables.employee_files, EMPLOYEES), lake)
    return publish_master(tables.employees, tables.employee_files, lake).read()


MASTER_ROWS_SQL = f"""
WITH records AS (
    SELECT emp_id, name, department, salary, joining_date, landed_at AS arrived_at, true AS from_feed, row_seq
    FROM employees
    UNION ALL
    SELECT {sql.parse_padded_integer("emp_id")}, name, department, {sql.parse_padded_integer("salary")}, joining_date,
        dropped_at, false, row_seq
    FROM {sql.CSV_BY_HEADER} JOIN employee_files USING (file_id)
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY arrived_at, from_feed, row_seq) AS age FROM records WHERE emp_id <> 0
), merged AS (
    SELECT emp_id, arg_max(name, age) FILTER (trim(name, ' ') <> '') AS name,
        arg_max(department, age) FILTER (trim(department, ' ') <> '') AS department,
        arg_max(salary, age) AS salary,
        arg_max(joining_date, age) FILTER (trim(joining_date, ' ') <> '') AS joining_date,
        count(*) FILTER (from_feed) AS n_feed_records, count(*) FILTER (NOT from_feed) AS n_file_records,
        arg_max(ranked.salary, age) FILTER (from_feed) <> arg_max(ranked.salary, age) FILTER (NOT from_feed) AS differ
    FROM ranked GROUP BY emp_id
)
SELECT {sql.CLEANED_COLUMNS}, n_feed_records, n_file_records, coalesce(differ, false) AS salary_conflict FROM merged"""
