"""Queries that run each job step in isolation against a full source table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.functions.numbers import bytes_to_kb, parse_integer_strict
from rosterlake.functions.text import empty_to_null, normalize_key
from rosterlake.functions.times import format_ntz
from rosterlake.jobs.publish import publish_parquet
from rosterlake.operators.audit import preview
from rosterlake.operators.clean import (
    add_audit_timestamp,
    fill_blank,
    fill_null,
    project_to_schema,
)
from rosterlake.operators.dedup import (
    deduplicate_keep_any,
    deduplicate_keep_first,
    keep_last,
)
from rosterlake.operators.joins import join_left_normalized, join_lookup_defaults
from rosterlake.plans.feeds import FEED_ORDER
from rosterlake.plans.lookup import BLANK_DEFAULTS, is_invalid_salary
from rosterlake.queries import sql_parts as sql
from rosterlake.queries.sandbox import RUN_AT, create_lake
from rosterlake.schemas import (
    DEPARTMENT_SCHEMA,
    EMPLOYEE_DEFAULTS,
    LOOKUP_DEFAULTS,
    WAREHOUSE,
)
from rosterlake.sinks.json_arrays import write_json_arrays
from rosterlake.sinks.parquet import write_dataset
from rosterlake.sources.csv_files import bind_by_header, parse_dropped_csv_files
from rosterlake.sources.json_files import PublishedJsonArrays
from rosterlake.sources.tables import SourceTables
from rosterlake.storage.lake import DEPARTMENTS, EMPLOYEES, INTERMEDIATE, PROCESSED, RAW

EMPLOYEE_FEED_SQL = "SELECT * FROM employees"
DEPARTMENT_FEED_SQL = "SELECT * FROM departments"


def read_stored_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the employee feed using the schema stored in its Parquet files."""
    return spark.read.parquet(SourceTables(spark, folder).path(EMPLOYEES))


def overwrite_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite all previously loaded rows with the employee feed and read the result back."""
    tables = SourceTables(spark, folder)
    dataset_uri = create_lake(spark).path(INTERMEDIATE, EMPLOYEES)
    write_dataset(tables.warehouse_employees, dataset_uri)
    return write_dataset(tables.employees, dataset_uri).read()


def store_in_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Write the department feed to the raw zone as ORC and read it back."""
    lake = create_lake(spark)
    lake.write(SourceTables(spark, folder).departments, RAW, DEPARTMENTS, "orc")
    return lake.read(spark, RAW, DEPARTMENTS, "orc")


def publish_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Promote the department feed unchanged from the intermediate to the processed zone."""
    lake = create_lake(spark)
    write_result = write_dataset(
        SourceTables(spark, folder).departments, lake.path(INTERMEDIATE, DEPARTMENTS)
    )
    return publish_parquet(spark, write_result.uri, lake, DEPARTMENTS).read()


def departments_through_json(spark: SparkSession, folder: str) -> DataFrame:
    """Write the department feed as JSON arrays and read it back with each record's position."""
    target_uri = create_lake(spark).path(PROCESSED, DEPARTMENTS)
    departments = SourceTables(spark, folder).departments.select(
        FEED_ORDER, *DEPARTMENT_SCHEMA.names
    )
    write_json_arrays(departments, target_uri, order_by=FEED_ORDER)
    return PublishedJsonArrays(spark, target_uri).in_order(DEPARTMENT_SCHEMA)


NUMBERED_DEPARTMENTS_SQL = """
SELECT row_number() OVER (ORDER BY row_seq) AS position, dept_id, dept_name, location, budget
FROM departments"""


def fill_missing_names(spark: SparkSession, folder: str) -> DataFrame:
    """Replace null employee names with the default."""
    names = SourceTables(spark, folder).employees.select(FEED_ORDER, "name")
    return fill_null(names, {"name": EMPLOYEE_DEFAULTS["name"]})


FILLED_NAMES_SQL = "SELECT row_seq, coalesce(name, 'Unknown') AS name FROM employees"


def fill_missing_salaries(spark: SparkSession, folder: str) -> DataFrame:
    """Replace null salaries with the default."""
    salaries = SourceTables(spark, folder).employees.select(FEED_ORDER, "salary")
    return fill_null(salaries, {"salary": EMPLOYEE_DEFAULTS["salary"]})


FILLED_SALARIES_SQL = "SELECT row_seq, coalesce(salary, 0) AS salary FROM employees"


def fill_blank_values(spark: SparkSession, folder: str) -> DataFrame:
    """Replace null or empty names, salaries and departments with their defaults."""
    employees = SourceTables(spark, folder).employees.select(
        FEED_ORDER, *BLANK_DEFAULTS
    )
    return fill_blank(employees, BLANK_DEFAULTS)


FILLED_BLANKS_SQL = """
SELECT row_seq, coalesce(nullif(name, ''), 'Unknown') AS name, coalesce(salary, 0) AS salary,
    coalesce(department, '') AS department
FROM employees"""


def stamp_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's employee ID with the run's audit timestamp."""
    return add_audit_timestamp(
        SourceTables(spark, folder).employees.select(FEED_ORDER, "emp_id"), RUN_AT
    )


STAMPED_RECORDS_SQL = f"""
SELECT row_seq, emp_id, {sql.RUN_AT_TIMESTAMP} AS ingestion_timestamp FROM employees"""


def project_onto_warehouse_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Project the feed onto the warehouse schema, dropping extra columns and adding missing ones as null."""
    return project_to_schema(SourceTables(spark, folder).employees, WAREHOUSE)


PROJECTED_FEED_SQL = """
SELECT emp_id, name, department, salary, joining_date, NULL::VARCHAR AS ingestion_timestamp,
    NULL::BIGINT AS dept_id, NULL::VARCHAR AS dept_name, NULL::VARCHAR AS location,
    NULL::BIGINT AS budget
FROM employees"""


def join_records_to_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Left join employees to all matching department records by department name, ignoring case."""
    tables = SourceTables(spark, folder)
    employees = tables.employees.select(FEED_ORDER, "emp_id", "department")
    departments = tables.departments.select(*DEPARTMENT_SCHEMA.names)
    return join_left_normalized(employees, departments, "department", "dept_name")


JOINED_RECORDS_SQL = f"""
SELECT e.row_seq, emp_id, {sql.DEPARTMENT_KEY} AS department,
    dept_id, {sql.DEPT_NAME_KEY} AS dept_name, location, budget
FROM employees e LEFT JOIN departments d ON {sql.DEPARTMENT_KEY} = {sql.DEPT_NAME_KEY}"""


def look_up_loaded_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each warehouse row's department in the current feed, using defaults when unmatched."""
    tables = SourceTables(spark, folder)
    warehouse_employees = tables.warehouse_employees.select("emp_id", "department")
    return join_lookup_defaults(
        warehouse_employees,
        tables.departments,
        "department",
        "dept_name",
        LOOKUP_DEFAULTS,
        FEED_ORDER,
    )


LOADED_DEPARTMENTS_LOOKED_UP_SQL = f"""
SELECT emp_id, {sql.DEPARTMENT_KEY} AS department, row_seq IS NOT NULL AS matched,
    coalesce(dept_name, '') AS dept_name, if(row_seq IS NULL, '', location) AS location,
    if(row_seq IS NULL, 0, budget) AS budget
FROM (SELECT emp_id, department FROM warehouse_employees)
LEFT JOIN {sql.latest_departments()} ON {sql.DEPARTMENT_KEY} = {sql.DEPT_NAME_KEY}"""


def any_record_per_id(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate warehouse rows by employee ID, keeping one arbitrary row intact."""
    return deduplicate_keep_any(
        SourceTables(spark, folder).warehouse_employees, ["emp_id"]
    )


def first_record_per_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first feed record for each employee ID."""
    return deduplicate_keep_first(
        SourceTables(spark, folder).employees, ["emp_id"], FEED_ORDER
    )


FIRST_RECORDS_SQL = f"SELECT * FROM {sql.FIRST_RECORDS}"


def last_record_per_department_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last feed record for each department ID."""
    return keep_last(SourceTables(spark, folder).departments, ["dept_id"], FEED_ORDER)


LAST_DEPARTMENT_RECORDS_SQL = f"""
SELECT * FROM {sql.first_row_per_key("departments", "dept_id", "row_seq DESC")}"""


def preview_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first rows of the employee feed."""
    return preview(SourceTables(spark, folder).employees, order_by=[FEED_ORDER])


FEED_PREVIEW_SQL = """
SELECT row_number() OVER (ORDER BY row_seq)::INT AS position, * FROM employees QUALIFY position <= 20"""


def department_join_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the normalized department join key for each record."""
    join_key = normalize_key("department").alias("join_key")
    return SourceTables(spark, folder).employees.select(FEED_ORDER, join_key)


JOIN_KEYS_SQL = f"SELECT row_seq, {sql.DEPARTMENT_KEY} AS join_key FROM employees"


def parse_file_salaries(spark: SparkSession, folder: str) -> DataFrame:
    """Strictly parse each CSV record's salary, flagging invalid values instead of failing the job."""
    records = parse_dropped_csv_files(SourceTables(spark, folder).employee_files)
    raw_salary = F.col("salary")
    parsed_salary = F.when(
        ~is_invalid_salary(raw_salary), parse_integer_strict(empty_to_null(raw_salary))
    )
    return bind_by_header(records, ["salary"]).select(
        "file_id",
        "record_no",
        parsed_salary.alias("salary"),
        is_invalid_salary(raw_salary).alias("rejected"),
    )


PARSED_SALARIES_SQL = f"""
SELECT file_id, record_no, {sql.parse_padded_integer("r.salary")} AS salary,
    coalesce(r.salary, '') <> '' AND {sql.parse_padded_integer("r.salary")} IS NULL AS rejected
FROM {sql.CSV_BY_HEADER} r"""


def landing_times_as_text(spark: SparkSession, folder: str) -> DataFrame:
    """Format each record's landing time as a warehouse timestamp string."""
    formatted_time = format_ntz(F.col("landed_at")).alias("landed_at")
    return SourceTables(spark, folder).employees.select(FEED_ORDER, formatted_time)


LANDING_TIME_TEXTS_SQL = (
    f"SELECT row_seq, {sql.format_timestamp('landed_at')} AS landed_at FROM employees"
)


def file_sizes_in_kb(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size of each delivered CSV file in KB."""
    size_kb = bytes_to_kb(F.octet_length("content")).alias("size_kb")
    return SourceTables(spark, folder).employee_files.select("file_id", size_kb)


FILE_SIZES_SQL = """
SELECT file_id, round_even(strlen(content) * 100 / 1024, 0) / 100 AS size_kb FROM employee_files"""
