"""Data quality queries for input files and feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.functions.text import normalize_key
from rosterlake.jobs.gate import run_gated_refresh
from rosterlake.jobs.quarantine import split_malformed
from rosterlake.operators.sampling import find_frequent_values, sample_per_group
from rosterlake.plans.feeds import FEED_ORDER
from rosterlake.quality.feeds import (
    audit_join_keys,
    compute_delivery_quality,
    find_id_conflicts,
    profile_columns,
    find_width_violations,
)
from rosterlake.quality.files import (
    get_arrival_status,
    detect_header_drift,
    find_duplicate_files,
)
from rosterlake.quality.lineage import trace_record_outcomes
from rosterlake.quality.transform_paths import find_transform_differences
from rosterlake.queries import sql_parts as sql
from rosterlake.queries.sandbox import RUN_AT, create_lake, create_warehouse
from rosterlake.schemas import (
    DEPARTMENT_SCHEMA,
    EMPLOYEE_SCHEMA,
    WAREHOUSE,
    WAREHOUSE_WIDTHS,
)
from rosterlake.sources.csv_files import parse_dropped_csv_files
from rosterlake.sources.json_files import bind_by_key, parse_json_records
from rosterlake.sources.origin import as_whole_files
from rosterlake.sources.tables import SourceTables
from rosterlake.storage.lake import (
    CHECKED_RECORDS,
    DEPARTMENTS,
    EMPLOYEES,
    INTERMEDIATE,
)
from rosterlake.warehouse import EMPLOYEES_TABLE
from rosterlake.warehouse.table import TableDefinition

HOT_KEY_SHARE = 0.0025
SAMPLE_SIZE, SAMPLE_SEED = 100, 7


def check_expected_files(spark: SparkSession, folder: str) -> DataFrame:
    """Report which files are present, late, missing or not listed in the manifest."""
    tables = SourceTables(spark, folder)
    return get_arrival_status(tables.upload_manifest, tables.dropped_files)


ARRIVAL_STATUS_SQL = """
WITH announced AS (
    SELECT file_id, count(*) AS n, min(due_at) AS due_at FROM upload_manifest GROUP BY file_id
), dropped AS (
    SELECT file_id, min(dropped_at) AS dropped_at
    FROM (FROM employee_files UNION ALL FROM department_files) GROUP BY file_id
)
SELECT file_id, coalesce(n, 0) AS n_entries, due_at, dropped_at,
    CASE WHEN dropped_at IS NULL THEN 'missing' WHEN n IS NULL THEN 'unlisted'
        WHEN dropped_at > due_at THEN 'late' ELSE 'present' END AS status
FROM announced FULL JOIN dropped USING (file_id)"""


def strict_input_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Return input validation errors, running the strict daily refresh only if there are none."""
    tables = SourceTables(spark, folder)
    gate_result = run_gated_refresh(
        tables.upload_manifest,
        tables.employee_files,
        tables.department_files,
        create_lake(spark),
        create_warehouse(spark),
        RUN_AT,
    )
    return gate_result.faults.read()


INPUT_ERRORS_SQL = f"""
SELECT 'bad_salary' AS fault, file_id, record_no, salary AS bad_value
FROM {sql.first_row_per_key(sql.CSV_BY_HEADER, "emp_id", "row_seq")}
WHERE salary <> '' AND {sql.parse_padded_integer("salary")} IS NULL
UNION ALL SELECT 'missing_file', file_id, NULL, NULL FROM ({ARRIVAL_STATUS_SQL}) WHERE status = 'missing'
UNION ALL SELECT 'broken_json', file_id, NULL, NULL FROM {sql.JSON_FILES} WHERE objects IS NULL
UNION ALL SELECT 'nameless_department', file_id, record_no, NULL FROM {sql.JSON_BY_KEY}
    WHERE dept_name IS NULL"""


def quarantine_malformed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Split CSV records into accepted and quarantined sets, and return the quarantined records."""
    records = parse_dropped_csv_files(SourceTables(spark, folder).employee_files)
    split = split_malformed(
        records, EMPLOYEE_SCHEMA, create_lake(spark).path(INTERMEDIATE, CHECKED_RECORDS)
    )
    return split.quarantined.drop("file_path")


MALFORMED_RECORDS_SQL = f"""
SELECT file_id, record_no, line AS raw_line, len(fields)::INT AS n_fields,
    CASE WHEN len(fields) < 5 THEN 'too_few_fields' WHEN len(fields) > 5 THEN 'too_many_fields'
        WHEN fields[1] <> '' AND {sql.parse_integer("fields[1]")} IS NULL THEN 'bad_emp_id'
        WHEN fields[4] <> '' AND {sql.parse_integer("fields[4]")} IS NULL THEN 'bad_salary' END AS reason
FROM {sql.CSV_RECORDS} WHERE reason IS NOT NULL"""


def header_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how each CSV file's header differs from the declared schema."""
    return detect_header_drift(
        as_whole_files(SourceTables(spark, folder).employee_files)
    ).drop("file_path")


HEADER_DRIFT_SQL = f"""
WITH headers AS (
    SELECT file_id, arg_min(fields, record_no) AS header, coalesce(max(record_no), 0) AS n_records,
        ['emp_id', 'name', 'department', 'salary', 'joining_date'] AS wanted
    FROM employee_files LEFT JOIN {sql.CSV_LINES} USING (file_id) GROUP BY file_id
)
SELECT file_id,
    CASE WHEN header IS NULL THEN 'no_header' WHEN header = wanted THEN 'ok'
        WHEN list_sort(header) = list_sort(wanted) THEN 'reordered' ELSE 'changed' END AS status,
    coalesce(array_to_string(
        list_filter(wanted, lambda n: NOT list_contains(coalesce(header, []), n)), ','), '')
        AS missing_columns,
    coalesce(array_to_string(list_filter(header, lambda n: NOT list_contains(wanted, n)), ','), '')
        AS extra_columns,
    n_records
FROM headers"""


def resent_files_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report input files that are byte-for-byte duplicates of an earlier file."""
    tables = SourceTables(spark, folder)
    return find_duplicate_files(
        {EMPLOYEES: tables.employee_files, DEPARTMENTS: tables.department_files}
    )


DUPLICATE_FILES_SQL = """
SELECT dataset, file_id,
    first_value(file_id) OVER (PARTITION BY dataset, content ORDER BY dropped_at, file_id)
        AS original_file_id,
    count(*) OVER (PARTITION BY dataset, content) AS n_copies, strlen(content) AS size_bytes
FROM (SELECT 'employees' AS dataset, * FROM employee_files
    UNION ALL SELECT 'departments', * FROM department_files)
QUALIFY file_id <> original_file_id"""


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile both feeds' declared columns: nulls, blanks, distinct values, lengths and ranges."""
    tables = SourceTables(spark, folder)
    return profile_columns(
        {
            EMPLOYEES: tables.employees.select(*EMPLOYEE_SCHEMA.names),
            DEPARTMENTS: tables.departments.select(*DEPARTMENT_SCHEMA.names),
        }
    )


_TEXT_PROFILE = """count(*) FILTER (trim({0}, ' ') = '') AS n_blank,
    count(DISTINCT {0}) AS n_distinct, max(length({0}))::INT AS max_length,
    NULL::BIGINT AS min_value, NULL::BIGINT AS max_value"""
_NUMBER_PROFILE = """0::BIGINT AS n_blank, count(DISTINCT {0}) AS n_distinct,
    NULL::INT AS max_length, min({0}) AS min_value, max({0}) AS max_value"""
COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
        count(*) - count({column}) AS n_null, {measures.format(column)} FROM {table}"""
    for table, measures, columns in [
        (EMPLOYEES, _NUMBER_PROFILE, ["emp_id", "salary"]),
        (EMPLOYEES, _TEXT_PROFILE, ["name", "department", "joining_date"]),
        (DEPARTMENTS, _NUMBER_PROFILE, ["dept_id", "budget"]),
        (DEPARTMENTS, _TEXT_PROFILE, ["dept_name", "location"]),
    ]
    for column in columns
)


def daily_feed_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count incomplete, duplicate, unmatched and late records per load date and source system."""
    tables = SourceTables(spark, folder)
    return compute_delivery_quality(tables.employees, tables.departments)


DELIVERY_QUALITY_SQL = f"""
SELECT landed_at::DATE AS load_date, source_system, count(*) AS n_records,
    count(*) - count(emp_id) AS n_null_id, count(*) - count(name) AS n_null_name,
    count(*) - count(salary) AS n_null_salary, count(*) FILTER (row_seq > first_seq) AS n_duplicate,
    count(*) - count(dept_name) AS n_unmatched,
    count(*) FILTER (landed_at > exported_at + INTERVAL 48 HOUR) AS n_late
FROM (SELECT *, min(row_seq) OVER (PARTITION BY emp_id) AS first_seq FROM employees)
LEFT JOIN {sql.CURRENT_DEPARTMENTS} ON {sql.DEPARTMENT_KEY} = dept_name
GROUP BY 1, 2"""


def duplicate_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report ids with conflicting records, where the result depends on which one deduplication keeps."""
    return find_id_conflicts(SourceTables(spark, folder).employees)


ID_CONFLICTS_SQL = f"""
SELECT emp_id, count(*) AS n_records,
    count(DISTINCT (name, {sql.DEPARTMENT_KEY}, salary, joining_date)) AS n_versions,
    min(row_seq) AS first_row_seq, max(row_seq) AS last_row_seq,
    count(DISTINCT [name]) > 1 AS name_differs,
    count(DISTINCT [{sql.DEPARTMENT_KEY}]) > 1 AS department_differs,
    count(DISTINCT [salary]) > 1 AS salary_differs,
    count(DISTINCT [joining_date]) > 1 AS joining_date_differs
FROM employees GROUP BY emp_id HAVING n_versions > 1"""


def join_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit department join keys for unmatched names, departments without employees and fan-out."""
    tables = SourceTables(spark, folder)
    return audit_join_keys(tables.employees, tables.departments)


JOIN_KEY_AUDIT_SQL = f"""
WITH staff AS (SELECT department AS join_key, count(*) AS n FROM {sql.DEDUPLICATED_EMPLOYEES} GROUP BY 1),
    records AS (
        SELECT {sql.DEPT_NAME_KEY} AS join_key, count(*) AS m FROM departments
        WHERE dept_name IS NOT NULL GROUP BY 1)
SELECT join_key, coalesce(n, 0) AS n_employees, coalesce(m, 0) AS n_department_records,
    coalesce(n, 0) * coalesce(m, 1) AS n_joined_rows,
    CASE WHEN n IS NULL THEN 'unstaffed' WHEN m IS NULL THEN 'unmatched'
        WHEN m > 1 THEN 'multiplied' ELSE 'ok' END AS status
FROM staff FULL JOIN records USING (join_key)"""


def warehouse_width_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Report feed values that would fail a load: overlong strings and ids outside the 32-bit range."""
    tables = SourceTables(spark, folder)
    return find_width_violations(
        {EMPLOYEES: tables.employees, DEPARTMENTS: tables.departments}
    )


WIDTH_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, row_seq, '{column}' AS column_name, '{problem}' AS problem,
        {observed} AS observed FROM {table} WHERE observed NOT BETWEEN {allowed}"""
    for table, column, problem, observed, allowed in [
        (EMPLOYEES, "emp_id", "out_of_range", "emp_id", "-2147483648 AND 2147483647"),
        (EMPLOYEES, "name", "too_long", "length(name)", "0 AND 100"),
        (EMPLOYEES, "department", "too_long", "length(department)", "0 AND 100"),
        (EMPLOYEES, "joining_date", "too_long", "length(joining_date)", "0 AND 50"),
        (
            DEPARTMENTS,
            "dept_id",
            "out_of_range",
            "dept_id",
            "-2147483648 AND 2147483647",
        ),
        (DEPARTMENTS, "dept_name", "too_long", "length(dept_name)", "0 AND 100"),
        (DEPARTMENTS, "location", "too_long", "length(location)", "0 AND 100"),
    ]
)


def compare_transform_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Report CSV records that the typed and lookup transforms handle differently."""
    tables = SourceTables(spark, folder)
    return find_transform_differences(
        parse_dropped_csv_files(tables.employee_files), _parse_department_files(tables)
    ).drop("file_path")


_COMPARISON_COLUMNS = f"""file_id, record_no, coalesce(nullif(name, ''), 'Unknown') AS name,
    coalesce({sql.DEPARTMENT_KEY}, '') AS department,
    {sql.parse_padded_integer("coalesce(nullif(salary::VARCHAR, ''), '0')")} AS salary"""
TRANSFORM_DIFFERENCES_SQL = f"""
WITH t AS (SELECT {_COMPARISON_COLUMNS} FROM {sql.first_row_per_key(sql.CSV_BY_POSITION, "emp_id", "row_seq")}),
    l AS (SELECT {_COMPARISON_COLUMNS} FROM {sql.first_row_per_key(sql.CSV_BY_HEADER, "emp_id", "row_seq")}),
    repeated AS (
        SELECT {sql.DEPT_NAME_KEY} FROM {sql.JSON_BY_KEY} WHERE dept_name <> ''
        GROUP BY 1 HAVING count(*) > 1)
SELECT * FROM (
    SELECT file_id, record_no,
        CASE WHEN l.name IS NULL THEN 'only_typed' WHEN t.name IS NULL THEN 'only_lookup'
            WHEN l.salary IS NULL THEN 'salary_rejected' WHEN t.salary <> l.salary THEN 'salary'
            WHEN t.name <> l.name OR t.department <> l.department THEN 'text'
            WHEN t.department IN (FROM repeated) THEN 'multiplied' END AS difference
    FROM t FULL JOIN l USING (file_id, record_no)
) WHERE difference IS NOT NULL"""


def trace_raw_records(spark: SparkSession, folder: str) -> DataFrame:
    """Report each CSV record's outcome in the typed refresh and the record retained for its id."""
    tables = SourceTables(spark, folder)
    target_table = TableDefinition(EMPLOYEES_TABLE, WAREHOUSE, WAREHOUSE_WIDTHS)
    outcomes = trace_record_outcomes(
        parse_dropped_csv_files(tables.employee_files),
        _parse_department_files(tables),
        target_table,
    )
    retained_origin_cols = {
        f"kept_{name}": F.col("kept")[name] for name in ("file_id", "record_no")
    }
    return outcomes.withColumns(retained_origin_cols).drop("file_path", "kept")


RECORD_OUTCOMES_SQL = f"""
WITH records AS {sql.CSV_BY_POSITION}, joined AS (
    SELECT e.file_id, e.record_no, {sql.CLEANED_COLUMNS}, {sql.DEPT_NAME_KEY} AS dept_name, location
    FROM {sql.first_row_per_key("records", "emp_id", "row_seq")} e
    LEFT JOIN {sql.JSON_BY_KEY} d ON {sql.DEPARTMENT_KEY} = {sql.DEPT_NAME_KEY}
), kept AS (
    SELECT emp_id, file_id AS kept_file_id, record_no AS kept_record_no, count(*) AS n_rows,
        count(*) FILTER ({sql.FITS_WAREHOUSE}) AS n_fitting, count(dept_name) AS n_matches
    FROM joined GROUP BY 1, 2, 3
), traced AS (
    SELECT file_id, record_no, kept.*, (file_id, record_no) = (kept_file_id, kept_record_no) AS is_kept
    FROM records JOIN kept ON records.emp_id IS NOT DISTINCT FROM kept.emp_id
)
SELECT file_id, record_no, emp_id,
    CASE WHEN NOT is_kept THEN 'duplicate' WHEN n_fitting = 0 THEN 'too_wide'
        WHEN n_matches = 0 THEN 'unmatched' ELSE 'loaded' END AS outcome,
    if(is_kept, n_rows, 0) AS n_published, if(is_kept, n_fitting, 0) AS n_loaded, kept_file_id, kept_record_no
FROM traced"""


def approx_hot_join_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find hot keys among the feed's ids and department names, such as placeholders and re-sent ids."""
    keys = {"emp_id": F.col("emp_id"), "department": normalize_key("department")}
    hot_keys = find_frequent_values(
        SourceTables(spark, folder).employees, keys, HOT_KEY_SHARE
    )
    return hot_keys.withColumnRenamed("count", "approx_count")


HOT_JOIN_KEYS_SQL = f"""
SELECT key_column, key_value, count(*) AS approx_count
FROM (SELECT 'emp_id' AS key_column, emp_id::VARCHAR AS key_value FROM employees
    UNION ALL SELECT 'department', {sql.DEPARTMENT_KEY} FROM employees)
GROUP BY 1, 2 HAVING count(*) >= {HOT_KEY_SHARE} * (SELECT count(*) FROM employees)"""


def sample_records_for_review(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible random sample of each source system's records for manual review."""
    records = SourceTables(spark, folder).employees.select(
        FEED_ORDER, "source_system", *EMPLOYEE_SCHEMA.names
    )
    return sample_per_group(
        records, "source_system", FEED_ORDER, SAMPLE_SIZE, SAMPLE_SEED
    )


def _parse_department_files(tables: SourceTables) -> DataFrame:
    return bind_by_key(
        parse_json_records(as_whole_files(tables.department_files)), DEPARTMENT_SCHEMA
    )
