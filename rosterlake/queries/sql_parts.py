"""DuckDB expressions and subqueries shared by the `*_SQL` statements."""

RUN_AT_TEXT = "'2024-02-01 02:00:00.250000'"
RUN_AT_TIMESTAMP = f"TIMESTAMP {RUN_AT_TEXT}"


def upper(expr: str) -> str:
    """Build SQL to uppercase a string, expanding sharp s first because DuckDB maps characters one-to-one."""
    return f"upper(replace({expr}, 'ß', 'SS'))"


def parse_integer(expr: str) -> str:
    """Build SQL to parse a string as an integer, yielding null if it is invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END"


def parse_padded_integer(expr: str) -> str:
    """Build SQL to trim spaces from a string and parse it as an integer, yielding null if it is invalid."""
    return parse_integer(f"trim({expr}, ' ')")


def first_row_per_key(relation: str, key: str, order_by: str) -> str:
    """Build a subquery that selects the first row of `relation` for each key, ordered by `order_by`."""
    row_number_expr = f"row_number() OVER (PARTITION BY {key} ORDER BY {order_by})"
    return f"(SELECT * FROM {relation} QUALIFY {row_number_expr} = 1)"


def format_timestamp(timestamp_expr: str) -> str:
    """Build SQL to format a timestamp with six fractional digits, omitting them if all are zero."""
    return f"replace(strftime({timestamp_expr}, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')"


DEPARTMENT_KEY = upper("department")
DEPT_NAME_KEY = upper("dept_name")

FIRST_RECORDS = first_row_per_key("employees", "emp_id", "row_seq")
LATEST_RECORDS = first_row_per_key(
    "employees WHERE emp_id IS NOT NULL",
    "emp_id",
    "exported_at DESC NULLS LAST, row_seq DESC",
)
DEDUPLICATED_EMPLOYEES = (
    f"(SELECT * REPLACE ({DEPARTMENT_KEY} AS department) FROM {FIRST_RECORDS})"
)

CLEANED_COLUMNS = f"""emp_id, coalesce(name, 'Unknown') AS name, {DEPARTMENT_KEY} AS department,
    coalesce(salary, 0) AS salary, joining_date"""

FITS_WAREHOUSE = """coalesce(length(joining_date), 0) <= 50
    AND greatest(0, length(name), length(department), length(dept_name), length(location)) <= 100"""


def latest_departments(relation: str = "departments") -> str:
    """Build a subquery that selects the latest row of `relation` for each uppercased department name."""
    return first_row_per_key(
        f"{relation} WHERE dept_name IS NOT NULL", DEPT_NAME_KEY, "row_seq DESC"
    )


CURRENT_DEPARTMENTS = f"""(
    SELECT dept_id, {DEPT_NAME_KEY} AS dept_name, location, budget FROM {latest_departments()})"""

CSV_LINES = """(
    SELECT file_id, record_no, line,
        list_transform(
            regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM (
        SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS record_no
        FROM (
            SELECT file_id, list_filter(
                string_split(replace(content, chr(13) || chr(10), chr(10)), chr(10)),
                lambda l: trim(l, ' ') <> '') AS lines
            FROM employee_files)))"""

# Assign `row_seq` in file order so that the same subqueries work for both files and feeds.
CSV_RECORDS = f"""(
    SELECT r.*, h.fields AS header, row_number() OVER (ORDER BY r.file_id, r.record_no) AS row_seq
    FROM {CSV_LINES} r JOIN {CSV_LINES} h ON r.file_id = h.file_id AND h.record_no = 0
    WHERE r.record_no > 0)"""

CSV_BY_POSITION = f"""(
    SELECT row_seq, file_id, record_no, {parse_integer("fields[1]")} AS emp_id,
        nullif(fields[2], '') AS name, nullif(fields[3], '') AS department,
        {parse_integer("fields[4]")} AS salary, nullif(fields[5], '') AS joining_date
    FROM {CSV_RECORDS})"""

_NAMED_FIELDS = ", ".join(
    f"fields[len(header) + 1 - list_position(list_reverse(header), '{name}')] AS {name}"
    for name in ("emp_id", "name", "department", "salary", "joining_date")
)
CSV_BY_HEADER = (
    f"(SELECT row_seq, file_id, record_no, {_NAMED_FIELDS} FROM {CSV_RECORDS})"
)

JSON_FILES = """(
    SELECT file_id,
        CASE WHEN len(list_filter(items, lambda i: coalesce(json_type(i), '') <> 'OBJECT')) = 0
            THEN items END AS objects
    FROM (
        SELECT file_id, CASE WHEN json_type(TRY_CAST(content AS JSON)) = 'ARRAY'
            THEN json_extract(TRY_CAST(content AS JSON), '$[*]') END AS items
        FROM department_files))"""

JSON_OBJECTS = f"""(
    SELECT file_id, generate_subscripts(objects, 1) AS record_no, unnest(objects) AS item
    FROM {JSON_FILES})"""


def _json_integer(key: str) -> str:
    is_integer = f"json_type(item, '$.{key}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST(item ->> '{key}' AS BIGINT) END"


JSON_BY_KEY = f"""(
    SELECT row_number() OVER (ORDER BY file_id, record_no) AS row_seq, file_id, record_no,
        {_json_integer("dept_id")} AS dept_id, item ->> 'dept_name' AS dept_name,
        item ->> 'location' AS location, {_json_integer("budget")} AS budget,
        json_keys(item) AS keys
    FROM {JSON_OBJECTS})"""

JSON_WITH_DEFAULTS = f"""(
    SELECT * REPLACE (
        CASE WHEN list_contains(keys, 'location') THEN location ELSE '' END AS location,
        CASE WHEN list_contains(keys, 'budget') THEN budget ELSE 0 END AS budget)
    FROM {JSON_BY_KEY})"""


def typed_transform(employees: str, departments: str, timestamp_expr: str) -> str:
    """Build a subquery for the ten output columns of the typed transform."""
    return f"""(
    SELECT {CLEANED_COLUMNS}, {timestamp_expr} AS ingestion_timestamp,
        dept_id, {DEPT_NAME_KEY} AS dept_name, location, budget
    FROM {first_row_per_key(employees, "emp_id", "row_seq")} e
    LEFT JOIN {departments} d ON {DEPARTMENT_KEY} = {DEPT_NAME_KEY})"""


def join_department_lookup(employees: str, departments: str) -> str:
    """Build a subquery that fills missing values and left joins departments; salary remains a string."""
    join_key = upper("coalesce(department, '')")
    return f"""(
    SELECT e.row_seq, emp_id, coalesce(nullif(name, ''), 'Unknown') AS name,
        {join_key} AS department, coalesce(nullif(salary::VARCHAR, ''), '0') AS salary,
        joining_date, d.row_seq IS NOT NULL AS matched, coalesce(dept_name, '') AS dept_name,
        CASE WHEN d.row_seq IS NULL THEN '' ELSE location END AS location,
        CASE WHEN d.row_seq IS NULL THEN 0 ELSE budget END AS budget
    FROM {employees} e LEFT JOIN {latest_departments(departments)} d ON {join_key} = {DEPT_NAME_KEY})"""


def lookup_transform(employees: str, departments: str) -> str:
    """Build a subquery for `row_seq` and the nine lookup transform columns, dropping rows with invalid salaries."""
    return f"""(
    SELECT row_seq, emp_id::VARCHAR AS emp_id, name, department, {parse_padded_integer("r.salary")} AS salary,
        joining_date, {RUN_AT_TEXT} AS ingestion_timestamp, dept_name, location, budget
    FROM {join_department_lookup(first_row_per_key(employees, "emp_id", "row_seq"), departments)} r
    WHERE {parse_padded_integer("r.salary")} IS NOT NULL)"""


def json_to_warehouse_rows(relation: str) -> str:
    """Build a query that converts `lookup_transform` output to warehouse rows."""
    return f"""
    SELECT {parse_padded_integer("j.emp_id")} AS emp_id, name, department, salary, joining_date,
        ingestion_timestamp, NULL::BIGINT AS dept_id, dept_name, location, budget
    FROM {relation} j
    WHERE (j.emp_id IS NULL OR {parse_padded_integer("j.emp_id")} IS NOT NULL) AND {FITS_WAREHOUSE}"""
