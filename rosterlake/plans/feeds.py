"""Views of the employee and department feeds shared by jobs and reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.text import normalize_key
from rosterlake.operators.dedup import deduplicate_keep_first, keep_last
from rosterlake.operators.joins import build_lookup_table
from rosterlake.schemas import (
    DEPARTMENT_SCHEMA,
    EMPLOYEE_SCHEMA,
    PLACEHOLDER_ID,
    PLACEHOLDER_NAMES,
)

FEED_ORDER = "row_seq"

# The non-key attributes of an employee record.
EMPLOYEE_VALUE_COLUMNS = [name for name in EMPLOYEE_SCHEMA.names if name != "emp_id"]

# A record is late if it lands more than this many hours after its export.
LATE_AFTER_HOURS = 48


def load_date() -> Column:
    """Return the date on which a feed record landed."""
    return F.col("landed_at").cast("date").alias("load_date")


def is_late() -> Column:
    """Return whether a feed record arrived late, or null if it has no export time."""
    return F.col("landed_at") > F.col("exported_at") + F.expr(
        f"INTERVAL {LATE_AFTER_HOURS} HOURS"
    )


def missing_value_flags() -> dict[str, Column]:
    """Return null checks for a feed record's id, name and salary, keyed by metric name."""
    columns = {"n_null_id": "emp_id", "n_null_name": "name", "n_null_salary": "salary"}
    return {metric: F.isnull(column) for metric, column in columns.items()}


def has_valid_id() -> Column:
    """Return whether a record's employee id is neither null nor the placeholder."""
    return F.col("emp_id").isNotNull() & (F.col("emp_id") != PLACEHOLDER_ID)


def normalized_name() -> Column:
    """Return a record's name, trimmed and upper-cased, or null if it is a placeholder."""
    name = normalize_key("name", trim=True)
    return F.when(~name.isin(*PLACEHOLDER_NAMES), name)


def recency_order() -> Column:
    """Return a sort key that orders records by export time (nulls first), then by feed position."""
    return F.struct("exported_at", FEED_ORDER)


def with_department_key(employees: DataFrame) -> DataFrame:
    """Return the records with `department` upper-cased."""
    return employees.withColumn("department", normalize_key("department"))


def get_first_records(employees: DataFrame, *columns: str) -> DataFrame:
    """Return `emp_id`, upper-cased `department` and `columns` from each id's first feed record."""
    projected = employees.select(FEED_ORDER, "emp_id", "department", *columns)
    return with_department_key(
        deduplicate_keep_first(projected, ["emp_id"], FEED_ORDER)
    ).drop(FEED_ORDER)


def get_latest_records(employees: DataFrame, **totals: Column) -> DataFrame:
    """Return the latest feed record per non-null id, plus any group aggregates in `totals`."""
    with_id = employees.where(F.col("emp_id").isNotNull())
    projected = with_id.select(*EMPLOYEE_SCHEMA.names, "exported_at", FEED_ORDER)
    return keep_last(projected, ["emp_id"], recency_order(), **totals)


def build_department_lookup(departments: DataFrame) -> DataFrame:
    """Return the last feed record and the record count per upper-cased department name (`dept_key`)."""
    projected = departments.select(FEED_ORDER, *DEPARTMENT_SCHEMA.names)
    lookup = build_lookup_table(
        projected, "dept_name", "dept_key", FEED_ORDER, n_records=F.count("*")
    )
    return lookup.select("dept_key", *DEPARTMENT_SCHEMA.names, "n_records")


def get_current_departments(
    departments: DataFrame, order_by: str = FEED_ORDER
) -> DataFrame:
    """Return the last record per department, with `dept_name` upper-cased and unique."""
    lookup = build_lookup_table(
        departments.select(order_by, *DEPARTMENT_SCHEMA.names),
        "dept_name",
        "dept_name",
        order_by,
    )
    return lookup.select(*DEPARTMENT_SCHEMA.names)
