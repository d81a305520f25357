"""The daily job's lookup transform: enriches string-typed employee records with department data.

Ids are compared as written, so `08` does not equal `8`. Each employee gets exactly one row, populated
from the last record of their department or from defaults.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.numbers import parse_integer_strict, parse_padded_integer
from rosterlake.operators.clean import (
    add_audit_timestamp,
    fill_blank,
    project_to_schema,
)
from rosterlake.operators.dedup import deduplicate_keep_first
from rosterlake.operators.joins import join_lookup_defaults
from rosterlake.plans.feeds import FEED_ORDER
from rosterlake.schemas import (
    EMPLOYEE_SCHEMA,
    EMPLOYEE_DEFAULTS,
    LOOKUP_DEFAULTS,
    PROCESSED_JSON_SCHEMA,
)

BLANK_DEFAULTS = {**EMPLOYEE_DEFAULTS, "department": ""}
INPUT_ORDER = "input_order"


def is_invalid_salary(raw_salary: Column) -> Column:
    """Whether a salary is filled in but is not an integer."""
    return (
        raw_salary.isNotNull()
        & (raw_salary != "")
        & parse_padded_integer(raw_salary).isNull()
    )


def department_validation_error() -> Column:
    """Return the reason a department file row is invalid for the lookup, or null if it is valid."""
    parse_error = F.when(F.col("record_no").isNull(), "broken_json")
    return parse_error.when(F.col("dept_name").isNull(), "nameless_department")


def look_up_departments(
    employees: DataFrame, departments: DataFrame, order_by: str = FEED_ORDER
) -> DataFrame:
    """Fill blank values with defaults and add `matched`, `dept_name`, `location` and `budget`."""
    filled = fill_blank(employees, BLANK_DEFAULTS)
    return join_lookup_defaults(
        filled, departments, "department", "dept_name", LOOKUP_DEFAULTS, order_by
    )


def enrich_lookup(
    employees: DataFrame,
    departments: DataFrame,
    run_at: datetime | None = None,
    order_by: str = FEED_ORDER,
) -> DataFrame:
    """Fill, enrich and timestamp the first record per id. An invalid salary in that record fails the job."""
    enriched = _deduplicate_and_enrich(employees, departments, run_at, order_by)
    return project_to_schema(
        enriched.withColumn("salary", parse_integer_strict(F.col("salary"))),
        PROCESSED_JSON_SCHEMA,
    )


def enrich_lookup_flagged(
    employees: DataFrame,
    departments: DataFrame,
    run_at: datetime | None = None,
    order_by: str = FEED_ORDER,
) -> DataFrame:
    """Enrich like `enrich_lookup`, but move invalid salaries to `bad_salary` instead of failing.

    Also adds each row's `input_order` and `n_copies`, the number of records with its id.
    """
    enriched = _deduplicate_and_enrich(employees, departments, run_at, order_by)
    raw_salary = F.col("salary")
    salary = parse_padded_integer(F.col("salary"))
    flagged = enriched.withColumns(
        {"salary": salary, "bad_salary": F.when(salary.isNull(), raw_salary)}
    )
    return flagged.select(
        *PROCESSED_JSON_SCHEMA.names, "bad_salary", INPUT_ORDER, "n_copies"
    )


def _deduplicate_and_enrich(
    employees: DataFrame, departments: DataFrame, run_at: datetime | None, order_by: str
) -> DataFrame:
    # Salaries are parsed after this step so that invalid values in dropped duplicates are ignored.
    projected = employees.select(
        F.col(order_by).alias(INPUT_ORDER), *EMPLOYEE_SCHEMA.names
    )
    deduplicated = deduplicate_keep_first(
        projected, ["emp_id"], INPUT_ORDER, n_copies=F.count("*")
    )
    as_strings = deduplicated.withColumns(
        {name: F.col(name).cast("string") for name in ("emp_id", "salary")}
    )
    return add_audit_timestamp(
        look_up_departments(as_strings, departments, order_by), run_at, as_text=True
    )
