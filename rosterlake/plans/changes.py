"""Change detection between the feeds and the warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.text import normalize_key
from rosterlake.functions.times import format_timestamp, get_run_timestamp
from rosterlake.operators.clean import AUDIT_COLUMN, add_audit_timestamp, fill_null
from rosterlake.operators.joins import skew_aware_join
from rosterlake.plans.feeds import (
    EMPLOYEE_VALUE_COLUMNS,
    get_current_departments,
    get_first_records,
    get_latest_records,
)
from rosterlake.plans.typed import join_current_department
from rosterlake.schemas import (
    DEPARTMENT_SCHEMA,
    EMPLOYEE_SCHEMA,
    EMPLOYEE_DEFAULTS,
    WAREHOUSE,
)


def compute_change_set(employees: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Return the ids that a full refresh would `insert`, `update` or `delete`, with their new values.

    An id is updated if any of its warehouse rows differs from its first feed record. Null ids are
    ignored on both sides.
    """
    values = F.struct(*EMPLOYEE_VALUE_COLUMNS)
    first_records = get_first_records(
        employees.dropna(subset="emp_id"), "name", "salary", "joining_date"
    )
    source = fill_null(first_records, EMPLOYEE_DEFAULTS).select(
        "emp_id", values.alias("new")
    )
    # All rows for an id equal the new values if and only if both their minimum and maximum do.
    target = (
        warehouse.dropna(subset="emp_id")
        .groupBy("emp_id")
        .agg(
            F.count("*").alias("n"),
            F.min(values).alias("lowest"),
            F.max(values).alias("highest"),
        )
    )
    change_type = (
        F.when(F.col("n").isNull(), "insert")
        .when(F.col("new").isNull(), "delete")
        .when(
            (F.col("new") != F.col("lowest")) | (F.col("new") != F.col("highest")),
            "update",
        )
    )
    compared = source.join(target, "emp_id", "full").select(
        "emp_id",
        change_type.alias("change_type"),
        "new.*",
        F.zeroifnull("n").alias("n_old_rows"),
    )
    return compared.dropna(subset="change_type")


def build_latest_warehouse_rows(
    employees: DataFrame, departments: DataFrame, run_at: datetime | None = None
) -> DataFrame:
    """Build one warehouse row per non-null id from its latest record and its current department."""
    latest = get_latest_records(employees).select(*EMPLOYEE_SCHEMA.names)
    enriched = join_current_department(latest, get_current_departments(departments))
    return add_audit_timestamp(enriched, run_at, as_text=True).select(*WAREHOUSE.names)


def apply_department_updates(
    warehouse: DataFrame, updates: DataFrame, run_at: datetime | None = None
) -> DataFrame:
    """Update each warehouse row's department data, refreshing the audit timestamp only on changed rows.

    `updates` holds rows from `get_current_departments`. Rows with no matching update are unchanged.
    """
    current_departments = updates.select(
        F.col("dept_name").alias("dept_key"),
        F.struct(*DEPARTMENT_SCHEMA.names).alias("current"),
    )
    keyed = warehouse.withColumn("dept_key", normalize_key("department"))
    is_stale = F.col("current") != F.struct(*DEPARTMENT_SCHEMA.names)
    updates = {name: F.col("current")[name] for name in DEPARTMENT_SCHEMA.names}
    updates[AUDIT_COLUMN] = format_timestamp(get_run_timestamp(run_at))
    updated_cols = {
        name: F.when(is_stale, new_value).otherwise(F.col(name))
        for name, new_value in updates.items()
    }
    return (
        skew_aware_join(keyed, current_departments, "dept_key")
        .withColumns(updated_cols)
        .select(*WAREHOUSE.names)
    )
