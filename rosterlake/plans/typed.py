"""The typed transform: parse values with a declared schema and left join departments.

An employee with no matching department gets null department columns. An employee matching several
department records gets one row per match.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rosterlake.functions.text import normalize_key
from rosterlake.operators.clean import add_audit_timestamp, fill_null
from rosterlake.operators.dedup import deduplicate_keep_any, deduplicate_keep_first
from rosterlake.operators.joins import skew_aware_join, join_left_normalized
from rosterlake.plans.feeds import FEED_ORDER
from rosterlake.schemas import (
    DEPARTMENT_SCHEMA,
    EMPLOYEE_SCHEMA,
    EMPLOYEE_DEFAULTS,
    PROCESSED_PARQUET_SCHEMA,
)


@dataclass(frozen=True)
class CleaningRules:
    """Configuration for the typed transform. Reprocess the raw zone after changing a setting."""

    defaults: Mapping[str, Any] = field(default_factory=EMPLOYEE_DEFAULTS.copy)
    trim_department_names: bool = False


STANDARD_RULES = CleaningRules()


def clean_employees(
    employees: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Fill nulls with defaults and normalize the `department` join key."""
    department_key = normalize_key("department", rules.trim_department_names)
    return fill_null(employees, rules.defaults).withColumn("department", department_key)


def join_all_departments(
    employees: DataFrame, departments: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Clean employees and left join all matching department records on the normalized name."""
    filled = fill_null(employees, rules.defaults)
    return join_left_normalized(
        filled, departments, "department", "dept_name", rules.trim_department_names
    )


def join_current_department(
    employees: DataFrame, current_departments: DataFrame
) -> DataFrame:
    """Clean employees and left join the output of `get_current_departments` (one row per name)."""
    return skew_aware_join(
        clean_employees(employees), current_departments, "department", "dept_name"
    )


def enrich_typed(
    employees: DataFrame,
    departments: DataFrame,
    run_at: datetime | None = None,
    order_by: str | None = FEED_ORDER,
    rules: CleaningRules = STANDARD_RULES,
    tally: Observation | None = None,
) -> DataFrame:
    """Deduplicate and clean employees, join departments and add the audit timestamp.

    Keeps the first record per `emp_id` by `order_by`, or an arbitrary one if `order_by` is None.
    When the result is written, `tally` collects the `employees_read` and `deduplicated` metrics.
    """
    aggregates = {"n_copies": F.count("*")} if tally else {}
    if order_by is None:
        deduplicated = deduplicate_keep_any(
            employees.select(*EMPLOYEE_SCHEMA.names), ["emp_id"], **aggregates
        )
    else:
        deduplicated = deduplicate_keep_first(
            employees.select(order_by, *EMPLOYEE_SCHEMA.names),
            ["emp_id"],
            order_by,
            **aggregates
        )
    deduplicated = deduplicated.select(*EMPLOYEE_SCHEMA.names, *aggregates)
    departments = departments.select(*DEPARTMENT_SCHEMA.names)
    join_fn = partial(_join_and_count, tally=tally) if tally else join_all_departments
    joined = join_fn(deduplicated, departments, rules)
    return add_audit_timestamp(joined, run_at).select(*PROCESSED_PARQUET_SCHEMA.names)


def _join_and_count(
    kept: DataFrame, departments: DataFrame, rules: CleaningRules, tally: Observation
) -> DataFrame:
    """Join departments, then observe metrics in the write stage so task retries are not double-counted.

    The join can fan out, so one sentinel row is added per department name. Its matches are counted
    and then filtered out.
    """
    grouped_departments = departments.groupBy(
        normalize_key("dept_name", rules.trim_department_names).alias("key")
    )
    sentinels = grouped_departments.agg(
        F.min("dept_name").alias("dept_name"), F.lit(True).alias("is_counter")
    ).drop("key")
    joined = join_all_departments(
        kept, departments.unionByName(sentinels, allowMissingColumns=True), rules
    )
    n_copies = F.when(
        F.col("is_counter") | F.col("dept_name").isNull(), F.col("n_copies")
    )
    metrics = F.zeroifnull(F.sum(n_copies)).alias("employees_read"), F.count(
        n_copies
    ).alias("deduplicated")
    return joined.observe(tally, *metrics).where(F.col("is_counter").isNull())
