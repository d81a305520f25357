"""Data quality checks for feed issues that affect cleaning, deduplication, joins and loading."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.text import is_blank, exceeds_length, normalize_key
from rosterlake.operators.audit import union_with_label
from rosterlake.operators.dedup import deduplicate_keep_first
from rosterlake.operators.frames import create_local_dataframe
from rosterlake.operators.joins import skew_aware_join
from rosterlake.plans.feeds import (
    EMPLOYEE_VALUE_COLUMNS,
    FEED_ORDER,
    get_first_records,
    is_late,
    load_date,
    missing_value_flags,
    with_department_key,
)
from rosterlake.schemas import LONG, TEXT, WAREHOUSE_WIDTHS, build_schema

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1
ID_COLUMNS = ("emp_id", "dept_id")


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null, blank and distinct counts for every string or integer column.

    Also reports the maximum length of string columns and the min and max of integer columns.
    """
    group_cols = ["table_name", "column_name"]
    unpivoted = union_with_label(
        {name: _unpivot_columns(df) for name, df in tables.items()}, "table_name"
    )
    value_counts = unpivoted.groupBy(*group_cols, "text", "number").count()
    # Add a zero-count row per column so that empty tables still appear in the profile.
    zero_counts = [
        (name, col_name, 0) for name, df in tables.items() for col_name in df.columns
    ]
    schema = build_schema(table_name=TEXT, column_name=TEXT, count=LONG)
    value_counts = value_counts.unionByName(
        create_local_dataframe(unpivoted.sparkSession, zero_counts, schema),
        allowMissingColumns=True,
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    is_null = F.col("text").isNull() & F.col("number").isNull()
    return value_counts.groupBy(*group_cols).agg(
        F.sum("count").alias("n_rows"),
        count_rows_where(is_null).alias("n_null"),
        count_rows_where(is_blank("text")).alias("n_blank"),
        F.count_if(~is_null).alias("n_distinct"),
        F.max(F.length("text")).alias("max_length"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
    )


def compute_delivery_quality(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Compute quality metrics per load date and source system.

    Counts total records, missing values, duplicates, unmatched records and late arrivals.
    """
    group_cols = ["load_date", "source_system"]
    flags = {**missing_value_flags(), "n_late": is_late()}
    records = with_department_key(employees).withColumns(flags)
    records = records.select(
        FEED_ORDER, "emp_id", "department", load_date(), "source_system", *flags
    )
    department_keys = departments.select(
        normalize_key("dept_name").alias("dept_name")
    ).distinct()
    counts = (
        skew_aware_join(records, department_keys, "department", "dept_name")
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_records"),
            *(F.count_if(name).alias(name) for name in missing_value_flags()),
            F.count("*").alias("n_duplicate"),
            F.count_if(F.col("dept_name").isNull()).alias("n_unmatched"),
            F.count_if("n_late").alias("n_late"),
        )
    )
    # Count every record as a duplicate, then subtract the first record of each id. This avoids
    # joining all records back to the first record of their id.
    first_records = deduplicate_keep_first(
        records.select("emp_id", FEED_ORDER, *group_cols), ["emp_id"], FEED_ORDER
    )
    corrections = first_records.select(*group_cols, F.lit(-1).alias("n_duplicate"))
    totals = (
        F.sum(name).alias(name) for name in counts.columns if name not in group_cols
    )
    return (
        counts.unionByName(corrections, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(*totals)
    )


def find_id_conflicts(employees: DataFrame) -> DataFrame:
    """Return ids with conflicting records, with a version count and flags for the columns that differ."""
    versions = (
        with_department_key(employees)
        .groupBy("emp_id", *EMPLOYEE_VALUE_COLUMNS)
        .agg(
            F.count("*").alias("n"),
            F.min(FEED_ORDER).alias("first"),
            F.max(FEED_ORDER).alias("last"),
        )
    )

    def has_conflict(name: str) -> Column:
        is_partially_null = F.count(name).between(1, F.count("*") - 1)
        return (is_partially_null | ~F.min(name).eqNullSafe(F.max(name))).alias(
            f"{name}_differs"
        )

    id_stats = versions.groupBy("emp_id").agg(
        F.sum("n").alias("n_records"),
        F.count("*").alias("n_versions"),
        F.min("first").alias("first_row_seq"),
        F.max("last").alias("last_row_seq"),
        *map(has_conflict, EMPLOYEE_VALUE_COLUMNS),
    )
    return id_stats.where(F.col("n_versions") > 1)


def audit_join_keys(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Report the status and joined row count for each department join key.

    `status` is `ok`, `unmatched`, `unstaffed` or `multiplied`. The row count is derived from per-key
    counts, so the audit is safe to run even when the join itself would explode.
    """
    employee_keys = get_first_records(employees).select(
        F.col("department").alias("join_key")
    )
    department_keys = departments.select(
        normalize_key("dept_name").alias("join_key")
    ).dropna()
    is_employee = F.col("side") == "staff"
    key_counts = (
        union_with_label({"staff": employee_keys, "records": department_keys}, "side")
        .groupBy("join_key")
        .agg(
            F.count_if(is_employee).alias("n_employees"),
            F.count_if(~is_employee).alias("n_department_records"),
        )
    )
    n_employees = F.col("n_employees")
    n_department_records = F.col("n_department_records")
    status = (
        F.when(n_employees == 0, "unstaffed")
        .when(n_department_records == 0, "unmatched")
        .when(n_department_records > 1, "multiplied")
        .otherwise("ok")
    )
    n_joined = n_employees * F.greatest(n_department_records, F.lit(1))
    return key_counts.withColumns({"n_joined_rows": n_joined, "status": status})


def find_width_violations(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Find values that are `too_long` for the warehouse or `out_of_range` for a 32-bit id column."""
    return union_with_label(
        {name: _find_feed_violations(df) for name, df in feeds.items()}, "table_name"
    )


def _unpivot_columns(df: DataFrame) -> DataFrame:
    def build_value_struct(name: str, is_string: bool) -> Column:
        text, number = (
            (F.col(name), F.lit(None)) if is_string else (F.lit(None), F.col(name))
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            text.cast("string").alias("text"),
            number.cast("long").alias("number"),
        )

    value_structs = (
        build_value_struct(name, dtype == "string") for name, dtype in df.dtypes
    )
    return df.select(F.inline(F.array(*value_structs)))


def _find_feed_violations(feed: DataFrame) -> DataFrame:
    checks = [
        (name, "too_long", F.length(name), exceeds_length(name, width))
        for name, width in WAREHOUSE_WIDTHS.items()
        if name in feed.columns
    ] + [
        (name, "out_of_range", F.col(name), ~F.col(name).between(INT32_MIN, INT32_MAX))
        for name in ID_COLUMNS
        if name in feed.columns
    ]
    violation_exprs = [
        F.when(
            is_violation,
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(problem).alias("problem"),
                observed.cast("long").alias("observed"),
            ),
        )
        for name, problem, observed, is_violation in checks
    ]
    check_results = feed.select(
        FEED_ORDER, F.explode(F.array(*violation_exprs)).alias("finding")
    )
    return check_results.dropna(subset="finding").select(FEED_ORDER, "finding.*")
