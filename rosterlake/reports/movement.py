"""Reports on hires, department transfers, daily headcount and distinct employee IDs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.times import parse_iso_date
from rosterlake.operators.windows import SlicedWindow, last_preceding_value
from rosterlake.plans.feeds import (
    FEED_ORDER,
    get_first_records,
    has_valid_id,
    load_date,
    recency_order,
    with_department_key,
)
from rosterlake.storage.scratch import materialize

# 2**14 registers per HyperLogLog sketch, for a standard error of 0.8%.
SKETCH_PRECISION = 14


def count_monthly_hires(employees: DataFrame) -> DataFrame:
    """Count hires per department and `join_month`, with a running total.

    Records without a valid `yyyy-MM-dd` joining date are counted under a null month and excluded from
    the running total. Each window partition has one row per month, regardless of department size.
    """
    joining_date = F.col("joining_date")
    month = F.when(
        parse_iso_date(joining_date).isNotNull(),
        F.substring_index(joining_date, "-", 2),
    )
    monthly_hires = (
        get_first_records(employees, "joining_date")
        .groupBy("department", month.alias("join_month"))
        .agg(F.count("*").alias("n_hires"))
    )
    dated_hires = F.when(F.col("join_month").isNotNull(), F.col("n_hires"))
    running_window = Window.partitionBy("department").orderBy(
        F.asc_nulls_first("join_month")
    )
    return monthly_hires.withColumn(
        "hires_to_date", F.sum(dated_hires).over(running_window)
    )


def count_transfers(employees: DataFrame) -> DataFrame:
    """Count transfers and distinct employees for each source and destination department.

    Each employee's records are ordered by export time. Records without a valid ID, an export time
    or a department are ignored because they cannot identify a transfer.
    """
    order_cols = ["exported_at", FEED_ORDER]
    is_valid = (
        has_valid_id() & F.col("exported_at").isNotNull() & (F.col("department") != "")
    )
    records = with_department_key(employees.where(is_valid)).select(
        "emp_id", "department", *order_cols
    )
    transitions = SlicedWindow(records, "emp_id", order_cols).apply(
        records, from_department=last_preceding_value(F.col("department"))
    )
    return (
        transitions.where(F.col("from_department") != F.col("department"))
        .groupBy("from_department", F.col("department").alias("to_department"))
        .agg(
            F.count("*").alias("n_moves"),
            F.count_distinct("emp_id").alias("n_employees"),
        )
    )


def headcount_rollforward(employees: DataFrame) -> DataFrame:
    """Return headcount, payroll, new employee IDs and transfers per load date and department.

    Each non-null ID is counted using its latest record as of that date. A department has a row while it
    has employees, and on the day its headcount reaches zero. Summing deltas avoids building daily
    employee snapshots, and each window partition has at most one row per day.
    """
    deltas = materialize(_daily_deltas(employees), "daily-changes")
    calendar = (
        deltas.select("load_date")
        .distinct()
        .withColumns(
            {
                "day_no": F.row_number().over(Window.orderBy("load_date")),
                "n_days": F.count("*").over(Window.partitionBy()),
            }
        )
    )
    running_window = Window.partitionBy("department").orderBy("day_no")
    totals = deltas.join(F.broadcast(calendar), "load_date").withColumns(
        {
            "headcount": F.sum(
                F.col("n_new") + F.col("n_moved_in") - F.col("n_moved_out")
            ).over(running_window),
            "payroll": F.sum("pay_change").over(running_window).cast("long"),
            "last_day_no": F.coalesce(
                F.lead("day_no").over(running_window) - 1, F.col("n_days").cast("int")
            ),
        }
    )
    end_day_no = F.when(F.col("headcount") > 0, F.col("last_day_no")).otherwise(
        F.col("day_no")
    )
    days = F.posexplode(F.sequence("day_no", end_day_no)).alias("days_since", "day_no")
    delta_cols = ("n_new", "n_moved_in", "n_moved_out")
    daily = totals.select(days, "department", "headcount", "payroll", *delta_cols).join(
        F.broadcast(calendar), "day_no"
    )
    daily_counts = (
        F.when(F.col("days_since") == 0, F.col(name)).otherwise(0).alias(name)
        for name in delta_cols
    )
    return daily.select(
        "load_date", "department", "headcount", "payroll", *daily_counts
    )


def distinct_ids_by_day(employees: DataFrame) -> DataFrame:
    """Return the record count and approximate daily, 7-day and cumulative distinct IDs per load date.

    The feed is scanned once to build one HyperLogLog sketch per day. Longer periods merge the daily
    sketches, so the window processes only one row per day.
    """
    daily_sketches = employees.groupBy(load_date()).agg(
        F.count("*").alias("n_records"),
        F.hll_sketch_agg("emp_id", SKETCH_PRECISION).alias("ids"),
    )

    def estimate_distinct_ids(start_offset_days: int) -> Column:
        window = Window.orderBy(F.unix_date("load_date")).rangeBetween(
            start_offset_days, Window.currentRow
        )
        return F.hll_sketch_estimate(F.hll_union_agg("ids").over(window))

    return daily_sketches.select(
        "load_date",
        "n_records",
        F.hll_sketch_estimate("ids").alias("ids_day"),
        estimate_distinct_ids(-6).alias("ids_week"),
        estimate_distinct_ids(Window.unboundedPreceding).alias("ids_to_date"),
    )


def _daily_deltas(employees: DataFrame) -> DataFrame:
    """Compute headcount and payroll deltas per load date and department."""
    records = with_department_key(employees.dropna(subset="emp_id"))
    state = F.struct(
        recency_order().alias("recency"),
        "department",
        F.zeroifnull("salary").alias("salary"),
    )
    daily_latest = records.groupBy("emp_id", load_date()).agg(
        F.max(state).alias("offer")
    )
    employee_window = Window.partitionBy("emp_id").orderBy("load_date")
    transitions = daily_latest.select(
        "load_date",
        F.max("offer")
        .over(employee_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("now"),
        F.max("offer")
        .over(employee_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("before"),
    )
    is_new = F.col("before").isNull()
    false = F.lit(False)
    moved = ~is_new & ~F.col("now.department").eqNullSafe(F.col("before.department"))

    def to_delta(state_col: str, sign: int, *flags: Column) -> Column:
        pay_delta = (F.col(state_col)["salary"].cast("decimal(20,0)") * sign).alias(
            "pay"
        )
        flag_cols = (
            flag.alias(name)
            for flag, name in zip(flags, ("new", "moved_in", "moved_out"))
        )
        return F.struct(
            F.col(state_col)["department"].alias("department"), pay_delta, *flag_cols
        )

    delta_pair = F.array(
        to_delta("now", 1, is_new, moved, false),
        F.when(~is_new, to_delta("before", -1, false, false, moved)),
    )
    deltas = transitions.select("load_date", F.inline(F.array_compact(delta_pair)))
    counts = (
        F.count_if(name).alias(f"n_{name}") for name in ("new", "moved_in", "moved_out")
    )
    return deltas.groupBy("load_date", "department").agg(
        F.sum("pay").alias("pay_change"), *counts
    )
