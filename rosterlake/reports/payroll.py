"""Payroll and headcount reports. Employees are deduplicated by ID, keeping the first record."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.operators.clean import fill_null
from rosterlake.operators.frames import create_local_dataframe
from rosterlake.operators.joins import skew_aware_join
from rosterlake.operators.quantiles import exact_quantiles
from rosterlake.operators.ranking import top_n_per_group
from rosterlake.plans.feeds import get_current_departments, get_first_records
from rosterlake.schemas import EMPLOYEE_DEFAULTS, LONG, build_schema
from rosterlake.storage.scratch import materialize

PAY_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
# This KLL sketch size keeps the rank error below 0.15% with 99% confidence.
SKETCH_SIZE = 2_048


def department_totals(employees: DataFrame) -> DataFrame:
    """Return `headcount`, `payroll` (treating nulls as 0) and the non-null salary count per department."""
    return (
        get_first_records(employees, "salary")
        .groupBy("department")
        .agg(
            F.count("*").alias("headcount"),
            F.sum(F.zeroifnull("salary")).alias("payroll"),
            F.count("salary").alias("n_salaries"),
        )
    )


def payroll_vs_budget(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Return payroll, remaining budget and budget utilization for each current department."""
    joined = get_current_departments(departments).join(
        department_totals(employees), F.col("dept_name") == F.col("department"), "left"
    )
    budget = F.col("budget")
    payroll = F.col("payroll")
    return fill_null(joined, {"headcount": 0, "payroll": 0}).select(
        "dept_name",
        "dept_id",
        "location",
        "budget",
        "headcount",
        "payroll",
        F.try_subtract(budget, payroll).alias("budget_left"),
        F.when(budget > 0, payroll / budget).alias("budget_used"),
    )


def location_rollup(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Roll up headcount, payroll and mean non-null salary to the `department`, `location` and `total` levels."""
    totals_with_location = department_totals(employees).join(
        get_current_departments(departments),
        F.col("department") == F.col("dept_name"),
        "left",
    )
    # Spark's rollup omits the grand total for empty input, so always include a row of zeros.
    zero_row = create_local_dataframe(
        employees.sparkSession, [(0, 0)], build_schema(headcount=LONG, payroll=LONG)
    )
    level = (
        F.when(F.grouping("location") == 1, "total")
        .when(F.grouping("department") == 1, "location")
        .otherwise("department")
    )
    rollup = (
        totals_with_location.unionByName(zero_row, allowMissingColumns=True)
        .rollup("location", "department")
        .agg(
            level.alias("level"),
            F.sum("headcount").alias("headcount"),
            F.sum("payroll").alias("payroll"),
            F.try_divide(F.sum("payroll"), F.sum("n_salaries")).alias("avg_salary"),
        )
    )
    filtered_rollup = rollup.where(
        (F.col("headcount") > 0) | (F.col("level") == "total")
    )
    return filtered_rollup.select(
        "level", "location", "department", "headcount", "payroll", "avg_salary"
    )


def top_earners(employees: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the highest-paid employees per department with their `salary_rank`, including ties."""
    first_records = get_first_records(employees, "name", "salary")
    return fill_null(
        top_n_per_group(first_records, "department", "salary", top_n, "salary_rank"),
        EMPLOYEE_DEFAULTS,
    )


def find_salary_outliers(employees: DataFrame, min_group_size: int = 10) -> DataFrame:
    """Find salaries more than 1.5 interquartile ranges (IQR) outside their department's exact quartiles."""
    salaries = get_first_records(employees, "salary").dropna(
        subset=["department", "salary"]
    )
    salaries = materialize(salaries, "salaries")
    quartiles = exact_quantiles(
        salaries, "department", "salary", q1=Fraction(1, 4), q3=Fraction(3, 4)
    )
    quartiles = materialize(
        quartiles.where(F.col("n_values") >= min_group_size), "quartiles"
    )
    salary, q1, q3 = (
        F.col(name).cast("decimal(20,0)") for name in ("salary", "q1", "q3")
    )
    iqr_margin = (q3 - q1) * F.expr("1.5BD")
    outlier_side = F.when(salary < q1 - iqr_margin, "low").when(
        salary > q3 + iqr_margin, "high"
    )
    classified = skew_aware_join(
        salaries, quartiles, "department", how="inner"
    ).withColumn("side", outlier_side)
    return classified.dropna(subset="side").drop("n_values")


def salary_quantiles(employees: DataFrame) -> DataFrame:
    """Return the non-null salary count and approximate p10, p50 and p90 salaries per department.

    Each estimate is an actual input salary, since a KLL sketch stores 64-bit values exactly.
    """
    salaries = get_first_records(employees, "salary").dropna(subset="salary")
    sketches = salaries.groupBy("department").agg(
        F.count("*").alias("n_salaries"),
        F.kll_sketch_agg_bigint("salary", SKETCH_SIZE).alias("sketch"),
    )
    estimates = (
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).alias(name)
        for name, q in PAY_QUANTILES.items()
    )
    return sketches.select("department", "n_salaries", *estimates)
