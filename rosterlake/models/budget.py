"""Department budget estimation from payroll."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.plans.feeds import get_current_departments, get_first_records
from rosterlake.storage.scratch import write_scratch

log = logging.getLogger(__name__)


def estimate_budgets(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Estimate the budget of each department with a positive payroll using a power-law fit.

    ln(budget) = a + b ln(payroll) is fitted by least squares on rows with a positive budget. If those
    have fewer than two distinct payrolls, the fit is undefined and all estimates are null.
    """
    payrolls = (
        get_first_records(employees, "salary")
        .where(F.col("salary") > 0)
        .groupBy(F.col("department").alias("dept_name"))
        .agg(F.sum("salary").alias("payroll"))
    )
    joined = payrolls.join(
        get_current_departments(departments).select("dept_name", "budget"), "dept_name"
    )
    train_payroll = F.when(F.col("budget") > 0, F.col("payroll"))
    x = F.ln("payroll")
    y = F.when(F.col("budget") > 0, F.ln("budget"))
    stored = write_scratch(
        joined,
        "payrolls",
        a=F.regr_intercept(y, x),
        b=F.regr_slope(y, x),
        has_line=F.min(train_payroll) < F.max(train_payroll),
    )
    intercept, slope = (
        stored.metrics[name] if stored.metrics["has_line"] else None for name in "ab"
    )
    log.info("ln(budget) = %s + %s ln(payroll)", intercept, slope)
    return stored.read().withColumn(
        "estimated_budget", F.exp(F.lit(slope) * x + F.lit(intercept))
    )
