"""Salary estimation from department, location and joining year.

Log salary is modeled as a department level plus a joining-year effect. Both are fitted with medians
for robustness to outliers such as monthly figures and amounts in cents. Log salaries are quantized
to steps of about one percent, which keeps the medians exact, deterministic and memory-efficient.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.times import find_date
from rosterlake.operators.joins import skew_aware_join, with_group_aggregates
from rosterlake.plans.feeds import get_current_departments, get_first_records
from rosterlake.storage.scratch import materialize, write_scratch

log = logging.getLogger(__name__)

TRAIN, TEST, IMPUTE = "train", "test", "impute"
HOLD_OUT_EVERY = 5
STEPS_PER_LOG = 100
# Prior weights (pseudo-counts) that shrink a year effect toward zero and a department's level toward
# its location's median.
YEAR_PRIOR_WEIGHT = 3.0
DEPARTMENT_PRIOR_WEIGHT = 0.2


@dataclass(frozen=True)
class SalaryEstimates:
    """Predictions and median absolute errors on the held-out rows (None if there are none)."""

    rows: DataFrame
    test_error: float | None
    baseline_error: float | None


def estimate_salaries(employees: DataFrame, departments: DataFrame) -> SalaryEstimates:
    """Predict a salary for the first record of every non-null id.

    `subset` is `impute` where there is no positive salary. Of the rest, every fifth id is held out
    as `test`, and the model is fitted on `train` rows only. The baseline predicts the training median.
    """
    is_train, is_test = (F.col("subset") == name for name in (TRAIN, TEST))
    features = write_scratch(
        _build_features(employees),
        "people",
        overall=F.median(F.when(is_train, F.col("level"))),
    )
    global_median = features.metrics["overall"] or 0.0
    train = features.read().where(is_train)
    year_effects = materialize(_fit_year_effects(train), "year-effects")
    levels = materialize(
        _fit_department_levels(train, year_effects, departments, global_median),
        "department-levels",
    )

    enriched = skew_aware_join(
        skew_aware_join(features.read(), year_effects, "year"), levels, "department"
    )
    level = F.coalesce("department_level", F.lit(global_median)) + F.zeroifnull(
        "year_effect"
    )

    def median_absolute_error(prediction: Column) -> Column:
        return F.percentile_approx(
            F.when(is_test, F.abs(prediction - F.col("salary"))), 0.5
        )

    predictions = write_scratch(
        enriched.select(
            "emp_id",
            "subset",
            "salary",
            _level_to_salary(level).alias("predicted_salary"),
        ),
        "salary-estimates",
        model=median_absolute_error(F.col("predicted_salary")),
        baseline=median_absolute_error(_level_to_salary(F.lit(global_median))),
    )
    errors = predictions.metrics["model"], predictions.metrics["baseline"]
    log.info("median absolute salary error on held-out ids: %s, baseline %s", *errors)
    return SalaryEstimates(predictions.read(), *errors)


def _level_to_salary(level: Column) -> Column:
    return F.exp(level / STEPS_PER_LOG)


def _build_features(employees: DataFrame) -> DataFrame:
    has_salary = F.zeroifnull("salary") > 0
    subset = (
        F.when(~has_salary, IMPUTE)
        .when(F.col("emp_id") % HOLD_OUT_EVERY == 0, TEST)
        .otherwise(TRAIN)
    )
    return get_first_records(
        employees.dropna(subset="emp_id"), "salary", "joining_date"
    ).select(
        "emp_id",
        subset.alias("subset"),
        "salary",
        "department",
        F.year(find_date(F.col("joining_date"))).alias("year"),
        F.when(has_salary, F.rint(F.ln("salary") * STEPS_PER_LOG)).alias("level"),
    )


def _fit_year_effects(train: DataFrame) -> DataFrame:
    """Estimate each joining year's effect as its median residual from department medians, shrunk toward zero."""
    with_medians = with_group_aggregates(train, "department", usual=F.median("level"))
    residual = F.median(F.col("level") - F.col("usual"))
    n = F.count("usual")
    return with_medians.groupBy("year").agg(
        F.rint(residual * n / (n + YEAR_PRIOR_WEIGHT)).alias("year_effect")
    )


def _fit_department_levels(
    train: DataFrame,
    year_effects: DataFrame,
    departments: DataFrame,
    global_median: float,
) -> DataFrame:
    """Estimate department levels net of year effects, shrinking sparse ones toward their location's median."""
    observed = (
        skew_aware_join(train, year_effects, "year")
        .groupBy("department")
        .agg(
            F.median(F.col("level") - F.zeroifnull("year_effect")).alias("own"),
            F.count("*").alias("n"),
        )
    )
    locations = get_current_departments(departments).select(
        F.col("dept_name").alias("department"), "location"
    )
    with_locations = materialize(
        observed.join(locations, "department", "full"), "observed-levels"
    )
    prior = F.coalesce("local", F.lit(global_median)) * DEPARTMENT_PRIOR_WEIGHT
    n = F.zeroifnull("n")
    level = (F.zeroifnull("own") * n + prior) / (n + DEPARTMENT_PRIOR_WEIGHT)
    with_medians = with_group_aggregates(
        with_locations, "location", local=F.median("own")
    )
    return with_medians.select("department", level.alias("department_level"))
