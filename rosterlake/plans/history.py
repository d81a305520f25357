"""Point-in-time history: employee versions (SCD Type 2) and as-of joins to department data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.text import normalize_key
from rosterlake.operators.dedup import keep_last
from rosterlake.operators.windows import (
    SlicedWindow,
    last_preceding_value,
    next_value,
    sum_preceding,
)
from rosterlake.plans.feeds import (
    EMPLOYEE_VALUE_COLUMNS,
    FEED_ORDER,
    with_department_key,
)


def employee_versions(employees: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each id, with `version_no`, `valid_from` and `valid_to`.

    Records are ordered by export time, so late arrivals are sequenced correctly. For equal export times,
    the last record in the feed is kept. Records without an id or export time are dropped.
    """
    valid_records = employees.dropna(subset=["emp_id", "exported_at"])
    employee_window = SlicedWindow(valid_records, "emp_id", ["exported_at"])
    states = with_department_key(valid_records).select(
        "emp_id",
        "exported_at",
        FEED_ORDER,
        F.struct(*EMPLOYEE_VALUE_COLUMNS).alias("state"),
    )
    states = employee_window.sliced(
        keep_last(states, ["emp_id", "exported_at"], FEED_ORDER)
    )
    with_previous = employee_window.apply(
        states, previous=last_preceding_value(F.col("state"))
    )
    changes = with_previous.where(~F.col("state").eqNullSafe(F.col("previous"))).drop(
        "previous"
    )
    versions = employee_window.apply(
        changes,
        n_earlier=sum_preceding(F.lit(1)),
        valid_to=next_value(F.col("exported_at")),
    )
    return versions.select(
        "emp_id",
        (F.col("n_earlier") + 1).cast("int").alias("version_no"),
        "state.*",
        F.col("exported_at").alias("valid_from"),
        "valid_to",
    )


def join_departments_as_of_export(
    employees: DataFrame, departments: DataFrame
) -> DataFrame:
    """Join each employee record to its department's latest record as of the employee's export time.

    Both feeds are unioned into one timeline per department name, and the last department record is
    forward-filled. Unlike a range join, this never pairs a record with every version of its
    department.
    """
    employee_records = employees.select(
        normalize_key("department").alias("department"),
        "exported_at",
        F.lit(True).alias("is_employee"),
        FEED_ORDER,
        "emp_id",
    )
    department_values = F.struct(
        F.col(FEED_ORDER).alias("dept_row_seq"), "dept_id", "location", "budget"
    )
    revisions = departments.dropna(subset=["dept_name", "exported_at"]).select(
        normalize_key("dept_name").alias("department"),
        "exported_at",
        F.lit(False).alias("is_employee"),
        FEED_ORDER,
        department_values.alias("revision"),
    )
    # Records with a null export time sort before all revisions; on equal export times, revisions sort first.
    timeline = employee_records.unionByName(revisions, allowMissingColumns=True)
    department_window = SlicedWindow(
        timeline, "department", ["exported_at", "is_employee", FEED_ORDER]
    )
    enriched = department_window.apply(
        timeline, held=last_preceding_value(F.col("revision"))
    ).where("is_employee")
    return enriched.select(FEED_ORDER, "emp_id", "exported_at", "department", "held.*")
