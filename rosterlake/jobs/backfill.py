"""Backfill a range of load dates into daily partitions that can be overwritten independently."""

import logging
from datetime import date, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.operators.dedup import deduplicate_keep_first
from rosterlake.plans.feeds import FEED_ORDER, get_current_departments, load_date
from rosterlake.plans.typed import join_current_department
from rosterlake.schemas import CLOCK, EMPLOYEE_SCHEMA
from rosterlake.sinks.parquet import WriteResult, overwrite_partitions

log = logging.getLogger(__name__)


def get_load_date_range(employees: DataFrame) -> tuple[date | None, date | None]:
    """Return the earliest and latest load dates, or `(None, None)` for an empty feed."""
    return tuple(employees.agg(F.min(load_date()), F.max(load_date())).first())


def backfill_days(
    employees: DataFrame,
    departments: DataFrame,
    uri: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> WriteResult:
    """Overwrite the `load_date` partition of each day with records from `first_day` to `last_day`, inclusive.

    Ids are deduplicated within each day. The whole range runs as one Spark job, and other partitions are
    left unchanged. An omitted bound leaves the range open on that side.
    """
    landed_at = F.col("landed_at")
    if first_day is not None:
        employees = employees.where(
            landed_at >= F.lit(f"{first_day} {time.min}").cast(CLOCK)
        )
    if last_day is not None:
        employees = employees.where(
            landed_at <= F.lit(f"{last_day} {time.max}").cast(CLOCK)
        )
    records = employees.select(load_date(), FEED_ORDER, *EMPLOYEE_SCHEMA.names)
    deduplicated = deduplicate_keep_first(
        records, ["load_date", "emp_id"], FEED_ORDER
    ).drop(FEED_ORDER)
    enriched = join_current_department(
        deduplicated, get_current_departments(departments)
    )
    result = overwrite_partitions(enriched, uri, "load_date")
    log.info(
        "wrote %d rows for the days from %s to %s", result.n_rows, first_day, last_day
    )
    return result
