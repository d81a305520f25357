"""One master record per employee, merged from two sources: the feed and file drops."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.numbers import parse_padded_integer
from rosterlake.functions.text import is_blank
from rosterlake.operators.joins import skew_aware_join
from rosterlake.plans.feeds import EMPLOYEE_VALUE_COLUMNS, FEED_ORDER, has_valid_id
from rosterlake.plans.typed import clean_employees
from rosterlake.schemas import EMPLOYEE_SCHEMA


def union_feed_and_file_records(
    feed: DataFrame, file_records: DataFrame, drop_times: DataFrame
) -> DataFrame:
    """Union feed and raw CSV records under one schema, with `arrived_at`, `from_feed` and source position.

    `drop_times` maps each `file_id` to its `dropped_at` timestamp.
    """
    feed_rows = feed.select(
        *EMPLOYEE_SCHEMA.names, F.col("landed_at").alias("arrived_at"), FEED_ORDER
    )
    integer_cols = {
        name: parse_padded_integer(F.col(name)) for name in ("emp_id", "salary")
    }
    typed = file_records.withColumns(integer_cols).select(
        *EMPLOYEE_SCHEMA.names, "file_id", "record_no"
    )
    file_rows = skew_aware_join(typed, drop_times, "file_id").withColumnRenamed(
        "dropped_at", "arrived_at"
    )
    combined = feed_rows.unionByName(file_rows, allowMissingColumns=True)
    return combined.withColumn("from_feed", F.col(FEED_ORDER).isNotNull())


def build_master_records(records: DataFrame) -> DataFrame:
    """Merge `union_feed_and_file_records` output per valid id, taking each column's latest non-blank value.

    Ties on arrival time prefer the feed, then the later record within its source. Also counts the
    records from each source, and sets `salary_conflict` when their latest salaries differ.
    """
    from_feed = F.col("from_feed")
    salary = F.col("salary")
    sort_key = F.struct("arrived_at", "from_feed", FEED_ORDER, "file_id", "record_no")

    def get_latest(name: str, condition: Column) -> Column:
        return F.max_by(name, F.when(condition, sort_key))

    latest_values = (
        get_latest(name, ~is_blank(F.col(name).cast("string"))).alias(name)
        for name in EMPLOYEE_VALUE_COLUMNS
    )
    has_conflict = get_latest("salary", salary.isNotNull() & from_feed) != get_latest(
        "salary", salary.isNotNull() & ~from_feed
    )
    merged = (
        records.where(has_valid_id())
        .groupBy("emp_id")
        .agg(
            *latest_values,
            F.count_if(from_feed).alias("n_feed_records"),
            F.count_if(~from_feed).alias("n_file_records"),
            F.coalesce(has_conflict, F.lit(False)).alias("salary_conflict"),
        )
    )
    return clean_employees(merged)
