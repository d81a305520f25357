"""Record-level lineage for the typed refresh, so data producers can trace their raw records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.text import normalize_key
from rosterlake.operators.joins import skew_aware_join, with_group_aggregates
from rosterlake.plans.typed import clean_employees
from rosterlake.schemas import EMPLOYEE_SCHEMA
from rosterlake.sources.csv_files import typed_fields
from rosterlake.sources.origin import FILE_ORDER
from rosterlake.storage.scratch import materialize
from rosterlake.warehouse.table import TableDefinition


def trace_record_outcomes(
    records: DataFrame, departments: DataFrame, table: TableDefinition
) -> DataFrame:
    """Return the origin, `emp_id`, `outcome` and output row counts of each `parse_csv_records` row.

    `outcome` is `duplicate`, `too_wide` (published, but all its rows exceed the table's column limits),
    `unmatched` (loaded without department data) or `loaded`. `kept` is the origin of the id's first
    record. `n_published` and `n_loaded` sum to the refresh's row counts; the refresh itself is not run.
    """
    cleaned = clean_employees(
        records.select(FILE_ORDER, *typed_fields(EMPLOYEE_SCHEMA))
    )
    # Wrap the id in a struct so that null ids compare equal and form one group.
    group_key = F.struct("emp_id").alias("id")
    fits_table = table.too_wide_column(cleaned).isNull().alias("fits")
    parsed = materialize(
        cleaned.select(FILE_ORDER, group_key, "department", fits_table), "records"
    )

    normalized_departments = departments.withColumn(
        "dept_name", normalize_key("dept_name")
    )
    department_counts = normalized_departments.groupBy("dept_name").agg(
        F.count("*").alias("n_matches"),
        F.count_if(table.too_wide_column(normalized_departments).isNull()).alias(
            "n_fitting"
        ),
    )
    joined = skew_aware_join(
        with_group_aggregates(parsed, "id", kept=F.min(FILE_ORDER)),
        department_counts,
        "department",
        "dept_name",
    )

    is_first_record = F.col(FILE_ORDER) == F.col("kept")
    n_published = F.when(is_first_record, F.coalesce("n_matches", F.lit(1))).otherwise(
        0
    )
    n_loaded = F.when(
        is_first_record & F.col("fits"), F.coalesce("n_fitting", F.lit(1))
    ).otherwise(0)
    outcome = (
        F.when(~is_first_record, "duplicate")
        .when(n_loaded == 0, "too_wide")
        .when(F.isnull("n_matches"), "unmatched")
        .otherwise("loaded")
    )
    lineage = joined.withColumns(
        {"outcome": outcome, "n_published": n_published, "n_loaded": n_loaded}
    )
    return lineage.select(
        f"{FILE_ORDER}.*", "id.emp_id", "outcome", "kept", "n_published", "n_loaded"
    )
