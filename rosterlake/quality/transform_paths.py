"""Record-level comparison of the typed and lookup transforms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.numbers import parse_padded_integer
from rosterlake.functions.text import empty_to_null, normalize_key
from rosterlake.operators.clean import fill_blank
from rosterlake.operators.dedup import deduplicate_keep_first
from rosterlake.operators.joins import skew_aware_join
from rosterlake.plans.lookup import BLANK_DEFAULTS
from rosterlake.schemas import EMPLOYEE_SCHEMA
from rosterlake.sources.csv_files import field_by_name, typed_fields
from rosterlake.sources.origin import FILE_ORDER


def find_transform_differences(records: DataFrame, departments: DataFrame) -> DataFrame:
    """Return the origin of each `parse_csv_records` row that the two transforms handle differently.

    `difference` is the first that applies: `only_typed` or `only_lookup` (only that transform keeps
    the record), `salary_rejected`, `salary`, `text` (name or department), or `multiplied` (the typed
    join would fan out the record).
    """
    # Emit each record twice, once per transform's parsed id, so both deduplications share one shuffle.
    dedup_keys = F.array(
        F.struct(
            F.lit("only_typed").alias("if_alone"),
            F.col("emp_id").cast("string").alias("id"),
        ),
        F.struct(
            F.lit("only_lookup").alias("if_alone"), F.col("lookup_emp_id").alias("id")
        ),
    )
    candidates = _parse_by_position_and_header(records).select(
        F.inline(dedup_keys), FILE_ORDER, "values_differ", "department"
    )
    deduplicated = deduplicate_keep_first(candidates, ["if_alone", "id"], FILE_ORDER)
    retained_records = deduplicated.groupBy(
        FILE_ORDER, "values_differ", "department"
    ).agg(F.when(F.count("*") == 1, F.max("if_alone")).alias("alone"))

    department_counts = departments.groupBy(
        normalize_key("dept_name").alias("department")
    ).count()
    duplicate_departments = department_counts.where("count > 1").select(
        "department", F.lit("multiplied").alias("repeated")
    )
    difference = F.coalesce("alone", "values_differ", "repeated").alias("difference")
    classified = skew_aware_join(
        retained_records, duplicate_departments, "department"
    ).select(f"{FILE_ORDER}.*", difference)
    return classified.dropna(subset="difference")


def _parse_by_position_and_header(records: DataFrame) -> DataFrame:
    lookup_cols = (
        field_by_name(name).alias(f"lookup_{name}") for name in EMPLOYEE_SCHEMA.names
    )
    parsed = records.select(FILE_ORDER, *typed_fields(EMPLOYEE_SCHEMA), *lookup_cols)
    lookup_defaults = {
        f"lookup_{name}": default for name, default in BLANK_DEFAULTS.items()
    }
    filled = fill_blank(parsed, BLANK_DEFAULTS | lookup_defaults).withColumns(
        {
            "department": normalize_key("department"),
            "lookup_department": normalize_key("lookup_department"),
            "lookup_salary": parse_padded_integer(F.col("lookup_salary")),
        }
    )
    text_differs = (F.col("name") != F.col("lookup_name")) | (
        F.col("department") != F.col("lookup_department")
    )
    values_differ = (
        F.when(F.col("lookup_salary").isNull(), "salary_rejected")
        .when(F.col("salary") != F.col("lookup_salary"), "salary")
        .when(text_differs, "text")
    )
    return filled.withColumns(
        {
            "values_differ": values_differ,
            "department": empty_to_null(F.col("department")),
        }
    )
