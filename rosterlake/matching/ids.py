"""Record linkage for employee ids that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.operators.components import connected_components_by_key
from rosterlake.operators.joins import with_group_aggregates
from rosterlake.plans.feeds import has_valid_id, normalized_name


def link_employee_ids(employees: DataFrame) -> DataFrame:
    """Map each valid employee id to that person's lowest id (`person_id`) and id count.

    Ids that share a name and a joining date are linked transitively as one person.
    """
    records = employees.where(has_valid_id())
    matchable = records.where(
        normalized_name().isNotNull() & (F.col("joining_date") != "")
    )
    match_keys = matchable.select(
        "emp_id", F.struct(normalized_name(), "joining_date").alias("identity")
    )
    linked = with_group_aggregates(
        connected_components_by_key(match_keys, "emp_id", "identity"),
        "component",
        person_id=F.min("node"),
        n_ids=F.count("*"),
    )
    ids = records.select("emp_id").distinct()
    return ids.join(linked, F.col("emp_id") == F.col("node"), "left").select(
        "emp_id",
        F.coalesce("person_id", "emp_id").alias("person_id"),
        F.coalesce("n_ids", F.lit(1)).alias("n_ids"),
    )
