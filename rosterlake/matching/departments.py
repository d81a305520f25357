"""Fuzzy matching and alias resolution for department names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.text import normalize_key
from rosterlake.operators.components import connected_components_by_key
from rosterlake.operators.dedup import keep_last
from rosterlake.operators.edit_distance import find_nearest_matches
from rosterlake.operators.joins import with_group_aggregates
from rosterlake.plans.feeds import FEED_ORDER
from rosterlake.storage.scratch import materialize


def suggest_spellings(
    employees: DataFrame, departments: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return each unmatched name, its `n_records`, and the nearest known name within `max_distance`, if any."""
    employee_depts = employees.select(
        normalize_key("department").alias("department"), F.lit(False).alias("is_known")
    )
    reference_depts = departments.select(normalize_key("dept_name"), F.lit(True))
    names = (
        employee_depts.union(reference_depts)
        .groupBy("department")
        .agg(
            F.count_if(~F.col("is_known")).alias("n_records"),
            F.bool_or("is_known").alias("is_known"),
        )
    )
    names = materialize(names.where(F.col("department") != ""), "names")
    unmatched = names.where(~F.col("is_known")).drop("is_known")
    known = names.where("is_known").select("department")
    nearest = find_nearest_matches(unmatched.select("department"), known, max_distance)
    return unmatched.join(
        nearest.toDF("department", "suggestion", "distance"), "department", "left"
    )


def group_aliases(departments: DataFrame) -> DataFrame:
    """Map each department name to its alias group's current name, current id and name count.

    Names that ever shared an id are grouped transitively. The group's latest record determines
    its current name and id.
    """
    records = departments.where(F.col("dept_name") != "").select(
        normalize_key("dept_name").alias("node"), "dept_id", FEED_ORDER
    )
    names = keep_last(records, ["node"], FEED_ORDER).join(
        connected_components_by_key(records, "node", "dept_id"), "node", "left"
    )
    groups = with_group_aggregates(
        materialize(
            names.withColumn("component", F.coalesce("component", "node")), "names"
        ),
        "component",
        current_name=F.max_by("node", FEED_ORDER),
        current_dept_id=F.max_by("dept_id", FEED_ORDER),
        n_names=F.count("*"),
    )
    return groups.select(
        F.col("node").alias("dept_key"), "current_name", "current_dept_id", "n_names"
    )
