"""Anomaly detection that flags files for quarantine when they deviate from their sender's baseline.

Each file is summarized by a few size, timing and content features. A sender's baseline is the median
and interquartile range (IQR) of each feature, both of which are robust to the anomalous files.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.times import parse_iso_date
from rosterlake.operators.joins import with_group_aggregates
from rosterlake.operators.windows import SlicedWindow, last_preceding_value
from rosterlake.schemas import EMPLOYEE_SCHEMA
from rosterlake.sources.csv_files import parse_dropped_csv_files, typed_fields
from rosterlake.storage.scratch import write_scratch

# A file is flagged if the robust z-score of any feature exceeds this threshold.
ANOMALY_THRESHOLD = 4.0
# Senders with fewer files fall back to the global baseline.
MIN_SENDER_FILES = 8
IQR_PER_STANDARD_DEVIATION = 1.349

# Minimum scale per feature, so that minor variation from a very consistent sender is not flagged.
LOG_FEATURES = {"size": 0.25, "pause": 0.75, "line_length": 0.25, "pay": 0.25}
RATIO_FEATURES = dict.fromkeys(
    [
        "no_id",
        "no_name",
        "no_department",
        "no_salary",
        "no_date",
        "ragged",
        "repeated_ids",
    ],
    0.05,
)
FEATURES = LOG_FEATURES | RATIO_FEATURES | {"other_header": 0.1}


def detect_anomalous_files(
    files: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return one row per incoming CSV file with its anomaly `score`, `held` flag and `reasons`.

    A file without records is always flagged, since a full refresh from it would empty the warehouse.
    """
    quartiles = {
        name: F.percentile_approx(name, [0.25, 0.5, 0.75]) for name in FEATURES
    }
    features = write_scratch(_build_features(files), "file-features", **quartiles)
    with_baselines = with_group_aggregates(
        features.read().withColumn("sender", F.struct("source_system")),
        "sender",
        **{
            f"usual_{name}": F.when(F.count(name) >= MIN_SENDER_FILES, baseline)
            for name, baseline in quartiles.items()
        },
    )
    scored = with_baselines.withColumns(
        {name: _robust_z_score(name, features.metrics[name]) for name in FEATURES}
    )
    reasons = F.concat_ws(
        ",",
        F.when(F.col("n_records") == 0, "no_records"),
        *(F.when(F.col(name) > threshold, name) for name in FEATURES),
    )
    return scored.select(
        "file_id",
        "source_system",
        "dropped_at",
        "size_bytes",
        "n_records",
        F.bround(F.greatest(*FEATURES), 2).alias("score"),
        reasons.alias("reasons"),
    ).withColumn("held", F.col("reasons") != "")


def _build_features(files: DataFrame) -> DataFrame:
    arrivals = files.select("file_id", "source_system", "dropped_at")
    with_previous = SlicedWindow(
        arrivals, "source_system", ["dropped_at", "file_id"]
    ).apply(arrivals, previous=last_preceding_value(F.col("dropped_at")))
    gap_hours = (F.col("dropped_at") - F.col("previous")).cast("long") / 3600
    features = with_previous.join(_build_content_features(files), "file_id")
    return features.withColumns(
        {"size": F.log1p("size_bytes"), "pause": F.log1p(gap_hours)}
    )


def _build_content_features(files: DataFrame) -> DataFrame:
    records = parse_dropped_csv_files(files).select("*", *typed_fields(EMPLOYEE_SCHEMA))
    quality_issues = {
        "no_id": F.col("emp_id").isNull(),
        "no_name": F.col("name").isNull(),
        "no_department": F.col("department").isNull(),
        "no_salary": F.col("salary").isNull(),
        "no_date": parse_iso_date(F.col("joining_date")).isNull(),
        "ragged": F.size("fields") != F.size("header"),
        "other_header": F.col("header") != F.lit(EMPLOYEE_SCHEMA.names),
    }
    content_stats = records.groupBy("file_id").agg(
        F.count("*").alias("n_records"),
        F.avg(F.ln(F.length("line"))).alias("line_length"),
        F.avg(F.when(F.col("salary") > 0, F.ln("salary"))).alias("pay"),
        (1 - F.try_divide(F.approx_count_distinct("emp_id"), F.count("emp_id"))).alias(
            "repeated_ids"
        ),
        *(
            F.avg(has_issue.cast("double")).alias(name)
            for name, has_issue in quality_issues.items()
        ),
    )
    sizes = files.select(
        "file_id", F.octet_length("content").cast("long").alias("size_bytes")
    )
    return sizes.join(content_stats, "file_id", "left").fillna({"n_records": 0})


def _robust_z_score(name: str, global_quartiles: list[float] | None) -> Column:
    """Return a feature's absolute robust z-score, widening the scale for averages over few records."""
    quartiles = F.coalesce(
        f"usual_{name}", F.lit(global_quartiles).cast("array<double>")
    )
    scale = F.greatest(
        (quartiles[2] - quartiles[0]) / IQR_PER_STANDARD_DEVIATION,
        F.lit(FEATURES[name]),
    )
    if name in (*RATIO_FEATURES, "line_length", "pay"):
        scale = F.hypot(scale, 0.4 / F.sqrt(F.greatest("n_records", F.lit(1))))
    return F.abs(F.col(name) - quartiles[1]) / scale
