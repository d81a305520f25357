"""Screen incoming files before processing: detect anomalous CSV files and profile JSON fields."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.jobs.landing import build_object_key, land
from rosterlake.models.unusual_files import ANOMALY_THRESHOLD, detect_anomalous_files
from rosterlake.quality.files import profile_json_fields
from rosterlake.sinks.parquet import WriteResult, write_dataset, write_small_dataset
from rosterlake.sources.json_files import (
    parse_json_records,
    parse_json_arrays,
    scan_json_files,
)
from rosterlake.sources.origin import FILE_KEY, scan_whole_files
from rosterlake.storage.lake import (
    DEPARTMENTS,
    EMPLOYEES,
    INTERMEDIATE,
    RAW,
    REJECTED,
    DataLake,
)

log = logging.getLogger(__name__)


def screen_and_land_files(
    files: DataFrame, lake: DataLake, threshold: float = ANOMALY_THRESHOLD
) -> WriteResult:
    """Land the CSV files that are not anomalous for their sender, and store every file's screening result.

    Anomalous files are quarantined in the rejected zone. No refresh reads them until they are moved manually.
    """
    result = write_dataset(
        detect_anomalous_files(files, threshold),
        lake.path(INTERMEDIATE, "file_verdicts"),
        n_held=F.count_if("held"),
    )
    flagged = files.join(
        result.read().where("held").select("file_id", "held"), "file_id", "left"
    )
    object_key = F.when(F.col("held"), build_object_key(EMPLOYEES, REJECTED)).otherwise(
        build_object_key(EMPLOYEES)
    )
    land(flagged.select(object_key.alias("object_key"), "content"), lake)
    if n_quarantined := result.metrics["n_held"]:
        log.warning(
            "held back %d of %d files in %s",
            n_quarantined,
            result.n_rows,
            lake.path(REJECTED, EMPLOYEES),
        )
    return result


def profile_department_files(spark: SparkSession, lake: DataLake) -> DataFrame:
    """Profile the JSON fields of the raw department files. Malformed files are listed in the rejected zone."""
    folder = lake.path(RAW, DEPARTMENTS)
    malformed_files = parse_json_arrays(scan_json_files(spark, folder)).where(
        F.col("records").isNull()
    )
    rejects_result = write_small_dataset(
        malformed_files.select(*FILE_KEY), lake.path(REJECTED, "broken_files")
    )
    if rejects_result.n_rows:
        log.warning(
            "skipping %d broken JSON files, listed in %s",
            rejects_result.n_rows,
            rejects_result.uri,
        )
    return profile_json_fields(parse_json_records(scan_whole_files(spark, folder)))
