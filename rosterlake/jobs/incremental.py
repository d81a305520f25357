"""Incremental ingestion: read only unprocessed files and insert only new employees."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from rosterlake.jobs.stages import Counts
from rosterlake.operators.dedup import deduplicate_keep_first
from rosterlake.operators.joins import skew_aware_join
from rosterlake.plans.typed import clean_employees
from rosterlake.schemas import EMPLOYEE_SCHEMA, INSTANT, LONG, TEXT, build_schema
from rosterlake.sinks.parquet import WriteResult
from rosterlake.sources.csv_files import scan_csv_typed
from rosterlake.sources.origin import FILE_ORDER
from rosterlake.storage.objects import is_visible_to_spark, list_objects
from rosterlake.storage.versioned import APPEND, VersionedTable

log = logging.getLogger(__name__)

INGESTED_EMPLOYEE_SCHEMA = build_schema(
    EMPLOYEE_SCHEMA, file_id=LONG, run_no=IntegerType()
)
PROCESSED_FILE_SCHEMA = build_schema(
    object_key=TEXT, size_bytes=LONG, modified_at=INSTANT, run_no=IntegerType()
)


class IncrementalIngest:
    """Maintains two tables under `root`: `employees` (one row per id) and `taken` (the processed-file log).

    Each run commits employees before the file log. If it fails in between, the next run reprocesses the
    same files and skips the existing ids, so no records are lost or duplicated.
    """

    def __init__(self, spark: SparkSession, raw_folder: str, root: str):
        self._spark, self._raw_folder = spark, raw_folder
        self.employees = VersionedTable(
            spark, f"{root}/employees", INGESTED_EMPLOYEE_SCHEMA
        )
        self.taken = VersionedTable(spark, f"{root}/files", PROCESSED_FILE_SCHEMA)

    def run(self) -> Counts:
        """Ingest unprocessed files and insert the first record for each new employee id."""
        run_no = (self.taken.version() or 0) + 1
        raw_files = list_objects(self._spark, self._raw_folder).where(
            is_visible_to_spark(F.col("object_key"))
        )
        new_files = self.taken.stage(
            raw_files.join(self.taken.read(), "object_key", "left_anti").withColumn(
                "run_no", F.lit(run_no)
            ),
            oldest=F.min(F.unix_seconds("modified_at")),
        )
        n_inserted = 0
        if new_files.n_rows:
            new_employees = self._unknown_employees(self._records_of(new_files))
            n_inserted = self.employees.append(
                new_employees.withColumn("run_no", F.lit(run_no))
            )
        self.taken.commit(new_files, APPEND, run_no)
        log.info(
            "run %d took %d files and added %d employees",
            run_no,
            new_files.n_rows,
            n_inserted,
        )
        return {"files_taken": new_files.n_rows, "inserted": n_inserted}

    def _records_of(self, files: WriteResult) -> DataFrame:
        # The modification time filter prunes older files from the scan; the semi join selects the exact set.
        min_modified_at = F.timestamp_seconds(F.lit(files.metrics["oldest"]))
        is_recent = F.col("_metadata.file_modification_time") >= min_modified_at
        records = scan_csv_typed(
            self._spark, self._raw_folder, EMPLOYEE_SCHEMA, only=is_recent
        )
        object_keys = files.read().select("object_key")
        return skew_aware_join(
            records, object_keys, "source_file", "object_key", "left_semi"
        )

    def _unknown_employees(self, records: DataFrame) -> DataFrame:
        projected = records.select(FILE_ORDER, "file_id", *EMPLOYEE_SCHEMA.names)
        deduplicated = deduplicate_keep_first(projected, ["emp_id"], FILE_ORDER)
        existing_ids = self.employees.read().select(F.col("emp_id").alias("known_id"))
        join_condition = F.col("emp_id").eqNullSafe(F.col("known_id"))
        return clean_employees(
            deduplicated.join(existing_ids, join_condition, "left_anti")
        )
