"""End-to-end warehouse refresh pipelines: land, transform, publish and load."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rosterlake.functions.times import to_utc
from rosterlake.jobs.landing import land
from rosterlake.jobs.load import load_json, load_parquet, load_rows
from rosterlake.jobs.publish import publish_json, publish_parquet, publish_rows
from rosterlake.jobs.stages import (
    NO_RETRY,
    RETRY_ONCE,
    Counts,
    RetryPolicy,
    RunLog,
    run_stages,
)
from rosterlake.jobs.transform import (
    enrich_raw_files,
    transform_feeds,
    transform_raw_files,
)
from rosterlake.plans.typed import STANDARD_RULES, CleaningRules
from rosterlake.schemas import PROCESSED_PARQUET_SCHEMA
from rosterlake.sinks.parquet import write_dataset
from rosterlake.storage.lake import (
    EMPLOYEES_JSON,
    EMPLOYEES_PARQUET,
    INTERMEDIATE,
    PROCESSED,
    RAW,
    RUNS,
    DataLake,
)
from rosterlake.warehouse.table import WarehouseTable


def open_run_log(
    spark: SparkSession, lake: DataLake, job_name: str, run_at: datetime
) -> RunLog:
    """Open the run log for a refresh. Rerunning a job with the same `run_at` resumes from this log."""
    return RunLog(
        spark, lake.path(RUNS, job_name, f"{to_utc(run_at):%Y%m%dT%H%M%S.%f}")
    )


def run_typed_refresh(
    drops: DataFrame,
    lake: DataLake,
    table: WarehouseTable,
    run_at: datetime,
    rules: CleaningRules = STANDARD_RULES,
    retry: RetryPolicy = NO_RETRY,
) -> Counts:
    """Land the source files in `drops`, apply the typed transform, publish Parquet and reload the table."""
    spark = drops.sparkSession
    intermediate_uri = lake.path(INTERMEDIATE, EMPLOYEES_PARQUET)
    stages = {
        "land": lambda: {"files_landed": land(drops, lake)},
        "transform": lambda: transform_raw_files(
            spark, lake.path(RAW), intermediate_uri, run_at, rules
        ),
        "publish": lambda: {
            "published": publish_parquet(spark, intermediate_uri, lake).n_rows
        },
        "load": lambda: load_parquet(
            spark, intermediate_uri, table, lake.rejected_rows
        ),
    }
    return run_stages(stages, open_run_log(spark, lake, "typed", run_at), retry)


def run_daily_refresh(
    drops: DataFrame,
    lake: DataLake,
    table: WarehouseTable,
    run_at: datetime,
    strict: bool = False,
    retry: RetryPolicy = RETRY_ONCE,
) -> Counts:
    """Land the source files in `drops`, apply the lookup transform, publish JSON and reload the table from it."""
    spark = drops.sparkSession
    intermediate_uri = lake.path(INTERMEDIATE, EMPLOYEES_JSON)
    published_uri = lake.path(PROCESSED, EMPLOYEES_JSON)
    stages = {
        "land": lambda: {"files_landed": land(drops, lake)},
        "transform": lambda: enrich_raw_files(spark, lake, run_at, strict),
        "publish": lambda: {"published": publish_json(spark, intermediate_uri, lake)},
        "load": lambda: load_json(spark, published_uri, table, lake.rejected_rows),
    }
    return run_stages(stages, open_run_log(spark, lake, "daily", run_at), retry)


@dataclass
class FeedRefresh:
    """Typed refresh pipeline for record feeds. Each stage counts its output by reading it back."""

    employees: DataFrame
    departments: DataFrame
    lake: DataLake
    table: WarehouseTable
    run_at: datetime

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that the feeds belong to."""
        return self.employees.sparkSession

    @property
    def log(self) -> RunLog:
        """The run log of this refresh's stage attempts."""
        return open_run_log(self.spark, self.lake, "feed", self.run_at)

    def run(self, retry: RetryPolicy = RETRY_ONCE) -> Counts:
        """Run all stages, or resume with the remaining ones if the last run did not complete."""
        stages = {
            "land": self.land,
            "transform": self.transform,
            "publish": lambda: self.publish(self._transformed()),
            "load": lambda: self.load(self._transformed()),
        }
        return run_stages(stages, self.log, retry)

    def land(self) -> Counts:
        """Copy both feeds to the raw zone."""
        feeds = {"employee_feed": self.employees, "department_feed": self.departments}
        results = (
            write_dataset(df, self.lake.path(RAW, name)) for name, df in feeds.items()
        )
        return {"records_landed": sum(result.read().count() for result in results)}

    def transform(self) -> Counts:
        """Transform the raw feeds into the intermediate dataset."""
        result = transform_feeds(
            self.lake.read(
                self.spark, RAW, "employee_feed", schema=self.employees.schema
            ),
            self.lake.read(
                self.spark, RAW, "department_feed", schema=self.departments.schema
            ),
            self.lake.path(INTERMEDIATE, EMPLOYEES_PARQUET),
            self.run_at,
        )
        return {"joined": result.read().count()}

    def publish(self, rows: DataFrame) -> Counts:
        """Replace the processed dataset with the transformed rows."""
        return {
            "published": publish_rows(rows, self.lake, EMPLOYEES_PARQUET).read().count()
        }

    def load(self, rows: DataFrame) -> Counts:
        """Overwrite the table with the transformed rows that pass validation."""
        load_rows(rows, self.table, self.lake.rejected_rows)
        return {"loaded": self.table.read().count()}

    def _transformed(self) -> DataFrame:
        return self.lake.read(
            self.spark, INTERMEDIATE, EMPLOYEES_PARQUET, schema=PROCESSED_PARQUET_SCHEMA
        )
