"""Zone and dataset layout of the data lake."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Zones.
RAW = "raw"
INTERMEDIATE = "intermediate"
PROCESSED = "processed"
REJECTED = "rejected"
RUNS = "runs"
# Locations for staging a dataset before publication and archiving the version it replaces.
STAGED, SUPERSEDED = "staged", "superseded"

# Datasets shared by multiple jobs.
EMPLOYEES = "employees"
DEPARTMENTS = "departments"
EMPLOYEES_PARQUET = "employees_parquet"
EMPLOYEES_JSON = "employees_json"
EMPLOYEES_BY_DAY = "employees_by_day"
CHECKED_RECORDS = "checked_records"
INGESTED = "ingested"
SNAPSHOT = "warehouse_snapshot"


@dataclass(frozen=True)
class DataLake:
    """Datasets organized into zones under one root, which can be any URI accessible to Spark."""

    root: str

    def path(self, *parts: str) -> str:
        """Return the URI of a zone, or of a dataset in a zone."""
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def rejected_rows(self) -> str:
        """The URI for rows rejected during a warehouse load."""
        return self.path(REJECTED, "warehouse_rows")

    @property
    def rejected_updates(self) -> str:
        """The URI for department records rejected during a warehouse restatement."""
        return self.path(REJECTED, "department_updates")

    def read(
        self,
        spark: SparkSession,
        zone: str,
        dataset: str,
        file_format: str = "parquet",
        schema: StructType | None = None,
        **options: str,
    ) -> DataFrame:
        """Read a dataset in any format Spark supports, using its stored schema unless one is given."""
        return spark.read.load(self.path(zone, dataset), file_format, schema, **options)

    def write(
        self,
        df: DataFrame,
        zone: str,
        dataset: str,
        file_format: str = "parquet",
        **options: str,
    ) -> None:
        """Overwrite a dataset in any format Spark supports."""
        df.write.save(self.path(zone, dataset), file_format, "overwrite", **options)
