"""Source tables: two record feeds, two file drop tables, a manifest and a snapshot."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rosterlake.schemas import (
    CLOCK,
    DEPARTMENT_SCHEMA,
    EMPLOYEE_SCHEMA,
    LONG,
    TEXT,
    WAREHOUSE,
    build_schema,
)
from rosterlake.sources.arrivals import MAX_BATCH_BYTES, create_file_stream_reader

# `row_seq` is a unique sequence number that defines the order of records within a feed.
EMPLOYEE_FEED_SCHEMA = build_schema(
    build_schema(row_seq=LONG),
    EMPLOYEE_SCHEMA,
    source_system=TEXT,
    exported_at=CLOCK,
    landed_at=CLOCK,
)
DEPARTMENT_FEED_SCHEMA = build_schema(
    build_schema(row_seq=LONG), DEPARTMENT_SCHEMA, exported_at=CLOCK
)
FILE_DROP_SCHEMA = build_schema(
    file_id=LONG, source_system=TEXT, dropped_at=CLOCK, content=TEXT
)
MANIFEST_ENTRY_SCHEMA = build_schema(
    entry_id=LONG, file_id=LONG, raw_key=TEXT, due_at=CLOCK
)


@dataclass(frozen=True)
class SourceTables:
    """Reader for the tables stored as `<name>.parquet` in one folder, using their declared schemas.

    A table is a file or a folder of files. With `streaming`, files added later are picked up too, at
    most `batch_bytes` per micro-batch.
    """

    spark: SparkSession
    folder: str
    streaming: bool = False
    batch_bytes: int | None = MAX_BATCH_BYTES

    @property
    def employees(self) -> DataFrame:
        """One row per delivered employee record."""
        return self._read("employees", EMPLOYEE_FEED_SCHEMA)

    @property
    def departments(self) -> DataFrame:
        """One row per delivered department record."""
        return self._read("departments", DEPARTMENT_FEED_SCHEMA)

    @property
    def employee_files(self) -> DataFrame:
        """One row per delivered CSV file."""
        return self._read("employee_files", FILE_DROP_SCHEMA)

    @property
    def department_files(self) -> DataFrame:
        """One row per delivered JSON file."""
        return self._read("department_files", FILE_DROP_SCHEMA)

    @property
    def dropped_files(self) -> DataFrame:
        """One row per delivered CSV or JSON file."""
        return self.employee_files.unionByName(self.department_files)

    @property
    def upload_manifest(self) -> DataFrame:
        """One row per request to copy a file to an object key in the raw zone."""
        return self._read("upload_manifest", MANIFEST_ENTRY_SCHEMA)

    @property
    def warehouse_employees(self) -> DataFrame:
        """Snapshot of the warehouse table after previous loads."""
        return self._read("warehouse_employees", WAREHOUSE)

    def path(self, name: str) -> str:
        """Return the storage path of a table."""
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: StructType) -> DataFrame:
        static_df = self.spark.read.schema(schema).parquet(self.path(name))
        if not self.streaming:
            return static_df
        # Spark can stream a single file only through a glob pattern. A glob may match nothing, so
        # rely on the batch read above to report a missing table.
        return create_file_stream_reader(
            self.spark, static_df.schema, self.batch_bytes
        ).parquet(self.path(f"{{{name}}}"))
