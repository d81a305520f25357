"""The warehouse table interface used by the load jobs."""

import re
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterlake.functions.text import exceeds_length
from rosterlake.sinks.parquet import WriteResult, write_dataset
from rosterlake.storage.scratch import create_scratch_folder

# Boolean column that flags the staged rows to load into the table.
ACCEPTED = "accepted"


@dataclass(frozen=True)
class TableDefinition:
    """Defines a table with nullable columns and no keys; `widths` sets the maximum lengths of string columns."""

    name: str
    schema: StructType
    widths: Mapping[str, int]

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z]\w*\.[A-Za-z]\w*", self.name, re.ASCII):
            raise ValueError(f"expected a plain database.table name, got {self.name!r}")

    @property
    def database(self) -> str:
        """The database part of the qualified table name."""
        return self.name.partition(".")[0]

    def too_wide_column(self, df: DataFrame) -> Column:
        """Return an expression naming each row's first string column over its length limit, or null if none."""
        string_columns = (
            name
            for name, dtype in df.dtypes
            if dtype == "string" and name in self.widths
        )
        violations = (
            F.when(exceeds_length(name, self.widths[name]), name)
            for name in string_columns
        )
        return F.coalesce(*violations, F.lit(None).cast("string"))

    def refuse_too_wide(self, n_rows: int) -> None:
        """Raise `ValueError` if any rows were flagged by `too_wide_column`."""
        if n_rows:
            raise ValueError(f"{n_rows} rows are too wide for {self.name}")


class WarehouseTable(ABC):
    """A table whose writes are atomic and return the number of rows written.

    Columns are matched by name, and missing columns are filled with nulls. A string that exceeds its
    column's length limit fails the write; it is never truncated.
    """

    definition: TableDefinition

    @abstractmethod
    def ensure(self) -> None:
        """Create the database and table if they do not exist, leaving existing ones unchanged."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return all rows."""

    @abstractmethod
    def append(self, df: DataFrame) -> int:
        """Append `df`, keeping the existing rows."""

    @abstractmethod
    def replace(self, df: DataFrame) -> int:
        """Overwrite all rows with `df`, preserving the table definition."""

    @abstractmethod
    def merge(self, df: DataFrame, key: str) -> int:
        """Upsert `df`, replacing all existing rows that match on a non-null `key`."""

    def restore(self, snapshot: DataFrame) -> int:
        """Overwrite the table with rows previously read from it, such as an earlier `snapshot`."""
        return self.replace(snapshot)

    def stage(self, df: DataFrame, **metrics: Column) -> WriteResult:
        """Materialize `df` partitioned by `ACCEPTED` to avoid recomputing it. Does not modify the table."""
        folder = self._staging_folder(df.sparkSession)
        return write_dataset(
            df,
            folder,
            partition_by=ACCEPTED,
            n_accepted=F.count_if(ACCEPTED),
            **metrics,
        )

    def replace_with_staged(self, staged: WriteResult) -> int:
        """Overwrite the table with the accepted rows from `stage`, which must satisfy its types and length limits."""
        return self.replace(staged.read().where(F.col(ACCEPTED)))

    def _staging_folder(self, spark: SparkSession) -> str:
        return create_scratch_folder(spark, "staged-rows")
