"""Versioned Parquet tables with atomic commits.

A change is written to a new folder under `data/` and becomes visible only once a marker under
`commits/` references it. A failed write therefore leaves the table unchanged, and a new version
can be computed from the current one. Concurrent writers are not supported.
"""

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from rosterlake.operators.frames import create_local_dataframe
from rosterlake.sinks.parquet import WriteResult, write_dataset
from rosterlake.storage.folders import Folder

REPLACE, APPEND = "replace", "append"


class Commit(NamedTuple):
    version: int
    mode: str
    folder: str


class VersionedTable:
    """A table made up of its latest replace commit and all subsequent appends."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root
        self.schema = schema
        self._markers = Folder(spark, f"{root}/commits")
        self._last_written: int | None = None

    def version(self) -> int | None:
        """Return the latest committed version, or None if there are no commits."""
        commits = self._commits()
        return commits[-1].version if commits else None

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        commits = self._commits()
        folders = [
            self._data(commit.folder)
            for commit in commits[_find_last_replace_index(commits) :]
        ]
        if not folders:
            return create_local_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def replace(self, df: DataFrame, version: int | None = None) -> int:
        """Overwrite the table with `df` and return the number of rows written."""
        return self.commit(self.stage(df), REPLACE, version)

    def append(self, df: DataFrame, version: int | None = None) -> int:
        """Append `df` to the table and return the number of rows written."""
        return self.commit(self.stage(df), APPEND, version)

    def stage(self, df: DataFrame, **metrics: Column) -> WriteResult:
        """Write `df` to a new data folder without committing it."""
        return write_dataset(df, self.new_folder(), schema=self.schema, **metrics)

    def new_folder(self) -> str:
        """Return a unique folder URI for staging data."""
        return self._data(uuid.uuid4().hex)

    def commit(self, staged: WriteResult, mode: str, version: int | None = None) -> int:
        """Commit staged data as `version` (the next version by default) and return its row count."""
        # A stream supplies its own version numbers, so avoid listing the full history on every commit.
        last_version = (
            self.version()
            if version is None or self._last_written is None
            else self._last_written
        )
        next_version = 0 if last_version is None else last_version + 1
        version = next_version if version is None else version
        if version < next_version:
            raise ValueError(f"{self.root} is already at version {last_version}")
        self._markers.add_file(f"{version:012d}-{mode}-{staged.uri.rpartition('/')[2]}")
        self._last_written = version
        return staged.n_rows

    def superseded_folders(self) -> list[str]:
        """List the data folders used only by older versions, for a retention policy to expire."""
        commits = self._commits()
        return [
            self._data(commit.folder)
            for commit in commits[: _find_last_replace_index(commits)]
        ]

    def _commits(self) -> list[Commit]:
        markers = (name.split("-") for name in self._markers.names())
        return [Commit(int(version), mode, folder) for version, mode, folder in markers]

    def _data(self, folder: str) -> str:
        return f"{self.root}/data/{folder}"


def _find_last_replace_index(commits: list[Commit]) -> int:
    return max(
        (index for index, commit in enumerate(commits) if commit.mode == REPLACE),
        default=0,
    )
