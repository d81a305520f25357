"""A warehouse table stored as Parquet in the lake, for data too large for a single database server."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.operators.clean import project_to_schema
from rosterlake.operators.joins import skew_aware_join
from rosterlake.sinks.parquet import WriteResult
from rosterlake.storage.folders import Folder
from rosterlake.storage.versioned import APPEND, REPLACE, VersionedTable
from rosterlake.warehouse.table import ACCEPTED, TableDefinition, WarehouseTable

DEFINITION_FILE = "columns.ddl"


class ParquetTable(WarehouseTable):
    """A warehouse table stored as a `VersionedTable` at `<root>/<database>/<table>`."""

    def __init__(self, spark: SparkSession, root: str, definition: TableDefinition):
        self.definition = definition
        self._folder = Folder(spark, f"{root}/{definition.name.replace('.', '/')}")
        self.versions = VersionedTable(spark, self._folder.uri, definition.schema)

    def ensure(self) -> None:
        ddl = self.definition.schema.toDDL()
        if DEFINITION_FILE not in self._folder.names():
            self._folder.add_file(DEFINITION_FILE, ddl)
        elif (stored_ddl := self._folder.read_text(DEFINITION_FILE)) != ddl:
            raise ValueError(
                f"{self.definition.name} exists with other columns: {stored_ddl}"
            )

    def read(self) -> DataFrame:
        self._require_table()
        return self.versions.read()

    def append(self, df: DataFrame) -> int:
        return self._change(self._checked(df), APPEND)

    def replace(self, df: DataFrame) -> int:
        return self._change(self._checked(df), REPLACE)

    def merge(self, df: DataFrame, key: str) -> int:
        updates_df = self._checked(df)
        unchanged_df = skew_aware_join(
            self.read(), updates_df.select(key), key, how="left_anti"
        )
        return self._change(
            updates_df.unionByName(unchanged_df, allowMissingColumns=True), REPLACE
        )

    def restore(self, snapshot: DataFrame) -> int:
        self._require_table()
        return self.versions.replace(snapshot)

    def replace_with_staged(self, staged: WriteResult) -> int:
        self._require_table()
        # Promote the accepted partition to the new version without rewriting its files.
        staging_folder = Folder(staged.spark, staged.uri)
        version_uri = self.versions.new_folder()
        if staging_folder.has(f"{ACCEPTED}=true"):
            staging_folder.rename_child(f"{ACCEPTED}=true", version_uri)
        Folder(staged.spark, version_uri).create()
        accepted_result = replace(
            staged, uri=version_uri, metrics={"n_rows": staged.metrics["n_accepted"]}
        )
        return self.versions.commit(accepted_result, REPLACE)

    def _staging_folder(self, spark: SparkSession) -> str:
        return self.versions.new_folder()

    def _checked(self, df: DataFrame) -> DataFrame:
        """Add the `_fits` length check to new rows. Existing rows skip it, so they survive narrowing a column."""
        df = project_to_schema(df, self.definition.schema)
        return df.withColumn("_fits", self.definition.too_wide_column(df).isNull())

    def _change(self, df: DataFrame, mode: str) -> int:
        self._require_table()
        staged = self.versions.stage(
            df, n_new=F.count("_fits"), n_too_wide=F.count_if(~F.col("_fits"))
        )
        self.definition.refuse_too_wide(staged.metrics["n_too_wide"])
        self.versions.commit(staged, mode)
        return staged.metrics["n_new"]

    def _require_table(self) -> None:
        if DEFINITION_FILE not in self._folder.names():
            raise FileNotFoundError(f"no warehouse table at {self._folder.uri}")
