"""A warehouse table in a SQL database such as MySQL.

Spark commits each partition of a JDBC write separately, so writing directly to the target table could
leave it partially loaded. Instead, the executors write to a staging table in parallel, and a single
database transaction then copies the rows to the target.

New tables are indexed on their first integer column, so each read partition scans only its own range.
"""

import uuid
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField

from rosterlake.operators.clean import project_to_schema
from rosterlake.warehouse.table import TableDefinition, WarehouseTable

JDBC_BATCH_SIZE = "10000"
STAGING_ATTEMPTS = 3

_DERBY_MAX_VARCHAR_LENGTH = 32_672
# Offset between the first `monotonically_increasing_id` values of consecutive partitions.
_ROWS_PER_TASK = 1 << 33


class JdbcTable(WarehouseTable):
    """A JDBC-backed table. `properties` holds the user, password and any Spark JDBC options.

    At most `max_connections` tasks access the database concurrently.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        definition: TableDefinition,
        properties: Mapping[str, str] | None = None,
        max_connections: int = 8,
    ):
        self.definition = definition
        self._spark = spark
        self._url = url
        self._connections = max_connections
        self._properties = dict(properties or {})
        self._is_derby = url.startswith("jdbc:derby:")
        self._integers = [
            field.name
            for field in definition.schema
            if isinstance(field.dataType, IntegralType)
        ]

    def ensure(self) -> None:
        with self._connect() as database:
            if database.has_table(self.definition.name):
                return
            # Derby does not support IF NOT EXISTS and implicitly creates a schema with its first table.
            if not self._is_derby:
                database.run(f"CREATE SCHEMA IF NOT EXISTS {self.definition.database}")
            column_defs = ", ".join(
                f"{database.quote(field.name)} {self._sql_type(field)}"
                for field in self.definition.schema
            )
            index_ddl = (
                _build_create_index_sql(self.definition.name, database.quote(key))
                for key in self._integers[:1]
            )
            database.run(
                f"CREATE TABLE {self.definition.name} ({column_defs})", *index_ddl
            )

    def read(self) -> DataFrame:
        df = self._spark.read.jdbc(
            self._url,
            self.definition.name,
            predicates=self._slices(),
            properties={"fetchsize": JDBC_BATCH_SIZE, **self._properties},
        )
        return project_to_schema(df, self.definition.schema)

    def append(self, df: DataFrame) -> int:
        return self._change(df)

    def replace(self, df: DataFrame) -> int:
        # Use DELETE because MySQL cannot roll back TRUNCATE.
        return self._change(df, f"DELETE FROM {self.definition.name}")

    def merge(self, df: DataFrame, key: str) -> int:
        with self._connect() as database:
            quoted_key = database.quote(key)
        match_condition = f"{quoted_key} IN (SELECT {quoted_key} FROM {{staging}})"
        return self._change(
            df,
            f"DELETE FROM {self.definition.name} WHERE {match_condition}",
            quoted_key,
        )

    def _change(
        self, df: DataFrame, delete_sql: str = "", index_column: str = ""
    ) -> int:
        """Stage `df`, then run `delete_sql` and insert the staged rows in one transaction."""
        column_names = self.definition.schema.names
        staging_table = f"{self.definition.database}.staging_{uuid.uuid4().hex}"
        try:
            n_rows = self._stage(
                project_to_schema(df, self.definition.schema), staging_table
            )
            with self._connect() as database:
                if index_column:
                    database.run(_build_create_index_sql(staging_table, index_column))
                columns = ", ".join(map(database.quote, column_names))
                select_list = ", ".join(
                    self._staged_value(database, name) for name in column_names
                )
                insert_sql = f"INSERT INTO {self.definition.name} ({columns}) SELECT {select_list} FROM {staging_table}"
                database.run(
                    *filter(
                        None, [delete_sql.format(staging=staging_table), insert_sql]
                    )
                )
            return n_rows
        finally:
            with self._connect() as database:
                if database.has_table(staging_table):
                    database.run(f"DROP TABLE {staging_table}")

    def _stage(self, df: DataFrame, staging_table: str) -> int:
        """Write `df` to the staging table, retrying if a task rerun after its commit left duplicate rows."""
        # Number the rows per task, so the database can derive the expected count without a second read of `df`.
        numbered_df = df.withColumns(
            {
                "task_no": F.spark_partition_id(),
                "row_no": F.monotonically_increasing_id() % _ROWS_PER_TASK + 1,
                "too_wide": F.when(self.definition.too_wide_column(df).isNotNull(), 1),
            }
        )
        options = {
            "batchsize": JDBC_BATCH_SIZE,
            "numPartitions": str(self._connections),
        }
        for _ in range(STAGING_ATTEMPTS):
            numbered_df.write.jdbc(
                self._url, staging_table, "overwrite", {**options, **self._properties}
            )
            with self._connect() as database:
                task_no, row_no, too_wide = map(
                    database.quote, ("task_no", "row_no", "too_wide")
                )
                per_task_sql = f"SELECT COUNT(*) AS a, MAX({row_no}) AS b, COUNT({too_wide}) AS c FROM {staging_table}"
                totals_sql = f"SELECT SUM(a), SUM(b), SUM(c) FROM ({per_task_sql} GROUP BY {task_no}) tasks"
                n_staged, n_expected, n_too_wide = database.numbers(totals_sql)
            # Validate lengths here because, depending on its settings, a database may silently truncate strings.
            self.definition.refuse_too_wide(n_too_wide)
            if n_staged == n_expected:
                return n_expected
        raise RuntimeError(
            f"staged {n_staged} rows instead of {n_expected} for {self.definition.name}"
        )

    def _slices(self) -> list[str]:
        """Build partition predicates, at most one per connection, such that each row matches exactly one.

        Range boundaries are quantiles of the indexed column, so outliers do not cause skew. A hot key
        (including null) that exceeds one range is bucketed by a modulo hash of all integer columns.
        """
        if not self._integers or self._connections == 1:
            return ["1 = 1"]
        with self._connect() as database:
            columns = list(map(database.quote, self._integers))
            key = columns[0]
            n_rows, n_non_null = database.numbers(
                f"SELECT COUNT(*), COUNT({key}) FROM {self.definition.name}"
            )
            stride = n_rows // (self._connections - 1) + 1
            boundary_counts = Counter(database.numbers(self._every_nth(key, stride)))
        hash_expr = " + ".join(
            f"COALESCE(ABS(MOD({column}, 1009)), 0)" for column in columns
        )

        def build_bucket_predicates(n_buckets: int) -> list[str]:
            return [
                f"MOD({hash_expr}, {n_buckets}) = {bucket_id}"
                for bucket_id in range(n_buckets)
            ]

        predicates = [
            f"{key} IS NULL AND {bucket}"
            for bucket in build_bucket_predicates((n_rows - n_non_null) // stride + 1)
        ]
        lower_bound = f"{key} IS NOT NULL"
        for value, count in sorted(boundary_counts.items()):
            # The last bucket of a boundary value is included in the next range.
            *buckets, last_bucket = build_bucket_predicates(count)
            predicates += [
                f"{lower_bound} AND {key} < {value}",
                *(f"{key} = {value} AND {bucket}" for bucket in buckets),
            ]
            lower_bound = f"{key} >= {value} AND ({key} > {value} OR {last_bucket})"
        return [*predicates, lower_bound]

    def _every_nth(self, key: str, stride: int) -> str:
        """Build a query that selects every `stride`-th non-null value of `key` in ascending order."""
        keys_sql = f"SELECT {key} FROM {self.definition.name} WHERE {key} IS NOT NULL"
        # Derby does not support ORDER BY in a window, but unlike other databases it preserves subquery order.
        window, subquery = (
            ("", f"{keys_sql} ORDER BY {key}")
            if self._is_derby
            else (f"ORDER BY {key}", keys_sql)
        )
        numbered_sql = f"SELECT {key}, ROW_NUMBER() OVER ({window}) AS place FROM ({subquery}) all_keys"
        return f"SELECT {key} FROM ({numbered_sql}) numbered WHERE MOD(place, {stride}) = 0"

    def _sql_type(self, field: StructField) -> str:
        if not isinstance(field.dataType, StringType):
            return field.dataType.simpleString().upper()
        if field.name not in self.definition.widths:
            return "CLOB" if self._is_derby else "TEXT"
        # Derby measures length in UTF-16 code units, and one character may need two.
        return f"VARCHAR({self.definition.widths[field.name] * (2 if self._is_derby else 1)})"

    def _staged_value(self, database: "_Database", name: str) -> str:
        # Spark stages strings as CLOB in Derby, where casting to the column's own width would truncate them.
        if self._is_derby and name in self.definition.widths:
            return (
                f"CAST({database.quote(name)} AS VARCHAR({_DERBY_MAX_VARCHAR_LENGTH}))"
            )
        return database.quote(name)

    @contextmanager
    def _connect(self) -> Iterator["_Database"]:
        java = self._spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self._url, properties)
        try:
            yield _Database(connection)
        finally:
            connection.close()


def _build_create_index_sql(table: str, column: str) -> str:
    return f"CREATE INDEX key_{uuid.uuid4().hex} ON {table} ({column})"


class _Database:
    """Runs SQL statements that Spark's JDBC source has no API for. Not used to transfer table rows."""

    def __init__(self, connection: JavaObject):
        self._connection = connection
        self._statement = connection.createStatement()
        self._quote = connection.getMetaData().getIdentifierQuoteString()

    def quote(self, column: str) -> str:
        return self._quote + column.replace(self._quote, self._quote * 2) + self._quote

    def has_table(self, table: str) -> bool:
        try:
            self._statement.executeQuery(f"SELECT 1 FROM {table} WHERE 1 = 0").close()
        except Py4JJavaError:
            return False
        return True

    def numbers(self, query: str) -> list[int]:
        """Return a small query result as a flat list of integers in row order, with nulls read as 0."""
        result_set = self._statement.executeQuery(query)
        values = []
        while result_set.next():
            values += [
                result_set.getLong(index + 1)
                for index in range(result_set.getMetaData().getColumnCount())
            ]
        return values

    def run(self, *statements: str) -> None:
        """Run the statements as one transaction."""
        self._connection.setAutoCommit(False)
        try:
            for statement in statements:
                self._statement.execute(statement)
            self._connection.commit()
        except BaseException:
            self._connection.rollback()
            raise
        finally:
            self._connection.setAutoCommit(True)
