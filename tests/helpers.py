"""Test helpers for building small datasets and comparing results."""

import re
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterlake.operators.frames import create_local_dataframe
from rosterlake.schemas import WAREHOUSE
from rosterlake.sources.tables import (
    DEPARTMENT_FEED_SCHEMA,
    FILE_DROP_SCHEMA,
    EMPLOYEE_FEED_SCHEMA,
    MANIFEST_ENTRY_SCHEMA,
)

HEADER = "emp_id,name,department,salary,joining_date"
BASE_TIMESTAMP = datetime(2024, 1, 1)
SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)

SCHEMAS = {
    "employees": EMPLOYEE_FEED_SCHEMA,
    "departments": DEPARTMENT_FEED_SCHEMA,
    "employee_files": FILE_DROP_SCHEMA,
    "department_files": FILE_DROP_SCHEMA,
    "upload_manifest": MANIFEST_ENTRY_SCHEMA,
    "warehouse_employees": WAREHOUSE,
}


def make_arrow_table(name, records):
    """Build an Arrow table from dicts, defaulting sequence numbers and required timestamps. Other omitted fields are null."""
    schema = to_arrow_schema(SCHEMAS[name])
    sequence_column = None if name == "warehouse_employees" else schema.names[0]
    defaults = {"landed_at": BASE_TIMESTAMP, "dropped_at": BASE_TIMESTAMP}
    rows = [
        {sequence_column: row_number, **defaults, **record}
        for row_number, record in enumerate(records, start=1)
    ]
    return pa.Table.from_pylist(rows, schema)


def table(spark, name, records):
    return spark.createDataFrame(make_arrow_table(name, records), SCHEMAS[name])


def write_tables(directory, **records_by_table):
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, records_by_table.get(name, [])),
            Path(directory) / f"{name}.parquet",
        )
    return str(directory)


def read_records(directory, name):
    return pq.read_table(f"{directory}/{name}.parquet").to_pylist()


def make_df(spark, schema_ddl, rows):
    return create_local_dataframe(spark, rows, StructType.fromDDL(schema_ddl))


def with_failing_row(df, column):
    """Append a row that raises when its numeric `column` is evaluated, and coalesce to a single partition."""
    failing_df = df.sparkSession.range(1).select(
        F.raise_error("disk full").cast("long").alias(column)
    )
    return df.unionByName(failing_df, allowMissingColumns=True).coalesce(1)


def write_files(directory, files):
    for name, text in files.items():
        path = Path(directory) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(directory)


def collect_multiset(df, *columns):
    """Collect the rows of a DataFrame as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def run_sql(directory, query):
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{directory}/{name}.parquet'")
        return pa.table(conn.sql(query))


def normalize_result(result):
    """Return an Arrow table's schema and a multiset of its rows, with floats rounded to nine significant digits."""

    def normalize_type(column):
        if pa.types.is_timestamp(column.type):
            return column.cast(pa.timestamp("us"))
        is_string_variant = pa.types.is_large_string(
            column.type
        ) or pa.types.is_string_view(column.type)
        return column.cast(pa.string()) if is_string_variant else column

    def normalize_values(column):
        return [
            f"{value:.9g}" if isinstance(value, float) else value
            for value in column.to_pylist()
        ]

    columns = [normalize_type(column) for column in result.columns]
    schema = [
        (name, str(column.type)) for name, column in zip(result.column_names, columns)
    ]
    return schema, Counter(zip(*map(normalize_values, columns)))


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan, including adaptive query execution changes."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_downstream_nodes(plan, pattern):
    """Return the downstream node names, in data flow order, for each plan node matching `pattern`."""
    ancestors, downstream_paths = {}, []
    for node in filter(
        None, (re.search("[A-Z][A-Za-z]+", line) for line in plan.splitlines())
    ):
        ancestors = {
            depth: name
            for depth, name in ancestors.items()
            if depth < node.string.find("- ")
        }
        if re.search(pattern, node.string):
            downstream_paths.append(list(ancestors.values())[::-1])
        ancestors[node.string.find("- ")] = node.group()
    assert downstream_paths, plan
    return downstream_paths
