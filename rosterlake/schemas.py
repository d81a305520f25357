"""Schemas, column widths and default values for employee and department data."""

from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

LONG = LongType()
TEXT = StringType()
INSTANT = TimestampType()
CLOCK = TimestampNTZType()


def build_schema(*schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `schemas`, followed by `columns` as nullable fields."""
    extra_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([field for schema in schemas for field in schema] + extra_fields)


# joining_date is intentionally a string: source systems use many formats and the transform passes it through.
EMPLOYEE_SCHEMA = build_schema(
    emp_id=LONG, name=TEXT, department=TEXT, salary=LONG, joining_date=TEXT
)
DEPARTMENT_SCHEMA = build_schema(
    dept_id=LONG, dept_name=TEXT, location=TEXT, budget=LONG
)

PROCESSED_PARQUET_SCHEMA = build_schema(
    EMPLOYEE_SCHEMA, build_schema(ingestion_timestamp=INSTANT), DEPARTMENT_SCHEMA
)
PROCESSED_JSON_SCHEMA = build_schema(
    emp_id=TEXT,
    name=TEXT,
    department=TEXT,
    salary=LONG,
    joining_date=TEXT,
    ingestion_timestamp=TEXT,
    dept_name=TEXT,
    location=TEXT,
    budget=LONG,
)
WAREHOUSE = build_schema(
    EMPLOYEE_SCHEMA, build_schema(ingestion_timestamp=TEXT), DEPARTMENT_SCHEMA
)

# Maximum length, in characters, of each string column in the warehouse table.
WAREHOUSE_WIDTHS = {
    "name": 100,
    "department": 100,
    "joining_date": 50,
    "ingestion_timestamp": 100,
    "dept_name": 100,
    "location": 100,
}

# Defaults for missing employee values and unmatched department lookups.
EMPLOYEE_DEFAULTS = {"name": "Unknown", "salary": 0}
LOOKUP_DEFAULTS = {"dept_name": "", "location": "", "budget": 0}

# Placeholders that source systems send for a missing ID or name. Names are listed in uppercase.
PLACEHOLDER_ID = 0
PLACEHOLDER_NAMES = ("", "NULL", "UNKNOWN")
