"""Queries that land files in the raw zone and read them back."""

from pyspark.sql import DataFrame, SparkSession

from rosterlake.jobs.landing import source_files_from_dataset, land, land_manifest
from rosterlake.jobs.screening import profile_department_files
from rosterlake.queries import sql_parts as sql
from rosterlake.queries.sandbox import create_lake_with_raw_files, create_lake
from rosterlake.schemas import DEPARTMENT_SCHEMA, EMPLOYEE_SCHEMA
from rosterlake.sources.csv_files import (
    explode_named_fields,
    scan_csv_by_header,
    scan_csv_records,
    scan_csv_typed,
    typed_fields,
)
from rosterlake.sources.json_files import (
    bind_by_key,
    parse_json_records,
    scan_json_files,
    scan_json_typed,
)
from rosterlake.sources.tables import SourceTables
from rosterlake.storage.lake import DEPARTMENTS, EMPLOYEES, RAW
from rosterlake.storage.objects import list_objects


def land_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Land the files listed in the manifest and return one status row per entry."""
    tables = SourceTables(spark, folder)
    lake = create_lake(spark)
    return land_manifest(
        tables.upload_manifest, tables.employee_files, tables.department_files, lake
    ).read()


LANDING_REPORT_SQL = """
WITH entries AS (
    SELECT entry_id, file_id, raw_key, coalesce(e.content, d.content) AS content
    FROM upload_manifest
    LEFT JOIN employee_files e USING (file_id) LEFT JOIN department_files d USING (file_id)
), stored AS (
    SELECT raw_key, max(entry_id) AS last_entry, arg_max(content, entry_id) AS bytes
    FROM entries WHERE content IS NOT NULL GROUP BY raw_key
)
SELECT entry_id, file_id, raw_key,
    CASE WHEN content IS NULL THEN 'missing' WHEN entry_id < last_entry THEN 'replaced'
        ELSE 'landed' END AS status,
    strlen(bytes) AS size_bytes, sha256(bytes) AS sha256
FROM entries LEFT JOIN stored USING (raw_key)"""


def list_zone_files(spark: SparkSession, folder: str) -> DataFrame:
    """Land all files and list the raw zone, with each object's size in bytes and KB."""
    lake = create_lake_with_raw_files(SourceTables(spark, folder))
    return list_objects(spark, lake.root, RAW, parallel_levels=1).drop("modified_at")


RAW_ZONE_LISTING_SQL = """
SELECT object_key, strlen(content) AS size_bytes,
    round_even(strlen(content) * 100 / 1024, 0) / 100 AS size_kb
FROM (
    SELECT 'raw/employees/' || file_id || '.csv' AS object_key, content FROM employee_files
    UNION ALL SELECT 'raw/departments/' || file_id || '.json', content FROM department_files)"""


def list_manifest_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Land files at the manifest's keys, which are nested by day, and list the raw zone."""
    tables = SourceTables(spark, folder)
    lake = create_lake(spark)
    land_manifest(
        tables.upload_manifest, tables.employee_files, tables.department_files, lake
    )
    return list_objects(spark, lake.root, RAW, parallel_levels=2).select(
        "object_key", "size_bytes"
    )


MANIFEST_OBJECTS_SQL = f"""
SELECT raw_key AS object_key, size_bytes FROM ({LANDING_REPORT_SQL})
WHERE status = 'landed' AND raw_key LIKE 'raw/%'"""


def scan_employee_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read all CSV records by column position, using the typed transform's splittable scan."""
    raw_path = _land_dataset(SourceTables(spark, folder).employee_files, EMPLOYEES)
    return scan_csv_typed(spark, raw_path, EMPLOYEE_SCHEMA).select(
        "file_id", *EMPLOYEE_SCHEMA.names
    )


TYPED_CSV_VALUES_SQL = (
    f"SELECT * EXCLUDE (row_seq, record_no) FROM {sql.CSV_BY_POSITION}"
)


def read_employee_csv_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Read all CSV records with their file ID and record number, applying the schema by position."""
    raw_path = _land_dataset(SourceTables(spark, folder).employee_files, EMPLOYEES)
    return scan_csv_records(spark, raw_path).select(
        "file_id", "record_no", *typed_fields(EMPLOYEE_SCHEMA)
    )


TYPED_CSV_RECORDS_SQL = f"SELECT * EXCLUDE (row_seq) FROM {sql.CSV_BY_POSITION}"


def read_employee_csv_by_header(spark: SparkSession, folder: str) -> DataFrame:
    """Read all CSV records as strings, mapping fields to schema columns by each file's header."""
    raw_path = _land_dataset(SourceTables(spark, folder).employee_files, EMPLOYEES)
    records_df = scan_csv_by_header(spark, raw_path, EMPLOYEE_SCHEMA.names)
    return records_df.select("file_id", "record_no", *EMPLOYEE_SCHEMA.names)


CSV_RECORDS_BY_HEADER_SQL = f"SELECT * EXCLUDE (row_seq) FROM {sql.CSV_BY_HEADER}"


def read_employee_csv_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per CSV field with its header name, including columns not in the schema."""
    raw_path = _land_dataset(SourceTables(spark, folder).employee_files, EMPLOYEES)
    return explode_named_fields(scan_csv_records(spark, raw_path)).drop("file_path")


NAMED_CSV_FIELDS_SQL = f"""
SELECT file_id, record_no, unnest(header) AS column_name, unnest(fields[:len(header)]) AS value
FROM {sql.CSV_RECORDS}"""


def scan_department_json(spark: SparkSession, folder: str) -> DataFrame:
    """Read JSON records with the declared schema, skipping malformed files as the transform does."""
    raw_path = _land_dataset(SourceTables(spark, folder).department_files, DEPARTMENTS)
    return scan_json_typed(spark, raw_path, DEPARTMENT_SCHEMA).select(
        *DEPARTMENT_SCHEMA.names
    )


TYPED_JSON_VALUES_SQL = (
    f"SELECT dept_id, dept_name, location, budget FROM {sql.JSON_BY_KEY}"
)


def read_department_json_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Read typed JSON records with their file ID and record number; a malformed file yields one null row."""
    raw_path = _land_dataset(SourceTables(spark, folder).department_files, DEPARTMENTS)
    records_df = parse_json_records(scan_json_files(spark, raw_path), keep_broken=True)
    return bind_by_key(records_df, DEPARTMENT_SCHEMA).select(
        "file_id", "record_no", *DEPARTMENT_SCHEMA.names
    )


TYPED_JSON_RECORDS_SQL = f"""
SELECT * EXCLUDE (row_seq, keys) FROM {sql.JSON_BY_KEY}
UNION ALL BY NAME SELECT file_id FROM {sql.JSON_FILES} WHERE objects IS NULL"""


def infer_department_json_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Infer field names and types from the JSON files. Malformed files are reported and skipped."""
    lake = create_lake(spark)
    land(
        source_files_from_dataset(
            SourceTables(spark, folder).department_files, DEPARTMENTS
        ),
        lake,
    )
    return profile_department_files(spark, lake)


JSON_FIELD_PROFILE_SQL = f"""
WITH entries AS (
    SELECT file_id, entry.key AS field_name,
        CASE WHEN entry.type IN ('BIGINT', 'UBIGINT') AND TRY_CAST(entry.value AS BIGINT) IS NOT NULL
                THEN 'bigint'
            WHEN entry.type IN ('UBIGINT', 'DOUBLE') THEN 'double'
            WHEN entry.type = 'OBJECT' THEN 'struct' WHEN entry.type = 'VARCHAR' THEN 'string'
            WHEN entry.type <> 'NULL' THEN lower(entry.type) END AS kind
    FROM {sql.JSON_OBJECTS} o, json_each(o.item) entry
)
SELECT field_name,
    CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
        WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double' ELSE 'string' END AS inferred_type,
    count(*) AS n_records, count(*) - count(kind) AS n_null, count(DISTINCT file_id) AS n_files
FROM entries GROUP BY field_name"""


def _land_dataset(files: DataFrame, dataset: str) -> str:
    lake = create_lake(files.sparkSession)
    land(source_files_from_dataset(files, dataset), lake)
    return lake.path(RAW, dataset)
