"""Data quality checks on input files: arrival status, duplicates, schema drift and invalid content."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.csv_text import header_names, split_lines
from rosterlake.operators.audit import union_with_label
from rosterlake.operators.dedup import deduplicate_keep_first
from rosterlake.operators.joins import with_group_aggregates
from rosterlake.plans.lookup import department_validation_error, is_invalid_salary
from rosterlake.schemas import DEPARTMENT_SCHEMA, EMPLOYEE_SCHEMA
from rosterlake.sources.csv_files import bind_by_header, parse_dropped_csv_files
from rosterlake.sources.json_files import bind_by_key, parse_json_records
from rosterlake.sources.origin import FILE_KEY, FILE_ORDER, as_whole_files
from rosterlake.storage.scratch import materialize


def get_arrival_status(manifest: DataFrame, received_files: DataFrame) -> DataFrame:
    """Classify each expected or received file as `missing`, `unlisted`, `late` or `present`.

    Compares a file's earliest manifest deadline with its earliest arrival time.
    """
    entries = manifest.select("file_id", "entry_id", "due_at")
    events = entries.unionByName(
        received_files.select("file_id", "dropped_at"), allowMissingColumns=True
    )
    files = events.groupBy("file_id").agg(
        F.count("entry_id").alias("n_entries"),
        F.min("due_at").alias("due_at"),
        F.min("dropped_at").alias("dropped_at"),
    )
    status = (
        F.when(F.col("dropped_at").isNull(), "missing")
        .when(F.col("n_entries") == 0, "unlisted")
        .when(F.col("dropped_at") > F.col("due_at"), "late")
        .otherwise("present")
    )
    return files.withColumn("status", status)


def find_duplicate_files(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Find files that are byte-for-byte duplicates of an earlier file in the same dataset.

    Contents are hashed map-side, so only fingerprints are shuffled.
    """
    fingerprints = union_with_label(datasets, "dataset").select(
        "dataset",
        "file_id",
        "dropped_at",
        F.octet_length("content").cast("long").alias("size_bytes"),
        F.concat("dataset", F.sha2("content", 256)).alias("fingerprint"),
    )
    grouped = with_group_aggregates(
        materialize(fingerprints, "fingerprints"),
        "fingerprint",
        original_file_id=F.min_by("file_id", F.struct("dropped_at", "file_id")),
        n_copies=F.count("*"),
    )
    duplicates = grouped.where(F.col("file_id") != F.col("original_file_id"))
    return duplicates.select(
        "dataset", "file_id", "original_file_id", "n_copies", "size_bytes"
    )


def detect_header_drift(
    files: DataFrame, expected_columns: Sequence[str] = tuple(EMPLOYEE_SCHEMA.names)
) -> DataFrame:
    """Compare the header of each whole CSV file with `expected_columns` and count its data records.

    `status` is `ok`, `reordered`, `changed` or `no_header`.
    """
    lines = files.select(*FILE_KEY, split_lines(F.col("content")).alias("lines"))
    headers = lines.select(
        *FILE_KEY,
        header_names(F.get("lines", 0)).alias("header"),
        F.greatest(F.size("lines") - 1, F.lit(0)).cast("long").alias("n_records"),
    )
    header = F.col("header")
    expected_header = F.lit(list(expected_columns))
    status = (
        F.when(header.isNull(), "no_header")
        .when(header == expected_header, "ok")
        .when(F.sort_array(header) == F.sort_array(expected_header), "reordered")
        .otherwise("changed")
    )

    def format_difference(names: Column, other_names: Column) -> Column:
        excluded = F.coalesce(other_names, F.array())
        return F.concat_ws(
            ",", F.filter(names, lambda name: ~F.array_contains(excluded, name))
        )

    return headers.select(
        *FILE_KEY,
        status.alias("status"),
        format_difference(expected_header, header).alias("missing_columns"),
        format_difference(header, expected_header).alias("extra_columns"),
        "n_records",
    )


def profile_json_fields(records: DataFrame) -> DataFrame:
    """Infer the type and count the occurrences of each top-level key in `parse_json_records` output.

    Integers mixed with other numeric types widen to `double`. Other mixed types and all-null fields
    fall back to `string`.
    """
    entries = records.select(
        *FILE_KEY, F.explode("record").alias("field_name", "value")
    )
    value_type = F.regexp_extract(F.schema_of_variant("value"), "[A-Z]+", 0)
    is_null = F.col("kind") == "VOID"
    field_stats = (
        entries.withColumn("kind", value_type)
        .groupBy("field_name")
        .agg(
            F.collect_set(F.when(~is_null, F.col("kind"))).alias("kinds"),
            F.count("*").alias("n_records"),
            F.count_if(is_null).alias("n_null"),
            F.count_distinct(F.struct(*FILE_KEY)).alias("n_files"),
        )
    )

    def has_only_types(*allowed_types: str) -> Column:
        return F.forall("kinds", lambda type_name: type_name.isin(*allowed_types))

    inferred_type = (
        F.when(F.size("kinds") == 0, "string")
        .when(has_only_types("BIGINT"), "bigint")
        .when(has_only_types("BIGINT", "DECIMAL", "DOUBLE"), "double")
        .when(has_only_types("BOOLEAN"), "boolean")
        .when(has_only_types("ARRAY"), "array")
        .when(has_only_types("OBJECT"), "struct")
        .otherwise("string")
    )
    return field_stats.select(
        "field_name",
        inferred_type.alias("inferred_type"),
        "n_records",
        "n_null",
        "n_files",
    )


def find_input_errors(
    manifest: DataFrame, employee_files: DataFrame, department_files: DataFrame
) -> DataFrame:
    """Return errors that block a strict daily refresh, as `fault`, `file_id`, `record_no`, `bad_value`.

    `fault` is `missing_file`, `broken_json`, `nameless_department` or `bad_salary`. Invalid salaries
    are reported only for records retained after deduplication.
    """
    arrivals = get_arrival_status(
        manifest, employee_files.unionByName(department_files)
    )
    missing_files = arrivals.where(F.col("status") == "missing").select(
        F.lit("missing_file").alias("fault"), "file_id"
    )

    department_records = parse_json_records(
        as_whole_files(department_files), keep_broken=True
    )
    department_errors = bind_by_key(department_records, DEPARTMENT_SCHEMA).select(
        department_validation_error().alias("fault"), "file_id", "record_no"
    )

    employee_records = bind_by_header(
        parse_dropped_csv_files(employee_files), ["emp_id", "salary"]
    )
    bad_value = F.when(is_invalid_salary(F.col("salary")), F.col("salary")).alias(
        "bad_value"
    )
    deduplicated = deduplicate_keep_first(
        employee_records.select("emp_id", FILE_ORDER, bad_value), ["emp_id"], FILE_ORDER
    )
    salary_errors = deduplicated.dropna(subset="bad_value").select(
        F.lit("bad_salary").alias("fault"),
        f"{FILE_ORDER}.file_id",
        f"{FILE_ORDER}.record_no",
        "bad_value",
    )
    errors = salary_errors.unionByName(
        department_errors.dropna(subset="fault"), allowMissingColumns=True
    )
    return errors.unionByName(missing_files, allowMissingColumns=True)
