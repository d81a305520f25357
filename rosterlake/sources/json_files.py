"""Readers for files that each contain a single JSON array of objects.

These files are not splittable, so the unit of parallelism is the file. A file is *malformed* if its
entire content is not a valid array of objects.
"""

import json
import uuid
from collections.abc import Mapping
from functools import reduce
from itertools import accumulate
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegralType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from rosterlake.schemas import TEXT, build_schema
from rosterlake.session import estimate_size_bytes
from rosterlake.sources.origin import (
    FILE_KEY,
    FILE_ORDER,
    file_key,
    file_order,
    scan_uncompressed_files,
    scan_whole_files,
    scanned_file_key,
)
from rosterlake.sources.regular_arrays import read_regular_arrays
from rosterlake.storage.objects import is_visible_to_spark, list_objects
from rosterlake.storage.publications import (
    SUCCESS_MARKER,
    NotPublishedError,
    get_current_publication,
)

# Preserves every key with its JSON type and distinguishes a missing key from an explicit null.
JSON_OBJECT_TYPE = MapType(TEXT, VariantType())

_NO_LIMIT = str(2**31 - 1)
_STANDARD_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": _NO_LIMIT,
    "maxStringLen": _NO_LIMIT,
}
# Randomized so that it cannot collide with a key in the input.
_SENTINEL_KEY = f"key_{uuid.uuid4().hex}"


class PublishedJsonArrays:
    """Reader for the `.json` files of the current publication at `uri`.

    Raises `NotPublishedError` if there are none. `write_json_arrays` stores record counts in the success
    marker. Other writers may leave it empty, in which case `n_records` is None and positions are unknown.
    """

    def __init__(self, spark: SparkSession, uri: str):
        folder = get_current_publication(spark, uri)
        self._counts = json.loads(folder.read_text(SUCCESS_MARKER) or "{}")
        self.n_records = (
            sum(self._counts["records_per_task"])
            if "records_per_task" in self._counts
            else None
        )
        if not estimate_size_bytes(
            spark.read.load(folder.uri, "binaryFile", pathGlobFilter="*.json")
        ):
            raise NotPublishedError(f"{folder.uri} holds no JSON files")
        # A file truncated to zero bytes causes a count mismatch. Without a count, list empty files explicitly.
        if self.n_records is None:
            self._files = scan_json_files(spark, folder.uri)
        else:
            self._files = scan_uncompressed_files(spark, folder.uri, only=F.lit(True))

    def records(self, schema: StructType) -> DataFrame:
        """Return the records parsed with `schema`. A malformed file or type mismatch fails the job."""
        return _parse_records_strict(self._files, schema).select(
            *_record_fields(schema)
        )

    def in_order(self, schema: StructType) -> DataFrame:
        """Return the records with their 1-based `position` across all files."""
        task_id, file_index = (
            F.regexp_extract("file_path", r"-([0-9]+)-([0-9]+)\.json", n).cast("int")
            for n in (1, 2)
        )
        task_offsets = F.lit(
            json.dumps([0, *accumulate(self._counts["records_per_task"])])
        )
        file_offset = (
            F.from_json(task_offsets, "array<long>")[task_id]
            + file_index.cast("long") * self._counts["records_per_file"]
        )
        records = _parse_records_strict(
            self._files, schema, file_offset.alias("before")
        )
        return records.select(
            (F.col("before") + F.col("index") + 1).alias("position"),
            *_record_fields(schema),
        )

    def checked_for_keys(self, schema: StructType) -> DataFrame:
        """Return the records with a `lacks_key` flag, true where a key is missing rather than null.

        Only variants distinguish the two, and they are expensive to build, so they are used only for files
        whose raw text does not already show that every object has every key.
        """
        variant_schema = build_schema(**dict.fromkeys(schema.names, VariantType()))
        parsed_df = parse_json_arrays(
            read_regular_arrays(self._files, schema), variant_schema, "regular"
        )
        regular_record = F.col("regular")
        variant_record = F.col("loose")
        placeholder = F.when(regular_record.isNotNull(), F.array(F.lit(None)))
        records_df = parsed_df.select(
            "regular",
            F.explode(F.coalesce(placeholder, "records", _raise_invalid_json())).alias(
                "loose"
            ),
        )

        def extract_value(field: StructField) -> Column:
            variant = variant_record[field.name]
            type_error = F.when(
                variant.isNotNull() & ~F.is_variant_null(variant),
                F.raise_error(f"mistyped {field.name}"),
            )
            return F.coalesce(
                regular_record[field.name], _typed(variant, field), type_error
            ).alias(field.name)

        has_missing_key = regular_record.isNull() & reduce(
            or_, (variant_record[name].isNull() for name in schema.names)
        )
        return records_df.select(
            *map(extract_value, schema), has_missing_key.alias("lacks_key")
        )


def scan_json_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file in `folder` as one row, including the empty files that Spark's scans skip."""
    empty_files_df = list_objects(spark, folder).where(
        (F.col("size_bytes") == 0) & is_visible_to_spark(F.col("object_key"))
    )
    empty_files_df = empty_files_df.select(
        *file_key(F.col("object_key")), F.lit("").alias("content")
    )
    return scan_whole_files(spark, folder).unionByName(empty_files_df)


def scan_json_typed(spark: SparkSession, uri: str, schema: StructType) -> DataFrame:
    """Read records and apply `schema` with `bind_by_key`, skipping malformed files."""
    return bind_by_key(parse_json_records(scan_whole_files(spark, uri)), schema)


def scan_json_inferred(spark: SparkSession, uri: str) -> DataFrame:
    """Read records with an inferred schema and add their `file_order`.

    Invalid JSON fails the job.
    """
    reader = spark.read.options(**_STANDARD_JSON_OPTIONS, recursiveFileLookup=True)
    records_df = reader.json(uri, multiLine=True, mode="FAILFAST")
    sort_key = F.struct(
        *scanned_file_key(spark, uri), F.monotonically_increasing_id().alias("serial")
    )
    return records_df.withColumn(FILE_ORDER, sort_key)


def scan_json_strict(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read records with `schema`. A malformed file or type mismatch fails the job."""
    return _parse_records_strict(scan_json_files(spark, folder), schema).select(
        *_record_fields(schema)
    )


def parse_json_arrays(
    files: DataFrame, element_type: MapType | StructType = JSON_OBJECT_TYPE, *kept: str
) -> DataFrame:
    """Parse each file into a `records` array (null if malformed), retaining the file key and `kept` columns."""
    # Spark stops after the first JSON value, so wrap the content in an array and append a sentinel. The
    # sentinel is the second element only if the content is neither truncated nor followed by trailing data.
    envelope = F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":['),
        "content",
        F.lit(f',[{{"{_SENTINEL_KEY}":""}}]]}}'),
    )
    element_type = (
        build_schema(element_type, **{_SENTINEL_KEY: TEXT})
        if isinstance(element_type, StructType)
        else element_type
    )
    envelope_schema = build_schema(
        **{_SENTINEL_KEY: ArrayType(ArrayType(element_type))}, fault=TEXT
    )
    options = {**_STANDARD_JSON_OPTIONS, "columnNameOfCorruptRecord": "fault"}
    parsed_df = files.select(
        *FILE_KEY,
        *kept,
        F.inline(F.array(F.from_json(envelope, envelope_schema, options))),
    )
    records = F.get(_SENTINEL_KEY, 0)
    sentinel = F.get(F.get(_SENTINEL_KEY, 1), 0)[_SENTINEL_KEY]
    is_well_formed = sentinel.isNotNull() & F.col("fault").isNull()
    has_only_objects = F.forall(records, lambda record: record.isNotNull())
    return parsed_df.select(
        *FILE_KEY,
        *kept,
        F.when(is_well_formed & has_only_objects, records).alias("records"),
    )


def parse_json_records(files: DataFrame, keep_broken: bool = False) -> DataFrame:
    """Parse `files` into one row per object, with the file key, `file_order`, `record_no` and `record`.

    With `keep_broken`, a malformed file produces one row with null `record_no` and `record`.
    """
    placeholder = F.array(F.lit(None)) if keep_broken else F.array()
    elements = F.posexplode(F.coalesce("records", placeholder)).alias("index", "record")
    record_no = F.when(F.col("record").isNotNull(), F.col("index").cast("long") + 1)
    numbered_df = (
        parse_json_arrays(files)
        .select(*FILE_KEY, elements)
        .withColumn("record_no", record_no)
    )
    return numbered_df.select(*FILE_KEY, file_order("record_no"), "record_no", "record")


def bind_by_key(
    records: DataFrame, schema: StructType, absent: Mapping[str, Any] | None = None
) -> DataFrame:
    """Project the output of `parse_json_records` onto `schema`, retaining the source metadata columns.

    A type mismatch nulls only the affected value. A missing key takes its default from `absent`,
    or null if there is none. Explicit nulls are always preserved.
    """
    typed_columns = (
        _extract_typed_value(field, (absent or {}).get(field.name)) for field in schema
    )
    return records.select(*FILE_KEY, FILE_ORDER, "record_no", *typed_columns)


def _extract_typed_value(field: StructField, default: Any) -> Column:
    variant = F.try_element_at("record", F.lit(field.name))
    return (
        F.when(variant.isNull(), F.lit(default))
        .otherwise(_typed(variant, field))
        .alias(field.name)
    )


def _typed(variant: Column, field: StructField) -> Column:
    value = variant.try_cast(field.dataType)
    if isinstance(field.dataType, IntegralType):
        return F.when(F.schema_of_variant(variant) == "BIGINT", value)
    return value


def _record_fields(schema: StructType) -> list[Column]:
    return [F.col("record")[name].alias(name) for name in schema.names]


def _raise_invalid_json() -> Column:
    file_name = F.coalesce("file_path", F.col("file_id").cast("string"))
    return F.raise_error(
        F.concat(F.lit("not a JSON array of the expected records: "), file_name)
    )


def _parse_records_strict(
    files: DataFrame, schema: StructType, *file_columns: Column
) -> DataFrame:
    arrays_df = parse_json_arrays(files, schema).select(
        F.coalesce("records", _raise_invalid_json()).alias("records"), *file_columns
    )
    return arrays_df.select("*", F.posexplode("records").alias("index", "record")).drop(
        "records"
    )
