"""Readers for CSV files with a header row, mapping fields by position or by each file's header."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, StructType

from rosterlake.functions.csv_text import (
    header_names,
    split_fields,
    split_lines,
    unquote,
)
from rosterlake.functions.numbers import parse_integer
from rosterlake.functions.text import empty_to_null, is_blank
from rosterlake.operators.frames import repartition_small_input
from rosterlake.schemas import TEXT, build_schema
from rosterlake.sources.arrivals import MAX_BATCH_BYTES, create_file_stream_reader
from rosterlake.sources.origin import (
    FILE_KEY,
    FILE_ORDER,
    as_whole_files,
    file_order,
    is_compressed,
    scan_uncompressed_files,
    scanned_file_key,
    scanned_relative_path,
)
from rosterlake.storage.scratch import materialize, materialize_unless_small

# Spark's CSV reader is only used to read lines, skipping the header and blank lines. It would fail on a line
# with too many fields, so the delimiter is a line terminator, which makes each line a single field.
CSV_OPTIONS = {
    "header": "true",
    "sep": "\r",
    "quote": "",
    "recursiveFileLookup": "true",
    # The parser's default buffer takes megabytes and is allocated once per file.
    "inputBufferSize": "32768",
}
LINE_SCHEMA = build_schema(line=TEXT)

# Files above this size are split across tasks.
MAX_WHOLE_FILE_BYTES = 32 * 1024 * 1024
# Block size for distributing the lines of an in-memory file across tasks.
LINES_PER_BLOCK = 2_000


def scan_csv_typed(
    spark: SparkSession, uri: str, schema: StructType, only: Column | None = None
) -> DataFrame:
    """Read records mapped to `schema` by position, with `source_file`, `file_id` and `file_order`.

    Empty, missing and unparseable fields become null, and all extra fields are dropped. This uses Spark's
    native splittable CSV scan, which looks for the header only in a file's first split (several
    megabytes). Files whose `_metadata` does not match the `only` filter are not opened.
    """
    lines = spark.read.schema(LINE_SCHEMA).options(**CSV_OPTIONS).csv(uri)
    lines = lines if only is None else lines.where(only)
    records = lines.select(
        split_fields(F.col("line")).alias("fields"),
        *scanned_file_key(spark, uri),
        scanned_relative_path(spark, uri).alias("source_file"),
        *_position_in_split(),
    )
    return records.select(
        "source_file", "file_id", file_order("split", "serial"), *typed_fields(schema)
    )


def stream_csv_typed(
    spark: SparkSession,
    uri: str,
    schema: StructType,
    max_batch_bytes: int | None = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream records from new files at `uri`, mapped to `schema` as in `scan_csv_typed`."""
    lines = (
        create_file_stream_reader(spark, LINE_SCHEMA, max_batch_bytes)
        .options(**CSV_OPTIONS)
        .csv(uri)
    )
    file_id, _ = scanned_file_key(spark, uri)
    return lines.select(file_id, split_fields(F.col("line")).alias("fields")).select(
        "file_id", *typed_fields(schema)
    )


def scan_csv_by_header(
    spark: SparkSession, uri: str, column_names: Sequence[str]
) -> DataFrame:
    """Read `column_names` as strings using each file's header, along with source metadata."""
    return bind_by_header(scan_csv_records(spark, uri), column_names)


def scan_csv_records(
    spark: SparkSession, uri: str, whole_file_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Read numbered records from all files at `uri`, with the same schema as `parse_csv_records`.

    A small file is read as a single row, so its header and record numbers need no shuffle. Files that are
    compressed or larger than `whole_file_bytes` are read line by line in splits, which are then ordered.
    """
    is_small = (F.col("_metadata.file_size") <= whole_file_bytes) & ~is_compressed()
    records = parse_csv_records(scan_uncompressed_files(spark, uri, only=is_small))
    remaining_lines = spark.read.text(uri, recursiveFileLookup=True).where(~is_small)
    if remaining_lines.isEmpty():
        return records
    return records.unionByName(_with_fields(_number_split_lines(remaining_lines, uri)))


def parse_csv_records(files: DataFrame) -> DataFrame:
    """Parse the full contents of `files` into one row per CSV record.

    Returns the file key, `file_order`, `record_no` (1-based, excluding the header and blank lines),
    the file's `header` names, the raw `line` and its `fields` with quotes preserved.
    """
    return _explode_line_blocks(_split_into_line_blocks(files))


def parse_dropped_csv_files(dropped_files: DataFrame) -> DataFrame:
    """Parse a table of delivered files as in `parse_csv_records`, without writing them to the lake."""
    blocks = _split_into_line_blocks(as_whole_files(dropped_files))
    return _explode_line_blocks(repartition_small_input(blocks, "file_id", "n_before"))


def field_at(position: int) -> Column:
    """Return the unquoted field at the 0-based `position`, or null if the record has too few fields."""
    return unquote(F.get("fields", position))


def field_by_name(name: str) -> Column:
    """Return the unquoted field for the last header column called `name`, or null if either is missing."""
    reverse_position = F.array_position(F.reverse("header"), name)
    position = F.when(reverse_position > 0, F.size("header") - reverse_position).cast(
        "int"
    )
    return unquote(F.get("fields", position))


def typed_fields(schema: StructType) -> list[Column]:
    """Return columns that cast a record's fields to `schema` by position, as in `scan_csv_typed`."""
    return [
        _typed(empty_to_null(field_at(index)), field)
        for index, field in enumerate(schema)
    ]


def bind_by_header(records: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Select each record's source metadata and its string values for `column_names`."""
    values = (field_by_name(name).alias(name) for name in column_names)
    return records.select(*FILE_KEY, FILE_ORDER, "record_no", *values)


def explode_named_fields(records: DataFrame) -> DataFrame:
    """Unpivot each record into one (`column_name`, `value`) row per header column. No schema is required."""
    exploded = records.select(
        *FILE_KEY,
        "record_no",
        "fields",
        F.posexplode("header").alias("index", "column_name"),
    )
    value = unquote(F.get("fields", "index")).alias("value")
    return exploded.select(*FILE_KEY, "record_no", "column_name", value)


def _typed(raw_value: Column, field: StructField) -> Column:
    value = (
        parse_integer(raw_value)
        if isinstance(field.dataType, IntegralType)
        else raw_value
    )
    return value.try_cast(field.dataType).alias(field.name)


def _split_into_line_blocks(files: DataFrame) -> DataFrame:
    """Split file contents into blocks of `lines`, each with its `header` and record offset `n_before`."""
    lines = F.col("lines")
    files = files.select(*FILE_KEY, split_lines(F.col("content")).alias("lines"))
    files = files.withColumn("header", header_names(F.get(lines, 0)))

    def build_block(offset: Column) -> Column:
        return F.struct(
            offset.alias("n_before"),
            F.slice(lines, offset + 2, LINES_PER_BLOCK).alias("lines"),
        )

    offsets = F.sequence(F.lit(0), F.size(lines), F.lit(LINES_PER_BLOCK))
    return files.select(
        *FILE_KEY, "header", F.inline(F.transform(offsets, build_block))
    )


def _explode_line_blocks(blocks: DataFrame) -> DataFrame:
    lines = blocks.select(
        *FILE_KEY, "header", "n_before", F.posexplode("lines").alias("index", "line")
    )
    return _with_fields(
        lines.withColumn(
            "record_no", F.col("n_before").cast("long") + F.col("index") + 1
        )
    )


def _position_in_split() -> list[Column]:
    """Return the split offset and row ID. Selected directly on a scan, IDs follow line order even on retry."""
    return [
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("serial"),
    ]


def _number_split_lines(scan: DataFrame, uri: str) -> DataFrame:
    # Materialize first, because two scans of the same files may produce different splits and row IDs.
    lines = scan.where(~is_blank("value")).select(
        *scanned_file_key(scan.sparkSession, uri),
        F.col("_metadata.file_path").alias("source_file"),
        *_position_in_split(),
        F.col("value").alias("line"),
    )
    lines = materialize(lines, "csv-lines")
    splits = lines.groupBy("source_file", "split").agg(
        F.count("*").alias("n_lines"),
        F.min("serial").alias("first_serial"),
        F.min_by("line", "serial").alias("first_line"),
    )
    file_window = Window.partitionBy("source_file").orderBy("split")
    line_offset = F.sum("n_lines").over(file_window) - F.col("n_lines")
    splits = splits.select(
        "source_file",
        "split",
        (line_offset - F.col("first_serial")).alias("shift"),
        F.first("first_line").over(file_window).alias("header"),
    ).withColumn("header", header_names(F.col("header")))
    joined = lines.join(
        materialize_unless_small(splits, "csv-splits"), ["source_file", "split"]
    )
    return joined.withColumn("record_no", F.col("serial") + F.col("shift")).where(
        "record_no > 0"
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    fields = split_fields(F.col("line")).alias("fields")
    return lines.select(
        *FILE_KEY, file_order("record_no"), "record_no", "header", "line", fields
    )
