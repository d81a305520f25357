"""Fast path for parsing JSON arrays in the format produced by `write_json_arrays`.

An array is *regular* if each object starts on a new line and has exactly the expected keys, in order, each
with a null or a value of the expected type. Such files need no further schema validation.
"""

import json
import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.json import ParseOptions, ReadOptions, read_json
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterlake.schemas import LONG, TEXT, build_schema

_WHITESPACE_PATTERN = r"[ \n]*"
_VALUE_PATTERNS = {
    TEXT: r'null|"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u00[0-9a-fA-F]{2})*"',
    LONG: r"null|0|-?[1-9][0-9]*",
}


def read_regular_arrays(files_df: DataFrame, schema: StructType) -> DataFrame:
    """Expand each file containing a regular array into one row per object, in a new `regular` struct column.

    The other columns of those rows are null. All other files pass through unchanged, with a null `regular`.
    """
    parse_partition = partial(
        _parse_json_files, to_arrow_schema(schema), _build_array_pattern(schema)
    )
    return files_df.mapInArrow(
        parse_partition, build_schema(files_df.schema.toNullable(), regular=schema)
    )


def _build_array_pattern(schema: StructType) -> str:
    field_patterns = (
        f"{re.escape(json.dumps(field.name))} ?: ?(?:{_VALUE_PATTERNS.get(field.dataType, 'null')})"
        for field in schema
    )
    record_pattern = (
        rf"{_WHITESPACE_PATTERN}\{{{_WHITESPACE_PATTERN}"
        + f",{_WHITESPACE_PATTERN}".join(field_patterns)
        + rf"{_WHITESPACE_PATTERN}\}}"
    )
    return rf"\A\[{record_pattern}(?:,\n{record_pattern})*{_WHITESPACE_PATTERN}\]{_WHITESPACE_PATTERN}\z"


def _parse_json_files(
    schema: pa.Schema, pattern: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for file_row in (
        batch.slice(index, 1) for batch in batches for index in range(len(batch))
    ):
        records = _try_parse_regular_array(file_row["content"][0], schema, pattern)
        if records is None:
            yield file_row.append_column("regular", pa.nulls(1, pa.struct(schema)))
            continue
        for record_batch in records.to_batches():
            null_columns = {
                field.name: pa.nulls(len(record_batch), field.type)
                for field in file_row.schema
            }
            yield pa.record_batch(
                {**null_columns, "regular": record_batch.to_struct_array()}
            )


def _try_parse_regular_array(
    content: pa.Scalar, schema: pa.Schema, pattern: str
) -> pa.Table | None:
    if not pc.match_substring_regex(content, pattern).as_py():
        return None
    # Arrow expects no commas between objects. The replacement is safe because no string contains a raw newline.
    json_bytes = (
        content.as_buffer().to_pybytes().strip(b"[] \n").replace(b"},\n", b"} \n")
    )
    options = ParseOptions(explicit_schema=schema, newlines_in_values=True)
    try:
        records = read_json(
            pa.BufferReader(json_bytes),
            ReadOptions(use_threads=False, block_size=len(json_bytes)),
            options,
        )
        records.validate(full=True)
    except pa.ArrowInvalid:
        # 64-bit integer overflow or invalid UTF-8.
        return None
    return records
