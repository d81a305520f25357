"""Spark helpers shared by the corpus operators for reading text, adding columns and filtering rows."""

from collections.abc import Callable, Iterator, Mapping
from typing import Any, Generic, TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from rosterlake.llm.arrays import batch_by_weight
from rosterlake.operators.joins import skew_aware_join
from rosterlake.session import defaults
from rosterlake.sinks.parquet import WriteResult
from rosterlake.storage.scratch import write_scratch

# Text is passed to NumPy in chunks of this size to bound worker memory and stay cache-friendly.
CHUNK_BYTES = 1 << 20

STAGE_SPARK_CONF = {
    # Shuffle files are not needed once a step is staged, and would otherwise fill the disks until the next GC.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

Tool = TypeVar("Tool")


class WorkerSingleton(Generic[Tool]):
    """An object created once per Python worker and reused across tasks, along with its caches.

    The state captured by `make` is broadcast, so its size must be bounded. New workers create their own instance.
    """

    def __init__(self, spark: SparkSession, make: Callable[[], Tool]):
        self._shared = spark.sparkContext.broadcast({"make": cloudpickle.dumps(make)})

    def get(self) -> Tool:
        """Return this process's instance, creating it on first use."""
        state = self._shared.value
        if "made" not in state:
            state["made"] = cloudpickle.loads(state["make"])()
        return state["made"]


def column(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def sanitize_text(name: str) -> Column:
    """Return a column as valid UTF-8 text, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))


def document_identity(id_column: str, text_column: str) -> Column:
    """Build the `identity` struct (`id`, `text_hash`), which distinguishes documents even if ids repeat."""
    identity = F.struct(column(id_column), F.xxhash64(sanitize_text(text_column)))
    # Match the nullability of a stored identity, or joining the two would cast the join key and reshuffle.
    return identity.cast("struct<id: long, text_hash: long>").alias("identity")


def document_sort_key() -> Column:
    """Return a sort key for staged rows: by `identity`, null ids last, with the unique `serial` as tiebreaker."""
    return F.struct(F.isnull("identity.id").alias("unnamed"), "identity", "serial")


def wrap_rows(docs: DataFrame, *helper_columns: Column) -> DataFrame:
    """Nest each row in a `row` struct so that its column names cannot collide with `helper_columns`."""
    return docs.select(
        F.struct(*map(column, docs.columns)).alias("row"), *helper_columns
    )


def unwrap_rows(rows: DataFrame, /, **new_columns: Column) -> DataFrame:
    """Flatten the `row` struct and append `new_columns`, which replace any fields of the same name."""
    replaced_names = {name.lower() for name in new_columns}
    names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in replaced_names
    ]
    original_columns = (F.col("row")[name].alias(name) for name in names)
    return rows.select(
        *original_columns, *(value.alias(name) for name, value in new_columns.items())
    )


def iter_chunks(values: pa.Array, size: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive chunks of about `size` text bytes or list items. Structs are sized by their first field."""
    payload = values.field(0) if pa.types.is_struct(values.type) else values
    length_fn = (
        pc.list_value_length if pa.types.is_list(payload.type) else pc.binary_length
    )
    return (
        values[row_slice]
        for row_slice in batch_by_weight(
            length_fn(payload).fill_null(0).to_numpy(), size
        )
    )


def with_computed_columns(
    docs: DataFrame,
    source: Column,
    schema_ddl: str,
    compute: Callable[[pa.Array], Mapping[str, Any]],
) -> DataFrame:
    """Add the columns declared in `schema_ddl` by applying `compute` to each chunk of `source`.

    No shuffle is needed, and only `source` is serialized to Python.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    @F.arrow_udf(schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for result in map(compute, iter_chunks(batch)):
                arrays = [
                    pa.array(result[field.name], field.type) for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    rows = wrap_rows(docs, compute_columns(source).alias("added"))
    return unwrap_rows(rows, **{name: F.col("added")[name] for name in schema.names})


def stage(rows: DataFrame, label: str, **metrics: Column) -> WriteResult:
    """Materialize a step to shared scratch storage, so that executor loss only recomputes the current step."""
    with defaults(rows.sparkSession, STAGE_SPARK_CONF):
        return write_scratch(rows, label, **metrics)


def sample_texts(docs: DataFrame, text_column: str, n_rows: int) -> DataFrame:
    """Sample up to `n_rows` full texts from across the table into a single-partition `text` column."""
    fraction = min(1.0, n_rows / max(docs.count(), 1))
    sample = docs.select(column(text_column)).sample(fraction=fraction, seed=0)
    return (
        sample.select(sanitize_text(text_column).alias("text"))
        .repartition(1)
        .limit(n_rows)
    )


def filter_documents(
    docs: DataFrame, keep_flags: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Filter `docs` using `keep_flags`, which has one (`identity`, `kept`) row per input row.

    Among rows with the same id and text, at most one is kept, with the other columns breaking the tie.
    """
    by_identity = keep_flags.groupBy("identity").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    dropped_or_duplicated = by_identity.where(
        ~F.col("kept") | (F.col("n_rows") > 1)
    ).drop("n_rows")
    exceptions = stage(
        dropped_or_duplicated, "exceptions", n_repeated=F.count_if("kept")
    )
    rows = wrap_rows(docs, document_identity(id_column, text_column))
    filtered = skew_aware_join(rows, exceptions.read(), "identity", how="left_anti")
    if exceptions.metrics["n_repeated"]:
        duplicates = skew_aware_join(
            rows, exceptions.read().where("kept"), "identity", how="left_semi"
        )
        filtered = filtered.unionByName(
            duplicates.groupBy("identity").agg(
                F.min_by("row", F.to_json("row")).alias("row")
            )
        )
    return unwrap_rows(filtered)
