"""Quarantine CSV records that do not match the schema and that a typed read would silently corrupt."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from rosterlake.sinks.parquet import write_dataset
from rosterlake.sources.csv_files import field_at, typed_fields
from rosterlake.sources.origin import FILE_KEY

log = logging.getLogger(__name__)

ACCEPTED, QUARANTINED = "accepted", "quarantined"


class QuarantineResult(NamedTuple):
    """The accepted and quarantined records, read back from storage."""

    accepted: DataFrame
    quarantined: DataFrame


def split_malformed(
    records: DataFrame, schema: StructType, uri: str
) -> QuarantineResult:
    """Split records into the `outcome=accepted` and `outcome=quarantined` partitions, overwriting `uri`.

    `records` is the output of `parse_csv_records`. Accepted records are stored with their typed values,
    and malformed ones with their `raw_line`, `n_fields` and `reason`. Both partitions are written in a
    single pass, so every record is in exactly one.
    """
    typed_df = records.select("*", *typed_fields(schema)).withColumn(
        "reason", _get_quarantine_reason(schema)
    )
    is_valid = F.col("reason").isNull()
    output_df = typed_df.select(
        *FILE_KEY,
        "record_no",
        *(F.when(is_valid, F.col(name)).alias(name) for name in schema.names),
        F.when(~is_valid, F.col("line")).alias("raw_line"),
        F.size("fields").alias("n_fields"),
        "reason",
        F.when(is_valid, ACCEPTED).otherwise(QUARANTINED).alias("outcome"),
    )
    result = write_dataset(
        output_df, uri, partition_by="outcome", n_bad=F.count("reason")
    )
    log.info("quarantined %d of %d records", result.metrics["n_bad"], result.n_rows)
    stored_df = result.read()

    def read_partition(outcome: str, *columns: str) -> DataFrame:
        return stored_df.where(F.col("outcome") == outcome).select(
            *FILE_KEY, "record_no", *columns
        )

    return QuarantineResult(
        read_partition(ACCEPTED, *schema.names),
        read_partition(QUARANTINED, "raw_line", "n_fields", "reason"),
    )


def _get_quarantine_reason(schema: StructType) -> Column:
    n_fields = F.size("fields")
    reason = F.when(n_fields < len(schema), "too_few_fields")
    reason = reason.when(n_fields > len(schema), "too_many_fields")
    for position, field in enumerate(schema):
        if not isinstance(field.dataType, StringType):
            cast_failed = F.col(field.name).isNull() & (field_at(position) != "")
            reason = reason.when(cast_failed, f"bad_{field.name}")
    return reason
