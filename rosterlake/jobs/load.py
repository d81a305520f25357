"""Load, export and restore the warehouse table.

Each load creates the table if needed, writes rejected rows to `rejects_uri` with a `reason`,
and applies the remaining rows atomically.
"""

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.functions.numbers import parse_padded_integer
from rosterlake.functions.times import format_ntz, format_timestamp
from rosterlake.jobs.stages import Counts
from rosterlake.operators.clean import AUDIT_COLUMN
from rosterlake.plans.changes import (
    build_latest_warehouse_rows,
    apply_department_updates,
)
from rosterlake.plans.feeds import FEED_ORDER, get_current_departments
from rosterlake.schemas import EMPLOYEE_SCHEMA, PROCESSED_JSON_SCHEMA
from rosterlake.sinks.parquet import WriteResult, write_dataset, write_small_dataset
from rosterlake.sources.json_files import PublishedJsonArrays
from rosterlake.storage.publications import get_current_publication
from rosterlake.storage.scratch import materialize
from rosterlake.warehouse.table import ACCEPTED, WarehouseTable

log = logging.getLogger(__name__)


class MissingKeyError(ValueError):
    """Raised when published JSON objects are missing a required key."""


def load_rows(processed: DataFrame, table: WarehouseTable, rejects_uri: str) -> Counts:
    """Overwrite the table with the output of the typed transform."""
    audit_ts = format_timestamp(F.col(AUDIT_COLUMN))
    return _load(
        processed,
        table,
        lambda df: table.replace(df.withColumn(AUDIT_COLUMN, audit_ts)),
        rejects_uri,
    )


def load_parquet(
    spark: SparkSession, dataset_uri: str, table: WarehouseTable, rejects_uri: str
) -> Counts:
    """Overwrite the table with a Parquet dataset written by the typed transform."""
    return load_rows(spark.read.parquet(dataset_uri), table, rejects_uri)


def load_json(
    spark: SparkSession, folder: str, table: WarehouseTable, rejects_uri: str
) -> Counts:
    """Overwrite the table with the currently published JSON arrays, which have no `dept_id`.

    The table is left unchanged if the publication is absent, incomplete or missing records, if a file is
    invalid, or if an object is missing a key. Rows with a non-integer id are also rejected.
    """
    published = PublishedJsonArrays(spark, folder)
    raw_id = F.col("emp_id")
    parsed_id = parse_padded_integer(raw_id)
    df = published.checked_for_keys(PROCESSED_JSON_SCHEMA).withColumns(
        {"emp_id": parsed_id, "emp_id_text": F.when(parsed_id.isNull(), raw_id)}
    )
    flagged = _with_rejection_reason(
        df, table, F.when(F.col("emp_id_text").isNotNull(), "bad_emp_id")
    )
    staged = table.stage(
        flagged.withColumn(ACCEPTED, F.col("reason").isNull()),
        n_lacking=F.count_if("lacks_key"),
    )
    log.info("read %d records from %s", staged.n_rows, folder)
    if n_incomplete := staged.metrics["n_lacking"]:
        raise MissingKeyError(
            f"{n_incomplete} objects in {folder} lack one of {', '.join(PROCESSED_JSON_SCHEMA.names)}"
        )
    if published.n_records not in (None, staged.n_rows):
        raise ValueError(
            f"{folder} holds {staged.n_rows} records, but {published.n_records} were published"
        )

    n_rejected = write_small_dataset(
        staged.read().where(~F.col(ACCEPTED)).drop(ACCEPTED, "lacks_key"), rejects_uri
    ).n_rows
    table.ensure()
    n_loaded = table.replace_with_staged(staged)
    log.info(
        "loaded %d rows into %s, rejected %d",
        n_loaded,
        table.definition.name,
        n_rejected,
    )
    return {
        "records_read": staged.n_rows,
        "loaded": n_loaded,
        "rows_rejected": n_rejected,
    }


def append_feed(
    employees: DataFrame, table: WarehouseTable, rejects_uri: str
) -> Counts:
    """Append feed records as delivered, using `landed_at` as the audit timestamp."""
    audit_ts = format_ntz(F.col("landed_at"))
    records = employees.select(FEED_ORDER, *EMPLOYEE_SCHEMA.names, "landed_at")
    return _load(
        records,
        table,
        lambda df: table.append(df.withColumn(AUDIT_COLUMN, audit_ts)),
        rejects_uri,
    )


def upsert_feed(
    employees: DataFrame,
    departments: DataFrame,
    table: WarehouseTable,
    rejects_uri: str,
    run_at: datetime | None = None,
) -> Counts:
    """Upsert the latest record for each `emp_id`. Records with a null id are rejected."""
    is_null_id = F.col("emp_id").isNull()
    latest = materialize(
        build_latest_warehouse_rows(employees, departments, run_at), "latest"
    )
    null_id_records = employees.where(is_null_id).select(*EMPLOYEE_SCHEMA.names)
    df = latest.unionByName(null_id_records, allowMissingColumns=True)
    merge = partial(table.merge, key="emp_id")
    return _load(df, table, merge, rejects_uri, F.when(is_null_id, "null_emp_id"))


def restate_departments(
    departments: DataFrame,
    table: WarehouseTable,
    rejects_uri: str,
    run_at: datetime | None = None,
) -> Counts:
    """Update the department columns of all loaded rows to their current values.

    A department whose current record exceeds a column width is rejected, and its rows are left unchanged.
    """
    updates = materialize(
        _with_rejection_reason(get_current_departments(departments), table), "updates"
    )
    n_rejected = write_small_dataset(
        updates.where(F.col("reason").isNotNull()), rejects_uri
    ).n_rows
    n_rows = table.restore(
        apply_department_updates(
            table.read(), updates.where(F.col("reason").isNull()), run_at
        )
    )
    log.info(
        "restated the %d rows of %s, rejected %d updates",
        n_rows,
        table.definition.name,
        n_rejected,
    )
    return {"loaded": n_rows, "updates_rejected": n_rejected}


def export_snapshot(table: WarehouseTable, uri: str) -> WriteResult:
    """Export the full table to Parquet, overwriting the dataset at `uri`."""
    result = write_dataset(table.read(), uri)
    log.info("exported %d rows of %s to %s", result.n_rows, table.definition.name, uri)
    return result


def restore_snapshot(snapshot: DataFrame, table: WarehouseTable) -> Counts:
    """Restore the table from `snapshot`, for example to roll back a bad refresh."""
    table.ensure()
    n_rows = table.restore(snapshot)
    log.info("restored %d rows of %s", n_rows, table.definition.name)
    return {"restored": n_rows}


def restore_stored_snapshot(
    spark: SparkSession, uri: str, table: WarehouseTable
) -> Counts:
    """Restore the snapshot at `uri`. A missing or incomplete export leaves the table unchanged."""
    return restore_snapshot(
        spark.read.parquet(get_current_publication(spark, uri).uri), table
    )


def _with_rejection_reason(
    df: DataFrame, table: WarehouseTable, *extra_reasons: Column
) -> DataFrame:
    """Add a `reason` column holding the rejection reason, or null for valid rows."""
    width_reason = F.concat(table.definition.too_wide_column(df), F.lit("_too_wide"))
    return df.withColumn("reason", F.coalesce(*extra_reasons, width_reason))


def _load(
    df: DataFrame,
    table: WarehouseTable,
    write_fn: Callable[[DataFrame], int],
    rejects_uri: str,
    *extra_reasons: Column,
) -> Counts:
    flagged = _with_rejection_reason(df, table, *extra_reasons)
    n_rejected = write_small_dataset(
        flagged.where(F.col("reason").isNotNull()), rejects_uri
    ).n_rows
    table.ensure()
    n_loaded = write_fn(flagged.where(F.col("reason").isNull()))
    log.info(
        "loaded %d rows into %s, rejected %d",
        n_loaded,
        table.definition.name,
        n_rejected,
    )
    return {"loaded": n_loaded, "rows_rejected": n_rejected}
