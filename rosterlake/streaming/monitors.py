"""Streaming metrics for the feed and its files. Each micro-batch writes only its changes and reads no prior output."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType

from rosterlake.functions.hashing import hash_bucket
from rosterlake.functions.times import (
    timestamp_to_ntz,
    get_run_timestamp,
    start_of_hour,
)
from rosterlake.plans.feeds import is_late, missing_value_flags
from rosterlake.schemas import CLOCK, LONG, TEXT, build_schema
from rosterlake.storage.lake import DataLake
from rosterlake.streaming.contributions import compute_payroll_deltas
from rosterlake.streaming.keyed import KeyedTable
from rosterlake.streaming.stream import (
    QUARANTINE,
    AVAILABLE_NOW_TRIGGER,
    Stream,
    Trigger,
)

# How long after its deadline a file may arrive without triggering an alert.
GRACE_PERIOD = "INTERVAL 1 HOUR"
# Number of salt buckets used to spread one file's manifest entries across state partitions.
ENTRY_SALT_BUCKETS = 16


class HourlyCountStream(Stream):
    """Counts records and missing values per export hour and source system. Quarantines late and undated records.

    Counts are additive, so micro-batches may arrive in any order.
    """

    dataset = "hourly_counts"
    keys = build_schema(hour_start=CLOCK, source_system=TEXT)
    schema = build_schema(
        keys, n_records=LONG, n_null_id=LONG, n_null_name=LONG, n_null_salary=LONG
    )

    def __init__(self, spark: SparkSession, lake: DataLake):
        super().__init__(spark, lake)
        sum_by_key = partial(_sums, keys=self.keys.names)
        self._table = KeyedTable(
            spark, f"{self.root}/counts", self.schema, self.keys.names, sum_by_key
        )

    def start(
        self, feed: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> list[StreamingQuery]:
        """Start or resume reading the streaming `feed`."""
        should_quarantine = F.coalesce(is_late(), F.lit(True))
        return [
            self._for_each_new_batch(
                feed.where(~should_quarantine), self._add, self._table.versions, trigger
            ),
            self._append_parquet(feed.where(should_quarantine), QUARANTINE, trigger),
        ]

    def read(self) -> DataFrame:
        """Return the current counts, including hours that are still open."""
        return self._table.read()

    def set_aside(self) -> DataFrame:
        """Return the records quarantined as late or undated."""
        return self.spark.read.parquet(f"{self.root}/{QUARANTINE}")

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        null_counts = (
            F.count_if(is_null).alias(name)
            for name, is_null in missing_value_flags().items()
        )
        grouped = batch_df.groupBy(
            start_of_hour(F.col("exported_at")).alias("hour_start"), "source_system"
        )
        self._table.merge(
            grouped.agg(F.count("*").alias("n_records"), *null_counts), batch_id
        )


class PayrollStream(Stream):
    """Maintains headcount and payroll per department, based on each employee's latest record.

    Spark aggregations cannot retract a value, so each micro-batch sums the deltas from `compute_payroll_deltas`.
    """

    dataset = "live_payroll"

    def __init__(self, spark: SparkSession, lake: DataLake):
        super().__init__(spark, lake)
        # A delta may overflow 64 bits even when the totals before and after it do not.
        delta_schema = build_schema(
            department=TEXT, headcount=LONG, payroll=DecimalType(38)
        )
        sum_by_key = partial(_sums, keys=["department"])
        self._totals = KeyedTable(
            spark, f"{self.root}/totals", delta_schema, ["department"], sum_by_key
        )

    def start(
        self, feed: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> list[StreamingQuery]:
        """Start or resume reading the streaming `feed`."""
        return [
            self._for_each_new_batch(
                compute_payroll_deltas(feed), self._add, self._totals.versions, trigger
            )
        ]

    def read(self) -> DataFrame:
        """Return the totals for departments with a positive headcount."""
        return (
            self._totals.read()
            .where(F.col("headcount") > 0)
            .withColumn("payroll", F.col("payroll").cast("long"))
        )

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        payroll_delta = (
            F.col("salary").cast("decimal(20,0)") * F.col("sign").cast("byte")
        ).alias("payroll")
        deltas_df = batch_df.select(
            "department", F.col("sign").alias("headcount"), payroll_delta
        )
        self._totals.merge(_sums(deltas_df, ["department"]), batch_id)


class OverdueFileStream(Stream):
    """Joins manifest entries to file drops and alerts on late or missing files.

    An entry is stored as missing on arrival, then upserted with the drop time on each match. A file may
    arrive any time before or after its entry, so the join keeps both sides in state without a watermark.
    """

    dataset = "overdue_files"
    entry = build_schema(entry_id=LONG, file_id=LONG, due_at=CLOCK)

    def __init__(self, spark: SparkSession, lake: DataLake):
        super().__init__(spark, lake)
        table_schema = build_schema(self.entry, dropped_at=CLOCK)
        self._entries = KeyedTable(
            spark,
            f"{self.root}/entries",
            table_schema,
            self.entry.names,
            self._first_drops,
        )

    def start(
        self,
        entries: DataFrame,
        drops: DataFrame,
        trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    ) -> list[StreamingQuery]:
        """Start or resume reading the streams of manifest `entries` and file `drops`."""
        deadlines_df = entries.dropna(subset="due_at").select(*self.entry.names)
        salted_df = deadlines_df.withColumn(
            "salt", hash_bucket(ENTRY_SALT_BUCKETS, "entry_id").cast("int")
        )
        replicated_df = drops.select(
            "file_id",
            "dropped_at",
            F.explode(F.lit(list(range(ENTRY_SALT_BUCKETS)))).alias("salt"),
        )
        matched_df = salted_df.join(replicated_df, ["file_id", "salt"]).drop("salt")
        updates_df = matched_df.unionByName(deadlines_df, allowMissingColumns=True)
        return [
            self._for_each_new_batch(
                updates_df, self._add, self._entries.versions, trigger, "append"
            )
        ]

    def read(self, now: datetime | None = None) -> DataFrame:
        """Return the `late` or `missing` entries, limited to those overdue as of `now` if given."""
        cutoff = F.col("due_at") + F.expr(GRACE_PERIOD)
        status = F.when(F.col("dropped_at").isNull(), "missing").when(
            F.col("dropped_at") > cutoff, "late"
        )
        alerts = (
            self._entries.read().withColumn("status", status).dropna(subset="status")
        )
        return (
            alerts
            if now is None
            else alerts.where(cutoff < timestamp_to_ntz(get_run_timestamp(now)))
        )

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        self._entries.merge(self._first_drops(batch_df), batch_id)

    def _first_drops(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.entry.names).agg(
            F.min("dropped_at").alias("dropped_at")
        )


def _sums(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in rows.columns if name not in keys)
    )
