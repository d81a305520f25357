"""Streaming versions of the typed transform, applied to files and records as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterlake.operators.dedup import deduplicate_keep_first, keep_last
from rosterlake.plans.feeds import FEED_ORDER, get_latest_records, recency_order
from rosterlake.plans.typed import (
    clean_employees,
    join_all_departments,
    join_current_department,
)
from rosterlake.schemas import (
    CLOCK,
    DEPARTMENT_SCHEMA,
    EMPLOYEE_SCHEMA,
    LONG,
    build_schema,
)
from rosterlake.session import can_broadcast
from rosterlake.sinks.parquet import write_dataset
from rosterlake.sources.csv_files import stream_csv_typed
from rosterlake.storage.lake import DataLake
from rosterlake.storage.versioned import VersionedTable
from rosterlake.streaming.keyed import KeyedTable
from rosterlake.streaming.stream import (
    QUARANTINE,
    AVAILABLE_NOW_TRIGGER,
    Stream,
    Trigger,
)


class FileDropStream(Stream):
    """Appends the cleaned, enriched records of each CSV file dropped into a folder, exactly once."""

    dataset = "dropped_records"
    schema = build_schema(
        build_schema(file_id=LONG), EMPLOYEE_SCHEMA, DEPARTMENT_SCHEMA
    )

    def __init__(self, spark: SparkSession, lake: DataLake):
        super().__init__(spark, lake)
        self._output = VersionedTable(spark, f"{self.root}/records", self.schema)

    def start(
        self,
        raw_folder: str,
        departments: DataFrame,
        trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    ) -> list[StreamingQuery]:
        """Start or resume watching `raw_folder`. `departments` is the output of `get_current_departments`."""

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Join per micro-batch, because skewed department keys can only be counted and salted on a static DataFrame.
            self._output.append(
                join_current_department(batch_df, departments), batch_id
            )

        records = stream_csv_typed(self.spark, raw_folder, EMPLOYEE_SCHEMA)
        return [self._for_each_new_batch(records, append_batch, self._output, trigger)]

    def read(self) -> DataFrame:
        """Return all records written so far."""
        return self._output.read()


class FirstRecordStream(Stream):
    """Deduplicates by employee ID, emitting each ID's first record, cleaned and joined to departments.

    Micro-batches must arrive in feed order. Seen IDs stay in Spark's state store and never expire,
    since a duplicate may arrive at any time. On a cluster, state is kept on disk in RocksDB.
    """

    dataset = "first_records"
    schema = build_schema(
        EMPLOYEE_SCHEMA, build_schema(landed_at=CLOCK), DEPARTMENT_SCHEMA
    )

    def __init__(self, spark: SparkSession, lake: DataLake):
        super().__init__(spark, lake)
        self._output = VersionedTable(spark, f"{self.root}/records", self.schema)

    def start(
        self,
        feed: DataFrame,
        departments: DataFrame,
        trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    ) -> list[StreamingQuery]:
        """Start or resume reading the streaming `feed`."""
        # Streaming dropDuplicates keeps an arbitrary record within a micro-batch. Instead, union a running
        # count per ID with the records: an ID is new if its running count equals its count in the batch.
        counts_df = feed.groupBy("emp_id").agg(F.count("*").alias("n_so_far"))
        combined_df = counts_df.unionByName(
            feed.select(FEED_ORDER, *EMPLOYEE_SCHEMA.names, "landed_at"),
            allowMissingColumns=True,
        )
        is_new, departments = F.max("n_so_far") == F.count(
            FEED_ORDER
        ), departments.select(*DEPARTMENT_SCHEMA.names)

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            deduped_df = deduplicate_keep_first(
                batch_df, ["emp_id"], FEED_ORDER, is_new=is_new
            ).where("is_new")
            # Materialize before a salted join: it reads its left side twice, and each read of a batch updates state.
            left_df = (
                deduped_df
                if can_broadcast(departments)
                else write_dataset(deduped_df, f"{self.root}/batch").read()
            )
            self._output.append(join_all_departments(left_df, departments), batch_id)

        return [
            self._for_each_new_batch(combined_df, append_batch, self._output, trigger)
        ]

    def read(self) -> DataFrame:
        """Return all rows emitted so far."""
        return self._output.read()


class LatestRecordStream(Stream):
    """Maintains the latest record and record count per employee ID, regardless of arrival order.

    The table is the only state: each micro-batch is reduced to one row per ID and upserted by recency.
    """

    dataset = "latest_records"
    schema = build_schema(
        EMPLOYEE_SCHEMA, exported_at=CLOCK, row_seq=LONG, n_records=LONG
    )

    def __init__(self, spark: SparkSession, lake: DataLake):
        super().__init__(spark, lake)
        self._table = KeyedTable(
            spark, f"{self.root}/latest", self.schema, ["emp_id"], self._most_recent
        )

    def start(
        self, feed: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> list[StreamingQuery]:
        """Start or resume reading the streaming `feed`."""
        return [
            self._for_each_new_batch(feed, self._merge, self._table.versions, trigger),
            self._append_parquet(feed.where(F.isnull("emp_id")), QUARANTINE, trigger),
        ]

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        return self._table.read()

    def set_aside(self) -> DataFrame:
        """Return the records quarantined for a null `emp_id`."""
        return self.spark.read.parquet(f"{self.root}/{QUARANTINE}")

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.merge(
            clean_employees(get_latest_records(batch_df, n_records=F.count("*"))),
            batch_id,
        )

    @staticmethod
    def _most_recent(df: DataFrame) -> DataFrame:
        return keep_last(df, ["emp_id"], recency_order(), n_records=F.sum("n_records"))
