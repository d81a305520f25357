"""A table with one row per key, maintained by streaming upserts."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterlake.operators.dedup import keep_last
from rosterlake.schemas import LONG, build_schema
from rosterlake.storage.versioned import VersionedTable

BATCH_ID = "batch_id"


class KeyedTable:
    """A merge-on-read table. Merges append only a batch's rows, so cost scales with batch size, not table size.

    Reads reduce each key's rows to one with `combine`, which keeps the latest by default.
    Every `compact_every` batches, compaction replaces the stored rows with that result.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame] | None = None,
        compact_every: int = 20,
    ):
        self.versions = VersionedTable(spark, root, build_schema(schema, batch_id=LONG))
        self._compact_every = compact_every
        self._combine = combine or partial(keep_last, keys=keys, order_by=BATCH_ID)

    def merge(self, changes_df: DataFrame, batch_id: int) -> None:
        """Merge `changes_df`, which must have at most one row per key, into the table."""
        batch_df = changes_df.withColumn(BATCH_ID, F.lit(batch_id))
        if (batch_id + 1) % self._compact_every:
            self.versions.append(batch_df, batch_id)
        else:
            self.versions.replace(
                self._combine(batch_df.unionByName(self.versions.read())), batch_id
            )

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._combine(self.versions.read()).drop(BATCH_ID)
