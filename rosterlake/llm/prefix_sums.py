"""Distributed per-source prefix sums of row sizes, used to truncate each source at an exact budget.

Each source is range-partitioned by key, with more ranges for larger sources, and each range is sorted
independently. Adding the total of the preceding ranges to the running sums within a range gives prefix
sums over the whole source. Rows are aggregated by key first, so duplicate keys cannot skew a range.
"""

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterlake.llm.corpus import column, stage
from rosterlake.operators.frames import create_local_dataframe
from rosterlake.session import get_slice_count

# A broadcast plan has one row per source or key range. This limit and the shuffle partition count bound its size.
MAX_SOURCES = 100_000

Source = str | None


class PrefixSumIndex:
    """Prefix sums of `size` within each `source`, ordered by a `key` generated with `random_key`.

    `sizes` maps each source to its total size.
    """

    def __init__(self, rows: DataFrame):
        key_sizes = rows.groupBy("source", "key").agg(
            F.sum("size").alias("size"), F.count("*").alias("n_rows")
        )
        ranged_df = _with_key_ranges(stage(key_sizes, "key-sizes").read())
        self._rows = rows
        self.sizes = Counter()
        range_offsets = []
        range_totals = ranged_df.groupBy("source", "range").agg(F.sum("size")).collect()
        for source, range_id, total in sorted(
            range_totals, key=lambda row: row["range"]
        ):
            range_offsets.append((source, range_id, self.sizes[source]))
            self.sizes[source] += total
        running_window = (
            Window.partitionBy("source", "range")
            .orderBy("key")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        offsets_df = join_plan(
            ranged_df,
            range_offsets,
            "source string, range long, carried long",
            n_keys=2,
        )
        self._sums = offsets_df.withColumn(
            "before",
            F.col("carried") + F.sum("size").over(running_window) - F.col("size"),
        )

    def take(self, budgets: Mapping[Source, int]) -> DataFrame:
        """Add `taken`, the amount selected from each row so that every source meets its budget exactly.

        A budget must not exceed its source's total size. Instead of shuffling the rows, each is compared
        with the cutoff key at which its source's budget is exhausted.
        """
        prefix_sums = join_plan(
            self._sums, budgets.items(), "source string, budget long"
        )
        remaining_budget = F.col("budget") - F.col("before")
        cutoff_df = prefix_sums.where(remaining_budget.between(1, F.col("size")))
        cutoffs = cutoff_df.select(
            "source",
            "key",
            remaining_budget.alias("left"),
            (F.col("n_rows") > 1).alias("tied"),
        ).collect()
        rows = join_plan(
            self._rows, cutoffs, "source string, last_key long, left long, tied boolean"
        )
        at_cutoff = F.col("key").eqNullSafe(F.col("last_key"))
        taken = (
            F.when(F.col("key") < F.col("last_key"), F.col("size"))
            .when(at_cutoff, F.col("left"))
            .otherwise(0)
        )
        if not any(cutoff.tied for cutoff in cutoffs):
            return rows.select(*self._rows.columns, taken.alias("taken"))

        # Any number of rows may share a cutoff key. Break ties by assigning new keys and recursing.
        is_tied = at_cutoff & F.col("tied")
        rekeyed_df = rows.where(is_tied).withColumn(
            "key", random_key(F.monotonically_increasing_id())
        )
        tied_index = PrefixSumIndex(
            stage(rekeyed_df.select(*self._rows.columns), "tied-rows").read()
        )
        untied_df = rows.where(~is_tied).select(
            *self._rows.columns, taken.alias("taken")
        )
        return untied_df.unionByName(
            tied_index.take(
                {cutoff.source: cutoff.left for cutoff in cutoffs if cutoff.tied}
            )
        )


def random_key(*columns: Column) -> Column:
    """Hash `columns` into a deterministic, uniformly distributed 63-bit key."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 1)


def count_by_source(
    docs: DataFrame, source_column: str = "source"
) -> dict[Source, int]:
    """Return the row count per source, sorted by source in code point order with null last."""
    counts = (
        docs.groupBy(column(source_column).cast("string"))
        .count()
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(counts) > MAX_SOURCES:
        raise ValueError(
            f"{source_column} has over {MAX_SOURCES} values; group them into sources first"
        )
    return dict(sorted(counts, key=lambda row: (row[0] is None, row[0])))


def join_plan(
    rows: DataFrame, plan: Iterable[Sequence], schema: str, n_keys: int = 1
) -> DataFrame:
    """Broadcast the small `plan` table and left join it, using its first `n_keys` columns as null-safe join keys."""
    plan_df = create_local_dataframe(
        rows.sparkSession, plan, StructType.fromDDL(schema)
    )
    key_aliases = {name: f"planned_{name}" for name in plan_df.columns[:n_keys]}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return rows.join(
        F.broadcast(plan_df.withColumnsRenamed(key_aliases)), join_conditions, "left"
    ).drop(*key_aliases.values())


def _with_key_ranges(keys: DataFrame) -> DataFrame:
    """Add `range`, the index of each key's range partition within its source."""
    spark = keys.sparkSession
    counts = count_by_source(keys)
    keys_per_range = sum(counts.values()) / max(
        get_slice_count(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    n_ranges = [
        (source, math.ceil(count / keys_per_range)) for source, count in counts.items()
    ]
    # Keys are uniformly distributed, so equal-width ranges are balanced without sampling.
    key_range = F.shiftright(F.shiftright("key", 31) * F.col("n_ranges"), 32)
    return join_plan(keys, n_ranges, "source string, n_ranges long").withColumn(
        "range", key_range
    )
