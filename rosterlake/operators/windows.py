"""Ordered window calculations that stay parallel under key skew.

A plain window sorts all rows of a key in one task. Here a hot key is range-partitioned into *slices* of
roughly equal size. Each slice gets its own window, and a one-row summary per slice propagates results
across slice boundaries. The choice of boundaries affects only load balancing, never the result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rosterlake.session import get_slice_count

# With `get_slice_count`, limits the size of the sample, boundaries and summaries; the last two are broadcast.
SAMPLED_ROWS_PER_SLICE = 32


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation that can be evaluated per slice and combined without changing the result."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column] = F.coalesce


def last_preceding_value(value: Column) -> WindowMeasure:
    """Build a measure for the last non-null `value` in the key's preceding rows."""
    return WindowMeasure(
        value,
        over=lambda col, window: F.last(col, ignorenulls=True).over(
            _preceding_rows_frame(window)
        ),
        summarize=lambda col, sort_key: F.max_by(
            col, F.when(col.isNotNull(), sort_key)
        ),
    )


def next_value(value: Column) -> WindowMeasure:
    """Build a measure for `value` in the key's next row. `value` must not be null."""
    return WindowMeasure(
        value, over=lambda col, window: F.lead(col).over(window), summarize=F.min_by
    )


def sum_preceding(value: Column) -> WindowMeasure:
    """Build a measure that sums `value` over the key's preceding rows, giving 0 for the first row."""
    return WindowMeasure(
        value,
        over=lambda col, window: F.coalesce(
            F.sum(col).over(_preceding_rows_frame(window)), F.lit(0)
        ),
        summarize=lambda col, sort_key: F.sum(col),
        combine=lambda partial, carry: partial + F.coalesce(carry, F.lit(0)),
    )


def sum_over_key(value: Column) -> WindowMeasure:
    """Build a measure that sums `value` over all rows of the key."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowMeasure(
        value,
        over=lambda col, window: F.sum(col).over(window.rowsBetween(*unbounded_frame)),
        summarize=lambda col, sort_key: F.sum(col),
        combine=lambda partial, carry: F.coalesce(carry, partial),
    )


class SlicedWindow:
    """A window partitioned by `key` and ordered by `order_by`, which must have no ties within a key.

    The constructor samples `reference_df` to find hot keys and their slice boundaries. The window can
    then be applied to any similarly distributed data, so `reference_df` may be a cheaper proxy for it.
    """

    def __init__(self, reference_df: DataFrame, key: str, order_by: Sequence[str]):
        self._key, self._order = key, list(order_by)
        boundaries = self._sample_cuts(reference_df)
        collected = boundaries.toArrow()
        self.hot_keys = collected["_hot_key"].to_pylist()
        self._most_cuts = max(map(len, collected["_cuts"]), default=0)
        self._cuts = (
            reference_df.sparkSession.createDataFrame(collected, boundaries.schema)
            if collected
            else None
        )

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add `_slice`, the number of the key's boundaries at or before each row, using binary search.

        Chained `apply` calls that preserve this column share one shuffle.
        """
        if not self.hot_keys or "_slice" in df.columns:
            return df
        sort_key = F.struct(*self._order)
        strides = [2**power for power in reversed(range(self._most_cuts.bit_length()))]

        def advance_search(index: Column, stride: Column) -> Column:
            boundary = F.try_element_at("_cuts", index + stride)
            return F.when(boundary <= sort_key, index + stride).otherwise(index)

        slice_id = F.when(F.col("_cuts").isNull(), 0).otherwise(
            F.aggregate(F.lit(strides), F.lit(0), advance_search)
        )
        joined = df.join(
            F.broadcast(self._cuts),
            F.col(self._key).eqNullSafe(F.col("_hot_key")),
            "left",
        )
        return joined.select(*df.columns, slice_id.alias("_slice"))

    def apply(self, df: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column for each named measure."""
        if not self.hot_keys:
            key_window = Window.partitionBy(self._key).orderBy(*self._order)
            return df.withColumns(
                {
                    name: measure.over(measure.value, key_window)
                    for name, measure in measures.items()
                }
            )

        slice_window = Window.partitionBy(self._key, "_slice").orderBy(*self._order)
        partial_results = self.sliced(df).withColumns(
            {
                name: measure.over(measure.value, slice_window)
                for name, measure in measures.items()
            }
        )
        same_slice = F.col(self._key).eqNullSafe(F.col("_hot_key")) & (
            F.col("_slice") == F.col("_hot_slice")
        )
        joined = partial_results.join(
            F.broadcast(self._carried(df, measures)), same_slice, "left"
        )
        result_cols = (
            measure.combine(F.col(name), F.col("_carried")[name]).alias(name)
            for name, measure in measures.items()
        )
        return joined.select(*df.columns, *result_cols)

    def _sample_cuts(self, df: DataFrame) -> DataFrame:
        n_slices = get_slice_count(df.sparkSession)
        step = SAMPLED_ROWS_PER_SLICE
        fraction = min(1.0, n_slices * step / max(df.count(), 1))
        sample = df.select(self._key, *self._order).sample(fraction=fraction, seed=0)
        sort_keys = F.sort_array(F.collect_list(F.struct(*self._order)))
        boundaries = F.filter(
            sort_keys, lambda _, index: (index > 0) & (index % step == 0)
        )
        key_boundaries = sample.groupBy(F.col(self._key).alias("_hot_key")).agg(
            boundaries.alias("_cuts")
        )
        return key_boundaries.where(F.size("_cuts") > 0)

    def _carried(self, df: DataFrame, measures: dict[str, WindowMeasure]) -> DataFrame:
        """Compute the values carried into each slice of a hot key from the key's other slices."""
        key = F.col(self._key)
        is_hot = key.isin(self.hot_keys) | (key.isNull() & F.lit(None in self.hot_keys))
        sort_key = F.struct(*self._order)
        summaries = (
            self.sliced(df.where(is_hot))
            .groupBy(key.alias("_hot_key"), F.col("_slice").alias("_hot_slice"))
            .agg(
                *(
                    measure.summarize(measure.value, sort_key).alias(name)
                    for name, measure in measures.items()
                )
            )
        )
        summary_window = Window.partitionBy("_hot_key").orderBy("_hot_slice")
        carry_cols = (
            measure.over(F.col(name), summary_window).alias(name)
            for name, measure in measures.items()
        )
        return summaries.select(
            "_hot_key", "_hot_slice", F.struct(*carry_cols).alias("_carried")
        )


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
