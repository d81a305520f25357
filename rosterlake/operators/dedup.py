"""Deduplication to one row per key. Null keys form one group, and values from different rows are never mixed.

These functions use aggregations: each task pre-aggregates to one row per key before the shuffle,
so a skewed key costs no more than any other. All columns are shuffled, so select the ones you need
first. An aggregate in `totals` replaces any input column with the same name.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_keep_first(
    rows: DataFrame, keys: Sequence[str], order_by: Column | str, **totals: Column
) -> DataFrame:
    """Return the row with the lowest `order_by` per key, plus any group aggregates in `totals`."""
    return _deduplicate(rows, keys, lambda row: F.min_by(row, order_by), totals)


def keep_last(
    rows: DataFrame, keys: Sequence[str], order_by: Column | str, **totals: Column
) -> DataFrame:
    """Return the row with the highest `order_by` per key, plus any group aggregates in `totals`."""
    return _deduplicate(rows, keys, lambda row: F.max_by(row, order_by), totals)


def deduplicate_keep_any(
    rows: DataFrame, keys: Sequence[str], **totals: Column
) -> DataFrame:
    """Return an arbitrary row per key, plus any group aggregates in `totals`."""
    return _deduplicate(rows, keys, F.first, totals)


def _deduplicate(
    rows: DataFrame,
    keys: Sequence[str],
    select_row: Callable[[Column], Column],
    totals: dict[str, Column],
) -> DataFrame:
    payload = F.struct(
        *(name for name in rows.columns if name not in keys and name not in totals)
    )
    agg_exprs = [
        select_row(payload).alias("_kept"),
        *(expr.alias(name) for name, expr in totals.items()),
    ]
    aggregated = rows.groupBy(*keys).agg(*agg_exprs)
    if totals:
        # Pack the aggregates into one struct, or a plan branch that uses only some would get its own shuffle.
        aggregated = aggregated.select(
            *keys, F.inline(F.array(F.struct("_kept", *totals)))
        )
    return aggregated.select(*keys, "_kept.*", *totals).select(
        *dict.fromkeys([*rows.columns, *totals])
    )
