"""Skew-aware equi-joins. Null keys never match.

A right side within the session's broadcast threshold is left for Spark to broadcast. Otherwise both
sides are shuffled and hot keys are salted. Salting requires a count, so streams must join per micro-batch.
"""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.hashing import hash_bucket
from rosterlake.functions.text import normalize_key
from rosterlake.operators.dedup import keep_last
from rosterlake.operators.salting import salted_join, two_sided_salted_left_join
from rosterlake.session import can_broadcast
from rosterlake.storage.scratch import materialize_unless_small

# Filter size for `apply_bloom_filter`. The filter is broadcast as at most about a million 64-bit words.
BLOOM_FILTER_BITS = 1 << 26


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str | None = None,
    how: str = "left",
) -> DataFrame:
    """Perform an inner, left, semi or anti join against a right side with few rows per key.

    If `right_key` is omitted, both sides join on `left_key`, which appears once in the result.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be salted on its left side")
    if right_key is None:
        renamed = right.withColumnRenamed(left_key, "_right_key")
        return skew_aware_join(left, renamed, left_key, "_right_key", how).drop(
            "_right_key"
        )
    if can_broadcast(right):
        return left.join(right, F.col(left_key) == F.col(right_key), how)
    return salted_join(left, right, {left_key: right_key}, how)


def apply_bloom_filter(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Keep the `rows` whose `key` is in `keys`, plus some false positives, without shuffling `rows`."""
    bit = hash_bucket(BLOOM_FILTER_BITS, key)
    word = F.shiftright(bit, 6)
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit.cast("int"))
    bitmap = keys.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    return rows.join(
        F.broadcast(bitmap),
        (word == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) != 0),
        "left_semi",
    )


def join_left_normalized(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, trim: bool = False
) -> DataFrame:
    """Left join after upper-casing both join keys, which stay upper-cased in the result.

    Unmatched rows get nulls. Duplicate right keys produce one row per match, however many there are.
    """
    left = left.withColumn(left_key, normalize_key(left_key, trim))
    right = right.withColumn(right_key, normalize_key(right_key, trim))
    if can_broadcast(right):
        return left.join(right, F.col(left_key) == F.col(right_key), "left")
    return two_sided_salted_left_join(left, right, left_key, right_key)


def build_lookup_table(
    records: DataFrame,
    name_col: str,
    key: str,
    order_by: Column | str,
    **totals: Column,
) -> DataFrame:
    """Return the last record per upper-cased, non-null `name_col`, adding that value as the column `key`."""
    keyed = records.where(F.col(name_col).isNotNull()).withColumn(
        key, normalize_key(name_col)
    )
    return keep_last(keyed, [key], order_by, **totals)


def join_lookup_defaults(
    left: DataFrame,
    records: DataFrame,
    left_key: str,
    name_col: str,
    defaults: Mapping[str, Any],
    order_by: str,
) -> DataFrame:
    """Add the columns in `defaults` from the last record whose `name_col` matches, ignoring case.

    The row count is preserved and `left_key` is returned upper-cased. The added `matched` column
    distinguishes unmatched rows, which get the defaults, from matched rows, which keep their nulls.
    """
    projected = records.select(*dict.fromkeys([name_col, order_by, *defaults]))
    lookup = build_lookup_table(projected, name_col, "_lookup_key", order_by).select(
        "_lookup_key", *defaults
    )
    left = left.withColumn(left_key, normalize_key(left_key))
    is_matched = F.col("_lookup_key").isNotNull()
    lookup_cols = (
        F.when(is_matched, F.col(name)).otherwise(default).alias(name)
        for name, default in defaults.items()
    )
    joined = skew_aware_join(left, lookup, left_key, "_lookup_key")
    return joined.select(*left.columns, is_matched.alias("matched"), *lookup_cols)


def with_group_aggregates(rows: DataFrame, key: str, **totals: Column) -> DataFrame:
    """Add group aggregates to each row without shuffling a whole group to one task, as a window would.

    Rows with a null key get null aggregates.
    """
    aggregated = rows.groupBy(key).agg(
        *(expr.alias(name) for name, expr in totals.items())
    )
    return skew_aware_join(
        rows, materialize_unless_small(aggregated, "group-totals"), key
    )
