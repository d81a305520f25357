"""Salted shuffle joins that distribute hot keys across tasks.

Hot keys are detected by a count within the same plan, so the joins stay lazy, and a shuffle that
feeds both the count and the join runs only once.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.hashing import FINGERPRINT_COLUMNS, fingerprint, hash_bucket
from rosterlake.session import get_slice_count

# Minimum row count that justifies a separate task.
MIN_ROWS_PER_SALT = 5_000
# With this many hash buckets per slice, only a bucket containing a hot key can exceed the slice size.
BUCKETS_PER_SLICE = 16


def salted_join(
    left: DataFrame, right: DataFrame, keys: Mapping[str, str], how: str
) -> DataFrame:
    """Join on `keys`, a mapping of left to right column names, salting keys that are hot on the left.

    Left rows are counted in a fixed number of hash buckets, which bounds the count's shuffle, the
    window over it and the broadcast of its result. In a skewed bucket, each left row gets one salt
    and each right row is replicated for every salt.
    """
    n_slices = get_slice_count(left.sparkSession)
    n_buckets = BUCKETS_PER_SLICE * n_slices
    cast_right_keys = (
        F.col(right_key).try_cast(left.schema[left_key].dataType)
        for left_key, right_key in keys.items()
    )
    left = left.withColumn("_bucket", hash_bucket(n_buckets, *keys))
    right = right.withColumn("_bucket", hash_bucket(n_buckets, *cast_right_keys))

    bucket_counts = left.groupBy("_bucket").count()
    n_rows = F.sum("count").over(Window.partitionBy())
    rows_per_slice = F.greatest(n_rows / n_slices, F.lit(MIN_ROWS_PER_SALT))
    salt_counts = bucket_counts.select(
        "_bucket", F.ceil(F.col("count") / rows_per_slice).alias("_n_salts")
    )
    skewed_buckets = F.broadcast(salt_counts.where(F.col("_n_salts") > 1))

    def add_salt(rows: DataFrame, salt: Column) -> DataFrame:
        return (
            rows.join(skewed_buckets, "_bucket", "left")
            .select(*rows.columns, salt)
            .drop("_bucket")
        )

    conditions = [
        F.col(left_key) == F.col(right_key)
        for left_key, right_key in {**keys, "_salt": "_right_salt"}.items()
    ]
    left = add_salt(left, _assign_salt("_n_salts", left).alias("_salt"))
    right = add_salt(right, _explode_salts("_n_salts").alias("_right_salt"))
    return left.join(right, conditions, how).drop("_salt", "_right_salt")


def two_sided_salted_left_join(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str
) -> DataFrame:
    """Left join on keys of the same type, handling skew on either or both sides.

    A hot key's right rows are split across salts, and its left rows are replicated for every salt.
    """
    n_slices = get_slice_count(left.sparkSession)
    right = right.dropna(subset=right_key)
    key_counts = (
        right.groupBy(*fingerprint(right_key))
        .count()
        .where(F.col("count") > MIN_ROWS_PER_SALT)
    )
    n_salts = F.least(
        F.ceil(F.col("count") / MIN_ROWS_PER_SALT), F.lit(n_slices)
    ).alias("_n_parts")
    # Any key beyond the limit is smaller than one slice, so its right rows are not split.
    top_keys = key_counts.orderBy(F.desc("count"), *FINGERPRINT_COLUMNS).limit(n_slices)
    hot_keys = F.broadcast(top_keys.select(*FINGERPRINT_COLUMNS, n_salts))

    def add_salt_count(rows: DataFrame, key: str) -> DataFrame:
        return (
            rows.select("*", *fingerprint(key))
            .join(hot_keys, FINGERPRINT_COLUMNS, "left")
            .drop(*FINGERPRINT_COLUMNS)
        )

    replicated_left = add_salt_count(left, left_key).withColumn(
        "_part", _explode_salts("_n_parts")
    )
    salted_right = add_salt_count(right, right_key).select(
        *right.columns, _assign_salt("_n_parts", right).alias("_right_part")
    )
    joined = salted_join(
        replicated_left,
        salted_right,
        {left_key: right_key, "_part": "_right_part"},
        "left",
    )
    # A hot key always has matches, so drop replicas that are unmatched only because their salt has no right rows.
    filtered = joined.where(F.col(right_key).isNotNull() | F.col("_n_parts").isNull())
    return filtered.drop("_n_parts", "_part", "_right_part")


def _assign_salt(count: str, rows: DataFrame) -> Column:
    """Return a salt below the value of the column `count`, or 0 where that is null.

    Unlike a random salt, it is stable across task retries. The hash includes the partition id so that
    exact duplicates are also distributed. Columns that Spark cannot hash are excluded.
    """
    hashable_cols = (
        name
        for name, dtype in rows.dtypes
        if not re.search(r"\b(map|variant)\b", dtype)
    )
    salt = hash_bucket(F.col(count), F.spark_partition_id(), *hashable_cols)
    return F.when(F.col(count).isNotNull(), salt).otherwise(0)


def _explode_salts(count: str) -> Column:
    """Generate one row per salt below the value of the column `count`, or only salt 0 where that is null."""
    return F.explode(F.sequence(F.lit(0), F.coalesce(count, F.lit(1)) - 1))
