"""Hash expressions that provide compact keys for values that are expensive to shuffle or broadcast."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FINGERPRINT_COLUMNS = ["_fingerprint_high", "_fingerprint_low"]


def fingerprint(*cols: Column | str) -> list[Column]:
    """Return a 128-bit hash as the two `FINGERPRINT_COLUMNS`; 64 bits would collide at trillions of rows."""
    # Spark's hash functions skip nulls, so add null flags to distinguish (null, x) from (x, null).
    hash_inputs = [part for col in cols for part in (F.isnull(col), col)]
    return [
        F.xxhash64(F.lit(seed), *hash_inputs).alias(name)
        for seed, name in enumerate(FINGERPRINT_COLUMNS)
    ]


def hash_bucket(n_buckets: Column | int, *cols: Column | str) -> Column:
    """Return a bucket id in `[0, n_buckets)`. Equal values map to the same bucket."""
    return F.pmod(F.xxhash64(*cols), F.lit(n_buckets))


def hash_or_null(value: Column) -> Column:
    """Return a 64-bit hash of the value, preserving nulls."""
    return F.when(value.isNotNull(), F.xxhash64(value))
