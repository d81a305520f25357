import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timezone
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rosterlake.operators import salting
from rosterlake.operators.audit import compare_rows, preview
from rosterlake.operators.clean import (
    add_audit_timestamp,
    fill_blank,
    fill_null,
    project_to_schema,
)
from rosterlake.operators.dedup import (
    deduplicate_keep_any,
    deduplicate_keep_first,
    keep_last,
)
from rosterlake.operators.joins import (
    skew_aware_join,
    join_left_normalized,
    join_lookup_defaults,
    with_group_aggregates,
)
from rosterlake.operators.quantiles import exact_quantiles
from rosterlake.operators.ranking import top_n_per_group
from rosterlake.operators.sampling import find_frequent_values, sample_per_group
from rosterlake.operators.windows import (
    SlicedWindow,
    last_preceding_value,
    next_value,
    sum_preceding,
    sum_over_key,
)
from rosterlake.schemas import LONG, TEXT, build_schema
from tests.helpers import collect_multiset, get_executed_plan, make_df

FAST_HYPOTHESIS_SETTINGS = settings(max_examples=6, deadline=None, database=None)
SMALL_VALUE_STRATEGY = st.none() | st.integers(0, 4)


def make_skewed_df(spark, hot_key, n_rows=240_000):
    """Build a DataFrame where a third of the rows have `hot_key` and the rest are spread over 1,000 keys."""
    key_col = F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(F.col("id") % 1000)
    return spark.range(n_rows, numPartitions=8).withColumn("key", key_col)


@pytest.fixture(scope="module")
def unadapted_spark(spark):
    """Return a session with 32 shuffle partitions and no AQE or auto-broadcast, so Spark does not mitigate skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


def get_max_partition_rows(df):
    # Reference every column so the optimizer cannot prune the operation under test.
    partition_counts_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("n"), F.max(F.hash(*df.columns))
    )
    return max(row.n for row in partition_counts_df.collect())


def test_fill_null_keeps_empty_strings_but_fill_blank_replaces_them(spark):
    df = make_df(
        spark, "name string, pay long", [(None, None), ("", 5), (" ", 0), ("null", 1)]
    )
    defaults = {"name": "?", "pay": 0}
    assert collect_multiset(fill_null(df, defaults)) == Counter(
        [("?", 0), ("", 5), (" ", 0), ("null", 1)]
    )
    assert collect_multiset(fill_blank(df, defaults)) == Counter(
        [("?", 0), ("?", 5), (" ", 0), ("null", 1)]
    )
    assert collect_multiset(fill_blank(df, {"absent": "x"}), "absent") == {("x",): 4}


def test_project_to_schema_reorders_drops_and_adds_columns(spark):
    projected_df = project_to_schema(
        make_df(spark, "b int, extra int", [(1, 2)]), build_schema(a=TEXT, b=LONG)
    )
    assert (projected_df.dtypes, collect_multiset(projected_df)) == (
        [("a", "string"), ("b", "bigint")],
        {(None, 1): 1},
    )


def test_audit_timestamp_defaults_to_current_time_for_all_rows(spark):
    start_time = datetime.now(timezone.utc)
    [timestamp] = set(
        add_audit_timestamp(spark.range(1000))
        .toArrow()["ingestion_timestamp"]
        .to_pylist()
    )
    assert start_time <= timestamp <= datetime.now(timezone.utc)


@FAST_HYPOTHESIS_SETTINGS
@given(
    st.lists(st.tuples(SMALL_VALUE_STRATEGY, SMALL_VALUE_STRATEGY), max_size=30),
    st.integers(1, 5),
)
def test_deduplication_keeps_whole_rows_regardless_of_partitioning(
    spark, pairs, n_partitions
):
    records = [(key, value, position) for position, (key, value) in enumerate(pairs)]
    df = make_df(spark, "key int, value int, place int", records).repartition(
        n_partitions
    )
    last_by_key = {record[0]: record for record in records}
    first_by_key = {record[0]: record for record in reversed(records)}
    assert collect_multiset(deduplicate_keep_first(df, ["key"], "place")) == Counter(
        first_by_key.values()
    )
    assert collect_multiset(keep_last(df, ["key"], "place")) == Counter(
        last_by_key.values()
    )
    deduplicated_rows = deduplicate_keep_any(df, ["key"], n=F.count("*")).collect()
    assert {tuple(row)[:3] for row in deduplicated_rows} <= set(records)
    assert Counter((row.key, row.n) for row in deduplicated_rows) == Counter(
        Counter(key for key, _ in pairs).items()
    )


def test_deduplication_by_all_columns(spark):
    df = make_df(spark, "key int", [(1,), (1,), (None,), (None,)])
    assert collect_multiset(deduplicate_keep_any(df, ["key"])) == {(1,): 1, (None,): 1}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(other_spark, how):
    left_df = make_skewed_df(other_spark, 7, 30_000).union(
        make_skewed_df(other_spark, None, 30_000)
    )
    right_df = make_df(
        other_spark,
        "key int, tag string",
        [(7, "a"), (7, "b"), (8, "c"), (None, "d"), (-1, "e")],
    )
    salted_df = skew_aware_join(left_df, right_df, "key", how=how)
    expected_df = left_df.join(right_df, "key", how)
    assert collect_multiset(salted_df) == collect_multiset(
        expected_df, *salted_df.columns
    )


@pytest.mark.parametrize("hot_key", [7, None])
def test_salted_join_spreads_hot_key_across_partitions(unadapted_spark, hot_key):
    left_df = make_skewed_df(unadapted_spark, hot_key)
    right_df = unadapted_spark.range(1000).toDF("known")
    assert (
        get_max_partition_rows(skew_aware_join(left_df, right_df, "key", "known"))
        < 240_000 / 8
    )


def test_salted_join_spreads_duplicate_rows_across_partitions(unadapted_spark):
    duplicates_df = unadapted_spark.range(240_000, numPartitions=40).select(
        (F.col("id") % 1).alias("key")
    )
    joined_df = skew_aware_join(
        duplicates_df, unadapted_spark.range(1000).toDF("known"), "key", "known"
    )
    assert get_max_partition_rows(joined_df) < 240_000 / 5


def test_normalized_join_matches_unsalted_join_with_skew_on_either_side(
    other_spark, monkeypatch
):
    monkeypatch.setattr(salting, "MIN_ROWS_PER_SALT", 10)
    left_counts = {
        "BOTH": 60,
        "LEFT": 90,
        "RIGHT": 2,
        "COPIES": 3,
        "MISS": 70,
        None: 50,
        "": 1,
    }
    right_counts = {"BOTH": 45, "LEFT": 2, "RIGHT": 80, "IDLE": 40, None: 30, "": 1}
    left_df = make_df(
        other_spark,
        "team string, n int",
        [(key, n) for key in left_counts for n in range(left_counts[key])],
    )
    right_records = [
        (key, n) for key in right_counts for n in range(right_counts[key])
    ] + [("COPIES", None)] * 200
    right_df = make_df(other_spark, "title string, m int", right_records)
    expected_df = left_df.join(right_df, F.col("team") == F.col("title"), "left")
    assert collect_multiset(
        join_left_normalized(left_df, right_df, "team", "title")
    ) == collect_multiset(expected_df)


def test_normalized_join_spreads_right_side_hot_key_across_partitions(unadapted_spark):
    left_df = unadapted_spark.range(1000).select(
        F.col("id").cast("string").alias("team")
    )
    right_df = make_skewed_df(unadapted_spark, 7).withColumn(
        "key", F.col("key").cast("string")
    )
    assert (
        get_max_partition_rows(join_left_normalized(left_df, right_df, "team", "key"))
        < 240_000 / 8
    )


def test_small_right_side_is_broadcast_without_shuffle(spark):
    plan = get_executed_plan(
        skew_aware_join(
            make_skewed_df(spark, 7, 100), spark.range(10).toDF("key"), "key"
        )
    )
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_join_types_incompatible_with_salting_are_rejected(spark):
    with pytest.raises(ValueError, match="full"):
        skew_aware_join(spark.range(1), spark.range(1), "id", how="full")


def test_lookup_distinguishes_unmatched_keys_from_null_values_without_fan_out(spark):
    employees_df = make_df(spark, "team string", [("oPs",), ("ops ",), (None,), ("",)])
    teams_df = make_df(
        spark,
        "title string, town string, place int",
        [("Ops", "Oslo", 1), ("OPS", None, 2), (None, "Lima", 3), ("", "Pisa", 4)],
    )
    joined_df = join_lookup_defaults(
        employees_df, teams_df, "team", "title", {"title": "-", "town": "-"}, "place"
    )
    assert collect_multiset(joined_df) == Counter(
        [
            ("OPS", True, "OPS", None),
            ("OPS ", False, "-", "-"),
            (None, False, "-", "-"),
            ("", True, "", "Pisa"),
        ]
    )


def test_group_aggregates_are_added_to_every_row(other_spark):
    df = make_df(
        other_spark, "key string, n int", [("a", 1), ("a", 2), ("b", 5), (None, 9)]
    )
    assert collect_multiset(
        with_group_aggregates(df, "key", total=F.sum("n"))
    ) == Counter([("a", 1, 3), ("a", 2, 3), ("b", 5, 5), (None, 9, None)])


@pytest.mark.parametrize("hot_keys", [[], ["hot", None]])
def test_sliced_window_matches_reference_implementation(spark, hot_keys):
    rng = random.Random(3)
    records = [
        (
            rng.choice([*hot_keys, str(rng.randrange(900))]),
            position,
            position if rng.random() < 0.004 else None,
        )
        for position in rng.sample(range(100_000), 6000)
    ]
    df = make_df(spark, "key string, place long, rare long", records)
    window = SlicedWindow(df, "key", ["place"])
    assert set(window.hot_keys) == set(hot_keys)

    groups, expected = defaultdict(list), Counter()
    for record in sorted(records, key=lambda row: row[1]):
        groups[record[0]].append(record)
    for group in groups.values():
        last_non_null = None
        running_sum = 0
        total = sum(position for _, position, _ in group)
        for (key, position, sparse_value), next_record in zip(
            group, [*group[1:], (None, None)]
        ):
            expected[
                key,
                position,
                sparse_value,
                last_non_null,
                next_record[1],
                running_sum,
                total,
            ] += 1
            last_non_null = last_non_null if sparse_value is None else sparse_value
            running_sum = running_sum + position

    position = F.col("place")
    result_df = window.apply(
        df,
        seen=last_preceding_value(F.col("rare")),
        following=next_value(position),
        running=sum_preceding(position),
        total=sum_over_key(position),
    )
    assert collect_multiset(result_df) == expected


def test_sliced_window_spreads_hot_key_across_partitions(unadapted_spark):
    df = make_skewed_df(unadapted_spark, 7)
    numbered_df = SlicedWindow(df, "key", ["id"]).apply(
        df, before=sum_preceding(F.lit(1))
    )
    assert get_max_partition_rows(numbered_df) < 240_000 / 12


def test_top_n_includes_ties_and_null_group_keys(spark):
    values_by_key = {None: [9, 9, 7, 7, 6], "a": [5, 5, 5, 4], "b": [1, None]}
    df = make_df(
        spark,
        "key string, value int",
        [(key, value) for key in values_by_key for value in values_by_key[key]],
    )
    expected = {(None, 9, 1): 2, (None, 7, 3): 2, ("a", 5, 1): 3, ("b", 1, 1): 1}
    assert collect_multiset(top_n_per_group(df, "key", "value", places=3)) == expected


def test_top_n_spreads_tied_rows_of_hot_key_across_partitions(unadapted_spark):
    tied_df = make_skewed_df(unadapted_spark, 7).withColumn("value", F.col("id") % 1)
    assert (
        get_max_partition_rows(top_n_per_group(tied_df, "key", "value", places=3))
        < 240_000 / 8
    )


def test_exact_quantiles_match_sort_based_reference(spark):
    rng = random.Random(5)
    groups = {
        size: [rng.randrange(-50, 2000) for _ in range(size)]
        for size in (1, 2, 3, 4, 10, 11, 3000)
    }
    df = make_df(
        spark,
        "key int, value long",
        [(key, value) for key in groups for value in [*groups[key], None]],
    )
    probabilities = {"low": Fraction(1, 4), "high": Fraction(9, 10)}
    assert collect_multiset(
        exact_quantiles(df, "key", "value", **probabilities)
    ) == Counter(
        (
            size,
            size,
            *(sorted(values)[math.ceil(p * size) - 1] for p in probabilities.values()),
        )
        for size, values in groups.items()
    )


def test_sample_is_uniform_deterministic_and_limited_before_shuffle(spark):
    group_col = F.when(F.col("id") >= 30, F.col("id") % 12)
    df = spark.range(24_030).withColumn("sender", group_col)
    sample_df = sample_per_group(df, "sender", "id", size=100, seed=7)
    sampled_rows = collect_multiset(sample_df)
    assert Counter(row[1:] for row in sampled_rows) == {(None, 30): 30} | {
        (sender, 2000): 100 for sender in range(12)
    }
    assert sum(row[0] for row in sampled_rows) / 1200 == pytest.approx(12_000, rel=0.1)
    assert (
        collect_multiset(
            sample_per_group(df.repartition(3), "sender", "id", size=100, seed=7)
        )
        == sampled_rows
    )
    assert (
        collect_multiset(sample_per_group(df, "sender", "id", size=100, seed=8))
        != sampled_rows
    )
    assert "100, Partial" in get_executed_plan(sample_df)


def test_frequent_values_are_exact_for_high_cardinality_columns(spark):
    key_col = (
        F.when(F.col("id") < 500, None)
        .when(F.col("id") < 999, -1)
        .otherwise(F.col("id"))
    )
    frequent_df = find_frequent_values(
        spark.range(50_000), {"mixed": key_col, "unique": F.col("id")}, min_share=0.01
    )
    assert collect_multiset(frequent_df) == {("mixed", None, 500): 1}


def test_compare_rows_counts_duplicates_and_distinguishes_null_from_empty_string(spark):
    expected_df = make_df(spark, "text string", zip(["a", "a", "a", None, ""]))
    targets = {
        "same": expected_df,
        "other": make_df(spark, "text string", zip(["a", None, None, "b"])),
    }
    assert collect_multiset(compare_rows(expected_df, targets)) == Counter(
        [("same", 5, 5, 0, 0), ("other", 5, 4, 3, 2)]
    )


def test_compare_rows_detects_value_shifted_into_null_column(spark):
    expected_df, shifted_df = (
        make_df(spark, "a string, b string", [row])
        for row in (("x", None), (None, "x"))
    )
    assert collect_multiset(compare_rows(expected_df, {"slipped": shifted_df})) == {
        ("slipped", 1, 1, 1, 1): 1
    }


def test_preview_limits_rows_without_global_sort(spark):
    df = spark.range(100).select((-F.col("id")).alias("n"))
    assert preview(df).count() == 20
    assert collect_multiset(preview(df, 2, ["n"])) == Counter([(1, -99), (2, -98)])
    assert "TakeOrderedAndProject" in get_executed_plan(preview(df, 2, ["n"]))


def test_salted_join_supports_map_and_variant_columns(other_spark):
    left_df = other_spark.sql(
        "SELECT id % 2 AS key, struct(map('a', id)) AS tags, parse_json('1') AS extra FROM range(4)"
    )
    joined_df = skew_aware_join(
        left_df, other_spark.sql("SELECT 1L AS key, 'odd' AS kind"), "key"
    )
    assert collect_multiset(joined_df, "key", "kind") == {(0, None): 2, (1, "odd"): 2}
