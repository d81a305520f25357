from collections import Counter

import pytest
from pyspark.sql import functions as F

from rosterlake.llm.queries import shard_assignment
from rosterlake.llm.sharding import ShardLayout
from tests.helpers import collect_multiset
from tests.llm.corpora import (
    assert_input_columns_preserved,
    make_documents_df,
    make_parallel_session,
    make_skewed_documents_df,
)


def assert_contiguous_positions(shard_positions):
    rows_per_shard = Counter(shard for shard, _ in shard_positions.elements())
    assert shard_positions == Counter(
        (shard, position)
        for shard, n_rows in rows_per_shard.items()
        for position in range(n_rows)
    )


def measure_shard_imbalance(assigned_df):
    shard_sizes = [
        size for _, size in assigned_df.groupBy("shard").sum("size").collect()
    ]
    return len(shard_sizes), (max(shard_sizes) - min(shard_sizes)) / max(shard_sizes)


def test_assigns_sizes_and_contiguous_positions_on_edge_cases(
    other_spark, tmp_path, pairs
):
    layout = ShardLayout(other_spark, str(tmp_path), n_slots=16)
    docs_df = make_documents_df(other_spark, pairs)
    layout.rebalance(docs_df, 3)
    numbered_df = layout.number(docs_df)
    assert_input_columns_preserved(
        numbered_df, "size", "virtual_slot", "shard", "position"
    )
    assert collect_multiset(numbered_df, "doc_id", "size") == Counter(
        (doc_id, len((text or "").encode()) + 8) for doc_id, text in pairs
    )
    assert_contiguous_positions(collect_multiset(numbered_df, "shard", "position"))


@pytest.mark.parametrize("doc_id", [7, None])
def test_row_numbering_distributes_hot_key_across_partitions(spark, tmp_path, doc_id):
    session = make_parallel_session(spark)
    layout = ShardLayout(session, str(tmp_path), n_slots=256)
    docs_df = make_skewed_documents_df(session, 9_000, doc_id)
    layout.rebalance(docs_df, 2)
    numbered_df = layout.number(docs_df)
    assert_contiguous_positions(collect_multiset(numbered_df, "shard", "position"))
    assert collect_multiset(numbered_df, "doc_id", "text") == collect_multiset(docs_df)
    rows = numbered_df.select(F.spark_partition_id(), "position").collect()
    assert max(Counter(partition_id for partition_id, _ in rows).values()) < 1_500


def test_rebalance_moves_few_slots_and_retains_previous_versions(spark, tmp_path):
    text_col = F.when(F.col("id") % 3 == 0, "copy").otherwise(
        F.repeat(F.lit("x"), (F.col("id") % 500).cast("int"))
    )
    docs_df = spark.range(20_000).select(
        F.col("id").alias("doc_id"), text_col.alias("text")
    )
    initial_map = ShardLayout(spark, str(tmp_path), n_slots=1_024).rebalance(docs_df, 7)

    layout = ShardLayout(spark, str(tmp_path))
    assert not layout.rebalance(docs_df, 7).moved_since(initial_map)
    scaled_up_map = layout.rebalance(docs_df, 8)
    assert len(scaled_up_map.moved_since(initial_map)) <= 1_024 / 8
    scaled_down_map = layout.rebalance(docs_df, 5)
    assert len(
        scaled_down_map.moved_since(scaled_up_map)
    ) < 1_024 / 2 and layout.versions() == [0, 1, 2, 3]
    for slot_map in (initial_map, scaled_up_map, scaled_down_map):
        assert measure_shard_imbalance(layout.assign(docs_df, slot_map.version)) == (
            slot_map.n_shards,
            pytest.approx(0, abs=0.01),
        )
    layout.write(docs_df, str(tmp_path / "shards"))
    assert collect_multiset(
        spark.read.parquet(str(tmp_path / "shards"))
    ) == collect_multiset(layout.assign(docs_df))
    assert len(list(tmp_path.glob("shards/shard=*"))) == 5


def test_layout_requires_slot_map_and_at_least_one_slot_per_shard(spark, tmp_path):
    layout = ShardLayout(spark, str(tmp_path), n_slots=4)
    docs_df = make_documents_df(spark, [])
    with pytest.raises(FileNotFoundError, match="rebalance"):
        layout.assign(docs_df)
    with pytest.raises(ValueError, match="n_shards"):
        layout.rebalance(docs_df, 5)


def test_shard_assignment_produces_24_balanced_shards(spark, sample_tables):
    assigned_df = shard_assignment(spark, sample_tables)
    assert measure_shard_imbalance(assigned_df) == (24, pytest.approx(0, abs=0.01))
    assert_contiguous_positions(collect_multiset(assigned_df, "shard", "slot"))
