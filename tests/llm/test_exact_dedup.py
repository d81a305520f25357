from collections import Counter

import pyarrow.parquet as pq

from rosterlake.llm.exact_dedup import DigestIndex
from rosterlake.operators import salting
from tests.helpers import collect_multiset, get_executed_plan
from tests.llm.brute_force import group_exact_duplicates
from tests.llm.corpora import (
    assert_input_columns_preserved,
    make_documents_df,
    make_parallel_session,
    make_skewed_documents_df,
)


def test_keeps_one_row_per_duplicate_group_on_edge_cases(other_spark, tmp_path, pairs):
    index = DigestIndex(other_spark, str(tmp_path / "it's here"), 3)
    docs_df = make_documents_df(other_spark, pairs)
    expected = group_exact_duplicates(pairs)
    assert collect_multiset(index.add(docs_df, "all")) == expected
    deduped_df = index.deduplicate(docs_df, "all")
    assert_input_columns_preserved(deduped_df)
    assert collect_multiset(deduped_df, "doc_id") == Counter(
        (doc_id,) for doc_id, _, _, is_kept, _ in expected.elements() if is_kept
    )


def test_incremental_batch_is_deduplicated_against_sorted_buckets_without_shuffling_index(
    spark, tmp_path
):
    initial_index = DigestIndex(spark, str(tmp_path), 2)
    initial_index.add(
        make_documents_df(spark, [(n, f"text {n}") for n in range(10, 30)]), "monday"
    )
    spark.sql(f"DROP TABLE {initial_index.table}")

    index = DigestIndex(spark, str(tmp_path), 7)
    incremental_df = make_documents_df(
        spark, [(1, "text\t12"), (13, "text 13"), (3, "new"), (2, "new")]
    )
    for _ in range(2):
        actual = collect_multiset(
            index.add(incremental_df, "tuesday"), "doc_id", "keep_id", "kept"
        )
        assert actual == Counter(
            [(1, 12, False), (13, 13, False), (2, 2, True), (3, 2, False)]
        )
    assert (index.n_buckets, index.read().count()) == (2, 21)
    digests_per_file = [
        pq.read_table(path)["digest"].to_pylist() for path in tmp_path.rglob("part-*")
    ]
    assert all(digests == sorted(digests) for digests in digests_per_file)

    plan = get_executed_plan(
        index.unseen(
            spark.sql("SELECT unhex(sha2(string(id), 256)) AS digest FROM range(9)")
        )
    )
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_hot_key_is_salted_and_deduplicated(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(salting, "MIN_ROWS_PER_SALT", 10)
    docs_df = make_skewed_documents_df(make_parallel_session(spark), 900, None)
    deduped_df = DigestIndex(docs_df.sparkSession, str(tmp_path)).deduplicate(
        docs_df, "all"
    )
    assert collect_multiset(deduped_df) == collect_multiset(docs_df.distinct())
    joins = [
        line
        for line in get_executed_plan(deduped_df).splitlines()
        if "SortMergeJoin" in line
    ]
    assert joins and all("_salt" in join for join in joins)
