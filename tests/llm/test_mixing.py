from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rosterlake.llm.mixing import MixtureConfig, mix_sources, plan_mix
from rosterlake.llm.prefix_sums import count_by_source
from rosterlake.llm.queries import source_mix
from tests.helpers import collect_multiset, get_executed_plan, make_df
from tests.llm.brute_force import split_words
from tests.llm.corpora import assert_input_columns_preserved, make_documents_df


def compute_capped_allocations(weights, sizes, scale, max_epochs):
    """Allocate the budget by weight, repeatedly capping sources at their epoch limit and redistributing the excess."""
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = scale * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source, share in shares.items()
            if share > max_epochs * sizes[source]
        }
        if not newly_capped:
            return shares | capped
        capped |= newly_capped


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 5), st.integers(0, 1000)), max_size=8),
    st.sampled_from([0.3, 1.5, 3]),
)
def test_targets_match_iterative_capped_allocation(sources, scale):
    weights, sizes = (
        {str(n): source[field] for n, source in enumerate(sources)} for field in (0, 1)
    )
    assert MixtureConfig(weights, scale, 2).targets(sizes) == pytest.approx(
        compute_capped_allocations(weights, sizes, scale, 2)
    )


def test_mix_meets_exact_word_targets_on_edge_cases(other_spark, pairs):
    docs_df = make_documents_df(other_spark, pairs)
    config = MixtureConfig({"a": 1, None: 3, "absent": 9}, scale=0.7, max_epochs=2.5)
    planned_df = plan_mix(docs_df, config)
    mixed_df = mix_sources(docs_df, config)
    assert_input_columns_preserved(planned_df, "size", "source_size", "target", "taken")
    assert_input_columns_preserved(mixed_df, "epoch")
    assert collect_multiset(planned_df, "doc_id", "size") == Counter(
        (doc_id, len(split_words(text))) for doc_id, text in pairs
    )

    target_counts = Counter()
    planned_counts = Counter()
    output_counts = Counter()
    for row in planned_df.collect():
        target_counts[row.source] = int(row.target + 0.5)
        planned_counts[row.source] += row.taken
    for row in mixed_df.collect():
        output_counts[row.source] += len(split_words(row.text))
        assert any(
            text.startswith(row.text)
            for doc_id, text in pairs
            if text and doc_id == row.doc_id
        )
    assert target_counts == planned_counts == output_counts and not planned_counts["b"]


def test_hot_source_is_distributed_and_sampling_depends_only_on_seed(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    docs_df = make_df(
        session,
        "doc_id long, text string, source string",
        [(n, "same text", "web") for n in range(2_000)],
    )

    def sample_ids(df, seed):
        return collect_multiset(
            plan_mix(df, MixtureConfig({"web": 1}, 0.5, seed=seed)).where("taken > 0"),
            "doc_id",
        )

    assert (
        sample_ids(docs_df, 0)
        == sample_ids(docs_df.repartition(5), 0)
        != sample_ids(docs_df, 1)
    )
    partition_counts = collect_multiset(
        plan_mix(docs_df, MixtureConfig({"web": 1})), F.spark_partition_id(), "taken"
    )
    assert max(partition_counts.values()) < 700


def test_budget_cutoff_applies_within_duplicate_rows_without_shuffling_text(spark):
    rows = [
        *[(None, "one two three", "web")] * 2_000,
        *((n, "four five", None) for n in range(100)),
    ]
    docs_df = make_df(spark, "doc_id long, text string, source string", rows)
    mixed_df = mix_sources(docs_df, MixtureConfig({"web": 3_001, None: 99}, scale=0.5))
    assert collect_multiset(mixed_df, "text") == Counter(
        {("one two three",): 1_000, ("one",): 1, ("four five",): 49, ("four",): 1}
    )
    assert "Exchange" not in get_executed_plan(mixed_df).replace(
        "BroadcastExchange", ""
    ).replace("ReusedExchange", "")


def test_sources_are_sorted_by_code_point_with_nulls_last(spark):
    names = ["B", "a", "\uffff", "𠮷", None]
    assert (
        list(count_by_source(make_df(spark, "source string", zip(names[::-1]))))
        == names
    )


def test_source_mix_meets_all_targets_within_two_epochs(spark, sample_tables):
    mix_pdf = source_mix(spark, sample_tables).toPandas()
    source_stats = mix_pdf.groupby("source").agg(
        {"size": "sum", "source_size": "max", "target": "max", "taken": "sum"}
    )
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(source_stats.index)}
    assert source_stats["target"].to_dict() == pytest.approx(
        compute_capped_allocations(weights, source_stats["size"].to_dict(), 1.5, 2)
    )
    assert (source_stats["size"] == source_stats["source_size"]).all() and (
        mix_pdf["taken"] <= 2 * mix_pdf["size"]
    ).all()
    assert (source_stats["taken"] - source_stats["target"]).abs().max() <= 0.5
