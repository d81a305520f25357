from collections import Counter

import pytest

import corpus_pipeline
from rosterlake.llm.corpus import stage
from rosterlake.llm.queries import PIECE_MODEL, read_documents
from tests.helpers import collect_multiset
from tests.llm.brute_force import (
    group_exact_duplicates,
    load_reference_encoder,
    quality_counts,
    compute_similarity_classes,
    split_words,
)
from tests.llm.corpora import assert_input_columns_preserved, make_documents_df


def test_each_stage_correctly_transforms_previous_stage_output(spark, sample_tables):
    stage_dfs = [read_documents(spark, sample_tables)]
    for name, transform in corpus_pipeline.STAGES:
        stage_dfs.append(
            stage(transform(spark, stage_dfs[-1], sample_tables), name).read()
        )
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, exact_deduped, near_deduped, mixed = (
        list(collect_multiset(df, "doc_id", "text").elements()) for df in stage_dfs[:-1]
    )

    assert set(filtered) < set(raw) and all(
        quality_counts(text)[0] >= 10 for _, text in filtered
    )
    assert set(dict(exact_deduped)) == {
        keep_id for _, keep_id, *_ in group_exact_duplicates(filtered)
    }
    assert set(dict(near_deduped)) == {
        component_id
        for _, _, component_id, _ in compute_similarity_classes(exact_deduped, 5, 80)
    }
    assert len(filtered) > len(exact_deduped) > len(near_deduped)
    n_words_before, n_words_after = (
        sum(len(split_words(text)) for _, text in docs)
        for docs in (near_deduped, mixed)
    )
    assert (
        abs(n_words_after - 1.5 * n_words_before) <= 10
        and stage_dfs[-2].where("n_chars <> length(text)").isEmpty()
    )
    reference_encoder = load_reference_encoder(PIECE_MODEL)
    assert Counter(
        (row.doc_id, *row.ids) for row in stage_dfs[-1].collect()
    ) == Counter((doc_id, *reference_encoder(text)) for doc_id, text in mixed)


@pytest.mark.parametrize(
    ("function", "n_dropped"),
    [
        (corpus_pipeline.drop_low_quality, 19),
        (corpus_pipeline.drop_exact_copies, 8),
        (corpus_pipeline.drop_near_copies, 8),
    ],
)
def test_filter_stages_handle_raw_edge_cases(spark, pairs, function, n_dropped):
    filtered_df = function(spark, make_documents_df(spark, pairs), "")
    assert_input_columns_preserved(filtered_df)
    assert collect_multiset(filtered_df, "doc_id", "text") <= Counter(
        pairs
    ) and filtered_df.count() == max(len(pairs) - n_dropped, 0)


def test_mixing_and_encoding_handle_raw_edge_cases(spark, pairs):
    mixed_df = corpus_pipeline.mix(spark, make_documents_df(spark, pairs), "")
    assert_input_columns_preserved(mixed_df)
    assert all(
        split_words(row.text) for row in mixed_df.collect()
    ) and mixed_df.isEmpty() == (not pairs)
    encoded_df = corpus_pipeline.encode(spark, make_documents_df(spark, pairs), "")
    reference_encoder = load_reference_encoder(PIECE_MODEL)
    assert collect_multiset(encoded_df, "doc_id", "n_tokens") == Counter(
        (doc_id, len(reference_encoder(text or ""))) for doc_id, text in pairs
    )


def test_pipeline_runs_end_to_end_on_edge_cases(spark, tmp_path, pairs):
    make_documents_df(spark, pairs).write.parquet(str(tmp_path / "documents.parquet"))
    output_ids = set(
        collect_multiset(corpus_pipeline.run(spark, str(tmp_path)), "doc_id")
    )
    assert output_ids == set(zip([20, 25, 30, -(2**63), None] if pairs else []))
