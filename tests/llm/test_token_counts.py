from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterlake.llm.arrays import Ragged
from rosterlake.llm.queries import BYTE_TOKENIZER, PIECE_MODEL, document_token_counts
from rosterlake.llm.token_counts import TokenCountTable, count_tokens
from rosterlake.llm.vocabularies import open_vocabulary, get_tokenizer_path
from tests.helpers import collect_multiset, get_executed_plan
from tests.llm.brute_force import load_reference_encoder
from tests.llm.corpora import assert_input_columns_preserved, make_documents_df

EDGE_CASE_FRAGMENTS = [
    *"  \n\t\x1c\x85\xa0\u180e\u2003\u2028\u3000à▁1.",
    "'s",
    "word",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", [PIECE_MODEL, BYTE_TOKENIZER])
def test_pre_token_encoding_matches_full_text_encoding(name):
    vocabulary = open_vocabulary(get_tokenizer_path(name))
    reference_encoder = load_reference_encoder(name)

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.text()
            | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        pre_tokens, bounds = vocabulary.split(pa.array(texts, pa.string()))
        ids = vocabulary.encode(pre_tokens)
        assert Ragged(ids.values, ids.bounds[bounds]).to_lists(
            pa.int32()
        ).to_pylist() == list(map(reference_encoder, texts))

    assert_matches_reference()
    assert len(vocabulary.split(pa.array(["one two three"]))[0]) == 3


def test_token_count_table_handles_collisions_and_skips_overflowing_counts():
    keys = np.arange(8, dtype=np.uint64) << np.uint64(32)
    table = TokenCountTable(keys[:6], np.array([1, 2, 3, 255, 256, 4]))
    assert table.find(keys).tolist() == [1, 2, 3, 255, 0, 4, 0, 0]


@pytest.mark.parametrize(
    ("name", "frequent_words"),
    [(PIECE_MODEL, 50), (BYTE_TOKENIZER, 0), ("word_bpe_49k.json", 9)],
)
def test_edge_case_token_counts_match_reference_encoder(
    spark, pairs, name, frequent_words
):
    reference_encoder = load_reference_encoder(name)
    counts_df = count_tokens(
        make_documents_df(spark, pairs),
        get_tokenizer_path(name),
        frequent_words=frequent_words,
    )
    assert_input_columns_preserved(counts_df, "n_tokens")
    assert collect_multiset(counts_df, "doc_id", "n_tokens") == Counter(
        (doc_id, len(reference_encoder(text or ""))) for doc_id, text in pairs
    )


def test_token_count_query_is_exact_and_avoids_shuffle(
    spark, sample_tables, sample_pairs
):
    counts_df = document_token_counts(spark, sample_tables)
    reference_encoder = load_reference_encoder(PIECE_MODEL)
    expected_counts = (
        (doc_id, len(text.encode()), len(reference_encoder(text)))
        for doc_id, text in sample_pairs
    )
    assert collect_multiset(counts_df) == Counter(
        (*row, row[2] > 4_096) for row in expected_counts
    )
    assert "Exchange" not in get_executed_plan(counts_df)
