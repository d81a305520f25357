import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from rosterlake.llm import token_files
from rosterlake.llm.queries import BYTE_TOKENIZER, stored_tokens
from rosterlake.llm.rans import FrequencyTable
from rosterlake.llm.token_files import TokenFiles
from rosterlake.llm.vocabularies import get_tokenizer_path
from tests.helpers import collect_multiset
from tests.llm.brute_force import load_reference_encoder, rank
from tests.llm.corpora import (
    make_documents_df,
    generate_text,
    make_parallel_session,
    make_skewed_documents_df,
)


@settings(deadline=None)
@given(st.integers(0, 1_500), st.sampled_from([1, 2, 300, 70_000]), st.integers(0, 9))
def test_rans_round_trips_for_any_lane_count(n_symbols, alphabet_size, seed):
    symbols = np.random.default_rng(seed).integers(0, alphabet_size, n_symbols)
    table = FrequencyTable.from_counts(np.bincount(symbols, minlength=alphabet_size))
    assert table.decode(table.encode(symbols), n_symbols).tolist() == symbols.tolist()


def test_rans_approaches_entropy_and_preserves_rare_symbols():
    symbols = np.random.default_rng(0).zipf(1.2, 200_000) % 5_000
    probabilities = np.bincount(symbols) / len(symbols)
    n_bits = 8 * len(FrequencyTable.from_counts(np.bincount(symbols)).encode(symbols))
    assert n_bits < 1.04 * -np.log2(probabilities[symbols]).sum()

    skewed_table = FrequencyTable.from_counts(np.array([10**14, 1, 0]))
    assert skewed_table.decode(
        skewed_table.encode(np.array([1, 0, 1])), 3
    ).tolist() == [1, 0, 1]
    with pytest.raises(ValueError, match="no frequency"):
        skewed_table.encode(np.array([2]))


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, pairs):
    reference_encoder = load_reference_encoder(BYTE_TOKENIZER)
    root = str(tmp_path / "our tokens")
    n_tokens = TokenFiles(spark, root).write(
        make_documents_df(spark, pairs), get_tokenizer_path(BYTE_TOKENIZER), 2
    )
    rows = sorted(TokenFiles(spark, root).read().collect(), key=lambda row: row.start)
    assert Counter((row.doc_id, *row.ids) for row in rows) == Counter(
        (doc_id, *reference_encoder(text or ""), 2) for doc_id, text in pairs
    )
    assert [row.doc_id for row in rows] == sorted(
        (doc_id for doc_id, _ in pairs), key=rank
    )
    assert [*(row.start for row in rows), n_tokens] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ]


@pytest.mark.parametrize("doc_id", [7, None])
def test_skewed_doc_id_is_written_by_multiple_tasks(spark, tmp_path, doc_id):
    session = make_parallel_session(spark)
    reference_encoder = load_reference_encoder(BYTE_TOKENIZER)
    files = TokenFiles(session, str(tmp_path))
    docs_df = make_skewed_documents_df(session, 9_000, doc_id)
    n_tokens = files.write(docs_df, get_tokenizer_path(BYTE_TOKENIZER), 2)
    rows = sorted(files.read().collect(), key=lambda row: row.start)
    assert Counter((row.doc_id, *row.ids) for row in rows) == Counter(
        (source_id, *reference_encoder(text), 2)
        for source_id, text in docs_df.collect()
    )
    assert [row.doc_id for row in rows] == sorted(
        (row.doc_id for row in rows), key=rank
    )
    assert (
        max(
            total
            for _, total in files.checkpoints()
            .groupBy("file")
            .sum("n_tokens")
            .collect()
        )
        < n_tokens / 5
    )


def test_blocks_are_read_independently_and_corruption_is_detected(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_files, "BLOCK_TEXT_BYTES", 2_000)
    session = make_parallel_session(spark)
    files = TokenFiles(session, str(tmp_path))
    docs_df = make_documents_df(
        session, [(n, generate_text(n, 100)) for n in range(100)]
    )
    with pytest.raises(FileNotFoundError):
        files.read()
    n_tokens = files.write(docs_df, get_tokenizer_path(BYTE_TOKENIZER), 2)
    with pytest.raises(FileExistsError):
        files.write(docs_df, get_tokenizer_path(BYTE_TOKENIZER), 2)
    blocks = files.checkpoints().orderBy("file", "offset").collect()
    assert len(blocks) > len({block.file for block in blocks}) > 1
    assert [*(block.start for block in blocks), n_tokens] == [
        0,
        *accumulate(block.n_tokens for block in blocks),
    ]

    # Flip one bit in the first block to simulate corruption.
    file_bytes = bytearray((tmp_path / blocks[0].file).read_bytes())
    file_bytes[100] ^= 1
    (tmp_path / blocks[0].file).write_bytes(file_bytes)
    assert collect_multiset(
        files.read(positions=range(n_tokens - 1, n_tokens)), "doc_id"
    ) == {(99,): 1}
    assert not files.read(positions=range(n_tokens - 1, n_tokens - 1)).collect()
    with pytest.raises(PySparkException, match="checksum"):
        files.read().collect()


def test_stored_tokens_query_matches_reference_encoder(
    spark, sample_tables, sample_pairs
):
    reference_encoder = load_reference_encoder(BYTE_TOKENIZER)
    expected = Counter()
    start = 0
    for doc_id, text in sorted(sample_pairs):
        ids = np.array([*reference_encoder(text), 2], "<u4")
        expected[doc_id, start, len(ids), zlib.crc32(ids)] += 1
        start += len(ids)
    assert collect_multiset(stored_tokens(spark, sample_tables)) == expected
