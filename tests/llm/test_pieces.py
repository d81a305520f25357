import random
import struct
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterlake.llm.pieces import (
    PieceDecoder,
    PieceEncoder,
    PieceSegmenter,
    decode_pieces,
    encode_pieces,
)
from rosterlake.llm.queries import PIECE_MODEL, piece_round_trip
from rosterlake.llm.vocabularies import (
    PieceVocabulary,
    open_vocabulary,
    get_tokenizer_path,
)
from tests.llm.corpora import assert_input_columns_preserved, make_documents_df


@pytest.fixture(scope="module")
def vocabulary():
    return open_vocabulary(get_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def encode(vocabulary):
    return make_encoder(vocabulary)


def make_encoder(vocabulary):
    encoder = PieceEncoder(vocabulary, PieceSegmenter(vocabulary))
    return (
        lambda texts: encoder(pa.array(texts, pa.string()))
        .to_lists(pa.int32())
        .to_pylist()
    )


def build_unigram_model(scores):
    """Serialize a synthetic unigram model as protobuf: the unknown piece followed by the scored pieces."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    pieces = (
        encode_field(1, piece.encode()) + b"\x15" + struct.pack("<f", score)
        for piece, score in scores.items()
    )
    return b"".join(
        encode_field(1, piece)
        for piece in [encode_field(1, b"<unk>") + b"\x18\x02", *pieces]
    )


@settings(deadline=None)
@given(texts=st.lists(st.text() | st.text(" \n▁aeinrst=.-", max_size=80), max_size=5))
def test_encoding_matches_sentencepiece_on_arbitrary_text(vocabulary, encode, texts):
    assert encode(texts) == [vocabulary.processor.encode(text) for text in texts]


def test_encoding_matches_sentencepiece_on_concatenated_pieces(vocabulary, encode):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices(vocabulary.pieces[259:], k=6)).replace("▁", "")
        for _ in range(20_000)
    ]
    assert encode([*texts, *vocabulary.pieces]) == vocabulary.processor.encode(
        [*texts, *vocabulary.pieces]
    )


def test_encoding_matches_sentencepiece_on_very_long_words(vocabulary, encode):
    texts = [
        "x" * 200_001,
        "=" * 5_003,
        " " * 4_000,
        "tionat" * 1_000,
        *("a" * n for n in range(250, 270)),
    ]
    assert encode(texts) == vocabulary.processor.encode(texts)


def test_unigram_model_selects_most_likely_segmentation():
    rng = random.Random(2)
    ngrams = [
        "".join(letters)
        for length in (1, 2, 3)
        for letters in product("abc", repeat=length)
    ]
    scores = {
        piece: -rng.randint(64, 640) / 64
        for piece in ["▁", *ngrams, *("▁" + ngram for ngram in ngrams[:9])]
    }
    unigram_vocabulary = PieceVocabulary(build_unigram_model(scores))
    texts = [
        "".join(rng.choices("abc ?é", [6, 6, 6, 2, 1, 1], k=n % 60)) for n in range(500)
    ]
    texts.append("".join(rng.choices("abc", k=2_000)))
    assert make_encoder(unigram_vocabulary)(
        texts
    ) == unigram_vocabulary.processor.encode(texts)


def test_decoder_handles_control_unknown_and_invalid_ids(vocabulary):
    word_id, byte_id = vocabulary.processor.piece_to_id(["▁the", "<0xE2>"])
    valid_id_lists = [
        [1, word_id, word_id, 2],
        [word_id, 0, word_id],
        [byte_id, byte_id, word_id],
        [],
    ]
    id_lists = pa.array(
        [*valid_id_lists, None, [None, -1, 32_000]], pa.list_(pa.int32())
    )
    expected = [
        vocabulary.processor.decode(ids) if ids else ""
        for ids in [*valid_id_lists, [], [0, 0, 0]]
    ]
    assert PieceDecoder(vocabulary)(id_lists).to_pylist() == expected


def test_round_trip_matches_sentencepiece_on_edge_cases(spark, vocabulary, pairs):
    model_path = get_tokenizer_path(PIECE_MODEL)
    processor = vocabulary.processor
    decoded_df = decode_pieces(
        encode_pieces(make_documents_df(spark, pairs), model_path), model_path
    )
    assert_input_columns_preserved(decoded_df, "ids", "decoded")
    expected = (
        (doc_id, tuple(processor.encode(text or "")), (text or "").replace("▁", " "))
        for doc_id, text in pairs
    )
    assert Counter(
        (row.doc_id, tuple(row.ids), row.decoded) for row in decoded_df.collect()
    ) == Counter(expected)


def test_piece_round_trip_matches_sentencepiece_and_is_lossless(
    spark, vocabulary, sample_tables, sample_pairs
):
    actual = {
        row.doc_id: (row.ids, row.round_trip)
        for row in piece_round_trip(spark, sample_tables).collect()
    }
    assert actual == {
        doc_id: (vocabulary.processor.encode(text), True)
        for doc_id, text in sample_pairs
    }
