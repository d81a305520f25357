"""Shuffle-free SentencePiece encoding and decoding of DataFrames.

The sentencepiece library is only used to load the model and normalise text. Each task segments the
distinct words in its batch with `Lattice`, producing the same token ids as the library.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rosterlake.llm.arrays import Ragged, lengths_to_offsets, concat_ranges
from rosterlake.llm.caches import CachedEncoder
from rosterlake.llm.corpus import (
    WorkerSingleton,
    column,
    sanitize_text,
    with_computed_columns,
)
from rosterlake.llm.vocabularies import SPACE_MARK, PieceVocabulary, open_vocabulary
from rosterlake.llm.viterbi import Lattice, MergeOrder

# SentencePiece's penalty for the unknown token, relative to the lowest piece score, and its decoded text.
UNKNOWN_PENALTY = 10.0
UNKNOWN_TEXT = " ⁇ "
# Maps Python's surrogate escapes for invalid UTF-8 bytes to the replacement character.
INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), 0xFFFD)


class PieceSegmenter:
    """Segments pre-tokens into token ids for a unigram or BPE model without user-defined symbols."""

    def __init__(self, vocabulary: PieceVocabulary):
        model = vocabulary.processor
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        piece_to_id = {
            piece: piece_id
            for piece_id, piece in enumerate(vocabulary.pieces)
            if not any(check(piece_id) for check in special_checks)
        }
        scores = np.array(model.get_score(list(range(vocabulary.n_ids))), np.float32)
        self._unknown = model.unk_id()
        scores[self._unknown] = (
            scores[list(piece_to_id.values())].min() - UNKNOWN_PENALTY
        )
        merges = None if _is_unigram(model) else MergeOrder(piece_to_id, scores)
        self._lattice = Lattice(
            merges.pieces if merges else piece_to_id, scores, self._unknown, merges
        )
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )

    def __call__(self, words: Ragged) -> Ragged:
        characters = Ragged(
            words.values,
            np.append(np.flatnonzero(words.values & 0xC0 != 0x80), len(words.values)),
        )
        code_points = np.frombuffer(
            words.values.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        word_offsets = np.searchsorted(characters.bounds, words.bounds)
        positions, piece_ids = self._lattice.segment(Ragged(code_points, word_offsets))

        # Expand unknown characters into byte tokens. Without byte fallback, these also map to the unknown id.
        unknown_indices = np.flatnonzero(piece_ids == self._unknown)
        unknown_bytes = characters.take(positions[unknown_indices])
        token_counts = np.ones(len(piece_ids), np.int64)
        token_counts[unknown_indices] = unknown_bytes.lengths
        ids = np.repeat(piece_ids, token_counts)
        offsets = lengths_to_offsets(token_counts)
        ids[concat_ranges(offsets[unknown_indices], unknown_bytes.lengths)] = (
            self._byte_ids[unknown_bytes.values]
        )
        return Ragged(ids, offsets[np.searchsorted(positions, word_offsets)])


class PieceEncoder:
    """Encodes texts into token ids on a worker."""

    def __init__(self, vocabulary: PieceVocabulary, segmenter: PieceSegmenter):
        self._vocabulary = vocabulary
        self._encode = CachedEncoder(segmenter, vocabulary.n_ids)

    def __call__(self, texts: pa.Array) -> Ragged:
        words, offsets = self._vocabulary.split(texts)
        encoded = self._encode(words)
        ids = Ragged(encoded.values, encoded.bounds[offsets])
        is_unknown = ids.values == self._vocabulary.processor.unk_id()
        if not is_unknown.any():
            return ids
        # Collapse consecutive unknown ids within a text into one.
        keep_mask = ~(is_unknown & np.roll(is_unknown, 1))
        keep_mask[ids.starts[ids.lengths > 0]] = True
        return Ragged(ids.values[keep_mask], lengths_to_offsets(ids.count(keep_mask)))


class PieceDecoder:
    """Decodes token ids into texts on a worker."""

    def __init__(self, vocabulary: PieceVocabulary):
        model = vocabulary.processor

        def piece_to_bytes(piece_id: int, piece: str) -> bytes:
            if model.is_byte(piece_id):
                return bytes([int(piece[1:-1], 16)])
            text = (
                UNKNOWN_TEXT
                if model.is_unknown(piece_id)
                else "" if model.is_control(piece_id) else piece
            )
            return text.replace(SPACE_MARK, " ").encode()

        self._unknown = model.unk_id()
        self._spellings = Ragged.from_arrow(
            pa.array([piece_to_bytes(*entry) for entry in enumerate(vocabulary.pieces)])
        )
        self._starts_word = np.array(
            [piece.startswith(SPACE_MARK) for piece in vocabulary.pieces]
        )

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._spellings)), ids, self._unknown)
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        starts = self._spellings.starts[ids]
        lengths = self._spellings.lengths[ids]

        # Strip the dummy prefix space added during encoding from each text's first non-empty piece.
        nonempty_indices = np.append(np.flatnonzero(lengths), len(ids))
        first_indices = nonempty_indices[
            np.searchsorted(nonempty_indices, offsets[:-1])
        ]
        first_indices = first_indices[first_indices < offsets[1:]]
        starts[first_indices] += self._starts_word[ids[first_indices]]
        lengths[first_indices] -= self._starts_word[ids[first_indices]]

        piece_bytes = Ragged.gather(self._spellings.values, starts, lengths)
        texts = Ragged(piece_bytes.values, piece_bytes.bounds[offsets]).to_binary()
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array(
                [text.translate(INVALID_BYTE_REPLACEMENTS) for text in escaped]
            )


def encode_pieces(
    docs: DataFrame, model_path: str, text_column: str = "text"
) -> DataFrame:
    """Add `ids`, the token ids of the full text under the model at `model_path`, without BOS or EOS tokens.

    Null or empty text yields an empty list. Duplicate rows are each encoded, empty input produces empty
    output, and an existing `ids` column is overwritten.
    """
    vocabulary = _open_model(model_path)
    segmenter = PieceSegmenter(vocabulary)
    encoder = WorkerSingleton(
        docs.sparkSession, lambda: PieceEncoder(vocabulary, segmenter)
    )
    return with_computed_columns(
        docs,
        sanitize_text(text_column),
        "ids array<int>",
        lambda texts: {"ids": encoder.get()(texts).to_lists(pa.int32())},
    )


def decode_pieces(df: DataFrame, model_path: str, ids_column: str = "ids") -> DataFrame:
    """Decode token ids into a `decoded` text column, overwriting any existing column of that name.

    Null or empty lists decode to an empty string. Control ids are skipped, null or out-of-vocabulary
    ids are treated as unknown, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    piece_decoder = PieceDecoder(_open_model(model_path))
    decoder = WorkerSingleton(df.sparkSession, lambda: piece_decoder)
    return with_computed_columns(
        df,
        column(ids_column),
        "decoded string",
        lambda ids: {"decoded": decoder.get()(ids)},
    )


def _open_model(path: str) -> PieceVocabulary:
    if not path.endswith(".model"):
        raise ValueError(f"{path} is not a SentencePiece .model file")
    return open_vocabulary(path)


def _is_unigram(model) -> bool:
    # The library does not expose the model type, but only unigram models support n-best encoding.
    try:
        return bool(model.nbest_encode_as_ids("a", 1))
    except RuntimeError:
        return False
