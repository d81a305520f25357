"""Tokenizer loading and pre-tokenization: splitting text at boundaries that do not change its tokens.

The resulting spans are *pre-tokens*, usually a word with its leading space. They repeat so often
that the operators encode each distinct pre-token once and reuse the result.
"""

import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from rosterlake.llm.arrays import Ragged, lengths_to_offsets

# SentencePiece's space marker.
SPACE_MARK = "▁"
# The last two UTF-8 bytes of every non-ASCII whitespace character.
UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace() or code == 0x180E
]
# Concatenate up to this many pre-tokens per string to amortize the tokenizers library's call overhead.
JOINED_WORDS = 64


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class PieceVocabulary:
    """A SentencePiece model. Its pre-tokens are spans of the normalized text."""

    def __init__(self, content: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.n_ids = self.processor.get_piece_size()
        self.pieces = self.processor.id_to_piece(list(range(self.n_ids)))
        spans_words = re.compile(f"[^{SPACE_MARK}]{SPACE_MARK}").search
        if self.processor.normalize("a") != SPACE_MARK + "a" or any(
            map(spans_words, self.pieces)
        ):
            raise ValueError(
                "only models that put a space mark before every word, and no piece across one, work"
            )

    def split(self, texts: pa.Array) -> tuple[Ragged, np.ndarray]:
        """Return the pre-tokens of all texts and each text's offsets into them."""
        normalized = Ragged.from_arrow(
            pa.array(
                map(self.processor.normalize, texts.to_pylist()), pa.large_string()
            )
        )
        data = normalized.values
        marker = SPACE_MARK.encode()
        offsets = np.flatnonzero(
            (data[:-2] == marker[0])
            & (data[1:-1] == marker[1])
            & (data[2:] == marker[2])
        )
        return _split_at_offsets(
            normalized,
            offsets[np.diff(offsets, prepend=-1 - len(marker)) > len(marker)],
        )

    def encode(self, words: Ragged) -> Ragged:
        """Encode each pre-token into token ids with SentencePiece."""
        # SentencePiece restores the leading space marker, except on empty input.
        stripped = [word[1:] for word in words.to_strings().to_pylist()]
        marker_ids = [self.processor.piece_to_id(SPACE_MARK)]
        encoded = self.processor.encode(stripped, num_threads=1) if stripped else []
        return Ragged.from_lists([ids or marker_ids for ids in encoded])


class JsonVocabulary:
    """A generic `tokenizers` file. Safe split points are unknown, so each text is a single pre-token."""

    def __init__(self, content: bytes):
        self.tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.n_ids = max(self.tokenizer.get_vocab().values()) + 1

    def split(self, texts: pa.Array) -> tuple[Ragged, np.ndarray]:
        """Return the pre-tokens of all texts and each text's offsets into them."""
        return _split_at_offsets(Ragged.from_arrow(texts), np.zeros(0, np.int64))

    def encode(self, words: Ragged) -> Ragged:
        """Encode each pre-token into token ids without adding special tokens."""
        # Spark gives each task one core, so the library's own threads would only cause contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encodings = self.tokenizer.encode_batch_fast(
            words.to_strings().to_pylist(), add_special_tokens=False
        )
        return Ragged.from_lists([encoding.ids for encoding in encodings])


class ByteLevelVocabulary(JsonVocabulary):
    """Byte-level BPE, whose regex always starts a new match at a space that follows non-whitespace."""

    def __init__(self, content: bytes):
        super().__init__(content)
        self._n_bytes = np.zeros(self.n_ids, np.int64)
        for token, token_id in self.tokenizer.get_vocab().items():
            self._n_bytes[token_id] = len(token)

    @staticmethod
    def fits(config: dict) -> bool:
        """Return whether a config uses the standard byte-level regex and no rule that applies across a space."""
        pre_tokenizer = {"use_regex": True, **(config["pre_tokenizer"] or {})}
        standard = {
            "type": "ByteLevel",
            "use_regex": True,
            "add_prefix_space": False,
        }.items() <= pre_tokenizer.items()
        added_tokens_safe = all(
            re.fullmatch("[!-~]+", token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
        model = config["model"]
        has_affixes = model.get("continuing_subword_prefix") or model.get(
            "end_of_word_suffix"
        )
        has_every_byte = all(
            byte in model["vocab"]
            for byte in tokenizers.pre_tokenizers.ByteLevel.alphabet()
        )
        return (
            standard
            and added_tokens_safe
            and has_every_byte
            and not has_affixes
            and config["normalizer"] is None
        )

    def split(self, texts: pa.Array) -> tuple[Ragged, np.ndarray]:
        """Return the pre-tokens of all texts and each text's offsets into them."""
        text_bytes = Ragged.from_arrow(texts)
        spaces = np.flatnonzero(text_bytes.values == 0x20)
        return _split_at_offsets(
            text_bytes, spaces[_follows_non_whitespace(text_bytes.values, spaces)]
        )

    def encode(self, words: Ragged) -> Ragged:
        """Encode each pre-token into token ids, concatenating neighbors wherever `split` would separate them."""
        joinable = (words.values[words.starts] == 0x20) & _follows_non_whitespace(
            words.values, words.starts
        )
        joinable[::JOINED_WORDS] = False
        ids = (
            super()
            .encode(Ragged(words.values, words.bounds[np.append(~joinable, True)]))
            .values
        )
        return Ragged(
            ids, np.searchsorted(lengths_to_offsets(self._n_bytes[ids]), words.bounds)
        )


Vocabulary = PieceVocabulary | JsonVocabulary


def open_vocabulary(path: str) -> Vocabulary:
    """Load a SentencePiece `.model` or tokenizers `.json` file. Executors do not need access to the file."""
    content = Path(path).read_bytes()
    if path.endswith(".model"):
        return PieceVocabulary(content)
    if not path.endswith(".json"):
        raise ValueError(f"{path} is neither a .model nor a .json file")
    return (
        ByteLevelVocabulary
        if ByteLevelVocabulary.fits(json.loads(content))
        else JsonVocabulary
    )(content)


def _split_at_offsets(texts: Ragged, offsets: np.ndarray) -> tuple[Ragged, np.ndarray]:
    is_boundary = np.zeros(len(texts.values) + 1, bool)
    is_boundary[offsets] = is_boundary[texts.bounds] = True
    bounds = np.flatnonzero(is_boundary)
    return Ragged(texts.values, bounds), np.searchsorted(bounds, texts.bounds)


def _follows_non_whitespace(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a mask of the positions whose preceding character is definitely not whitespace."""
    prev_bytes = data.take(positions - 1, mode="clip")
    non_whitespace = prev_bytes > 0x20
    multibyte = np.flatnonzero(prev_bytes >= 0x80)
    suffixes = (
        data.take(positions[multibyte] - 2, mode="clip").astype(np.int64) << 8
        | prev_bytes[multibyte]
    )
    non_whitespace[multibyte] = ~np.isin(suffixes, UNICODE_SPACE_SUFFIXES)
    return non_whitespace
