"""Vectorized Viterbi segmentation of words into the pieces of a SentencePiece model.

A unigram model scores a path by the sum of its pieces' log probabilities. A BPE model has no such
scores, but its segmentation is the only one in which every pair of adjacent pieces re-encodes to the
same pair (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). Scoring those transitions
as 0 and all others as negative infinity makes the same search reproduce the BPE ids exactly.
"""

from collections.abc import Mapping
from functools import cache

import numpy as np

from rosterlake.llm.arrays import GOLDEN_GAMMA, Ragged, lookup_sorted, mix64
from rosterlake.llm.caches import DirectMappedCache

NO_PIECE = -1
PAIR_CACHE_BITS = 20
# Beyond this many characters, the last few words use a scalar loop, as vectorization no longer pays off.
LONG_WORD, FEW_WORDS = 256, 8


def hash_piece(text: str) -> int:
    """Return the polynomial hash of a string's code points, matching the rolling hash in `Lattice`."""
    key = 0
    for character in text:
        key = (key * int(GOLDEN_GAMMA) + ord(character) + 1) % 2**64
    return key


class Lattice:
    """Finds the highest-scoring path through the candidate pieces of each word.

    Out-of-vocabulary characters map to `unknown_id`. If `merges` is given, transitions are scored by
    whether BPE allows them; otherwise `scores` is used.
    """

    def __init__(
        self,
        pieces: Mapping[str, int],
        scores: np.ndarray,
        unknown_id: int,
        merges: "MergeOrder | None",
    ):
        # Index every prefix of every piece, so a substring can be pruned once no piece starts with it.
        prefixes = {piece[:end] for piece in pieces for end in range(1, len(piece) + 1)}
        keys, ids = zip(
            *sorted(
                (hash_piece(prefix), pieces.get(prefix, NO_PIECE))
                for prefix in prefixes
            )
        )
        self._keys = np.array(keys, np.uint64)
        self._ids = np.array(ids, np.int32)
        self._lengths = np.ones(len(scores), np.int64)
        self._lengths[list(pieces.values())] = list(map(len, pieces))
        self._scores = scores
        self._unknown = unknown_id
        self._merges = merges

    def segment(self, words: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Segment words given as code points, returning each piece's last character position and id."""
        edges, bounds = self._edges(words)
        # Sort longest first, so equal-length words are contiguous and the active words form a prefix.
        order = np.argsort(-np.diff(bounds), kind="stable")
        starts = bounds[:-1][order]
        lengths = np.diff(bounds)[order]
        backpointers = self._forward(edges, starts, lengths)

        is_piece_end = np.zeros(len(backpointers), bool)
        positions = starts + lengths - 1
        while len(positions):
            is_piece_end[positions] = True
            positions = positions - self._lengths[backpointers[positions]]
            active = positions >= starts
            positions = positions[active]
            starts = starts[active]
        return np.flatnonzero(is_piece_end), backpointers[is_piece_end]

    def _edges(self, words: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return piece ids indexed by end position and length, and the boundaries that no piece crosses."""
        codes = words.values.astype(np.uint64) + np.uint64(1)
        remaining = words.remaining()
        edges = np.full((len(codes), self._lengths.max()), NO_PIECE, np.int32)
        edges[:, 0] = self._unknown
        max_ends = np.arange(len(codes))
        starts = np.arange(len(codes))
        keys = np.zeros(len(codes), np.uint64)
        for offset in range(edges.shape[1]):
            keys = keys * GOLDEN_GAMMA + codes[starts + offset]
            found, indices = lookup_sorted(self._keys, keys)
            matches = np.flatnonzero(found & (self._ids[indices] != NO_PIECE))
            edges[starts[matches] + offset, offset] = self._ids[indices[matches]]
            max_ends[starts[matches]] = starts[matches] + offset
            extendable = np.flatnonzero(found & (remaining[starts] > offset + 1))
            starts = starts[extendable]
            keys = keys[extendable]
        is_boundary = np.maximum.accumulate(max_ends) == np.arange(len(codes))
        return edges, np.append(0, np.flatnonzero(is_boundary) + 1)

    def _forward(
        self, edges: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the backpointers: the last piece of the best path ending at each character."""
        best_scores = np.zeros(len(edges), np.float32)
        backpointers = np.zeros(len(edges), np.int32)
        n_active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        n_steps = max(np.count_nonzero(n_active > FEW_WORDS), LONG_WORD, edges.shape[1])
        for step, count in enumerate(n_active[:n_steps]):
            positions = starts[:count] + step
            candidates = edges[positions, : step + 1]
            word_idx, offset = np.nonzero(candidates != NO_PIECE)
            pieces = candidates[word_idx, offset]
            prev_ends = positions[word_idx] - offset - 1
            has_prev = offset < step
            transition_scores = self._gains(
                np.where(has_prev, backpointers[prev_ends], self._unknown), pieces
            )
            path_scores = np.full(candidates.shape, -np.inf, np.float32)
            path_scores[word_idx, offset] = (
                best_scores[prev_ends] * has_prev + transition_scores
            )
            # Break ties in favor of the path with the longest last piece.
            best_idx = np.arange(count), -1 - path_scores[:, ::-1].argmax(axis=1)
            best_scores[positions], backpointers[positions] = (
                path_scores[best_idx],
                candidates[best_idx],
            )
        for start, length in zip(starts[:FEW_WORDS], lengths):
            self._run_on(
                edges, range(start + n_steps, start + length), best_scores, backpointers
            )
        return backpointers

    def _run_on(
        self,
        edges: np.ndarray,
        positions: range,
        best_scores: np.ndarray,
        backpointers: np.ndarray,
    ) -> None:
        """Finish the forward pass for one long word with a scalar loop."""
        score = cache(
            lambda previous, piece: self._gains(
                np.array([previous]), np.array([piece])
            )[0]
        )
        for position in positions:
            best_scores[position], _, backpointers[position] = max(
                (
                    best_scores[position - length]
                    + score(backpointers.item(position - length), piece),
                    length,
                    piece,
                )
                for length, piece in enumerate(edges[position].tolist(), start=1)
                if piece != NO_PIECE
            )

    def _gains(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        if self._merges:
            return np.where(
                self._merges.allows(previous, pieces),
                np.float32(0),
                np.float32(-np.inf),
            )
        return self._scores[pieces]


class MergeOrder:
    """Determines which pieces can be adjacent in BPE output, using each piece's own merge sequence.

    The `pieces` attribute holds the pieces reachable by BPE. Any other id may be adjacent to anything.
    """

    def __init__(self, pieces: Mapping[str, int], scores: np.ndarray):
        shape = len(scores), max(map(len, pieces))
        # Per piece and merge stage: the score of the next merge, and the ids of the first and last parts.
        self._next = np.full(shape, -np.inf, np.float32)
        self._first = np.full(shape, len(scores))
        self._last = np.full(shape, len(scores))
        self._base, self._memo = len(scores) + 1, None
        self.pieces, pair_scores = {}, {}
        piece_scores = {
            piece: float(scores[piece_id]) for piece, piece_id in pieces.items()
        }
        for piece, piece_id in pieces.items():
            stages, merge_scores = _trace_bpe_merges(piece, piece_scores)
            if len(stages[-1]) > 1 or not all(
                character in pieces for character in piece
            ):
                continue
            self.pieces[piece] = piece_id
            self._next[piece_id, : len(merge_scores)] = merge_scores
            self._first[piece_id, : len(stages)] = [
                pieces[parts[0]] for parts in stages
            ]
            self._last[piece_id, : len(stages)] = [
                pieces[parts[-1]] for parts in stages
            ]
            for left, right in stages[-2:-1]:
                pair_scores[pieces[left] * self._base + pieces[right]] = piece_scores[
                    piece
                ]
        self._joins = np.array([-1, *sorted(pair_scores)])
        self._join_scores = np.array(
            [pair_scores.get(pair, -np.inf) for pair in self._joins.tolist()],
            np.float32,
        )

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of pieces, when concatenated, re-encodes to the same pair."""
        self._memo = self._memo or DirectMappedCache(PAIR_CACHE_BITS, bool)
        keys = mix64(left.astype(np.int64) * self._base + right)
        return self._memo.get(
            keys, lambda misses: self._replay(left[misses], right[misses])
        )

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay merges in BPE order, leftmost first on ties, rejecting pairs that merge across the boundary."""
        allowed = np.ones(len(left), bool)
        pairs = np.arange(len(left))
        left_stage = right_stage = np.zeros(len(left), np.int64)
        while len(pairs):
            left_idx = (left[pairs], left_stage)
            right_idx = (right[pairs], right_stage)
            left_score = self._next[left_idx]
            right_score = self._next[right_idx]
            mergeable, indices = lookup_sorted(
                self._joins, self._last[left_idx] * self._base + self._first[right_idx]
            )
            boundary_score = self._join_scores[indices]
            merged = (
                mergeable
                & (boundary_score > left_score)
                & (boundary_score >= right_score)
            )
            allowed[pairs[merged]] = False
            active = ~merged & (np.maximum(left_score, right_score) > -np.inf)
            advance_left = left_score >= right_score
            left_stage = (left_stage + advance_left)[active]
            right_stage = (right_stage + ~advance_left)[active]
            pairs = pairs[active]
        return allowed


def _trace_bpe_merges(
    piece: str, piece_scores: Mapping[str, float]
) -> tuple[list[list[str]], list[float]]:
    """Return the parts of a piece before and after each BPE merge, and the score of each merge."""
    stages, scores = [list(piece)], []
    while len(parts := stages[-1]) > 1:
        pair_scores = [
            piece_scores.get(left + right, -np.inf)
            for left, right in zip(parts, parts[1:])
        ]
        if (score := max(pair_scores)) == -np.inf:
            break
        idx = pair_scores.index(score)
        stages.append([*parts[:idx], parts[idx] + parts[idx + 1], *parts[idx + 2 :]])
        scores.append(score)
    return stages, scores
