"""A weighted lexicon of abusive terms and a single-pass Aho-Corasick matcher."""

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field

import ahocorasick
import numpy as np

from rosterlake.llm.folding import TextNormalizer

# A term ending in this wildcard matches any word with that prefix.
STEM_WILDCARD = "*"

# Common English insults, weighted by their log-likelihood ratio in abusive versus other text.
SEED_TERMS = {
    **dict.fromkeys(
        [
            "asshole*",
            "bastard*",
            "bitch*",
            "dumbass*",
            "fuck*",
            "kill yourself",
            "scumbag*",
        ],
        7.0,
    ),
    **dict.fromkeys(
        [
            "cretin*",
            "dimwit*",
            "idiot*",
            "imbecile*",
            "loser*",
            "moron*",
            "scum",
            "stupid",
        ],
        6.0,
    ),
    **dict.fromkeys(
        ["disgusting", "dumb", "jerk", "pathetic", "shut up", "trash", "worthless"], 4.0
    ),
}
# Allowlist of harmless phrases that contain a seed term.
SEED_EXCEPTIONS = (
    "dumb luck",
    "dumb waiter",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
)
# Added to every word count so that a single match in a very short text does not inflate its score.
PADDING_WORDS = 50


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, exception phrases that suppress matches, and scoring coefficients.

    The odds that a text is abusive are e^c * (1 + weight)^a / length^b, given `coefficients` (a, b, c).
    """

    terms: Mapping[str, float] = field(default_factory=SEED_TERMS.copy)
    exceptions: tuple[str, ...] = SEED_EXCEPTIONS
    coefficients: tuple[float, float, float] = (4.0, 1.5, -0.5)

    @staticmethod
    def features(weights: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Return one feature row per text, whose dot product with the coefficients is the log odds."""
        return np.column_stack(
            [np.log1p(weights), -np.log(n_words + PADDING_WORDS), np.ones(len(weights))]
        )

    def scores(self, weights: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Return the probability that each text is abusive."""
        return sigmoid(self.features(weights, n_words) @ np.array(self.coefficients))


class LexiconMatcher:
    """Matches texts against a weighted lexicon. Terms match whole words after both sides are normalized."""

    def __init__(self, lexicon: Lexicon):
        self._fold = TextNormalizer()
        self._automaton = ahocorasick.Automaton()
        for term, weight in {
            **lexicon.terms,
            **dict.fromkeys(lexicon.exceptions),
        }.items():
            normalized = self._fold(term).rstrip()
            pattern = normalized if term.endswith(STEM_WILDCARD) else normalized + " "
            if normalized:
                self._automaton.add_word(
                    pattern, (len(pattern), len(normalized), pattern, weight)
                )
        self._automaton.make_automaton()

    def weigh(self, text: str) -> tuple[float, int]:
        """Return the total weight of the matched terms and the text's word count.

        Among terms starting at the same word, only the highest weight counts. Repeats are scaled logarithmically.
        """
        normalized, matches = self._fold(text), []
        for last_index, (pattern_length, term_length, pattern, weight) in (
            self._automaton.iter(normalized) if self._automaton else ()
        ):
            start = last_index + 1 - pattern_length
            matches.append(
                (start, weight is not None, start + term_length, weight, pattern)
            )

        best_by_start, exception_end = {}, 0
        for start, is_term, end, weight, pattern in sorted(
            matches, key=lambda match: match[:2]
        ):
            if not is_term:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                best_by_start[start] = max(
                    best_by_start.get(start, (0.0, "")), (weight, pattern)
                )
        total = sum(
            weight * (1 + math.log(count))
            for (weight, _), count in Counter(best_by_start.values()).items()
        )
        return total, normalized.count(" ") - 1


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
