"""Document quality rules, applied as a cascade that short-circuits on a document's first rejection.

Each rule's cost and rejection rate are profiled on a sample, and the rules run in descending order of
rejections per second. The order affects the runtime and which rule is reported for a document that
fails several, but never whether a document is kept.
"""

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.llm.arrays import Ragged, lookup_sorted, mix64, hash_spans
from rosterlake.llm.corpus import (
    wrap_rows,
    iter_chunks,
    sample_texts,
    sanitize_text,
    unwrap_rows,
    with_computed_columns,
)
from rosterlake.llm.words import Words, non_whitespace_mask, hash_windows

SAMPLE_ROWS = 2_000
REPEAT_WINDOW = 5
# Characters typical of markup, tables and spam.
SYMBOLS = b"#*$%&|<>"


class Measures:
    """Per-text metrics for a chunk, computed lazily and cached."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        self._bytes = Ragged.from_arrow(texts)

    def only(self, mask: np.ndarray) -> "Measures":
        """Filter to the texts selected by `mask`, preserving any metrics already computed."""
        subset = Measures(self.texts.filter(mask))
        vars(subset).update(
            {
                name: value[mask]
                for name, value in vars(self).items()
                if isinstance(value, np.ndarray)
            }
        )
        return subset

    @cached_property
    def n_words(self) -> np.ndarray:
        """Number of words."""
        return self._words.counts

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Number of code points in words."""
        data = self._bytes.values
        return self._bytes.lengths - self._bytes.count(
            ~non_whitespace_mask(data) | (data & 0xC0 == 0x80)
        )

    @cached_property
    def n_symbols(self) -> np.ndarray:
        """Number of characters that belong to `SYMBOLS`."""
        data = self._bytes.values
        return self._bytes.count(
            np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
        )

    @cached_property
    def n_upper_words(self) -> np.ndarray:
        """Number of words with at least one uppercase letter and no lowercase letters."""
        words = self._words
        # Include each word's trailing whitespace to avoid a copy. It is uncased, so the result is unaffected.
        padded_words = Ragged(
            self._bytes.values, np.append(words.starts, len(self._bytes.values))
        ).to_strings()
        return Ragged(
            pc.utf8_is_upper(padded_words).to_numpy(zero_copy_only=False), words.bounds
        ).sums()

    @cached_property
    def n_letter_words(self) -> np.ndarray:
        """Number of words containing an ASCII letter or any non-ASCII character."""
        data, words = self._bytes.values, self._words
        is_letter = (data >= 0x80) | (
            (data | 0x20 >= ord("a")) & (data | 0x20 <= ord("z"))
        )
        return Ragged(
            np.logical_or.reduceat(is_letter, words.starts), words.bounds
        ).sums()

    @cached_property
    def n_lines(self) -> np.ndarray:
        """Number of non-blank lines."""
        return self._lines.lengths

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Number of non-blank lines that duplicate an earlier line in the same text."""
        lines = self._lines
        is_duplicate = np.ones(len(lines.values), bool)
        is_duplicate[
            np.unique(lines.values + mix64(lines.owners()), return_index=True)[1]
        ] = False
        return lines.count(is_duplicate)

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Number of words covered by an n-gram of `REPEAT_WINDOW` words that repeats within the text."""
        word_hashes = self._words.hashes()
        starts = np.flatnonzero(word_hashes.remaining() >= REPEAT_WINDOW)
        salts = np.repeat(mix64(np.arange(len(word_hashes))), word_hashes.lengths)
        ngram_hashes = (hash_windows(word_hashes, REPEAT_WINDOW) + salts)[starts]
        sorted_hashes = np.sort(ngram_hashes)
        is_repeated, _ = lookup_sorted(
            sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]], ngram_hashes
        )
        is_covered = np.zeros(len(word_hashes.values), bool)
        is_covered[starts[is_repeated, None] + np.arange(REPEAT_WINDOW)] = True
        return word_hashes.count(is_covered)

    @cached_property
    def _words(self) -> Words:
        return Words.of(self._bytes)

    @cached_property
    def _lines(self) -> Ragged:
        """Hashes of the non-blank lines in each text."""
        texts = self._bytes
        line_offsets = np.union1d(
            texts.bounds, np.flatnonzero(texts.values == ord("\n")) + 1
        )
        has_words = np.diff(np.searchsorted(self._words.starts, line_offsets)) > 0
        starts = line_offsets[:-1][has_words]
        ends = line_offsets[1:][has_words]
        ends = ends - (texts.values[ends - 1] == ord("\n"))
        return Ragged(
            hash_spans(texts.values, starts, ends),
            np.searchsorted(starts, texts.bounds),
        )


@dataclass(frozen=True)
class QualityRule:
    """A named predicate that returns a mask of rejected texts. It must evaluate each text independently."""

    name: str
    rejects: Callable[[Measures], np.ndarray]


@dataclass(frozen=True)
class RuleProfile:
    """A rule's rejection count and CPU time on the sample."""

    rule: QualityRule
    n_rejected: int
    seconds: float

    @property
    def rejections_per_second(self) -> float:
        """Sort key for the cascade, smoothed by 0.5 so that rules with no rejections are ordered by cost."""
        return (self.n_rejected + 0.5) / max(self.seconds, 1e-9)


MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# These rules work for any language with whitespace-delimited words.
DEFAULT_RULES = (
    QualityRule("too_short", lambda measures: measures.n_words < MIN_WORDS),
    QualityRule(
        "repetitive",
        lambda measures: 100 * measures.n_repeat_words
        > MAX_REPEAT_PERCENT * measures.n_words,
    ),
    QualityRule(
        "repeated_lines",
        lambda measures: 100 * measures.n_dup_lines > 50 * measures.n_lines,
    ),
    QualityRule(
        "symbols", lambda measures: 100 * measures.n_symbols > 25 * measures.n_words
    ),
    QualityRule(
        "shouting",
        lambda measures: 100 * measures.n_upper_words > 50 * measures.n_words,
    ),
    QualityRule(
        "few_letters",
        lambda measures: 100 * measures.n_letter_words < 60 * measures.n_words,
    ),
    QualityRule(
        "word_length",
        lambda measures: (measures.word_chars < 2 * measures.n_words)
        | (measures.word_chars > 20 * measures.n_words),
    ),
)


def profile_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    text_column: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleProfile]:
    """Profile each rule in isolation on up to `sample_rows` texts, and sort by descending rejections per second."""

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_rejected = np.zeros(len(rules), np.int64)
        seconds = np.zeros(len(rules))
        for texts in (
            chunk for batch in batches for chunk in iter_chunks(batch["text"])
        ):
            for rule_index, rule in enumerate(rules):
                start_time = time.thread_time()
                n_rejected[rule_index] += rule.rejects(Measures(texts)).sum()
                seconds[rule_index] += time.thread_time() - start_time
        yield pa.record_batch(
            {
                "number": np.arange(len(rules)),
                "n_rejected": n_rejected,
                "seconds": seconds,
            }
        )

    sample = sample_texts(docs, text_column, sample_rows)
    rows = sample.mapInArrow(
        profile_batches, "number long, n_rejected long, seconds double"
    ).collect()
    stats_by_rule = {rule_index: stats for rule_index, *stats in rows}
    profiles = (
        RuleProfile(rule, *stats_by_rule.get(rule_index, (0, 0.0)))
        for rule_index, rule in enumerate(rules)
    )
    return sorted(profiles, key=lambda profile: -profile.rejections_per_second)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    measures: Sequence[str] = (),
    text_column: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add a `kept` flag, the rejecting rule's name as `rejected_by`, and the requested `Measures` columns.

    Null or empty text has no words and counts as too short. Long texts are not truncated. Ids are ignored,
    so duplicate rows get the same result. Empty input produces empty output, and existing columns with
    the output names are overwritten.
    """
    cascade = [
        profile.rule for profile in profile_rules(docs, rules, text_column, sample_rows)
    ]

    def apply_rules(texts: pa.Array) -> dict:
        remaining, row_indices = Measures(texts), np.arange(len(texts))
        measure_columns = {name: getattr(remaining, name) for name in measures}
        rejected_by = np.full(len(texts), None, object)
        for rule in cascade:
            is_rejected = rule.rejects(remaining)
            rejected_by[row_indices[is_rejected]] = rule.name
            if is_rejected.all():
                break
            if is_rejected.any():
                remaining, row_indices = (
                    remaining.only(~is_rejected),
                    row_indices[~is_rejected],
                )
        return {
            **measure_columns,
            "kept": np.equal(rejected_by, None),
            "rejected_by": rejected_by,
        }

    schema = ", ".join(
        [*(f"{name} long" for name in measures), "kept boolean", "rejected_by string"]
    )
    return with_computed_columns(docs, sanitize_text(text_column), schema, apply_rules)


def filter_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all input columns unchanged."""
    return unwrap_rows(
        evaluate_quality(
            wrap_rows(docs, sanitize_text(text_column).alias("text")), rules
        ).where(F.col("kept"))
    )
