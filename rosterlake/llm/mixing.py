"""Mix data sources so that each contributes an exact number of words.

Each document gets a hash-based random key, and `PrefixSumIndex` computes each source's cumulative word
counts in key order. A source contributes as many full epochs as fit in its budget, followed by documents
in key order until the budget is met exactly. Only keys and sizes are shuffled, never the text.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.llm.corpus import wrap_rows, column, sanitize_text, unwrap_rows
from rosterlake.llm.prefix_sums import (
    PrefixSumIndex,
    Source,
    random_key,
    count_by_source,
    join_plan,
)
from rosterlake.llm.words import WHITESPACE_PATTERN, WORD_PATTERN, word_count


@dataclass(frozen=True)
class MixtureConfig:
    """Allocates `scale` times the corpus word count across sources by `weights`, excluding unweighted sources.

    Each source is capped at `max_epochs` epochs. Changing `seed` samples different documents.
    """

    weights: Mapping[Source, float]
    scale: float = 1.0
    max_epochs: float = math.inf
    seed: int = 0

    def __post_init__(self):
        if min([self.scale, self.max_epochs, *self.weights.values()]) < 0:
            raise ValueError("weights, scale and max_epochs cannot be negative")

    def targets(self, sizes: Mapping[Source, int]) -> dict[Source, float]:
        """Return the target word count per source, redistributing any shortfall among the other sources."""
        targets = dict.fromkeys(sizes, 0.0)
        eligible_sources = [
            source
            for source, size in sizes.items()
            if size and self.weights.get(source)
        ]
        remaining_words = self.scale * sum(sizes.values())
        remaining_weight = math.fsum(
            self.weights[source] for source in eligible_sources
        )
        # Sources reach the epoch cap in this order, so a single pass is enough.
        for source in sorted(
            eligible_sources,
            key=lambda src: (sizes[src] / self.weights[src], src is None, src),
        ):
            share = (
                remaining_words
                * self.weights[source]
                / max(remaining_weight, self.weights[source])
            )
            targets[source] = float(min(share, self.max_epochs * sizes[source]))
            remaining_words -= targets[source]
            remaining_weight -= self.weights[source]
        return targets


def plan_mix(
    docs: DataFrame,
    mixture: MixtureConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Add each row's `size` in words, its `source_size` and `target`, and the number of words `taken` from it.

    Per source, `taken` includes repeats and sums to the target, rounded to the nearest word. Null is treated
    as a regular source. Null and empty texts have size 0 and are never sampled, and a text longer than the
    budget is partially used. Ids may be null, and rows with the same id and text are counted separately and
    consecutively. Empty input produces an empty result, and added columns replace input columns of the same
    name. The result is independent of input partitioning.
    """
    planned = _build_mix_plan(docs, mixture, id_column, text_column, source_column)
    return unwrap_rows(
        planned,
        **{name: F.col(name) for name in ("size", "source_size", "target", "taken")},
    )


def mix_sources(
    docs: DataFrame,
    mixture: MixtureConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    epoch_column: str | None = "epoch",
) -> DataFrame:
    """Build the mix described by `plan_mix`, with one row per document per epoch, numbered in `epoch_column`.

    The document that exhausts a source's budget is truncated after the last word that fits.
    """
    sampled = _build_mix_plan(
        docs, mixture, id_column, text_column, source_column
    ).where(F.col("taken") > 0)
    epochs = F.sequence(F.lit(0), F.expr("(taken - 1) div size").cast("int"))
    exploded = sampled.select("row", "size", "taken", F.explode(epochs).alias("epoch"))
    n_words = F.col("taken") - F.col("epoch") * F.col("size")
    text = F.col("row")[text_column]
    truncated = F.when(
        n_words < F.col("size"), _truncate_words(text, n_words)
    ).otherwise(text)
    fields = (
        (truncated if name == text_column else F.col("row")[name]).alias(name)
        for name in docs.columns
    )
    new_columns = {epoch_column: F.col("epoch")} if epoch_column else {}
    return unwrap_rows(exploded.withColumn("row", F.struct(*fields)), **new_columns)


def _build_mix_plan(
    docs: DataFrame,
    mixture: MixtureConfig,
    id_column: str,
    text_column: str,
    source_column: str,
) -> DataFrame:
    text = sanitize_text(text_column)
    index = PrefixSumIndex(
        wrap_rows(
            docs,
            column(source_column).cast("string").alias("source"),
            random_key(F.lit(mixture.seed), column(id_column), text).alias("key"),
            word_count(text).alias("size"),
        )
    )
    plan, partial_epoch_words = [], {}
    for source, target in mixture.targets(index.sizes).items():
        n_epochs, partial_epoch_words[source] = divmod(
            math.floor(target + 0.5), max(index.sizes[source], 1)
        )
        plan.append((source, index.sizes[source], target, n_epochs))
    planned = join_plan(
        index.take(partial_epoch_words),
        plan,
        "source string, source_size long, target double, n_epochs long",
    )
    return planned.withColumn(
        "taken", F.col("n_epochs") * F.col("size") + F.col("taken")
    )


def _truncate_words(text: Column, n_words: Column) -> Column:
    words_with_whitespace = F.regexp_extract_all(
        text, F.lit(rf"\G{WHITESPACE_PATTERN}*+{WORD_PATTERN}"), 0
    )
    return F.array_join(F.slice(words_with_whitespace, 1, n_words.cast("int")), "")
