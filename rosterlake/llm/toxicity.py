"""Toxicity scoring with a weighted lexicon, and lexicon training on labelled documents."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.llm.arrays import Ragged
from rosterlake.llm.corpus import (
    WorkerSingleton,
    column,
    stage,
    sanitize_text,
    with_computed_columns,
)
from rosterlake.llm.folding import TextNormalizer
from rosterlake.llm.lexicon import STEM_WILDCARD, Lexicon, LexiconMatcher, sigmoid
from rosterlake.llm.words import hash_shingles
from rosterlake.sinks.parquet import WriteResult

MAX_EXAMPLES = 40_000
MAX_TERMS = 20_000
MAX_TERM_CHARACTERS = 64
STEM_LENGTHS = range(3, 8)
# A term's minimum toxic-to-clean frequency ratio and log-likelihood ratio (8 corresponds to p <= e^-8).
MIN_RATIO = 12
MIN_EVIDENCE = 8
# Strength of the L2 regularization towards the seed lexicon's coefficients.
PRIOR_STRENGTH = 0.1
NEWTON_STEPS = 50


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon | None = None, text_column: str = "text"
) -> DataFrame:
    """Add `lexicon_weight` and `n_folded_words` for each full text, and a `score` in [0, 1] derived from them.

    Scores depend only on the text, so duplicate rows score the same. Null or empty texts get zero weight and
    a low score, empty input gives empty output, and existing columns with these names are overwritten.
    """
    lexicon = lexicon or Lexicon()
    matcher = WorkerSingleton(docs.sparkSession, lambda: LexiconMatcher(lexicon))

    def score_batch(texts: pa.Array) -> dict:
        weights, n_words = map(
            np.array, zip(*map(matcher.get().weigh, texts.to_pylist()))
        )
        return {
            "lexicon_weight": weights,
            "n_folded_words": n_words,
            "score": lexicon.scores(weights, n_words),
        }

    return with_computed_columns(
        docs,
        sanitize_text(text_column),
        "lexicon_weight double, n_folded_words long, score double",
        score_batch,
    )


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed_lexicon: Lexicon | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
) -> Lexicon:
    """Extend `seed_lexicon` with toxic words and stems learned from at most `max_examples` labelled rows.

    The coefficients are then fitted on the same rows. Null labels and labels without a matching document
    are ignored. An id with multiple labels is toxic if any of them is. Return `seed_lexicon` unchanged
    if either class has no examples left.
    """
    seed_lexicon = seed_lexicon or Lexicon()
    valid_labels = labels.select(
        column(id_column).alias("id"),
        column(label_column).cast("boolean").alias("toxic"),
    ).dropna()
    sampled_labels = (
        valid_labels.groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    texts = docs.select(
        column(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    examples = _prepare_training_examples(
        texts.join(F.broadcast(sampled_labels), "id")
        .groupBy("id", "toxic")
        .agg(F.max("text").alias("text"))
    )
    if not (examples.metrics["toxic_words"] and examples.metrics["clean_words"]):
        return seed_lexicon

    lexicon = replace(
        seed_lexicon,
        terms={**seed_lexicon.terms, **_select_discriminative_terms(examples)},
    )
    scored = score_toxicity(examples.read(), lexicon, "folded").select(
        "lexicon_weight", "n_folded_words", "toxic"
    )
    weights, n_words, is_toxic = (col.to_numpy() for col in scored.toArrow().columns)
    return replace(
        lexicon,
        coefficients=_fit_logistic_regression(
            Lexicon.features(weights, n_words), is_toxic, seed_lexicon.coefficients
        ),
    )


def _prepare_training_examples(labelled_docs: DataFrame) -> WriteResult:
    """Normalize and stage the texts, dropping most near-duplicates so their rare words are not mistaken for signal."""
    normalizer = WorkerSingleton(labelled_docs.sparkSession, TextNormalizer)

    def normalize_and_minhash(texts: pa.Array) -> dict:
        hashes = hash_shingles(Ragged.from_arrow(texts), 2)
        minhashes = np.full(len(texts), np.iinfo(np.int64).max)
        np.minimum.at(minhashes, hashes.owners(), hashes.values.view(np.int64))
        return {
            "folded": list(map(normalizer.get(), texts.to_pylist())),
            "family": minhashes,
        }

    normalized = with_computed_columns(
        labelled_docs,
        F.col("text"),
        "folded string, family long",
        normalize_and_minhash,
    )
    examples = normalized.groupBy("family", "toxic").agg(
        F.max("folded").alias("folded")
    )
    n_words = F.size(F.array_distinct(_words()))
    return stage(
        examples,
        "examples",
        toxic_words=F.sum(F.when(F.col("toxic"), n_words)),
        clean_words=F.sum(F.when(~F.col("toxic"), n_words)),
    )


def _select_discriminative_terms(examples: WriteResult) -> dict[str, float]:
    """Return the terms overrepresented in toxic examples, mapped to their smoothed log frequency ratios."""
    texts = examples.read().select("family", "toxic", _words().alias("words"))

    def with_context(word: Column, index: Column) -> Column:
        context_hash = F.xxhash64(F.get("words", index - 1), F.get("words", index + 1))
        return F.struct(word.alias("word"), context_hash.alias("context"))

    # Count a word at most once per toxic text and once per context, to downweight passages shared between texts.
    occurrences = texts.where("toxic").select(
        "family", F.inline(F.transform("words", with_context))
    )
    toxic_counts = occurrences.groupBy("word").agg(
        F.least(F.count_distinct("family"), F.count_distinct("context")).alias("toxic")
    )
    clean_words = texts.where(~F.col("toxic")).select(
        F.explode(F.array_distinct("words")).alias("word")
    )
    clean_counts = clean_words.groupBy("word").agg(F.count("*").alias("clean"))
    word_counts = toxic_counts.unionByName(
        clean_counts, allowMissingColumns=True
    ).fillna(0)

    word, length = F.col("word"), F.length("word")
    stems = (
        F.when(length >= n, F.concat(F.left(word, F.lit(n)), F.lit(STEM_WILDCARD)))
        for n in STEM_LENGTHS
    )
    forms = F.array(F.when(length <= MAX_TERM_CHARACTERS, word), *stems)
    terms = word_counts.select(
        F.explode(forms).alias("term"), "toxic", "clean"
    ).dropna()
    term_counts = terms.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )

    prior_odds = examples.metrics["toxic_words"] / examples.metrics["clean_words"]
    toxic = F.col("toxic")
    clean = F.col("clean")
    toxic_rate = prior_odds / (1 + prior_odds)
    weight = F.log((toxic + 0.5) / (clean + 0.5) / prior_odds)
    llr = _log_likelihood_term(
        toxic, (toxic + clean) * toxic_rate
    ) + _log_likelihood_term(clean, (toxic + clean) * (1 - toxic_rate))
    significant_terms = term_counts.where(
        (weight >= math.log(MIN_RATIO)) & (llr >= MIN_EVIDENCE)
    )
    return dict(
        significant_terms.orderBy(llr.desc(), "term")
        .limit(MAX_TERMS)
        .select("term", weight)
        .collect()
    )


def _words() -> Column:
    return F.array_remove(F.split("folded", " "), "")


def _log_likelihood_term(observed: Column, expected: Column) -> Column:
    """Compute one term of a log-likelihood ratio."""
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, prior: tuple[float, ...]
) -> tuple[float, ...]:
    """Fit a logistic regression with damped Newton steps, regularized towards `prior`."""
    coefficients = np.array(prior)
    for _ in range(NEWTON_STEPS):
        probabilities = sigmoid(features @ coefficients)
        gradient = features.T @ (labels - probabilities) - PRIOR_STRENGTH * (
            coefficients - prior
        )
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + PRIOR_STRENGTH * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefficients += step / max(1.0, np.abs(features @ step).max() / 2)
    # Round off floating-point noise so that the result does not depend on row order.
    return tuple(coefficients.round(4).tolist())
