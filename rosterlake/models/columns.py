"""Classification of CSV columns from their values alone.

Uses a multinomial naive Bayes model over two token types: a value's pattern (`a a`, `9999-99-99`,
`99900`) and its words. Feature hashing bounds the size of the model.
"""

import logging
import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from rosterlake.functions.csv_text import unquote
from rosterlake.functions.hashing import hash_bucket
from rosterlake.functions.text import extract_words
from rosterlake.operators.frames import create_local_dataframe
from rosterlake.schemas import EMPLOYEE_SCHEMA, LONG, build_schema
from rosterlake.sources.origin import FILE_KEY
from rosterlake.storage.scratch import materialize, write_scratch

log = logging.getLogger(__name__)

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
HOLD_OUT_EVERY = 3
# Hash buckets per token type. Patterns use the first range of token ids and words use the second.
TOKEN_BUCKETS = 4096
# Smoothing probability for a token that was never seen with a label.
UNSEEN_TOKEN_PROBABILITY = 1e-4

_COLUMN_KEY = [*FILE_KEY, "column_no", "header_name"]


@dataclass(frozen=True)
class ColumnPredictions:
    """Predictions and their accuracy on held-out files (None if there are none)."""

    rows: DataFrame
    test_accuracy: float | None


def predict_column_labels(
    records: DataFrame, labels: Sequence[str] = tuple(EMPLOYEE_SCHEMA.names)
) -> ColumnPredictions:
    """Predict one of `labels` for every CSV column from `parse_csv_records` that has a non-empty value.

    The model is trained on columns whose header is a label, except in every third file, which is held
    out as `test`. Predictions are null if there is no training data.
    """
    columns = materialize(_count_tokens(records, labels), "column-tokens")
    tokens = columns.select(*_COLUMN_KEY, "n_values", "subset", F.inline("tokens"))
    model = _fit_token_log_probs(tokens.where(F.col("subset") == TRAIN))
    scores = [
        F.struct(
            F.sum(F.col("weight") * model[label]).alias("score"),
            F.lit(label).alias("label"),
        )
        for label in model.columns[1:]
    ]
    best_label = (
        F.array_max(F.array(*scores))["label"] if scores else F.lit(None).cast("string")
    )
    predictions = (
        tokens.join(F.broadcast(model), "token", "left")
        .groupBy(*_COLUMN_KEY, "n_values", "subset")
        .agg(best_label.alias("predicted_label"))
    )
    is_correct = (F.col("predicted_label") == F.col("header_name")).cast("double")
    stored = write_scratch(
        predictions,
        "column-labels",
        accuracy=F.avg(F.when(F.col("subset") == TEST, is_correct)),
    )
    log.info("column labels right on held-out files: %s", stored.metrics["accuracy"])
    return ColumnPredictions(stored.read(), stored.metrics["accuracy"])


def _value_pattern(value: Column) -> Column:
    """Replace each run of letters with `a` and each digit with `9`, keeping up to three trailing zeros."""
    letters_masked = F.regexp_replace(value, r"[\p{L}\p{M}]+", "a")
    return F.regexp_replace(letters_masked, r"[1-8]|0(?!0{0,2}\z)", "9")


def _count_tokens(records: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return one row per CSV column with its `tokens` (at most 2 * TOKEN_BUCKETS).

    The word weights of each value sum to 1, so long free text cannot dominate the other values.
    """
    fields = records.select(
        *FILE_KEY, "header", F.posexplode("fields").alias("index", "field")
    )
    values = fields.select(
        *FILE_KEY,
        (F.col("index") + 1).alias("column_no"),
        F.get("header", "index").alias("header_name"),
        unquote(F.col("field")).alias("value"),
    ).where(F.col("header_name").isNotNull() & (F.col("value") != ""))

    tokenized = values.withColumn("words", extract_words(F.upper("value")))
    token_texts = F.concat(F.array(_value_pattern(F.col("value"))), "words")
    is_pattern = F.col("index") == 0
    token = (
        hash_bucket(TOKEN_BUCKETS, "text")
        + F.when(is_pattern, 0).otherwise(TOKEN_BUCKETS)
    ).alias("token")
    weight = F.when(is_pattern, 1.0).otherwise(1 / F.col("n_words"))
    subset = (
        F.when(~F.col("header_name").isin(*labels), UNLABELLED)
        .when(F.col("file_id") % HOLD_OUT_EVERY == 0, TEST)
        .otherwise(TRAIN)
    )
    return (
        tokenized.withColumn("n_words", F.size("words"))
        .select(
            *_COLUMN_KEY, "n_words", F.posexplode(token_texts).alias("index", "text")
        )
        .groupBy(*_COLUMN_KEY, token)
        .agg(F.sum(weight).alias("weight"))
        .groupBy(*_COLUMN_KEY)
        .agg(
            F.sum(F.when(F.col("token") < TOKEN_BUCKETS, F.col("weight")))
            .cast("long")
            .alias("n_values"),
            F.collect_list(F.struct("token", "weight")).alias("tokens"),
        )
        .withColumn("subset", subset)
    )


def _fit_token_log_probs(tokens: DataFrame) -> DataFrame:
    """Estimate each observed token's log probability under each label, weighting CSV columns equally."""
    weight = F.sum(F.col("weight") / F.col("n_values"))
    weight_rows = tokens.groupBy("header_name", "token").agg(weight).collect()
    weights, totals = Counter(), Counter()
    for label, token, token_weight in weight_rows:
        weights[label, token] = token_weight
        totals[label] += token_weight
    rows = (
        (
            token,
            *(
                math.log(
                    weights[label, token] / totals[label] + UNSEEN_TOKEN_PROBABILITY
                )
                for label in totals
            ),
        )
        for token in {token for _, token in weights}
    )
    schema = build_schema(token=LONG, **dict.fromkeys(totals, DoubleType()))
    return create_local_dataframe(tokens.sparkSession, rows, schema)
