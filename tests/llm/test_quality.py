"""Tests for quality filtering. The low-quality texts here are synthetic."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterlake.llm.quality import (
    DEFAULT_RULES,
    Measures,
    QualityRule,
    filter_quality,
    evaluate_quality,
    profile_rules,
)
from rosterlake.llm.queries import quality_verdicts
from tests.helpers import collect_multiset, get_executed_plan, read_records
from tests.llm.brute_force import quality_counts
from tests.llm.corpora import (
    assert_input_columns_preserved,
    make_documents_df,
    generate_text,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@settings(deadline=None)
@given(st.lists(st.text("aé# \n\r", max_size=60), min_size=1, max_size=5))
def test_counts_match_brute_force_and_respect_document_boundaries(texts):
    measures = Measures(pa.array(texts))
    assert list(zip(*(getattr(measures, name) for name in COUNT_COLUMNS))) == list(
        map(quality_counts, texts)
    )
    for rule in DEFAULT_RULES:
        assert rule.rejects(measures).tolist() == [
            rule.rejects(Measures(pa.array([text])))[0] for text in texts
        ]


def test_evaluates_edge_cases_without_shuffle(spark, pairs):
    docs_df = make_documents_df(spark, pairs)
    evaluated_df = evaluate_quality(docs_df, measures=COUNT_COLUMNS)
    assert collect_multiset(evaluated_df, "doc_id", *COUNT_COLUMNS) == Counter(
        (doc_id, *quality_counts(text)) for doc_id, text in pairs
    )
    assert_input_columns_preserved(evaluated_df, *COUNT_COLUMNS, "kept", "rejected_by")
    assert get_executed_plan(evaluated_df).count("Exchange") <= get_executed_plan(
        docs_df
    ).count("Exchange")
    filtered_df = filter_quality(docs_df)
    assert_input_columns_preserved(filtered_df)
    assert collect_multiset(filtered_df, "doc_id", "text") == collect_multiset(
        evaluated_df.where("kept"), "doc_id", "text"
    )


def test_each_rule_rejects_matching_low_quality_text(spark):
    clean_text = generate_text(5, 100)
    text_by_rule = {
        None: clean_text,
        "too_short": "just three words",
        "repetitive": f"{clean_text} {clean_text}",
        "repeated_lines": clean_text + "\nhome" * 4,
        "symbols": clean_text.replace(" ", "### "),
        "shouting": clean_text.upper(),
        "few_letters": " ".join(map(str, range(1000, 1100))),
        "word_length": " ".join(word * 20 for word in clean_text.split()),
    }
    evaluated_df = evaluate_quality(
        make_documents_df(spark, enumerate(text_by_rule.values()))
    )
    assert collect_multiset(evaluated_df, "rejected_by", "text") == Counter(
        text_by_rule.items()
    )


def test_rules_are_ordered_by_rejections_per_cost_and_skip_rejected_rows(spark):
    def expensive_rule(measures):
        sum(range(3_000_000))
        return measures.n_words < 30

    def accept_all_rule(measures):
        sum(range(3_000_000))
        return np.zeros(len(measures.texts), bool)

    rules = [
        QualityRule("idle", accept_all_rule),
        QualityRule("costly", expensive_rule),
        QualityRule("cheap", lambda measures: measures.n_words < 20),
    ]
    docs_df = make_documents_df(spark, [(n, generate_text(n, n)) for n in range(40)])
    profiles = [
        (profile.rule.name, profile.n_rejected)
        for profile in profile_rules(docs_df, rules)
    ]
    assert profiles == [("cheap", 20), ("costly", 30), ("idle", 0)]
    assert collect_multiset(evaluate_quality(docs_df, rules), "rejected_by") == {
        ("cheap",): 20,
        ("costly",): 10,
        (None,): 10,
    }


def test_invalid_utf8_bytes_count_as_one_character_each(spark):
    docs_df = spark.sql("SELECT CAST(X'61FF20FE' AS STRING) AS text")
    assert collect_multiset(
        evaluate_quality(docs_df, measures=COUNT_COLUMNS), "n_words", "word_chars"
    ) == {(2, 3): 1}


def test_quality_verdicts_match_brute_force_counts_and_agree_with_labels(
    spark, sample_tables, sample_pairs
):
    rows_by_id = {
        row.doc_id: row for row in quality_verdicts(spark, sample_tables).collect()
    }
    assert {doc_id: row[1:6] for doc_id, row in rows_by_id.items()} == {
        doc_id: quality_counts(text) for doc_id, text in sample_pairs
    }
    assert not any(row.kept and row.base_failed for row in rows_by_id.values())
    labels = [
        label
        for label in read_records(sample_tables, "labels")
        if not rows_by_id[label["doc_id"]].base_failed
    ]
    assert sum(
        rows_by_id[label["doc_id"]].kept == label["quality"] for label in labels
    ) >= 0.99 * len(labels)
