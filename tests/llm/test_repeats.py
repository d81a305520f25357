import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rosterlake.llm import repeats
from rosterlake.llm.arrays import Ragged
from rosterlake.llm.fragments import mark_duplicate_windows
from rosterlake.llm.queries import repeated_passages
from rosterlake.llm.repeats import SubstringDeduplicator
from rosterlake.llm.run_index import RunIndex
from rosterlake.operators import salting
from tests.helpers import collect_multiset
from tests.llm.brute_force import remove_repeated_spans
from tests.llm.corpora import (
    assert_input_columns_preserved,
    make_documents_df,
    apply_random_edits,
    generate_text,
    make_parallel_session,
    make_skewed_documents_df,
)

SECTIONED_TEXT_STRATEGY = st.lists(
    st.tuples(st.integers(0, 2), st.text("ab\0", max_size=30)), min_size=1, max_size=8
)


def columns(rows):
    *numeric_columns, texts = zip(*rows)
    return Ragged.from_arrow(pa.array(texts)), *map(np.array, numeric_columns)


def collect_results(df):
    return Counter(
        (row.doc_id, tuple(map(tuple, row.spans)), bytes(row.kept_bytes))
        for row in df.collect()
    )


@settings(deadline=None, max_examples=500)
@given(SECTIONED_TEXT_STRATEGY, SECTIONED_TEXT_STRATEGY)
@example([(0, "a\0")], [(0, "aa")])
def test_matching_statistics_return_longest_matches_within_section(texts, patterns):
    def get_longest_match_length(section, suffix):
        section_texts = [
            text for text_section, text in texts if text_section == section
        ]
        return max(
            (
                n
                for n in range(len(suffix) + 1)
                if any(suffix[:n] in text for text in section_texts)
            ),
            default=0,
        )

    actual = RunIndex(*columns(texts)).matching_statistics(*columns(patterns))
    assert actual.tolist() == [
        get_longest_match_length(section, text[start:])
        for section, text in patterns
        for start in range(len(text))
    ]


def test_duplicates_do_not_increase_index_run_count():
    assert (
        RunIndex(*columns([(0, generate_text(1, 50))] * 100)).n_runs
        == RunIndex(*columns([(0, generate_text(1, 50))])).n_runs
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.tuples(st.integers(0, 9), st.text("ab", min_size=4, max_size=9)),
        min_size=1,
        max_size=25,
    )
)
def test_window_is_duplicate_iff_it_occurs_in_earlier_fragment(rows):
    fragments, ids = columns(rows)
    expected = [
        start + 4 <= len(text)
        and any(
            text[start : start + 4] in other_text
            for other_id, other_text in rows
            if other_id < doc_id
        )
        for doc_id, text in rows
        for start in range(len(text))
    ]
    assert (
        mark_duplicate_windows(
            fragments, np.zeros(len(rows), np.uint32), ids, 4
        ).tolist()
        == expected
    )


def test_span_removal_matches_brute_force_on_edge_cases(spark, pairs):
    deduped_df = SubstringDeduplicator().apply(make_documents_df(spark, pairs))
    assert_input_columns_preserved(deduped_df, "spans", "n_removed", "kept_bytes")
    assert collect_results(deduped_df) == Counter(remove_repeated_spans(pairs, 50))


@pytest.mark.parametrize(("width", "hot_documents"), [(50, 5), (11, 1_000)])
def test_span_removal_is_exact_for_hot_passages_and_minimum_length_matches(
    other_spark, monkeypatch, width, hot_documents
):
    monkeypatch.setattr(repeats, "DEALT_BYTES", 1)
    rng = random.Random(3)
    passage = generate_text(1, 30)
    source_text = generate_text(2, 2_000)
    overlapping_texts = [
        f"{generate_text(n, n % 9)}{passage[n % 40 :]}{generate_text(-n, 5)}"
        for n in range(100, 170)
    ]
    excerpts = [
        f"<{source_text[n * 90 : n * 90 + width - 8 + n % 12]}>" for n in range(60)
    ]
    noise = ["".join(rng.choices("aé", [9, 1], k=300)) for _ in range(20)]
    texts = [
        source_text,
        *overlapping_texts,
        *excerpts,
        *noise,
        *(apply_random_edits(generate_text(3, 90), n, 3) for n in range(30)),
    ]
    pairs = [(rng.randrange(120), text) for text in texts]
    deduped_df = SubstringDeduplicator(width, hot_documents=hot_documents).apply(
        make_documents_df(other_spark, pairs)
    )
    assert collect_results(deduped_df) == Counter(remove_repeated_spans(pairs, width))


def test_repeated_passages_query_matches_brute_force(
    spark, sample_tables, sample_pairs
):
    def build_expected_row(doc_id, spans, kept_bytes):
        n_removed = sum(end - start for start, end in spans)
        return (
            doc_id,
            len(kept_bytes) + n_removed,
            n_removed,
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )

    expected = Counter(
        build_expected_row(*result)
        for result in remove_repeated_spans(sample_pairs, 50)
    )
    assert collect_multiset(repeated_passages(spark, sample_tables)) == expected


def test_span_removal_distributes_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(salting, "MIN_ROWS_PER_SALT", 10)
    skewed_df = make_skewed_documents_df(make_parallel_session(spark), 900, None)
    docs_df = skewed_df.withColumn(
        "text", F.concat("text", F.lit(f": {generate_text(1, 12)}"))
    )
    rows = (
        SubstringDeduplicator()
        .apply(docs_df)
        .select("*", F.spark_partition_id().alias("task"))
        .collect()
    )
    assert len(rows) == 900 and {row.doc_id for row in rows if not row.n_removed} == {1}
    assert max(Counter(row.task for row in rows if row.doc_id is None).values()) < 150
