from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rosterlake.llm import census, tiles
from rosterlake.llm.arrays import Ragged
from rosterlake.llm.jaccard import JaccardJoin
from rosterlake.llm.sparse_product import count_overlaps
from rosterlake.llm.tiles import TiledProduct, multiply_tile
from tests.helpers import collect_multiset
from tests.llm.brute_force import compute_similarity_classes
from tests.llm.corpora import (
    assert_input_columns_preserved,
    make_documents_df,
    apply_random_edits,
    generate_text,
)


def test_overlap_counts_combine_sparse_and_dense_columns():
    rng = np.random.default_rng(1)
    rows = [
        {*rng.integers(0, 1_500, 400).tolist(), *rng.integers(0, 40_000, n).tolist()}
        for n in range(180)
    ]
    rows[7] = set()
    left, right = (
        Ragged.from_lists([list(row) for row in side])
        for side in (rows[:100], rows[100:])
    )
    assert count_overlaps(left, right).tolist() == [
        [len(a & b) for b in rows[100:]] for a in rows[:100]
    ]


@pytest.mark.parametrize(
    ("blocks", "partners", "n_links"),
    [
        ([0, 0], [0, 0], [1, 1]),
        ([0, 1], [1, 0], [1, 1]),
        ([0, 0], [1, 1], []),
        ([1, 1], [0, 0], []),
    ],
)
def test_rows_link_only_in_the_tile_for_their_block_pair(blocks, partners, n_links):
    columns = {
        "node": [1, 2],
        "size": [5, 4],
        "copies": [1, 1],
        "keys": [[1, 2, 3, 4, 5], [1, 2, 3, 4]],
    }
    assert (
        multiply_tile(pa.table({**columns, "block": blocks, "partner": partners}), 80)[
            "n_links"
        ].to_pylist()
        == n_links
    )


def test_similarity_classes_match_brute_force_on_edge_cases(spark, pairs):
    assert collect_multiset(
        JaccardJoin(4, 85).classes(make_documents_df(spark, pairs))
    ) == compute_similarity_classes(pairs, 4, 85)


def test_finds_all_links_at_threshold_and_across_small_blocks(other_spark, monkeypatch):
    monkeypatch.setattr(census, "BLOCK_BYTES", 1 << 13)
    passage = generate_text(1, 40)
    words = [f"w{n}" for n in range(400)]
    near_duplicates = [
        apply_random_edits(generate_text(2, 130), n, n % 7) for n in range(90)
    ]
    prefixes = [" ".join(words[:n]) for n in (83, 84, 104, 129, 130, 161, 162)]
    sliding_windows = [
        " ".join(words[start : start + 60]) for start in range(200, 330, 5)
    ]
    boilerplate = [f"{passage} {generate_text(100 + n, n % 14)}" for n in range(60)]
    pairs = list(
        enumerate([*sliding_windows, *near_duplicates, *prefixes, *boilerplate])
    )[::-1]
    classes_df = JaccardJoin(5, 80, block_rows=16).classes(
        make_documents_df(other_spark, pairs)
    )
    assert collect_multiset(classes_df) == compute_similarity_classes(pairs, 5, 80)


def test_keeps_smallest_id_per_component_and_preserves_columns(spark):
    text = generate_text(3, 200)
    pairs = [
        (5, text),
        (4, apply_random_edits(text, 1, 2)),
        (4, apply_random_edits(text, 1, 2)),
        (None, text),
        (7, generate_text(4, 200)),
    ]
    deduped_df = JaccardJoin().deduplicate(
        make_documents_df(spark, [*pairs, (8, None), (9, "")])
    )
    assert_input_columns_preserved(deduped_df)
    assert collect_multiset(deduped_df, "doc_id") == Counter(zip([4, 7, 8, 9]))


def test_hot_shingles_do_not_split_or_merge_components(other_spark, monkeypatch):
    monkeypatch.setattr(tiles, "CROWDED_BLOCKS", 1)
    rng = np.random.default_rng(2)
    # The tiny vocabulary makes every key hot and yields components of varying sizes connected by single links.
    pairs = [
        (n, " ".join(f"w{word}" for word in rng.choice(18, 8, replace=False)))
        for n in range(500)
    ]
    component_ids = {
        component_id
        for _, _, component_id, _ in compute_similarity_classes(pairs, 1, 75)
    }
    deduped_df = JaccardJoin(1, 75, block_rows=4).deduplicate(
        make_documents_df(other_spark, pairs)
    )
    assert 100 < len(component_ids) < 400 and collect_multiset(
        deduped_df, "doc_id"
    ) == Counter(zip(component_ids))


def test_large_near_duplicate_cluster_is_deduplicated_without_comparing_all_block_pairs(
    spark, monkeypatch
):
    tile_counts = []
    original_multiply = TiledProduct._multiply

    def multiply_spy(product, entries_df):
        tile_counts.append(
            entries_df.where("block <= partner")
            .select("block", "partner")
            .distinct()
            .count()
        )
        return original_multiply(product, entries_df)

    monkeypatch.setattr(TiledProduct, "_multiply", multiply_spy)
    # Each text appears twice, so its last shingle is shared and distinct texts are not collapsed into one row.
    n_texts, n_blocks = 1_600, 200
    near_duplicates = [
        (n, f"{generate_text(5, 60)} number{n % n_texts}") for n in range(2 * n_texts)
    ]
    deduped_df = JaccardJoin(block_rows=n_texts // n_blocks).deduplicate(
        make_documents_df(spark, near_duplicates)
    )
    assert (
        collect_multiset(deduped_df, "doc_id") == Counter([(0,)])
        and n_blocks <= sum(tile_counts) < 2 * n_blocks
    )


def test_template_variants_are_collapsed_before_multiplication(spark, monkeypatch):
    row_counts = []
    original_multiply = TiledProduct._multiply

    def multiply_spy(product, entries_df):
        row_counts.append(entries_df.select("node").distinct().count())
        return original_multiply(product, entries_df)

    monkeypatch.setattr(TiledProduct, "_multiply", multiply_spy)
    variants = [
        (n, f"{generate_text(5, 40)} {f'name{n} ' * (1 + n % 2)}{generate_text(6, 40)}")
        for n in range(3_000)
    ]
    classes_df = JaccardJoin(4, 85).classes(make_documents_df(spark, variants))
    assert collect_multiset(classes_df, "component_id", "n_links") == {
        (0, 2_999): 3_000
    } and row_counts == [2]


def test_mutually_dissimilar_variants_still_link_to_their_template(spark):
    def make_variants(seed):
        unique_suffixes = (
            [f"s{seed}n{n}w{word}" for word in range(n // 3 + 1)] for n in range(36)
        )
        return [
            " ".join([generate_text(seed, 44), *words]) for words in unique_suffixes
        ]

    pairs = list(
        enumerate([*make_variants(7), *make_variants(8), generate_text(8, 44)])
    )
    assert collect_multiset(
        JaccardJoin(5, 80).classes(make_documents_df(spark, pairs))
    ) == compute_similarity_classes(pairs, 5, 80)


def test_rejects_zero_similarity_threshold():
    with pytest.raises(ValueError, match="percent"):
        JaccardJoin(percent=0)
