"""Tests for matching against brute-force results and held-out IDs. All personal data is synthetic."""

import random
from collections import Counter, defaultdict
from string import ascii_uppercase

import pyarrow as pa
import pytest
from rosterlake.operators.components import connected_components
from rosterlake.operators.edit_distance import (
    MAX_SHORT_TEXT_LENGTH,
    find_nearest_matches,
)
from tests.helpers import collect_multiset, get_executed_plan, make_df, table


def is_within_edit_distance(a, b, max_edits):
    """Return whether the Levenshtein distance between `a` and `b` is at most `max_edits`."""
    prefix_length = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_length:], b[prefix_length:]
    if not a or not b or max_edits == 0:
        return max(len(a), len(b)) <= max_edits
    return any(
        is_within_edit_distance(a[x:], b[y:], max_edits - 1)
        for x, y in ((1, 1), (1, 0), (0, 1))
    )


def find_nearest_match(query, references):
    candidates = sorted(name for name in references if abs(len(name) - len(query)) <= 2)
    return next(
        (
            (name, distance)
            for distance in range(3)
            for name in candidates
            if is_within_edit_distance(query, name, distance)
        ),
        (None, None),
    )


@pytest.mark.parametrize("edges_per_batch", [1, 40, 10_000])
def test_connected_components_of_chains_stars_and_cycles(spark, edges_per_batch):
    spark = spark.newSession()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", edges_per_batch)
    nodes = iter(random.Random(2).sample(range(-(10**6), 10**6), 700))
    chain, star, cycle, pair = (
        [next(nodes) for _ in range(size)] for size in (200, 300, 30, 2)
    )
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(cycle, cycle[1:] + cycle),
    ]
    edges += [pair, pair[::-1], (next(nodes),) * 2, (next(nodes), None)]

    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        make_df(spark, "x long, y long", edges)
    ).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, cycle, pair])
    )
    assert all(
        component in members for component, members in nodes_by_component.items()
    )


def test_nearest_matches_equal_brute_force_across_string_lengths(spark):
    rng = random.Random(4)

    def apply_random_edits(text, n_edits):
        for _ in range(n_edits):
            position = rng.choice(
                [0, len(text), len(text) // 3, rng.randint(0, len(text))]
            )
            text = (
                text[:position]
                + rng.choice(["", *"ab 𠮷"])
                + text[position + rng.randint(0, 1) :]
            )
        return text

    lengths = [
        0,
        1,
        2,
        3,
        4,
        5,
        6,
        12,
        *range(MAX_SHORT_TEXT_LENGTH - 3, MAX_SHORT_TEXT_LENGTH + 5),
        500,
    ]
    references = {
        "".join(rng.choices("ab 𠮷", k=length)) for length in lengths for _ in range(3)
    }
    references |= {apply_random_edits(text, 1) for text in sorted(references)}
    queries = {
        apply_random_edits(text, n_edits)
        for text in sorted(references)
        for n_edits in (1, 2, 2, 3, 4)
    }

    matches_df = find_nearest_matches(
        make_df(spark, "a string", zip(queries)),
        make_df(spark, "b string", zip(references)),
    )
    expected = ((query, *find_nearest_match(query, references)) for query in queries)
    assert collect_multiset(matches_df) == Counter(
        row for row in expected if row[1] is not None
    )


def test_strings_with_long_common_prefix_are_matched_without_comparing_all_pairs(spark):
    rng = random.Random(9)
    references = {
        "shared stem " + "".join(rng.choices("abcdefgh", k=6)) for _ in range(300)
    }
    queries = {text[:2] + text[3:-1] + "z" for text in sorted(references)[::3]} | {
        "shared stem zzzzzz",
        "something unlike",
    }
    matches_df = find_nearest_matches(
        make_df(spark, "a string", zip(queries)),
        make_df(spark, "b string", zip(references)),
        short_text=8,
    )
    expected = ((query, *find_nearest_match(query, references)) for query in queries)
    assert collect_multiset(matches_df) == Counter(
        row for row in expected if row[1] is not None
    )
    assert "LeftAnti" in get_executed_plan(matches_df)


def get_name_variants(name):
    """Return the name's token set along with its string variants."""
    tokens = name.split()
    deletions = {
        token[:i] + token[i + 1 :]
        for token in tokens
        if 5 <= len(token) <= 32
        for i in range(len(token))
    }
    affixes = {
        affix
        for token in tokens
        if len(token) > 32
        for affix in (token[:16], token[-16:])
    }
    return {frozenset(tokens), "".join(tokens), *tokens, *deletions, *affixes}
