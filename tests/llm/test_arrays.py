import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterlake.llm.arrays import Ragged, batch_by_weight, mix64, stable_argsort
from rosterlake.llm.caches import CachedEncoder, DirectMappedCache


@settings(deadline=None)
@given(st.lists(st.text("a\0é", max_size=20), max_size=30))
def test_row_hashes_are_equal_iff_rows_are_equal(texts):
    rows = Ragged.from_arrow(pa.array(["skipped", *texts])[1:])
    assert rows.to_strings().to_pylist() == texts
    assert (
        len(set(zip(texts, rows.hashes())))
        == len(set(texts))
        == len(set(rows.hashes()))
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 3) | st.integers(0, 2**63 - 1)))
def test_argsort_is_stable_for_small_and_large_keys(keys):
    assert stable_argsort(np.array(keys, np.int64)).tolist() == sorted(
        range(len(keys)), key=keys.__getitem__
    )


def test_oversized_item_gets_its_own_batch():
    assert list(batch_by_weight(np.array([2, 2, 9, 0, 4, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_cache_returns_correct_values_despite_slot_collisions():
    cache = DirectMappedCache(2, np.int64)
    rng = np.random.default_rng(0)
    assert not cache.find(np.array([0, 2**64 - 1], np.uint64))[0].any()
    for _ in range(20):
        numbers = rng.integers(0, 9, 30)
        assert (
            cache.get(
                mix64(numbers), lambda misses, values=numbers: values[misses] ** 2
            )
            == numbers**2
        ).all()


def test_cached_encoder_only_encodes_unseen_or_oversized_words():
    encoder_calls = []
    encode = CachedEncoder(
        lambda words: encoder_calls.append(sorted(words.to_strings().to_pylist()))
        or words,
        256,
    )
    for batch in (["ab", "much too long", "ab"], ["c", "ab", "much too long"]):
        assert (
            encode(Ragged.from_arrow(pa.array(batch))).to_strings().to_pylist() == batch
        )
    assert encoder_calls == [["ab", "much too long"], ["c", "much too long"]]
