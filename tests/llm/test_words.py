"""Tests that hashed words and shingles match their unhashed equivalents, and that batches split correctly."""

import tracemalloc

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from lodgewatch.llm.batches import (
    slice_by_size,
    flatten_to_bytes,
    decode_strings,
    rebatch_by_key,
)
from lodgewatch.llm.words import BLOCK_CHARS, WordHasher, shingles
from tests.llm.corpus import generate_text, shingle_set

HASHER = WordHasher()


@given(st.lists(st.text("aBbéÉж1 ,_—\n", max_size=20), max_size=4), st.integers(1, 3))
def test_hashed_shingle_overlap_matches_reference(texts, width):
    hashed = [
        set(hashes.tolist()) for hashes in shingles(HASHER.words(texts), width).split()
    ]
    reference = [shingle_set(text, width) for text in texts]
    assert [[len(a & b) for a in hashed] for b in hashed] == [
        [len(a & b) for a in reference] for b in reference
    ]


def test_word_hashes_are_independent_of_block_boundaries():
    words = generate_text(1, BLOCK_CHARS // 2).split() + ["x" * 3 * BLOCK_CHARS]
    assert np.array_equal(
        HASHER.words([" ".join(words)]).values,
        HASHER.words(["!", "\n".join(words)]).values,
    )
    assert len(set(HASHER.words(words).values.tolist())) == len(set(words))


def test_long_text_without_whitespace_is_processed_in_blocks():
    spaced = generate_text(2, 500_000)
    unspaced = spaced.replace(" ", "。")
    tracemalloc.start()
    words = HASHER.words([unspaced])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 20 * len(unspaced)
    assert np.array_equal(words.values, HASHER.words([spaced]).values)


def test_combining_marks_do_not_split_words():
    assert len(HASHER.words(["हिन्दी भाषा"]).values) == 2


def test_oversized_item_gets_its_own_slice():
    assert [
        (batch_slice.start, batch_slice.stop)
        for batch_slice in slice_by_size(np.array([1, 2, 9, 0, 3, 1]), 3)
    ] == [(0, 2), (2, 3), (3, 5), (5, 6)]


@given(st.lists(st.integers(0, 4), max_size=20).map(sorted), st.integers(1, 5))
def test_rebatch_keeps_each_key_in_one_batch(keys, batch_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert sum(rebatched, []) == keys
    assert sum(len(set(batch)) for batch in rebatched) == len(set(keys))


def test_handles_nulls_sliced_arrays_and_invalid_utf8():
    data, offsets = flatten_to_bytes(pa.array(["skipped", "é", None, "b"])[1:])
    assert (data.tobytes(), offsets.tolist()) == ("éb".encode(), [0, 2, 2, 3])
    assert decode_strings(pa.array([b"a\xff", None]).view(pa.string())) == ["a�", ""]
