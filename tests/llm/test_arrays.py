"""The array helpers that run inside tasks."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from launchwatch.llm.arrays import RollingHash, iter_chunks, hash_words
from tests.llm import plain

TEXTS = st.lists(st.text("aaaaaaaab\x00é \n", max_size=60), max_size=8)


@settings(deadline=None, database=None)
@given(TEXTS, st.sampled_from([pa.string(), pa.large_string()]))
def test_words_get_equal_hashes_exactly_if_they_are_equal(texts, kind):
    hashes, offsets = hash_words(pa.array(["cut off", *texts], kind)[1:])
    assert np.diff(offsets).tolist() == [len(plain.words(text)) for text in texts]
    words = [word for text in texts for word in plain.words(text)]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=50), st.integers(1, 6))
def test_a_rolling_hash_depends_on_the_window_alone(values, width):
    hashes = RollingHash(width)(np.array(values, np.uint8))
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert len(hashes) == len(windows)
    assert len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))


@settings(deadline=None, database=None)
@given(TEXTS)
def test_chunks_hold_every_row_once(texts):
    pieces = list(
        iter_chunks([pa.record_batch({"text": pa.array(texts, pa.string())})], size=40)
    )
    assert (
        all(pieces)
        and [text for piece in pieces for text in piece["text"].to_pylist()] == texts
    )
