from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh3_128_digest

from vitrine.llm.hashing import wide_word_hashes, window_hashes, word_hashes

# Covers all ASCII whitespace, bytes that only other conventions treat as whitespace, and invalid UTF-8.
EDGE_CASE_BYTES = b" \t\n\v\f\r\x00\x1c\x1f\x85\xa0\xffab"


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from(EDGE_CASE_BYTES)).map(bytes)))
def test_splits_words_on_ascii_whitespace_only(texts):
    hashes, text_indices = wide_word_hashes(pa.array(texts, pa.binary()))
    expected = [
        (text_index, xxh3_128_digest(word))
        for text_index, text in enumerate(texts)
        for word in text.split()
    ]
    assert [
        (text_index, row.tobytes()) for text_index, row in zip(text_indices, hashes)
    ] == expected


@pytest.mark.parametrize("width", [1, 2, 3, 5, 8, 13])
def test_window_hashes_match_iff_windows_are_equal(width):
    words = [word for ngram in product((b"yes", b"no"), repeat=width) for word in ngram]
    windows = list(zip(*[words[offset:] for offset in range(width)]))
    hashes = window_hashes(word_hashes(b" ".join(words)), width).tolist()
    assert len(set(zip(windows, hashes, strict=True))) == len(set(hashes)) == 2**width


def test_input_shorter_than_window_yields_no_hashes():
    counts = [len(window_hashes(np.ones(length, np.uint8), 13)) for length in range(15)]
    assert counts == [0] * 13 + [1, 2]
