"""Hash words and sliding word windows into NumPy arrays.

Words are delimited by ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_digest, xxh3_128_digest

# 2^64 divided by the golden ratio: an odd multiplier that spreads small differences over all high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: bytes) -> np.ndarray:
    """Return a 64-bit hash for each word."""
    return np.frombuffer(b"".join(map(xxh3_64_digest, text.split())), "<u8")


def wide_word_hashes(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a 128-bit hash (a row of two 64-bit values) for each word in ``texts``, and the index of its source text.

    Each distinct word is hashed only once.
    """
    tokens = pc.ascii_split_whitespace(texts.view(pa.string()))
    encoded = tokens.flatten().dictionary_encode()
    hashes = np.frombuffer(
        b"".join(
            map(xxh3_128_digest, encoded.dictionary.view(pa.binary()).to_numpy(False))
        ),
        "<u8",
    )
    # Leading or trailing whitespace produces an empty token.
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    text_indices = pc.list_parent_indices(tokens).to_numpy()
    return (
        hashes.reshape(-1, 2).take(encoded.indices.to_numpy()[is_word], axis=0),
        text_indices[is_word],
    )


def window_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` symbols. The result is empty if there are fewer than ``width``.

    Each step combines the hashes of two shorter windows, so the cost is logarithmic in the width.
    """
    hashes = (symbols + np.uint64(width << 32)) * HASH_MULTIPLIER
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        left, right = hashes[:-step], hashes[step:]
        hashes = (left ^ (left >> 29)) * HASH_MULTIPLIER + right
        current_width = current_width + step
    return hashes


def top_bits(hashes: np.ndarray, num_bits: int) -> np.ndarray:
    """Return the most significant bits of each hash as an index below ``2 ** num_bits``."""
    return (hashes >> (64 - num_bits)).astype(np.uint32)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any of the ``columns``."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting is many times faster here than the hash table of ``np.unique``."""
    values = np.sort(values)
    return values[mark_run_starts(values)]
