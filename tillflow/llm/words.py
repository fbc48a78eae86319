"""NumPy utilities for splitting batches of text and hashing words and n-grams."""

from collections.abc import Callable, Iterable, Sequence
from itertools import chain
from typing import TypeVar

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_MAX_CACHED_FRAGMENTS = 800_000
_MAX_CACHED_FRAGMENT_LENGTH = 48

Result = TypeVar("Result")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def compute_offsets(sequences: Sequence[Sequence]) -> np.ndarray:
    """Return the start offset of each sequence after concatenation, followed by the total length."""
    return np.cumsum([0, *map(len, sequences)])


def hash_words(tokenized_texts: Iterable[list[bytes]]) -> np.ndarray:
    """Return a flat array with the 64-bit hash of every word in the tokenized texts."""
    return np.fromiter(
        map(xxh3_64_intdigest, chain.from_iterable(tokenized_texts)), np.uint64
    )


def hash_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each n-gram of `width` consecutive word hashes."""
    return reduce_sliding_windows(
        word_hashes, width, lambda left, right: mix64(left * GOLDEN_GAMMA + right)
    )


def reduce_sliding_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values with `combine`, in O(log width) vectorized steps."""
    if len(values) < width:
        return values[:0]
    if width == 1:
        return values
    half_width = width // 2
    half_windows = reduce_sliding_windows(values, half_width, combine)
    combined = combine(half_windows[:-half_width], half_windows[half_width:])
    return combine(combined[:-1], values[width - 1 :]) if width % 2 else combined


def split_fragments(
    texts: list[bytes], can_split: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts between adjacent bytes `a` and `b` wherever `can_split[a, b]` is true.

    Returns the unique fragments, the dictionary index of each occurrence, and each text's offsets into those indices.
    """
    content = b"".join(texts)
    text_offsets = compute_offsets(texts)
    byte_values = np.frombuffer(content, np.uint8)
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = can_split.ravel()[
        (byte_values[:-1].astype(np.uint16) << 8) | byte_values[1:]
    ]
    is_boundary[text_offsets] = True
    fragment_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(fragment_offsets), pa.py_buffer(content)]
    fragments = pa.Array.from_buffers(
        pa.large_binary(), len(fragment_offsets) - 1, buffers
    ).dictionary_encode()
    unique_fragments = fragments.dictionary.to_numpy(zero_copy_only=False)
    return (
        unique_fragments,
        fragments.indices.to_numpy(),
        np.searchsorted(fragment_offsets, text_offsets),
    )


def memoize_fragments(
    compute: Callable[[list[bytes]], list[Result]],
) -> Callable[[np.ndarray], list[Result]]:
    """Wrap `compute` with a bounded cache of short fragments so that it only processes cache misses."""
    cache: dict[bytes, Result] = {}

    def get_or_compute(fragments: np.ndarray) -> list[Result]:
        results = list(map(cache.get, fragments))
        miss_indices = [index for index, result in enumerate(results) if result is None]
        uncached = fragments[miss_indices].tolist()
        # Evict the newest entries first, since frequent fragments tend to be cached early.
        for _ in range(
            min(len(cache) + len(uncached) - _MAX_CACHED_FRAGMENTS, len(cache))
        ):
            cache.popitem()
        for index, fragment, result in zip(miss_indices, uncached, compute(uncached)):
            results[index] = result
            if len(fragment) <= _MAX_CACHED_FRAGMENT_LENGTH:
                cache[fragment] = result
        return results

    return get_or_compute
