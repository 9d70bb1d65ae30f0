"""Vectorized word hashing for Arrow batches within a task, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield whole texts in chunks of about ``chunk_bytes`` to keep intermediate arrays small. Nulls become empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    chunk_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // chunk_bytes
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
    ):
        yield texts[start:end]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    return np.arange(counts.sum()) + np.repeat(
        starts - np.cumsum(counts) + counts, counts
    )


def hash_words(texts: pa.Array, byte_map: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word in a chunk, and the offsets that delimit each text's words.

    Bytes are translated with ``byte_map`` and then split into words on spaces.
    """
    padded = pc.binary_join_element_wise(
        texts, pa.scalar("", texts.type), pa.scalar(" ", texts.type)
    )
    offsets = np.append(0, np.cumsum(pc.binary_length(padded).to_numpy()))
    data = (
        b" " + padded.buffers()[2].to_pybytes()[: offsets[-1]] + b" " * 8
    ).translate(byte_map)
    in_word = np.frombuffer(data, np.uint8) != ord(" ")
    starts, ends = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    lengths = ends - starts
    hashes = mix64(
        (uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN_RATIO
    )
    long_word_idx = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, n_tail_blocks)
    block_offsets = 8 * concat_ranges(np.ones_like(n_tail_blocks), n_tail_blocks)
    tail_blocks = (
        uint64_view[starts[word_idx] + block_offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - block_offsets, 8)]
    )
    np.add.at(
        hashes,
        word_idx,
        mix64(tail_blocks - block_offsets.view(np.uint64) * GOLDEN_RATIO),
    )
    return hashes, np.searchsorted(starts, offsets + 1)
