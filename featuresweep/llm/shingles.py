"""Task-local operations on word shingle sets: construction, MinHash signatures and Jaccard comparison."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from featuresweep.llm.hashing import (
    GOLDEN_RATIO,
    mix64,
    iter_text_chunks,
    concat_ranges,
    hash_words,
)

LOWERCASE_BYTE_MAP = bytes.maketrans(b"\t\n\v\f\r", b"     ").lower()


@dataclass(frozen=True)
class ShingleSets:
    """The distinct 64-bit shingle hashes of each text in a batch, stored as a flat array with per-text sizes."""

    shingles: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build sets of ``width``-word shingles, lowercasing ASCII. A shorter text with any words is one shingle."""
        shingles, sizes = zip(
            *(_distinct_shingles(chunk, width) for chunk in iter_text_chunks(texts))
        )
        return cls(np.concatenate(shingles), np.concatenate(sizes))

    def digests(self) -> np.ndarray:
        """Return a fingerprint of each set as two 64-bit integers."""
        return np.stack(
            [
                self._reduced(np.add, self.shingles),
                self._reduced(np.add, mix64(self.shingles)),
            ],
            axis=1,
        )

    def minhashes(self, multipliers: np.ndarray) -> np.ndarray:
        """Return each set's minimum hash under each permutation defined by the odd ``multipliers``."""
        return np.stack(
            [
                self._reduced(np.minimum, self.shingles * multiplier)
                for multiplier in multipliers
            ],
            axis=1,
        )

    def groups(self, percent: int) -> np.ndarray:
        """Label each set with the smallest index in its connected component.

        Sets are connected if their Jaccard similarity is at least ``percent``. Each visited set counts its
        overlap with the unvisited sets through an inverted index that shrinks as sets are visited. A
        thousand near duplicates therefore take about one counting pass instead of a million comparisons.
        """
        sizes = self.sizes
        labels = np.arange(len(self.sizes))
        _, tokens, counts = np.unique(
            self.shingles, return_inverse=True, return_counts=True
        )
        is_shared = counts[tokens] > 1
        tokens = tokens[is_shared]
        set_ids = np.repeat(labels, sizes)[is_shared]
        offsets = np.searchsorted(set_ids, np.arange(len(sizes) + 1))
        unvisited = 100 * np.diff(offsets) >= percent * np.maximum(sizes, 1)
        token_order = np.argsort(tokens)
        n_indexed = np.inf
        for root in np.flatnonzero(unvisited):
            stack = [root] if unvisited[root] else []
            unvisited[root] = False
            while stack and (n_unvisited := np.count_nonzero(unvisited)):
                if 2 * n_unvisited < n_indexed:
                    token_order = token_order[unvisited[set_ids[token_order]]]
                    n_indexed = n_unvisited
                    postings = set_ids[token_order]
                    posting_counts = np.bincount(
                        tokens[token_order], minlength=len(counts)
                    )
                    posting_starts = np.cumsum(posting_counts) - posting_counts
                current = stack.pop()
                current_tokens = tokens[offsets[current] : offsets[current + 1]]
                overlaps = np.bincount(
                    postings[
                        concat_ranges(
                            posting_starts[current_tokens],
                            posting_counts[current_tokens],
                        )
                    ],
                    minlength=len(sizes),
                )
                matches = np.flatnonzero(
                    unvisited
                    & (100 * overlaps >= percent * (sizes + sizes[current] - overlaps))
                )
                labels[matches], unvisited[matches] = root, False
                stack.extend(matches)
        return labels

    def _reduced(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        result = np.zeros(len(self.sizes), np.uint64)
        non_empty = self.sizes > 0
        result[non_empty] = operation.reduceat(
            values, (np.cumsum(self.sizes) - self.sizes)[non_empty]
        )
        return result


def _distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    word_hashes, offsets = hash_words(texts, LOWERCASE_BYTE_MAP)
    n_words = np.diff(offsets)
    padded = np.insert(word_hashes, np.repeat(offsets[1:], width), 0)
    rolling_hashes = padded[: len(padded) - width].copy()
    for step in range(1, width):
        rolling_hashes *= GOLDEN_RATIO
        rolling_hashes += padded[step : step + len(rolling_hashes)]
    counts = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    shingles = mix64(
        rolling_hashes[
            concat_ranges(offsets[:-1] + width * np.arange(len(n_words)), counts)
        ]
    )

    ends = np.cumsum(counts)
    for start, end in zip((ends - counts).tolist(), ends.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.diff(shingles, prepend=np.uint64(0)) != 0
    is_first_occurrence[(ends - counts)[counts > 0]] = True
    n_duplicates = np.diff(
        np.searchsorted(np.flatnonzero(~is_first_occurrence), ends), prepend=0
    )
    return shingles[is_first_occurrence], counts - n_duplicates
