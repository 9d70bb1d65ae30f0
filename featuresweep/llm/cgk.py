"""Finding benchmark items in texts within a word edit distance: the search that runs inside each task.

The embedding is that of Chakraborty, Goldenberg and Koucký (2016). A pointer walks along the words.
At each step it writes out its word, and a coin that depends on step and word says whether it moves
on. Two walks that an edit has parted tend to meet again, so few edits give a small Hamming distance,
and equal samples of steps then reveal the pair.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from featuresweep.llm.hashing import (
    GOLDEN_RATIO,
    iter_text_chunks,
    concat_ranges,
    hash_words,
)

ALPHANUMERIC_BYTE_MAP = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
)
NON_ASCII_SEPARATORS = r"[^\p{L}\p{N}\p{M}\x00-\x7F]"
UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"

MAX_WINDOW_WORDS = 64
STEPS_PER_KEY = 3
KEYS_PER_WALK = 8
WALKS_PER_TRY = 4
CALIBRATION_TRIALS = 1000
MAX_WORKING_ELEMENTS = 1 << 20


def hash_normalised_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and bounds of words without case or punctuation. In unspaced scripts each sign is a word."""
    folded = pa.array(
        [unicodedata.normalize("NFKC", text).casefold() for text in texts.to_pylist()],
        texts.type,
    )
    spaced = pc.replace_substring_regex(folded, NON_ASCII_SEPARATORS, " ")
    return hash_words(
        pc.replace_substring_regex(spaced, UNSPACED_SCRIPTS, r" \0 "),
        ALPHANUMERIC_BYTE_MAP,
    )


def substring_edit_distance(item: Sequence[int], region: Sequence[int]) -> int:
    """The fewest edits that turn ``item`` into some stretch of ``region``, by Myers' bit vectors (1999)."""
    places: dict[int, int] = defaultdict(int)
    for place, word in enumerate(item):
        places[word] |= 1 << place
    every = (1 << len(item)) - 1
    last = 1 << (len(item) - 1)
    rises = every
    falls = 0
    distance = len(item)
    best = len(item)
    for word in region:
        equal = places.get(word, 0) | falls
        level = (((equal & rises) + rises) ^ rises) | equal
        grows = falls | ~(level | rises)
        shrinks = rises & level
        distance += bool(grows & last) - bool(shrinks & last)
        best = min(best, distance)
        rises = (shrinks << 1 | ~(level | grows << 1)) & every
        falls = grows << 1 & level & every
    return best


def _random_odd_integers(random: np.random.Generator, *shape: int) -> np.ndarray:
    return random.integers(0, 1 << 64, shape, np.uint64) | np.uint64(1)


@dataclass(frozen=True)
class RandomWalks:
    """Independent random walks over windows of one length, and the steps that each of their keys samples."""

    coins: np.ndarray
    sampled_steps: np.ndarray
    weights: np.ndarray

    @classmethod
    def reaching(
        cls, recall: float, length: int, edits: int, random: np.random.Generator
    ) -> RandomWalks:
        """As many walks as find the share ``recall`` of simulated windows that have the most edits allowed."""
        originals = _random_odd_integers(random, CALIBRATION_TRIALS, length)
        edited = _apply_random_edits(originals, edits, random)
        tries: list[RandomWalks] = []
        while not tries or len(originals) > (1 - recall) * CALIBRATION_TRIALS:
            shape = WALKS_PER_TRY, KEYS_PER_WALK, STEPS_PER_KEY
            coins = _random_odd_integers(random, WALKS_PER_TRY, 2 * length)
            tries.append(
                cls(
                    coins,
                    random.integers(0, 2 * length, shape),
                    _random_odd_integers(random, *shape),
                )
            )
            missed = (tries[-1].keys(originals) != tries[-1].keys(edited)).all(axis=0)
            originals = originals[missed]
            edited = edited[missed]
        return cls(
            *map(
                np.concatenate,
                zip(
                    *((some.coins, some.sampled_steps, some.weights) for some in tries)
                ),
            )
        )

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """One row per hash table, with its key of each window. A walk that ends stays on the last word."""
        (n_windows, length), (n_walks, n_steps) = windows.shape, self.coins.shape
        starts = np.arange(n_windows) * length
        words = windows.ravel()
        at = np.tile(starts, (n_walks, 1))
        embedded = np.empty((n_steps, n_walks, n_windows), np.uint64)
        for step in range(n_steps):
            embedded[step] = words[at]
            at += (embedded[step] * self.coins[:, step, None] >> np.uint64(63)).view(
                np.int64
            )
            np.minimum(at, starts + length - 1, out=at)
        sampled = embedded[self.sampled_steps, np.arange(n_walks)[:, None, None]]
        return (sampled * self.weights[..., None]).sum(axis=2).reshape(-1, n_windows)

    def chunks(self, n_windows: int) -> Iterator[slice]:
        """Stretches of windows whose embeddings fit the working memory."""
        size = max(1, MAX_WORKING_ELEMENTS // (self.coins.size + self.weights.size))
        return (slice(start, start + size) for start in range(0, n_windows, size))


def _apply_random_edits(
    windows: np.ndarray, edits: int, random: np.random.Generator
) -> np.ndarray:
    """The windows after random deletions, substitutions and insertions, and followed by other words."""
    n_windows, length = windows.shape
    words = np.hstack([windows, _random_odd_integers(random, n_windows, edits)])
    rows = np.arange(n_windows)
    columns = np.arange(length + edits)
    for _ in range(edits):
        place = random.integers(0, length, n_windows)
        growth = random.integers(-1, 2, n_windows)
        source = columns - (columns >= place[:, None]) * growth[:, None]
        words = np.take_along_axis(words, source.clip(0, columns[-1]), axis=1)
        words[rows, place] = np.where(
            growth < 0, words[rows, place], _random_odd_integers(random, n_windows)
        )
    return np.ascontiguousarray(words[:, :length])


@dataclass(frozen=True)
class _WindowHashTables:
    """The hash tables of all item windows of one length. ``windows`` holds their item and offset in it."""

    length: int
    edits: int
    walks: RandomWalks
    windows: np.ndarray
    keys: np.ndarray
    owners: np.ndarray

    def collisions(
        self, words: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Item, offset, and the ``starts`` of equal text windows that share a key with that item window."""
        for chunk in self.walks.chunks(len(starts)):
            windows = words[starts[chunk, None] + np.arange(self.length)]
            contents = (windows * self.walks.coins[0, : self.length]).sum(axis=1)
            _, distinct, copy_of = np.unique(
                contents, return_index=True, return_inverse=True
            )
            keys = self.walks.keys(windows[distinct]).ravel()
            first = np.searchsorted(self.keys, keys)
            hits = np.flatnonzero(self.keys.take(first, mode="clip") == keys)
            counts = np.searchsorted(self.keys, keys[hits], "right") - first[hits]
            owners = self.owners[concat_ranges(first[hits], counts)].astype(np.int64)
            for pair in np.unique(
                owners * len(distinct) + np.repeat(hits % len(distinct), counts)
            ).tolist():
                owner, window = divmod(pair, len(distinct))
                yield *self.windows[owner].tolist(), starts[chunk][copy_of == window]


class ItemIndex:
    """A block of benchmark items, ready to be searched for.

    An item's window is the item, cut down by less than a fifth to one of a few common lengths. An item
    longer than ``MAX_WINDOW_WORDS`` has several, of which one must have at most its share of the edits.
    """

    def __init__(
        self,
        items: pa.Table,
        max_edit_percent: int,
        min_words: int,
        recall: float,
        seed: int,
    ) -> None:
        self.ids = items["item_id"].to_pylist()
        self.words = []
        for piece in iter_text_chunks(items["text"].combine_chunks()):
            hashes, bounds = hash_normalised_words(piece)
            self.words += [hashes[start:end] for start, end in zip(bounds, bounds[1:])]
        self.max_edits = [len(words) * max_edit_percent // 100 for words in self.words]

        windows = defaultdict(list)
        edits = defaultdict(int)
        for item, words in enumerate(self.words):
            if len(words) >= min_words:
                n_windows = -(-len(words) // MAX_WINDOW_WORDS)
                spare_bits = max((len(words) // n_windows).bit_length() - 3, 0)
                length = len(words) // n_windows >> spare_bits << spare_bits
                windows[length] += [
                    (item, number * length) for number in range(n_windows)
                ]
                edits[length] = max(edits[length], self.max_edits[item] // n_windows)

        self.pair_bits = (8 * sum(map(len, self.words)) + 1).bit_length()
        self.known_pairs = np.zeros(1 << self.pair_bits, np.uint32)
        self.tables: list[_WindowHashTables] = []
        for length in sorted(windows):
            content = np.stack(
                [
                    self.words[item][offset : offset + length]
                    for item, offset in windows[length]
                ]
            )
            self.known_pairs[self._pair_slots(content)] |= np.uint32(
                1 << len(self.tables)
            )
            walks = RandomWalks.reaching(
                recall, length, edits[length], np.random.default_rng([seed, length])
            )
            keys = np.hstack(
                [walks.keys(content[chunk]) for chunk in walks.chunks(len(content))]
            ).ravel()
            order = np.argsort(keys)
            owners = (order % len(content)).astype(np.int32)
            self.tables.append(
                _WindowHashTables(
                    length,
                    edits[length],
                    walks,
                    np.array(windows[length]),
                    keys[order],
                    owners,
                )
            )

    def search(self, texts: pa.Array) -> list[list[dict]]:
        """Per text, the ``item_id``, exact ``distance`` and ``item_words`` of each item found in it."""
        words, bounds = hash_normalised_words(texts)
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        for (text, item), starts in sorted(self._candidates(words, bounds).items()):
            distance = self._distance(
                item, words[bounds[text] : bounds[text + 1]], np.unique(starts)
            )
            if distance <= self.max_edits[item]:
                match = {
                    "distance": distance,
                    "item_id": self.ids[item],
                    "item_words": len(self.words[item]),
                }
                found[text].append(match)
        return found

    def _pair_slots(self, words: np.ndarray) -> np.ndarray:
        return (
            words[..., :-1] * GOLDEN_RATIO + words[..., 1:]
            >> np.uint64(64 - self.pair_bits)
        ).view(np.int64)

    def _candidates(
        self, words: np.ndarray, bounds: np.ndarray
    ) -> dict[tuple[int, int], list[int]]:
        """By text and item, the places in the text at which the tables suggest that the item begins.

        A window starts at every word. It is embedded unless too few of its word pairs occur in any item:
        an edit spoils at most two pairs, so skipping those windows loses nothing.
        """
        words = np.insert(words, np.repeat(bounds[1:], MAX_WINDOW_WORDS), 0)
        bounds = bounds + MAX_WINDOW_WORDS * np.arange(len(bounds))
        known = self.known_pairs[self._pair_slots(words)]
        n_known = np.zeros(len(words), np.uint32)
        candidates = defaultdict(list)
        for number, tables in enumerate(self.tables):
            np.cumsum(known >> np.uint32(number) & np.uint32(1), out=n_known[1:])
            n_pairs = tables.length - 1
            in_window = n_known[n_pairs:] - n_known[: len(words) - n_pairs]
            starts = np.flatnonzero(in_window >= max(n_pairs - 2 * tables.edits, 0))
            for item, offset, places in tables.collisions(
                words, starts[words[starts] != 0]
            ):
                texts = np.searchsorted(bounds, places, "right") - 1
                for text, start in zip(
                    texts.tolist(), (places - bounds[texts] - offset).tolist()
                ):
                    candidates[text, item].append(start)
        return candidates

    def _distance(self, item: int, text: np.ndarray, starts: np.ndarray) -> int:
        """The item's edit distance to the text around ``starts``, if that is within its limit."""
        words = self.words[item].tolist()
        slack = self.max_edits[item]
        best = len(words)
        for nearby in np.split(
            starts, np.flatnonzero(np.diff(starts) > len(words)) + 1
        ):
            region = text[
                max(nearby[0] - 2 * slack, 0) : nearby[-1] + len(words) + 2 * slack
            ].tolist()
            present = set(region)
            if sum(word not in present for word in words) <= slack:
                best = min(best, substring_edit_distance(words, region))
        return best
