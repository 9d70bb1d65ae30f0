"""Dense text features for the toxicity model, computed per Arrow batch on the executors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Trees break ties between splits by feature order, so features not diluted by surrounding clean text come first.
FEATURES = (
    "listed_hits",
    "learned_evidence",
    "strongest_word",
    "stem_evidence",
    "listed_density",
    "learned_density",
    "stem_density",
    "second_person_density",
    "second_person_proximity",
    "capital_rate",
    "shouted_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "log_words",
)

# Common insults and obscenities in English, German, French and Spanish. Corpus-specific terms are learned from labels.
ABUSIVE_WORDS = """
    asshole bastard bitch bullshit cunt dickhead disgusting dumb dumbass fuck fucker fucking idiot idiots imbecile
    jerk loser losers moron morons motherfucker pathetic prick scum scumbag shit slut stupid trash whore worthless
    abschaum arschloch dummkopf hurensohn scheiße schlampe trottel vollidiot wichser
    abruti connard connasse crétin enculé imbécile merde ordure putain salaud salope
    cabrón escoria estúpido gilipollas idiota imbécil mierda pendejo puta
""".split()
# Second-person pronouns in the same languages.
SECOND_PERSON_PRONOUNS = """
    you your yours yourself you're u ur du dich dir dein deine euch tu toi ton vous votre tú usted ustedes vosotros
""".split()
# Digits and symbols commonly substituted for letters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

PUNCTUATION_TO_STRIP = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»‘’“”„…"
OBFUSCATION_PATTERN = r"\pL[013457@$!*]+\pL|^(?:\pL[._-]){2,}\pL$"
STEM_LENGTHS = (5, 7)
PROXIMITY_WINDOW_WORDS = 10


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens for a chunk of texts. Values are computed per ``distinct`` token and expanded via ``index``."""

    distinct: pa.Array
    words: pa.Array
    is_obfuscated: np.ndarray
    index: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        """Split on whitespace, then derive ``words`` by lowercasing, trimming punctuation and deobfuscating."""
        token_lists = pc.utf8_split_whitespace(
            pc.utf8_trim_whitespace(texts).cast(pa.string())
        )
        encoded = token_lists.flatten().dictionary_encode()
        words = pc.utf8_trim(pc.utf8_lower(encoded.dictionary), PUNCTUATION_TO_STRIP)
        is_obfuscated = pc.match_substring_regex(words, OBFUSCATION_PATTERN)
        translation_table = str.maketrans(LEETSPEAK_MAP | dict.fromkeys("._-"))
        deobfuscated = pa.array(
            [
                word.translate(translation_table)
                for word in words.filter(is_obfuscated).to_pylist()
            ],
            "string",
        )
        words = pc.replace_with_mask(words, is_obfuscated, deobfuscated)
        index = encoded.indices.to_numpy().astype(np.int64)
        counts = pc.list_value_length(token_lists).to_numpy()
        return cls(
            encoded.dictionary, words, _to_float_array(is_obfuscated), index, counts
        )

    def terms(self) -> list[pa.Array]:
        """Return candidate lexicon terms for each distinct token: its word, then its stems, such as ``idiot*``."""
        lengths = pc.utf8_length(self.words)
        stems = (
            pc.utf8_replace_slice(self.words, length, 1 << 30, "*")
            for length in STEM_LENGTHS
        )
        return [
            self.words,
            *(
                pc.if_else(pc.greater(lengths, n), stem, "")
                for n, stem in zip(STEM_LENGTHS, stems)
            ),
        ]

    def per_text(self, values: np.ndarray, operation: np.ufunc = np.add) -> np.ndarray:
        """Aggregate per-token values into one value per text. An empty text has one empty token."""
        return operation.reduceat(values, np.cumsum(self.counts) - self.counts)


def _to_float_array(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False).astype(np.float64)


def extract_vocabulary_terms(texts: pa.Array) -> pa.Array:
    """Return each text's distinct words and their stems. A shared stem appears once per distinct word."""
    tokens = Tokens.of(texts)
    word_ids = pc.index_in(tokens.words, tokens.words).to_numpy()
    text_word_keys = np.sort(
        np.repeat(np.arange(len(texts)) << 32, tokens.counts) + word_ids[tokens.index]
    )
    text_word_keys = text_word_keys[np.diff(text_word_keys, prepend=-1) != 0]
    term_arrays = tokens.terms()
    term_indices = np.add.outer(
        text_word_keys & 0xFFFFFFFF, np.arange(len(term_arrays)) * len(tokens.words)
    )
    terms = pa.concat_arrays(term_arrays).take(term_indices.ravel())
    nonempty_indices = np.flatnonzero(pc.binary_length(terms).to_numpy())
    offsets = np.searchsorted(
        text_word_keys[nonempty_indices // len(term_arrays)],
        np.arange(len(texts) + 1) << 32,
    )
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), terms.take(nonempty_indices)
    )


def extract_dense_features(
    texts: pa.Array, terms: pa.Array, weights: np.ndarray, versions: np.ndarray
) -> np.ndarray:
    """Return a matrix with one row of ``FEATURES`` per text.

    ``weights`` has one row per learned term plus a final row of zeros, and one column per lexicon
    version. ``versions`` selects the lexicon version for each text.
    """
    tokens = Tokens.of(texts)
    n_words = tokens.counts
    token_versions = np.repeat(versions, tokens.counts)

    def sum_per_text(distinct_token_values: pa.Array) -> np.ndarray:
        return tokens.per_text(_to_float_array(distinct_token_values)[tokens.index])

    def match_words(word_list: list[str]) -> np.ndarray:
        return _to_float_array(pc.is_in(tokens.words, pa.array(word_list)))[
            tokens.index
        ]

    term_indices = [
        pc.index_in(term_array, terms).fill_null(len(terms)).to_numpy()[tokens.index]
        for term_array in tokens.terms()
    ]
    word_weights, *stem_weights = (
        weights[indices, token_versions] for indices in term_indices
    )
    is_listed = match_words(ABUSIVE_WORDS)
    is_second_person = match_words(SECOND_PERSON_PRONOUNS)
    n_listed, word_score, stem_score = map(
        tokens.per_text, (is_listed, word_weights, np.max(stem_weights, axis=0))
    )
    n_chars = np.maximum(_to_float_array(pc.utf8_length(texts)), 1)
    features = {
        "listed_density": n_listed / n_words,
        "listed_hits": n_listed,
        "learned_density": word_score / n_words,
        "learned_evidence": word_score,
        "strongest_word": tokens.per_text(word_weights, np.maximum),
        "stem_density": stem_score / n_words,
        "stem_evidence": stem_score,
        "second_person_density": tokens.per_text(is_second_person) / n_words,
        "second_person_proximity": _pronoun_proximity(
            tokens, is_listed + word_weights, is_second_person
        ),
        "capital_rate": _to_float_array(pc.count_substring_regex(texts, r"\p{Lu}"))
        / n_chars,
        "shouted_rate": sum_per_text(pc.utf8_is_upper(tokens.distinct)) / n_words,
        "punctuation_rate": _to_float_array(
            pc.count_substring_regex(texts, r"[\pP\pS]")
        )
        / n_chars,
        "exclamation_rate": _to_float_array(pc.count_substring(texts, "!")) / n_words,
        "obfuscation_rate": tokens.per_text(tokens.is_obfuscated[tokens.index])
        / n_words,
        "log_words": np.log(n_words),
    }
    return np.stack([features[name] for name in FEATURES], axis=1)


def _pronoun_proximity(
    tokens: Tokens, is_abusive: np.ndarray, is_second_person: np.ndarray
) -> np.ndarray:
    """Score each text from 1 (a lexicon word adjacent to a second-person pronoun) to 0 (none within the window)."""
    text_indices = np.repeat(np.arange(len(tokens.counts)), tokens.counts)
    positions = (
        np.arange(len(text_indices)) + (PROXIMITY_WINDOW_WORDS + 1) * text_indices
    )
    hits = np.flatnonzero(is_abusive)
    pronoun_positions = np.concatenate(
        [[-np.inf], positions[is_second_person > 0], [np.inf]]
    )
    following = np.searchsorted(pronoun_positions, positions[hits], "right")
    preceding = np.searchsorted(pronoun_positions, positions[hits], "left") - 1
    distances = np.minimum(
        pronoun_positions[following] - positions[hits],
        positions[hits] - pronoun_positions[preceding],
    )
    proximity = np.zeros(len(tokens.counts))
    np.maximum.at(
        proximity, text_indices[hits], 1 - (distances - 1) / PROXIMITY_WINDOW_WORDS
    )
    return proximity
