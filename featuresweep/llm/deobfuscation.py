"""Transducers that reverse common identifier obfuscations while tracking offsets into the source text."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator

# (start, end, replacement). A transducer yields non-overlapping edits from left to right.
Edit = tuple[int, int, str]

# Cyrillic and Greek letters, and punctuation marks, keyed by the ASCII character they resemble.
HOMOGLYPHS_BY_CHAR = {
    "a": "аα",
    "c": "сϲ",
    "d": "ԁ",
    "e": "е",
    "h": "һ",
    "i": "іι",
    "j": "ј",
    "k": "кκ",
    "l": "ӏ",
    "m": "м",
    "o": "оο",
    "p": "рρ",
    "s": "ѕ",
    "t": "т",
    "u": "υ",
    "v": "ν",
    "x": "хχ",
    "y": "у",
    "A": "АΑ",
    "B": "ВΒ",
    "C": "С",
    "E": "ЕΕ",
    "H": "НΗ",
    "I": "ІΙ",
    "J": "Ј",
    "K": "КΚ",
    "M": "МΜ",
    "N": "Ν",
    "O": "ОΟ",
    "P": "РΡ",
    "S": "Ѕ",
    "T": "ТΤ",
    "X": "ХΧ",
    "Y": "УΥ",
    "Z": "Ζ",
    "-": "‐‑‒–—−",
    ".": "。｡·",
}
HOMOGLYPH_TO_ASCII = {
    glyph: ascii_char
    for ascii_char, glyphs in HOMOGLYPHS_BY_CHAR.items()
    for glyph in glyphs
}

# The digits 0 to 9 in English, German, French and Spanish.
SPELLED_DIGITS = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
WORD_TO_DIGIT = {
    word: str(digit)
    for language in SPELLED_DIGITS
    for digit, word in enumerate(language.split())
}
ARTICLES = ("un",)

UNUSUAL_CHARACTER = re.compile(r"[^\x00-\x7F\xC0-ɏ]")
DIGIT_WORD = f"(?:{'|'.join(WORD_TO_DIGIT)})"
SPELLED_NUMBER = re.compile(
    rf"\b(?:(?:plus )?{DIGIT_WORD}\b(?:[ -]{DIGIT_WORD}\b)*+|plus ?(?=[0-9]))",
    re.IGNORECASE,
)
BRACKETED_SIGN = re.compile(
    r"[\[({<] ?(?:(at|arroba|@)|dot|punkt|point|punto|\.) ?[\])}>] ?", re.IGNORECASE
)
SPACED_DOT = re.compile(r" (?<=[A-Za-z0-9] )(?:dot|\.) (?=[A-Za-z0-9])", re.IGNORECASE)
SPACED_AT = re.compile(
    r" (?<=[A-Za-z0-9] )(at|AT|At|@) (?=[A-Za-z0-9-]++(?:\.| (?:dot|DOT|Dot|\.) )[A-Za-z0-9])"
)
OBFUSCATED_DOMAIN = re.compile(r"[A-Za-z0-9.-]++ (?:dot|\.) [A-Za-z]{2}", re.IGNORECASE)
PLAIN_DOMAIN = re.compile(
    r"(?:[A-Za-z0-9-]++\.)+[A-Za-z]{2,}+(?![/@0-9_-]|\.[A-Za-z0-9])"
)
EMAIL_LOCAL_PART = re.compile(r"(?:^|\s)[A-Za-z]++[._0-9][A-Za-z0-9._]*+$")
MAX_LOCAL_PART_LENGTH = 64


def homoglyphs(text: str) -> Iterator[Edit]:
    """Normalize homoglyphs, full-width and styled forms, and Unicode digits to ASCII; remove invisible characters."""
    for match in UNUSUAL_CHARACTER.finditer(text):
        character = match[0]
        if unicodedata.category(character) == "Cf":
            yield *match.span(), ""
        elif character.isdecimal():
            yield *match.span(), str(unicodedata.decimal(character))
        elif (
            normalized := HOMOGLYPH_TO_ASCII.get(character)
            or unicodedata.normalize("NFKC", character)
        ).isascii():
            yield *match.span(), normalized


def spelled_digits(text: str) -> Iterator[Edit]:
    """Convert spelled-out digits to numerals, e.g. ``plus one five five`` to ``+155``."""
    for match in SPELLED_NUMBER.finditer(text):
        words = re.findall(r"\w+", match[0].casefold())
        if len(words) > 1 or words[0] not in ARTICLES:
            yield *match.span(), "".join(
                "+" if word == "plus" else WORD_TO_DIGIT.get(word, word)
                for word in words
            )


def bracketed_signs(text: str) -> Iterator[Edit]:
    """Convert ``name [at] host(dot)org`` to ``name@host . org``. The dot stays spaced for the next step to detect."""
    prev_end = 0
    for match in BRACKETED_SIGN.finditer(text):
        start = match.start() - (
            match.start() > prev_end and text[match.start() - 1] == " "
        )
        prev_end = match.end()
        yield start, prev_end, "@" if match[1] else " . "


def spaced_ats(text: str) -> Iterator[Edit]:
    """Convert ``at`` to ``@`` before an obfuscated domain, or between a likely email local part and a domain.

    For example, ``jo.doe at example.com`` is converted, while ``available at example.com`` is left unchanged.
    """
    for match in SPACED_AT.finditer(text):
        start, end = match.span()
        looks_like_email = match[1] == "@" or EMAIL_LOCAL_PART.search(
            text[max(start - MAX_LOCAL_PART_LENGTH, 0) : start]
        )
        if (
            OBFUSCATED_DOMAIN.match(text, end)
            or looks_like_email
            and PLAIN_DOMAIN.match(text, end)
        ):
            yield start, end, "@"


def spaced_dots(text: str) -> Iterator[Edit]:
    """Convert ``host dot org`` to ``host.org``."""
    return ((*match.span(), ".") for match in SPACED_DOT.finditer(text))


TRANSDUCERS = (homoglyphs, spelled_digits, bracketed_signs, spaced_ats, spaced_dots)


class DeobfuscatedText:
    """The ``text`` produced by applying the transducers, with an offset mapping back to the source."""

    def __init__(
        self,
        source: str,
        transducers: Iterable[Callable[[str], Iterator[Edit]]] = TRANSDUCERS,
    ) -> None:
        self.text = source
        self._alignments: list[list[tuple[int, int, int, int]]] = []
        for transducer in transducers:
            self._apply(transducer(self.text))

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the deobfuscated text back to its span in the source."""
        for alignment in reversed(self._alignments):
            start = _get_source_span(alignment, start)[0]
            end = _get_source_span(alignment, end - 1)[1]
        return start, end

    def _apply(self, edits: Iterator[Edit]) -> None:
        parts, alignment, prev_end, shift = [], [], 0, 0
        for start, end, replacement in edits:
            parts += self.text[prev_end:start], replacement
            alignment.append(
                (start + shift, start + shift + len(replacement), start, end)
            )
            prev_end = end
            shift = shift + len(replacement) - (end - start)
        if alignment:
            self.text = "".join(parts) + self.text[prev_end:]
            self._alignments.append(alignment)


def _get_source_span(
    alignment: list[tuple[int, int, int, int]], position: int
) -> tuple[int, int]:
    """Map a transducer's output character to its input span, given the new and old span of each edit."""
    n_before = bisect_right(alignment, position, key=lambda edit: edit[0])
    _, new_end, old_start, old_end = (
        alignment[n_before - 1] if n_before else (0, 0, 0, 0)
    )
    source_position = old_end + position - new_end
    return (
        (old_start, old_end)
        if position < new_end
        else (source_position, source_position + 1)
    )
