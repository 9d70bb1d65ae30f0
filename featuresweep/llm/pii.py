"""PII detection and redaction for plain or obfuscated email addresses, IP addresses, card and phone numbers."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce

from featuresweep.llm.columns import valid_utf8_text
from featuresweep.llm.deobfuscation import DeobfuscatedText
from featuresweep.llm.hashing import iter_text_chunks

PII_TYPES = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(len(PII_TYPES))
SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, disguised: boolean>>"

# (start, PII type, end), which is also the sort order of reported spans.
Span = tuple[int, int, int]

LOCAL_PART_CHARACTERS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
NUMERIC_SEQUENCE = re.compile(r"[+0-9][\x20().0-9-]{6,}+")
IP_ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD_NUMBER = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE_NUMBER = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


NUMERIC_DETECTORS = (
    (IP, IP_ADDRESS, _is_ip),
    (CARD, CARD_NUMBER, _is_card),
    (PHONE, PHONE_NUMBER, _is_phone),
)


def _find_plain_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each PII type that pass validation.

    Email addresses are matched backwards from the ``@`` to avoid rescanning long words that have none.
    """
    cursor = 0
    for domain in AT_DOMAIN.finditer(text):
        start = cursor + len(
            text[cursor : domain.start()].rstrip(LOCAL_PART_CHARACTERS)
        )
        has_local_part = start < domain.start()
        cursor = domain.end() if has_local_part else domain.start()
        if has_local_part:
            yield start, EMAIL, cursor
    for candidate in NUMERIC_SEQUENCE.finditer(text):
        for pii_type, pattern, is_valid in NUMERIC_DETECTORS:
            matches = pattern.finditer(text, *candidate.span())
            yield from (
                (match.start(), pii_type, match.end())
                for match in matches
                if is_valid(match[0])
            )


def _find_all_spans(text: str) -> list[dict]:
    plain_spans = set(_find_plain_spans(text))
    deobfuscated = DeobfuscatedText(text)
    deobfuscated_spans = set()
    if deobfuscated.text != text:
        for start, pii_type, end in _find_plain_spans(deobfuscated.text):
            source_start, source_end = deobfuscated.source_span(start, end)
            deobfuscated_spans.add((source_start, pii_type, source_end))
    return [
        {
            "kind": PII_TYPES[pii_type],
            "start": start,
            "end": end,
            "disguised": (start, pii_type, end) not in plain_spans,
        }
        for start, pii_type, end in sorted(plain_spans | deobfuscated_spans)
    ]


def _redact_text(text: str) -> str | None:
    """Return the text with PII replaced by placeholders, or ``None`` if no PII is found."""
    parts, cursor = [], 0
    for span in _find_all_spans(text):
        if span["start"] >= cursor:
            parts += text[cursor : span["start"]], f"[{span['kind'].upper()}]"
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:] if parts else None


def find_personal_data(docs: DataFrame, column: str = "spans") -> DataFrame:
    """Add a ``column`` of PII spans: ``kind``, ``start`` and exclusive ``end`` in code points, and ``disguised``.

    Detection runs on the original text, and again after normalizing homoglyphs, spelled-out digits and
    "at"/"dot" obfuscation. Second-pass spans are mapped back to source offsets and marked ``disguised``
    if the first pass missed them; they never replace first-pass spans. IP octets must be at most 255, card
    numbers need 12 to 19 digits that pass the Luhn check, and phone numbers need a plus and 9 to 15 digits.
    Spans may overlap, and are sorted by start, then in ``PII_TYPES`` order. No shuffle is required.

    Null and empty texts have no spans. Duplicate rows are processed independently, ids are not read, other
    columns pass through, and empty input gives an empty result.
    """
    span_type = pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "disguised": pa.bool_(),
        }
    )

    @arrow_udf(SPANS_SCHEMA)
    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _find_all_spans(text)
                for chunk in iter_text_chunks(texts)
                for text in chunk.to_pylist()
            ],
            pa.list_(span_type),
        )

    return docs.withColumn(column, detect_spans(valid_utf8_text()))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each span that :func:`find_personal_data` finds in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Nulls and texts without PII are unchanged.
    """

    @arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _redact_text(text)
                for chunk in iter_text_chunks(texts)
                for text in chunk.to_pylist()
            ],
            pa.string(),
        )

    return docs.withColumn("text", coalesce(redact_texts(valid_utf8_text()), "text"))
