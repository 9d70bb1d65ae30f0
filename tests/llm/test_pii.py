"""Test PII spans against reference regexes, and check that obfuscated PII maps back to its source offsets.

All addresses and numbers are synthetic.
"""

import random
import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from featuresweep.llm import queries
from featuresweep.llm.deobfuscation import DeobfuscatedText
from featuresweep.llm.pii import PII_TYPES, find_personal_data, redact_personal_data
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_documents

OBFUSCATED_PII = [
    ("email", "jo.doe [at] example [dot] com"),
    ("email", "jo(at)mail(dot)example(dot)org"),
    ("email", "jo dot doe at example dot com"),
    ("email", "JO AT EXAMPLE DOT COM"),
    ("email", "jo at example[.]com"),
    ("email", "jo.doe at example.com"),
    ("email", "jo @ example . com"),
    ("email", "jо@еxаmple.com"),
    ("email", "ｊｏ＠ｅｘａｍｐｌｅ．ｃｏｍ"),
    ("email", "jo\u200b@exam\u00adple.com"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "one nine two dot zero dot two dot one seven"),
    ("card", "four one one one 1111 1111 one-one-one-one"),
    ("card", "٤١١١ ١١١١ ١١١١ ١١١١"),
    ("card", "4111\xa01111–1111\u20091111"),
    ("phone", "plus one five five five five five five zero one two three"),
    ("phone", "+49 drei null 5550 eins zwei drei"),
]
PII_FREE_TEXTS = [
    "available at example.com",
    "meet at noon. Dot is late",
    "one or two at a time",
    "3 plus 4",
    "un 12 dos",
]


def passes_luhn(digits):
    doubled = "".join(
        str(int(digit) * (1 + pos % 2)) for pos, digit in enumerate(reversed(digits))
    )
    return sum(map(int, doubled)) % 10 == 0


def reference_pii_spans(text):
    detectors = [
        (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value, digits: 12 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda value, digits: 9 <= len(digits) <= 15),
    ]
    spans = sorted(
        (match.start(), type_index, match.end())
        for type_index, (pattern, is_valid) in enumerate(detectors)
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    )
    return [(PII_TYPES[type_index], start, end) for start, type_index, end in spans]


def test_unobfuscated_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    pool = [
        *"a_@@..+-( 0",
        "1.",
        "255.",
        "256",
        "0001",
        "4111111111111111",
        "555 01",
        "+1",
        "b.c",
        "😀",
        "²",
        " one ",
    ]
    texts = ["".join(rng.choices(pool, k=rng.randrange(60))) for _ in range(4000)] + [
        "a@b.c_d@e.f@g.h",
        "1.1.1.1",
    ]
    for row in find_personal_data(make_documents(spark, texts)).collect():
        assert [
            span[:3] for span in row.spans if not span.disguised
        ] == reference_pii_spans(row.text)


def test_obfuscated_pii_maps_to_source_offsets_and_is_redacted(spark):
    prefix = "😀 ﬁve\u200b seven words: "
    suffix = ", thanks"
    docs_df = make_documents(
        spark, [f"{prefix}{obfuscated}{suffix}" for _, obfuscated in OBFUSCATED_PII]
    )
    detected = sorted(find_personal_data(docs_df).collect())
    redacted = sorted(redact_personal_data(docs_df).collect())
    for (pii_type, obfuscated), detected_row, redacted_row in zip(
        OBFUSCATED_PII, detected, redacted, strict=True
    ):
        assert (
            pii_type,
            len(prefix),
            len(prefix + obfuscated),
            True,
        ) in detected_row.spans, obfuscated
        assert redacted_row.text == f"{prefix}[{pii_type.upper()}]{suffix}"


def test_ordinary_prose_has_no_false_positives(spark):
    assert (
        find_personal_data(make_documents(spark, PII_FREE_TEXTS))
        .filter("size(spans) > 0")
        .collect()
        == []
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text(max_size=3)
        | st.sampled_from([" ", "#", "[at]", " dot ", "sİx", "six", "\u200b", "ﬁ"])
    )
)
def test_deobfuscated_characters_map_to_ordered_source_spans(parts):
    source = "".join(parts)
    deobfuscated = DeobfuscatedText(source)
    spans = [
        deobfuscated.source_span(pos, pos + 1) for pos in range(len(deobfuscated.text))
    ]
    assert spans == sorted(spans) and all(
        0 <= start < end <= len(source) for start, end in spans
    )
    marker_spans = {span for span, char in zip(spans, deobfuscated.text) if char == "#"}
    assert marker_spans >= {match.span() for match in re.finditer("#", source)}


@pytest.mark.parametrize(
    "unit",
    ["a", "1", "1 ", "1.", "@", "a@", "+1", " ", "one ", "a at b.", "[", "\u200b"],
)
def test_detects_pii_after_long_repetitive_prefix(spark, unit):
    text = f"{unit * 200_000}; jo@example.com"
    assert find_personal_data(make_documents(spark, [text])).first().spans[-1] == (
        "email",
        len(text) - 14,
        len(text),
        False,
    )


def test_edge_case_rows_pass_through_unchanged(awkward, no_documents):
    assert_same_rows(
        find_personal_data(awkward).collect(), [(*row, []) for row in awkward.collect()]
    )
    assert_same_rows(redact_personal_data(awkward).collect(), awkward.collect())
    assert find_personal_data(no_documents).collect() == []


def test_query_counts_and_hashes_match_reference_spans(spark, corpus_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, corpus_dir).collect()
    }
    for doc in queries.read_documents(spark, corpus_dir).collect():
        spans, row = reference_pii_spans(doc.text), rows_by_id.pop(doc.doc_id)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert [row[f"n_{pii_type}"] for pii_type in PII_TYPES] == [
            sum(span[0] == pii_type for span in spans) for pii_type in PII_TYPES
        ]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert not rows_by_id
