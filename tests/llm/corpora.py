"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from featuresweep.functions.expressions import create_small_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

# Names the operators use for intermediate or output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "KEY_",
    "size",
    "copies",
    "origin",
    "kept",
    "row",
    "label",
    "features",
    "probability",
    "prediction",
    "fold",
    "number",
    "numbers",
    "lines",
    "digest",
    "component",
    "block",
    "n_words",
    "reason",
    "count",
    "_range",
    "a.b",
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words, vocab_size=5000):
    """Generate random alphabetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "bakelimoru")
    return " ".join(
        str(rng.randrange(vocab_size) + 10).translate(digits_to_letters)
        for _ in range(n_words)
    )


def make_documents(spark, rows):
    """Build a documents DataFrame from row tuples or plain texts, which get their index as ``doc_id``."""
    return create_small_df(
        spark,
        [
            row if isinstance(row, tuple) else (doc_id, row, "web")
            for doc_id, row in enumerate(rows)
        ],
        DOCUMENTS_SCHEMA,
    )


def make_edge_case_rows():
    """Return rows covering nulls in each column, empty, blank and very long texts, and duplicate texts, rows and IDs."""
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\n\r ", "a"),
        (4, generate_text(4, 80), "b"),
        (4, generate_text(4, 80), "b"),
        (5, generate_text(4, 80), None),
        (6, generate_text(6, 60), "é"),
        (6, generate_text(7, 60), "é"),
        (None, generate_text(8, 70), "b"),
        (None, None, None),
        (-(2**63), "naïve 😀 \x00 \uffff 中文", ""),
        (2**63 - 1, generate_text(9, 150_000, 10**6), "a"),
        (7, "x" * 300_000, "b"),
    ]
