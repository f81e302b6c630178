"""Tests for plain and obfuscated PII. All addresses and numbers are synthetic test data."""

import re
import time
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    add_conflicting_values,
    run_corpus_sql,
    documents,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows
from tillbook.llm import queries
from tillbook.llm.disguises import PREFILTER_PATTERN
from tillbook.llm.pii import PII_KINDS, find_pii, find_spans, mask_pii

TEXT_FRAGMENTS = [
    *"ab@._%+- ()1\u200b＠о",
    *(
        "255",
        "256",
        "007",
        "1.2.3",
        "4111 1111 1111 1111",
        "+49 30",
        "x@y.z",
        "5550123",
    ),
    *(" at ", " AT ", "[at]", " dot ", "(.)", "five ", "ZÉRO ", "plus ", "double "),
]


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_luhn_valid(text):
    weighted = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 16 <= len(extract_digits(text)) <= 19 and is_luhn_valid(text),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=600, deadline=None, database=None, derandomize=True)
@given(text=st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join))
def test_plain_spans_match_reference_and_prefilter_has_no_false_negatives(text):
    spans = find_spans(text)
    assert [span[:3] for span in spans if not span.disguised] == find_reference_spans(
        text
    )
    assert all(0 <= span.start < span.end <= len(text) for span in spans)
    assert (
        not spans
        or pc.match_substring_regex(pa.scalar(text), PREFILTER_PATTERN).as_py()
    )


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "ann [at] example [dot] org"),
        ("email", "ann dot lee at mail dot example dot org"),
        ("email", "ann(at)example.org"),
        ("email", "ann AT example DOT org"),
        ("email", "ann.42 at mail.example.org"),
        ("email", "\N{CYRILLIC SMALL LETTER A}nn＠ex\u200bample．org"),
        ("email", "ﬁona @ example.org"),
        ("email", "ann&#64;example_dot_org"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot one seven"),
        ("card", "４１１１ １１１１ １１１１ １１１１"),
        ("card", "four" + " one" * 15),
        ("card", "𝟒111–1111–1111–111①"),
        ("phone", "plus four four, two zero, seven nine four six zero one two three"),
        ("phone", "+1 (202) five five five-0143"),
        ("phone", "plus one two oh two triple five oh one double four"),
        ("phone", "+٤٩ drei null 5550 123"),
    ],
)
def test_obfuscated_pii_is_detected_at_original_offsets(kind, disguised):
    text = f"😀 ﬃ\u200b one, two… Write to {disguised} today."
    (span,) = find_spans(text)
    assert (span.kind, text[span.start : span.end], span.disguised) == (
        kind,
        disguised,
        True,
    )


@pytest.mark.parametrize(
    "text",
    [
        "Meet me at noon at the dot on the map.",
        "It is online at example.org since one or two days.",
        "We were at that point ready, at one point even early.",
        "Version 1.2.3.400 costs 4111 1111 1111 1112.",
    ],
)
def test_ordinary_prose_has_no_false_positives(text):
    assert find_spans(text) == []


def test_span_excludes_single_adjacent_number_word():
    assert find_spans("Appelez +33 1 23 45 67 89 un jour") == [("phone", 8, 25, False)]


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "a.", "+1", " at a", "one ", "а", "a@"]
)
def test_adversarial_input_takes_linear_time(unit):
    start_time = time.process_time()
    find_spans(unit * 100_000 + "@")
    assert time.process_time() - start_time < 10


def test_detects_and_masks_pii_per_row(spark):
    long_text = "word " * 300_000
    masked_by_text = {
        None: None,
        "": "",
        f"{long_text}10.0.0.1": f"{long_text}[IP]",
        "j\N{CYRILLIC SMALL LETTER O}e@example.org or +1 202 555 0143": "[EMAIL] or [PHONE]",
    }
    docs_df = add_conflicting_columns(
        documents(spark, [(None, text) for text in masked_by_text] * 2)
    )
    assert_rows_equal(
        mask_pii(docs_df),
        add_conflicting_values([(None, text) for text in masked_by_text.values()] * 2),
    )
    assert sorted(len(row.pii_spans) for row in find_pii(docs_df).collect()) == [
        0
    ] * 4 + [1, 1, 3, 3]
    assert find_pii(docs_df.limit(0)).isEmpty()


def test_query_returns_counts_and_hash_of_plain_spans(spark, medium_dir):
    expected = []
    for doc_id, text in collect_rows(
        run_corpus_sql(medium_dir, "SELECT doc_id, text FROM documents")
    ):
        spans = find_reference_spans(text)
        counts = (sum(span[0] == kind for span in spans) for kind in PII_KINDS)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (doc_id, *counts, sha256(serialized_spans.encode()).hexdigest())
        )
    actual_df = queries.personal_data(spark, medium_dir).drop("spans", "n_disguised")
    assert_rows_equal(actual_df, expected)
