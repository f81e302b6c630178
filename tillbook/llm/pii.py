"""Detect and mask PII: email addresses, IP addresses, card numbers and phone numbers.

Each text is searched twice: as is, and after ``disguises`` has deobfuscated homoglyphs and
spelled-out digits and symbols. Matches from the second search are mapped back to offsets in the
original text so that they can be masked there.

Rows are processed independently, without a shuffle: ids are ignored, and duplicate rows get the
same result. A null text has no matches. Running time is linear in the text length.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.disguises import PREFILTER_PATTERN, DeobfuscatedText
from tillbook.llm.frames import sanitize_text, with_struct_fields
from tillbook.llm.tasks import make_text_udf

PII_KINDS = ("email", "ip", "card", "phone")

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_EMAIL_FROM_WORD_START = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL.pattern}")

_SPAN_FIELDS = (
    "pii_spans array<struct<kind: string, start: long, end: long, disguised: boolean>>"
)


class Span(NamedTuple):
    """A PII match in a text. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    disguised: bool


def find_pii(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add a ``pii_spans`` column to the documents, replacing any column with that name.

    It lists each ``Span``, sorted by kind (in ``PII_KINDS`` order) and then by start offset. A span
    is ``disguised`` if it was found only after deobfuscation. Spans may overlap.
    """
    spans_udf = make_text_udf(
        lambda texts: {"pii_spans": _find_spans_in_batch(texts)}, _SPAN_FIELDS
    )
    return with_struct_fields(docs, spans_udf(sanitize_text(text_col)))


def mask_pii(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace each PII span with a tag such as ``[EMAIL]``, preserving null texts.

    Overlapping spans are merged and use the first span's tag.
    """

    def mask_batch(texts: pa.LargeStringArray) -> dict:
        return {
            "text": list(
                map(_mask_spans, texts.to_pylist(), _find_spans_in_batch(texts))
            )
        }

    masked = make_text_udf(mask_batch, "text string")(sanitize_text(text_col))["text"]
    return docs.withColumn(text_col, F.when(F.col(text_col).isNotNull(), masked))


def find_spans(text: str) -> list[Span]:
    """Return the PII spans in a text, including obfuscated ones."""
    direct_matches = set(_find_identifiers(text))
    deobfuscated = DeobfuscatedText(text)
    deobfuscated_matches = (
        _find_identifiers(deobfuscated.text) if deobfuscated.text != text else ()
    )
    matches = direct_matches | {
        (kind, *deobfuscated.source_span(start, end))
        for kind, start, end in deobfuscated_matches
    }
    spans = (Span(*span, disguised=span not in direct_matches) for span in matches)
    return sorted(
        spans, key=lambda span: (PII_KINDS.index(span.kind), span.start, span.end)
    )


def _find_spans_in_batch(texts: pa.LargeStringArray) -> list[list[Span]]:
    prefilter_hits = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
    return [
        find_spans(texts[i].as_py()) if hit else []
        for i, hit in enumerate(prefilter_hits)
    ]


def _find_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches per kind, skipping any that fail validation."""
    yield from (("email", *match.span()) for match in _find_emails(text))
    detectors = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    for kind, pattern, is_valid in detectors:
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _find_emails(text: str) -> Iterator[re.Match]:
    """Yield the matches of ``_EMAIL.finditer`` without retrying at each letter of a long word."""
    position, last_at_index = 0, text.rfind("@")
    while position < last_at_index and (
        match := _EMAIL.match(text, position)
        or _EMAIL_FROM_WORD_START.search(text, position)
    ):
        yield match
        position = match.end()


def _is_ip(address: str) -> bool:
    octets = (octet.lstrip("0") for octet in address.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(number: str) -> bool:
    """Return whether the number has 16 to 19 digits and passes the Luhn check."""
    digits = [int(character) for character in reversed(number) if character.isdigit()]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 16 <= len(digits) <= 19 and (sum(digits[0::2]) + sum(doubled)) % 10 == 0


def _is_phone(number: str) -> bool:
    return 8 <= sum(map(str.isdigit, number)) <= 15


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= position:
            parts += [text[position : span.start], f"[{span.kind.upper()}]"]
        position = max(position, span.end)
    return "".join([*parts, text[position:]])
