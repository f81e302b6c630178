"""Deobfuscate text while tracking character offsets back to the source."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable

# Map Cyrillic and Greek homoglyphs to their Latin equivalents.
_HOMOGLYPHS = {
    **dict(zip("авекмнорстухѕіјһԁԛԝ", "abekmhopctyxsijhdqw", strict=True)),
    **dict(zip("АВЕКМНОРСТУХЅІЈ", "ABEKMHOPCTYXSIJ", strict=True)),
    **dict(zip("αεικνορτυχ", "aeikvoptux", strict=True)),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX", strict=True)),
    "\N{IDEOGRAPHIC FULL STOP}": ".",
    "\N{MINUS SIGN}": "-",
}

# The digits from 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS_BY_NAME = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_DIGITS_BY_NAME["oh"] = "0"
_REPEAT_COUNTS = {"double": 2, "triple": 3}

_DIGIT_NAME_PATTERN = "|".join(_DIGITS_BY_NAME)
_AT, _DOT = "at|arroba|arobase", "dot|punkt|punto"
_OPEN, _CLOSE = r"[\[({<] ?", r" ?[\])}>]"
_OBFUSCATED_AT = rf"{_OPEN}(?:{_AT}|@){_CLOSE}|_at_|&#64;|&commat;|%40"
_OBFUSCATED_DOT = rf"{_OPEN}(?:{_DOT}|point|\.){_CLOSE}|_dot_|&#46;"
_SPELLED_DOT = rf"(?: ?(?:{_OBFUSCATED_DOT}) ?| (?:{_DOT}) )"
_DOMAIN_LABEL = "[a-z0-9-]{1,63}+"
_TOP_LEVEL_DOMAINS = "com|org|net|edu|gov|info|biz|io|co|eu|uk|de|fr|es|nl|ch|ca|au|ru|cn|jp|br|example|test"
_SPELLED_DOMAIN = rf"{_DOMAIN_LABEL}(?:(?:\.|{_SPELLED_DOT}){_DOMAIN_LABEL}){{0,8}}{_SPELLED_DOT}(?:{_TOP_LEVEL_DOMAINS})\b"
_NUMERIC_SUFFIX_LOOKBEHIND = "|".join(
    f"(?<=[a-z._][0-9]{{{digits}}})" for digits in range(1, 5)
)

_NON_ASCII = re.compile(r"[^\x00-\x7F\xC0-\xFF]")
_SPELLED_DIGIT = re.compile(
    rf"\b(?:({'|'.join(_REPEAT_COUNTS)})[ -])?({_DIGIT_NAME_PATTERN})\b", re.I
)
_SPELLED_TOKEN_BEFORE = re.compile(
    rf"\b(?:{_DIGIT_NAME_PATTERN}|{_DOT}|plus)[ ,-]{{1,2}}\Z", re.I
)
_SPELLED_TOKEN_AFTER = re.compile(
    rf"[ ,-]{{1,2}}(?:{_DIGIT_NAME_PATTERN}|{_DOT}|{'|'.join(_REPEAT_COUNTS)})\b", re.I
)
_CONTEXT_CHARS = 12
_DIGIT_SEPARATOR = re.compile(r"(?<=[0-9])(?<![0-9]{2})(?:, |[ -])(?=[0-9](?![0-9]))")
_OBFUSCATED_SYMBOL = re.compile(
    r"(?=[ \[({<_&%p])(?:"
    rf"(?P<dot>{_SPELLED_DOT})(?=[a-z0-9])"
    rf"|(?P<at> ?(?:{_OBFUSCATED_AT}) ?| @ |(?-i:(?<=[a-z0-9]) AT ))"
    # Treat a bare "at" as prose unless the domain is spelled out or the local part ends in digits.
    rf"|(?P<plain_at> (?:{_AT}) (?={_SPELLED_DOMAIN})"
    rf"|(?:{_NUMERIC_SUFFIX_LOOKBEHIND}) (?:{_AT}) (?={_DOMAIN_LABEL}\.[a-z]))"
    rf"|(?P<plus>(?:\bplus|{_OPEN}plus{_CLOSE}) ?)(?=[0-9]))",
    re.I,
)
_SYMBOL_REPLACEMENTS = {"dot": ".", "at": "@", "plain_at": "@", "plus": "+"}

# Every identifier contains a digit or an at sign. Text that does not match this RE2 pattern has
# neither, and cannot produce an identifier after deobfuscation.
PREFILTER_PATTERN = (
    rf"[0-9@]|{_NON_ASCII.pattern}| AT "
    rf"|(?i:\b(?:{_DOT})\b|{_OBFUSCATED_AT}|{_OBFUSCATED_DOT}"
    rf"|\b(?:{_DIGIT_NAME_PATTERN}|{'|'.join(_REPEAT_COUNTS)}|plus)[ ,-]{{1,2}}(?:{_DIGIT_NAME_PATTERN})\b)"
)


class RewrittenText:
    """The result of one regex substitution pass, with an offset mapping back to the source."""

    def __init__(
        self, source: str, pattern: re.Pattern, replace: Callable[[re.Match], str]
    ):
        self._starts, self._edits, shift = [0], [(0, 0, 0)], 0

        def replace_and_track(match: re.Match) -> str:
            nonlocal shift
            replacement = replace(match)
            if len(replacement) != len(match[0]):
                self._starts.append(match.start() + shift)
                self._edits.append((len(replacement), *match.span()))
                shift += len(replacement) - len(match[0])
            return replacement

        self.text = pattern.sub(replace_and_track, source)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a span of the rewritten text back to its span in the source."""
        return self._origin(start)[0], self._origin(end - 1)[1]

    def _origin(self, position: int) -> tuple[int, int]:
        edit_index = bisect_right(self._starts, position) - 1
        length, source_start, source_end = self._edits[edit_index]
        offset_after_edit = position - self._starts[edit_index] - length
        if offset_after_edit < 0:
            return source_start, source_end
        return source_end + offset_after_edit, source_end + offset_after_edit + 1


class DeobfuscatedText:
    """Text with homoglyphs, spelled-out digits and obfuscated symbols normalised."""

    def __init__(self, source: str):
        self.text, self._steps = source, []
        self._apply(_NON_ASCII, lambda match: _normalize_character(match[0]))
        if self._apply(_SPELLED_DIGIT, _decode_spelled_digits):
            self._apply(_DIGIT_SEPARATOR, lambda _: "")
        self._apply(
            _OBFUSCATED_SYMBOL, lambda match: _SYMBOL_REPLACEMENTS[match.lastgroup]
        )

    def _apply(self, pattern: re.Pattern, replace: Callable[[re.Match], str]) -> bool:
        step = RewrittenText(self.text, pattern, replace)
        changed, self.text = step.text != self.text, step.text
        self._steps.append(step)
        return changed

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a span of the deobfuscated text back to its span in the original text."""
        for step in reversed(self._steps):
            start, end = step.source_span(start, end)
        return start, end


def _decode_spelled_digits(name: re.Match) -> str:
    """Decode a spelled-out digit within a number. A standalone "one" or "un" is left unchanged."""
    before = name.string[max(0, name.start() - _CONTEXT_CHARS) : name.start()]
    after = name.string[name.end() : name.end() + _CONTEXT_CHARS]
    between_digits = (
        before.rstrip(" .-)")[-1:].isdigit() and after.lstrip(" .-(")[:1].isdigit()
    )
    if (
        name[1]
        or between_digits
        or _SPELLED_TOKEN_BEFORE.search(before)
        or _SPELLED_TOKEN_AFTER.match(after)
    ):
        return _DIGITS_BY_NAME.get(name[2].lower(), name[2]) * _REPEAT_COUNTS.get(
            (name[1] or "").lower(), 1
        )
    return name[0]


def _normalize_character(character: str) -> str:
    """Map a homoglyph to ASCII, and an invisible format character to the empty string."""
    category = unicodedata.category(character)
    if category == "Cf":
        return ""
    if category == "Pd":
        return "-"
    if (digit := unicodedata.digit(character, None)) is not None:
        return str(digit)
    normalized = unicodedata.normalize("NFKC", character)
    return (
        normalized if normalized.isascii() else _HOMOGLYPHS.get(normalized, character)
    )
