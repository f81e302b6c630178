"""Sentence segmentation and sliding sentence spans for a batch of texts."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillbook.llm.words import RollingHashes, Words, find_three_byte_chars


def _byte_lookup_table(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_STOPS, _CLOSERS, _SPACES = map(_byte_lookup_table, (b".!?", b"\"')]", b" \t\r\n"))
_CJK_TERMINATORS = [*map(ord, "。！？")]


@dataclass(frozen=True)
class SpanRule:
    """Defines a span as the shortest run of at least ``sentences`` sentences and ``min_words``.

    The word minimum prevents "Yes. No. Maybe." from counting as a duplicate passage. Sentences
    longer than ``clause_words`` are split at content-defined boundaries and count as several. A
    passage therefore yields the same clauses even if it is embedded in another sentence or has no
    punctuation. With the defaults, any two copies longer than 50 words share a span.
    """

    sentences: int = 3
    min_words: int = 25
    clause_words: int = 12


class Sentences:
    """Sentences indexed across a batch of texts; those of text ``t`` start at ``first[t]``.

    A sentence ends at a newline, or at whitespace after a period, question mark or exclamation
    mark. The CJK forms of these terminators do not require whitespace. Any characters between two
    sentences belong to the first.
    """

    def __init__(self, texts: pa.LargeStringArray, rule: SpanRule):
        self._rule, self._words = rule, (words := Words(texts, split_ideographs=True))
        self._word_hashes = words.hashes()
        boundaries = _find_sentence_boundaries(np.frombuffer(words.data, np.uint8))
        first_words = np.searchsorted(words.starts, boundaries)
        self._first_word = _split_long_sentences(
            first_words, self._word_hashes, rule.clause_words
        )
        self.first = np.searchsorted(self._first_word, words.first)

        starts = np.append(words.starts, len(words.data))
        is_last_boundary = np.diff(first_words, append=-1) != 0
        starts[first_words[is_last_boundary]] = boundaries[is_last_boundary]
        self._starts = starts[self._first_word]

    def spans(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (text index, start, stop) for spans from and up to each sentence, in order."""
        idx = np.arange(len(self._first_word))
        offsets = self._first_word
        rule = self._rule
        fwd_stop = np.maximum(
            np.searchsorted(offsets, offsets + rule.min_words), idx + rule.sentences
        )
        bwd_start = np.searchsorted(offsets, offsets - rule.min_words, "right") - 1
        bwd_start = np.minimum(bwd_start, idx - rule.sentences)
        bwd_only = (bwd_start >= 0) & (fwd_stop[np.maximum(bwd_start, 0)] != idx)
        start = np.append(idx[:-1], bwd_start[bwd_only])
        stop = np.append(fwd_stop[:-1], idx[bwd_only])
        text_ids = np.searchsorted(self.first, start, "right") - 1
        valid_idx = np.flatnonzero(stop <= self.first[text_ids + 1])
        valid_idx = valid_idx[np.argsort(start[valid_idx], kind="stable")]
        return text_ids[valid_idx], start[valid_idx], stop[valid_idx]

    def span_hashes(
        self, start: np.ndarray, stop: np.ndarray, variant: int
    ) -> np.ndarray:
        """Hash the words of each span, ignoring case, punctuation and whitespace."""
        first = self._first_word[start]
        return RollingHashes(self._word_hashes, variant).at(
            first, self._first_word[stop] - first
        )

    def without(self, text_id: int, is_removed: np.ndarray) -> str:
        """Remove the flagged sentences from a text, preserving line breaks between the rest."""
        data = self._words.data
        text_starts = self._words.text_starts
        inner_bounds = self._starts[self.first[text_id] + 1 : self.first[text_id + 1]]
        bounds = [text_starts[text_id], *inner_bounds, text_starts[text_id + 1] - 1]
        parts = []
        for start, stop in pairwise(
            [0, *(1 + np.flatnonzero(np.diff(is_removed))), len(is_removed)]
        ):
            segment = data[bounds[start] : bounds[stop]]
            if not is_removed[start]:
                parts.append(segment)
            elif parts and stop == len(is_removed):
                parts[-1] = parts[-1].rstrip()
            elif parts and b"\n" in segment and not parts[-1].endswith(b"\n"):
                parts[-1] = parts[-1].rstrip() + b"\n"
        return b"".join(parts).decode()


def _find_sentence_boundaries(data: np.ndarray) -> np.ndarray:
    """Return sorted byte offsets where a sentence may start. The last is the end of the data."""
    next_pos = 1 + np.flatnonzero(_STOPS[data])
    next_pos += _CLOSERS[data[next_pos]]
    ends = np.append(
        next_pos[_SPACES[data[next_pos]]], np.flatnonzero(data == ord("\n"))
    )
    offsets, code_points = find_three_byte_chars(data)
    ends = np.append(ends, offsets[np.isin(code_points, _CJK_TERMINATORS)] + 2)
    return np.append(0, np.sort(ends) + 1)


def _split_long_sentences(
    first_words: np.ndarray, word_hashes: np.ndarray, max_words: int
) -> np.ndarray:
    """Return sentence starts, adding the min-hash word of each ``max_words`` window without one."""
    positions = np.arange(len(word_hashes) + 1)
    rank = np.append((word_hashes >> np.uint64(34)).view(np.int64) + 1, 0)
    rank[first_words] = 0
    window_min, width = rank << 32 | positions, 1
    while width < max_words:
        step = min(width, max_words - width)
        window_min = np.minimum(window_min[:-step], window_min[step:])
        width = width + step
    rank[window_min & 0xFFFFFFFF] = 0
    return np.flatnonzero(rank == 0)
