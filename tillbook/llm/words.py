"""Word tokenization and n-gram hashing for batches of texts.

A word is a sequence of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased,
so tokenization is independent of locale and Unicode version and works directly on UTF-8 bytes.

Chinese and Japanese are written without spaces, so a whole paragraph would count as one word. With
``split_ideographs``, each ideograph starts a new word and CJK punctuation also acts as a delimiter.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.arrays import (
    split_bytes,
    concat_bytes,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)

# Maps word bytes to lowercase and all other bytes to zero.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)

# Chinese and Japanese punctuation.
_CJK_PUNCTUATION = "\N{IDEOGRAPHIC SPACE}、。〈〉《》「」『』【】！（），．：；？"

# Code point range of the ideographs in the Basic Multilingual Plane.
_FIRST_IDEOGRAPH, _LAST_IDEOGRAPH = 0x3400, 0x9FFF

# Odd multipliers, one per independent n-gram hash.
_HASH_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


def find_three_byte_chars(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offset and code point of each three-byte character in valid UTF-8 data."""
    offsets = np.flatnonzero(data & 0xF0 == 0xE0)
    high, middle, low = (data[offsets + i].astype(np.int32) for i in range(3))
    return offsets, (high & 0x0F) << 12 | (middle & 0x3F) << 6 | low & 0x3F


class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch.

    ``data`` holds the concatenated texts, each followed by a newline. Text ``t`` starts at byte
    ``text_starts[t]`` and contains words ``first[t]`` to ``first[t + 1]``. Word ``w`` spans bytes
    ``starts[w]`` to ``ends[w]``. Both ranges are end-exclusive.
    """

    def __init__(self, texts: pa.LargeStringArray, split_ideographs: bool = False):
        empty, newline = (pa.scalar(text, pa.large_string()) for text in ("", "\n"))
        lines = pc.binary_join_element_wise(texts, empty, newline)
        self.data, self.text_starts = concat_bytes(lines)
        self._folded = self.data.translate(_CASE_FOLD_TABLE) + bytes(8)
        self._edges = _edges(np.frombuffer(self._folded, np.uint8), split_ideographs)
        self.starts, self.ends = self._edges[0::2].copy(), self._edges[1::2].copy()
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)

    def spellings(self, word_indices: np.ndarray) -> pa.LargeBinaryArray:
        """Return the lowercased bytes of the words at the given indices."""
        return split_bytes(self._folded, self._edges).take(2 * word_indices)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.first, word_indices, "right") - 1

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and length of each ``size``-word window per text.

        A text with fewer than ``size`` words produces one window, or none if it has no words.
        """
        lengths = np.minimum(self.counts, size)
        window_counts = np.where(lengths > 0, self.counts - lengths + 1, 0)
        return (
            lengths_to_segment_ids(window_counts),
            concat_ranges(self.first[:-1], window_counts),
            np.repeat(lengths, window_counts),
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading it in eight-byte chunks."""
        uint64_view = np.ndarray(
            len(self._folded) - 7, "<u8", self._folded, strides=(1,)
        )

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return mix64(
                uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(ends - starts, 8)]
            )

        hashes = hash_chunks(self.starts, self.ends)
        long_word_indices = np.flatnonzero(self.ends - self.starts > 8)
        starts = self.starts[long_word_indices]
        ends = self.ends[long_word_indices]
        extra_chunks = (ends - starts - 1) // 8
        chunk_indices = concat_ranges(1, extra_chunks)
        chunk_hashes = hash_chunks(
            np.repeat(starts, extra_chunks) + 8 * chunk_indices,
            np.repeat(ends, extra_chunks),
        )
        positional_hashes = mix64(chunk_hashes + chunk_indices.view(np.uint64))
        hashes[long_word_indices] += np.add.reduceat(
            positional_hashes, lengths_to_offsets(extra_chunks)[:-1]
        )
        return hashes


class RollingHashes:
    """Polynomial hashes of word n-grams, each computed in constant time from prefix sums.

    The two values of ``variant`` give independent hashes, for cases where 64 bits are not enough.
    """

    def __init__(self, word_hashes: np.ndarray, variant: int = 0):
        base = _HASH_BASES[variant]
        num_words = len(word_hashes)
        self._sums = np.zeros(num_words + 1, np.uint64)
        np.cumsum(
            word_hashes * np.full(num_words, base, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._unshift = np.full(num_words, pow(base, -1, 2**64), np.uint64).cumprod()

    def at(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the hashes of the n-grams with the given starting word indices and lengths."""
        return (self._sums[starts + lengths] - self._sums[starts]) * self._unshift[
            starts
        ]

    def sliding(self, length: int) -> np.ndarray:
        """Hash every sliding window of ``length`` words, including windows that span texts."""
        differences = self._sums[length:] - self._sums[:-length]
        return differences * self._unshift[: len(differences)]


def _edges(folded: np.ndarray, split_ideographs: bool) -> np.ndarray:
    """Return interleaved word start and end offsets. A word may end where the next one starts."""
    in_word, split_offsets = folded != 0, []
    if split_ideographs:
        offsets, code_points = find_three_byte_chars(folded)
        in_word[
            offsets[np.isin(code_points, [*map(ord, _CJK_PUNCTUATION)]), None]
            + np.arange(3)
        ] = False
        is_ideograph = (code_points >= _FIRST_IDEOGRAPH) & (
            code_points <= _LAST_IDEOGRAPH
        )
        split_offsets = np.repeat(offsets[is_ideograph & in_word[offsets - 1]], 2)
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    return (
        np.insert(boundaries, np.searchsorted(boundaries, split_offsets), split_offsets)
        if len(split_offsets)
        else boundaries
    )
