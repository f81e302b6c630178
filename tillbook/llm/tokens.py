"""Batch encoding of texts to token ids using a ``tokenizers`` vocabulary file."""

import os
import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from tillbook.llm.arrays import (
    split_bytes,
    concat_bytes,
    lengths_to_offsets,
    iter_slices_by_size,
)

_SEPARATORS = set(b" \n")
_LETTERS = set(string.ascii_letters.encode())

# Possible leading bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = {*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3}

_LINE_PIECES = 200
_MEMORY_BYTES = 48 * 1024**2


class Encoder:
    """Caching batch encoder equivalent to ``tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer always starts a new token at the last space or newline before a word, and
    at punctuation after a letter. Texts are split at those points and each distinct piece is encoded
    once and cached, which is many times faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._word_starts, self._punctuation = _find_safe_split_bytes(tokenizer)
        # A byte-level vocabulary represents each byte as one character.
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._pieces = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self._word_starts:
            return self._encode_whole(texts)
        data, text_starts = concat_bytes(texts)
        is_boundary = self._begins_word(data, text_starts)
        is_boundary[1:-1] |= (
            _byte_membership_mask(data, _LETTERS)[:-1]
            & _byte_membership_mask(data, self._punctuation)[1:]
        )
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = split_bytes(data, boundaries).dictionary_encode()
        ids = self._recall_or_encode(pieces.dictionary).take(pieces.indices)
        token_offsets = ids.offsets.to_numpy()[np.searchsorted(boundaries, text_starts)]
        return ids.flatten().to_numpy(), np.diff(token_offsets)

    def _recall_or_encode(self, pieces: pa.LargeBinaryArray) -> pa.LargeListArray:
        cache_idx = pc.index_in(pieces, self._pieces).fill_null(-1).to_numpy().copy()
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._pieces) + np.arange(len(misses))
        ids = pa.concat_arrays([self._ids, self._encode_each(pieces.take(misses))])
        # Frequent pieces are seen early, so a full cache stops growing instead of evicting.
        if ids.nbytes + self._pieces.nbytes < _MEMORY_BYTES:
            self._pieces, self._ids = (
                pa.concat_arrays([self._pieces, pieces.take(misses)]),
                ids,
            )
        return ids.take(cache_idx)

    def _encode_each(self, pieces: pa.LargeBinaryArray) -> pa.LargeListArray:
        """Concatenate pieces at safe boundaries, encode them, then split the ids by byte offset."""
        data, starts = concat_bytes(pieces)
        can_concat = self._begins_word(data, starts)[starts]
        can_concat[::_LINE_PIECES] = False
        ids, _ = self._encode_whole(
            split_bytes(data, starts[~can_concat]).cast(pa.large_string())
        )
        offsets = np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), starts)
        return pa.LargeListArray.from_arrays(offsets, ids)

    def _encode_whole(
        self, texts: pa.LargeStringArray
    ) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.zeros(0, np.uint32)]
        for row_slice in iter_slices_by_size(pc.binary_length(texts).to_numpy()):
            batch = texts[row_slice].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids += (np.array(encoding.ids, np.uint32) for encoding in encodings)
        return np.concatenate(ids), np.array(
            [len(token_ids) for token_ids in ids[1:]], np.int64
        )

    def _begins_word(self, data: bytes, text_starts: np.ndarray) -> np.ndarray:
        """Return a mask of the separator bytes that directly precede a word in the same text."""
        mask = np.zeros(len(data) + 1, bool)
        mask[:-2] = (
            _byte_membership_mask(data, _SEPARATORS)[:-1]
            & _byte_membership_mask(data, self._word_starts)[1:]
        )
        mask[text_starts - 1] = False
        return mask


def _find_safe_split_bytes(tokenizer: Tokenizer) -> tuple[set[int], set[int]]:
    """Return the word-start and punctuation bytes that are safe split points for this tokenizer."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        tokenizer.normalizer is not None
        or not isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        or not pre_tokenizer.use_regex
        or pre_tokenizer.add_prefix_space
        or any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        or not all(re.fullmatch("[!-~]+", token.content) for token in added_tokens)
    ):
        return set(), set()
    added_bytes = [token.content.encode() for token in added_tokens]
    word_starts = (
        set(range(256)) - _WHITESPACE_LEAD_BYTES - {token[0] for token in added_bytes}
    )
    punctuation = set(string.punctuation.encode()) - set(b"".join(added_bytes))
    return word_starts, punctuation


def _byte_membership_mask(data: bytes, members: set[int]) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(byte in members for byte in range(256))), bool
    )
