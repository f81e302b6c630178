"""Detect and remove benchmark contamination in training documents.

Benchmark n-grams are hashed into a broadcast index. Documents are scanned without a shuffle, and
every hash match is verified word for word.

Text is tokenised by ``words``. An n-gram is ``window_words`` consecutive words of an item; a
shorter item forms a single n-gram, and an item with no words matches nothing. Document rows are
evaluated independently, so duplicate rows get the same result, and null text has no words.
Duplicate items count once. An item with a null ID still matches words but is omitted from
``item_ids``. An empty benchmark matches nothing.

For a Chinese or Japanese benchmark, pass ``split_ideographs``: only whole lines match without it.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    group_by_segment,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from tillbook.llm.frames import unpack, sanitize_text
from tillbook.llm.tasks import make_text_udf, share
from tillbook.llm.words import RollingHashes, Words
from tillbook.sources.scratch import materialize

WINDOW_WORDS = 13

# A document is contaminated if at least 1 / WORDS_PER_HIT of its words match the benchmark.
WORDS_PER_HIT = 20

# Bytes of benchmark text per broadcast index. The index uses about ten times as much memory.
SHARD_BYTES = 8 * 1024**2

_HIT_FIELDS = "n_words long, hit_words array<int>, item_ids array<string>"


class NgramIndex:
    """Index of distinct benchmark n-grams, with their hashes, words and source items."""

    def __init__(
        self,
        items: list[tuple[str | None, str]],
        window_words: int,
        split_ideographs: bool = False,
    ):
        self.split_ideographs = split_ideographs
        words = Words(
            pa.array([text for _, text in items], pa.large_string()), split_ideographs
        )
        self._item_ids = pa.array([item_id for item_id, _ in items], pa.string())
        self._spellings = words.spellings(np.arange(len(words.starts)))

        item_indices, starts, lengths = words.windows(window_words)
        hashes = RollingHashes(words.hashes()).at(starts, lengths)
        order = np.lexsort((lengths, hashes))
        hashes = hashes[order]
        starts = starts[order]
        lengths = lengths[order]

        # Deduplicate so that shared n-grams, such as instructions, are stored and verified once.
        duplicates = 1 + np.flatnonzero(
            (hashes[1:] == hashes[:-1]) & (lengths[1:] == lengths[:-1])
        )
        duplicates = duplicates[
            self._same_words(
                words, starts[duplicates], starts[duplicates - 1], lengths[duplicates]
            )
        ]
        distinct = np.delete(np.arange(len(hashes)), duplicates)
        self._hashes = hashes[distinct]
        self._first = starts[distinct]
        self._lengths = lengths[distinct]
        self._window_lengths = np.unique(lengths).tolist()
        self._items = item_indices[order]
        self._item_starts = np.append(distinct, len(hashes))

        # Prefilter on the leading hash bits to reject most document n-grams with a single lookup.
        prefix_bits = min(24, len(distinct).bit_length() + 6)
        self._shift = np.uint64(64 - prefix_bits)
        self._occupied = np.zeros(2**prefix_bits, bool)
        self._occupied[self._hashes >> self._shift] = True

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start word index, length and n-gram ID of every match in the texts."""
        rolling_hashes = RollingHashes(words.hashes())
        hash_matches = [np.zeros((2, 0), np.int64)]
        for length in self._window_lengths:
            hashes = rolling_hashes.sliding(length)
            starts = np.flatnonzero(
                self._occupied[(hashes >> self._shift).view(np.int64)]
            )
            starts = starts[starts + length <= words.first[words.text_of(starts) + 1]]
            low = np.searchsorted(self._hashes, hashes[starts], "left")
            match_counts = np.searchsorted(self._hashes, hashes[starts], "right") - low
            candidates = np.stack(
                (np.repeat(starts, match_counts), concat_ranges(low, match_counts))
            )
            hash_matches.append(candidates[:, self._lengths[candidates[1]] == length])
        starts, ngram_ids = np.concatenate(hash_matches, axis=1)
        lengths = self._lengths[ngram_ids]
        verified = self._same_words(words, starts, self._first[ngram_ids], lengths)
        return starts[verified], lengths[verified], ngram_ids[verified]

    def items_with(self, ngram_ids: np.ndarray) -> list[str]:
        """Return the IDs of the items that contain any of the given n-grams."""
        ngram_ids = np.unique(ngram_ids)
        starts = self._item_starts[ngram_ids]
        item_indices = self._items[
            concat_ranges(starts, self._item_starts[ngram_ids + 1] - starts)
        ]
        return self._item_ids.take(np.unique(item_indices)).drop_null().to_pylist()

    def _same_words(
        self,
        words: Words,
        starts: np.ndarray,
        index_starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        query_words = words.spellings(concat_ranges(starts, lengths))
        is_equal = pc.equal(
            query_words, self._spellings.take(concat_ranges(index_starts, lengths))
        )
        return np.logical_and.reduceat(
            is_equal.to_numpy(False), lengths_to_offsets(lengths)[:-1]
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    split_ideographs: bool = False,
) -> DataFrame:
    """Annotate documents with their matches against a ``benchmark`` of ``item_id`` and ``text``.

    Adds the following columns, replacing any with the same name:

    * ``n_words``: the total word count;
    * ``n_hit``: the number of words covered by a matching n-gram;
    * ``hit_words``: the zero-based indices of those words;
    * ``item_ids``: the IDs of items with a matching n-gram, as sorted strings;
    * ``contaminated``: whether at least one word in ``WORDS_PER_HIT`` matches.

    A benchmark larger than ``shard_bytes`` is broadcast in shards, with one pass over the documents
    per shard. Sharding does not affect the result.
    """
    scanned = _scan_documents(
        docs, benchmark, text_col, window_words, shard_bytes, split_ideographs
    )
    return unpack(scanned, F.col("hits"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    window_words: int = WINDOW_WORDS,
    split_ideographs: bool = False,
) -> DataFrame:
    """Return the uncontaminated documents with all their columns unchanged."""
    scanned = _scan_documents(
        docs, benchmark, text_col, window_words, SHARD_BYTES, split_ideographs
    )
    return scanned.filter(~F.col("hits.contaminated")).select("doc.*")


def remove_benchmark_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    window_words: int = WINDOW_WORDS,
    split_ideographs: bool = False,
) -> DataFrame:
    """Return all documents with matching spans removed from the text. Null text stays null."""
    scanned = _scan_documents(
        docs, benchmark, text_col, window_words, SHARD_BYTES, split_ideographs
    )
    has_hits = F.col("hits.n_hit") > 0
    input_text = F.when(has_hits, sanitize_text(f"doc.{text_col}")).otherwise("")
    remove_words = partial(_remove_words, split_ideographs=split_ideographs)
    cleaned_text = make_text_udf(remove_words, "text string")(
        input_text, "hits.hit_words"
    )["text"]
    text = F.when(has_hits, cleaned_text).otherwise(F.col(f"doc.{text_col}"))
    return unpack(scanned, F.struct(text.alias(text_col)))


def _scan_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str,
    window_words: int,
    shard_bytes: int,
    split_ideographs: bool,
) -> DataFrame:
    """Return each input row as a ``doc`` struct, with its matches in a ``hits`` struct."""
    no_hits = F.struct(
        F.array().cast("array<int>").alias("hit_words"),
        F.array().cast("array<string>").alias("item_ids"),
    )
    scanned = docs.select(F.struct("*").alias("doc"), no_hits.alias("hits"))
    for shard_id, items in enumerate(_shard_benchmark(benchmark, shard_bytes)):
        index = share(
            docs.sparkSession, NgramIndex(items, window_words, split_ideographs)
        )
        scanned = _add_hits(
            materialize(scanned) if shard_id else scanned, index, text_col
        )
    n_hit = F.size("hits.hit_words").cast("long")
    contaminated = (n_hit > 0) & (WORDS_PER_HIT * n_hit >= F.col("hits.n_words"))
    hits = (
        F.col("hits").withField("n_hit", n_hit).withField("contaminated", contaminated)
    )
    return scanned.withColumn("hits", hits)


def _shard_benchmark(
    benchmark: DataFrame, shard_bytes: int
) -> Iterator[list[tuple[str | None, str]]]:
    """Yield one or more shards of up to ``shard_bytes``. A larger item gets its own shard."""
    items = benchmark.select(F.col("item_id").cast("string"), sanitize_text("text"))
    shard, size = [], 0
    for item_id, text in items.toLocalIterator():
        item_bytes = len(text.encode()) + len(item_id or "") + 1
        if shard and size + item_bytes > shard_bytes:
            yield shard
            shard, size = [], 0
        shard.append((item_id, text))
        size += item_bytes
    yield shard


def _add_hits(scanned: DataFrame, index: Broadcast, text_col: str) -> DataFrame:
    find_hits_udf = make_text_udf(
        lambda texts: _find_hits(index.value, texts), _HIT_FIELDS
    )
    merged_cols = [
        F.sort_array(F.array_union(f"hits.{name}", f"found.{name}")).alias(name)
        for name in ("hit_words", "item_ids")
    ]
    hits_df = scanned.withColumn(
        "found", find_hits_udf(sanitize_text(f"doc.{text_col}"))
    )
    return hits_df.select("doc", F.struct("found.n_words", *merged_cols).alias("hits"))


def _find_hits(index: NgramIndex, texts: pa.LargeStringArray) -> dict:
    words = Words(texts, index.split_ideographs)
    starts, lengths, ngram_ids = index.occurrences(words)
    hit_indices = np.unique(concat_ranges(starts, lengths))
    text_ids = words.text_of(hit_indices)
    order = np.argsort(starts)
    bounds = pairwise(np.searchsorted(starts[order], words.first))
    return {
        "n_words": words.counts,
        "hit_words": group_by_segment(
            hit_indices - words.first[text_ids], text_ids, len(texts)
        ),
        "item_ids": [
            index.items_with(ngram_ids[order[a:b]]) if b > a else [] for a, b in bounds
        ],
    }


def _remove_words(
    texts: pa.LargeStringArray, hit_words: pa.ListArray, split_ideographs: bool
) -> dict:
    """Remove the given words from each text, including separators between consecutive ones."""
    words = Words(texts, split_ideographs)
    text_ids = lengths_to_segment_ids(hit_words.value_lengths().to_numpy())
    hit_indices = words.first[text_ids] + hit_words.flatten().to_numpy()
    starts = words.starts[hit_indices]
    ends = words.ends[hit_indices]
    adjacent = np.flatnonzero((np.diff(hit_indices) == 1) & (np.diff(text_ids) == 0))
    ends[adjacent] = starts[adjacent + 1]
    data = np.frombuffer(words.data, np.uint8)
    keep_mask = np.ones(len(data), bool)
    keep_mask[concat_ranges(starts, ends - starts)] = False
    bounds = pairwise(words.text_starts)
    return {
        "text": [
            data[a : b - 1][keep_mask[a : b - 1]].tobytes().decode() for a, b in bounds
        ]
    }
