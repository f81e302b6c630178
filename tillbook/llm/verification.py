"""Task-level exact verification of near-duplicate candidates, as pairs or LSH bucket tiles."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    iter_slices_by_size,
)
from tillbook.llm.probminhash import Shingles
from tillbook.llm.tasks import iter_text_slices

LINK_COLUMNS = "node long, other long"
SHARE_COLUMNS = "node long, shingle long, share double"

# Floating-point error can put a sum just below a threshold that it should meet exactly.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Likeness:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair is a candidate if its signatures match in any of ``bands`` bands of ``band_slots`` slots.
    With the defaults, the false negative rate at the threshold is three in a million.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 5

    @property
    def least_similarity(self) -> float:
        """The effective threshold, allowing for floating-point error."""
        return self.threshold - _ROUNDING_TOLERANCE


def verify_pairs(
    batches: Iterator[pa.RecordBatch], rule: Likeness
) -> Iterator[pa.RecordBatch]:
    """Yield the ``(node, other)`` pairs whose ``text`` and ``other_text`` are near duplicates."""
    for batch in batches:
        sizes = sum(
            pc.binary_length(batch[name]).to_numpy() for name in ("text", "other_text")
        )
        for pairs in (batch[row_slice] for row_slice in iter_slices_by_size(sizes)):
            texts = pa.concat_arrays(
                [pairs["text"], pairs["other_text"]]
            ).dictionary_encode()
            shingles = Shingles(
                texts.dictionary.cast(pa.large_string()), rule.shingle_words
            )
            similarities = map(
                shingles.similarity, *texts.indices.to_numpy().reshape(2, -1)
            )
            is_match = np.fromiter(similarities, float) >= rule.least_similarity
            yield pairs.select(["node", "other"]).filter(is_match)


def shingle_shares(
    batches: Iterator[pa.RecordBatch], rule: Likeness
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct shingles of each node's text with their normalized weights."""
    for batch, texts in iter_text_slices(batches):
        shingles = Shingles(texts, rule.shingle_words)
        nodes = batch["node"].take(shingles.owner)
        hashes = shingles.hashes.view(np.int64)
        yield pa.record_batch(
            {"node": nodes, "shingle": hashes, "share": shingles.shares()}
        )


def find_tile_links(tile: pa.Table, rule: Likeness) -> pa.Table:
    """Return enough edges to connect all near duplicates in a tile, at most one per row.

    A pair is skipped only if it cannot affect the result: it is already connected, another tile
    covers it, or an upper bound on its similarity is below the threshold.
    """
    texts = tile["text"].cast(pa.large_string()).combine_chunks()
    shingles = Shingles(texts, rule.shingle_words)
    threshold = rule.least_similarity
    overlap = _ShingleOverlap(shingles)
    nodes, blocks, roots = (
        tile[name].to_numpy().copy() for name in ("node", "block", "root")
    )
    buckets = pc.list_flatten(tile["buckets"]).to_numpy().reshape(len(nodes), -1)
    prior_buckets = buckets[:, : buckets[0].tolist().index(tile["bucket"][0].as_py())]
    is_diagonal = tile["low_block"][0] == tile["high_block"][0]

    edges = []
    candidates = np.flatnonzero(overlap.shared_mass >= threshold)
    for i, text_id in enumerate(candidates):
        others = candidates[i + 1 :]
        others = others[is_diagonal | (blocks[others] != blocks[text_id])]
        others = others[roots[others] != roots[text_id]]
        others = others[(prior_buckets[others] != prior_buckets[text_id]).all(axis=1)]
        for other in (
            others[overlap.upper_bounds(text_id, others) >= threshold]
            if len(others)
            else ()
        ):
            if (
                roots[other] != roots[text_id]
                and shingles.similarity(text_id, other) >= threshold
            ):
                roots[roots == roots[other]] = roots[text_id]
                edges.append((nodes[text_id], nodes[other]))
    node, other = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"node": node, "other": other})


class _ShingleOverlap:
    """Normalized weights of the shingles that occur in at least two texts."""

    def __init__(self, shingles: Shingles):
        n_texts = len(shingles.first) - 1
        _, shingle_ids, doc_freq = np.unique(
            shingles.hashes, return_inverse=True, return_counts=True
        )
        is_shared = doc_freq[shingle_ids] > 1
        text_ids = shingles.owner[is_shared]
        self._numbers = shingle_ids[is_shared]
        self._shares = shingles.shares()[is_shared]
        self._lengths = np.bincount(text_ids, minlength=n_texts)
        self._first = lengths_to_offsets(self._lengths)
        self._marked = np.zeros(len(doc_freq))
        self.shared_mass = np.bincount(text_ids, self._shares, n_texts)

    def upper_bounds(self, text_id: int, others: np.ndarray) -> np.ndarray:
        """Bound the similarity to each of ``others`` by treating all shared shingles as one.

        Merging shingles can only increase the similarity; with equal weights the bound is exact.
        """
        query_rows = slice(self._first[text_id], self._first[text_id + 1])
        other_rows = concat_ranges(self._first[others], self._lengths[others])
        self._marked[self._numbers[query_rows]] = self._shares[query_rows]
        query_weights = self._marked[self._numbers[other_rows]]
        self._marked[self._numbers[query_rows]] = 0
        segment_ids = lengths_to_segment_ids(self._lengths[others])
        x = np.bincount(segment_ids, query_weights, len(others))
        y = np.bincount(
            segment_ids, self._shares[other_rows] * (query_weights > 0), len(others)
        )
        return x * y / np.maximum(x + y - x * y, _ROUNDING_TOLERANCE)
