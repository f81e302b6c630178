"""Character language models with interpolated Kneser-Ney smoothing.

Text is encoded as 16-bit symbols: letters are lowercased and each run of non-letters becomes one
space. An n-gram is packed into a long with its last symbol in the low bits, so Spark can derive its
context and suffix by shifting and masking. Spark estimates the models from corpus-wide counts. Each
model is then stored as sorted hash arrays, with a size limit set by the caller.
"""

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.arrays import concat_bytes, mix64, lengths_to_offsets
from tillbook.session import create_small_df
from tillbook.sources.scratch import materialize

ORDER = 4

_SYMBOL_BITS = 16
_START, _SPACE = 1, ord(" ")
_SURROGATES = range(0xD800, 0xE000)
_DISCOUNT_RANGE = (0.5, 0.9)


def build_symbol_table() -> np.ndarray:
    """Map each code point to a symbol. Letters beyond 16 bits hash into the surrogate range."""
    table = np.full(sys.maxunicode + 1, _SPACE, np.uint16)
    for code_point in range(len(table)):
        if unicodedata.category(chr(code_point))[0] in "LM":
            lower = ord(chr(code_point).lower()[0])
            table[code_point] = (
                lower
                if lower < 2**_SYMBOL_BITS
                else _SURROGATES[lower % len(_SURROGATES)]
            )
    return table


def extract_ngrams(
    texts: pa.LargeStringArray, symbol_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each symbol of each text, and the n-gram count per text.

    Each text is padded with start markers and a trailing space, so it has at least one n-gram.
    """
    prefix, suffix, separator = (
        pa.scalar(" " * n, pa.large_string()) for n in (ORDER - 1, 1, 0)
    )
    padded = pc.binary_join_element_wise(prefix, texts, suffix, separator)
    code_points = np.frombuffer(
        concat_bytes(padded)[0].decode().encode("utf-32-le"), "<u4"
    )
    symbols = symbol_table.take(code_points)
    starts = lengths_to_offsets(pc.utf8_length(padded).to_numpy())[:-1]
    symbols[starts[:, None] + np.arange(ORDER - 1)] = _START
    is_space = symbols == _SPACE
    symbols = symbols[np.append(True, ~(is_space[1:] & is_space[:-1]))]

    reversed_symbols = symbols[::-1].astype("<u2")
    ngrams = np.ndarray(
        len(symbols) - ORDER + 1, "<i8", reversed_symbols, strides=(2,)
    )[::-1]
    is_start = symbols == _START
    offsets = np.append(np.flatnonzero(is_start)[:: ORDER - 1], len(symbols))
    return ngrams[~is_start[ORDER - 1 :]], np.diff(offsets) - (ORDER - 1)


class NgramTable:
    """A lookup table from packed n-grams to values, stored as two arrays sorted by n-gram hash."""

    def __init__(self, ngrams: np.ndarray, values: np.ndarray, default: float):
        hashes = mix64(ngrams)
        sort_indices = np.argsort(hashes)
        # A trailing sentinel entry holds the default for missing keys.
        self._hashes = np.append(hashes[sort_indices], np.uint64(2**64 - 1))
        self._values = np.append(values[sort_indices], default).astype(np.float32)

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the value for each hash, or the default if it is missing."""
        indices = np.searchsorted(self._hashes, hashes)
        return self._values[np.where(self._hashes[indices] == hashes, indices, -1)]


class CharacterModel:
    """``P(symbol | context) = shares[n-gram] + rests[context] * P(symbol | shorter context)``.

    ``shares`` holds discounted probabilities: an n-gram's discounted count over its context total.
    ``rests`` holds backoff weights: the probability mass not assigned to stored n-grams, so the
    probabilities sum to one even after pruning.
    """

    def __init__(self, orders: np.ndarray, ngrams: np.ndarray, probs: np.ndarray):
        self.shares, self.rests = [], []
        for order in range(1, ORDER + 1):
            order_ngrams = ngrams[orders == order].view(np.uint64)
            order_probs = probs[orders == order]
            contexts, context_indices = np.unique(
                order_ngrams >> np.uint64(_SYMBOL_BITS), return_inverse=True
            )
            self.shares.append(NgramTable(order_ngrams, order_probs, 0))
            self.rests.append(
                NgramTable(contexts, 1 - np.bincount(context_indices, order_probs), 1)
            )


def compute_surprisals(
    models: Sequence[CharacterModel], ngrams: np.ndarray
) -> np.ndarray:
    """Return the surprisal, in bits, of each n-gram's last symbol under each model."""
    probs = np.full((len(models), len(ngrams)), 2.0**-_SYMBOL_BITS)
    for order in range(ORDER):
        suffixes = ngrams.view(np.uint64) & np.uint64(
            2 ** (_SYMBOL_BITS * (order + 1)) - 1
        )
        ngram_hashes, ngram_indices = np.unique(mix64(suffixes), return_inverse=True)
        context_hashes, context_indices = np.unique(
            mix64(suffixes >> np.uint64(_SYMBOL_BITS)), return_inverse=True
        )
        for model_probs, model in zip(probs, models, strict=True):
            model_probs *= model.rests[order].get(context_hashes)[context_indices]
            model_probs += model.shares[order].get(ngram_hashes)[ngram_indices]
    return -np.log2(probs)


def estimate_models(counts: DataFrame, max_ngrams: int) -> dict[str, CharacterModel]:
    """Estimate one model per ``model`` name, given one ``count`` row per ``model`` and ``gram``.

    Totals and discounts are computed before pruning. The models store at most ``max_ngrams`` in
    total, keeping the most frequent of each order. Pruned n-grams back off to shorter contexts.
    """
    ngrams = materialize(
        _with_continuation_counts(counts).withColumn("level", _count_bucket())
    )
    histograms = defaultdict(dict)
    for model, order, bucket, size in (
        ngrams.groupBy("model", "order", "level").count().collect()
    ):
        histograms[model, order][bucket] = size
    budget = max_ngrams // max(1, len(histograms))
    model_params = create_small_df(
        counts.sparkSession,
        [
            (*key, _estimate_discount(hist), _find_pruning_threshold(hist, budget))
            for key, hist in histograms.items()
        ],
        "model string, order int, discount double, least_level long",
    )

    # A context has at most one n-gram per symbol, which bounds the window partition size.
    context_window = Window.partitionBy(
        "model", "order", F.shiftrightunsigned("gram", _SYMBOL_BITS)
    )
    retained = (
        ngrams.withColumn("total", F.sum("count").over(context_window))
        .join(F.broadcast(model_params), ["model", "order"])
        .filter(F.col("level") >= F.col("least_level"))
        .withColumn("share", (F.col("count") - F.col("discount")) / F.col("total"))
        .select("model", "order", "gram", "share")
        .toArrow()
    )
    models = {}
    for name in sorted({model for model, _ in histograms}):
        model_ngrams = retained.filter(pc.field("model") == name).sort_by("gram")
        models[name] = CharacterModel(
            *(column.to_numpy() for column in model_ngrams.columns[1:])
        )
    return models


def _with_continuation_counts(counts: DataFrame) -> DataFrame:
    """Add lower-order n-grams with their continuation counts (distinct preceding symbols)."""
    highest_order = counts.select("model", F.lit(ORDER).alias("order"), "gram", "count")
    extensions = F.array(
        *(
            F.struct(
                F.lit(order).alias("order"),
                _ngram_suffix(order).alias("suffix"),
                _ngram_suffix(order + 1).alias("extension"),
            )
            for order in range(1, ORDER)
        )
    )
    lower_orders = (
        counts.select("model", F.inline(extensions))
        .groupBy("model", "order", F.col("suffix").alias("gram"))
        .agg(F.count_distinct("extension").alias("count"))
    )
    return highest_order.union(lower_orders)


def _ngram_suffix(order: int) -> Column:
    shift_bits = _SYMBOL_BITS * (ORDER - order)
    return F.shiftrightunsigned(F.shiftleft("gram", shift_bits), shift_bits)


def _count_bucket() -> Column:
    """Bucket ``count`` on a log scale, four buckets per doubling: 1 maps to 0 and 2 maps to 4."""
    return F.floor(4 * F.log2("count") + 1e-9)


def _estimate_discount(histogram: dict[int, int]) -> float:
    """Estimate Ney's discount from n-grams seen once and twice, clipping degenerate values."""
    singletons = histogram.get(0, 0)
    doubletons = histogram.get(4, 0)
    return float(
        np.clip(singletons / max(1, singletons + 2 * doubletons), *_DISCOUNT_RANGE)
    )


def _find_pruning_threshold(histogram: dict[int, int], budget: int) -> int:
    """Return the lowest count bucket such that all n-grams at or above it fit in ``budget``."""
    for bucket in sorted(histogram, reverse=True):
        budget -= histogram[bucket]
        if budget < 0:
            return bucket + 1
    return 0
