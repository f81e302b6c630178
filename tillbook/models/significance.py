"""Per-store permutation test for the statistical significance of sales lift.

Each store's pairs (week totals joined to feature rows) are indexed and split into fixed-size
blocks. For each random subset, a block uses seeded draws to compute its own sample count, then
samples that many pairs. Every pair can be sampled, subsets are exactly uniform at any size, and
no single task has to hold all of a large store's data.
"""

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.factors import count_pairs
from tillbook.operators.joins import join_lookup
from tillbook.operators.ranking import with_rows_before
from tillbook.operators.weeks import STORE, STORE_WEEK

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_PAIRS = 512

# Maximum number of blocks whose sums a task holds in memory at once.
_SLICE_BLOCKS = 1000

# Deviations from the overall mean within a tenth of a cent of each other are treated as ties.
_TIE_TOLERANCE_CENTS = 0.1

_STORE_COLUMNS = ["store", "pair_count", "high_count", "distance"]
_DRAWN_COLUMNS = (
    "store bigint, pair_count bigint, high_count bigint, distance double,"
    " as_far bigint, sums array<double>"
)


def lift_significance(
    weeks: DataFrame,
    features: DataFrame,
    factor: str,
    num_draws: int = 2500,
    block_pairs: int = BLOCK_PAIRS,
) -> DataFrame:
    """Estimate a two-sided ``p_value`` for each store's lift from ``num_draws`` random subsets.

    Each subset is the same size as the store's set of high-factor pairs. The p-value is the
    fraction whose mean is at least as far from the overall mean as the observed one. Sampling is
    seeded, so results are reproducible.
    """
    blocks = _build_blocks(weeks, features, factor, block_pairs)
    partial_sums = blocks.sortWithinPartitions(
        "block", "pair_count", "high_count"
    ).mapInArrow(
        lambda batches: _sample_subset_sums(batches, num_draws, block_pairs),
        _DRAWN_COLUMNS,
    )
    subsets = (
        partial_sums.select(
            *_STORE_COLUMNS, "as_far", F.posexplode_outer("sums").alias("draw", "sum")
        )
        .groupBy(*_STORE_COLUMNS, "draw")
        .agg(F.sum("as_far").alias("as_far"), F.sum("sum").alias("sum"))
    )
    extreme_count = F.sum("as_far") + F.count_if(F.abs("sum") >= F.col("distance"))
    return (
        subsets.groupBy(*_STORE_COLUMNS)
        .agg((extreme_count / num_draws).alias("p_value"))
        .drop("distance")
    )


def _build_blocks(
    weeks: DataFrame, features: DataFrame, factor: str, block_size: int
) -> DataFrame:
    """Build blocks of ``deviations`` from the store mean, with the test threshold ``distance``."""
    cents, pairs, high_pairs, offset = map(
        F.col, ("cents", "pairs", "high", "rows_before")
    )
    totals = (
        weeks.filter(cents.isNotNull())
        .join(count_pairs(features, [factor]), list(STORE_WEEK))
        .groupBy("store", "cents")
        .agg(F.sum(pairs).alias("pairs"), F.sum(f"{factor}_high").alias("high"))
    )
    totals = with_rows_before(totals, "store", [cents], pairs)
    mean = F.sum(cents * pairs) / F.sum(pairs)
    high_deviation = F.sum(cents * high_pairs) - F.sum(high_pairs) * mean
    store_stats = totals.groupBy("store").agg(
        F.sum(pairs).alias("pair_count"),
        F.sum(high_pairs).alias("high_count"),
        mean.alias("mean"),
        (F.abs(high_deviation) - F.sum(high_pairs) * _TIE_TOLERANCE_CENTS).alias(
            "distance"
        ),
    )
    testable_stores = store_stats.filter(
        F.col("high_count").between(1, F.col("pair_count") - 1)
    )

    # A total shared by many pairs may span multiple blocks.
    block_ids = F.sequence(
        F.floor(offset / block_size), F.floor((offset + pairs - 1) / block_size)
    )
    block_start = F.col("block") * block_size
    overlap = F.least(offset + pairs, block_start + block_size) - F.greatest(
        offset, block_start
    )
    deviations = F.array_repeat(cents - F.col("mean"), overlap.cast("int"))
    return (
        join_lookup(totals, testable_stores, STORE)
        .withColumn("block", F.explode(block_ids))
        .groupBy(*_STORE_COLUMNS, "block")
        .agg(F.sort_array(F.flatten(F.collect_list(deviations))).alias("deviations"))
    )


def _sample_subset_sums(
    batches: Iterator[pa.RecordBatch], num_draws: int, block_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's partial subset sums. Blocks of the same shape share one matrix product.

    For a single-block store the sums are final, so only ``as_far``, the count of subsets at least
    as extreme as the observed one, is emitted.
    """
    cache_key, permutations = None, None
    for batch in _slice_batches(batches):
        shapes = np.column_stack(
            [batch[name] for name in ("block", "pair_count", "high_count")]
        )
        boundaries = 1 + np.flatnonzero(np.diff(shapes, axis=0).any(axis=1))
        for start, stop in pairwise([0, *boundaries, len(batch)]):
            rows, (block_id, pair_count, high_count) = (
                batch[start:stop],
                shapes[start].tolist(),
            )
            deviations = rows["deviations"].flatten().to_numpy().reshape(len(rows), -1)
            if cache_key != (block_id, deviations.shape[1]):
                cache_key = (block_id, deviations.shape[1])
                indices = np.tile(np.arange(deviations.shape[1]), (num_draws, 1))
                permutations = np.random.default_rng(cache_key).permuted(
                    indices, axis=1
                )
            mask = (
                permutations
                < sample_block_counts(
                    block_id, pair_count, high_count, block_size, num_draws
                )[:, None]
            )
            sums = deviations @ mask.T.astype(float)
            extreme_counts = np.zeros(len(rows), np.int64)
            if pair_count <= block_size:
                extreme_counts = (
                    np.abs(sums) >= rows["distance"].to_numpy()[:, None]
                ).sum(axis=1)
                sums = sums[:, :0]
            offsets = np.arange(len(rows) + 1) * sums.shape[1]
            sums_array = pa.ListArray.from_arrays(offsets, sums.ravel())
            store_stats = rows.select(_STORE_COLUMNS)
            yield store_stats.append_column(
                "as_far", pa.array(extreme_counts)
            ).append_column("sums", sums_array)


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(offset, _SLICE_BLOCKS)
            for offset in range(0, len(batch), _SLICE_BLOCKS)
        )


def sample_block_counts(
    block_id: int, pair_count: int, high_count: int, block_size: int, num_draws: int
) -> np.ndarray:
    """Return the block's sample count for each draw of ``high_count`` out of ``pair_count`` pairs.

    The block range is bisected until only the target block remains. Each split is seeded by its
    range, so all blocks of a store see the same splits and their counts sum to ``high_count``.
    """
    start = 0
    end = -(-pair_count // block_size)
    counts = np.full(num_draws, high_count)
    while end - start > 1:
        mid = (start + end) // 2
        rng = np.random.default_rng([start, end, pair_count])
        left_size = (mid - start) * block_size
        right_size = min(end * block_size, pair_count) - mid * block_size
        left_counts = _sample_hypergeometric(rng, left_size, right_size, counts)
        if block_id < mid:
            end, counts = mid, left_counts
        else:
            start, counts = mid, counts - left_counts
    return counts


def _sample_hypergeometric(
    rng: np.random.Generator, left_size: int, right_size: int, sample_sizes: np.ndarray
) -> np.ndarray:
    """Sample two groups without replacement and return the counts drawn from the left group.

    Each iteration selects the remaining items with probability 0.5 and accepts the whole selection
    if it fits in the remaining sample size. Unlike NumPy's sampler, this has no population limit.
    """
    left_counts = np.zeros_like(sample_sizes)
    while sample_sizes.any():
        left_selected = rng.binomial(left_size, 0.5, len(sample_sizes))
        right_selected = rng.binomial(right_size, 0.5, len(sample_sizes))
        fits = left_selected + right_selected <= sample_sizes
        left_counts = left_counts + fits * left_selected
        sample_sizes = sample_sizes - fits * (left_selected + right_selected)
        left_size = np.where(fits, left_size - left_selected, left_selected)
        right_size = np.where(fits, right_size - right_selected, right_selected)
    return left_counts
