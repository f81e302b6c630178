"""Bloom filter that identifies, without a shuffle, rows that cannot match a large set of keys.

The filter uses about three bytes per key and is stored as a table of blocks: a key's hash selects
one block, and one bit in each of that block's words.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.sources.scratch import materialize

# At this load, the false positive rate is about 0.1%.
KEYS_PER_BLOCK = 32

# About 60 MB to broadcast. Beyond 19 million keys the blocks saturate and false positives increase.
MAX_BLOCKS = 600_000

_HASH = "_hash"
_BLOCK = "_block"
_PLACES = "_places"
_WORDS = tuple(f"_word{i}" for i in range(8))
_PLACE_BITS = 6


def _key_bit_mask(word_col: str) -> Column:
    """Return the bit mask for a row's key in one word of its block."""
    bit_index = F.shiftright(_PLACES, _WORDS.index(word_col) * _PLACE_BITS).bitwiseAND(
        2**_PLACE_BITS - 1
    )
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index.cast("int"))


def _is_hash_compatible(rows: DataFrame, keys: DataFrame) -> bool:
    """Check that equal keys have equal hashes. Type mismatches and collations can break this."""
    same_types = rows.select(keys.columns).dtypes == keys.dtypes
    return same_types and not any("collate" in dtype for _, dtype in keys.dtypes)


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``keys`` and definite non-matches.

    Each output re-evaluates ``rows``, so the input must be deterministic.
    """
    if not _is_hash_compatible(rows, keys):
        return rows, rows.limit(0)
    block_count = min(keys.count() // KEYS_PER_BLOCK + 1, MAX_BLOCKS)
    key_hash = F.xxhash64(*keys.columns).alias(_HASH)
    index_cols = {_BLOCK: F.pmod(_HASH, F.lit(block_count)), _PLACES: F.xxhash64(_HASH)}
    # Repartition first: hashes are much cheaper to shuffle than sparse, partially aggregated blocks.
    blocks = materialize(
        keys.select(key_hash)
        .repartition(index_cols[_BLOCK])
        .withColumns(index_cols)
        .groupBy(_BLOCK)
        .agg(
            *[F.bit_or(_key_bit_mask(word_col)).alias(word_col) for word_col in _WORDS]
        )
    )
    bit_checks = (
        F.col(word_col).bitwiseAND(_key_bit_mask(word_col)) != 0 for word_col in _WORDS
    )
    may_match = reduce(operator.and_, bit_checks).eqNullSafe(True)
    probed = (
        rows.select("*", key_hash)
        .withColumns(index_cols)
        .join(F.broadcast(blocks), _BLOCK, "left")
    )
    return tuple(
        probed.filter(condition).select(rows.columns)
        for condition in (may_match, ~may_match)
    )
