"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tillbook.operators.key_filter import split_by_bloom_filter

DEFAULT_COPIES = 8
BROADCAST_BYTES = 64 * 1024**2

_BYTES_PER_VALUE = 16
_SALT = "_salt"


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's in-memory size in a broadcast table."""
    base_bytes = F.lit(_BYTES_PER_VALUE).cast("long")
    if isinstance(data_type, StringType | BinaryType):
        return base_bytes + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            base_bytes,
        )
    if isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        total_bytes = F.aggregate(
            value,
            base_bytes,
            lambda acc, item: acc + _estimate_value_bytes(item, element_type),
        )
        return F.coalesce(total_bytes, base_bytes)
    return base_bytes


def fits_broadcast(rows: DataFrame, max_bytes: int | None = None) -> bool:
    """Eagerly check whether ``rows`` fits within ``max_bytes`` (default ``BROADCAST_BYTES``).

    Spark only knows a derived table's size after it has started shuffling the other side of the
    join. When that side is a full stored table, measuring first is worth the small extra job.
    """
    size_bytes = (
        rows.agg(F.sum(_estimate_value_bytes(F.struct("*"), rows.schema))).first()[0]
        or 0
    )
    return size_bytes <= (BROADCAST_BYTES if max_bytes is None else max_bytes)


def broadcast_if_small(rows: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint to ``rows`` if it passes ``fits_broadcast``."""
    return F.broadcast(rows) if fits_broadcast(rows, max_bytes) else rows


def _is_auto_broadcastable(rows: DataFrame) -> bool:
    """Check Spark's size estimate against the session's broadcast threshold. Runs no job."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes))
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    copies: int = DEFAULT_COPIES,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` that has at most one row per key. Null keys never match.

    No broadcast is forced: Spark broadcasts the lookup only if it is under the session's size
    threshold. Otherwise, key skew is mitigated in two ways:

    * The lookup is salted into ``copies`` replicas, and each input partition of ``rows`` joins one
      of them. This also distributes identical rows, and a retried task uses the same replica.
    * The salt forces dedicated shuffles for the join. Adaptive query execution can then split a
      skewed partition into as many tasks as needed, which it does not do when a join shares its
      partitioning with an upstream or downstream aggregation.

    Pass ``copies=1`` for a lookup too large to replicate; adaptive skew handling still applies.
    """
    # Spark's size estimate ignores replication, so it would broadcast every salted copy.
    if copies > 1 and _is_auto_broadcastable(lookup):
        joined = rows.join(lookup, list(keys), how)
    else:
        salted = rows.withColumn(_SALT, F.spark_partition_id() % copies)
        replicated = lookup.withColumn(
            _SALT, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
        )
        joined = salted.join(replicated, [*keys, _SALT], how)
    lookup_columns = [
        name for name in joined.columns if name not in (*rows.columns, _SALT)
    ]
    return joined.select(*rows.columns, *lookup_columns)


def join_sparse(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, copies: int = 1
) -> DataFrame:
    """Run ``join_lookup`` on stored rows with few matches, avoiding a shuffle of non-matching rows.

    The lookup is broadcast if it passes ``fits_broadcast``. Otherwise, only a Bloom filter of its
    keys is broadcast and the candidate rows are joined exactly; ``rows`` is then scanned twice if
    unmatched rows are needed. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if fits_broadcast(lookup):
        return join_lookup(rows, F.broadcast(lookup), keys, how, copies=1)
    candidates, unmatched = split_by_bloom_filter(rows, lookup.select(*keys))
    joined = join_lookup(candidates, lookup, keys, how, copies)
    if how in ("inner", "left_semi"):
        return joined
    if how == "left_anti":
        # Few rows remain per task, so rebalance to avoid writing many small files.
        joined = joined.hint("rebalance")
    return joined.unionByName(unmatched, allowMissingColumns=True)
