"""DataFrame helpers shared by several operators. All of them run entirely in the JVM."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import broadcast_if_small, fits_broadcast
from tillbook.sources.scratch import materialize

BROADCAST_BYTES = 16 * 1024**2

# A set of salts is stored as a bitmask in a 64-bit long.
SALTS = 64

_REPEAT_BLOCK = 4096


def sanitize_text(column: str) -> Column:
    """Cast a column to string, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any column of the same name."""
    return _unpack_struct(rows, None, struct)


def unpack(packed: DataFrame, struct: Column) -> DataFrame:
    """Like ``with_struct_fields``, for rows whose original columns are nested in ``doc``."""
    return _unpack_struct(packed, "doc", struct)


def resolve_id_type(rows: DataFrame, schema_template: str) -> str:
    """Replace ``{id}`` in a DDL schema template with the data type of the ``id`` column."""
    return schema_template.format(id=rows.schema["id"].dataType.simpleString())


def id_sort_key(*tie_breakers: str) -> Column:
    """Build a struct that sorts by ``id``, nulls last, and then by ``tie_breakers``."""
    return F.struct(F.col("id").isNull().alias("unnumbered"), "id", *tie_breakers)


def compute_salt(*columns: str | Column) -> Column:
    """Hash the columns into a ``salt`` column that is deterministic across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(SALTS)).cast("int").alias("salt")


def collect_salts() -> Column:
    """Aggregate a group's ``salt`` values into the bitmask column ``salts``."""
    return F.expr("bit_or(shiftleft(1L, salt))").alias("salts")


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows with a ``salt`` column to a lookup with each key's ``collect_salts`` bitmask.

    Each lookup row is replicated only for the salts in its bitmask. This spreads a hot key over
    ``SALTS`` tasks, which adaptive query execution can split further, while a rare key costs no
    more than in a plain join.
    """
    all_salts = F.sequence(F.lit(0), F.lit(SALTS - 1))
    used_salts = F.filter(all_salts, lambda salt: F.getbit("salts", salt) == 1)
    salted_lookup = lookup.withColumn("salt", F.explode(used_salts)).drop("salts")
    return rows.join(salted_lookup, [*keys, "salt"], how)


def broadcast_or_salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast a small lookup to avoid an expensive shuffle; otherwise use ``salted_join``."""
    lookup = materialize(lookup)
    if fits_broadcast(lookup, BROADCAST_BYTES):
        return rows.join(F.broadcast(lookup.drop("salts")), list(keys), how)
    return salted_join(rows, lookup, keys, how)


def join_annotations(
    docs: DataFrame, key: Column, annotations: DataFrame
) -> tuple[DataFrame, str]:
    """Left join documents to ``annotations``, which must have a ``key`` column.

    Returns the documents with an added struct column (null if unmatched) and that column's name.
    """
    struct_col = _make_temp_column_name()
    key_col = _make_temp_column_name()
    packed = annotations.select(F.struct("*").alias(struct_col))
    keyed = docs.withColumn(key_col, key)
    return (
        keyed.join(packed, F.col(key_col) == F.col(struct_col)["key"], "left").drop(
            key_col
        ),
        struct_col,
    )


def filter_by_decisions(
    docs: DataFrame, key: Column, decisions: DataFrame
) -> DataFrame:
    """Filter documents by their keep/drop decisions, preserving all columns.

    ``decisions`` has one row per ``key``, with a ``kept`` flag and the key's row count in
    ``repeats``. Rows that share a kept key are deduplicated to exactly one. The documents are
    shuffled only if the decisions that remove rows are too large to broadcast.
    """
    affected = decisions.filter(~F.col("kept") | (F.col("repeats") > 1))
    affected = materialize(affected.select("key", "kept"))
    annotated, decision_col = join_annotations(
        docs, key, broadcast_if_small(affected, BROADCAST_BYTES)
    )
    unaffected = annotated.filter(F.col(decision_col).isNull()).drop(decision_col)
    if affected.filter("kept").isEmpty():
        return unaffected
    row_struct = F.struct("*").dropFields(decision_col)
    duplicates = annotated.filter(F.col(decision_col)["kept"]).select(
        decision_col, row_struct.alias("row")
    )
    deduplicated = duplicates.groupBy(decision_col).agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return unaffected.union(deduplicated.select("row.*"))


def explode_decisions(decisions: DataFrame) -> DataFrame:
    """Explode each decision into ``repeats`` rows, of which only the first can be ``kept``."""
    last_index = F.col("repeats") - 1
    starts = F.sequence(
        F.lit(0).cast("long"), last_index, F.lit(_REPEAT_BLOCK).cast("long")
    )
    indices = F.sequence(
        "repeat", F.least(F.col("repeat") + _REPEAT_BLOCK - 1, last_index)
    )
    rows = decisions.withColumn("repeat", F.explode(starts)).withColumn(
        "repeat", F.explode(indices)
    )
    return rows.withColumn("kept", F.col("kept") & (F.col("repeat") == 0)).drop(
        "repeat", "repeats"
    )


def sample_texts(rows: DataFrame, column: str, count: int) -> DataFrame:
    """Sample up to ``count`` distinct texts by hash from the whole table, as column ``text``."""
    stride = max(1, rows.count() // (2 * count))
    texts = rows.select(sanitize_text(column).alias("text"))
    sampled = texts.filter(F.pmod(F.xxhash64("text"), F.lit(stride)) == 0).distinct()
    return sampled.orderBy(F.xxhash64("text")).limit(count)


def _unpack_struct(
    rows: DataFrame, packed_col: str | None, struct: Column
) -> DataFrame:
    temp_col = _make_temp_column_name()
    rows = rows.withColumn(temp_col, struct)
    rows = rows.select(f"{packed_col}.*", temp_col) if packed_col else rows
    fields = rows.schema[temp_col].dataType.names
    return rows.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def _make_temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"
