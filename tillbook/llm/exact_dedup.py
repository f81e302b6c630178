"""Exact deduplication with skew-safe aggregation, using only DataFrame functions.

Texts are duplicates if they match after collapsing each run of ASCII whitespace to a single space.
Text is not trimmed or lowercased, and null is treated as empty. Duplicates are aggregated in three
stages, each of which groups by the full text as well as its digest:

1. per task, through partial aggregation before the first shuffle;
2. per digest and salt, so that no task receives every copy of a very common text;
3. across the per-salt results, of which each text has at most ``SALTS``.

The row with the smallest id is kept, with null ids sorted last. If several rows share that id and
text, exactly one is kept. Empty input produces an empty result.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.frames import (
    salted_join,
    filter_by_decisions,
    explode_decisions,
    compute_salt,
    collect_salts,
)
from tillbook.sources.scratch import materialize

# Matches any run of whitespace other than a single space.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def normalize_text(text_col: str) -> Column:
    """Normalize text for comparison by collapsing whitespace and treating null as empty."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return F.regexp_replace(text, _IRREGULAR_WHITESPACE, " ")


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 text as a binary column."""
    return F.unhex(F.sha2(text, 256))


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each input row.

    Other columns are ignored. The digest is only a partition and join key. Collisions are resolved
    by comparing the full text, so a cheaper hash function is safe to use.
    """
    decisions = explode_decisions(
        _assign_duplicate_groups(docs, id_col, text_col, digest)
    )
    return decisions.select(
        F.col("id").alias(id_col), "keep_id", "group_size", "kept", "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Drop exact duplicates, leaving the remaining rows and their columns unchanged."""
    decisions = _assign_duplicate_groups(docs, id_col, text_col, sha256)
    join_key = F.struct(
        F.col(id_col).alias("id"), sha256(normalize_text(text_col)).alias("digest")
    )
    return filter_by_decisions(
        docs, join_key, decisions.withColumn("key", F.struct("id", "digest"))
    )


def _assign_duplicate_groups(
    docs: DataFrame, id_col: str, text_col: str, digest: Callable[[Column], Column]
) -> DataFrame:
    """Return the row count and duplicate group for each distinct (id, text) pair."""
    rows = docs.select(
        F.col(id_col).alias("id"), normalize_text(text_col).alias("content")
    )
    rows = rows.select(
        "*", digest(F.col("content")).alias("digest"), compute_salt("id")
    )
    groups = materialize(_aggregate_by_text(rows))

    # Without hash collisions, the digest alone identifies a group and the text is not needed.
    if groups.filter(F.col("contested_content").isNotNull()).isEmpty():
        rows = rows.withColumn("content", F.lit(""))
    members = rows.groupBy("digest", "salt", "id", "content").agg(
        F.count("*").alias("repeats")
    )
    # Every row has a group, but an inner join would add a null check that rehashes each text.
    return (
        salted_join(members, groups, ["digest"], "left")
        .filter(F.coalesce(F.col("contested_content") == F.col("content"), F.lit(True)))
        .withColumn("kept", F.col("id").eqNullSafe(F.col("keep_id")))
    )


def _aggregate_by_text(rows: DataFrame) -> DataFrame:
    """Return one row per distinct text, retaining the text only if its digest has a collision."""
    per_salt_groups = rows.groupBy("digest", "salt", "content").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    groups = (
        per_salt_groups.repartition("digest")
        .groupBy("digest", "content")
        .agg(
            F.min("id").alias("keep_id"),
            F.sum("copies").alias("group_size"),
            collect_salts(),
        )
    )
    has_collision = F.count("*").over(Window.partitionBy("digest")) > 1
    flagged = groups.withColumn(
        "contested_content", F.when(has_collision, F.col("content"))
    )
    return flagged.drop("content")
