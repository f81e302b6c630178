"""Cluster near-duplicates using ProbMinHash signatures, LSH banding and exact verification.

Two texts are linked if the probability Jaccard similarity of their weighted word shingles reaches
the threshold, and a cluster is a connected component of those links. Buckets are never capped or
exploded into all their pairs:

1. Identical texts are deduplicated into one node.
2. Each bucket member is compared with the bucket's leader (its first node). This connects most
   clusters, including very large ones, in linear time.
3. Large buckets mostly come from a passage shared by many texts. Their members are pruned if unique
   shingles carry so much of their weight that they cannot reach the threshold with any other.
4. Buckets that still contain several clusters are split into tiles of bounded size, in which every
   remaining pair is verified exactly.

Null texts are treated as empty, and a text without words matches only identical texts. The row with
the smallest id is kept: null ids sort last, ties are broken by text digest, and exactly one of any
duplicate rows is kept. Empty input produces empty output.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import lengths_to_offsets
from tillbook.llm.components import connected_components, approximate_components
from tillbook.llm.exact_dedup import sha256
from tillbook.llm.frames import (
    BROADCAST_BYTES,
    id_sort_key,
    salted_join,
    broadcast_or_salted_join,
    filter_by_decisions,
    explode_decisions,
    compute_salt,
    collect_salts,
    sanitize_text,
)
from tillbook.llm.probminhash import Shingles, band_hashes
from tillbook.llm.tasks import make_text_udf
from tillbook.llm.verification import (
    LINK_COLUMNS,
    SHARE_COLUMNS,
    Likeness,
    shingle_shares,
    find_tile_links,
    verify_pairs,
)
from tillbook.operators.joins import broadcast_if_small
from tillbook.sources.scratch import materialize

DEFAULT_RULE = Likeness()

# Approximate bytes of text per block; a tile holds two blocks. Each text counts as at least
# ``_LEAST_LOAD`` bytes, which also bounds the number of pairs in a tile.
BLOCK_BYTES = 512 * 1024
_LEAST_LOAD = 2048


def find_near_duplicates(
    docs: DataFrame,
    rule: Likeness = DEFAULT_RULE,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each input row's cluster assignment: id, ``class_id``, ``class_size`` and ``kept``.

    ``class_id`` is the id of the row kept for the cluster. Other input columns are ignored.
    """
    decisions = explode_decisions(
        _assign_clusters(docs, rule, id_col, text_col, block_bytes)
    )
    return decisions.select(F.col("id").alias(id_col), "class_id", "class_size", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    rule: Likeness = DEFAULT_RULE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one document per near-duplicate cluster, with all its columns unchanged."""
    decisions = _assign_clusters(docs, rule, id_col, text_col, BLOCK_BYTES)
    keyed = decisions.withColumn("key", F.struct("id", "digest"))
    return filter_by_decisions(
        docs, F.struct(*_document_key_columns(id_col, text_col)), keyed
    )


def _document_key_columns(id_col: str, text_col: str) -> list[Column]:
    return [F.col(id_col).alias("id"), sha256(sanitize_text(text_col)).alias("digest")]


def _assign_clusters(
    docs: DataFrame, rule: Likeness, id_col: str, text_col: str, block_bytes: int
) -> DataFrame:
    """Return the row count and cluster assignment for each distinct (id, text) pair."""
    rows = docs.select(
        *_document_key_columns(id_col, text_col), sanitize_text(text_col).alias("text")
    )
    rows = rows.select("*", compute_salt("id"))
    nodes = materialize(_build_nodes(rows, rule))
    members = materialize(_bucket_members(nodes))
    candidates = materialize(_filter_candidate_nodes(nodes, members))
    texts = materialize(_fetch_node_texts(candidates.filter("in_bucket"), rows))

    # The intermediate components only skip redundant comparisons, so an approximation is enough.
    links = materialize(_link_to_bucket_leaders(members, texts, rule))
    remaining_members = _prune_bucket_members(
        members.filter(F.col("size") > 2), texts, rule, block_bytes
    )
    block_assignments = _assign_blocks(
        materialize(_with_roots(remaining_members, approximate_components(links))),
        block_bytes,
    )
    roots = connected_components(
        links.union(materialize(_find_links_in_tiles(block_assignments, texts, rule)))
    )

    row_counts = rows.groupBy("digest", "salt", "id").agg(F.count("*").alias("repeats"))
    return broadcast_or_salted_join(
        row_counts, _summarize_clusters(candidates, roots), ["digest"], "left"
    ).select(
        "id",
        "digest",
        "repeats",
        F.coalesce("keeper.id", "id").alias("class_id"),
        F.coalesce("class_size", "repeats").alias("class_size"),
        F.coalesce(F.col("keeper") == id_sort_key("digest"), F.lit(True)).alias("kept"),
    )


def _build_nodes(rows: DataFrame, rule: Likeness) -> DataFrame:
    """Return one row per distinct text, with its node id, LSH buckets and duplicate statistics."""

    def compute_buckets(texts: pa.LargeStringArray) -> dict:
        shingles = Shingles(texts, rule.shingle_words)
        hashes = band_hashes(
            shingles.signatures(rule.bands * rule.band_slots), rule.bands
        )
        has_words = shingles.first[1:] > shingles.first[:-1]
        offsets = lengths_to_offsets(has_words * rule.bands)
        return {
            "buckets": pa.LargeListArray.from_arrays(offsets, hashes[has_words].ravel())
        }

    buckets_udf = make_text_udf(compute_buckets, "buckets array<long>")
    load = F.greatest(F.octet_length("text"), F.lit(_LEAST_LOAD))
    with_buckets = rows.withColumns(
        {"buckets": buckets_udf("text")["buckets"], "load": load}
    )
    nodes = with_buckets.groupBy("digest").agg(
        F.first("buckets").alias("buckets"),
        F.first("load").alias("load"),
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
        collect_salts(),
    )
    return nodes.withColumn("node", F.monotonically_increasing_id())


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of each multi-node bucket, with the bucket's leader as ``other``."""
    members = nodes.select(
        "node", "load", compute_salt("node"), F.explode("buckets").alias("bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("other"),
        F.count("*").alias("size"),
        F.sum("load").alias("bucket_load"),
        collect_salts(),
    )
    return salted_join(members, buckets.filter(F.col("size") > 1), ["bucket"])


def _filter_candidate_nodes(nodes: DataFrame, members: DataFrame) -> DataFrame:
    """Keep nodes with exact duplicates or a shared bucket (``in_bucket``); drop singletons."""
    member_nodes = materialize(
        members.select("node", F.lit(True).alias("in_bucket")).distinct()
    )
    flagged = nodes.join(
        broadcast_if_small(member_nodes, BROADCAST_BYTES), "node", "left"
    )
    return flagged.filter(F.col("in_bucket") | (F.col("copies") > 1))


def _fetch_node_texts(nodes: DataFrame, rows: DataFrame) -> DataFrame:
    """Return each node's text and buckets, fetching the text only from its lowest-id row."""
    join_key = F.struct("id", "digest").alias("key")
    node_lookup = broadcast_if_small(nodes.select(join_key, "node"), BROADCAST_BYTES)
    node_texts = (
        rows.select(join_key, "text").join(node_lookup, "key").select("node", "text")
    )
    return node_texts.dropDuplicates(["node"]).join(
        nodes.select("node", "buckets"), "node"
    )


def _link_to_bucket_leaders(
    members: DataFrame, texts: DataFrame, rule: Likeness
) -> DataFrame:
    pairs = members.filter(F.col("node") != F.col("other")).select(
        "node", "other", "salt"
    )
    pairs = pairs.distinct()
    other_texts = texts.select(
        F.col("node").alias("other"), F.col("text").alias("other_text")
    )
    leaders = pairs.groupBy("other").agg(collect_salts()).join(other_texts, "other")
    with_texts = salted_join(
        pairs.join(texts.drop("buckets"), "node"), leaders, ["other"]
    )
    return with_texts.mapInArrow(
        lambda batches: verify_pairs(batches, rule), LINK_COLUMNS
    )


def _prune_bucket_members(
    members: DataFrame, texts: DataFrame, rule: Likeness, block_bytes: int
) -> DataFrame:
    """Drop large-bucket members that share too little shingle weight with the others to match.

    Similarity is bounded above by the fraction of either text's weight that is in shared shingles.
    """
    is_large = F.col("bucket_load") > block_bytes
    large_bucket_texts = texts.join(
        members.filter(is_large), "node", "left_semi"
    ).select("node", "text")
    weights = large_bucket_texts.mapInArrow(
        lambda batches: shingle_shares(batches, rule), SHARE_COLUMNS
    )
    shingles = weights.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.min("node").alias("node"),
        F.min("share").alias("share"),
    )
    unique_weights = (
        shingles.filter(F.col("holders") == 1)
        .groupBy("node")
        .agg(F.sum("share").alias("own"))
    )
    is_below_threshold = 1 - F.zeroifnull("own") < rule.least_similarity
    candidates = members.join(unique_weights, "node", "left").filter(
        ~(is_large & is_below_threshold)
    )
    return candidates.select("bucket", "salt", "node", "load")


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _assign_blocks(members: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each member of a multi-cluster bucket a block and the partner blocks for its tiles.

    Members of a bucket's largest cluster need no comparison with each other. In large buckets they
    get separate blocks, numbered after the ``open_blocks`` of the other members, and two such
    blocks are never paired in a tile.
    """

    def count_blocks(load: Column) -> Column:
        return F.least(F.ceil(load / block_bytes), "size")

    clusters = members.groupBy("bucket", "root").agg(
        F.sum("load").alias("load"), F.count("*").alias("size"), collect_salts()
    )
    buckets = clusters.groupBy("bucket").agg(
        F.max(F.struct("load", "root")).alias("largest"),
        F.sum("load").alias("load"),
        F.sum("size").alias("size"),
        F.bit_or("salts").alias("salts"),
    )
    largest = F.when(F.col("load") > block_bytes, F.col("largest"))
    largest_load = F.coalesce(largest["load"], F.lit(0))
    layouts = buckets.filter(F.col("largest.load") < F.col("load")).select(
        "bucket",
        "salts",
        largest["root"].alias("largest"),
        count_blocks(F.col("load") - largest_load).alias("open_blocks"),
        count_blocks(largest_load).alias("closed_blocks"),
    )

    in_largest = F.col("root") == F.col("largest")
    node_hash = F.xxhash64("node", "bucket")
    n_open = F.col("open_blocks")
    n_closed = F.col("closed_blocks")
    block = F.when(in_largest, n_open + F.pmod(node_hash, n_closed)).otherwise(
        F.pmod(node_hash, n_open)
    )
    n_partners = F.when(in_largest, n_open).otherwise(n_open + n_closed)
    return salted_join(members, layouts, ["bucket"]).select(
        "bucket",
        "node",
        "root",
        block.alias("block"),
        F.sequence(F.lit(0).cast("long"), n_partners - 1).alias("partners"),
    )


def _find_links_in_tiles(
    block_assignments: DataFrame, texts: DataFrame, rule: Likeness
) -> DataFrame:
    def find_links(tile: pa.Table) -> pa.Table:
        return find_tile_links(tile, rule)

    replicated = block_assignments.join(texts, "node").withColumn(
        "partner", F.explode("partners")
    )
    tiles = replicated.drop("partners").withColumns(
        {
            "low_block": F.least("block", "partner"),
            "high_block": F.greatest("block", "partner"),
        }
    )
    return tiles.groupBy("bucket", "low_block", "high_block").applyInArrow(
        find_links, LINK_COLUMNS
    )


def _summarize_clusters(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``keeper`` and ``class_size`` for each text digest in a multi-row cluster."""
    texts = nodes.select(
        "node", "digest", "id", "copies", F.col("salts").alias("row_salts")
    )
    texts = _with_roots(texts, roots).select("*", compute_salt("node"))
    clusters = texts.groupBy("root").agg(
        F.min(id_sort_key("digest")).alias("keeper"),
        F.sum("copies").alias("class_size"),
        collect_salts(),
    )
    return salted_join(
        texts, clusters.filter(F.col("class_size") > 1), ["root"]
    ).select("digest", "keeper", "class_size", F.col("row_salts").alias("salts"))
