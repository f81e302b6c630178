"""Connected components over a distributed edge list.

Each edge points from a node to a smaller one and is partitioned by the larger node. In each
iteration, every partition replaces its edges with stars rooted at the smallest reachable nodes. It
also sends one edge per star, as a probe, to the root's partition, which responds if that root has a
parent of its own. Paths therefore shorten from both ends, while the root of a very large star
receives only one probe per partition. Each iteration takes one shuffle and is materialised to the
shared directory.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.sources.scratch import materialize

_STAR_SCHEMA = "node long, root long, probe boolean, changed boolean"


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must have two long columns. Edges may be duplicated, point in either direction or be
    self-loops. Root nodes have no output row of their own.
    """
    stars = _merge_within_partitions(edges)
    while True:
        partition_key = F.when(F.col("probe"), F.col("root")).otherwise(F.col("node"))
        stars = materialize(
            stars.repartition(partition_key).mapInArrow(
                _merge_partition_edges, _STAR_SCHEMA
            )
        )
        if stars.filter("changed").isEmpty():
            return stars.filter(~F.col("probe")).select("node", "root")


def approximate_components(edges: DataFrame) -> DataFrame:
    """Approximate ``connected_components`` in one pass; a component may have several roots.

    Nodes with the same root are always connected, and most nodes of a dense component share a root.
    """
    return (
        _merge_within_partitions(edges).groupBy("node").agg(F.min("root").alias("root"))
    )


def _merge_within_partitions(edges: DataFrame) -> DataFrame:
    """Merge edges without a shuffle, leaving each node at most one parent per partition."""
    src, dst = edges.columns
    directed_edges = edges.select(F.greatest(src, dst), F.least(src, dst), F.lit(False))
    return directed_edges.toDF("node", "root", "probe").mapInArrow(
        _merge_partition_edges, _STAR_SCHEMA
    )


def _merge_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with stars and probes; set ``changed`` if any parent changed."""
    if not (batches := list(batches)):
        return
    edges = pa.concat_batches(batches)
    nodes, node_indices = np.unique(
        np.stack((edges["node"], edges["root"])), return_inverse=True
    )
    child, parent = node_indices.reshape(2, -1)
    root = _find_component_roots(len(nodes), child, parent)
    is_local = ~edges["probe"].to_numpy(False)
    parent_changed = root[child] != parent

    # Drop probes that find no new root: the sending partition still holds the original edge.
    members = np.union1d(child[is_local | parent_changed], parent)
    members = members[root[members] != members]
    probes = members[np.unique(root[members], return_index=True)[1]]
    output_indices = np.append(members, probes)
    yield pa.record_batch(
        {
            "node": nodes[output_indices],
            "root": nodes[root[output_indices]],
            "probe": np.arange(len(output_indices)) >= len(members),
            "changed": np.full(len(output_indices), parent_changed.any()),
        }
    )


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, given the edges ``src`` to ``dst``."""
    root = np.arange(num_nodes)
    while (roots_differ := root[src] != root[dst]).any():
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
    return root
