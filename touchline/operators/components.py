"""Distributed connected components for graphs of any size and shape.

Each iteration runs the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The iteration count grows only logarithmically with the longest chain.
Minima use partial aggregation, so no task collects all neighbours of a high-degree node. Before each
iteration, edges are range-partitioned and contracted within each partition, which saves most
iterations when neighbours tend to have nearby keys.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.errors import NotConvergedError
from touchline.functions.columns import aliased_exprs
from touchline.plans.lineage import materialize

EDGES_PER_BLOCK = 2_000_000


def find_connected_components(
    edges_df: DataFrame, max_iterations: int = 200, block_size: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Map each non-root node (`high`) to its root (`low`), the smallest node in its component.

    `edges_df` must have the bigint columns `high` and `low`, with `high` greater than `low`.
    """
    for _ in range(max_iterations):
        partitioned_df = (
            edges_df.select("high", "low").distinct().repartitionByRange("high", "low")
        )
        edges_df = materialize(_contract_within_partitions(partitioned_df, block_size))
        if _is_star_forest(edges_df):
            return edges_df
        edges_df = _small_star(materialize(_large_star(edges_df)))
    raise NotConvergedError(
        f"The components did not settle within {max_iterations} passes."
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    return (
        endpoints_df.groupBy("node")
        .agg(*aliased_exprs(open="bool_or(points_down) AND count(*) > 1"))
        .where("open")
        .isEmpty()
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with that node's minimum neighbour, if it has a smaller one."""
    joined_df = edges_df.join(
        _find_min_neighbours(edges_df).toDF("low", "lowest"), "low", "left"
    )
    return joined_df.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined_df = edges_df.join(_find_min_neighbours(edges_df), "high")
    return joined_df.selectExpr("IF(low = lowest, high, low) AS high", "lowest AS low")


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    """Return the minimum neighbour of each `high` node.

    Materialized because Spark splits a skewed join partition only if both sides come directly from a shuffle.
    """
    return materialize(edges_df.groupBy("high").agg(*aliased_exprs(lowest="min(low)")))


def _contract_within_partitions(edges_df: DataFrame, block_size: int) -> DataFrame:
    """Replace each block of a partition's edges with a star forest that has the same components.

    The helpers are nested so that they are serialized by value; executors don't need this package installed.
    """

    def contract_block(block: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [
                batch.column(col_index).to_numpy()
                for col_index in (0, 1)
                for batch in block
            ]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        src, dst = node_indices.reshape(2, -1)
        parent = np.arange(len(nodes))
        while (unmerged := src != dst).any():
            src, dst = src[unmerged], dst[unmerged]
            np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
            while ((grandparent := parent[parent]) != parent).any():
                parent = grandparent
            src, dst = parent[src], parent[dst]
        roots = nodes[parent]
        return pa.record_batch(
            {"high": nodes[roots != nodes], "low": roots[roots != nodes]}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block, edge_count = [], 0
        for batch in batches:
            block.append(batch)
            edge_count += batch.num_rows
            if edge_count >= block_size:
                yield contract_block(block)
                block, edge_count = [], 0
        if block:
            yield contract_block(block)

    return edges_df.mapInArrow(contract_partition, "high bigint, low bigint")
