"""Distributed connected components for graphs of any size, without collecting to the driver."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode

from loadloom.llm.spreading import salted_join
from loadloom.sources.scratch import Store

EDGES_PER_TASK = 1 << 20


def connected_components(
    edges: DataFrame, store: Store, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given a two-column integer edge list, map each ``node`` to its ``root``, the smallest id in its component.

    Root nodes are omitted from the result. Each task first contracts its own edges in bounded chunks. The
    large-star and small-star steps of Kiveris et al., "Connected components in MapReduce and beyond" (2014),
    then merge components across partitions until every component is a star.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
            if sum(chunk.shape[1] for chunk in buffer) >= edges_per_task:
                yield _contract_local_edges(np.concatenate(buffer, axis=1))
                buffer = []
        if buffer:
            yield _contract_local_edges(np.concatenate(buffer, axis=1))

    edges = store(edges.toDF("node", "root"))
    while True:
        coalesced_df = edges.coalesce(max(math.ceil(edges.count() / edges_per_task), 1))
        edges = store(
            coalesced_df.mapInArrow(contract_partition, "node bigint, root bigint")
        )
        if _is_star_forest(edges):
            return edges
        edges = store(_small_star(store(_large_star(edges))))


def with_root(nodes: DataFrame, components: DataFrame, output_col: str) -> DataFrame:
    """Add the root of each ``node`` as ``output_col``. An isolated node is its own root."""
    return (
        nodes.join(components, "node", "left")
        .withColumn(output_col, coalesce("root", "node"))
        .drop("root")
    )


def _contract_local_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, node_indices = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = node_indices.reshape(edges.shape)
    while endpoints.shape[1]:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes != nodes[roots]
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every non-root node appears in exactly one edge."""
    endpoints_df = edges.select(posexplode(array("node", "root")).alias("side", "end"))
    degrees_df = endpoints_df.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("edges")
    )
    return degrees_df.filter("side = 0 AND edges > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    min_neighbours_df = edges.groupBy(col("node").alias("root")).agg(
        F.min(edges.root).alias("smallest")
    )
    joined_df = salted_join(edges, min_neighbours_df, "root", ["node"], "left")
    return joined_df.select(
        "node", coalesce("smallest", "root").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = salted_join(
        edges,
        edges.groupBy("node").agg(F.min("root").alias("smallest")),
        "node",
        ["root"],
    )
    return joined_df.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()
