"""Find near duplicates that match each other but not the leader of any bucket they share.

Such pairs are rare: a bucket usually spans multiple groups only because its texts share boilerplate. A shingle count
filter prunes those texts in linear time with no false negatives. The remaining texts are compared in tiles of bounded
size. The largest group is never compared with itself, and only edges that connect two groups are returned.
"""

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_set,
    count,
    explode,
    lit,
    size,
    struct,
)

from loadloom.llm.components import connected_components, with_root
from loadloom.llm.kernels.alignment import find_spanning_edges
from loadloom.llm.kernels.ragged import Ragged, lengths_to_offsets
from loadloom.llm.spreading import salted_join
from loadloom.sources.scratch import Store


def find_remaining_edges(
    members: DataFrame,
    components: DataFrame,
    candidates: DataFrame,
    threshold: float,
    chunk_shingles: int,
    store: Store,
) -> DataFrame:
    """Return enough edges to merge all ``components`` that are connected by similar nodes sharing a bucket.

    ``members`` has the ``bucket`` and ``leader`` of each non-leader ``node``. ``candidates`` has the sketch and
    shingles of each node.
    """
    grouped = store(with_root(members, components, "group"))
    mixed_buckets = (
        grouped.groupBy("bucket")
        .agg((F.min("group") < F.max("group")).alias("mixed"))
        .filter("mixed")
    )
    leaders = collect_set("leader").alias("leaders")
    unresolved_nodes = (
        salted_join(grouped, mixed_buckets, "bucket", ["node"])
        .groupBy("node", "group")
        .agg(leaders)
    )
    remaining_candidates = store(
        _prune_candidates(store(unresolved_nodes.join(candidates, "node")), threshold)
    )
    if remaining_candidates.isEmpty():
        return components.filter(lit(False))

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        shingle_lists = tile["shingles"].combine_chunks()
        chunk_ids = tile["chunk"].to_numpy()
        shingles = Ragged(
            shingle_lists.flatten().to_numpy(),
            lengths_to_offsets(shingle_lists.value_lengths().to_numpy()),
        )
        sketches = (
            tile["sketch"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
        )
        chunk_masks = (
            chunk_ids == tile["low"].to_numpy(),
            chunk_ids == tile["high"].to_numpy(),
        )
        edges = find_spanning_edges(
            shingles, sketches, tile["group"].to_numpy(), *chunk_masks, threshold
        )
        endpoints = tile["node"].to_numpy()[
            np.fromiter(chain.from_iterable(edges), np.int64)
        ]
        return pa.table({"node": endpoints[::2], "other": endpoints[1::2]})

    regions = connected_components(
        remaining_candidates.select("node", explode("leaders")), store
    )
    node_sizes = store(
        with_root(
            remaining_candidates.select(
                "node", "group", size("shingles").alias("size")
            ),
            regions,
            "region",
        )
    )
    tiles = (
        _assign_tiles(node_sizes, chunk_shingles)
        .join(remaining_candidates.drop("leaders"), "node")
        .groupBy("region", "low", "high")
    )
    return store(tiles.applyInArrow(find_tile_edges, "node bigint, other bigint"))


def _prune_candidates(candidates: DataFrame, threshold: float) -> DataFrame:
    """Keep the candidates whose group shares enough shingles with other groups to possibly reach ``threshold``."""
    group_shingles = candidates.select(
        "group", explode("shingles").alias("shingle")
    ).distinct()
    groups_per_shingle = group_shingles.groupBy("shingle").agg(
        F.min("group").alias("group"), count("*").alias("holders")
    )
    exclusive_decrements = groups_per_shingle.filter("holders = 1").select(
        "group", lit(-1)
    )
    count_deltas = group_shingles.select("group", lit(1).alias("one")).union(
        exclusive_decrements
    )
    shared_counts = count_deltas.groupBy("group").agg(F.sum("one").alias("shared"))
    min_unmatched = size(array_distinct("shingles")) - col("shared")
    with_counts = salted_join(candidates, shared_counts, "group", ["node"])
    return with_counts.filter(
        min_unmatched <= ceil((1 - threshold) * size("shingles"))
    ).drop("shared")


def _assign_tiles(node_sizes: DataFrame, chunk_shingles: int) -> DataFrame:
    """Hash-partition each region of connected buckets into chunks and replicate each node to its chunk's tiles.

    A tile is a (``low``, ``high``) pair of chunks. The first ``minor`` chunks hold the texts outside the largest
    group, and every tile includes at least one of those chunks.
    """
    group_sizes = node_sizes.groupBy("region", "group").agg(F.sum("size").alias("size"))
    num_minor_chunks = ceil((F.sum("size") - F.max("size")) / chunk_shingles)
    regions = group_sizes.groupBy("region").agg(
        F.max(struct("size", "group"))["group"].alias("largest"),
        num_minor_chunks.alias("minor"),
        (num_minor_chunks + ceil(F.max("size") / chunk_shingles)).alias("chunks"),
    )
    chunk_pairs = salted_join(
        node_sizes, regions.filter("minor > 0"), "region", ["node"]
    ).selectExpr(
        "region",
        "node",
        "if(`group` = largest, minor + pmod(xxhash64(node), chunks - minor), pmod(xxhash64(node), minor)) AS chunk",
        "explode(sequence(0L, if(`group` = largest, minor, chunks) - 1)) AS other",
    )
    return chunk_pairs.selectExpr(
        "region",
        "node",
        "chunk",
        "least(chunk, other) AS low",
        "greatest(chunk, other) AS high",
    )
