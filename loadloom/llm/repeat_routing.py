"""Co-locate all occurrences of each repeated window in one shard of bounded size, regardless of corpus size.

Identical windows have identical anchors, so a window whose anchor occurs once is unique and is filtered out; this
step shuffles only hashes. Every other anchor is assigned a *home tile*, derived from one of the texts containing it.
Documents are then split into *segments* of consecutive windows with the same home tile, and identical segments are
deduplicated into one *piece*. The pieces of a home tile contain each of its windows in every context in which it
occurs, so they can be searched independently.

A passage or near-duplicate cluster covering a third of the corpus would skew its home tile with distinct pieces.
Those segments are routed a second time, with every window as its own anchor and with smaller tiles. This strips the
context that made them distinct, leaving only runs of windows from a single tile, which are bounded in number.

A hash collision can add a segment or merge two home tiles, but cannot cause a missed or false match.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    first,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    transform,
    unhex,
    xxhash64,
)

from loadloom.llm.expressions import quotient, text_or_empty
from loadloom.llm.kernels.anchors import AnchorConfig, extract_segments, list_anchors
from loadloom.llm.kernels.ragged import to_ragged_bytes, batch_slices, run_start_mask
from loadloom.llm.spreading import salted_join
from loadloom.operators.grid import repartition_by_columns
from loadloom.session import shuffle_partitions
from loadloom.sources.scratch import Store, materialize, temporary_tables

SHARD_BYTES = 1 << 20
BLOCKS_PER_BAND = 1 << 16

_ANCHORS_SCHEMA = "block bigint, anchor bigint, home bigint, repeated boolean"
_SEGMENTS_SCHEMA = "doc_id bigint, content_key bigint, copies bigint, start bigint, content binary, home bigint"
_BLOCK_BYTES = 4 << 20
_CROWDED_BLOCK_BYTES = 1 << 18
_SKEWED_TILE_SIZE = 128
_DOC_KEYS = ["doc_id", "content_key"]

SearchFn = Callable[[pa.Table], dict[str, pa.Array]]


class RoutedResults(NamedTuple):
    """Search results per ``piece`` (``findings``) and each piece's ``start`` offsets in documents (``places``)."""

    findings: DataFrame
    places: DataFrame

    def in_documents(self, column: str) -> DataFrame:
        """Join a ``findings`` column to every occurrence of its piece, making offsets relative to the document.

        ``column`` must be an array of structs with a ``start`` field.
        """
        joined = salted_join(
            self.places, self.findings.select("piece", column), "piece", _DOC_KEYS
        )
        shifted = transform(
            column, lambda match: match.withField("start", match.start + col("start"))
        )
        return joined.select(*_DOC_KEYS, "copies", shifted.alias(column))


def content_key() -> Column:
    """Return the text hash that, together with ``doc_id``, identifies a document in ``places``.

    Duplicate rows share a key and are counted in ``copies``.
    """
    return xxhash64(text_or_empty())


def search_repeats(
    docs: DataFrame,
    anchor_config: AnchorConfig,
    search_fn: SearchFn,
    columns: str,
    shard_bytes: int = SHARD_BYTES,
) -> RoutedResults:
    """Group pieces into shards of about ``shard_bytes`` and apply ``search_fn`` to each shard.

    ``search_fn`` receives each piece's ``content``, its number of ``copies`` in the corpus, and the ``first_doc``
    and ``last_doc`` containing it. It must return the columns declared in the DDL string ``columns``, with one
    value per piece.
    """
    texts = docs.select(
        col("doc_id").cast("long"),
        content_key().alias("content_key"),
        lit(1).cast("long").alias("copies"),
        lit(0).cast("long").alias("start"),
        text_or_empty().cast("binary").alias("content"),
    )
    with temporary_tables(docs.sparkSession) as store:
        segments = _rebalance_skewed_tiles(
            _route_segments(texts, anchor_config, _BLOCK_BYTES, store),
            anchor_config,
            shard_bytes,
            store,
        )
        piece_aggs = (
            F.sum("copies").alias("copies"),
            F.min("doc_id").alias("first_doc"),
            F.max("doc_id").alias("last_doc"),
        )
        pieces = segments.groupBy("home", "piece", "content").agg(*piece_aggs)
        partitioned = repartition_by_columns(pieces, "home").sortWithinPartitions(
            "home", "piece"
        )

        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in _shards(batches, shard_bytes):
                yield pa.record_batch(
                    {"piece": shard["piece"].combine_chunks(), **search_fn(shard)}
                )

        results = materialize(
            partitioned.mapInArrow(search_shards, f"piece binary, {columns}")
        )
        return RoutedResults(
            results,
            materialize(segments.select(*_DOC_KEYS, "copies", "start", "piece")),
        )


def _route_segments(
    texts: DataFrame, anchor_config: AnchorConfig, block_bytes: int, store: Store
) -> DataFrame:
    """Split ``texts`` into segments, each assigned to a home tile.

    The texts are shuffled once, into blocks that each emit a given anchor at most once.
    """
    total_bytes = texts.agg(F.sum(octet_length("content") + 1)).first()[0] or 0
    num_blocks = max(
        math.ceil(total_bytes / block_bytes), 2 * shuffle_partitions(texts.sparkSession)
    )
    block_id = pmod(xxhash64(*_DOC_KEYS, "start"), lit(num_blocks))
    origin = struct(*_DOC_KEYS, "start")
    partitioned = texts.select(
        block_id.alias("block"), origin.alias("origin"), "content", "copies"
    ).repartition("block")
    # Grouping by content would store the texts in two hash tables. Aggregating it needs only the sort that forms the blocks.
    dedup_aggs = first("content").alias("content"), F.sum("copies").alias("copies")
    deduplicated = partitioned.groupBy("block", "origin").agg(*dedup_aggs)
    blocks = deduplicated.select("block", "origin.*", "content", "copies").groupBy(
        "block"
    )

    anchors = blocks.applyInArrow(
        lambda block: list_anchors(block, anchor_config), _ANCHORS_SCHEMA
    )
    home_tiles = (
        _resolve_home_tiles(anchors)
        if num_blocks <= BLOCKS_PER_BAND
        else _resolve_home_tiles_by_band(store(anchors))
    )
    cogrouped = blocks.cogroup(home_tiles.groupBy("block"))
    segments = cogrouped.applyInArrow(
        lambda block, block_anchors: extract_segments(
            block, block_anchors, anchor_config
        ),
        _SEGMENTS_SCHEMA,
    )
    return store(
        segments.withColumns(
            {"piece": unhex(sha2("content", 256)), "size": octet_length("content")}
        )
    )


def _resolve_home_tiles(anchors: DataFrame) -> DataFrame:
    """Keep the anchors that occur more than once and set ``home`` to the global minimum for each anchor."""
    anchor_window = Window.partitionBy("anchor")
    is_repeated = col("repeated") | (count("*").over(anchor_window) > 1)
    resolved = anchors.withColumns(
        {"home": F.min("home").over(anchor_window), "repeated": is_repeated}
    )
    return resolved.filter("repeated").drop("repeated")


def _resolve_home_tiles_by_band(anchors: DataFrame) -> DataFrame:
    """Like :func:`_resolve_home_tiles`, but pre-aggregate to one row per anchor and band of blocks.

    Used when an anchor could appear in too many blocks for a single task.
    """
    banded = anchors.withColumn("band", quotient(col("block"), BLOCKS_PER_BAND))
    is_repeated = bool_or("repeated") | (count("*") > 1)
    band_anchors = banded.groupBy("anchor", "band").agg(
        F.min("home").alias("home"), is_repeated.alias("repeated")
    )
    return (
        banded.drop("home", "repeated")
        .join(_resolve_home_tiles(band_anchors), ["anchor", "band"])
        .drop("band")
    )


def _rebalance_skewed_tiles(
    segments: DataFrame, anchor_config: AnchorConfig, shard_bytes: int, store: Store
) -> DataFrame:
    tile_sizes = (
        segments.select("home", "piece", "size")
        .distinct()
        .groupBy("home")
        .agg(F.sum("size").alias("load"))
    )
    skewed_tiles = store(tile_sizes.filter(col("load") > shard_bytes))
    if skewed_tiles.isEmpty():
        return segments
    flagged = store(salted_join(segments, skewed_tiles, "home", _DOC_KEYS, "left"))
    per_window_config = anchor_config._replace(
        choices=1, tile=min(_SKEWED_TILE_SIZE, anchor_config.window)
    )
    rerouted = _route_segments(
        flagged.filter("load IS NOT NULL"),
        per_window_config,
        _CROWDED_BLOCK_BYTES,
        store,
    )
    return flagged.filter("load IS NULL").drop("load").unionByName(rerouted)


def _shards(batches: Iterator[pa.RecordBatch], shard_bytes: int) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``home`` into tables of about ``shard_bytes`` without splitting a home tile."""
    pending_batches = []
    for batch in batches:
        pieces = pa.Table.from_batches([*pending_batches, batch])
        tile_offsets = np.append(
            np.flatnonzero(run_start_mask(pieces["home"].to_numpy())), len(pieces)
        )
        *complete_slices, last_slice = batch_slices(
            np.diff(to_ragged_bytes(pieces["content"]).bounds[tile_offsets]),
            shard_bytes,
        )
        yield from (
            pieces[tile_offsets[tile_slice.start] : tile_offsets[tile_slice.stop]]
            for tile_slice in complete_slices
        )
        pending_batches = pieces[tile_offsets[last_slice.start] :].to_batches()
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)
