"""Find groups of long repeated byte strings using suffix arrays, and remove all their occurrences."""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    inline,
    make_valid_utf8,
    sequence,
    struct,
)

from loadloom.llm.kernels.anchors import AnchorConfig
from loadloom.llm.kernels.interval_tree import find_maximal_repeats
from loadloom.llm.kernels.ragged import to_list_array, to_ragged_bytes
from loadloom.llm.repeat_routing import SHARD_BYTES, RoutedResults, search_repeats
from loadloom.llm.span_removal import remove_spans

_RESULT_SCHEMA = (
    "spans array<struct<start: bigint, length: bigint, tree: bigint, leaf: bigint>>, "
    "groups array<struct<repeat_id: bigint, length: bigint, tree: bigint, first_leaf: bigint, last_leaf: bigint>>"
)
_TILE_BYTES = 1 << 17


class RepeatIndex(NamedTuple):
    """The maximal repeats of a corpus, stored as interval trees so the size stays linear even for nested repeats.

    A repeat is maximal only within the segments routed to its suffix array. If it extends into a segment routed
    to another shard, because additional documents share only that part, it appears as overlapping groups.
    """

    routed: RoutedResults

    def groups(self) -> DataFrame:
        """Return each ``repeat_id`` with its ``length`` in bytes and its leaf interval within a ``tree``."""
        return self.routed.findings.select(inline("groups"))

    def occurrences(self) -> DataFrame:
        """Return all occurrences: ``doc_id``, ``copies`` (duplicate row count), ``start``, ``length``, ``repeat_id``."""
        group_leaves = self.groups().withColumn(
            "leaf", explode(sequence("first_leaf", "last_leaf"))
        )
        leaves = self.routed.findings.select("piece", inline("spans")).drop("length")
        occurrence_list = collect_list(struct("start", "length", "repeat_id")).alias(
            "found"
        )
        occurrences_per_piece = (
            leaves.join(group_leaves, ["tree", "leaf"])
            .groupBy("piece")
            .agg(occurrence_list)
        )
        return (
            RoutedResults(occurrences_per_piece, self.routed.places)
            .in_documents("found")
            .select("doc_id", "copies", inline("found"))
        )


def build_repeat_index(
    docs: DataFrame, shortest: int = 400, shard_bytes: int = SHARD_BYTES
) -> RepeatIndex:
    """Index repeats of at least ``shortest`` UTF-8 bytes, both within and across documents."""

    def search_shard(shard: pa.Table) -> dict[str, pa.Array]:
        leaves, repeats = find_maximal_repeats(
            to_ragged_bytes(shard["content"]), shard["copies"].to_numpy() > 1, shortest
        )
        spans = {
            "start": leaves.start,
            "length": leaves.length,
            "tree": leaves.tree,
            "leaf": leaves.leaf,
        }
        groups = {
            "repeat_id": repeats.repeat_id,
            "length": repeats.length,
            "tree": leaves.tree[repeats.first],
            "first_leaf": leaves.leaf[repeats.first],
            "last_leaf": leaves.leaf[repeats.last],
        }
        return {
            "spans": to_list_array(leaves.row, len(shard), **spans),
            "groups": to_list_array(leaves.row[repeats.first], len(shard), **groups),
        }

    anchor_config = AnchorConfig(
        by_words=False, window=shortest, choices=shortest // 3 + 1, tile=_TILE_BYTES
    )
    return RepeatIndex(
        search_repeats(docs, anchor_config, search_shard, _RESULT_SCHEMA, shard_bytes)
    )


def remove_repeats(
    docs: DataFrame, shortest: int = 400, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Add ``kept_bytes``: the text with every repeated substring of at least ``shortest`` bytes removed.

    All occurrences are removed, including overlapping ones and those in duplicate rows. Repeats are detected
    on the original input. ``removed_spans`` and ``n_removed`` are measured in bytes. A removal may split a
    multi-byte character; in ``kept_text`` its remaining bytes become the Unicode replacement character. NULL
    text keeps no bytes, ids do not affect the result, and empty input returns an empty DataFrame.
    """
    spans = build_repeat_index(docs, shortest, shard_bytes).routed.in_documents("spans")
    deduplicated_docs = remove_spans(docs, spans, by_words=False)
    return deduplicated_docs.withColumn(
        "kept_text", make_valid_utf8(col("kept_bytes").cast("string"))
    )
