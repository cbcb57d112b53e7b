"""Deduplicate passages across documents using sharded Aho-Corasick automata.

A single automaton over the repeated passages of a large corpus would not fit on one machine, and scanning every
document with every shard would be quadratic. Instead, documents pass through :mod:`~loadloom.llm.repeat_routing`,
which routes each text segment to the only automaton that could match it.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline

from loadloom.llm.kernels.anchors import AnchorConfig
from loadloom.llm.kernels.hashing import SpanHasher
from loadloom.llm.kernels.phrase_automaton import (
    min_per_group,
    find_occurrences,
    find_recurring_passages,
)
from loadloom.llm.kernels.ragged import to_list_array, to_ragged_bytes
from loadloom.llm.kernels.words import split_on_whitespace
from loadloom.llm.repeat_routing import SHARD_BYTES, search_repeats
from loadloom.llm.span_removal import remove_spans

_OCCURRENCES_SCHEMA = "spans array<struct<start: bigint, length: bigint, passage_id: bigint, first_doc: bigint>>"
_TILE_WORDS = 1 << 14


def find_repeated_passages(
    docs: DataFrame, window: int = 50, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return every occurrence of a passage of at least ``window`` words shared by documents with different ids.

    Each row has ``doc_id``, ``start`` and ``length`` in words, ``passage_id``, and ``first_doc``, the smallest id
    containing the passage. A passage ends where its set of occurrences changes, so adjacent passages overlap.
    """
    return _find_passage_occurrences(docs, window, shard_bytes).select(
        "doc_id", inline("spans")
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Add ``kept_text``, the text without any run of ``window`` words that also occurs under a smaller ``doc_id``.

    ``removed_spans`` and ``n_removed`` are measured in words, which are split on ASCII whitespace and compared
    without normalization. Whitespace in the remaining text is preserved. Matching uses the original input.

    Repeats within a document or among rows with the same id are kept. A document with a NULL id is left unchanged
    and causes no removals elsewhere. NULL text gives an empty ``kept_text``, and empty input gives an empty result.
    """
    duplicate_spans = F.filter("spans", lambda span: span.first_doc < col("doc_id"))
    deduplicated = remove_spans(
        docs,
        _find_passage_occurrences(docs, window, shard_bytes).withColumn(
            "spans", duplicate_spans
        ),
        by_words=True,
    )
    return deduplicated.withColumn("kept_text", col("kept_bytes").cast("string"))


def _find_passage_occurrences(
    docs: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    def search_shard(shard: pa.Table) -> dict[str, pa.Array]:
        words = split_on_whitespace(to_ragged_bytes(shard["content"]))
        int64_limits = np.iinfo(np.int64)
        hasher = SpanHasher()
        first_doc = shard["first_doc"].fill_null(int64_limits.max).to_numpy()
        last_doc = shard["last_doc"].fill_null(int64_limits.min).to_numpy()
        word_ids, _ = words.numbered()
        starts, ends = find_recurring_passages(word_ids, first_doc, last_doc, window)
        row_indices, match_starts, passage_indices = find_occurrences(
            word_ids.cut(starts, ends), word_ids
        )
        passage_fields = {
            "length": ends - starts,
            "passage_id": hasher.spans(
                hasher.spans(words.data, words.starts, words.ends), starts, ends
            ).view(np.int64),
            "first_doc": min_per_group(passage_indices, first_doc[row_indices]),
        }
        occurrence_fields = {
            name: values[passage_indices] for name, values in passage_fields.items()
        }
        return {
            "spans": to_list_array(
                row_indices, len(shard), start=match_starts, **occurrence_fields
            )
        }

    anchor_config = AnchorConfig(
        by_words=True, window=window, choices=window // 2 + 1, tile=_TILE_WORDS
    )
    return search_repeats(
        docs, anchor_config, search_shard, _OCCURRENCES_SCHEMA, shard_bytes
    ).in_documents("spans")
