"""Detect benchmark text in a training corpus using suffix arrays and remove contaminated documents.

Each task splits its documents into shards, builds a word-level suffix array per shard, and binary-searches it
for every suffix of every benchmark item. The corpus is not shuffled unless the benchmark spans multiple
blocks, in which case it is shuffled once to join with the materialized matches of those blocks.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    inline,
    isnull,
    lit,
    min_by,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from loadloom.llm.expressions import (
    bind_once,
    covered_length,
    with_struct_fields,
    join_doc_results,
    with_original_row,
)
from loadloom.llm.kernels.ragged import (
    Ragged,
    to_list_array,
    to_ragged_bytes,
    batch_slices,
)
from loadloom.llm.kernels.suffix_array import ABSENT, SuffixArray
from loadloom.llm.kernels.words import split_normalized_words
from loadloom.sources.scratch import materialize

_MATCHES_TYPE = (
    "array<struct<start: bigint, length: bigint, item_id: string, item_start: bigint>>"
)


@dataclass(frozen=True)
class OverlapConfig:
    """Settings for benchmark overlap detection.

    A match must span at least ``window`` words, or the entire item if it is shorter. A document is contaminated
    when at least ``min_percent`` percent of its words are matched. Each suffix array covers ``shard_bytes`` of
    documents. The benchmark is broadcast in blocks of about ``benchmark_bytes``, and the corpus is scanned once
    per block.
    """

    window: int = 13
    min_percent: int = 5
    shard_bytes: int = 4 << 20
    benchmark_bytes: int = 16 << 20


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Add ``n_words``, ``matches``, ``n_hit`` (matched word count), ``item_ids`` and ``contaminated`` columns.

    Word comparison ignores ASCII case and punctuation. A match is a maximal verbatim run, described by its
    ``start`` and ``length`` in words, the ``item_id`` as a string, and the ``item_start``. Empty items are ignored
    and duplicate items count once. An item with a NULL id counts toward ``n_hit`` but is omitted from ``item_ids``.
    NULL or empty text is never contaminated, duplicate rows get the same result, and an empty benchmark flags nothing.
    """
    blocks = _benchmark_blocks(benchmark, config.benchmark_bytes)
    search_result = bind_once(
        _make_search_udf(next(blocks), config)("text"), _merge_matches
    )
    matched_df = with_struct_fields(
        _with_stored_matches(docs, blocks, config), search_result
    )

    item_ids = sort_array(array_distinct(array_compact(col("matches.item_id"))))
    n_hit = col("n_hit")
    stats_df = matched_df.withColumns(
        {"n_hit": covered_length(col("matches")), "item_ids": item_ids}
    )
    return stats_df.withColumn(
        "contaminated",
        (n_hit > 0) & (100 * n_hit >= config.min_percent * col("n_words")),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Filter out contaminated documents and return the remaining rows unchanged."""
    flagged_df = find_contamination(
        with_original_row(docs, "doc_id", "text"), benchmark, config
    )
    return flagged_df.filter(~col("contaminated")).select("original.*")


def longest_matches(flagged_df: DataFrame) -> DataFrame:
    """Return the longest match per leaked item from :func:`find_contamination` output; ties go to the earliest."""
    matches_df = flagged_df.select("doc_id", inline("matches"))
    match_struct = struct("length", "doc_id", "start", "item_start")
    best_match = min_by(
        match_struct, struct(-col("length"), isnull("doc_id"), match_struct)
    ).alias("best")
    per_item_df = matches_df.groupBy("item_id").agg(
        best_match, count("*").alias("n_matches")
    )
    return per_item_df.select("item_id", "best.*", "n_matches")


def _with_stored_matches(
    docs: DataFrame, blocks: Iterator[Broadcast], config: OverlapConfig
) -> DataFrame:
    """Add the ``matches`` for ``blocks``, using one pass per block that materializes the matches without the text."""
    content_key = xxhash64("text")
    empty_matches = array().cast(_MATCHES_TYPE)
    block_dfs = []
    for block in blocks:
        matched_df = with_struct_fields(
            docs.select("doc_id", "text"), _make_search_udf(block, config)("text")
        ).filter("size(matches) > 0")
        block_dfs.append(
            materialize(
                matched_df.select(
                    "doc_id", content_key.alias("content_key"), "matches"
                ).distinct()
            )
        )
        block.destroy()
    if not block_dfs:
        return docs.withColumn("matches", empty_matches)
    grouped_by_doc = reduce(DataFrame.union, block_dfs).groupBy("doc_id", "content_key")
    results_df = grouped_by_doc.agg(flatten(collect_list("matches")).alias("matches"))
    return join_doc_results(docs, results_df, content_key).withColumn(
        "matches", coalesce("matches", empty_matches)
    )


def _merge_matches(found: Column) -> Column:
    return struct(
        found.n_words.alias("n_words"),
        sort_array(concat("matches", found.matches)).alias("matches"),
    )


def _benchmark_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[Broadcast]:
    """Compute the benchmark's size, then collect and broadcast its items as word ids, one bounded block at a time."""
    items_df = (
        benchmark.select(col("item_id").cast("string"), "text")
        .filter(F.length("text") > 0)
        .distinct()
    )
    num_blocks = math.ceil(
        (items_df.agg(F.sum(octet_length("text"))).first()[0] or 1) / block_bytes
    )
    for block_id in range(num_blocks):
        block = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        ).toArrow()
        word_ids, vocabulary = split_normalized_words(
            to_ragged_bytes(block["text"])
        ).numbered()
        yield benchmark.sparkSession.sparkContext.broadcast(
            (block["item_id"].combine_chunks(), vocabulary, *word_ids)
        )


def _make_search_udf(
    block: Broadcast, config: OverlapConfig
) -> Callable[[str], Column]:
    def search_shard(texts: Ragged) -> pa.Array:
        item_ids, item_vocabulary, item_words, item_bounds = block.value
        words, vocabulary = split_normalized_words(texts).numbered()
        shard_word_ids = (
            pc.index_in(item_vocabulary, vocabulary).fill_null(ABSENT).to_numpy()
        )
        items = Ragged(shard_word_ids[item_words], item_bounds)
        min_lengths = np.minimum(items.lengths, config.window)
        item, item_start, row, start, length = SuffixArray(words).matches(
            items, min_lengths
        )
        fields = {
            "start": start,
            "length": length,
            "item_id": item_ids.take(item),
            "item_start": item_start,
        }
        matches = to_list_array(row, len(words.lengths), **fields)
        return pa.StructArray.from_arrays(
            [words.lengths, matches], ["n_words", "matches"]
        )

    def search(column: pa.Array) -> pa.Array:
        texts = to_ragged_bytes(column)
        return pa.concat_arrays(
            [
                search_shard(texts.part(shard))
                for shard in batch_slices(texts.lengths, config.shard_bytes)
            ]
        )

    return arrow_udf(search, f"n_words bigint, matches {_MATCHES_TYPE}")
