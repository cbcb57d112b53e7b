"""Mix sources according to target weights and partition the result into shuffled shards.

Each source's documents are randomly ordered and repeated to form a word stream, which is sampled up to the
source's target. Streams are split into blocks with equal word counts. A splitting tree determines how many blocks
of each source go to each shard, the shards receive disjoint ranges of the permuted blocks, and each shard is
shuffled independently. Planning uses only document sizes, so the text is not shuffled until the final step.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    greatest,
    least,
    lit,
    map_from_arrays,
    pmod,
    posexplode,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from loadloom.functions.numeric import quoted
from loadloom.llm.expressions import (
    unique_column_name,
    nulls_last_key,
    quotient,
    text_or_empty,
    word_count,
)
from loadloom.llm.prefix_sums import with_row_numbers, with_running_totals
from loadloom.llm.splitting_tree import split_quotas
from loadloom.llm.spreading import salted_join
from loadloom.sources.scratch import Store, materialize, temporary_tables

# A prime larger than any quota, so multiplying by it modulo the quota permutes the block indices.
_PRIME = (1 << 61) - 1


@dataclass(frozen=True)
class MixConfig:
    """Sampling and sharding settings for a source mix.

    The mix contains ``budget`` times the corpus word count and uses each source for at most ``max_epochs`` epochs.
    The shard count is the smallest that keeps each shard within ``shard_blocks`` blocks, but at least ``min_shards``.
    """

    budget: float = 1.0
    max_epochs: float = 1.0
    block_words: int = 4096
    shard_blocks: int = 1024
    min_shards: int = 8
    seed: int = 0


def weights_by_name(weights: Mapping[str, float], others: float = 0.0) -> Column:
    """Look up each source's weight by name, defaulting to ``others`` for unlisted sources."""
    weight_map = map_from_arrays(
        lit(list(weights)), lit([float(weight) for weight in weights.values()])
    )
    return coalesce(try_element_at(weight_map, col("source")), lit(others))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` round-robin to the sources, ordered by name."""
    return lit([float(weight) for weight in weights])[col("source_rank") % len(weights)]


def plan_mix(
    docs: DataFrame, weight: Column, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return one row per document with its word count (``size``), sampled words (``taken``) and assigned ``shards``.

    ``weight`` is evaluated per source from ``source``, ``source_size`` and ``source_rank``. Documents with a NULL
    source form one source, ranked last. A source's ``target`` is its weighted share of the budget, and any excess
    over its epoch limit is redistributed to the other sources. Documents are sampled whole, so a source misses its
    target by at most half a document. NULL or empty texts and sources without a positive weight are never sampled.
    Duplicate rows are treated as separate documents, and empty input returns an empty plan.
    """
    doc_sizes = docs.select(
        "doc_id",
        _row_key(docs).alias("row_key"),
        nulls_last_key("source").alias("source_key"),
        word_count(text_or_empty()).alias("size"),
    )
    with temporary_tables(docs.sparkSession) as store:
        sort_keys = [col("source_key"), xxhash64(lit(config.seed), "row_key")]
        ordered_docs = materialize(
            with_running_totals(store(doc_sizes), sort_keys, "size", store).select(
                "row.*", "number", "offset"
            )
        )
        sources = materialize(
            _compute_source_quotas(ordered_docs, weight, config, store)
        )
    docs_with_targets = materialize(
        salted_join(
            ordered_docs, sources.drop("begin", "end"), "source_key", ["number"]
        )
    )

    assignments = _assign_docs_to_blocks(docs_with_targets, config).join(
        _assign_blocks_to_shards(sources, config), ["source_rank", "block"]
    )
    shards_per_doc = assignments.groupBy("number").agg(
        sort_array(collect_list("shard")).alias("shards")
    )
    plan = docs_with_targets.join(shards_per_doc, "number", "left").withColumn(
        "shards", coalesce("shards", array())
    )
    sampled_words = (col("size") * F.size("shards")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "shards",
        "row_key",
        "number",
    )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    config: MixConfig = MixConfig(),
    shard_column: str | None = "shard",
) -> DataFrame:
    """Return the mixed corpus: one row per document copy sampled by :func:`plan_mix`, with its shard in ``shard_column``.

    Each shard's rows are contiguous within one partition, in shuffled order, and are written in that order.
    """
    copies = plan_mix(docs, weight, config).select(
        "row_key", "number", posexplode("shards").alias("copy", "shard")
    )
    key_column = unique_column_name(docs, "_key")
    distinct_docs = docs.withColumn(key_column, _row_key(docs)).dropDuplicates(
        [key_column]
    )
    keyed_rows = distinct_docs.select(
        col(key_column).alias("row_key"),
        struct(*map(quoted, docs.columns)).alias("row"),
    )
    sharded_rows = keyed_rows.join(copies.hint("merge"), "row_key").repartition("shard")
    shuffled_rows = sharded_rows.sortWithinPartitions(
        "shard", xxhash64(lit(config.seed), "number", "copy")
    )
    if shard_column:
        shuffled_rows = shuffled_rows.withColumn(
            "row", col("row").withField(quoted(shard_column), col("shard"))
        )
    return shuffled_rows.select("row.*")


def _row_key(docs: DataFrame) -> Column:
    """Build a key from ``doc_id`` and a hash of all columns, so rows with the same key are interchangeable."""
    values = [col(quoted(name)).cast("string") for name in docs.columns]
    content_hash = xxhash64(*values, *(value.isNull() for value in values))
    return concat_ws(":", col("doc_id").cast("string"), F.hex(content_hash))


def _compute_source_quotas(
    ordered_docs: DataFrame, weight: Column, config: MixConfig, store: Store
) -> DataFrame:
    """Return one row per source with its target word count and its range in the global block sequence.

    The number of sources is unbounded, so their ranks and running totals are also computed partition by partition.
    """
    source_totals = ordered_docs.groupBy("source_key").agg(
        F.sum("size").alias("source_size"), F.min("offset").alias("origin")
    )
    ranked_sources = with_row_numbers(source_totals, [col("source_key")], store)
    named_sources = ranked_sources.selectExpr(
        "row.*", "row.source_key.value AS source", "int(number) AS source_rank"
    )
    # Use decimals because their sums are order-independent, which makes reruns exactly reproducible.
    sources = named_sources.withColumn(
        "weight", greatest(weight.cast("decimal(38, 18)"), lit(0))
    )

    target = least(
        config.max_epochs * col("source_size"),
        _solve_words_per_weight(sources, config) * col("weight"),
    )
    quotas = sources.withColumns(
        {"target": target, "quota": ceil(target / config.block_words)}
    )
    block_ranges = with_running_totals(quotas, [col("source_rank")], "quota", store)
    return block_ranges.selectExpr(
        "row.*", "offset AS begin", "offset + row.quota AS end"
    ).drop("weight", "quota")


def _solve_words_per_weight(sources: DataFrame, config: MixConfig) -> float:
    """Solve for the number of words per unit of weight by water-filling.

    The budget is split by weight, and any excess over a source's epoch limit is redistributed until none remains.
    """
    size = col("source_size")
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = config.max_epochs * size <= words_per_weight * weight
        sum_columns = size, when(is_capped, size).otherwise(0), when(~is_capped, weight)
        total_words, capped_words, uncapped_weight = sources.agg(
            *map(F.sum, sum_columns)
        ).first()
        next_estimate = (
            (config.budget * total_words - config.max_epochs * capped_words)
            / float(uncapped_weight)
            if uncapped_weight
            else words_per_weight
        )
        if next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate


def _assign_docs_to_blocks(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Assign each sampled document copy to the block of its source's stream that contains its midpoint."""
    doc_epochs = docs.filter("size > 0").withColumn(
        "epoch", explode(lit(list(range(math.ceil(config.max_epochs)))))
    )
    doubled_midpoint = expr("2 * (epoch * source_size + offset - origin) + size")
    sampled_docs = doc_epochs.filter(doubled_midpoint < 2 * col("target"))
    return sampled_docs.select(
        "number",
        "source_rank",
        quotient(doubled_midpoint, 2 * config.block_words).alias("block"),
    )


def _assign_blocks_to_shards(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per block with its source rank and assigned shard."""
    num_blocks = sources.agg(F.max("end")).first()[0] or 0
    num_shards = max(config.min_shards, math.ceil(num_blocks / config.shard_blocks))
    shard_ranges = materialize(
        split_quotas(sources, num_blocks, num_shards, config.seed)
    )
    shard_ranges = salted_join(
        shard_ranges,
        sources.selectExpr("source_rank", "end - begin AS quota"),
        "source_rank",
        ["shard"],
    )
    draws = shard_ranges.withColumn(
        "draw", explode(expr("sequence(first, first + count - 1)"))
    )
    permuted_block = pmod(
        col("draw").cast("decimal(15, 0)") * _PRIME
        + F.hash(lit(config.seed), "source_rank"),
        "quota",
    )
    return draws.select(
        "source_rank", "shard", permuted_block.cast("long").alias("block")
    )
