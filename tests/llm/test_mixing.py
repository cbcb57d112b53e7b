"""Tests for mix targets against reference water-filling, and the splitting tree against the hypergeometric distribution."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from loadloom.llm.mixing import (
    MixConfig,
    mix_sources,
    plan_mix,
    weights_by_name,
    round_robin_weights,
)
from loadloom.llm.splitting_tree import count_sampled_before, split_quotas
from tests.llm.corpora import (
    assert_columns_preserved,
    count_rows,
    documents,
    edge_case_rows,
    random_text,
    split,
)

SOURCES = ["B", "a", "b", "empty", "é", None]
ROWS = [
    (n, random_text(n, 20 + n % 50), ["B", "a", "é", "é", None][n % 5])
    for n in range(500)
]
ROWS += [
    (600, "", "empty"),
    *[(601, random_text(601, 30), "b")] * 200,
    *edge_case_rows(),
]
MIX = MixConfig(budget=1.5, max_epochs=2, block_words=100, shard_blocks=30)


def reference_water_filling(sizes, weights, budget):
    targets = {}
    while True:
        uncapped = [name for name in sizes if name not in targets]
        level = (budget - sum(targets.values())) / sum(
            weights[name] for name in uncapped
        )
        capped = {
            name: 2 * sizes[name]
            for name in uncapped
            if level * weights[name] > 2 * sizes[name]
        }
        if not capped:
            return targets | {name: level * weights[name] for name in uncapped}
        targets |= capped


def test_sources_reach_capped_targets(spark):
    sizes = {
        name: sum(len(split(row[1])) for row in ROWS if row[2] == name)
        for name in SOURCES
    }
    targets = reference_water_filling(
        sizes, dict(zip(SOURCES, [5, 2, 1] * 2)), 1.5 * sum(sizes.values())
    )
    plan = plan_mix(
        documents(spark, ROWS, clashing=True), round_robin_weights([5, 2, 1]), MIX
    ).collect()
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (row[0], len(split(row[1]))) for row in ROWS
    )
    assert all(
        row.taken == row.size * len(row.shards) and len(row.shards) <= 2 for row in plan
    )
    for name in SOURCES:
        rows = [row for row in plan if row.source == name]
        assert (rows[0].source_size, rows[0].target) == (
            sizes[name],
            pytest.approx(targets[name]),
        )
        assert (
            abs(sum(row.taken for row in rows) - targets[name])
            <= max(row.size for row in rows) / 2
        )


def test_mix_matches_plan_regardless_of_input_partitioning(spark):
    docs_df = documents(spark, ROWS, clashing=True)
    weights = weights_by_name({"a": 1, "é": 3, "B": -1}, others=0.5)
    expected = Counter(
        (row.doc_id, shard)
        for row in plan_mix(docs_df, weights, MIX).collect()
        for shard in row.shards
    )
    mixed_df = mix_sources(docs_df.repartition(5), weights, MIX)
    rows = mixed_df.collect()
    assert Counter((row.doc_id, row.shard) for row in rows) == expected
    assert {row[:3] for row in rows} <= {row for row in ROWS if row[2] != "B"}
    assert (
        sum(row.shard != next_row.shard for row, next_row in zip(rows, rows[1:]))
        == len({row.shard for row in rows}) - 1
    )
    assert_columns_preserved(mixed_df, {"shard"})


def test_targets_match_water_filling_for_many_sources(spark):
    sizes = {f"host{n:04}": 1 + n * n % 97 for n in range(500)}
    docs_df = documents(
        spark,
        [(n, "word " * size, name) for n, (name, size) in enumerate(sizes.items())],
    )
    weights = dict(zip(sizes, [0.7, 0.1, 3, 0.2, 0] * 100))
    plan_df = plan_mix(
        docs_df,
        round_robin_weights([0.7, 0.1, 3, 0.2, math.nan]),
        MixConfig(budget=1.5, max_epochs=2),
    )
    expected = reference_water_filling(sizes, weights, 1.5 * sum(sizes.values()))
    assert dict(plan_df.select("source", "target").collect()) == pytest.approx(expected)


def test_empty_corpus_returns_empty_mix(spark):
    assert mix_sources(documents(spark, []), lit(1)).collect() == []


def test_shard_ranges_are_disjoint_with_variance_of_random_shuffle(spark):
    quotas = [30_000, 0, 9_000, 1, 21_002]
    n_shards = 150
    end_offsets = np.cumsum(quotas).tolist()
    source_ranges_df = spark.createDataFrame(
        zip(range(5), [0, *end_offsets], end_offsets),
        "source_rank int, begin bigint, end bigint",
    )
    shard_ranges = (
        split_quotas(source_ranges_df, end_offsets[-1], n_shards, seed=3)
        .toPandas()
        .sort_values("shard")
    )
    for rank, group in shard_ranges.groupby("source_rank"):
        assert [*group["first"], quotas[rank]] == [0, *group["count"].cumsum()]
    assert set(shard_ranges.groupby("shard")["count"].sum()) == {400, 401}
    assert shard_ranges[shard_ranges.source_rank == 0]["count"].std() == pytest.approx(
        10, rel=0.2
    )


def test_draws_follow_hypergeometric_distribution(spark):
    trials = 20_000
    successes = 7
    population = 20
    sample_size = 8
    sampled_count = count_sampled_before(
        *(lit(value).cast("long") for value in (successes, population, sample_size)),
        col("id"),
    )
    counts = count_rows(spark.range(trials).select(sampled_count))
    for k in range(successes + 1):
        probability = (
            math.comb(successes, k)
            * math.comb(population - successes, sample_size - k)
            / math.comb(population, sample_size)
        )
        assert (
            abs(counts[k,] - trials * probability)
            <= 4 * math.sqrt(trials * probability) + 1
        )
