"""Allocate exact quotas to shards with the same distribution as a global random shuffle, using only counts.

The root of a binary tree over the shards holds the blocks of all sources. Each node fills its left child to
capacity with a uniform sample of its blocks, so the per-source counts follow a multivariate hypergeometric
distribution. All randomness is derived by hashing the seed, so reruns and task retries are deterministic. See
Sanders et al., "Efficient parallel random sampling" (2018).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    log2,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from loadloom.llm.expressions import bind_once, quotient

_LEVELS_PER_STAGE = 5
# By Hoeffding's inequality, n draws deviate from their mean by more than sqrt(20 * n) with probability below 1e-17.
_TAIL_CUTOFF = 20


def split_quotas(
    quotas: DataFrame, num_blocks: int, num_shards: int, seed: int
) -> DataFrame:
    """Split quotas across shards, returning rows of ``source_rank``, ``shard``, ``first`` and ``count``.

    ``quotas`` assigns each ``source_rank`` the half-open range from ``begin`` to ``end`` of the ``num_blocks``
    blocks. In the result, a shard takes ``count`` blocks of a source starting at index ``first``. These ranges
    cover each quota without gaps or overlaps, and the totals of any two shards differ by at most one.
    """
    zero = lit(0).cast("long")
    nodes = quotas.select("source_rank", "begin", "end").filter("begin < end")
    nodes = nodes.withColumns({"first": zero, "low": zero, "high": zero + num_shards})
    children = _split_node(num_blocks, num_shards, seed)
    for level in range((num_shards - 1).bit_length()):
        if level and level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition("source_rank", "low")
        nodes = nodes.select("source_rank", inline(children)).filter("begin < end")
    return nodes.selectExpr(
        "source_rank", "int(low) AS shard", "first", "end - begin AS count"
    )


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of hits in ``draws`` without replacement from a ``population`` containing ``successes``.

    Uses the Gumbel-max trick: a single pass accumulates the log ratios of consecutive probabilities and selects
    the outcome with the largest log weight after adding Gumbel noise.
    """
    mean = successes.cast("double") * draws / population
    max_deviation = sqrt(_TAIL_CUTOFF * least(successes, draws))
    min_hits = greatest(
        lit(0), draws + successes - population, floor(mean - max_deviation)
    )
    max_hits = least(successes, draws, ceil(mean + max_deviation))

    def update_best(state: Column, hits: Column) -> Column:
        pmf_ratio = (
            (successes - hits + 1)
            / hits
            * (draws - hits + 1)
            / (population - successes - draws + hits)
        )
        log_weight = when(state.best.isNull(), 0.0).otherwise(
            state.weight + log(pmf_ratio)
        )
        uniform = (shiftrightunsigned(xxhash64(seed, hits), 12) + 0.5) / float(1 << 52)
        candidate = struct(
            (log_weight - log(-log(uniform))).alias("score"), hits.alias("hits")
        )
        return struct(
            log_weight.alias("weight"), greatest(state.best, candidate).alias("best")
        )

    initial_state = lit(None).cast(
        "struct<weight: double, best: struct<score: double, hits: bigint>>"
    )
    return aggregate(
        sequence(min_hits, max_hits),
        initial_state,
        update_best,
        lambda state: state.best.hits,
    )


def count_sampled_before(
    position: Column, population: Column, sample_size: Column, seed: Column
) -> Column:
    """Count the items before ``position`` in a uniform sample of ``sample_size`` from an ordered ``population``.

    The range is bisected repeatedly, with one hypergeometric draw splitting the sample between the halves. Rows
    with the same population, sample size and seed repeat the same draws, so the sources of a node get consistent
    results without a shuffle.
    """

    def make_state(
        low: Column, high: Column, count_before: Column, count_inside: Column
    ) -> Column:
        return struct(
            low.alias("low"),
            high.alias("high"),
            count_before.alias("before"),
            count_inside.alias("inside"),
        )

    def bisect_range(state: Column, _: Column) -> Column:
        middle = quotient(state.low + state.high, 2)

        def select_half(left_count: Column) -> Column:
            right_half = make_state(
                middle, state.high, state.before + left_count, state.inside - left_count
            )
            return when(
                position < middle,
                make_state(state.low, middle, state.before, left_count),
            ).otherwise(right_half)

        left_draw = sample_hypergeometric(
            state.high - state.low,
            middle - state.low,
            state.inside,
            xxhash64(seed, state.low, state.high),
        )
        return when(state.low == position, state).otherwise(
            bind_once(left_draw, select_half)
        )

    zero = lit(0).cast("long")
    steps = sequence(zero, ceil(log2(population)))
    sampled_before = aggregate(
        steps,
        make_state(zero, population, zero, sample_size),
        bisect_range,
        lambda state: state.before,
    )
    return when(position == population, sample_size).otherwise(sampled_before)


def _split_node(num_blocks: int, num_shards: int, seed: int) -> Column:
    """Split one source's blocks between the two children of the node covering shards ``low`` up to ``high``."""
    field_names = "low", "high", "begin", "end", "first"
    low, high, begin, end, first = map(col, field_names)
    middle = quotient(low + high, 2)

    def capacity_before(shard: Column) -> Column:
        return quotient(shard.cast("decimal(12, 0)") * num_blocks, num_shards)

    def make_node(*values: Column) -> Column:
        return struct(*(value.alias(name) for value, name in zip(values, field_names)))

    def make_children(left_range: Column) -> Column:
        right_child = make_node(
            middle,
            high,
            begin - left_range[0],
            end - left_range[1],
            first + left_range[1] - left_range[0],
        )
        return array(
            make_node(low, middle, left_range[0], left_range[1], first), right_child
        )

    node_capacity = capacity_before(high) - capacity_before(low)
    left_capacity = capacity_before(middle) - capacity_before(low)
    node_seed = xxhash64(lit(seed), low, high)
    return bind_once(
        transform(
            array(begin, end),
            lambda bound: count_sampled_before(
                bound, node_capacity, left_capacity, node_seed
            ),
        ),
        make_children,
    )
