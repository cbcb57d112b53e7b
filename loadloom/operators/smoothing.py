"""Exponentially weighted means."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from loadloom.functions.numeric import quoted
from loadloom.operators.layout import hash_partition
from loadloom.operators.ordered import OrderedRows, previous_non_null
from loadloom.operators.points import POSITION, numbered
from loadloom.operators.tiles import TILE, Tiling

# Relative to a weight of 1, a weight this small is lost to rounding in double precision.
_NEGLIGIBLE_WEIGHT = 1e-19
_TERMS_PER_PASS = 4


def memory_of(alpha: float) -> int:
    """How many steps back a value can still change an exponential mean."""
    if not 0 < alpha <= 1:
        raise ValueError(f"alpha must be in (0, 1], not {alpha}")
    return 1 if alpha == 1 else math.ceil(math.log(_NEGLIGIBLE_WEIGHT, 1 - alpha))


def decayed_sums(
    df: DataFrame, window_sql: str, alphas: Mapping[str, float]
) -> DataFrame:
    """Replace each column in ``alphas`` with the sum of ``(1 - alpha)**i`` times its value at lag i.

    The columns must not contain NULL. Each pass combines four partial sums to quadruple the span covered,
    so the number of passes is logarithmic in the lookback. All passes share the sort of ``window_sql``.
    """

    def build_pass_sql(name: str, span: int) -> str:
        column, decay = quoted(name), 1 - alphas[name]
        offsets = range(
            span, min(span * _TERMS_PER_PASS, memory_of(alphas[name])), span
        )
        return " + ".join(
            [
                column,
                *(
                    f"{decay**lag}D * lag({column}, {lag}, 0) {window_sql}"
                    for lag in offsets
                ),
            ]
        )

    span = 1
    while span < max(map(memory_of, alphas.values())):
        df = df.withColumns({name: expr(build_pass_sql(name, span)) for name in alphas})
        span *= _TERMS_PER_PASS
    return df


def ewm_at_known(
    points: OrderedRows, value: str, alphas: Mapping[str, float]
) -> DataFrame:
    """Add ``position`` and, per name in ``alphas``, the adjusted exponential mean at every known point.

    A value i points back weighs ``(1 - alpha)**i``. Missing points count in i but carry no weight.
    """
    return _compute_ewm(points, value, alphas).rows()


def _compute_ewm(
    points: OrderedRows, value: str, alphas: Mapping[str, float]
) -> OrderedRows:
    has_value = col(value).isNotNull()
    terms, term_alphas, means = {}, {}, {}
    for name, alpha in alphas.items():
        total_col = f"_{name}_total"
        weight_col = f"_{name}_weight"
        terms |= {
            total_col: coalesce(value, lit(0.0)),
            weight_col: has_value.cast("double"),
        }
        term_alphas |= {total_col: alpha, weight_col: alpha}
        means[name] = when(has_value, col(total_col) / col(weight_col))

    tiling = Tiling(before=max(map(memory_of, alphas.values())), axis=POSITION)

    def smooth(df: DataFrame, tasks: int | None) -> DataFrame:
        tiled = hash_partition(tiling.cut(df), tasks, *points.keys, TILE).withColumns(
            terms
        )
        return (
            tiling.trim(decayed_sums(tiled, tiling.over(points.keys), term_alphas))
            .withColumns(means)
            .drop(*terms)
        )

    return numbered(points).in_tiles(smooth)


def ewm_smooth(
    points: OrderedRows, value: str, alphas: Mapping[str, float]
) -> DataFrame:
    """Compute the means of :func:`ewm_at_known` and forward-fill them across gaps of any length."""
    smoothed = _compute_ewm(points, value, alphas).regrouped()
    prev_cols = {f"_{name}_earlier": name for name in alphas}
    prev_df = smoothed.annotate(
        **{alias: previous_non_null(col(name)) for alias, name in prev_cols.items()}
    ).rows()
    filled_df = prev_df.withColumns(
        {name: coalesce(name, alias) for alias, name in prev_cols.items()}
    )
    return filled_df.drop(POSITION, *prev_cols)
