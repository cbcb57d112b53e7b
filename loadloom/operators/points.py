"""Operators based on a reading's position in its series, independent of the sampling rate."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, coalesce, col, desc, lit, row_number, when

from loadloom.columns import TS
from loadloom.functions.interpolation import Anchor, nearest_value, on_line, on_parabola
from loadloom.functions.numeric import nan_to_null
from loadloom.operators.grid import mean_of_distinct, sort_based_means
from loadloom.operators.lags import add_lags, lag_name
from loadloom.operators.ordered import (
    OrderedRows,
    following,
    following_two,
    position,
    previous_non_null,
)

POSITION = "position"


def point_means(
    readings: DataFrame, keys: Sequence[str], value: str, ts: str = TS
) -> DataFrame:
    """Return the mean of the distinct values for each series and exact timestamp."""
    return readings.groupBy(*keys, ts).agg(mean_of_distinct(value))


def ordered_points(
    readings: DataFrame, keys: Sequence[str], value: str, ts: str = TS
) -> OrderedRows:
    """Return :func:`point_means` ordered by timestamp, as input for the operators below."""
    return OrderedRows.by_size(
        readings,
        keys,
        [ts],
        lambda df: point_means(df, keys, value, ts),
        make_whole_unique=lambda df: sort_based_means(df, keys, ts, value, ts),
    )


def numbered(points: OrderedRows) -> OrderedRows:
    """Add each point's zero-based ``position`` within its series."""
    return points.annotate(**{POSITION: position()})


def forward_fill(points: OrderedRows, value: str) -> DataFrame:
    """Add ``filled``, the latest non-null value with no lookback limit, and ``source_ts``, its timestamp."""
    valid_ts = when(col(value).isNotNull(), col(points.order[0]))
    prev_df = points.annotate(
        filled=previous_non_null(col(value)), source_ts=previous_non_null(valid_ts)
    ).rows()
    return prev_df.withColumns(
        {
            "filled": coalesce(value, "filled"),
            "source_ts": coalesce(valid_ts, "source_ts"),
        }
    )


def _fill_between(
    points: OrderedRows, value: str, fill_expr: Column, look_ahead=following
) -> DataFrame:
    """Add ``filled``, replacing NULL values with ``fill_expr``.

    The expression can reference the neighbouring non-null values ``_before`` and ``_after``
    and their positions ``_before_at`` and ``_after_at``.
    """
    valid_position = when(col(value).isNotNull(), col(POSITION))
    with_anchors = numbered(points).annotate(
        _before_at=previous_non_null(valid_position),
        _before=previous_non_null(col(value)),
        _after_at=look_ahead(valid_position),
        _after=look_ahead(col(value)),
    )
    return with_anchors.rows().select(
        *points.rows().columns, coalesce(value, fill_expr).alias("filled")
    )


def _anchor(side: str, field: str = "") -> Anchor:
    return Anchor(col(f"_{side}_at{field}"), col(f"_{side}{field}"))


def interpolate_linear(points: OrderedRows, value: str) -> DataFrame:
    """Add ``filled`` using linear interpolation. Leading gaps stay NULL and trailing gaps are forward-filled."""
    return _fill_between(
        points, value, on_line(col(POSITION), _anchor("before"), _anchor("after"))
    )


def interpolate_nearest(points: OrderedRows, value: str) -> DataFrame:
    """Add ``filled`` using the nearest non-null value, the earlier on a tie. Leading and trailing gaps stay NULL."""
    return _fill_between(
        points, value, nearest_value(col(POSITION), _anchor("before"), _anchor("after"))
    )


def interpolate_quadratic(points: OrderedRows, value: str) -> DataFrame:
    """Add ``filled`` using a parabola through the previous and next two non-null points, falling back to linear."""
    parabola = on_parabola(
        col(POSITION),
        _anchor("before"),
        _anchor("after", ".first"),
        _anchor("after", ".second"),
    )
    return _fill_between(points, value, parabola, following_two)


def difference(points: OrderedRows, value: str, periods: int = 1) -> DataFrame:
    """Add ``diff_<value>``: the value minus the value ``periods`` points earlier, or NULL if either is missing."""
    lag_col = lag_name(value, periods)
    if periods == 1:
        # A lag of 1 needs no row numbers. Use NaN as a sentinel for NULL so that missing values are not skipped.
        lagged_df = points.annotate(
            **{lag_col: previous_non_null(coalesce(value, lit(float("nan"))))}
        ).rows()
    else:
        add_lag = partial(
            add_lags, keys=points.keys, columns=[value], lags=[periods], axis=POSITION
        )
        lagged_df = numbered(points).in_tiles(add_lag).rows().drop(POSITION)
    return lagged_df.withColumn(
        f"diff_{value}", col(value) - nan_to_null(lag_col)
    ).drop(lag_col)


def series_edges(
    points: DataFrame, keys: Sequence[str], count: int, ts: str = TS
) -> DataFrame:
    """Return the first and last ``count`` points of each series.

    ``edge`` is 'first' or 'last', and ``edge_rank`` is 1 for the outermost point.
    Spark applies the rank limit in each task before the shuffle, so only candidate rows are shuffled.
    """

    def take_edge(name: str, order: Column) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*keys).orderBy(order))
        return points.withColumns({"edge": lit(name), "edge_rank": rank}).filter(
            col("edge_rank") <= count
        )

    return take_edge("first", asc(ts)).unionByName(take_edge("last", desc(ts)))
