"""Closed-form interpolation between observed points."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when


class Anchor(NamedTuple):
    """An observed point next to a gap. Both fields are NULL if the series has no such point."""

    at: Column
    value: Column


def _slope(left: Anchor, right: Anchor) -> Column:
    return (right.value - left.value) / (right.at - left.at)


def on_line(position: Column, before: Anchor, after: Anchor) -> Column:
    """Interpolate linearly between two anchors, or forward-fill if ``after`` is missing."""
    return before.value + coalesce(
        _slope(before, after) * (position - before.at), lit(0.0)
    )


def on_parabola(
    position: Column, before: Anchor, after: Anchor, second_after: Anchor
) -> Column:
    """Interpolate quadratically through one earlier and two later anchors, or linearly if the last is missing."""
    curvature = (_slope(after, second_after) - _slope(before, after)) / (
        second_after.at - before.at
    )
    return on_line(position, before, after) + coalesce(
        curvature * (position - before.at) * (position - after.at), lit(0.0)
    )


def nearest_value(position: Column, before: Anchor, after: Anchor) -> Column:
    """Return the value of the nearest anchor (the earlier one on ties), or NULL if either anchor is missing."""
    earlier_is_nearer = position - before.at <= after.at - position
    return when(earlier_is_nearer, before.value).when(~earlier_is_nearer, after.value)
