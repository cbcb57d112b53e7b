"""Helpers for null handling, integer division, rounding, and building SQL fragments."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    nanvl,
    nullif,
    rint,
    when,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Coerce a column or column name to a Column, as Spark's built-in functions do."""
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Backtick-quote a column name so it is safe in SQL, even if it contains dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def all_not_null_sql(names: Iterable[str]) -> str:
    """Build a SQL predicate that checks that all the columns are non-null."""
    return " AND ".join(f"{quoted(name)} IS NOT NULL" for name in names) or "true"


def over(partition_by: Iterable[str], order_by: str, frame: str = "") -> str:
    """Build the SQL ``OVER`` clause for a window function."""
    return f"OVER (PARTITION BY {', '.join(map(quoted, partition_by))} ORDER BY {quoted(order_by)} {frame})"


def nan_to_null(column: ColumnOrName) -> Column:
    """Replace NaN with NULL, the library's only missing value, because aggregates skip NULL but not NaN."""
    return nanvl(column, lit(None).cast("double"))


def int_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return call_function("div", as_column(dividend), lit(divisor))


def as_non_nullable(column: Column) -> Column:
    """Mark an integer expression derived from non-nullable columns as non-nullable.

    Spark treats every quotient or remainder as nullable. Joining on one pushes an IS NOT NULL filter down
    to the scan in one branch of the plan, and branches that differ can no longer reuse the same exchange.
    """
    return coalesce(column, lit(0))


def round_to(column: ColumnOrName, places: int) -> Column:
    """Round a double as NumPy does: scale, round half to even, scale back."""
    scale = float(10**places)
    return rint(as_column(column) * scale) / scale


def round_aggregate(column: ColumnOrName, places: int) -> Column:
    """Round a mean deterministically, regardless of summation order.

    Means of decimal readings often fall exactly on a rounding tie, which floating-point error could break either way.
    """
    pre_rounded = round_to(as_column(column) * 10**places, 6)
    return rint(pre_rounded) / 10**places


def scaled_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int
) -> Column:
    """Compute ``scale * numerator / denominator``, rounded to the nearest integer with ties to even.

    Both operands must be non-negative integers. Decimal arithmetic detects ties exactly and
    keeps the product from overflowing. Returns NULL when the denominator is zero.
    """
    dividend = as_column(numerator).cast("decimal(20,0)") * scale
    divisor = nullif(as_column(denominator), lit(0)).cast("decimal(20,0)")
    quotient = int_div(dividend, divisor)
    twice_remainder = dividend % divisor * 2
    round_up = (twice_remainder > divisor) | (
        (twice_remainder == divisor) & (quotient % 2 == 1)
    )
    return quotient + round_up.cast("long")


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or NULL."""
    return when(condition, 1).otherwise(0)
