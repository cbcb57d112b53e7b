"""Forecast error metrics."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, greatest, lit

from loadloom.functions.numeric import ColumnOrName, as_column

# Lower bound on the MAPE denominator, so an actual of zero gives a very large error rather than an undefined one.
MAPE_EPSILON = sys.float_info.epsilon


def absolute_error(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Return the absolute error, or NULL if either value is NULL."""
    return F.abs(as_column(actual) - as_column(predicted))


def error_metrics(actual: ColumnOrName, predicted: ColumnOrName) -> list[Column]:
    """Return the aggregates ``scored``, ``mae`` and ``mape`` (a fraction) over rows where both values are non-null."""
    error = absolute_error(actual, predicted)
    relative_error = error / greatest(F.abs(actual), lit(MAPE_EPSILON))
    return [
        count(error).alias("scored"),
        avg(error).alias("mae"),
        avg(relative_error).alias("mape"),
    ]
