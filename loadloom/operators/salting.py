"""Lookup joins for raw data with arbitrarily skewed join keys.

Adaptive query execution splits skewed joins based on compressed size, but duplicate rows compress to
almost nothing. Hot keys are therefore detected by row count and salted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
)

from loadloom.sources.scratch import materialize

ROWS_PER_SALT = 50_000
_SAMPLES_PER_SALT = 50


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Left-join a stored table to ``lookup``, salting hot keys. ``lookup`` can be any size but must be unique by ``on``.

    Sampling only determines the number of salts per key; every row is joined. The salt is derived from the
    row's input partition ID, which spreads out exact duplicates and is stable across task retries.
    """
    on = list(on)
    sample_counts = (
        df.select(*on)
        .sample(min(_SAMPLES_PER_SALT / rows_per_salt, 1.0), seed=0)
        .groupBy(*on)
        .count()
    )
    salt_counts = sample_counts.select(
        *on, ceil(col("count") / _SAMPLES_PER_SALT).alias("_salts")
    )
    hot_keys = materialize(salt_counts.filter("_salts > 1"))

    num_salts = coalesce("_salts", lit(1))
    salted_df = df.withColumn("_salt", spark_partition_id()).join(hot_keys, on, "left")
    salted_df = salted_df.withColumn("_salt", col("_salt") % num_salts).drop("_salts")
    exploded_df = lookup.join(hot_keys, on, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(
        exploded_df.drop("_salts").hint("merge"), [*on, "_salt"], "left"
    ).drop("_salt")


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    max_broadcast_rows: int = 1_000_000,
) -> DataFrame:
    """Left-join to a narrow, stored ``lookup``. Broadcast it if it has few rows, otherwise use :func:`join_salted`."""
    if lookup.count() <= max_broadcast_rows:
        return df.join(broadcast(lookup), list(on), "left")
    return join_salted(df, lookup, on)
