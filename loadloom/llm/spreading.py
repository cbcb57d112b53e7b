"""Salted joins for arbitrarily skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from loadloom.session import shuffle_partitions


def salted_join(
    df: DataFrame, lookup: DataFrame, on: str, salt_cols: list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table of any size that is unique on the join key ``on``. ``df`` is read twice.

    Every key is salted with a hash of ``salt_cols``, and a lookup row is replicated only to the salts that occur
    for its key. Rare keys therefore need only one copy, and no task receives all rows of a hot key.
    """
    num_salts = 2 * shuffle_partitions(df.sparkSession)
    salted = df.withColumn(
        "_salt", pmod(xxhash64(*salt_cols), lit(num_salts)).cast("int")
    )
    salted_lookup = salted.select(on, "_salt").distinct().join(lookup, on)
    return salted.join(salted_lookup, [on, "_salt"], how).drop("_salt")
