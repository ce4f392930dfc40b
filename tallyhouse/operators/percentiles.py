"""Exact percentiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tallyhouse.operators.running import TotalPerKey, CumulativeSum, with_running_values


def cumulative_distribution(
    df: DataFrame, key_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per key and distinct value, with ``frequency``, ``at_or_below`` and ``group_size``.

    Spark's exact percentile keeps all values of a group in one task's memory; this distributes them across tasks.
    """
    frequencies = df.groupBy(*key_cols, value_col).agg(count("*").alias("frequency"))
    sums = {
        "at_or_below": CumulativeSum("frequency"),
        "group_size": TotalPerKey("frequency"),
    }
    return with_running_values(frequencies, key_cols, [value_col], sums)


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate :func:`cumulative_distribution` to the smallest value with at least ``percent``% of rows at or below it."""
    return F.min(
        when(col("at_or_below") * 100 >= col("group_size") * percent, col(value_col))
    )
