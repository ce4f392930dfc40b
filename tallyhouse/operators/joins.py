"""Skew-tolerant joins and union helpers."""

import operator
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import equal_null, lit, struct


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key_cols: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table that has few rows per key, using null-safe equality.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle,
    which an aggregate on the join key doesn't. Null-safe keys are hashed differently from plain ones,
    which forces that shuffle and lets a hot key in ``df`` be spread across tasks. The lookup table is
    broadcast if Spark's size statistics show that it is small enough.
    """
    aliases = {name: f"_{name}_looked_up" for name in key_cols}
    join_condition = reduce(
        operator.and_, (equal_null(name, alias) for name, alias in aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def join_old_and_new(
    old_df: DataFrame, new_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Full outer join on a null-safe key, returning rows as ``old`` and ``new`` structs; a missing side is null."""
    sides = {"old": old_df, "new": new_df}
    left, right = (
        df.select(struct(*key_cols).alias("key"), struct(*old_df.columns).alias(side))
        for side, df in sides.items()
    )
    return left.join(right, "key", "full").drop("key")


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def union_with_label(
    label_col: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    """Apply :func:`union_all`, adding each DataFrame's label in a leading ``label_col`` column."""
    return union_all(
        *(
            df.select(lit(label).alias(label_col), "*")
            for label, df in dfs_by_label.items()
        )
    )
