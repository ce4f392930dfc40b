"""Exact, skew-tolerant window functions over ordered rows.

A standard window sorts all rows of a key in one task. This module uses a small sample to detect hot keys
and range-partition their rows into blocks. Each block is a separate window partition, and state carried over
from other blocks (such as their sum or last value) comes from a summary table with one row per block. Sampling
only determines the block boundaries: any boundaries give the same result, and every row is processed.
"""

import operator
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize, release, staged
from tallyhouse.session import task_slots

# Caps the sample size, and therefore the broadcast block summary table, regardless of input size.
MAX_BOUNDARIES = 65_536
BOUNDARIES_PER_TASK = 16
# A key sampled this many times accounts for a significant fraction of one task's rows.
HOT_KEY_SAMPLE_THRESHOLD = 3


class RunningFunction(ABC):
    """A window function over ``value``, computed per block and then combined with state from other blocks."""

    def __init__(self, value: Column | str):
        self.value = col(value) if isinstance(value, str) else value

    @abstractmethod
    def within_block(self, row_window: WindowSpec) -> Column:
        """Compute the partial result using only the rows in the current block."""

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Aggregate a block into the state that other blocks need."""

    @abstractmethod
    def carried(self, summary: Column, summary_window: WindowSpec) -> Column:
        """Compute the value carried into a block from the block summaries of the same key."""

    def combine(self, within_block: Column, carried: Column) -> Column:
        """Merge the partial result with ``carried``, which is null for keys that weren't split."""
        return coalesce(within_block, carried)


class CumulativeSum(RunningFunction):
    """The sum of a non-null value up to and including the current row."""

    def within_block(self, row_window: WindowSpec) -> Column:
        return F.sum(self.value).over(_cumulative_frame(row_window))

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carried(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.sum(summary).over(_preceding_frame(summary_window))

    def combine(self, within_block: Column, carried: Column) -> Column:
        return within_block + coalesce(carried, lit(0))


class RowNumber(CumulativeSum):
    """The 1-based row number within each key."""

    def __init__(self):
        super().__init__(lit(1))


class TotalPerKey(RunningFunction):
    """The sum of a non-null value over all rows of the key."""

    def within_block(self, row_window: WindowSpec) -> Column:
        return F.sum(self.value).over(_unbounded_frame(row_window))

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carried(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.sum(summary).over(_unbounded_frame(summary_window))

    def combine(self, within_block: Column, carried: Column) -> Column:
        return coalesce(carried, within_block)


class CumulativeMax(RunningFunction):
    """The maximum value up to and including the current row."""

    def within_block(self, row_window: WindowSpec) -> Column:
        return F.max(self.value).over(_cumulative_frame(row_window))

    def summary(self, sort_key: Column) -> Column:
        return F.max(self.value)

    def carried(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.max(summary).over(_preceding_frame(summary_window))

    def combine(self, within_block: Column, carried: Column) -> Column:
        return greatest(within_block, carried)


class LastNonNull(RunningFunction):
    """The last non-null value up to and including the current row (forward fill)."""

    def within_block(self, row_window: WindowSpec) -> Column:
        return last(self.value, ignorenulls=True).over(_cumulative_frame(row_window))

    def summary(self, sort_key: Column) -> Column:
        return max_by(self.value, when(self.value.isNotNull(), sort_key))

    def carried(self, summary: Column, summary_window: WindowSpec) -> Column:
        return last(summary, ignorenulls=True).over(_preceding_frame(summary_window))


class Lag(RunningFunction):
    """The previous row's value, or null on a key's first row. Input values must be non-null."""

    def within_block(self, row_window: WindowSpec) -> Column:
        return lag(self.value).over(row_window)

    def summary(self, sort_key: Column) -> Column:
        return max_by(self.value, sort_key)

    def carried(self, summary: Column, summary_window: WindowSpec) -> Column:
        return lag(summary).over(summary_window)


class Lead(RunningFunction):
    """The next row's value, or null on a key's last row. Input values must be non-null."""

    def within_block(self, row_window: WindowSpec) -> Column:
        return lead(self.value).over(row_window)

    def summary(self, sort_key: Column) -> Column:
        return min_by(self.value, sort_key)

    def carried(self, summary: Column, summary_window: WindowSpec) -> Column:
        return lead(summary).over(summary_window)


def with_running_values(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    *passes: Mapping[str, RunningFunction],
) -> DataFrame:
    """Add running values per key, sorted ascending by ``order_cols``, which must be unique within a key.

    Each pass maps new column names to running functions and may reference columns from earlier passes. If
    ``key_cols`` is empty, the whole table is one group. ``df`` is computed once. Each pass reads a materialized
    copy and shuffles it once; block summaries are partially aggregated before their own shuffle.
    """
    with staged(df, "sequence") as staged_df, staged(
        _sample_block_boundaries(staged_df, key_cols, order_cols), "cuts"
    ) as boundaries_df:
        current_df = materialize(
            _with_block_id(staged_df, boundaries_df, key_cols, order_cols), "blocks"
        )
    for funcs in passes[:-1]:
        next_df = materialize(
            _apply_running_functions(current_df, key_cols, order_cols, funcs), "blocks"
        )
        release(current_df)
        current_df = next_df
    return _apply_running_functions(current_df, key_cols, order_cols, passes[-1]).drop(
        "_block"
    )


def _sample_block_boundaries(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return a single row holding the sampled block boundaries of the hot keys, in ascending order."""
    sample_size = min(BOUNDARIES_PER_TASK * task_slots(df.sparkSession), MAX_BOUNDARIES)
    sample = df.sample(sample_size / max(df.count(), sample_size), seed=0)
    samples_by_key = sample.groupBy(*key_cols).agg(
        collect_list(struct(*key_cols, *order_cols)).alias("_cuts")
    )
    hot_keys = samples_by_key.filter(size("_cuts") >= HOT_KEY_SAMPLE_THRESHOLD)
    return hot_keys.agg(sort_array(flatten(collect_list("_cuts"))).alias("cuts"))


def _with_block_id(
    df: DataFrame,
    boundaries_df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Add ``_block``: the number of boundaries at or before the row for hot keys, and null otherwise.

    The boundaries are passed as a scalar subquery to avoid embedding them in the query plan.
    """
    boundaries = boundaries_df.scalar()
    block_id = col("_block")
    sort_key = struct(*key_cols, *order_cols)
    df = df.withColumn("_block", lit(0))
    # Binary search: halve the step each iteration, advancing only if the boundary is at or before the row.
    for power in reversed(
        range(boundaries_df.select(size("cuts")).first()[0].bit_length())
    ):
        candidate_id = block_id + 2**power
        df = df.withColumn(
            "_block",
            when(get(boundaries, candidate_id - 1) <= sort_key, candidate_id).otherwise(
                block_id
            ),
        )

    def matches_row_key(boundary: Column) -> Column:
        return reduce(
            operator.and_,
            (boundary[name].eqNullSafe(col(name)) for name in key_cols),
            boundary.isNotNull(),
        )

    is_hot_key = matches_row_key(get(boundaries, block_id - 1)) | matches_row_key(
        get(boundaries, block_id)
    )
    return df.withColumn("_block", when(is_hot_key, block_id))


def _apply_running_functions(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    funcs: Mapping[str, RunningFunction],
) -> DataFrame:
    block_cols = [*key_cols, "_block"]
    row_window = Window.partitionBy(*block_cols).orderBy(*order_cols)
    summary_window = Window.partitionBy(*key_cols).orderBy("_block")
    sort_key = struct(*order_cols)

    within_block_exprs = {
        f"_within_{name}": func.within_block(row_window) for name, func in funcs.items()
    }
    carried_exprs = [
        func.carried(func.summary(sort_key), summary_window).alias(f"_carried_{name}")
        for name, func in funcs.items()
    ]
    result_exprs = [
        func.combine(col(f"_within_{name}"), col(f"_carried_{name}")).alias(name)
        for name, func in funcs.items()
    ]
    carried_df = (
        df.filter("_block IS NOT NULL").groupBy(*block_cols).agg(*carried_exprs)
    )
    return lookup_join(
        df.withColumns(within_block_exprs), broadcast(carried_df), block_cols
    ).select(*df.columns, *result_exprs)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
