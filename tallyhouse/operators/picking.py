"""First, last and top-N row selection per key, with map-side reduction before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key, ordered by ``order_cols``. Also supports streaming DataFrames."""
    return _select_row_per_key(max_by, df, key_cols, order_cols)


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, ordered by ``order_cols``."""
    return _select_row_per_key(min_by, df, key_cols, order_cols)


def top_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows per key, with the row number in ``position``.

    Spark applies limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` on the map side too.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_cols))
    return df.withColumn("position", row_number).filter(col("position") <= limit)


def _select_row_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[Column | str],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in key_cols]
    selected_row = agg_func(struct(*value_cols), struct(*order_cols))
    return (
        df.groupBy(*key_cols)
        .agg(selected_row.alias("picked"))
        .select(*key_cols, "picked.*")
    )
