"""Column helpers shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
)


def sanitize_text(column: str) -> Column:
    """Cast ``column`` to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats any dots or backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add each field of ``struct_column`` as a top-level column, replacing any column of the same name."""
    temp_name = unique_column_name(df, "result")
    df = df.withColumn(temp_name, struct_column)
    return df.withColumns(
        {name: col(temp_name)[name] for name in df.schema[temp_name].dataType.names}
    ).drop(temp_name)


def filter_docs(
    docs: DataFrame, annotate: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter ``docs`` by a ``condition`` on the columns added by ``annotate``, returning the original rows.

    Only ``text`` is exposed to ``annotate`` by name, so its output can't overwrite any column of ``docs``.
    """
    packed = docs.select("text", struct(*map(quoted, docs.columns)).alias("_row"))
    return annotate(packed).filter(condition).select("_row.*")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it at each use in a lambda."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array by stride doubling (Hillis-Steele): O(n log n), not O(n^2)."""

    def apply_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc,
            lambda value, i: when(
                i >= stride, combine(acc[i - stride], value)
            ).otherwise(value),
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(array) + 1).cast("int")), array, apply_step
        )

    return let(values, scan)
