"""Column helpers for validating, summing and rounding monetary amounts."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

# Amounts that differ by at most this tolerance are considered equal.
MONEY_TOLERANCE = 0.005


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < math.inf, number)


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 if there are no non-null values."""
    if where is not None:
        value = when(where, col(value) if isinstance(value, str) else value)
    return coalesce(F.sum(value), lit(0))


def round_to_cents(amount: Column | str) -> Column:
    """Round ``amount`` to two decimal places."""
    return F.round(amount, 2)
