"""Parse the exchange-rate CSV files (naira per US dollar)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_csv, substring, when

from tallyhouse.functions.money import finite_or_null
from tallyhouse.functions.text import is_blank
from tallyhouse.operators.normalize import compute_once
from tallyhouse.sources.live import to_quarantine_rows

HEADER = "date,USDNGN"
RATE_SCHEMA = "rate_date DATE, usdngn DOUBLE"

_RATE_LINE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d,\d+(?:\.\d+)?\z"


def quotes(lines: DataFrame) -> DataFrame:
    """Return the highest valid ``usdngn`` quote for each ``rate_date``."""
    return (
        _parse_rate_lines(lines)
        .filter("is_quote")
        .groupBy("quote.rate_date")
        .agg(F.max("quote.usdngn").alias("usdngn"))
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return quarantine rows for the lines that aren't blank, the header, or a valid date with a positive rate."""
    is_expected = col("is_quote") | (col("line_text") == HEADER) | is_blank("line_text")
    return to_quarantine_rows(
        _parse_rate_lines(lines).withColumn("problem", when(~is_expected, "bad_rate")),
        reason="problem",
    )


def _parse_rate_lines(lines: DataFrame) -> DataFrame:
    # Validate first: the CSV parser would accept padding, quoted fields and invalid dates such as February 30.
    is_valid_date = substring("line_text", 1, 10).try_cast("date").isNotNull()
    quote = when(
        col("line_text").rlike(_RATE_LINE_PATTERN) & is_valid_date,
        from_csv("line_text", RATE_SCHEMA),
    )
    is_quote = (finite_or_null(col("quote.usdngn")) > 0).eqNullSafe(True)
    return compute_once(lines, quote=quote).withColumn("is_quote", is_quote)
