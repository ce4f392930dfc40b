"""A blocked Bloom filter stored as a table of 64-bit words, so that no task has to hold a large filter in full.

All bits for a value are in one word, so building the filter is an aggregation and probing it is an equi-join.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

# Together these give a false positive rate under 1% at about 2.6 stored bytes per value.
VALUES_PER_WORD = 5
BITS_PER_VALUE = 6

# Caps the broadcast filter's size regardless of data volume. False positives exceed 1% above five million keys.
PREFILTER_WORDS = 2**20


def build_filter(df: DataFrame, column: str) -> DataFrame:
    """Build a filter on ``column``, with a row per non-zero word: ``word``, ``bits`` and filter length in ``words``."""
    num_words = df.count() // VALUES_PER_WORD + 1
    return (
        df.groupBy(_word_index(column, num_words).alias("word"))
        .agg(
            bit_or(_bit_mask(column)).alias("bits"),
            lit(num_words).cast("long").alias("words"),
        )
        .sortWithinPartitions("word")
    )


def probe_filter(
    df: DataFrame, column: str, bloom: DataFrame, output_column: str
) -> DataFrame:
    """Add a boolean ``output_column`` that is false only if the row's value is definitely not in the filter."""
    size_row = bloom.select("words").first()
    mask = _bit_mask(column)
    return (
        df.withColumn("word", _word_index(column, size_row.words if size_row else 1))
        .join(bloom, "word", "left")
        .select(
            *df.columns,
            col("bits").bitwiseAND(mask).eqNullSafe(mask).alias(output_column)
        )
    )


def flag_possible_matches(
    df: DataFrame, keys: DataFrame, output_column: str
) -> DataFrame:
    """Add a boolean ``output_column`` that is false only if no row of ``keys`` matches. ``df`` is not shuffled."""
    key = struct(*keys.columns)
    word_index = _word_index(key, PREFILTER_WORDS)
    mask = _bit_mask(key)
    bloom = keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    probed = df.join(broadcast(bloom), word_index == col("_word"), "left")
    return probed.select(
        *df.columns, col("_bits").bitwiseAND(mask).eqNullSafe(mask).alias(output_column)
    )


def _word_index(column: Column | str, num_words: int) -> Column:
    return pmod(xxhash64(column), num_words)


def _bit_mask(column: Column | str) -> Column:
    """Return the value's bit mask within its word. Each 6-bit slice of a second hash selects one of the 64 bits."""
    second_hash = xxhash64(column, lit("bits"))
    lowest_bit = lit(1).cast("long")
    positions = (
        shiftright(second_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_VALUE)
    )
    bits = (call_function("shiftleft", lowest_bit, position) for position in positions)
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
