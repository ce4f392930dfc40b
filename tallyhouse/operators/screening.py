"""Bloom-filtered joins for cases where few rows match.

A Bloom filter on the join keys identifies definite non-matches without a shuffle. The remaining rows go through a
regular join, so results are exact regardless of the false positive rate. Key comparisons are null-safe. Inputs are
read more than once, so they should be materialized.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tallyhouse.operators.bloom import flag_possible_matches
from tallyhouse.scratch import staged


def split_by_possible_match(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``keys`` and definite non-matches. Rows sharing a key stay together."""
    flagged = flag_possible_matches(rows, keys, "_may_match")
    return flagged.filter("_may_match").drop("_may_match"), flagged.filter(
        "NOT _may_match"
    ).drop("_may_match")


def semi_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that have a match in ``keys``."""
    candidates, _ = split_by_possible_match(rows, keys)
    return _join_keys(candidates, keys, "left_semi")


def anti_join_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return rows with no match in ``keys`` in two parts: Bloom filter false positives and the unshuffled remainder."""
    candidates, non_matches = split_by_possible_match(rows, keys)
    return _join_keys(candidates, keys, "left_anti"), non_matches


@contextmanager
def split_off_new(
    rows: DataFrame, stored: DataFrame, key: str
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the rows whose ``key`` may be duplicated or in ``stored``, and those whose key is definitely new and unique.

    Both DataFrames remain stable throughout the ``with`` block, even if the stored table changes.
    """
    incoming_keys = rows.select(key)
    stored_candidates, _ = split_by_possible_match(stored.select(key), incoming_keys)
    with staged(
        incoming_keys.union(stored_candidates)
        .groupBy(key)
        .count()
        .filter("count > 1")
        .select(key),
        "repeated",
    ) as duplicate_keys:
        yield split_by_possible_match(rows, duplicate_keys)


def _join_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Join on a struct so that ``keys`` is deduplicated and joined in one shuffle. ``rows`` should have no hot key."""
    key = struct(*keys.columns)
    return rows.join(keys.select(key.alias("_key")).distinct(), key == col("_key"), how)
