"""Fingerprints for compression-based text similarity, using Lempel-Ziv phrase sets (Raff and Nicholas, 2017).

A text is parsed into phrases, each the shortest string that isn't yet in the text's dictionary. Its fingerprint is
a bottom-k MinHash signature of those phrases, used to estimate the Jaccard similarity of two dictionaries.
"""

from functools import partial

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    concat,
    element_at,
    lit,
    regexp_extract_all,
    sort_array,
    when,
)

from tallyhouse.llm.batches import value_udf
from tallyhouse.llm.columns import let, sanitize_text

# The standard error of a similarity estimate is at most 0.5 / sqrt(SIGNATURE_SIZE).
SIGNATURE_SIZE = 128


def add_fingerprints(
    docs: DataFrame,
    text: str = "text",
    output: str = "fingerprint",
    size: int = SIGNATURE_SIZE,
) -> DataFrame:
    """Add the column ``output``: the ``size`` smallest phrase hashes of each text, 8 hex digits each, ascending.

    Equal texts have equal fingerprints. A text with fewer than ``size`` phrases gets a shorter fingerprint, and an
    empty or null text gets the empty string.
    """
    return docs.withColumn(
        output, value_udf(partial(_signature, size=size), "string")(sanitize_text(text))
    )


def estimate_similarity(
    left: Column | str, right: Column | str, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two texts' phrase sets from fingerprints of the given ``size``.

    The result is exact if the union has at most ``size`` phrases, 1 for two empty texts, and null if either
    fingerprint is null. Only built-in functions are used, so comparing stored fingerprints needs no Python UDF.
    """

    def estimate_jaccard(hashes: Column) -> Column:
        def overlap_ratio(sample: Column) -> Column:
            num_distinct = array_size(sample)
            num_occurrences = array_size(
                F.filter(hashes, lambda value: value <= element_at(sample, -1))
            )
            return when(num_distinct == 0, 1.0).otherwise(
                (num_occurrences - num_distinct) / num_distinct
            )

        # The smallest hashes of the union are a uniform sample of it. Hashes in the intersection appear twice.
        return let(F.slice(array_distinct(hashes), 1, size), overlap_ratio)

    return let(
        sort_array(regexp_extract_all(concat(left, right), lit(".{8}"), 0)),
        estimate_jaccard,
    )


def extract_phrases(text: str) -> set[str]:
    """Return the Lempel-Ziv phrase dictionary of ``text``. Any trailing partial phrase is already in it."""
    dictionary, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in dictionary:
            dictionary.add(phrase)
            phrase = ""
    return dictionary


def _signature(text: str, size: int) -> str:
    hashes = np.sort(
        np.fromiter(map(xxhash.xxh32_intdigest, extract_phrases(text)), np.int64)
    )
    return hashes[np.diff(hashes, prepend=-1) > 0][:size].astype(">u4").tobytes().hex()
