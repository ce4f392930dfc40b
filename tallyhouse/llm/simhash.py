"""Near-duplicate detection with SimHash (Charikar, 2002): texts sharing most shingles share most fingerprint bits."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, struct, xxhash64

from tallyhouse.llm.batches import value_udf
from tallyhouse.llm.columns import quoted, unique_column_name
from tallyhouse.llm.pigeonhole import BIT_GROUPS, find_spanning_edges
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize, release, staged

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash fingerprint of UTF-8 text.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on ASCII whitespace,
    and only A-Z are lowercased. A text with fewer than ``shingle_words`` words forms a single shingle, and a text
    with no words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bit_groups: int = BIT_GROUPS,
) -> DataFrame:
    """Return each row's ``doc_id``, the ``fingerprint`` of its ``text``, and its cluster's ``component_id``.

    Clusters are the connected components of fingerprints within Hamming distance ``max_distance``, and
    ``component_id`` is the smallest ``doc_id`` in the cluster. Null and empty texts have fingerprint 0, which is
    clustered like any other. Rows with a null id are clustered too, but never supply the ``component_id``. No other
    columns are returned, so texts are never shuffled, and fingerprints are deduplicated before the search.
    """
    fingerprints = materialize(
        docs.select("doc_id", _fingerprint(shingle_words)), "fingerprints"
    )
    clusters = _cluster_fingerprints(fingerprints, "doc_id", max_distance, bit_groups)
    linked = clusters.filter(isnotnull("group"))
    linked_ids = lookup_join(
        linked.drop("first"),
        linked.groupBy("group").agg(F.min("first").alias("first")),
        ["group"],
    )
    component_ids = (
        clusters.filter(isnull("group")).unionByName(linked_ids).drop("group")
    )
    return lookup_join(fingerprints, component_ids, ["fingerprint"]).withColumnRenamed(
        "first", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bit_groups: int = BIT_GROUPS,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster of :func:`near_duplicate_groups`.

    The row with the smallest ``doc_id`` is kept, with nulls sorting last. Ties are broken by text hash, and
    arbitrarily among rows with the same id and text. The texts are shuffled once.
    """
    key_col = unique_column_name(docs, "identity")
    row_key = struct(
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )
    with staged(
        docs.select(row_key.alias(key_col), _fingerprint(shingle_words)), "fingerprints"
    ) as fingerprints:
        clusters = _cluster_fingerprints(
            fingerprints, key_col, max_distance, bit_groups
        )
    keys_to_keep = clusters.groupBy(coalesce("group", "fingerprint")).agg(
        F.min("first").alias(key_col)
    )
    # With identical join key types, the join reuses the dropDuplicates shuffle, which also removes key skew.
    deduplicated = docs.withColumn(
        key_col, row_key.cast(keys_to_keep.schema[key_col].dataType)
    ).dropDuplicates([key_col])
    return deduplicated.join(keys_to_keep, key_col, "left_semi").select(
        *map(quoted, docs.columns)
    )


def _fingerprint(shingle_words: int) -> Column:
    simhash_udf = value_udf(partial(simhash, shingle_words=shingle_words), "long")
    return simhash_udf(col("text").cast("string").cast("binary")).alias("fingerprint")


def _cluster_fingerprints(
    fingerprints: DataFrame, order_col: str, max_distance: int, bit_groups: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum ``order_col`` (``first``) and its cluster (``group``).

    ``group`` is the cluster's representative fingerprint, or null if the fingerprint has no neighbours.
    """
    with staged(
        fingerprints.groupBy("fingerprint").agg(F.min(order_col).alias("first")),
        "distinct",
    ) as distinct:
        edges = find_spanning_edges(
            distinct.select("fingerprint"), max_distance, bit_groups
        )
        grouped = distinct.join(
            connected_components(edges).toDF("fingerprint", "group"),
            "fingerprint",
            "left",
        )
        clusters = materialize(grouped, "groups")
    release(edges)
    return clusters
