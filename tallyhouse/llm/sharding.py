"""Randomly shuffle a corpus and split it into shards, using a two-pass external shuffle.

The first pass partitions the rows by a seeded hash into buckets that fit in memory. The second shuffles each bucket
with Fisher-Yates and writes it. The concatenated buckets form a uniformly random permutation of all rows (Rao, 1961;
Sandelius, 1962), and the shards are equal contiguous ranges of it. The rows cross the network once.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tallyhouse.llm.columns import quoted
from tallyhouse.scratch import staged

BUCKET_BYTES = 32 << 20
# Minimum number of buckets, so that even a small corpus is processed in parallel.
MIN_BUCKETS = 64

_ROW_OVERHEAD_BYTES = 32
_COPIES_PER_TASK = 4096


def write_shards(
    docs: DataFrame,
    path: str,
    shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write ``docs`` in random order to the new directory ``path``, and return the written rows.

    Each row gets a ``shard`` and a ``slot``, its contiguous zero-based index in that shard. Shard sizes differ by at
    most one row. Output is partitioned as ``shard=S/bucket=B``; reading a shard by ascending bucket gives slot order.

    The order depends on the rows, ``seed`` and ``bucket_bytes``, not on how the input is partitioned. All columns
    are hashed, so null or duplicate ids and duplicate texts are distributed like any other rows, and exact duplicate
    rows each get their own slot. ``docs`` is read twice, first to compute sizes, so it must be deterministic.
    """
    columns = list(map(quoted, docs.drop("shard", "slot", "bucket").columns))
    values = [col(name).cast("string") for name in columns]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(
        lit(seed), *values, *(value.isNull() for value in values)
    ).alias("lot")
    row_bytes = sum(
        (coalesce(octet_length(value), lit(0)) for value in values),
        lit(_ROW_OVERHEAD_BYTES),
    )

    with staged(
        docs.groupBy(row_hash).agg(
            count("*").alias("copies"), F.sum(row_bytes).alias("bytes")
        ),
        "lots",
    ) as stats:
        num_buckets = max(
            MIN_BUCKETS,
            math.ceil((stats.agg(F.sum("bytes")).first()[0] or 0) / bucket_bytes),
        )
        bucket = pmod("lot", lit(num_buckets)).cast("int").alias("bucket")
        is_hot_key = (col("copies") > 1) & (col("bytes") > bucket_bytes / 8)
        with staged(stats.filter(is_hot_key).drop("bytes"), "crowds") as hot_keys:
            counts = (
                stats.filter(~is_hot_key)
                .drop("bytes")
                .union(_explode_salted_copies(hot_keys).withColumn("copies", lit(1)))
            )
            bucket_offsets = _compute_bucket_offsets(
                counts.groupBy(bucket).sum("copies"), num_buckets
            )
            bucketed = _salt_skewed_duplicates(
                docs.select(row_hash, struct(*columns).alias("row")), hot_keys
            ).select("*", bucket)
            schema = bucketed.selectExpr(
                "row", "bucket", "0 AS shard", "0L AS slot"
            ).schema
            sharded = (
                bucketed.groupBy("bucket")
                .applyInArrow(
                    lambda table: _shuffle_bucket(table, bucket_offsets, shards, seed),
                    schema,
                )
                .select("row.*", "slot", "shard", "bucket")
            )
            ordered = sharded.sortWithinPartitions("shard", "bucket", "slot")
            ordered.write.partitionBy("shard", "bucket").parquet(
                path, compression="zstd"
            )
    return docs.sparkSession.read.schema(sharded.schema).parquet(path).drop("bucket")


def _salt_skewed_duplicates(hashed_df: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Salt the hashes of heavily duplicated rows, which would otherwise share a hash and skew one bucket."""
    distinct_hot_rows = hashed_df.join(hot_keys, "lot").dropDuplicates(["lot"])
    return hashed_df.join(hot_keys, "lot", "left_anti").unionByName(
        _explode_salted_copies(distinct_hot_rows)
    )


def _explode_salted_copies(df: DataFrame) -> DataFrame:
    """Replicate each row ``copies`` times, spreading the work across tasks, and salt each copy's hash with its index."""
    chunk_starts = sequence(lit(0), col("copies") - 1, lit(_COPIES_PER_TASK))
    chunks = df.withColumn("number", explode(chunk_starts)).repartition("lot", "number")
    salts = sequence("number", least("copies", col("number") + _COPIES_PER_TASK) - 1)
    exploded = chunks.withColumn("number", explode(salts))
    return exploded.withColumn("lot", xxhash64("lot", "number")).drop(
        "number", "copies"
    )


def _compute_bucket_offsets(bucket_counts: DataFrame, num_buckets: int) -> np.ndarray:
    """Return each bucket's starting row offset, followed by the total row count. Takes 25 MB for 100 TB of rows."""
    bucket_ids, counts = (
        column.to_numpy() for column in bucket_counts.toArrow().columns
    )
    sizes = np.zeros(num_buckets + 1, np.int64)
    sizes[bucket_ids + 1] = counts
    return sizes.cumsum()


def _shuffle_bucket(
    table: pa.Table, bucket_offsets: np.ndarray, shards: int, seed: int
) -> pa.Table:
    bucket = table["bucket"][0].as_py()
    # Input order is nondeterministic, so sort by row hash first to make task retries produce the same result.
    order = fisher_yates_shuffle(
        np.argsort(table["lot"].to_numpy()).tolist(),
        np.random.default_rng([seed % 2**64, bucket]),
    )
    positions = bucket_offsets[bucket] + np.arange(len(order))
    shard_offsets = -(-np.arange(shards) * bucket_offsets[-1] // shards)
    shard_ids = np.searchsorted(shard_offsets, positions, "right") - 1
    shuffled = (
        table.drop_columns("lot")
        .take(order)
        .append_column("shard", pa.array(shard_ids, pa.int32()))
    )
    return shuffled.append_column(
        "slot", pa.array(positions - shard_offsets[shard_ids])
    )


def fisher_yates_shuffle(items: list, rng: np.random.Generator) -> list:
    """Shuffle ``items`` in place so that every permutation is equally likely, and return the list."""
    for i, j in enumerate(rng.integers(np.arange(len(items)), len(items)).tolist()):
        items[i], items[j] = items[j], items[i]
    return items
