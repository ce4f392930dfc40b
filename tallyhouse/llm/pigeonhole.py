"""Hamming distance self-join of 64-bit fingerprints, using the generalised pigeonhole principle (Qin et al., 2018).

Split the bits into ``m`` groups and give each a radius, -1 meaning "skip", so that the radii sum to
``distance - m + 1``. Two fingerprints within the distance are then within the radius in at least one group. Any such
allocation is valid, so each fingerprint uses the one with the lowest expected cost, found by dynamic programming. It
then probes every bucket within its radii, and each candidate is verified on all 64 bits. There are no false negatives.

A skewed bucket is split into tiles of bounded size, each with a subset of its indexed fingerprints and its probes.
Tasks return a spanning forest of the verified edges, so a large near-duplicate cluster never emits all its pairs.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    xxhash64,
)

from tallyhouse.llm.batches import concat_ranges, slices
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize, staged
from tallyhouse.session import task_slots

BIT_GROUPS = 3
TILE_SIZE = 4096
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 100
# Maximum buckets a fingerprint probes per group, unless the distance threshold requires more.
MAX_PROBES = 10_000

_BITS = 64
_HISTOGRAM_BITS = 11
_ROWS_PER_SHARD = 200_000
_PAIRS_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class BitGroup:
    """A group of bit positions, split into runs small enough for a full histogram of their values.

    ``nearby[r][v, d]`` is the fraction of all fingerprints that differ from ``v`` in exactly ``d`` bits of run ``r``.
    """

    runs: list[np.ndarray]
    nearby: list[np.ndarray]

    @property
    def bits(self) -> np.ndarray:
        return np.concatenate(self.runs)

    def costs(self, fingerprints: np.ndarray, num_fingerprints: int) -> np.ndarray:
        """Estimate the cost of probing and verifying candidates, assuming the runs are independent.

        Entry ``[f, r + 1]`` is the cost for fingerprint ``f`` at radius ``r``.
        """
        radii = range(self.nearby[0].shape[1])
        pmf = np.eye(1, len(radii))
        for bits, distance_pmf in zip(self.runs, self.nearby):
            run_pmf = distance_pmf[extract_bits(fingerprints, bits)]
            pmf = np.column_stack(
                [(pmf[:, : d + 1] * run_pmf[:, d::-1]).sum(axis=1) for d in radii]
            )
        probe_counts = np.array([math.comb(len(self.bits), radius) for radius in radii])
        return np.pad(
            (num_fingerprints * pmf + PROBE_COST * probe_counts).cumsum(axis=1),
            ((0, 0), (1, 0)),
        )


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    num_groups: int = BIT_GROUPS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return edges ``a``, ``b`` that span the connected components of the distinct ``fingerprint`` values.

    The components are the same as for the full set of pairs within ``max_distance``. The bits are split into at most
    ``num_groups`` groups; see :func:`choose_num_groups`. Neither ``num_groups`` nor ``tile_size`` affects connectivity.
    """
    if not 2 <= num_groups <= _BITS:
        raise ValueError(f"bit_groups must be from 2 to {_BITS}")
    num_fingerprints = fingerprints.count()
    num_groups = choose_num_groups(num_fingerprints, num_groups)
    max_width = math.ceil(_BITS / num_groups)
    radius_limit = sum(
        math.comb(max_width, radius) <= MAX_PROBES
        for radius in range(1, max_width // 2)
    )
    max_radius = min(max_distance, max(radius_limit, max_distance // num_groups))
    groups = _build_bit_groups(
        fingerprints, max(num_fingerprints, 1), num_groups, max_radius
    )

    def build_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            radii = allocate_radii(
                [group.costs(values, num_fingerprints) for group in groups],
                max_distance,
            )
            for group_id, group in enumerate(groups):
                buckets = group_id << 32 | extract_bits(values, group.bits)
                yield pa.record_batch(
                    [values, buckets, radii[group_id]],
                    ["fingerprint", "bucket", "radius"],
                )

    with staged(
        fingerprints.mapInArrow(
            build_index, "fingerprint long, bucket long, radius long"
        ),
        "homes",
    ) as index_df:
        flip_masks = fingerprints.sparkSession.createDataFrame(
            _build_flip_masks(groups, max_radius)
        )
        with staged(
            _find_skewed_buckets(index_df, flip_masks, tile_size), "crowded"
        ) as skewed_buckets:
            probes = _replicate_to_tiles(
                _generate_probes(index_df, flip_masks), skewed_buckets, is_probe=True
            )
            entries = _replicate_to_tiles(
                index_df, skewed_buckets, is_probe=False
            ).union(probes)
            num_shards = max(
                4 * task_slots(index_df.sparkSession),
                entries.count() // _ROWS_PER_SHARD,
            )
            sharded = entries.withColumn(
                "shard", pmod(xxhash64("bucket", "tile"), lit(num_shards)).cast("int")
            )
            edges = sharded.groupBy("shard").applyInArrow(
                lambda table: _verify_candidates(table, max_distance), "a long, b long"
            )
            return materialize(edges, "near-links")


def choose_num_groups(num_fingerprints: int, max_groups: int) -> int:
    """Choose the number of groups, up to ``max_groups``, so that each has about one bucket per fingerprint.

    Fewer groups mean more probes but fewer false-positive candidates, which would otherwise grow quadratically.
    """
    return min(max_groups, math.ceil(_BITS / max(num_fingerprints.bit_length(), 1)))


def extract_bits(fingerprints: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Pack the bits at the given positions of each fingerprint into an integer."""
    return _unpack_bits(fingerprints)[:, bits] @ (1 << np.arange(len(bits)))


def group_correlated_bits(correlation: np.ndarray, num_groups: int) -> list[np.ndarray]:
    """Greedily partition the bits into groups of near-equal size by correlation.

    Each group starts with the most correlated unassigned bit and adds the bits most correlated with its members.
    This confines bucket skew to a few groups, which get small radii, and keeps the others selective.
    """
    abs_corr = np.abs(correlation - np.diag(np.diag(correlation)))
    unassigned, groups = list(range(_BITS)), []
    for slots in np.array_split(unassigned, num_groups):
        members = []
        for _ in slots:
            members.append(
                unassigned.pop(
                    int(
                        abs_corr[np.ix_(unassigned, members or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        groups.append(np.array(members))
    return groups


def allocate_radii(costs: list[np.ndarray], max_distance: int) -> np.ndarray:
    """Return the minimum-cost radii, where ``[g, f]`` is the radius in group ``g`` for fingerprint ``f``.

    A radius ``r`` uses ``r + 1`` units of a total budget of ``max_distance + 1``, and costs ``costs[g][f, r + 1]``.
    """
    rows = np.arange(len(costs[0]))
    budget = max_distance + 1
    min_costs = np.tile(np.r_[0, np.full(budget, np.inf)], (len(rows), 1))
    choices = []
    for cost in costs:
        totals = np.full((cost.shape[1], *min_costs.shape), np.inf)
        for units in range(cost.shape[1]):
            totals[units, :, units:] = (
                min_costs[:, : budget + 1 - units] + cost[:, [units]]
            )
        min_costs = totals.min(axis=0)
        choices.append(totals.argmin(axis=0))

    remaining, radii = np.full(len(rows), budget), []
    for choice in reversed(choices):
        radii.append(choice[rows, remaining] - 1)
        remaining = remaining - choice[rows, remaining]
    return np.stack(radii[::-1])


def _unpack_bits(fingerprints: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        fingerprints.astype("<i8").view(np.uint8), bitorder="little"
    ).reshape(-1, _BITS)


def _build_bit_groups(
    fingerprints: DataFrame, num_fingerprints: int, num_groups: int, max_radius: int
) -> list[BitGroup]:
    def count_cooccurrences(values: np.ndarray) -> np.ndarray:
        bits = _unpack_bits(values).astype(np.float64)
        return bits.T @ bits

    joint_probs = (
        _aggregate_counts(fingerprints, count_cooccurrences) / num_fingerprints
    )
    means = np.diag(joint_probs)
    stddevs = np.sqrt(means * (1 - means)) + 1e-9
    grouped = group_correlated_bits(
        (joint_probs - np.outer(means, means)) / np.outer(stddevs, stddevs), num_groups
    )
    runs = [
        np.array_split(bits, math.ceil(len(bits) / _HISTOGRAM_BITS)) for bits in grouped
    ]

    def build_histograms(values: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                np.bincount(extract_bits(values, bits), minlength=1 << _HISTOGRAM_BITS)
                for bits in sum(runs, [])
            ]
        )

    def compute_distance_pmf(frequencies: np.ndarray) -> np.ndarray:
        values = np.arange(len(frequencies))
        masks_by_distance = (
            values[np.bitwise_count(values) == distance]
            for distance in range(max_radius + 1)
        )
        return np.column_stack(
            [
                frequencies[values[:, None] ^ masks].sum(axis=1)
                for masks in masks_by_distance
            ]
        )

    histograms = iter(
        _aggregate_counts(fingerprints, build_histograms) / num_fingerprints
    )
    return [
        BitGroup(
            group_runs, [compute_distance_pmf(next(histograms)) for _ in group_runs]
        )
        for group_runs in runs
    ]


def _aggregate_counts(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``count_fn`` to every batch of fingerprints and sum the resulting fixed-shape count arrays."""
    zeros = count_fn(np.zeros(0, np.int64)).astype(np.int64)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (
                count_fn(batch["fingerprint"].to_numpy()).astype(np.int64)
                for batch in batches
            ),
            zeros,
        ).ravel()
        yield pa.record_batch(
            [np.flatnonzero(counts), counts[counts != 0]], ["cell", "n"]
        )

    totals = (
        fingerprints.mapInArrow(count_partition, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    cells, counts = (column.to_numpy() for column in totals.columns)
    return np.bincount(cells, counts, zeros.size).reshape(zeros.shape)


def _build_flip_masks(groups: list[BitGroup], max_radius: int) -> pa.Table:
    """Build all XOR masks that flip at most ``radius`` bits, for each group and radius.

    The table's size depends only on the parameters.
    """
    rows = []
    for group_id, group in enumerate(groups):
        single_bit_masks, masks = [1 << bit for bit in range(len(group.bits))], []
        for radius in range(max_radius + 1):
            masks = masks + [
                sum(flipped) for flipped in combinations(single_bit_masks, radius)
            ]
            rows.append({"group": group_id, "radius": radius, "flips": masks})
    return pa.Table.from_pylist(rows)


def _with_flip_masks(index_df: DataFrame, flip_masks: DataFrame) -> DataFrame:
    return index_df.withColumn("group", shiftright("bucket", 32)).join(
        broadcast(flip_masks), ["group", "radius"]
    )


def _generate_probes(
    index_df: DataFrame, flip_masks: DataFrame, condition: Column | None = None
) -> DataFrame:
    filtered = _with_flip_masks(index_df, flip_masks).filter(
        lit(True) if condition is None else condition
    )
    return filtered.withColumn("flips", explode("flips")).withColumn(
        "bucket", expr("bucket ^ flips")
    )


def _find_skewed_buckets(
    index_df: DataFrame, flip_masks: DataFrame, tile_size: int
) -> DataFrame:
    """Return each skewed bucket's number of splits on the build side (``residents``) and probe side (``visitors``).

    Probing is symmetric: a bucket is probed by as many source buckets as each source probes. Sources that emit at
    most ``tile_size`` probes each can therefore add at most one tile per radius to any bucket, so only the larger
    sources need to be expanded.
    """
    sizes = index_df.groupBy("bucket", "radius").count()
    build_counts = sizes.select(
        "bucket", col("count").alias("residents"), lit(0).alias("visitors")
    )
    probe_counts = _generate_probes(
        sizes, flip_masks, col("count") * size("flips") > tile_size
    ).select("bucket", lit(0), "count")
    num_splits = (
        (floor(F.sum(side) / tile_size) + 1).alias(side)
        for side in ("residents", "visitors")
    )
    return (
        build_counts.union(probe_counts)
        .groupBy("bucket")
        .agg(*num_splits)
        .filter("residents * visitors > 1")
    )


def _replicate_to_tiles(
    df: DataFrame, skewed_buckets: DataFrame, is_probe: bool
) -> DataFrame:
    """Hash each row to one split of its join side, and replicate it to one tile per split of the other side."""
    side, other_side = (
        ("visitors", "residents") if is_probe else ("residents", "visitors")
    )
    joined = lookup_join(
        df.select("bucket", "fingerprint"), skewed_buckets, ["bucket"]
    ).fillna(1, [side, other_side])
    replicated = joined.withColumn(
        "other_share", explode(sequence(lit(0), col(other_side) - 1))
    )
    split_ids = {
        side: pmod(xxhash64("fingerprint"), side),
        other_side: col("other_share"),
    }
    tile = split_ids["residents"] * col("visitors") + split_ids["visitors"]
    return replicated.select(
        "bucket", tile.alias("tile"), "fingerprint", lit(is_probe).alias("is_probe")
    )


def _verify_candidates(table: pa.Table, max_distance: int) -> pa.Table:
    """Compare each probe with the build-side rows of its tile, and link matches to their component's minimum."""
    # A tile key collision is harmless: it only causes extra comparisons.
    tiles = table["tile"].to_numpy() << 38 ^ table["bucket"].to_numpy()
    values, nodes = np.unique(table["fingerprint"].to_numpy(), return_inverse=True)
    is_probe = table["is_probe"].to_numpy()
    order = np.argsort(tiles[~is_probe])
    build_tiles = tiles[~is_probe][order]
    build_nodes = nodes[~is_probe][order]
    probe_nodes = nodes[is_probe]
    starts = np.searchsorted(build_tiles, tiles[is_probe])
    counts = np.searchsorted(build_tiles, tiles[is_probe], "right") - starts

    roots = np.arange(len(values))
    for chunk in slices(counts, _PAIRS_AT_ONCE):
        a = probe_nodes[chunk].repeat(counts[chunk])
        b = build_nodes[concat_ranges(starts[chunk], counts[chunk])]
        is_match = (
            np.bitwise_count((values[a] ^ values[b]).view(np.uint64)) <= max_distance
        )
        roots = _union_components(roots, a[is_match], b[is_match])
    has_parent = roots != np.arange(len(values))
    return pa.table({"a": values[has_parent], "b": values[roots[has_parent]]})


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    while (needs_merge := roots[a] != roots[b]).any():
        a = roots[a[needs_merge]]
        b = roots[b[needs_merge]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
