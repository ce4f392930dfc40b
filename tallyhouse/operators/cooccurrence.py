"""Metrics on the co-occurrence graph of group members, computed without materialising its edges.

A group of k members has k² edges. However, the sum over a member's neighbours in a group is the group total
minus its own value, so multiplying by the adjacency matrix is linear in the number of memberships.

``groups`` has ``members``, an array of distinct node IDs, and ``weight``, the number of times that set occurs.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize, release, staged
from tallyhouse.session import task_slots


def count_neighbours(groups: DataFrame) -> DataFrame:
    """Count the distinct neighbours of each ``node`` from the union of its groups.

    There is one row per membership, so hot nodes are salted: partial unions are built in many tasks, then merged.
    """
    salt = pmod(xxhash64("members"), lit(task_slots(groups.sparkSession)))
    memberships = groups.select(explode("members").alias("node"), "members")
    merged = _union_sets_per_node(
        _union_sets_per_node(memberships.repartition("node", salt)).repartition("node")
    )
    return merged.select("node", (size("members") - 1).cast("long").alias("neighbours"))


def _union_sets_per_node(member_sets: DataFrame) -> DataFrame:
    """Union ``members`` per node within each partition. A task holds only one batch and its last node's union."""

    # Nested so that it is pickled by value and executors don't need the package installed.
    def union_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            exploded = pa.concat_tables(
                pa.table(
                    {
                        "node": chunk[0].take(pc.list_parent_indices(chunk[1])),
                        "member": chunk[1].flatten(),
                    }
                )
                for chunk in (*pending, batch)
            )
            merged = exploded.group_by("node", use_threads=False).aggregate(
                [("member", "distinct")]
            )
            merged = merged.select(["node", "member_distinct"]).rename_columns(
                ["node", "members"]
            )
            is_last_node = pc.equal(merged["node"], batch["node"][-1])
            pending = merged.filter(is_last_node).to_batches()
            yield from merged.filter(pc.invert(is_last_node)).to_batches()
        yield from pending

    return member_sets.sortWithinPartitions("node").mapInArrow(
        union_batches, "node BIGINT, members ARRAY<BIGINT>"
    )


def page_rank(
    nodes: DataFrame, groups: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Add each ``node``'s weighted PageRank ``score``, to a relative error of at most ``tolerance``.

    Dangling nodes distribute their score uniformly, so every node gets the same ``base_score`` from
    them and from teleportation. As multiples of that base score, the scores of connected nodes then solve
    ``x = 1 + damping * W (x / degree)``, where W is the weighted adjacency matrix.
    """
    degrees = materialize(
        groups.select(
            explode("members").alias("node"),
            (col("weight") * (size("members") - 1)).alias("links"),
        )
        .groupBy("node")
        .agg(F.sum("links").cast("double").alias("degree"))
        .filter("degree > 0"),
        "degrees",
    )
    num_nodes = max(nodes.count(), 1)
    num_connected = degrees.count()
    base_score = (1 - damping) / (num_nodes - damping * (num_nodes - num_connected))
    multiples = _solve_conjugate_gradient(groups, degrees, damping, tolerance)
    release(degrees)
    score = coalesce("multiple", lit(1.0)) * base_score
    return (
        nodes.join(multiples, "node", "left")
        .withColumn("score", score)
        .drop("multiple")
    )


def _solve_conjugate_gradient(
    groups: DataFrame, degrees: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Solve ``(D - damping * W) y = 1`` by conjugate gradients, storing each vector as a column of one node table.

    Uses the Chronopoulos and Gear (1989) variant, in which each iteration makes one pass over the memberships and
    collects only three scalars to the driver.
    """
    degree = col("degree")
    residual = col("residual")
    matvec = col("pushed")
    preconditioned = residual / degree
    groups_with_id = groups.filter("size(members) > 1").withColumn(
        "group", monotonically_increasing_id()
    )
    zeros = dict.fromkeys(("solution", "direction", "pushed_direction"), lit(0.0))
    state = degrees.withColumns(zeros | {"residual": lit(1.0)})
    scratch_tables = []
    rho = float("inf")
    alpha = 1.0

    with staged(
        groups_with_id.select("group", "weight", explode("members").alias("node")),
        "members",
    ) as memberships:
        while True:
            neighbour_sums = _multiply_adjacency(
                memberships, state.select("node", preconditioned.alias("part"))
            )
            with_matvec = state.join(neighbour_sums, "node").withColumn(
                "pushed", residual - damping * col("received")
            )
            state = materialize(with_matvec.drop("received"), "scores")
            release(*scratch_tables)
            scratch_tables, previous_rho = [state], rho
            aggregates = (
                F.max(F.abs(residual)),
                F.sum(residual * preconditioned),
                F.sum(matvec * preconditioned),
            )
            max_residual, rho, curvature = state.agg(*aggregates).first()
            if (max_residual or 0) <= tolerance:
                return state.select(
                    "node", (col("solution") * degree).alias("multiple")
                )
            beta = rho / previous_rho
            alpha = rho / (curvature - beta * rho / alpha)
            direction = preconditioned + beta * col("direction")
            direction_matvec = matvec + beta * col("pushed_direction")
            updates = {
                "solution": col("solution") + alpha * direction,
                "residual": residual - alpha * direction_matvec,
            }
            state = state.withColumns(
                updates | {"direction": direction, "pushed_direction": direction_matvec}
            )


def _multiply_adjacency(memberships: DataFrame, vector: DataFrame) -> DataFrame:
    """Compute ``W @ vector`` as ``received``: each ``node``'s weighted sum over the other members of its groups."""
    neighbour_sum = F.sum("part").over(Window.partitionBy("group")) - col("part")
    return (
        lookup_join(memberships, vector, ["node"], "inner")
        .select("node", (col("weight") * neighbour_sum).alias("received"))
        .groupBy("node")
        .agg(F.sum("received").alias("received"))
    )
