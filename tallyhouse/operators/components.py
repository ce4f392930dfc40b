"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each step relabels every node with its representative: the node with the lowest hash among itself and its neighbours.
Nodes with the same label are merged and self-loops are dropped, so the graph shrinks by a constant factor per step
and even a long chain needs only a logarithmic number of steps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges (``a``, ``b``) to a representative of its ``component``, ignoring self-loops."""
    label_mappings = []
    edges = materialize(_deduplicate_edges(edges), "links")
    while not edges.isEmpty():
        representatives = _choose_representatives(edges, step=len(label_mappings))
        # Pointer jumping (taking the representative's own representative) shrinks a chain about twice as fast.
        labels = materialize(
            _relabel_nodes(representatives, "component", representatives), "names"
        )
        label_mappings.append(labels)
        contracted = materialize(
            _deduplicate_edges(
                _relabel_nodes(_relabel_nodes(edges, "a", labels), "b", labels)
            ),
            "links",
        )
        release(edges)
        edges = contracted

    # Compose the mappings in reverse, so that each is joined only with the smaller ones from later steps.
    components = (
        label_mappings.pop() if label_mappings else edges.toDF("node", "component")
    )
    for labels in reversed(label_mappings):
        components = _relabel_nodes(labels, "component", components)
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def _choose_representatives(edges: DataFrame, step: int) -> DataFrame:
    """Map each node to the lowest-hash node among itself and its neighbours. Hashing keeps retries deterministic."""
    priorities = (
        struct(xxhash64(endpoint, lit(step)).alias("lot"), col(endpoint).alias("name"))
        for endpoint in ("a", "b")
    )
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), least(*priorities).alias("lowest")
        )
        .groupBy("node")
        .agg(F.min("lowest")["name"].alias("component"))
    )


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = lookup_join(df, labels.toDF(column, "renamed"), [column])
    return joined.withColumn(column, coalesce("renamed", column)).drop("renamed")
