"""Generic operators return exact results and distribute skewed keys across tasks."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from tallyhouse.operators import running
from tallyhouse.operators.bloom import build_filter, probe_filter
from tallyhouse.operators.calendars import date_dimension
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.cooccurrence import count_neighbours, page_rank
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sinks.tables import overwrite_table
from tests.helpers import assert_rows_equal, get_final_plan, collect_rows, settings
from tests.plain import group_by


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows share one key and timestamp, and a sixth have a null key."""
    return spark.range(30_000).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 3 != 0 THEN string(id % 997) END AS key",
        "IF(id % 2 = 0, timestamp_seconds(0), IF(id % 7 = 0, NULL, timestamp_micros(hash(id)))) AS at",
        "sha1(string(id)) AS tie",
        "hash(id) % 100 AS n",
        "IF(id % 1999 = 0, id, NULL) AS rare",
    )


@pytest.mark.parametrize("key", [["key"], []])
def test_running_values_match_native_window_functions(skewed, key):
    first_pass = {
        "number": running.RowNumber(),
        "sum": running.CumulativeSum("n"),
        "whole": running.TotalPerKey("n"),
        "greatest": running.CumulativeMax("rare"),
        "carried": running.LastNonNull("rare"),
        "before": running.Lag("tie"),
        "after": running.Lead("tie"),
    }
    actual_df = running.with_running_values(
        skewed, key, ["at", "tie"], first_pass, {"nested": running.CumulativeSum("sum")}
    )
    partition_clause = "PARTITION BY key" if key else ""
    over_clause = f"OVER ({partition_clause} ORDER BY at, tie)"
    expected_df = skewed.selectExpr(
        "*",
        f"row_number() {over_clause}",
        f"sum(n) {over_clause} AS sum",
        f"sum(n) OVER ({partition_clause})",
        *(
            f"{function} {over_clause}"
            for function in ("max(rare)", "last(rare, true)", "lag(tie)", "lead(tie)")
        ),
    ).selectExpr("*", f"sum(sum) {over_clause}")
    assert_rows_equal(actual_df, collect_rows(expected_df))


def test_running_values_distribute_hot_key_with_identical_timestamps(skewed):
    numbered_df = running.with_running_values(
        skewed, ["key"], ["at", "tie"], {"number": running.RowNumber()}
    )
    partitions = group_by(
        collect_rows(numbered_df.select(spark_partition_id(), "number")),
        lambda row: row[0],
    )
    assert max(map(len, partitions.values())) < 0.3 * 30_000


def test_lookup_join_with_own_aggregate_uses_skew_join(spark, skewed):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    with settings(spark, skew_join_conf):
        joined_df = lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
        assert "skew=true" in get_final_plan(joined_df)
        assert_rows_equal(
            joined_df.filter("key IS NULL").select("count").distinct(), [(5000,)]
        )


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(1).sample(range(300), 300)
    star = [(1000, leaf) for leaf in range(1001, 1200)]
    cycle = [(-1, -2), (-2, -3), (-3, -1), (-1, -2)]
    edges = [*zip(chain, chain[1:]), *star, *cycle]
    rows = collect_rows(
        connected_components(
            spark.createDataFrame([*edges, (5000, 5000)], "a INT, b INT")
        )
    )
    components = sorted(
        sorted(node for node, _ in group)
        for group in group_by(rows, lambda row: row[1]).values()
    )
    assert components == [[-3, -2, -1], list(range(300)), list(range(1000, 1200))]


def test_page_rank_matches_exact_solution(spark):
    node_ids = [0, 63, 64, 2**33, 2**33 + 1]
    weighted_groups = [([0, 1, 2], 2), ([2, 3], 1), ([4], 3), ([0], 1)]
    rows = [
        ([node_ids[index] for index in members], weight)
        for members, weight in weighted_groups
    ]
    groups_df = spark.createDataFrame(rows, "members ARRAY<BIGINT>, weight BIGINT")
    nodes_df = spark.createDataFrame(
        [(node_id,) for node_id in node_ids], "node BIGINT"
    )
    adjacency = np.array(
        [
            [0, 2, 2, 0, 1],
            [2, 0, 2, 0, 1],
            [2, 2, 0, 1, 1],
            [0, 0, 1, 0, 1],
            [0, 0, 0, 0, 1],
        ]
    )
    exact_ranks = np.linalg.solve(
        np.eye(5) - 0.85 * adjacency / adjacency.sum(axis=0), np.full(5, 0.03)
    )
    assert_rows_equal(
        page_rank(nodes_df, groups_df), zip(node_ids, exact_ranks.tolist())
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert_rows_equal(count_neighbours(groups_df), zip(node_ids, [2, 2, 3, 1, 0]))


def test_bloom_filter_is_compact_and_has_no_false_negatives(spark, tmp_path):
    ids_df = spark.range(400_000).selectExpr(
        "string(id) AS name", "id < 200000 AS stored"
    )
    bloom_df = overwrite_table(
        build_filter(ids_df.filter("stored"), "name"), str(tmp_path / "filter")
    )
    hit_rates = dict(
        collect_rows(
            probe_filter(ids_df, "name", bloom_df, "maybe")
            .groupBy("stored")
            .agg(expr("avg(int(maybe))"))
        )
    )
    assert hit_rates[True] == 1 and hit_rates[False] < 0.012
    assert (
        sum(part.stat().st_size for part in (tmp_path / "filter").iterdir())
        < 4 * 200_000
    )


def test_date_dimension_covers_four_years(spark):
    days = sorted(collect_rows(date_dimension(spark)))
    assert (
        len(days) == 1461
        and days[0][1:] == (2023, 1, 1)
        and days[-1][1:] == (2026, 12, 31)
    )
    assert all((day.year, day.month, day.day) == tuple(parts) for day, *parts in days)
