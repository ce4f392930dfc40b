"""Table sinks preserve their layout, access only the required partitions and recover from a failure at any step."""

import shutil
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tallyhouse import filesystem
from tallyhouse.schemas import FACT_ORDERS
from tallyhouse.sinks import day_table
from tallyhouse.sinks.batch_table import BatchTable, KeyedTable
from tallyhouse.sinks.day_table import NULL_DAY_PARTITION, DayTable, SchemaMismatchError
from tests.helpers import (
    Stop,
    assert_rows_equal,
    list_partition_files,
    get_final_plan,
    fail_once,
)

FIRST, SECOND, THIRD = (datetime(2025, 1, day, 23, 59) for day in (1, 2, 3))
EXISTING_ROWS = [
    ("c", FIRST, 1.0, "y"),
    ("b", FIRST, 2.0, "y"),
    ("d", FIRST, 3.0, "x"),
    ("moves", SECOND, 4.0, None),
]
UPSERT_ROWS = [("moves", THIRD, 5.0, "x"), ("undated", None, None, "x")]


@pytest.fixture
def orders(spark):
    return lambda rows: spark.createDataFrame(rows, FACT_ORDERS.schema)


@pytest.fixture
def table(spark, tmp_path, orders):
    table = DayTable(spark, str(tmp_path), FACT_ORDERS)
    table.append(orders(EXISTING_ROWS))
    return table


def test_writes_clustered_date_partitions_with_column_comments(table, tmp_path):
    files = list_partition_files(tmp_path)
    assert set(files) == {"2025-01-01", "2025-01-02"}
    assert pq.read_table(*files["2025-01-01"])["order_id"].to_pylist() == [
        "d",
        "b",
        "c",
    ]
    assert all(
        field.metadata["comment"]
        for field in table.spark.read.parquet(str(*files["2025-01-02"])).schema
    )
    assert "PartitionFilters: [isnotnull(event_date" in get_final_plan(
        table.read(["2025-01-02"])
    )


def test_read_lists_only_requested_partitions(table):
    pruned_df = table.read([SECOND.date(), "2025-01-09"])
    assert {path.split("/")[-2] for path in pruned_df.inputFiles()} == {
        "event_date=2025-01-02"
    }
    assert_rows_equal(pruned_df, EXISTING_ROWS[3:])


def test_append_rejects_schema_mismatch(table, orders):
    df = orders(UPSERT_ROWS)
    wrong_type_df = df.withColumn("amount", df.amount.cast("string"))
    for invalid_df in (df.drop("vendor"), wrong_type_df, df.selectExpr("*", "1")):
        with pytest.raises(SchemaMismatchError):
            table.append(invalid_df)


def test_create_if_missing_keeps_rows(table):
    table.create_if_missing()
    assert_rows_equal(table.read(), EXISTING_ROWS)


def test_upsert_moves_row_without_rewriting_unaffected_partitions(
    table, orders, tmp_path
):
    original_files = list_partition_files(tmp_path)["2025-01-01"]
    table.upsert(orders(UPSERT_ROWS), "order_id")
    assert_rows_equal(table.read(), EXISTING_ROWS[:3] + UPSERT_ROWS)
    assert_rows_equal(table.read([NULL_DAY_PARTITION, "2025-01-02"]), UPSERT_ROWS[1:])
    assert list_partition_files(tmp_path)["2025-01-01"] == original_files
    assert not list(tmp_path.glob("_staged/*"))


def test_failure_before_commit_leaves_table_unchanged(table, orders, monkeypatch):
    fail_once(monkeypatch, filesystem, "write_text")
    with pytest.raises(Stop):
        table.upsert(orders(UPSERT_ROWS), "order_id")
    assert_rows_equal(table.read(), EXISTING_ROWS)


def test_interrupted_partition_swap_reads_consistently_and_recovers_on_next_write(
    table, orders, monkeypatch, tmp_path
):
    updates = [*UPSERT_ROWS, ("b", FIRST, 9.0, "y")]
    fail_once(monkeypatch, day_table, "concurrently")
    with pytest.raises(Stop):
        table.upsert(orders(updates), "order_id")
    shutil.rmtree(tmp_path / "event_date=2025-01-01")
    reopened = DayTable(table.spark, table.path, FACT_ORDERS)
    expected = [EXISTING_ROWS[0], EXISTING_ROWS[2], *updates]
    files_before_read = list_partition_files(tmp_path)
    assert_rows_equal(reopened.read(), expected)
    assert list_partition_files(tmp_path) == files_before_read

    reopened.upsert(orders([("e", FIRST, 6.0, "x")]), "order_id")
    parquet_df = table.spark.read.parquet(table.path).drop("event_date")
    assert_rows_equal(parquet_df, [*expected, ("e", FIRST, 6.0, "x")])


def test_replace_days_validates_before_overwriting(table, orders):
    with pytest.raises(ValueError, match="outside the days"):
        table.replace_days(orders(EXISTING_ROWS), ["2025-01-02"])
    with pytest.raises(ValueError, match="expected 3 rows"):
        table.replace_days(orders(EXISTING_ROWS[:2]), ["2025-01-01"], expected_rows=3)
    assert_rows_equal(table.read(), EXISTING_ROWS)


def test_replace_days_with_empty_input_clears_partition(table):
    table.replace_days(table.read().filter("amount < 0").distinct(), ["2025-01-01"])
    assert_rows_equal(table.read(), EXISTING_ROWS[3:])


def test_overwrite_replaces_all_rows_even_with_empty_input(table, orders, tmp_path):
    for rows in (UPSERT_ROWS, [], [], EXISTING_ROWS):
        table.overwrite(orders(rows).limit(len(rows)))
        assert_rows_equal(table.read(), rows)
    assert not list(tmp_path.glob("_staged/*"))


def test_batch_table_is_idempotent_and_ignores_uncommitted_batches(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id BIGINT")
    for batch_id in (0, 1, 1, 2):
        table.write(spark.range(batch_id, batch_id + 1), batch_id)
    (tmp_path / "batch=2" / "_SUCCESS").unlink()
    assert_rows_equal(table.read(), [(0,), (1,)])
    assert_rows_equal(table.read_latest(), [(1,)])


def test_keyed_table_skips_batches_before_latest_snapshot(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key STRING, value INT", ["key"], snapshot_every=2
    )
    batches = {
        0: [("a", 0), (None, 0), ("old", 0)],
        1: [("a", 1)],
        2: [(None, 2)],
        3: [("a", None), ("new", 3)],
    }
    for batch_id in (0, 1, 2, 2, 3):
        table.upsert(
            spark.createDataFrame(batches[batch_id], "key STRING, value INT"), batch_id
        )
    assert_rows_equal(table.read(), [("a", None), (None, 2), ("old", 0), ("new", 3)])
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "batch=2",
        "batch=3",
    }
