"""Daily runs preserve loaded, quarantined and backfilled data. The corrupt lines in these tests are synthetic."""

import json
from datetime import datetime

import pytest

from tallyhouse.cli import main
from tallyhouse.jobs import daily_sync, incremental, ingest, raw_store, warehouse
from tallyhouse.jobs.revisions import RevisionHistory
from tallyhouse.schemas import EXTRA_FIELDS, FACT_PAYMENTS, FACTS
from tallyhouse.sinks.day_table import DayTable, MissingTableError
from tests.helpers import (
    Stop,
    assert_rows_equal,
    list_partition_files,
    event,
    create_events_df,
    line_text,
    create_lines_df,
    fail_once,
    normalize_event_rows,
)

CREATED = event(
    "c", "order_created", "2025-01-01", order_id="A", total=10, items=[{"sku": "S"}]
)
ORDER_UPDATED = event("u", "order_updated", "2025-01-05", order_id="A")
PAYMENT_SUCCEEDED = event(
    "p",
    "payment_succeeded",
    "2025-01-02",
    order_id="A",
    amount_paid=10,
    payment_state="SUCCESS",
)


def test_missing_store_or_failed_rebuild_leaves_table_unchanged(spark, tmp_path):
    table = warehouse.load_fact(
        create_events_df(spark, PAYMENT_SUCCEEDED), str(tmp_path), FACT_PAYMENTS
    )
    files_before = list_partition_files(tmp_path / FACT_PAYMENTS.name)
    with pytest.raises(MissingTableError):
        main(["rebuild", str(tmp_path / "mistyped"), str(tmp_path)])
    with pytest.raises(MissingTableError):
        daily_sync.sync(
            create_lines_df(spark, a=[line_text(PAYMENT_SUCCEEDED)]),
            str(tmp_path / "mistyped"),
            str(tmp_path),
        )
    with pytest.raises(Exception, match="broken input"):
        table.overwrite(
            table.read().filter("assert_true(amount < 0, 'broken input') IS NULL")
        )
    assert (
        list_partition_files(tmp_path / FACT_PAYMENTS.name) == files_before
        and not (tmp_path / "mistyped").exists()
    )


def test_merge_and_rebuild_preserve_backfilled_values(spark, tmp_path):
    events_df = create_events_df(spark, PAYMENT_SUCCEEDED)
    warehouse_dir = str(tmp_path)
    table = warehouse.load_fact(events_df, warehouse_dir, FACT_PAYMENTS)
    assert_rows_equal(table.read().select("amount", "status"), [(0.0, "UNKNOWN")])
    incremental.backfill_payments(events_df, warehouse_dir)
    incremental.merge_money(events_df, warehouse_dir)
    assert_rows_equal(table.read().select("amount", "status"), [(10.0, "SUCCESS")])
    warehouse.load_fact(events_df, warehouse_dir, FACT_PAYMENTS)
    assert_rows_equal(table.read().select("amount", "status"), [(10.0, "SUCCESS")])


def test_live_load_preserves_existing_quarantine_extra_fields_and_files(
    spark, tmp_path
):
    store_dir = str(tmp_path)
    extra_field_line = json.dumps(
        json.loads(line_text(CREATED)) | {"Vendor": {"b": 7.0, "a": None}}
    )
    assert_rows_equal(
        ingest.load_live(
            create_lines_df(spark, a=[extra_field_line, "{cut"]), store_dir
        ),
        [("a.jsonl", 1, 1)],
    )
    (stored_file,) = list_partition_files(tmp_path / "events_raw")["2025-03-01"]
    ingest.load_live(
        create_lines_df(
            spark, b=[line_text(CREATED), line_text(PAYMENT_SUCCEEDED), "7"]
        ),
        store_dir,
    )
    assert (
        stored_file.exists()
        and raw_store.events_table(spark, store_dir).read().count() == 2
    )
    assert_rows_equal(
        spark.read.parquet(f"{store_dir}/quarantine/live_lines").select("text"),
        [("{cut",), ("7",)],
    )
    extra_fields_df = (
        DayTable.inside(spark, store_dir, EXTRA_FIELDS).read().drop("ingested_at")
    )
    assert_rows_equal(
        extra_fields_df, [("c", "Vendor", '{"a": null, "b": 7.0}', "a.jsonl", 1)]
    )


def test_sync_retry_after_store_write_restores_and_deletes_fact_rows(
    spark, tmp_path, monkeypatch
):
    events_df = create_events_df(spark, CREATED, ORDER_UPDATED, PAYMENT_SUCCEEDED)
    store_dir = str(tmp_path / "store")
    warehouse_dir = str(tmp_path / "wh")
    raw_store.seed(events_df, store_dir)
    warehouse.load_facts(events_df, warehouse_dir, FACTS)
    lines_df = create_lines_df(
        spark,
        a=[
            '{"event_id": "u", "payload": {"order_id": "B"}}',
            '{"event_id": "p", "payload": 1}',
        ],
    )
    fail_once(monkeypatch, daily_sync, "_carry")
    with pytest.raises(Stop):
        daily_sync.sync(lines_df, store_dir, warehouse_dir)
    for _ in range(2):
        daily_sync.sync(lines_df, store_dir, warehouse_dir)
    snapshot_df = daily_sync.snapshot_facts(spark, warehouse_dir).select(
        "row_key", "event_time", "amount"
    )
    assert_rows_equal(
        snapshot_df,
        [("A", datetime(2025, 1, 1), 10.0), ("B", datetime(2025, 1, 5), 0.0)],
    )
    assert_rows_equal(
        daily_sync.synced_files(spark, warehouse_dir).read(), [("a.jsonl", 2, 0)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{warehouse_dir}/quarantine/events").select("event_id"),
        [("p",)],
    )


def test_revision_history_deduplicates_and_rolls_back_bad_file(spark, tmp_path):
    history = RevisionHistory(spark, str(tmp_path))
    history.start(create_events_df(spark, CREATED))
    for _ in range(2):
        history.load(
            create_lines_df(
                spark,
                a=[line_text(PAYMENT_SUCCEEDED)],
                b=['{"event_id": "c", "vendor": null}'] * 2,
            )
        )
    assert_rows_equal(
        history.read().select("event_id", "revision"), [("c", 1), ("c", 2), ("p", 1)]
    )
    history.restore(str(tmp_path), after_file="a.jsonl")
    assert_rows_equal(
        normalize_event_rows(
            raw_store.events_table(spark, str(tmp_path)).read().collect()
        ),
        normalize_event_rows([CREATED, PAYMENT_SUCCEEDED]),
    )


def test_derive_is_idempotent(spark, tmp_path):
    raw_store.seed(create_events_df(spark, CREATED), str(tmp_path))
    for _ in range(2):
        main(["derive", str(tmp_path), str(tmp_path), "--tables", "line_items"])
    warehouse.register_views(spark, str(tmp_path))
    assert_rows_equal(spark.table("line_items").select("sku"), [("S",)])
