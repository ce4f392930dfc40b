"""Batch jobs quarantine invalid input and produce the same tables when rerun or resumed after a failure."""

import json
from datetime import date, datetime

import pytest

from tallyhouse import filesystem
from tallyhouse.jobs import incremental, ingest, ledger, raw_store, warehouse
from tallyhouse.jobs.full_run import run_all_phases
from tallyhouse.schemas import (
    FACT_ORDERS,
    FACT_PAYMENTS,
    FACT_REFUNDS,
    LINES_SCHEMA,
    ORDER_DAILY_BY_DAY,
    WHOLE_FILES_SCHEMA,
)
from tallyhouse.sinks.day_table import DayTable
from tests.helpers import (
    Stop,
    assert_rows_equal,
    list_partition_files,
    event,
    create_events_df,
    line_text,
    create_lines_df,
    read_report,
    collect_rows,
    fail_once,
)

INGESTED_AT = "2025-06-01T00:00:00+00:00"
ORDER_CREATED = event("o", "order_created", "2025-01-01", order_id="A", total=10)
PAYMENT_SUCCEEDED = event(
    "p", "payment_succeeded", "2025-01-02", order_id="A", amount=10, status="SUCCESS"
)
REFUND_ISSUED = event("r", "refund_issued", "2025-01-03", order_id="A", amount=4)
# The corrupt timestamps, lines and files in these tests are synthetic.
INVALID_EVENT = event("u", "order_payment", "yesterday", order_id="A")


def read_quarantine(spark, base_dir, name, *columns):
    return spark.read.parquet(f"{base_dir}/quarantine/{name}").select(*columns)


def test_load_exports_is_idempotent(spark, tmp_path):
    file_contents = {
        "orders_1.json": '[{"b": 1, "a": 2.50}, 7]',
        "refunds_1.json": '[{"a":2.5,"b":1}]',
        "orders_2.json": "[{",
    }
    files_df = spark.createDataFrame(list(file_contents.items()), WHOLE_FILES_SCHEMA)
    store_dir = str(tmp_path)
    table = raw_store.seed(create_events_df(spark, ORDER_CREATED), store_dir)
    for _ in range(2):
        ingest.load_exports(files_df, store_dir, INGESTED_AT)
        assert_rows_equal(
            table.read().select("event_type", "event_time"),
            [ORDER_CREATED[1:3], ("historical_refund", INGESTED_AT)],
        )
    rejected_df = read_quarantine(spark, store_dir, "legacy_exports", "reason", "text")
    assert_rows_equal(rejected_df, [("not_object", "7"), ("bad_json", "[{")])
    record_counts = {
        row["file_path"]: row["records"]
        for row in read_report(tmp_path, "records_per_export")
    }
    assert record_counts == {
        "orders_1.json": 1,
        "refunds_1.json": 1,
        "orders_2.json": 0,
    }


def test_live_load_applies_partial_update_and_reseeding_preserves_it(spark, tmp_path):
    patch = '{"event_id": "o", "vendor": null, "ingested_at": "2025-03-09"}'
    for _ in range(2):
        table = raw_store.seed(create_events_df(spark, ORDER_CREATED), str(tmp_path))
        ingest.load_live(create_lines_df(spark, day=[patch, "", "{cut"]), str(tmp_path))
        assert_rows_equal(
            table.read(), [(*ORDER_CREATED[:3], None, ORDER_CREATED[4], "2025-03-09")]
        )
    assert_rows_equal(
        read_quarantine(spark, tmp_path, "live_lines", "*"),
        [("day.jsonl", 3, "bad_json", "{cut")],
    )


@pytest.mark.parametrize("events_were_stored", [False, True])
def test_ledger_counts_each_file_once_after_failure(
    spark, tmp_path, monkeypatch, events_were_stored
):
    file_ledger = ledger.FileLedger(spark, str(tmp_path))
    first_file_lines = [line_text(ORDER_CREATED), line_text(ORDER_CREATED), "", "?"]
    if events_were_stored:
        fail_once(
            monkeypatch,
            filesystem,
            "write_text",
            lambda _, path, *args: path.endswith("_LOADED"),
        )
    else:
        fail_once(monkeypatch, ledger, "apply_lines")
    with pytest.raises(Stop):
        file_ledger.load_new_files(create_lines_df(spark, a=first_file_lines))
    assert file_ledger.read().isEmpty()
    for _ in range(2):
        file_ledger.load_new_files(
            create_lines_df(
                spark,
                a=first_file_lines,
                b=[line_text(ORDER_CREATED), line_text(PAYMENT_SUCCEEDED)],
            )
        )
        assert_rows_equal(
            file_ledger.read(), [("a.jsonl", 4, 1, 1, 1, 1), ("b.jsonl", 2, 0, 0, 1, 1)]
        )
    assert_rows_equal(file_ledger.events.read().select("event_id"), [("o",), ("p",)])
    assert_rows_equal(file_ledger.quarantine.read(), [("a.jsonl", 4, "bad_json", "?")])


def test_rate_load_quarantines_invalid_lines(spark, tmp_path):
    texts = ["date,USDNGN", "2026-12-30,900", "", "2026-12-31,none"]
    lines_df = spark.createDataFrame(
        [("r.csv", *line) for line in enumerate(texts, 1)], LINES_SCHEMA
    )
    daily_rates_df = ingest.load_rates(lines_df, str(tmp_path))
    assert_rows_equal(
        daily_rates_df.dropna().select("usdngn", "rate_is_stale"),
        [(900.0, False), (900.0, True)],
    )
    assert_rows_equal(read_quarantine(spark, tmp_path, "fx_lines", "position"), [(4,)])


def test_rebuild_recovers_from_failure_between_fact_tables(
    spark, tmp_path, monkeypatch
):
    events_df = create_events_df(
        spark, ORDER_CREATED, PAYMENT_SUCCEEDED, REFUND_ISSUED, INVALID_EVENT
    )
    warehouse_dir = str(tmp_path)
    warehouse.load_facts(
        create_events_df(spark, event("gone", "order_payment_refund", "2024-01-01")),
        warehouse_dir,
    )
    fail_once(
        monkeypatch, DayTable, "overwrite", lambda table, df: table.spec == FACT_REFUNDS
    )
    with pytest.raises(Stop):
        warehouse.load_facts(events_df, warehouse_dir)
    warehouse.load_facts(events_df, warehouse_dir)
    assert [
        row[2] for row in collect_rows(warehouse.check_health(spark, warehouse_dir))
    ] == [1, 1, 1, 0]
    assert_rows_equal(
        read_quarantine(spark, warehouse_dir, "events", "*"),
        [(*INVALID_EVENT, "bad_time")],
    )


def test_full_run_resumes_from_failed_phase(spark, tmp_path, monkeypatch):
    files_df = spark.createDataFrame(
        [("orders_1.json", '[{"order_id": "A", "total": 3}]')], WHOLE_FILES_SCHEMA
    )
    lines_df = create_lines_df(
        spark,
        day=[
            line_text(PAYMENT_SUCCEEDED),
            line_text(event("s", "shipment_updated", "2025-01-03")),
        ],
    )
    args = (
        files_df,
        lines_df,
        str(tmp_path / "store"),
        str(tmp_path / "wh"),
        INGESTED_AT,
    )
    fail_once(monkeypatch, warehouse, "load_facts")
    with pytest.raises(Stop):
        run_all_phases(*args)
    assert run_all_phases(*args) == [
        "facts",
        "date_dimension",
        "daily_table",
        "health_check",
    ]
    assert run_all_phases(*args) == []
    assert [row["value"] for row in read_report(tmp_path / "wh", "quality")] == [
        1,
        1,
        0,
        0,
    ]
    assert spark.read.parquet(str(tmp_path / "wh" / "fact_shipments")).count() == 1


def test_merge_orders_keeps_daily_table_consistent_after_failure(
    spark, tmp_path, monkeypatch
):
    stored_rows = [
        ("A", datetime(2024, 1, 1), 1.0, "x"),
        ("B", datetime(2026, 1, 1), 2.0, "x"),
        (None, None, 3.0, "x"),
    ]
    orders_df = spark.createDataFrame(stored_rows, FACT_ORDERS.schema)
    warehouse_dir = str(tmp_path)
    incremental.init_order_table(orders_df, warehouse_dir)
    incremental.init_order_daily(orders_df, warehouse_dir)
    table_dirs = [tmp_path / spec.name for spec in (FACT_ORDERS, ORDER_DAILY_BY_DAY)]
    files_before = [
        list_partition_files(table_dir)["2026-01-01"] for table_dir in table_dirs
    ]
    stale_event = event("s", "order_updated", "2025-01-01", order_id="B")
    null_key_event = event("n", "order", None, order_id=None)
    events_df = create_events_df(
        spark, ORDER_CREATED, INVALID_EVENT, stale_event, null_key_event
    )

    fail_once(monkeypatch, DayTable, "upsert")
    with pytest.raises(Stop):
        incremental.merge_orders(events_df, warehouse_dir)
    for _ in range(2):
        merged_df = incremental.merge_orders(events_df, warehouse_dir)
        assert_rows_equal(
            merged_df,
            [
                ("A", datetime(2025, 1, 1), 10.0, "vendor_a", "updated"),
                (*stored_rows[1], "kept"),
            ],
        )
    daily_df = DayTable.inside(spark, warehouse_dir, ORDER_DAILY_BY_DAY).read()
    assert_rows_equal(
        daily_df,
        [(date(2025, 1, 1), "vendor_a", 1, 10.0), (date(2026, 1, 1), "x", 1, 2.0)],
    )
    assert [
        list_partition_files(table_dir)["2026-01-01"] for table_dir in table_dirs
    ] == files_before
    assert_rows_equal(
        read_quarantine(spark, warehouse_dir, "order_events", "*"),
        [(*INVALID_EVENT, "bad_time"), (*null_key_event, "null_order_id")],
    )
    assert_rows_equal(
        read_quarantine(spark, warehouse_dir, "orders_without_id", "*"), stored_rows[2:]
    )


def test_refresh_order_daily_is_idempotent(spark, tmp_path):
    stored_rows = [
        ("A", datetime(2024, 1, 1), 1.0, "x"),
        ("B", datetime(2024, 1, 2), 2.0, "x"),
    ]
    orders_df = spark.createDataFrame(stored_rows, FACT_ORDERS.schema)
    warehouse_dir = str(tmp_path)
    incremental.init_order_daily(orders_df, warehouse_dir)
    files_before = list_partition_files(tmp_path / ORDER_DAILY_BY_DAY.name)[
        "2024-01-02"
    ]
    for _ in range(2):
        daily_df = incremental.refresh_order_daily(
            create_events_df(spark, ORDER_CREATED), orders_df, warehouse_dir
        )
        assert_rows_equal(
            daily_df,
            [
                (date(2025, 1, 1), "vendor_a", 1, 10.0, True),
                (date(2024, 1, 2), "x", 1, 2.0, False),
            ],
        )
    assert (
        list_partition_files(tmp_path / ORDER_DAILY_BY_DAY.name)["2024-01-02"]
        == files_before
    )


def test_corrected_payment_moves_to_new_partition(spark, tmp_path):
    incremental.merge_money(
        create_events_df(spark, PAYMENT_SUCCEEDED, REFUND_ISSUED), str(tmp_path)
    )
    refund_files_before = list_partition_files(tmp_path / FACT_REFUNDS.name)
    corrected_payment = event("p", "payment_failed", "2024-12-31", order_id=None)
    for _ in range(2):
        payments_df, _ = incremental.merge_money(
            create_events_df(spark, corrected_payment, INVALID_EVENT), str(tmp_path)
        )
        assert_rows_equal(
            payments_df,
            [
                (
                    "p",
                    None,
                    datetime(2024, 12, 31),
                    0.0,
                    "UNKNOWN",
                    "vendor_a",
                    "replaced",
                )
            ],
        )
    assert list_partition_files(tmp_path / FACT_REFUNDS.name) == refund_files_before
    assert_rows_equal(
        read_quarantine(spark, tmp_path, "money_events", "event_id"), [("u",)]
    )


def test_backfill_rewrites_only_changed_partitions_and_is_idempotent(spark, tmp_path):
    events_df = create_events_df(
        spark,
        PAYMENT_SUCCEEDED,
        event("q", "payment_succeeded", "2025-01-05", charged=7, outcome="OK"),
    )
    table = warehouse.load_fact(events_df, str(tmp_path), FACT_PAYMENTS)
    table_dir = tmp_path / FACT_PAYMENTS.name
    files_before = list_partition_files(table_dir)
    incremental.backfill_payments(events_df, str(tmp_path), ["charged"], ["outcome"])
    files_after = list_partition_files(table_dir)
    assert [day for day in files_before if files_before[day] != files_after[day]] == [
        "2025-01-05"
    ]
    assert_rows_equal(
        table.read().select("amount", "status"), [(10.0, "SUCCESS"), (7.0, "OK")]
    )
    assert (
        incremental.backfill_payments(
            events_df, str(tmp_path), ["charged"], ["outcome"]
        )
        .filter("changed")
        .isEmpty()
    )
    assert list_partition_files(table_dir) == files_after


def test_compaction_merges_small_files_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    table = raw_store.events_table(spark, str(tmp_path))
    next_day_event = event("z", None, None, ingested_at="2025-03-02")
    for row in (ORDER_CREATED, PAYMENT_SUCCEEDED, REFUND_ISSUED, next_day_event):
        table.append(create_events_df(spark, row))
    files_before = list_partition_files(tmp_path / "events_raw")
    fail_once(monkeypatch, filesystem, "write_text", lambda _, path, text: text == "")
    with pytest.raises(Stop):
        raw_store.compact(table)
    assert raw_store.compact(table) == []
    files_after = list_partition_files(tmp_path / "events_raw")
    assert (len(files_before["2025-03-01"]), len(files_after["2025-03-01"])) == (3, 1)
    assert files_before["2025-03-02"] == files_after["2025-03-02"]
    assert_rows_equal(
        table.read(), [ORDER_CREATED, PAYMENT_SUCCEEDED, REFUND_ISSUED, next_day_event]
    )


def test_export_nests_payloads_unchanged_and_overwrites_previous_export(
    spark, tmp_path
):
    payload = '{"fee": 7.00,\r\n "note": "two\\nlines é"}'
    raw_store.export_jsonl(create_events_df(spark, ORDER_CREATED), str(tmp_path))
    events_df = create_events_df(
        spark, ("e", "", None, None, payload, "?"), (*ORDER_CREATED[:4], "[]", None)
    )
    raw_store.export_jsonl(events_df, str(tmp_path))
    (part_file,) = (tmp_path / "events").glob("*/part-*")
    (line,) = part_file.read_text("utf-8").splitlines()
    envelope = {
        "event_id": "e",
        "event_type": "",
        "event_time": None,
        "vendor": None,
        "ingested_at": "?",
    }
    assert part_file.parent.name == "folder=undated" and "7.00" in line
    assert json.loads(line) == envelope | {"payload": json.loads(payload)}
    assert_rows_equal(
        read_quarantine(spark, tmp_path, "events", "event_id", "reason"),
        [("o", "bad_payload")],
    )
