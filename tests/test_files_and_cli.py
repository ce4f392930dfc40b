"""File reader and end-to-end CLI tests, using synthetic input files on disk."""

import os

import pytest

from tallyhouse.cli import main
from tallyhouse.jobs.raw_store import events_table
from tallyhouse.jobs.trained_models import TRAINERS
from tallyhouse.sources import files, tables
from tests.helpers import assert_rows_equal, event, line_text, collect_rows, settings


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, "utf-8", newline="")


def tallyhouse(*args):
    main([str(arg) for arg in args])


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    texts = [
        "" if line_no % 50 == 0 else f"line {line_no} é" for line_no in range(1, 2001)
    ]
    write(tmp_path / "deep" / "er" / "large.jsonl", "\r\n".join(texts) + "\r\n")
    write(tmp_path / "small.jsonl", "only")
    write(tmp_path / "order_pool.txt", "skipped")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        lines_df = files.read_lines(spark, str(tmp_path))
    expected = [
        ("small.jsonl", 1, "only"),
        *(("large.jsonl", *line) for line in enumerate(texts, 1)),
    ]
    assert_rows_equal(
        lines_df.selectExpr("right(file_path, 11)", "line_no", "line_text"), expected
    )


def test_reads_each_export_once_including_empty_files_and_special_character_paths(
    spark, tmp_path
):
    file_contents = {
        "a folder/orders 100%.json": "[\n]",
        "orders_é.json": "[{}]",
        "a folder/orders empty.json": "",
    }
    for name, text in file_contents.items():
        write(tmp_path / name, text)
    assert_rows_equal(
        files.read_json_arrays(spark, str(tmp_path)).select("file_text"),
        [(text,) for text in file_contents.values()],
    )


def test_only_new_files_are_read(spark, tmp_path):
    for age, name in enumerate(["known new.jsonl", "late.jsonl", "known old.jsonl"]):
        write(tmp_path / name, name)
        os.utime(tmp_path / name, (1000 - age, 1000 - age))
    all_lines_df = files.read_lines(spark, str(tmp_path))
    new_lines_df = files.read_new_lines(
        spark, str(tmp_path), all_lines_df.filter("line_text LIKE 'known%'")
    )
    assert_rows_equal(new_lines_df.select("line_no", "line_text"), [(1, "late.jsonl")])
    assert files.read_new_lines(spark, str(tmp_path), all_lines_df).isEmpty()


def test_batch_pipeline_end_to_end(spark, tmp_path, capsys):
    exports_dir, live_dir, rates_dir, store_dir, warehouse_dir = (
        tmp_path / name for name in ("exports", "live", "rates", "store", "wh")
    )
    write(
        exports_dir / "orders_2023.json",
        '[\n {"orderRef": "A", "total": 30, "created_at": "2023-05-01 10:11"}\n]',
    )
    write(exports_dir / "refunds_2023.json", "")
    write(rates_dir / "2023.csv", "date,USDNGN\n2023-01-01,900\n")
    payment = event(
        "p", "payment_succeeded", "2025-01-02", order_id="B", amount_paid=10
    )
    write(
        live_dir / "2025-01-02" / "events.jsonl",
        f"{line_text(payment)}\n\n{line_text(payment)}\n{{cut\n",
    )

    tallyhouse("validate", live_dir, exports_dir, rates_dir, tmp_path / "checked")
    rejected_df = spark.read.parquet(
        str(tmp_path / "checked" / "quarantine" / "inputs")
    )
    assert_rows_equal(
        rejected_df.select("source", "position"),
        [("live_lines", 4), ("legacy_exports", 0)],
    )

    tallyhouse("run", exports_dir, live_dir, store_dir, warehouse_dir)
    tallyhouse("load-rates", rates_dir, warehouse_dir)
    tallyhouse("backfill", store_dir, warehouse_dir)
    query = """SELECT string(order_date), gross_revenue / usdngn, (SELECT sum(amount) FROM fact_payments)
                   FROM fact_order_daily JOIN dim_fx_rate ON day = order_date"""
    tallyhouse("sql", warehouse_dir, query, "--out", tmp_path / "answer")
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "answer")), [("2023-05-01", 30 / 900, 10.0)]
    )

    order = event(
        "o",
        "order_created",
        "2025-01-01",
        ingested_at="2025-03-05",
        order_id="B",
        total=10,
    )
    shipment = event(
        "s", "shipment_updated", "2025-01-03", ingested_at="2025-03-05", order_id="B"
    )
    write(
        live_dir / "2025-03-05" / "events.jsonl",
        f"{line_text(order)}\n{line_text(shipment)}",
    )
    for _ in range(2):
        tallyhouse("load-live", live_dir, store_dir, "--new-files-only")
    tallyhouse("merge", store_dir, warehouse_dir, "--ingest-days", "2025-03-05")
    assert_rows_equal(
        spark.read.parquet(str(warehouse_dir / "fact_order_daily")).select(
            "gross_revenue"
        ),
        [(30.0,), (10.0,)],
    )
    assert_rows_equal(
        spark.read.parquet(str(warehouse_dir / "fact_shipments")).select("event_id"),
        [("s",)],
    )
    capsys.readouterr()
    tallyhouse("health", warehouse_dir)
    assert [
        line.rpartition(": ")[2] for line in capsys.readouterr().out.splitlines()
    ] == ["2", "1", "0", "0"]

    tallyhouse("export", store_dir, tmp_path / "export")
    tallyhouse("restore", tmp_path / "export", tmp_path / "copy")
    original_df, restored_df = (
        events_table(spark, str(path)).read() for path in (store_dir, tmp_path / "copy")
    )
    assert_rows_equal(
        restored_df.select("event_id", "payload"),
        collect_rows(original_df.select("event_id", "payload")),
    )


def test_streaming_ingest_rebuild_and_publish(spark, tmp_path):
    live_dir, store_dir, warehouse_dir = (
        tmp_path / name for name in ("live", "store", "wh")
    )
    shipment = event(
        "s",
        "shipment_updated",
        "2025-01-02",
        order_id="A",
        status="DELIVERED",
        carrier="post",
    )
    write(live_dir / "a.jsonl", f"{line_text(shipment)}\n{line_text(shipment)}")

    tallyhouse("stream", "ingest", live_dir, store_dir)
    tallyhouse("compact", store_dir)
    tallyhouse("setup", warehouse_dir)
    tallyhouse("rebuild", store_dir, warehouse_dir)
    query = "SELECT carrier, status, year FROM fact_shipments JOIN dim_date ON date_id = event_date"
    tallyhouse("sql", warehouse_dir, query, "--out", tmp_path / "answer")
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "answer")), [("post", "DELIVERED", 2025)]
    )

    for _ in range(2):
        tallyhouse("publish", warehouse_dir, "shop")
    assert_rows_equal(
        spark.sql(
            "SELECT event_id FROM shop.fact_shipments WHERE event_date = '2025-01-02'"
        ),
        [("s",)],
    )
    assert spark.table("shop.dim_date").count() == 1461
    assert all(
        column.description or column.isPartition
        for column in spark.catalog.listColumns("shop.fact_orders")
    )


def test_train_saves_models_to_warehouse_and_overwrites_predictions(
    spark, data, tmp_path
):
    store_dir, warehouse_dir, rates_dir = (
        tmp_path / name for name in ("store", "wh", "rates")
    )
    events_df = tables.read_raw_events(spark, data.path).filter(
        "ingested_at BETWEEN '2025-02-20' AND '2025-03-06'"
    )
    events_table(spark, str(store_dir)).append(events_df)
    write(rates_dir / "2025.csv", "date,USDNGN\n2025-01-01,1500\n")
    for model in (*TRAINERS, "event_kinds"):
        tallyhouse(
            "train",
            model,
            store_dir,
            warehouse_dir,
            "--cutoff",
            "2025-03-01",
            "--rates",
            rates_dir,
        )

    non_empty_checks = ", ".join(
        f"(SELECT count(*) > 0 FROM {model}) AS {model}" for model in TRAINERS
    )
    uniqueness_check = (
        "(SELECT count(*) = count(DISTINCT event_id) FROM event_kinds) AS once"
    )
    tallyhouse(
        "sql",
        warehouse_dir,
        f"SELECT {non_empty_checks}, {uniqueness_check}",
        "--out",
        tmp_path / "answer",
    )
    assert all(spark.read.parquet(str(tmp_path / "answer")).first())
    assert (warehouse_dir / "models" / "event_kinds" / "model" / "metadata").is_dir()


def test_named_query_writes_to_output_path(spark, data, tmp_path):
    tallyhouse("query", "quality_report", data.path, "--out", tmp_path / "report")
    report_df = (
        spark.read.parquet(str(tmp_path / "report"))
        .filter("position <= 3")
        .select("position", "value")
    )
    assert_rows_equal(
        report_df,
        [(1, len(data.orders)), (2, len(data.payments)), (3, len(data.refunds))],
    )


def test_unknown_query_or_missing_option_exits_with_helpful_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="daily_revenue_report"):
        tallyhouse("query", "nonsense", tmp_path)
    with pytest.raises(SystemExit, match="--rates"):
        tallyhouse("stream", "takings", tmp_path, tmp_path)
