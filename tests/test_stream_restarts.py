"""Test that a stream interrupted between a batch write and its checkpoint commit recovers to the same tables."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.jobs import warehouse
from tallyhouse.schemas import FACT_REFUNDS, RAW_EVENTS
from tallyhouse.sinks.day_table import DayTable
from tallyhouse.sources.files import stream_lines
from tallyhouse.streaming.ingest import DriftAlerts, EventDedup, LiveIngest, MoneyFacts
from tallyhouse.streaming.orders import CurrentOrders, OrderPaymentMatch
from tallyhouse.streaming.replay import replay_events, replay_lines
from tallyhouse.streaming.totals import OrderDaily, QualityReport
from tallyhouse.streaming.windows import ApproxDailyOrders
from tests.helpers import (
    Stop,
    assert_rows_equal,
    list_partition_files,
    event,
    create_events_df,
    line_text,
    create_lines_df,
    fail_once,
)

CREATED = event("c", "order_created", "2025-02-25", order_id="A", total=10)
OTHER_ORDER_CREATED = event("b", "order_created", "2025-02-24", order_id="B", total=5)
ORDER_UPDATED = event("u", "order_updated", "2025-02-27", order_id="A")
PAYMENT_SUCCEEDED = event(
    "p", "payment_succeeded", "2025-02-26", order_id="A", amount=10, status="SUCCESS"
)
REFUND_ISSUED = event("r", "refund_issued", "2025-02-28", order_id="A", amount=4)
# The malformed timestamps and lines in these tests are synthetic.
INVALID_EVENT = event("x", "order_payment", "yesterday", order_id="A")


def stop_after_writing(job, stream):
    write_batch = job.write_batch

    def write_then_fail(batch_df, batch_id):
        write_batch(batch_df, batch_id)
        raise Stop

    job.write_batch = write_then_fail
    with pytest.raises(StreamingQueryException, match="Stop"):
        job.catch_up(stream)


@pytest.fixture
def two_runs(spark, tmp_path):
    """Run a job on ``first_rows``, interrupt it on ``second_rows``, then restart it. Rows are text lines or event tuples."""
    input_dir = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")
    input_dir.mkdir()

    def append_to_stream(file_stem, rows):
        if isinstance(rows[0], str):
            (input_dir / f"{file_stem}.jsonl").write_text("\n".join(rows) + "\n")
            return stream_lines(spark, str(input_dir))
        create_events_df(spark, *rows).coalesce(1).write.mode("append").parquet(
            str(input_dir)
        )
        return spark.readStream.schema(RAW_EVENTS.schema).parquet(str(input_dir))

    def run_with_restart(
        job_class, first_rows, second_rows, *job_args, interrupt=stop_after_writing
    ):
        job_class(spark, job_dir, *job_args).catch_up(append_to_stream("1", first_rows))
        stream = append_to_stream("2", second_rows)
        interrupt(job_class(spark, job_dir, *job_args), stream)
        restarted_job = job_class(spark, job_dir, *job_args)
        restarted_job.catch_up(stream)
        return restarted_job

    return run_with_restart


def test_live_ingest(two_runs):
    job = two_runs(
        LiveIngest,
        [line_text(CREATED)],
        ['{"event_id": "c", "vendor": "other"}', "{cut", line_text(PAYMENT_SUCCEEDED)],
    )
    expected = [
        ("c", "order_created", "other", 2),
        ("p", "payment_succeeded", "vendor_a", 1),
    ]
    assert_rows_equal(
        job.read().select("event_id", "event_type", "vendor", "deliveries"), expected
    )
    assert_rows_equal(
        job.quarantine.read().drop("file_path"), [(2, "bad_json", "{cut")]
    )


def test_event_dedup(two_runs):
    late_event = event("l", "ping", "2025-02-20")
    corrected_event = event("c", "corrected", "2025-02-25")
    job = two_runs(
        EventDedup,
        [line_text(CREATED)],
        [
            line_text(row)
            for row in (corrected_event, PAYMENT_SUCCEEDED, late_event, INVALID_EVENT)
        ],
    )
    assert_rows_equal(
        job.read().select("event_id", "event_type"),
        [CREATED[:2], PAYMENT_SUCCEEDED[:2]],
    )
    assert_rows_equal(
        job.diverted.read().select("position", "reason"), [(3, "late"), (4, "untimed")]
    )


def test_payment_refund_facts_recover_from_failure_between_table_writes(
    spark, two_runs, monkeypatch
):
    def fail_on_refund_insert(job, stream):
        fail_once(
            monkeypatch,
            DayTable,
            "insert_missing",
            lambda table, *_: table.spec == FACT_REFUNDS,
        )
        with pytest.raises(StreamingQueryException, match="Stop"):
            job.catch_up(stream)

    new_payment = event("q", "payment_failed", None)
    stored_payment = event("s", "payment_failed", None)
    second_rows = [
        line_text(row)
        for row in (
            PAYMENT_SUCCEEDED,
            new_payment,
            REFUND_ISSUED,
            stored_payment,
            INVALID_EVENT,
        )
    ]
    job = two_runs(
        MoneyFacts,
        [line_text(PAYMENT_SUCCEEDED)],
        second_rows,
        create_events_df(spark, stored_payment),
        interrupt=fail_on_refund_insert,
    )
    expected = [("fact_payments", "p"), ("fact_payments", "q"), ("fact_refunds", "r")]
    assert_rows_equal(job.read().select("fact", "event_id"), expected)
    assert_rows_equal(
        job.quarantine.read().select("reason", "text"),
        [("bad_time", line_text(INVALID_EVENT))],
    )
    assert [
        row.value for row in warehouse.check_health(spark, job.folder).collect()
    ] == [0, 2, 1, 2]


def test_drift_alerts(spark, two_runs):
    first_event = event("1", "ping", None, old=1, fee=None)
    second_event = event("2", "ping", None, fee=2, tip=3)
    stored_df = create_events_df(spark, event("0", "ping", None, old=0))
    job = two_runs(
        DriftAlerts, [line_text(first_event)], [line_text(second_event)], stored_df
    )
    alerts_df = job.read().selectExpr("payload_key", "right(first_file, 7)", "lines")
    assert_rows_equal(alerts_df, [("fee", "1.jsonl", 2), ("tip", "2.jsonl", 1)])
    assert_rows_equal(
        job.alerts.read_batches([0, 1]).select("payload_key", "batch"),
        [("fee", 0), ("tip", 1)],
    )


def test_current_orders(spark, two_runs):
    job = two_runs(
        CurrentOrders, [ORDER_UPDATED], [CREATED, OTHER_ORDER_CREATED, INVALID_EVENT]
    )
    assert_rows_equal(
        job.read().select("order_id", "event_id", "amount"),
        [("A", "u", 0.0), ("B", "b", 5.0)],
    )
    assert_rows_equal(job.quarantine.read(), [(*INVALID_EVENT, "bad_time")])
    warehouse.register_views(spark, job.folder)
    warehouse.publish(spark, job.folder, "streamed")
    assert (
        spark.table("orders_current").count()
        == spark.table("streamed.orders_current").count()
        == 2
    )


def test_handles_out_of_order_file(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    ingest = LiveIngest(spark, str(tmp_path / "store"))
    dedup = EventDedup(spark, str(tmp_path / "dedup"))
    for file_stem in "ba":
        (input_dir / f"{file_stem}.jsonl").write_text(
            line_text(event("e", f"from_{file_stem}", "2025-02-28"))
        )
        for job in (ingest, dedup):
            job.catch_up(stream_lines(spark, str(input_dir)))
    assert_rows_equal(ingest.read().select("event_type", "deliveries"), [("from_b", 2)])
    assert_rows_equal(dedup.read().select("event_type"), [("from_b",)])
    assert_rows_equal(
        dedup.diverted.read().selectExpr("right(file_path, 7)", "reason"),
        [("a.jsonl", "out_of_order")],
    )


def test_order_daily_retracts_order_from_old_date_without_reading_unaffected_partitions(
    two_runs, tmp_path
):
    table_dir = tmp_path / "job" / "order_daily_by_day"
    files_before = {}

    def corrupt_partition_and_interrupt(job, stream):
        files_before.update(list_partition_files(table_dir))
        (unaffected_file,) = list_partition_files(table_dir.parent / "order_moves")[
            "2025-02-24"
        ]
        unaffected_file.write_text("corrupted for the test, so that reading it fails")
        stop_after_writing(job, stream)

    job = two_runs(
        OrderDaily,
        [CREATED, OTHER_ORDER_CREATED],
        [ORDER_UPDATED],
        interrupt=corrupt_partition_and_interrupt,
    )
    assert_rows_equal(
        job.read(),
        [
            (date(2025, 2, 24), "vendor_a", 1, 5.0),
            (date(2025, 2, 27), "vendor_a", 1, 0.0),
        ],
    )
    assert list_partition_files(table_dir)["2025-02-24"] == files_before["2025-02-24"]


def test_quality_report_clears_orphaned_payment_when_order_arrives(two_runs):
    job = two_runs(
        QualityReport,
        [PAYMENT_SUCCEEDED, OTHER_ORDER_CREATED],
        [CREATED, ORDER_UPDATED, REFUND_ISSUED],
    )
    assert_rows_equal(
        job.metrics.read_batches([0, 1]), [(1, 1, 0, 1, 0), (2, 1, 1, 0, 1)]
    )


def test_late_arriving_order_updates_payment_outcome(two_runs):
    job = two_runs(OrderPaymentMatch, [PAYMENT_SUCCEEDED], [CREATED])
    assert_rows_equal(
        job.read(),
        [("A", datetime(2025, 2, 25), datetime(2025, 2, 26), "p", "paid_in_time")],
    )


def test_multi_file_replay_reads_in_place_and_is_idempotent(spark, tmp_path):
    for event_id in "123":
        create_events_df(spark, (event_id, *CREATED[1:])).coalesce(1).write.mode(
            "append"
        ).parquet(str(tmp_path / "events"))
    for _ in range(2):
        totals_df = replay_events(
            ApproxDailyOrders(spark, str(tmp_path / "job")), str(tmp_path / "events")
        )
        assert_rows_equal(totals_df, [(date(2025, 2, 25), "vendor_a", 3, 30.0, 1)])
    assert (
        len(list(tmp_path.glob("job/*/batch=*"))) == 3
        and not (tmp_path / "job" / "replay").exists()
    )


def test_interrupted_line_replay_resumes_in_source_order(spark, tmp_path, monkeypatch):
    event_versions = [
        line_text(event(f"id{line_index // 7}", f"line{line_index}", "2025-02-28"))
        for line_index in range(70)
    ]
    lines_path = str(tmp_path / "lines")
    job_dir = str(tmp_path / "job")
    create_lines_df(spark, day=event_versions).write.parquet(lines_path)
    fail_once(
        monkeypatch,
        EventDedup,
        "write_batch",
        lambda job, batch_df, batch_id: batch_id == 1,
    )
    with pytest.raises(StreamingQueryException, match="Stop"):
        replay_lines(EventDedup(spark, job_dir), lines_path)
    deduplicated_df = replay_lines(EventDedup(spark, job_dir), lines_path).select(
        "event_id", "event_type"
    )
    assert_rows_equal(deduplicated_df, [(f"id{i}", f"line{7 * i}") for i in range(10)])
