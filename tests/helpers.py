"""Helpers for comparing results and building small test inputs."""

import json
import math
from contextlib import contextmanager
from datetime import datetime

from tallyhouse.schemas import LINES_SCHEMA, RAW_EVENTS
from tests.plain import INVALID_JSON, to_canonical_json, load_json


class Stop(Exception):
    """Raised to simulate a job being killed."""


def collect_rows(df):
    """Collect a DataFrame as tuples, with timestamps as naive UTC datetimes."""
    columns = (column.to_pylist() for column in df.toArrow().columns)
    return [
        tuple(v.replace(tzinfo=None) if isinstance(v, datetime) else v for v in row)
        for row in zip(*columns)
    ]


def assert_rows_equal(actual, expected, tolerance=1e-9):
    """Assert that the rows are equal, ignoring order and comparing floats within a relative ``tolerance``."""

    def sort_key(row):
        labels = [
            "" if isinstance(value, int | float) else repr(value) for value in row
        ]
        return labels, [value for value in row if isinstance(value, int | float)]

    def values_equal(a, b):
        if isinstance(a, float) and isinstance(b, int | float):
            return math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-9)
        return a == b

    actual = sorted(
        actual if isinstance(actual, list) else collect_rows(actual), key=sort_key
    )
    expected = sorted(map(tuple, expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_close_counts(pairs):
    """Assert that all ``(estimate, exact)`` pairs agree within 10% or 3, and 99% of them within 5% or 2."""
    assert all(
        abs(estimate - exact) <= max(3, 0.1 * exact) for estimate, exact in pairs
    )
    assert sum(
        abs(estimate - exact) > max(2, 0.05 * exact) for estimate, exact in pairs
    ) <= 0.01 * len(pairs)


def normalize_payload(payload):
    """Convert a payload to canonical JSON so that equal values compare equal. Invalid JSON is returned unchanged."""
    value = load_json(payload)
    return payload if value is INVALID_JSON else to_canonical_json(value)


def normalize_event_rows(rows):
    """Normalize the payload in rows that start with the envelope columns."""
    return [(*row[:4], normalize_payload(row[4]), *row[5:]) for row in rows]


def event(
    event_id,
    event_type,
    event_time,
    vendor="vendor_a",
    ingested_at="2025-03-01T00:00:00Z",
    **payload,
):
    return (event_id, event_type, event_time, vendor, json.dumps(payload), ingested_at)


def create_events_df(spark, *events):
    return spark.createDataFrame(list(events), RAW_EVENTS.schema)


def line_text(envelope):
    return json.dumps(
        dict(zip(RAW_EVENTS.names, envelope)) | {"payload": json.loads(envelope[4])}
    )


def create_lines_df(spark, **files):
    """Create a lines DataFrame, where each keyword argument gives the lines of the file ``<name>.jsonl``."""
    rows = [
        (f"{name}.jsonl", line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def list_partition_files(folder):
    """Return the Parquet files of a day-partitioned table, keyed by partition value."""
    return {
        partition_dir.name.partition("=")[2]: sorted(partition_dir.glob("*.parquet"))
        for partition_dir in folder.glob("*=*")
    }


def fail_once(monkeypatch, target, name, predicate=lambda *args: True):
    """Patch ``target.name`` so that the first call matching ``predicate`` raises :class:`Stop` instead of running."""
    original, failures = getattr(target, name), []

    def wrapper(*args, **kwargs):
        if not failures and predicate(*args):
            failures.append(True)
            raise Stop
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)


def read_report(folder, name):
    part_files = sorted((folder / "reports" / name).glob("part-*"))
    return [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_text().splitlines()
    ]


def get_final_plan(df):
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("\n+- == Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
