"""Spark parses fuzzed payloads, lines and timestamps exactly like the Python reference. Corrupt input is synthetic."""

import json
import random
from dataclasses import dataclass

import pytest

from tallyhouse.functions.fields import FIELDS, ITEM_FIELDS, Text
from tallyhouse.operators.normalize import (
    with_payload_fields,
    with_payload_keys,
    with_timestamps,
)
from tallyhouse.schemas import LINES_SCHEMA, WHOLE_FILES_SCHEMA
from tallyhouse.sources import exports, live
from tests.helpers import assert_rows_equal, normalize_payload, collect_rows
from tests.plain import ENVELOPE_FIELDS, Event, read_line, parse_timestamp

NUM_CASES = 5_000
PAYLOAD_KEYS = sorted(
    {key for field in FIELDS.values() for key in field.top_level_keys}
)
NESTED_KEYS = [
    "id",
    "email",
    "region",
    *(key for field in ITEM_FIELDS.values() for key in field.keys),
]
LITERALS = "null true false 0 -0 0.0 -0.0 7 -12 2.50 7.00 1e3 1E-7 [] {} 12345678901234567890123".split()
STRINGS = [
    "",
    " ",
    "ngn",
    " A@B.example ",
    "ÉÑ",
    "2025-02-24",
    '{"id": 1}',
    '[{"sku": "A"}]',
    *LITERALS,
]


@dataclass
class JsonTextGenerator:
    """Generate raw JSON text, allowing duplicate keys and preserving numeric literals verbatim."""

    rng: random.Random

    def value(self, depth=0):
        draw = self.rng.random()
        if depth < 2 and draw < 0.15:
            return self.object(NESTED_KEYS, depth + 1)
        if depth < 2 and draw < 0.3:
            elements = (
                self.rng.choice([self.object(NESTED_KEYS, 2), self.value(2)])
                for _ in range(3)
            )
            return f"[{', '.join(elements)}]"
        return (
            self.rng.choice(LITERALS)
            if draw < 0.6
            else json.dumps(self.rng.choice(STRINGS))
        )

    def object(self, keys, depth=0):
        sampled_keys = self.rng.choices(keys, k=self.rng.randrange(len(keys) // 2))
        return self.members((key, self.value(depth)) for key in sampled_keys)

    def members(self, pairs):
        return "{" + ", ".join(f'"{key}": {value}' for key, value in pairs) + "}"

    def damaged(self, text, alphabet='{}[]",:\\x0', share=0.2):
        if self.rng.random() > share:
            return text
        index = self.rng.choice([len(text), self.rng.randrange(len(text))])
        return text[:index] + self.rng.choice(["", *alphabet]) + text[index + 1 :]


@pytest.fixture
def writer():
    return JsonTextGenerator(random.Random(11))


def test_payload_fields_match_reference(spark, writer):
    events = [
        Event(payload=writer.damaged(writer.object(PAYLOAD_KEYS)))
        for _ in range(NUM_CASES)
    ]
    payloads_df = spark.createDataFrame(
        [(e.payload,) for e in events], "payload STRING"
    )
    scalar_fields = [name for name in FIELDS if name not in ("items", "own_time")]
    expected = [
        (e.payload, e.is_object, *(getattr(e, name) for name in scalar_fields))
        + ([vars(item) for item in e.items] if e.is_object else None,)
        for e in events
    ]
    assert_rows_equal(
        with_payload_fields(payloads_df, *scalar_fields, "items"), expected
    )
    keys = [
        (payload, sorted(keys))
        for payload, keys in collect_rows(with_payload_keys(payloads_df))
    ]
    assert_rows_equal(
        keys, [(e.payload, sorted(e.body)) for e in events if e.is_object]
    )


def test_long_numeric_literals_in_payload_are_preserved(spark, writer):
    integers = [
        sign + "1234567890123456789012345678901234567890"[:n]
        for sign in ("", "-")
        for n in (19, 38, 39, 40)
    ]
    numbers = [
        integer + suffix
        for integer in integers
        for suffix in ("", ".0", ".000", ".5", "e0")
    ]
    values = numbers + [
        "0." + "1" * 40,
        *(json.dumps(f'\\", [{number}]') for number in numbers),
    ]
    texts = [
        writer.members(zip(("order_id", "status"), writer.rng.choices(values, k=2)))
        for _ in range(NUM_CASES)
    ]
    texts = [
        *map(writer.damaged, texts),
        *(writer.members([("amount", value)]) for value in values),
    ]
    texts.append(
        writer.members(
            [("notes", json.dumps(["a\n", 1] * 50_000)), ("order_id", integers[3])]
        )
    )
    events = [Event(payload=text) for text in texts]
    parsed_df = with_payload_fields(
        spark.createDataFrame(zip(texts), "payload STRING"),
        "order_id",
        "status",
        "amount",
    )
    assert_rows_equal(
        parsed_df,
        [(e.payload, e.is_object, e.order_id, e.status, e.amount) for e in events],
    )


def test_live_line_parsing_matches_reference(spark, writer):
    def generate_line():
        defaults = {
            key: writer.object(NESTED_KEYS, 1) if key == "payload" else '"text"'
            for key in ENVELOPE_FIELDS
        }
        sampled_pairs = [
            pair for pair in defaults.items() if writer.rng.random() < 0.95
        ]
        overrides = [
            (key, writer.value())
            for key in ENVELOPE_FIELDS
            if writer.rng.random() < 0.1
        ]
        return writer.damaged(writer.members(sampled_pairs + overrides))

    rows = [
        {"file_path": "a.jsonl", "line_no": line_no, "line_text": generate_line()}
        for line_no in range(NUM_CASES)
    ]
    parsed = {
        row.line_no: row
        for row in live.parse_lines(spark.createDataFrame(rows, LINES_SCHEMA)).collect()
    }
    for line in map(read_line, rows):
        row = parsed[line.line_no]
        assert row.verdict == line.verdict, line.line_text
        if line.event:
            present_fields = {
                key: row[key]
                for key in ENVELOPE_FIELDS
                if key == "event_id" or row[f"has_{key}"]
            }
            assert normalize_payload(
                present_fields.pop("payload", "absent")
            ) == normalize_payload(line.sent.pop("payload", "absent"))
            assert present_fields == line.sent, line.line_text


def test_timestamp_parsing_matches_reference(spark, writer):
    samples = [
        "2024-02-29",
        "2025-02-24 10:11",
        "2025-12-31T23:59:59.123456Z",
        "2025/02/24 10:11:12",
        "1740355200",
    ]
    samples += [
        "2025-02-24T10:11+01:00",
        "2025-02-24 10:11:12.5-05:30",
        "2025-02-24T10:11:12+19:00",
    ]
    texts = {
        writer.damaged(writer.rng.choice(samples), "0123456789-/:. TZ+", share=0.9)
        for _ in range(NUM_CASES)
    }
    parsed_df = with_timestamps(
        spark.createDataFrame([(text,) for text in texts], "text STRING"), time="text"
    )
    assert_rows_equal(parsed_df, [(text, parse_timestamp(text)) for text in texts])


def test_split_exports_rejects_string_encoded_objects(spark):
    elements = [
        '{"a": 1}',
        '{"a": "{b}"}',
        '"{}"',
        r'"\u007B}"',
        r'"\u007b}"',
        '" {}"',
        "null",
        "[{}]",
        "7",
    ]
    files = [
        (f"orders_{index}.json", f"[{{}}, {element}]")
        for index, element in enumerate(elements)
    ]
    records_df = exports.split_exports(spark.createDataFrame(files, WHOLE_FILES_SCHEMA))
    expected = [
        (path, position, None if isinstance(value, dict) else "not_object")
        for path, text in files
        for position, value in enumerate(json.loads(text), 1)
    ]
    assert_rows_equal(records_df.select("file_path", "position", "reason"), expected)


def test_rejects_sql_unsafe_payload_key():
    with pytest.raises(ValueError, match="unsupported payload key"):
        Text(("status",)).extended("it's")


def test_long_numeric_literals_in_envelope_are_preserved(spark):
    cases = {
        "9" * 40: "9" * 40,
        "-" + "7" * 400: "-" + "7" * 400,
        "1" + "0" * 20 + ".0": None,
        "1e20": None,
    }
    texts = [f'{{"event_id": "{number}", "vendor": {number}}}' for number in cases]
    lines_df = spark.createDataFrame(
        [("a.jsonl", *line) for line in enumerate(texts, 1)], LINES_SCHEMA
    )
    assert_rows_equal(
        live.event_lines(lines_df).select("event_id", "vendor"), list(cases.items())
    )
