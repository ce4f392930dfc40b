"""Parse live JSON Lines files into event envelopes."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bool_or,
    col,
    concat,
    count,
    count_if,
    expr,
    from_json,
    get,
    inline_outer,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    max_by,
    size,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from tallyhouse.functions import json_values
from tallyhouse.functions.content_ids import canonical_members
from tallyhouse.functions.text import is_blank
from tallyhouse.operators.normalize import compute_once, with_json_members
from tallyhouse.schemas import (
    ENVELOPE_COLUMNS,
    ENVELOPE_VALUE_COLUMNS,
    READ_ORDER_COLUMNS,
)

# Matches every form that an object, array, boolean or number can take when it is parsed as a string.
_MAYBE_NON_STRING_PATTERN = r'^(?:[\[{]|(?:[-+.\deE]+|true|false|"?-?Infinity"?)\z)'


def is_live_file() -> Column:
    """Return whether a line is from an event file. Notes and partially written files share the same directories."""
    return col("file_path").endswith(".jsonl")


def is_event_line() -> Column:
    """Return whether a parsed line is a JSON object with a string ``event_id``."""
    return col("verdict") == "event"


def is_rejected_line() -> Column:
    """Return whether a parsed line is neither an event nor blank."""
    return ~col("verdict").isin("event", "blank")


def parse_lines(
    lines: DataFrame, fields: Sequence[str] = ENVELOPE_VALUE_COLUMNS
) -> DataFrame:
    """Parse the lines of ``.jsonl`` files, adding ``verdict``, ``event_id`` and the envelope ``fields``.

    ``verdict`` is ``event``, ``blank``, ``bad_json``, ``not_object`` or ``no_event_id``. The
    ``has_<field>`` flags distinguish an explicit null from a missing key.

    Nearly all lines take the fast path, which reads their values from a single ``from_json`` pass.
    Only the rest are reparsed as variants, which preserve exact types but are slower.
    """
    keys = ["event_id", *fields]
    is_fast_path = isnull("_unusual")
    parse_status = (
        when(is_fast_path | expr(json_values.is_string("_members.event_id")), "event")
        .when(isnotnull("_members"), "no_event_id")
        .when(is_blank("line_text"), "blank")
        .when(
            expr(
                json_values.is_json(json_values.parse_guarded("line_text"), "line_text")
            ),
            "not_object",
        )
        .otherwise("bad_json")
    )
    values = {
        key: when(is_fast_path, col(f"_texts.{key}")).otherwise(_exact_value(key))
        for key in keys
    }
    presence_flags = {
        f"has_{key}": is_fast_path | isnotnull(f"_members.{key}") for key in fields
    }

    extracted_df = _with_value_texts(lines.filter(is_live_file()), keys)
    flagged_df = extracted_df.withColumn(
        "_unusual", when(_has_expected_types(keys), None).otherwise(col("line_text"))
    )
    parsed_df = with_json_members(flagged_df, "_unusual", keys)
    return compute_once(
        parsed_df, verdict=parse_status, **values, **presence_flags
    ).drop("_texts", "_unusual", "_members")


def event_lines(
    lines: DataFrame, fields: Sequence[str] = ENVELOPE_VALUE_COLUMNS
) -> DataFrame:
    """Parse ``lines`` and return only the event lines."""
    return parse_lines(lines, fields).filter(is_event_line())


def drop_redundant_line_text(parsed_df: DataFrame) -> DataFrame:
    """Keep ``line_text`` only for rejected lines and those with extra fields, which halves the row size."""
    has_extra_fields = (
        size(array_except(json_object_keys("line_text"), lit(list(ENVELOPE_COLUMNS))))
        > 0
    )
    return parsed_df.withColumn(
        "line_text", when(is_rejected_line() | has_extra_fields, col("line_text"))
    )


def extract_extra_fields(parsed_df: DataFrame) -> DataFrame:
    """Return one row per event line and top-level non-envelope key, with its ``field_name`` and ``value_json``."""
    fields = inline_outer(canonical_members("line_text", without=ENVELOPE_COLUMNS))
    lines = parsed_df.filter(is_event_line() & isnotnull("line_text"))
    return lines.select("event_id", fields, *READ_ORDER_COLUMNS, "ingested_at").filter(
        "field_name IS NOT NULL"
    )


def count_lines_per_file(parsed_df: DataFrame) -> DataFrame:
    """Count the ``event_lines`` and ``rejected_lines`` per file."""
    return parsed_df.groupBy("file_path").agg(
        count_if(is_event_line()).alias("event_lines"),
        count_if(is_rejected_line()).alias("rejected_lines"),
    )


def split_into_loads(lines: DataFrame, num_loads: int) -> list[DataFrame]:
    """Split ``lines`` into ``num_loads`` consecutive batches of whole files in read order, to replay as daily loads."""
    paths = (
        lines.select("file_path").distinct().repartitionByRange(num_loads, "file_path")
    )
    lower_bounds = sorted(
        path
        for _, path in paths.groupBy(spark_partition_id())
        .agg(F.min("file_path"))
        .collect()
    )
    load_index = sum(
        (
            (col("file_path") >= bound).cast("int")
            for bound in lower_bounds[1:num_loads]
        ),
        lit(0),
    )
    return [lines.filter(load_index == index) for index in range(num_loads)]


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return quarantine rows for the parsed lines that are neither events nor blank."""
    return to_quarantine_rows(parsed_df.filter(is_rejected_line()), reason="verdict")


def to_quarantine_rows(lines: DataFrame, reason: str) -> DataFrame:
    """Return quarantine rows for the lines where the column named by ``reason`` is not null."""
    return lines.filter(isnotnull(reason)).select(
        "file_path",
        col("line_no").alias("position"),
        col(reason).alias("reason"),
        col("line_text").alias("text"),
    )


def initial_envelope_values() -> list[Column]:
    """Return the envelope columns for a new event built from a line or patch, with null for missing keys."""
    return [
        when(col(f"has_{key}"), col(key)).alias(key) for key in ENVELOPE_VALUE_COLUMNS
    ]


def build_patches(parsed_df: DataFrame) -> DataFrame:
    """Aggregate each event's lines into one patch row, taking each field from the last line that contains its key."""
    return (
        parsed_df.filter(is_event_line()).groupBy("event_id").agg(*patch_aggregates())
    )


def patch_aggregates() -> list[Column]:
    """Return the aggregate expressions used by :func:`build_patches`."""
    read_order = struct(*READ_ORDER_COLUMNS)
    values = [
        max_by(key, when(col(f"has_{key}"), read_order)).alias(key)
        for key in ENVELOPE_VALUE_COLUMNS
    ]
    presence_flags = [
        bool_or(f"has_{key}").alias(f"has_{key}") for key in ENVELOPE_VALUE_COLUMNS
    ]
    return [count("*").alias("lines"), *values, *presence_flags]


def _with_value_texts(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``_texts``, a struct of each key's value as a string; null unless the line is exactly one JSON object.

    As in ``json_values.parse_guarded``, a checksum appended to the line verifies that there is no trailing content.
    """
    checksum = xxhash64("line_text").cast("string")
    wrapped_json = concat(
        lit('{"pair":['), "line_text", lit(',{"event_id":"'), checksum, lit('"}]}')
    )
    schema = f"pair ARRAY<STRUCT<{', '.join(f'{key}: STRING' for key in keys)}>>, _corrupt_record STRING"
    is_well_formed = isnull("_texts._corrupt_record") & (
        get("_texts.pair", 1)["event_id"] == checksum
    )
    parsed_df = lines.withColumn(
        "_texts", from_json(wrapped_json, schema, json_values.STANDARD_JSON)
    )
    return parsed_df.withColumn("_texts", when(is_well_formed, get("_texts.pair", 0)))


def _has_expected_types(keys: Sequence[str]) -> Column:
    """Return whether ``_texts`` unambiguously shows that the payload is an object and all other values are strings."""

    def has_unambiguous_type(key: str) -> Column:
        text = col(f"_texts.{key}")
        line = col("line_text")
        if key == "payload":
            has_quoted_brace = line.contains('"{') | line.contains(r'"\u007')
            return text.startswith("{") & ~has_quoted_brace
        return ~text.rlike(_MAYBE_NON_STRING_PATTERN)

    return reduce(operator.and_, map(has_unambiguous_type, keys))


def _exact_value(key: str) -> Column:
    variant_column = f"_members.{key}"
    if key != "payload":
        return expr(json_values.as_text(variant_column, spelling=f"_texts.{key}"))
    # A variant serializes 7.0 as 7, which would change content ids. The raw text keeps 7.0, but unquotes strings.
    return when(
        expr(json_values.is_string(variant_column)), to_json(variant_column)
    ).otherwise(col("_texts.payload"))
