"""Deterministic event IDs based on content hashes, so an event gets the same ID on every load."""

import json
import math
from collections.abc import Callable, Collection

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    concat_ws,
    lit,
    lower,
    sha1,
    sha2,
    substring,
    unhex,
)

SHORT_ID_DIGITS = 12


def canonical_json(text: Column | str) -> Column:
    """Serialize a JSON string in canonical form, returning null for invalid JSON.

    Keys are sorted, non-ASCII characters are escaped and ``7.00`` becomes ``7.0``. Stored IDs are hashes of
    exactly these bytes, which Spark's JSON writers can't produce (they serialize ``7.0`` as ``7``).
    """
    return _make_canonical_udf(
        lambda value, encode: encode(value), "string", pa.string()
    )(text)


def canonical_members(text: Column | str, without: Collection[str]) -> Column:
    """Return the ``field_name`` and canonical ``value_json`` for each JSON object key not in ``without``."""

    def encode_members(obj, encode):
        return [
            (key.encode(errors="replace"), encode(member))
            for key, member in obj.items()
            if key not in without
        ]

    member_type = pa.struct({"field_name": pa.string(), "value_json": pa.string()})
    return _make_canonical_udf(
        encode_members,
        "array<struct<field_name: string, value_json: string>>",
        pa.list_(member_type),
    )(text)


def _make_canonical_udf(
    convert: Callable, spark_type: str, arrow_type: pa.DataType
) -> Callable[[Column | str], Column]:
    """Build a UDF that calls ``convert`` with each decoded JSON value and the canonical encoder."""

    # Nested so that it is pickled by value and executors don't need the package installed.
    @arrow_udf(spark_type)
    def canonicalize(json_strings: pa.Array) -> pa.Array:
        def parse_finite_float(literal):
            number = float(literal)
            return number if math.isfinite(number) else None

        def reject_constant(constant):
            raise ValueError(f"{constant} is not JSON")

        decode = json.JSONDecoder(
            parse_float=parse_finite_float, parse_constant=reject_constant
        ).decode
        encode = json.JSONEncoder(sort_keys=True, check_circular=False).encode

        def try_convert(json_string):
            try:
                return (
                    None
                    if json_string is None
                    else convert(decode(json_string), encode)
                )
            except (ValueError, RecursionError):
                return None

        return pa.array(
            [try_convert(json_string) for json_string in json_strings.to_pylist()],
            arrow_type,
        )

    return canonicalize


def record_id(canonical_text: Column | str) -> Column:
    """Return a legacy record's ID: the SHA-256 hash of its canonical JSON."""
    return sha2(canonical_text, 256)


def fingerprint(*cols: Column | str) -> Column:
    """Return the 20-byte SHA-1 digest of ``cols`` joined by ``|``, with nulls encoded as the string ``None``."""
    return unhex(sha1(concat_ws("|", *(coalesce(col, lit("None")) for col in cols))))


def short_id(digest: Column | str) -> Column:
    """Truncate a fingerprint to the live event ID format.

    The result is too collision-prone to use as a grouping key for billions of events.
    """
    return substring(lower(F.hex(digest)), 1, SHORT_ID_DIGITS)
