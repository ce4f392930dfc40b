"""Strict JSON parsing into variants, and typed extraction of variant values.

A missing key yields a SQL null while a JSON null yields a variant null, so the two can be distinguished.

These helpers return SQL strings. Applied to every key of a field, they expand to hundreds of expression
nodes, which Spark parses much faster than Python can build them through individual JVM calls.
"""

from collections.abc import Iterable

# Options that restrict ``from_json`` to standard JSON.
STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The ``to_json`` output of variant values that are treated as empty.
EMPTY_VALUES = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")

_LONG_INTEGER = r"^-?\d{19,}\z"
_NUMERIC_TEXT = r"^-?0*\d{1,308}(?:\.\d+)?\z"
_STRING = r'"(?:[^"\\]++|\\.)*+"'


def with_exact_integers(text: str) -> str:
    """Rewrite large numbers in the JSON ``text`` so that :func:`as_text` handles any length correctly.

    Variants round integers longer than 38 digits, so those are quoted. They also drop the ``.0`` from numbers too
    large for a ``BIGINT``, so those get an exponent. Invalid JSON stays invalid.
    """
    quoted = _rewrite_numbers(text, r"-?[1-9]\d{38,}+", '"$2"')
    rewritten = _rewrite_numbers(quoted, r"-?[1-9]\d{18,}+\.0++", "$2e0")
    return f"IF({text} RLIKE '[0-9]{{19}}', {rewritten}, {text})"


def _rewrite_numbers(text: str, number_pattern: str, spelling: str) -> str:
    """Replace JSON numbers matching ``number_pattern`` with the regex replacement ``spelling``.

    Each match resumes where the last ended and skips whole strings and other numbers, leaving them unchanged.
    """
    value_pattern = rf"{number_pattern}(?=\s*+[,\]}}])"
    skip_pattern = rf'(?:{_STRING}|[^"\d-]++|(?!{value_pattern})[\d.eE+-]++)*+'
    return rf"regexp_replace({text}, r'\G({skip_pattern})({value_pattern})', '$1{spelling}')"


def parse_guarded(text: str) -> str:
    """Parse ``text`` into the variant ``[value, checksum of the text]``.

    Spark's parser stops after the first value and ignores trailing content. The checksum is the second
    element only if the text was exactly one JSON value, which :func:`is_json` verifies.
    """
    return f"try_parse_json(concat('[', {text}, ',', xxhash64({text}), ']'))"


def is_json(parsed: str, text: str) -> str:
    """Check whether ``text`` is exactly one JSON value, given its :func:`parse_guarded` result."""
    return f"(try_variant_get({parsed}, '$[1]', 'bigint') <=> xxhash64({text}))"


def members_type(keys: Iterable[str]) -> str:
    """Return the DDL for a struct type with one variant field per distinct key."""
    fields_ddl = ", ".join(f"`{key}`: VARIANT" for key in dict.fromkeys(keys))
    return f"STRUCT<{fields_ddl or '_: VARIANT'}>"


def members(parsed: str, text: str, keys: Iterable[str]) -> str:
    """Extract ``keys`` as a struct of variants, or null if ``text`` is not a JSON object."""
    return f"IF({is_json(parsed, text)}, try_variant_get({parsed}, '$[0]', '{members_type(keys)}'), NULL)"


def entries(parsed: str, text: str, value_type: str) -> str:
    """Extract all top-level keys and values as a map, or null if ``text`` is not a JSON object."""
    return f"IF({is_json(parsed, text)}, try_variant_get({parsed}, '$[0]', 'MAP<STRING, {value_type}>'), NULL)"


def member(value: str, key: str) -> str:
    """Extract ``key`` from a variant object. Uses a cast because looking up a missing path is slow."""
    return f"try_cast({value} AS {members_type([key])}).`{key}`"


def is_string(value: str) -> str:
    """Check whether the variant ``value`` is a JSON string."""
    return f"(schema_of_variant({value}) <=> 'STRING')"


def null_if_empty(value: str) -> str:
    """Replace ``value`` with SQL null if it is JSON null, false, zero, or an empty string, array or object."""
    return f"IF(array_contains(array{EMPTY_VALUES}, to_json({value})), NULL, {value})"


def null_if_empty_or_infinite(value: str) -> str:
    """Like :func:`null_if_empty`, but also null out numbers that overflow a double (these serialize as strings)."""
    empty_or_infinite = (*EMPTY_VALUES, '"Infinity"', '"-Infinity"')
    null_values = f"""IF({is_string(value)}, array('""'), array{empty_or_infinite})"""
    return f"IF(array_contains({null_values}, to_json({value})), NULL, {value})"


def as_text(value: str, spelling: str | None = None) -> str:
    """Cast a string or integer variant to a string. Any other value yields null.

    Variants lose precision on very large numbers. To preserve them, pass the value's raw source text as
    ``spelling``, or apply :func:`with_exact_integers` before parsing.
    """
    text = f"CAST({value} AS STRING)"
    spelling = spelling or text
    long_integer = f"IF({spelling} RLIKE r'{_LONG_INTEGER}', {spelling}, NULL)"
    return f"IF(schema_of_variant({value}) IN ('STRING', 'BIGINT'), {text}, {long_integer})"


def as_number(value: str) -> str:
    """Cast a finite number or numeric string to a double. Any other value yields null.

    A numeric string consists of digits with an optional minus sign and fractional part.
    """
    from_string = f"regexp_extract(CAST({value} AS STRING), r'{_NUMERIC_TEXT}', 0)"
    # Among non-strings, only numbers serialize as numeric text. Those that overflow a double serialize as Infinity.
    serialized = f"replace(to_json({value}), 'Infinity')"
    return f"try_cast(IF({is_string(value)}, {from_string}, {serialized}) AS DOUBLE)"
