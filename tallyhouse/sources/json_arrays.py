"""Split files that each hold one JSON array into smaller arrays, so that a single file can be parsed in parallel.

Input splits are read as *fragments* delimited by closing braces. A fragment's nesting depth, and whether it starts
inside a string, are derived from cumulative sums of the preceding quotes and brackets; that step shuffles only the
counts. The file is then split at an element boundary about every ``OBJECTS_PER_CHUNK`` fragments, and each *chunk* is
wrapped in its own brackets. A file is a valid array if and only if all its chunks are.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    from_json,
    get,
    instr,
    isnull,
    length,
    lit,
    octet_length,
    regexp_replace,
    size,
    sort_array,
    struct,
    substr,
    translate,
    when,
    xxhash64,
)

from tallyhouse.functions.json_values import STANDARD_JSON
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.running import CumulativeSum, with_running_values
from tallyhouse.scratch import materialize, staged

FRAGMENT_DELIMITER = "}"
OBJECTS_PER_CHUNK = 10_000

_NEXT_OBJECT_PATTERN = r"^[ \t\r\n]*+,[ \t\r\n]*+\{"


def parse_with_checksum(text_column: str, element_type: str = "STRING") -> Column:
    """Parse the JSON array in ``text_column`` into ``[elements, [checksum]]``; see :func:`is_array`."""
    wrapped_json = concat(
        lit("["), text_column, lit(",["), _checksum(text_column), lit("]]")
    )
    return from_json(wrapped_json, f"ARRAY<ARRAY<{element_type}>>", STANDARD_JSON)


def is_array(parsed_column: str, text_column: str) -> Column:
    """Return whether ``text_column`` is exactly one JSON array. Only then is its checksum the second parsed item."""
    return (get(get(parsed_column, 1), 0) == _checksum(text_column)) & get(
        parsed_column, 0
    ).isNotNull()


def split_into_chunks(
    fragments: DataFrame, files: DataFrame, objects_per_chunk: int = OBJECTS_PER_CHUNK
) -> DataFrame:
    """Return ``file_path``, ``file_text`` and ``elements_before`` for each chunk of each file.

    ``fragments`` has ``file_path``, ``line_no`` and ``line_text``; ``files`` has ``file_path`` and ``length`` in bytes.
    A file that isn't a valid array yields only its first invalid chunk, so none of its elements are loaded.
    A file with no fragments yields one row with empty text.
    """
    fragments_with_block = fragments.withColumn(
        "block", floor(col("line_no") / objects_per_chunk)
    )
    with staged(
        _find_chunk_boundaries(fragments_with_block).join(files, "file_path"),
        "array-cuts",
    ) as boundaries:
        parsed_df = _assemble_chunks(fragments_with_block, boundaries).withColumn(
            "parsed", when(col("last_cut") > 1, parse_with_checksum("file_text"))
        )
        element_count = when(
            is_array("parsed", "file_text"), size(get("parsed", 0))
        ).alias("elements")
        chunks = materialize(
            parsed_df.select("file_path", "part", "file_text", element_count),
            "array-parts",
        )

    file_window = Window.partitionBy("file_path")
    # Like an invalid chunk, a single-chunk file has a null element count, so it passes through unchanged.
    passthrough_chunk = F.min(when(isnull("elements"), col("part"))).over(file_window)
    preceding_count = F.sum("elements").over(file_window.orderBy("part")) - col(
        "elements"
    )
    offset = (
        when(passthrough_chunk.isNull(), preceding_count)
        .when(passthrough_chunk == col("part"), 0)
        .alias("elements_before")
    )
    chunks_with_offset = chunks.join(
        chunks.select("file_path", "part", offset).dropna(), ["file_path", "part"]
    )
    empty_files = files.join(
        chunks.filter("part = 1"), "file_path", "left_anti"
    ).select("file_path", lit(""), lit(0))
    return chunks_with_offset.select("file_path", "file_text", "elements_before").union(
        empty_files
    )


def _find_chunk_boundaries(fragments: DataFrame) -> DataFrame:
    """Return each block's first fragment that starts an element (``cut``), plus file metadata for chunk assembly."""
    without_escapes = concat(
        regexp_replace("line_text", r"(?s)\\.", ""), lit(FRAGMENT_DELIMITER)
    )
    fragment_stats = fragments.withColumn(
        "marks", regexp_replace(without_escapes, r'[^"\[\]{}]++', "")
    ).select(
        "file_path",
        "line_no",
        "block",
        (octet_length("line_text") + 1).alias("bytes"),
        col("line_text").rlike(_NEXT_OBJECT_PATTERN).alias("starts_object"),
        _count(col("marks"), '"').alias("quotes"),
        _nesting_depth_delta(col("marks")).alias("rise"),
        _nesting_depth_delta(regexp_replace("marks", '"[^"]*+"?', "")).alias(
            "unquoted_rise"
        ),
    )
    # If a fragment starts inside a string, its quoted and unquoted regions are inverted.
    in_string = (col("quotes_so_far") - col("quotes")) % 2 == 1
    depth_delta = when(in_string, col("rise") - col("unquoted_rise")).otherwise(
        col("unquoted_rise")
    )
    passes = {"quotes_so_far": CumulativeSum("quotes")}, {
        "depth": CumulativeSum(depth_delta)
    }
    is_boundary = (
        col("starts_object")
        & ~in_string
        & (col("depth") - depth_delta == 1)
        & (col("block") > 0)
    )
    blocks = (
        with_running_values(fragment_stats, ["file_path"], ["line_no"], *passes)
        .groupBy("file_path", "block")
        .agg(
            F.min(when(is_boundary, col("line_no"))).alias("cut"),
            F.sum("bytes").alias("bytes"),
        )
    )
    file_window = Window.partitionBy("file_path")
    preceding_window = file_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return blocks.withColumns(
        {
            "earlier_cut": coalesce(F.max("cut").over(preceding_window), lit(1)),
            "last_cut": coalesce(F.max("cut").over(file_window), lit(1)),
            "bytes": F.sum("bytes").over(file_window) - 1,
        }
    )


def _assemble_chunks(fragments: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Concatenate the fragments between boundaries into ``file_text``. ``part`` is the first fragment's number."""
    chunk_id = (
        when(col("line_no") >= col("cut"), col("cut"))
        .otherwise(col("earlier_cut"))
        .alias("part")
    )
    # The fragments exclude a closing brace at the very end of the file (1 byte) and a byte order mark (3 bytes).
    ends_in_brace = ((col("length") - col("bytes")) % 3 == 1).alias("ends_in_brace")
    sorted_fragments = sort_array(collect_list(struct("line_no", "line_text")))[
        "line_text"
    ]
    chunk_bodies = (
        lookup_join(fragments, boundaries, ["file_path", "block"])
        .groupBy("file_path", chunk_id, "last_cut", ends_in_brace)
        .agg(array_join(sorted_fragments, FRAGMENT_DELIMITER).alias("body"))
    )
    body_with_bracket = concat(lit("["), substr("body", instr("body", ",") + 1))
    suffix = (
        when(col("part") < col("last_cut"), "}]")
        .when(col("ends_in_brace"), "}")
        .otherwise("")
    )
    text = concat(
        when(col("part") > 1, body_with_bracket).otherwise(col("body")), suffix
    )
    return chunk_bodies.select("file_path", "part", "last_cut", text.alias("file_text"))


def _nesting_depth_delta(text: Column) -> Column:
    return _count(text, "[{") - _count(text, "]}")


def _count(text: Column, characters: str) -> Column:
    return length(text) - length(translate(text, characters, ""))


def _checksum(text_column: str) -> Column:
    return xxhash64(text_column).cast("string")
