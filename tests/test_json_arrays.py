"""Chunked reads of exports match whole-file reads. The corrupt files in these tests are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col, substring_index, when

from tallyhouse.schemas import WHOLE_FILES_SCHEMA
from tallyhouse.sources import exports, files
from tests.helpers import assert_rows_equal, collect_rows, settings

OBJECTS_PER_PART = 7
# Strings that could be mistaken for JSON delimiters.
EDGE_CASE_STRINGS = ["},{", '"},{"', "}]", "[{", "\\", '\\"}, {', "}", "é😀", ""]


def random_record(rng, depth=0):
    nested = [random_record(rng, depth + 1) for _ in range(rng.randrange(3 - depth))]
    return {
        rng.choice(EDGE_CASE_STRINGS): rng.choice(EDGE_CASE_STRINGS),
        "items": nested,
        "total": rng.randrange(100),
    }


def generate_export_texts():
    rng = random.Random(0)
    elements = [
        random_record(rng) if n % 9 else rng.choice([7, None, "{}", [{}, {}]])
        for n in range(300)
    ]
    valid_json = json.dumps(elements, ensure_ascii=False)
    texts = {
        "plain": valid_json,
        "indented": json.dumps(elements, indent=2) + "\r\n",
        "commas_first": json.dumps(elements, separators=("\n,", ":")),
        "one_long_record": json.dumps([{"items": [{}] * 100}, {}]),
        "cut": valid_json[: len(valid_json) // 2],
        "trailing_comma": valid_json[:-1] + ",]",
        "trailing_brace": valid_json + "}",
        "two_arrays": f"{valid_json},{valid_json}",
        "object": json.dumps({"records": elements}),
        "brace": "}",
        "no_records": "[]",
        "empty": "",
    }
    for i in range(20):
        offset = rng.randrange(len(valid_json))
        texts[f"damaged_{i}"] = (
            valid_json[:offset] + rng.choice('"\\{}[],') + valid_json[offset + 1 :]
        )
    return {f"orders_{name}.json": text for name, text in texts.items()}


@pytest.fixture(scope="module")
def whole_files(spark):
    return spark.createDataFrame(
        list(generate_export_texts().items()), WHOLE_FILES_SCHEMA
    )


@pytest.fixture(scope="module")
def parts(spark, tmp_path_factory):
    exports_dir = tmp_path_factory.mktemp("exports")
    for name, text in generate_export_texts().items():
        has_byte_order_mark = name in ("orders_indented.json", "orders_object.json")
        (exports_dir / name).write_text(
            text, "utf-8-sig" if has_byte_order_mark else "utf-8", newline=""
        )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "20000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        chunks_df = files.read_json_arrays(
            spark, str(exports_dir), part_objects=OBJECTS_PER_PART
        )
    return chunks_df.withColumn("file_path", substring_index("file_path", "/", -1))


def test_chunked_records_positions_and_rejections_match_whole_file_read(
    parts, whole_files
):
    def extract_records(df):
        text = when(~col("reason").eqNullSafe("bad_json"), col("text"))
        return exports.split_exports(df).select("file_path", "position", "reason", text)

    assert_rows_equal(
        extract_records(parts), collect_rows(extract_records(whole_files))
    )


def test_each_file_is_reported_once(parts, whole_files):
    chunked_counts_df, whole_file_counts_df = (
        exports.count_records_per_file(df, exports.split_exports(df))
        for df in (parts, whole_files)
    )
    assert_rows_equal(chunked_counts_df, collect_rows(whole_file_counts_df))


@pytest.mark.parametrize("layout", ["plain", "indented", "commas_first"])
def test_large_array_is_split_into_bounded_chunks(parts, layout):
    chunks = [
        row.file_text
        for row in parts.filter(col("file_path") == f"orders_{layout}.json").collect()
    ]
    assert (
        len(chunks) > 100
        and max(len(json.loads(chunk)) for chunk in chunks) <= 2 * OBJECTS_PER_PART
    )


def test_empty_directory_yields_no_chunks(spark, tmp_path):
    assert files.read_json_arrays(spark, str(tmp_path)).isEmpty()
