from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.sharding import fisher_yates_shuffle, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, create_df, read_rows, with_extra_columns

ROWS = [(n, f"text {n % 7}") for n in range(1003)]


def assert_shards_balanced_and_contiguous(rows, num_shards):
    sizes = Counter(row.shard for row in rows)
    assert sorted((row.shard, row.slot) for row in rows) == [
        (s, n) for s in range(num_shards) for n in range(sizes[s])
    ]
    assert (
        max(sizes[s] for s in range(num_shards))
        - min(sizes[s] for s in range(num_shards))
        <= 1
    )


def get_ordered_doc_ids(rows):
    return [row.doc_id for row in sorted(rows, key=lambda row: (row.shard, row.slot))]


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("corpus") / "shards"
    return (
        output_dir,
        write_shards(create_df(spark, ROWS), str(output_dir), shards=5).collect(),
    )


def test_row_order_is_shuffled_and_matches_written_files(written):
    output_dir, rows = written
    assert_shards_balanced_and_contiguous(rows, 5)
    assert abs(np.corrcoef(get_ordered_doc_ids(rows), range(len(rows)))[0, 1]) < 0.1
    files = sorted(
        output_dir.glob("*/*/*.parquet"),
        key=lambda file: [int(p.split("=")[1]) for p in file.parts[-3:-1]],
    )
    assert [
        doc_id
        for file in files
        for doc_id in pq.ParquetFile(file).read()["doc_id"].to_pylist()
    ] == get_ordered_doc_ids(rows)


def test_row_order_depends_on_seed_not_partitioning(spark, written, tmp_path):
    repartitioned_df = create_df(spark, ROWS[::-1]).repartition(3)
    assert get_ordered_doc_ids(
        write_shards(repartitioned_df, str(tmp_path / "a"), shards=5).collect()
    ) == get_ordered_doc_ids(written[1])
    assert get_ordered_doc_ids(
        write_shards(repartitioned_df, str(tmp_path / "b"), shards=5, seed=1).collect()
    ) != get_ordered_doc_ids(written[1])


def test_fisher_yates_shuffle_is_uniform():
    rng = np.random.default_rng(0)
    permutation_counts = Counter(
        tuple(fisher_yates_shuffle([0, 1, 2], rng)) for _ in range(6000)
    )
    assert len(permutation_counts) == 6 and all(
        880 < count < 1120 for count in permutation_counts.values()
    )


def test_shards_edge_case_rows_and_duplicates_without_skew(spark, tmp_path):
    input_rows = (
        ROWS + EDGE_CASE_ROWS + [(None, None)] * 2 + [(5, "one row, many times")] * 9000
    )
    docs_df = with_extra_columns(
        create_df(spark, input_rows), "Shard", "slot", "_lot", "copies"
    )
    rows = write_shards(
        docs_df, str(tmp_path / "shards"), shards=8, bucket_bytes=100_000
    ).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(input_rows)
    assert {(row["_lot"], row.copies, row["odd.name"]) for row in rows} == {
        ("_lot", "copies", "odd.name")
    }
    assert_shards_balanced_and_contiguous(rows, 8)
    assert (
        max(
            pq.ParquetFile(file).metadata.num_rows
            for file in tmp_path.rglob("*.parquet")
        )
        < 300
    )


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, tmp_path, count):
    rows = write_shards(
        create_df(spark, ROWS[:count]), str(tmp_path / "shards"), shards=8
    ).collect()
    assert len(rows) == count
    assert_shards_balanced_and_contiguous(rows, 8)


def test_shuffled_shards_query_distributes_all_documents_evenly(spark, corpus_dir):
    rows = queries.shuffled_shards(spark, corpus_dir).collect()
    sizes = [
        (doc_id, len(text.encode()) + 1)
        for doc_id, text in read_rows(corpus_dir, "documents", "doc_id", "text")
    ]
    assert sorted((row.doc_id, row.size) for row in rows) == sorted(sizes)
    assert_shards_balanced_and_contiguous(rows, 8)
