import hashlib
import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest

from tallyhouse import filesystem
from tallyhouse.llm import decontamination, queries
from tallyhouse.llm.decontamination import WindowSearch, find_contamination
from tallyhouse.scratch import get_scratch_root
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_df,
    get_physical_plan,
    generate_text,
    read_rows,
    with_extra_columns,
)

ITEM_SCHEMA = pa.schema({"item_id": pa.string(), "text": pa.string()})


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(texts, items, size=10):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - size + 1, 1) if words else 0):
            ngram_index[tuple(words[start : start + size])].add(item_id)
    lengths = set(map(len, ngram_index))
    for text in texts:
        words, hit_positions, matched_ids = tokenize(text), set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield len(words), sorted(hit_positions), sorted(
            str(item_id) for item_id in matched_ids - {None}
        )


@pytest.mark.parametrize("seed", range(25))
def test_window_search_matches_brute_force(seed):
    rng = random.Random(seed)
    words = ["a", "B", "ab", "É", "é", "7", "longerword" * rng.choice([1, 30])][
        : rng.randint(2, 7)
    ]

    def random_text(max_words):
        return "".join(
            rng.choice(words) + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(rng.randint(0, max_words))
        )

    items = [(str(n), random_text(14)) for n in range(12)]
    texts = [random_text(900) for _ in range(12)]
    size = rng.choice([3, 10])
    actual = WindowSearch(pa.table(list(zip(*items)), schema=ITEM_SCHEMA), size).find(
        pa.array(texts)
    )
    assert [tuple(row.values()) for row in actual.to_pylist()] == list(
        brute_force_contamination(texts, items, size)
    )


@pytest.mark.parametrize("max_pass_bytes", [1 << 20, 200])
def test_handles_edge_cases_in_single_and_multiple_passes(spark, max_pass_bytes):
    passage = generate_text(14, seed=3)
    nine_word_prefix = " ".join(passage.split()[:9])
    items = [("2", passage), ("10", passage), ("10", passage), ("3", "Row, twice")]
    items += [("4", None), ("5", "?"), (None, "an id")]
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"x {passage.upper()}! y"),
        (2, nine_word_prefix),
        (3, passage.removeprefix(nine_word_prefix)),
        (4, "arrow twice"),
    ]
    docs = with_extra_columns(create_df(spark, rows), "n_words", "_found")
    actual = find_contamination(
        docs, create_df(spark, items, ITEM_SCHEMA), max_pass_bytes=max_pass_bytes
    )
    expected = zip(rows, brute_force_contamination([text for _, text in rows], items))
    assert_rows_equal(
        actual.select(
            "doc_id", "n_words", "hit_words", "item_ids", "contaminated", "_found"
        ),
        [
            (doc_id, *result, bool(result[1]), "_found")
            for (doc_id, _), result in expected
        ],
    )


def test_empty_tables(spark):
    assert (
        find_contamination(
            create_df(spark, []), create_df(spark, [("1", "a")], ITEM_SCHEMA)
        ).collect()
        == []
    )
    (row,) = find_contamination(
        create_df(spark, [(1, "a b")]), create_df(spark, [], ITEM_SCHEMA)
    ).collect()
    assert tuple(row) == (1, "a b", 2, [], [], False)


def test_benchmark_overlap_matches_brute_force_without_shuffle(spark, corpus_dir):
    doc_ids, texts = zip(*read_rows(corpus_dir, "documents", "doc_id", "text"))
    results = brute_force_contamination(
        texts, read_rows(corpus_dir, "benchmark", "item_id", "text")
    )
    expected = [
        (
            doc_id,
            num_words,
            len(hit_positions),
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            bool(hit_positions),
        )
        for doc_id, (num_words, hit_positions, item_ids) in zip(doc_ids, results)
    ]
    overlap = queries.benchmark_overlap(spark, corpus_dir)
    assert_rows_equal(overlap, expected)
    assert any(row[-1] for row in expected)
    assert (
        "Exchange" not in get_physical_plan(overlap)
        and get_physical_plan(overlap).count("ArrowEvalPython") == 1
    )


def test_multiple_passes_leave_one_scratch_copy_of_documents(spark):
    def count_scratch_copies():
        return len(
            filesystem.glob_paths(
                spark, f"{get_scratch_root(spark)}/tallyhouse/searched-*"
            )
        )

    initial_copies = count_scratch_copies()
    texts = [generate_text(12, seed) for seed in range(4)]
    benchmark = create_df(spark, list(enumerate(texts))).toDF("item_id", "text")
    actual = find_contamination(
        create_df(spark, [(1, " ".join(texts))]), benchmark, max_pass_bytes=80
    )
    assert actual.first().item_ids == ["0", "1", "2", "3"]
    assert count_scratch_copies() == initial_copies + 1


def test_items_with_shared_prefix_require_few_comparisons(monkeypatch):
    instruction = generate_text(15)
    items = [
        (str(n), f"{instruction} {n} {generate_text(3, n)}") for n in range(2000)
    ] + [("short", generate_text(8))]
    texts = [
        f"{instruction} 77 {generate_text(3, 77)}",
        generate_text(9),
        "",
        f"{instruction} " * 3,
    ]
    search = WindowSearch(pa.table(list(zip(*items)), schema=ITEM_SCHEMA), 10)
    original_spelling = type(search.windows).spelling
    compared_windows = []

    def spelling_spy(windows, window):
        compared_windows.append(window)
        return original_spelling(windows, window)

    monkeypatch.setattr(type(search.windows), "spelling", spelling_spy)
    monkeypatch.setattr(decontamination, "_PAIRS_AT_ONCE", 3000)
    actual = search.find(pa.array(texts))
    assert [tuple(row.values()) for row in actual.to_pylist()] == list(
        brute_force_contamination(texts, items)
    )
    assert len(compared_windows) < 500


def test_duplicate_items_do_not_add_passes(spark):
    benchmark = create_df(spark, [("1", generate_text(12))] * 500, ITEM_SCHEMA)
    actual = find_contamination(
        create_df(spark, [(1, generate_text(30))]), benchmark, max_pass_bytes=10_000
    )
    assert actual.first().item_ids == ["1"] and not actual.inputFiles()
