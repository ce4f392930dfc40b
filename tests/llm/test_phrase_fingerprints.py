import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm.phrase_fingerprints import (
    add_fingerprints,
    estimate_similarity,
    extract_phrases,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_df,
    generate_text,
    with_extra_columns,
)


def compute_similarities(spark, base_text, texts):
    docs_df = create_df(spark, list(enumerate(texts))).withColumn(
        "base", lit(base_text).cast("string")
    )
    pairs_df = add_fingerprints(add_fingerprints(docs_df), "base", "other")
    return [
        row[1]
        for row in sorted(
            pairs_df.select(
                "doc_id", estimate_similarity("fingerprint", "other")
            ).collect()
        )
    ]


def jaccard(left, right):
    return len(extract_phrases(left) & extract_phrases(right)) / len(
        extract_phrases(left) | extract_phrases(right)
    )


def test_extracts_shortest_unseen_phrases():
    assert extract_phrases("aaabbabaabaaabab") == {
        "a",
        "aa",
        "b",
        "ba",
        "baa",
        "baaa",
        "bab",
    }
    assert extract_phrases("😀😀") == {"😀"} and extract_phrases("") == set()


def test_similarity_approximates_jaccard_index(spark):
    base_text = generate_text(2000)
    texts = [
        base_text[: len(base_text) * quarters // 4]
        + generate_text(500 * (4 - quarters), seed=1).upper()
        for quarters in range(5)
    ]
    estimates = compute_similarities(spark, base_text, texts)
    assert estimates == pytest.approx(
        [jaccard(base_text, text) for text in texts], abs=0.13
    )
    assert estimates == sorted(estimates) and estimates[-1] == 1


def test_similarity_is_exact_for_short_and_empty_texts(spark):
    assert compute_similarities(spark, "banana band", ["bandana", "", None]) == [
        jaccard("banana band", "bandana"),
        0,
        0,
    ]
    assert compute_similarities(spark, None, ["", None]) == [1, 1]


def test_handles_edge_case_rows(spark):
    fingerprints_df = add_fingerprints(
        with_extra_columns(create_df(spark, EDGE_CASE_ROWS), "fingerprint")
    )
    rows = fingerprints_df.withColumn(
        "unknown", estimate_similarity("fingerprint", lit(None).cast("string"))
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and {row.unknown for row in rows} == {None}
    assert len({row.fingerprint for row in rows}) == len(
        {text or "" for _, text in EDGE_CASE_ROWS}
    )
    assert max(len(row.fingerprint) for row in rows) == 128 * 8
    assert add_fingerprints(create_df(spark, [])).collect() == []
