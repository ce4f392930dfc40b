import math
import os
import random
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece

from tallyhouse.llm import pieces, queries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_df,
    generate_text,
    with_extra_columns,
)


def sample(vocabulary, texts, alpha=pieces.ALPHA):
    seeds = pa.array(
        [random.Random(n).getrandbits(63) for n in range(len(texts))], pa.int64()
    )
    return pieces.sample_pieces(vocabulary, alpha, pa.array(texts, pa.string()), seeds)


def enumerate_segmentations(vocabulary, data):
    piece_to_id = {piece: n for n, piece in enumerate(vocabulary.spellings.to_pylist())}

    def segment(rest):
        prefixes = (rest[:size] for size in range(1, len(rest) + 1))
        segmentations = [
            (piece_to_id[prefix], *tail)
            for prefix in prefixes
            if prefix in piece_to_id
            for tail in segment(rest[len(prefix) :])
        ]
        return segmentations if rest else [()]

    return segment(data)


@pytest.mark.parametrize("alpha", [0.0, 0.2])
def test_sampled_segmentations_match_exact_distribution(vocabulary, alpha):
    segmentations = enumerate_segmentations(vocabulary, b" to to")
    weights = {
        ids: math.exp(alpha * vocabulary.log_weights[list(ids)].sum())
        for ids in segmentations
    }
    counts = Counter(
        map(tuple, sample(vocabulary, ["to to"] * 20_000, alpha).to_pylist())
    )
    assert counts.keys() <= weights.keys() and len(weights) > 10
    assert (
        sum(
            abs(counts[ids] / 20_000 - weight / sum(weights.values()))
            for ids, weight in weights.items()
        )
        < 0.04
    )


def test_large_alpha_samples_most_likely_segmentation(vocabulary):
    segmentations = enumerate_segmentations(vocabulary, " réunions".encode())
    best_segmentation = max(
        segmentations, key=lambda ids: vocabulary.log_weights[list(ids)].sum()
    )
    assert (
        sample(vocabulary, ["réunions"] * 20, alpha=200).to_pylist()
        == [list(best_segmentation)] * 20
    )


def test_random_texts_round_trip_through_both_decoders(vocabulary):
    rng = random.Random(0)
    parts = [
        *"ab  \n\t\r\0é▁漢😀﻿\U0010ffffﬁ",
        "<s>",
        "<0x41>",
        "the",
        "Привет",
        " " * 40,
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(500)] + [
        "a" * 3000
    ]
    ids = sample(vocabulary, texts)
    assert pieces.spell(vocabulary, ids) == texts
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL_FILE)
    reference_tokenizer = sentencepiece.SentencePieceProcessor(model_file=model_file)
    assert [
        reference_tokenizer.decode(piece_ids) if piece_ids else ""
        for piece_ids in ids.to_pylist()
    ] == texts


def test_handles_batches_without_text(vocabulary):
    assert sample(vocabulary, [None, ""]).to_pylist() == [None, []]
    edge_case_ids = pa.array(
        [None, [], [1, None, -5, 10**6, 2], [3 + 0xFF]], pa.list_(pa.int32())
    )
    assert pieces.spell(vocabulary, edge_case_ids) == [None, "", "", "�"]


def test_sampling_depends_only_on_key_text_and_seed(spark, vocabulary):
    def collect_piece_ids(docs_df, seed=0):
        return {
            row.doc_id: tuple(row.piece_ids)
            for row in pieces.encode(docs_df, vocabulary, seed=seed).collect()
        }

    rows = [(n, generate_text(80)) for n in range(20)]
    baseline = collect_piece_ids(create_df(spark, rows))
    assert len(set(baseline.values())) == len(rows)
    assert (
        collect_piece_ids(
            create_df(spark, [(99, "another"), *rows[::-1]]).repartition(3)
        ).items()
        > baseline.items()
    )
    assert (
        not collect_piece_ids(create_df(spark, rows), seed=1).items() & baseline.items()
    )


def test_edge_case_rows_round_trip(spark, vocabulary):
    def round_trip(docs_df):
        return pieces.decode(
            pieces.encode(docs_df, vocabulary), vocabulary, output="decoded"
        ).collect()

    rows = round_trip(
        with_extra_columns(create_df(spark, EDGE_CASE_ROWS), "piece_ids", "decoded")
    )
    assert Counter((row.doc_id, row.decoded) for row in rows) == Counter(EDGE_CASE_ROWS)
    assert round_trip(create_df(spark, [])) == []


def test_sampled_pieces_query_is_lossless(spark, corpus_dir):
    assert (
        queries.sampled_pieces(spark, corpus_dir)
        .filter("lossless AND n_pieces > 0")
        .count()
        == 1000
    )


def test_per_segment_fallback_matches_batched_sampling(vocabulary, monkeypatch):
    texts = [
        "a" * 100,
        " " * 90,
        "".join(random.Random(0).choices("acgt", k=120)),
        "Приветствие" * 5,
        "😀é",
        generate_text(30),
    ]
    batched_ids = sample(vocabulary, texts)
    monkeypatch.setattr(pieces, "_STEPS_TOGETHER", 1)
    monkeypatch.setattr(pieces, "_BYTES_AT_ONCE", 7)
    assert sample(vocabulary, texts) == batched_ids


def test_long_segments_need_few_sampling_steps(vocabulary, monkeypatch):
    original_uniform = pieces._uniform
    batch_sizes = []

    def uniform_spy(counters):
        batch_sizes.append(len(counters))
        return original_uniform(counters)

    monkeypatch.setattr(pieces, "_uniform", uniform_spy)
    texts = ["".join(random.Random(0).choices("acgt", k=200_000)), "=" * 50_000]
    assert pieces.spell(vocabulary, sample(vocabulary, texts)) == texts
    assert len(batch_sizes) < 200
