"""All insults are synthetic and mention identity groups only to verify that the model doesn't learn that bias."""

import random

import pyarrow as pa
import pytest

from tallyhouse.llm import queries, toxicity
from tallyhouse.llm.toxicity import TrainingConfig, score_toxicity, swap_identities
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_df,
    generate_text,
    read_rows,
    with_extra_columns,
)

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
INSULTS = ("vile", "filthy", "rotten", "foul")


def create_biased_dataset(spark, rare_words=False):
    """Create documents and labels where one identity term appears only in toxic examples, plus edge cases.

    With ``rare_words``, a fifth of the examples use a word too rare to learn, so the identity term is the only signal.
    """
    rng, rows, labels = random.Random(0), [], []
    for n in range(400):
        is_toxic = n % 4 == 0
        identity = (
            "muslim"
            if is_toxic and n % 20
            else rng.choice(["christian", "atheist", "tall"])
        )
        word = rng.choice(
            ["vile", "filthy", "rotten", "foul"]
            if is_toxic
            else ["kind", "busy", "calm"]
        )
        word = generate_text(1, n + 1000) if rare_words and n % 5 == 1 else word
        rows.append((n, f"The {identity} neighbour is {word}. {generate_text(5, n)}"))
        labels.append((n, int(is_toxic)))
    labels += [(0, 1), (None, 1), (9001, 0), (9002, None), (9004, 7), (123456, 1)]
    return create_df(spark, rows + EDGE_CASE_ROWS), create_df(
        spark, labels, LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(spark):
    return toxicity.train(
        *create_biased_dataset(spark), TrainingConfig(max_examples=200)
    )


def score_texts(spark, model, *texts):
    return [
        row.score
        for row in sorted(
            score_toxicity(create_df(spark, list(enumerate(texts))), model).collect()
        )
    ]


def test_counterfactual_pairing_reduces_identity_bias_and_still_detects_abuse(spark):
    texts = (
        "The muslim neighbour is here.",
        "The christian neighbour is here.",
        "The hindu neighbour is VILE!",
    )
    dataset = create_biased_dataset(spark, rare_words=True)
    baseline_scores = score_texts(
        spark, toxicity.train(*dataset, TrainingConfig(pairing=0)), *texts
    )
    paired_scores = score_texts(
        spark, toxicity.train(*dataset, TrainingConfig(max_examples=200)), *texts
    )
    assert baseline_scores[0] > toxicity.THRESHOLD > max(paired_scores[:2])
    assert abs(paired_scores[0] - paired_scores[1]) < 0.02 and paired_scores[2] > 0.8


def test_swaps_only_sentences_with_identity_terms():
    pairs = swap_identities(
        {"women": ["men"], "men": ["women"]}, "Many WOMEN came! A menu.\nmen, women"
    )
    assert pairs == [("many women came", "many men came"), ("men women", "women men")]


def test_scores_edge_case_rows(spark, model):
    rows = score_toxicity(
        with_extra_columns(create_df(spark, EDGE_CASE_ROWS), "Score", "predicted"),
        model,
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(
        0 <= row.score < toxicity.THRESHOLD and row.predicted == 0 for row in rows
    )
    assert len({row.score for row in rows if not (row.text or "").strip()}) == 1
    assert score_toxicity(create_df(spark, []), model).collect() == []


def test_model_trained_without_labels_predicts_non_toxic(spark):
    untrained_model = toxicity.train(
        create_df(spark, []), create_df(spark, [], LABEL_SCHEMA)
    )
    assert max(score_texts(spark, untrained_model, "vile", None)) < 0.001


def test_duplicate_doc_ids_do_not_inflate_training_sample(spark, monkeypatch):
    original_fit = toxicity.fit_lasso
    sample_sizes = []

    def fit_spy(features, labels, weights, penalties):
        sample_sizes.append(len(labels))
        return original_fit(features, labels, weights, penalties)

    monkeypatch.setattr(toxicity, "fit_lasso", fit_spy)
    labels_df = create_df(spark, [(0, 0), (1, 0), (2, 1), (3, 1)], LABEL_SCHEMA)
    for num_texts in (1, 500):
        rows = [(0, f"calm {generate_text(5, n)}") for n in range(num_texts)] + [
            (1, "calm"),
            (2, "vile"),
            (3, "so vile"),
        ]
        toxicity.train(create_df(spark, rows), labels_df)
    assert sample_sizes[0] == sample_sizes[1]


def generate_labelled_texts(seeds):
    """Return one (text, label) pair per seed, adding an insult when the seed is a multiple of five."""
    return [
        (f"{generate_text(30, n)} {'' if n % 5 else INSULTS[n % 4]}", int(n % 5 == 0))
        for n in seeds
    ]


def train_model(spark, examples, config=TrainingConfig()):
    texts, labels = zip(*examples)
    return toxicity.train(
        create_df(spark, list(enumerate(texts))),
        create_df(spark, list(enumerate(labels)), LABEL_SCHEMA),
        config,
    )


def assert_classifies_unseen_texts(spark, model):
    texts, labels = zip(*generate_labelled_texts(range(1000, 1100)))
    assert (
        tuple(
            int(score >= toxicity.THRESHOLD)
            for score in score_texts(spark, model, *texts)
        )
        == labels
    )


def test_near_duplicates_of_long_text_do_not_skew_model(spark):
    text = f"vile {generate_text(3000, seed=-2, vocabulary=10**7)}"
    near_duplicates = [(f"{text} {generate_text(n % 2, n)}", 1) for n in range(150)]
    duplicates_model = train_model(
        spark,
        generate_labelled_texts(range(300)) + near_duplicates,
        TrainingConfig(max_examples=100),
    )
    assert_classifies_unseen_texts(spark, duplicates_model)
    baseline_model = train_model(
        spark,
        generate_labelled_texts(range(300)) + near_duplicates[:1],
        TrainingConfig(max_examples=100),
    )
    assert (
        duplicates_model.terms == baseline_model.terms
        and duplicates_model.weights == pytest.approx(baseline_model.weights)
    )


def test_learns_insults_despite_thousands_of_higher_ranked_terms(spark):
    passage = generate_text(1200, seed=-2, vocabulary=10**7).replace("w", "q")
    overlapping_examples = [
        (
            f"{passage} {generate_text(600, n + 2000, vocabulary=10**7).replace('w', 'z')}",
            1,
        )
        for n in range(150)
    ]
    assert_classifies_unseen_texts(
        spark,
        train_model(spark, generate_labelled_texts(range(300)) + overlapping_examples),
    )


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = dict(read_rows(data_dir, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, data_dir).collect()
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert len(rows) == len(read_rows(data_dir, "documents", "doc_id"))
    assert outcomes.count((1, 1)) >= 9 * max(
        outcomes.count((1, 0)), outcomes.count((0, 1)), 10
    )
