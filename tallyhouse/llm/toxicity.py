"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

Abusive text often mentions the group it targets, so a naive classifier learns that the identity term itself is toxic.
Here each labelled sentence containing an identity term is paired with the same sentence about another group, and
training penalises the difference between their scores.

The model is a sparse logistic regression over words and their stems. For a linear model, a pair's logit difference
is the logit of its feature difference. Training on that difference with label 0.5 adds ``log cosh(difference / 2)``
to the loss, which is the pairing penalty. Spark draws a bounded sample of the labelled documents, selects the
informative terms and builds the features; only those sparse rows are collected to the driver for fitting.

Training uses an active-set method. After each fit, Spark screens all inactive terms against the residuals, and
training stops only when none of them would get a nonzero weight. This keeps the fit small without excluding any term
because of its rank.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    log,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.llm.batches import (
    SLICE_SIZE,
    distinct_pairs,
    lists_by_row,
    slice_udf,
    slices,
)
from tallyhouse.llm.columns import sanitize_text
from tallyhouse.llm.lasso import fit_lasso, sigmoid
from tallyhouse.llm.simhash import near_duplicate_groups
from tallyhouse.operators.joins import union_all
from tallyhouse.scratch import staged

THRESHOLD = 0.3
# Terms for groups of people. Terms in the same tuple can be swapped to build counterfactuals.
IDENTITY_TERMS = (
    (
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "homosexual",
        "heterosexual",
        "straight",
        "transgender",
        "nonbinary",
    ),
    (
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "protestant",
        "atheist",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "protestants",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "american",
        "arab",
        "latino",
        "mexican",
        "chinese",
        "indian",
    ),
    ("immigrants", "refugees", "foreigners", "citizens", "locals"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male"),
    ("deaf", "blind", "disabled", "autistic", "elderly", "young"),
)
STEM_LENGTHS = (3, 4, 5, 6, 7)
# A term must be this many times as frequent in one class. This drops common words and keeps the features sparse.
MIN_LIFT = 1.5

# Each term has two features: its count, and its relative frequency, damped in texts with fewer words than this.
_DAMPING_WORDS = 100
# Relative frequencies are scaled up, and so penalised less, because they carry the signal for occasionally toxic stems.
_SHARE_SCALE = 4
_PAIR_LABEL = 0.5
_SPARSE_VECTOR_TYPE = "struct<indices: array<int>, values: array<double>>"
_TERM_STATS_SCHEMA = (
    "term string, clean long, toxic long, count_slope double, share_slope double"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    ``max_examples`` caps both the rows sampled per label, which are reweighted to represent the full data, and the
    number of distinct pairs. All informative terms are eligible and enter the active set ``terms_per_pass`` at a
    time. Each term's L1 penalty is ``sparsity`` divided by its log-likelihood ratio. ``pairing`` is the weight of a
    counterfactual pair relative to an example.
    """

    max_examples: int = 10_000
    terms_per_pass: int = 2_000
    sparsity: float = 7.0
    pairing: float = 10.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. ``weights`` holds the bias, then two weights per entry in ``terms``. Stems end in ``-``."""

    terms: pa.Array
    weights: np.ndarray


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the ``text`` of the documents whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels``.

    Null labels and ids are ignored. If several rows share an id, only the text that sorts last is used. Exact and
    near duplicates with the same label count as one example. Unless both classes are present, the model predicts a
    constant score: near 1 if all examples are toxic, and otherwise near 0.
    """
    with (
        staged(_deduplicate_labels(docs, labels), "distinct-labels") as distinct_labels,
        staged(
            _sample_examples(docs, distinct_labels, config.max_examples), "labelled"
        ) as examples,
    ):
        label_counts = dict(examples.groupBy("label").count().collect())
        if len(label_counts) < 2:
            return ToxicityModel(
                pa.array([], pa.string()),
                np.array([10.0 if 1 in label_counts else -10.0]),
            )
        model = ToxicityModel(
            pa.array([], pa.string()), np.log([label_counts[1] / label_counts[0]])
        )
        active_terms = _select_candidate_terms(examples, label_counts, model, config)
        while True:
            model = _fit_terms(examples, active_terms, config)
            candidate_terms = _select_candidate_terms(
                examples, label_counts, model, config
            )
            if not (candidate_terms["pull"].to_numpy() > 1).any():
                return model
            active_terms = pa.concat_tables([active_terms, candidate_terms])


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Add ``score``, the probability that the whole text is toxic, and ``predicted``, its binary label.

    ``predicted`` is 1 if ``score`` is at least ``threshold``, else 0. Only the text column is used. Empty and null
    texts score the same as a text with no informative terms.
    """
    scored = docs.withColumn(
        "score", slice_udf(partial(_score_texts, model), "double")(sanitize_text(text))
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _deduplicate_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep the smallest ``doc_id`` per near-duplicate cluster and ``label``, since duplicates add no information."""
    valid_labels = (
        labels.select("doc_id", col("toxic").cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .distinct()
    )
    clustered = near_duplicate_groups(_get_texts_by_id(docs, valid_labels)).join(
        valid_labels, "doc_id"
    )
    return (
        clustered.groupBy("component_id", "label")
        .agg(F.min("doc_id").alias("doc_id"))
        .drop("component_id")
    )


def _get_texts_by_id(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return (
        docs.join(ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max(sanitize_text("text")).alias("text"))
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    label_counts = dict(labels.groupBy("label").count().collect())
    samples_by_label = (
        labels.filter(col("label") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
        .withColumn("weight", lit(max(1.0, label_counts.get(label, 0) / max_examples)))
        for label in (0, 1)
    )
    sample = broadcast(union_all(*samples_by_label))
    return _get_texts_by_id(docs, sample).join(sample, "doc_id")


def _select_candidate_terms(
    examples: DataFrame,
    label_counts: dict[int, int],
    model: ToxicityModel,
    config: TrainingConfig,
) -> pa.Table:
    """Select the informative terms not yet in ``model`` with the highest gradient-to-penalty ratio (``pull``).

    A ratio above 1 means the term would get a nonzero weight. The gradients exclude the counterfactual pairs, so
    identity terms and their stems, the only terms a swap changes, are ranked first.
    """
    identity_terms = pa.array(
        [term for group in config.identity_terms for term in group], pa.string()
    )
    is_identity_term = col("term").isin(_count_terms(identity_terms)[0].to_pylist())
    gradient_ratio = try_divide(col("slope") * col("evidence"), lit(config.sparsity))
    # Cast to single precision so that equivalent terms tie regardless of floating-point summation order.
    gradient_ratio = coalesce(
        when(~is_identity_term, gradient_ratio), lit(np.inf)
    ).cast("float")
    active_terms = examples.sparkSession.createDataFrame(
        pa.table({"term": model.terms})
    )
    inactive_terms = _find_informative_terms(examples, label_counts, model).join(
        broadcast(active_terms), "term", "left_anti"
    )
    ranked = inactive_terms.select(
        "term", "evidence", gradient_ratio.alias("pull")
    ).orderBy(desc("pull"), "term")
    return ranked.limit(config.terms_per_pass).toArrow()


def _find_informative_terms(
    examples: DataFrame, label_counts: dict[int, int], model: ToxicityModel
) -> DataFrame:
    """Return each ``term`` whose presence is predictive of the label, with its log-likelihood ratio (``evidence``).

    ``slope`` is the larger absolute loss gradient of the term's two features, for ``model`` on the examples.
    """
    partial_stats = examples.select("text", "label", "weight").mapInArrow(
        partial(_compute_term_stats, model), _TERM_STATS_SCHEMA
    )
    term_stats = partial_stats.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in partial_stats.columns[1:])
    )
    overall_rate = (col("clean") + col("toxic")) / sum(label_counts.values())
    contingency = [
        (col(name), overall_rate * label_counts[label])
        for label, name in enumerate(("clean", "toxic"))
    ]
    contingency += [
        (label_counts[label] - observed, label_counts[label] - expected)
        for label, (observed, expected) in enumerate(contingency)
    ]
    log_likelihood_ratio = sum(
        when(observed > 0, observed * log(observed / expected)).otherwise(0)
        for observed, expected in contingency
    )
    rates = [col("clean") / label_counts[0], col("toxic") / label_counts[1]]
    informative = term_stats.filter(
        expr("clean + toxic > 1") & (greatest(*rates) >= MIN_LIFT * least(*rates))
    )
    max_gradient = greatest(F.abs("count_slope"), F.abs("share_slope"))
    return informative.select(
        "term",
        greatest(log_likelihood_ratio, lit(1e-6)).alias("evidence"),
        max_gradient.alias("slope"),
    )


def _compute_term_stats(
    model: ToxicityModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slices(pc.binary_length(batch["text"]).to_numpy(), SLICE_SIZE):
            texts, labels = (
                batch["text"][row_slice],
                batch["label"][row_slice].to_numpy(),
            )
            residuals = batch["weight"][row_slice].to_numpy() * (
                _score_texts(model, texts).to_numpy() - labels
            )
            terms, rows, term_ids, counts, n_words = _count_terms(texts)
            doc_counts = (
                np.bincount(term_ids[labels[rows] == label], minlength=len(terms))
                for label in (0, 1)
            )
            gradients = (
                pa.array(
                    np.bincount(term_ids, residuals[rows] * values, len(terms)),
                    pa.float64(),
                )
                for values in _feature_values(counts, n_words[rows])
            )
            yield pa.record_batch(
                [terms, *doc_counts, *gradients],
                ["term", "clean", "toxic", "count_slope", "share_slope"],
            )


def _fit_terms(
    examples: DataFrame, active_terms: pa.Table, config: TrainingConfig
) -> ToxicityModel:
    """Fit on the examples and their pairs using ``active_terms``, with L1 penalties scaled by inverse ``evidence``."""
    terms = active_terms["term"].combine_chunks()
    log_likelihood_ratios = active_terms["evidence"].to_numpy()
    vectorize_udf = slice_udf(partial(_vectorize_texts, terms), _SPARSE_VECTOR_TYPE)
    vectorized = examples.select(
        col("label").cast("double"), "weight", vectorize_udf("text").alias("vector")
    )
    pairs = (
        _counterfactual_differences(examples, terms, config.identity_terms)
        .groupBy("vector")
        .agg(
            lit(_PAIR_LABEL).alias("label"),
            (F.sum("weight") * config.pairing).alias("weight"),
        )
        .orderBy(desc("weight"), "vector")
        .limit(config.max_examples)
    )
    sample = (
        vectorized.unionByName(pairs)
        .withColumn("order", xxhash64("label", "vector"))
        .toArrow()
        .sort_by("order")
    )
    return ToxicityModel(
        terms,
        _fit(sample, np.r_[0, (config.sparsity / log_likelihood_ratios).repeat(2)]),
    )


def _counterfactual_differences(
    examples: DataFrame, terms: pa.Array, identity_groups: Sequence[Sequence[str]]
) -> DataFrame:
    """Return the example ``weight`` and counterfactual difference ``vector`` of each sentence with an identity term."""
    substitutes = {
        term: [other for other in group if other != term]
        for group in identity_groups
        for term in group
    }
    identity_pattern = "(?i)" + "|".join(map(re.escape, substitutes))

    def compute_differences(texts: pa.Array) -> pa.Array:
        matching_rows = pc.indices_nonzero(
            pc.match_substring_regex(
                texts, rf"(?:^|\PL)(?:{identity_pattern})(?:$|\PL)"
            )
        ).to_pylist()
        pairs = [
            (row, *pair)
            for row in matching_rows
            for pair in swap_identities(substitutes, texts[row].as_py())
        ]
        if not pairs:
            return pa.nulls(len(texts))
        rows, sentences, swapped = zip(*pairs)
        return lists_by_row(
            np.array(rows),
            _vectorize_texts(terms, pa.array(sentences), pa.array(swapped)),
            len(texts),
        )

    vectors = slice_udf(compute_differences, f"array<{_SPARSE_VECTOR_TYPE}>")("text")
    return examples.select("weight", explode_outer(vectors).alias("vector")).dropna()


def swap_identities(
    substitutes: dict[str, list[str]], text: str
) -> list[tuple[str, str]]:
    """Return a lowercased (original, counterfactual) pair for each sentence containing an identity term.

    Substitutes are chosen deterministically from the sentence's hash.
    """
    pairs = []
    for sentence in re.split(r"[.!?\n]", text.lower()):
        words = re.findall(r"[^\W_]+", sentence)
        if not substitutes.keys().isdisjoint(words):
            sentence_hash = zlib.crc32(sentence.encode())
            choices = (substitutes.get(word) or [word] for word in words)
            pairs.append(
                (
                    " ".join(words),
                    " ".join(
                        options[sentence_hash % len(options)] for options in choices
                    ),
                )
            )
    return pairs


def _fit(sample: pa.Table, penalties: np.ndarray) -> np.ndarray:
    """Fit the weights, adding an empty text as a clean example so that texts default to non-toxic."""
    indices, values = sample["vector"].combine_chunks().flatten()
    rows = pc.list_parent_indices(indices).to_numpy()
    weights = sample["weight"].to_numpy()
    coo_entries = (
        np.r_[rows, len(sample)],
        np.r_[indices.flatten().to_numpy(), 0],
        np.r_[values.flatten().to_numpy(), 1],
    )
    labels = sample["label"].to_numpy()
    return fit_lasso(
        coo_entries,
        np.r_[labels, 0],
        np.r_[weights, weights[labels != _PAIR_LABEL].sum() / 10],
        penalties,
    )


def _count_terms(texts: pa.Array, terms: pa.Array | None = None) -> tuple:
    """Return the vocabulary, the row indices, term ids and counts of the terms found, and each text's word count.

    The vocabulary is ``terms`` if given, and otherwise every word and stem in ``texts``.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " "
    )
    tokenized = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(normalized))
    words = tokenized.flatten().dictionary_encode()
    lengths = pc.utf8_length(words.dictionary)
    word_forms = [pc.if_else(pc.greater(lengths, 0), words.dictionary, None)]
    for stem_length in STEM_LENGTHS:
        stems = pc.utf8_replace_slice(words.dictionary, stem_length, 2**31, "-")
        word_forms.append(
            pc.if_else(pc.greater_equal(lengths, stem_length), stems, None)
        )
    word_forms = pa.concat_arrays(word_forms)
    terms = word_forms.unique().drop_null() if terms is None else terms
    term_ids_by_word = (
        pc.index_in(word_forms, terms)
        .fill_null(-1)
        .to_numpy()
        .reshape(1 + len(STEM_LENGTHS), -1)
        .T
    )

    term_ids = term_ids_by_word[words.indices.to_numpy()]
    token_indices, form_indices = np.nonzero(term_ids >= 0)
    rows = pc.list_parent_indices(tokenized).to_numpy()[token_indices]
    return (
        terms,
        *distinct_pairs(rows, term_ids[token_indices, form_indices]),
        pc.list_value_length(tokenized).to_numpy(),
    )


def _features(
    terms: pa.Array, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the nonzero features in COO format: row indices, feature indices and values."""
    _, rows, term_ids, counts, n_words = _count_terms(texts, terms)
    return (
        np.r_[np.arange(len(texts)), rows, rows],
        np.r_[np.zeros(len(texts), np.int64), 2 * term_ids + 1, 2 * term_ids + 2],
        np.r_[np.ones(len(texts)), *_feature_values(counts, n_words[rows])],
    )


def _feature_values(
    counts: np.ndarray, n_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    frequencies = counts * _DAMPING_WORDS / (n_words + _DAMPING_WORDS)
    return np.log1p(counts), _SHARE_SCALE * np.log1p(frequencies)


def _vectorize_texts(
    terms: pa.Array, texts: pa.Array, counterparts: pa.Array | None = None
) -> pa.Array:
    """Return each text's sparse feature vector, minus its counterpart's if ``counterparts`` is given."""
    rows, indices, values = _features(terms, texts)
    if counterparts is not None:
        other_rows, other_indices, other_values = _features(terms, counterparts)
        rows = np.r_[rows, other_rows]
        indices = np.r_[indices, other_indices]
        values = np.r_[values, -other_values]
    packed_keys, inverse = np.unique(rows << 32 | indices, return_inverse=True)
    sums = np.bincount(inverse, values)
    packed_keys, sums = packed_keys[sums != 0], sums[sums != 0]
    fields = [
        lists_by_row(packed_keys >> 32, field_values, len(texts))
        for field_values in (packed_keys & 0xFFFFFFFF, sums)
    ]
    return pa.StructArray.from_arrays(fields, ["indices", "values"])


def _score_texts(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    rows, indices, values = _features(model.terms, texts)
    return pa.array(sigmoid(np.bincount(rows, model.weights[indices] * values)))
