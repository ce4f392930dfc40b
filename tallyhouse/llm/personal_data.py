"""Detect and redact personal data (PII) with boosted trees over candidate spans.

High-recall generators produce overlapping candidate spans. The trees score each one from its format and context, and
a per-kind threshold, calibrated on held-out sentences, selects what to redact. Detection and redaction are single
expressions of built-in functions: no Python runs on the executors and no document is shuffled.
"""

from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    exists,
    floor,
    get,
    greatest,
    inline_outer,
    length,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    upper,
    when,
    xxhash64,
)

from tallyhouse.llm.boosting import BoostedTrees, fit_trees
from tallyhouse.llm.columns import let, prefix_scan, sanitize_text
from tallyhouse.llm.span_candidates import PII_KINDS, find_candidate_spans
from tallyhouse.llm.span_examples import generate_synthetic_sentences
from tallyhouse.scratch import staged

# Cost of a false negative (missed span) relative to a false positive (unnecessary redaction).
FALSE_NEGATIVE_COST = 2.0
DEFAULT_SENTENCES = 6000

_SCORE_STEPS = 100
_CHUNK_CHARS = 1024


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees that score candidate spans, with a decision threshold for each PII kind."""

    trees: BoostedTrees
    thresholds: dict[str, float]


@lru_cache(maxsize=1)
def default_model(spark: SparkSession) -> SpanModel:
    """Return a model trained on synthetic sentences. It depends on no input data, so it is cached per session."""
    return train(generate_synthetic_sentences(spark, DEFAULT_SENTENCES))


def train(labelled_df: DataFrame, miss_cost: float = FALSE_NEGATIVE_COST) -> SpanModel:
    """Fit a model on ``text`` and ground-truth ``spans``, holding out a quarter of the texts to tune the thresholds.

    A candidate is labelled positive if its ``kind``, ``start`` and ``end`` match a ground-truth span.
    """
    candidates = labelled_df.select(
        "spans",
        (pmod(xxhash64("text"), lit(4)) == 0).alias("held_back"),
        inline_outer(find_candidate_spans(sanitize_text("text"))),
    ).withColumn("kind", lit(list(PII_KINDS))[col("rank")])

    def matches_candidate(span: Column) -> Column:
        return (
            (span["kind"] == col("kind"))
            & (span["start"] == col("start"))
            & (span["end"] == col("end"))
        )

    label = (
        coalesce(exists("spans", matches_candidate), lit(False))
        .cast("int")
        .alias("label")
    )
    with staged(
        candidates.filter(~col("strict")).select(
            "held_back", "kind", "features", label
        ),
        "spans",
    ) as examples:
        trees = fit_trees(
            examples.filter(~col("held_back")), trees=10, depth=6, step=0.5
        )
        score_bin = floor(trees.probability(col("features")) * _SCORE_STEPS).alias(
            "step"
        )
        counts = (
            examples.filter("held_back")
            .groupBy("kind", score_bin, "label")
            .count()
            .collect()
        )
    counts_by_kind = {
        kind: [row[1:] for row in counts if row.kind == kind] for kind in PII_KINDS
    }
    return SpanModel(
        trees,
        {
            kind: find_min_cost_threshold(rows, miss_cost)
            for kind, rows in counts_by_kind.items()
        },
    )


def find_min_cost_threshold(
    counts: list[tuple[int, int, int]], miss_cost: float
) -> float:
    """Return the threshold with the lowest misclassification cost, taking the middle one on ties.

    ``counts`` holds ``(score_bin, label, count)`` tuples, with scores binned in hundredths.
    """

    def total_cost(cutoff: int) -> float:
        return sum(
            n * miss_cost * (score < cutoff) if label else n * (score >= cutoff)
            for score, label, n in counts
        )

    costs = {cutoff: total_cost(cutoff) for cutoff in range(1, _SCORE_STEPS)}
    best_cutoffs = [cutoff for cutoff in costs if costs[cutoff] == min(costs.values())]
    return best_cutoffs[len(best_cutoffs) // 2] / _SCORE_STEPS


def find_personal_data(
    docs: DataFrame, model: SpanModel, text: str = "text"
) -> DataFrame:
    """Add ``spans``: structs of ``kind``, ``start``, ``end``, ``score`` and ``certain``, sorted by start, kind and end.

    Offsets are zero-based code point positions, and ``end`` is exclusive. A span is ``certain``, with score 1, if it
    matches a strict pattern and passes validation for its kind; the others are model predictions. Spans are
    deduplicated but may overlap. A null or empty text has no spans.
    """
    return docs.withColumn("spans", _detect_spans(sanitize_text(text), model))


def redact(docs: DataFrame, model: SpanModel, text: str = "text") -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Other characters and null texts are unchanged.
    """
    redacted = let(
        _detect_spans(sanitize_text(text), model),
        lambda spans: _redact_spans(col(text), spans),
    )
    return docs.withColumn(text, redacted)


def _detect_spans(text: Column, model: SpanModel) -> Column:
    thresholds = lit([model.thresholds[kind] for kind in PII_KINDS])

    def score_span(span: Column) -> Column:
        model_score = model.trees.probability(span["features"])
        score = when(span["strict"], span["valid"].cast("double")).otherwise(
            model_score
        )
        span_key = struct(
            span["start"].alias("start"),
            span["rank"].alias("rank"),
            span["end"].alias("end"),
        )
        return struct(
            span_key.alias("place"),
            (~span["strict"]).alias("guessed"),
            score.alias("score"),
        )

    def deduplicate_sorted(spans: Column) -> Column:
        return F.filter(
            spans, lambda span, i: ~span["place"].eqNullSafe(get(spans, i - 1)["place"])
        )

    def to_output_struct(span: Column) -> Column:
        return struct(
            lit(list(PII_KINDS))[span["place"]["rank"]].alias("kind"),
            span["place"]["start"].alias("start"),
            span["place"]["end"].alias("end"),
            span["score"].alias("score"),
            (~span["guessed"]).alias("certain"),
        )

    scored_spans = transform(find_candidate_spans(text), score_span)
    selected_spans = F.filter(
        scored_spans, lambda span: span["score"] >= thresholds[span["place"]["rank"]]
    )
    return transform(
        let(sort_array(selected_spans), deduplicate_sorted), to_output_struct
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace ``spans`` in ``text`` with placeholders.

    Spark scans from the start of a string to find a position, so the text is first split into indexable chunks.
    """

    def build_redacted_text(chunks: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first, last = (floor(position / _CHUNK_CHARS) for position in (start, end))
            chunk_text = array_join(
                transform(sequence(first, last), lambda i: get(chunks, i)), ""
            )
            return substr(chunk_text, start % _CHUNK_CHARS + 1, end - start)

        def build_fragment(span: Column, i: Column) -> Column:
            start = coalesce(get(max_ends, i - 1), lit(0))
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= start,
                concat(slice_text(start, span["start"]), placeholder),
            )

        return concat(
            array_join(transform(spans, build_fragment), ""),
            slice_text(array_max(max_ends), length(text)),
        )

    text_chunks = regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)
    running_max_ends = prefix_scan(transform(spans, lambda span: span["end"]), greatest)
    redacted = let(
        text_chunks,
        lambda chunks: let(
            running_max_ends, lambda ends: build_redacted_text(chunks, ends)
        ),
    )
    return when(size(spans) > 0, redacted).otherwise(text)
