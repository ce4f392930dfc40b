"""URL filtering with explicit allow and block rules, falling back to boosted trees over lexical and suffix features."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    length,
    lit,
    log2,
    lower,
    regexp_count,
    regexp_extract,
    replace,
    split,
    substring_index,
    when,
    xxhash64,
)

from tallyhouse.llm.boosting import BoostedTrees, fit_trees
from tallyhouse.llm.columns import ascii_lower, let, unique_column_name, sanitize_text
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize, release

MAX_EXAMPLES = 50_000
# Pseudo-count used to smooth each suffix's block rate towards the overall rate.
SUFFIX_SMOOTHING = 20


@dataclass(frozen=True)
class UrlModel:
    """A fitted URL classifier.

    ``suffixes`` holds the ``statistics`` for each ``suffix``; ``blocked_share`` is the block rate of all labelled URLs.
    """

    trees: BoostedTrees
    suffixes: DataFrame
    blocked_share: float


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if there is none."""
    return ascii_lower(regexp_extract(url, "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def train(labelled_urls: DataFrame, max_examples: int = MAX_EXAMPLES) -> UrlModel:
    """Train on rows of ``url`` and its ``blocked`` label, dropping null labels and duplicate rows.

    Suffix statistics use all rows. The trees are fitted on a hash-based sample of at most ``max_examples``. With no
    training rows, every URL scores 0.5 and is allowed.
    """
    urls = labelled_urls.select(
        sanitize_text("url").alias("url"), col("blocked").cast("int").alias("label")
    )
    urls = materialize(urls.dropna().distinct(), "labelled-urls")
    url_count, blocked_share = urls.agg(
        count("*"), coalesce(avg("label"), lit(0.5))
    ).first()
    smoothed_share = (F.sum("label") + SUFFIX_SMOOTHING * blocked_share) / (
        count("*") + SUFFIX_SMOOTHING
    )
    by_suffix = urls.select(
        explode(array(*_extract_suffixes(col("url")))).alias("suffix"), "label"
    ).groupBy("suffix")
    # Treat rare suffixes as unseen to avoid target leakage from their few URLs.
    statistics = when(
        count("*") >= SUFFIX_SMOOTHING,
        array(smoothed_share, count("*") / max(url_count, 1)),
    )
    suffix_stats = materialize(
        by_suffix.agg(statistics.alias("statistics")).dropna(), "url-suffixes"
    )

    sample = urls.orderBy(xxhash64("url"), "url", "label").limit(max_examples)
    examples = _with_features(
        sample, col("url"), suffix_stats, blocked_share, "features"
    )
    trees = fit_trees(examples, trees=12, depth=4, step=0.4)
    release(urls)
    return UrlModel(trees, suffix_stats, blocked_share)


def filter_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Mapping[str, str],
    threshold: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, the model's ``block_score`` and the ``verdict``.

    ``rules`` maps a host and path prefix, like ``example.com/en/``, to ``allow`` or ``block``. A rule matches URLs with
    that path prefix on its host or any subdomain. The longest rule takes precedence, with ties going to the first.
    If no rule matches, ``rule`` is null and the URL is blocked when its score exceeds ``threshold``. A null URL, or
    one without ``://``, has an empty host and path.
    """
    if invalid_verdicts := set(rules.values()) - {"allow", "block"}:
        raise ValueError(
            f"a rule must say allow or block, not {sorted(invalid_verdicts)}"
        )
    sanitized_url = sanitize_text(url_col)
    features_col = unique_column_name(pages, "features")
    featurized = _with_features(
        pages, sanitized_url, model.suffixes, model.blocked_share, features_col
    )
    score = model.trees.probability(col(features_col))
    scored = featurized.withColumns(
        {
            "host": extract_host(sanitized_url),
            "path": extract_path(sanitized_url),
            "block_score": score,
        }
    )

    rule_matches = (
        when(_matches_rule(rule), rule) for rule in sorted(rules, key=len, reverse=True)
    )
    with_rule = scored.drop(features_col).withColumn(
        "rule", coalesce(*rule_matches, lit(None).cast("string"))
    )
    rule_verdicts = (
        when(col("rule") == rule, verdict) for rule, verdict in rules.items()
    )
    model_verdict = when(col("block_score") > threshold, "block").otherwise("allow")
    return with_rule.withColumn("verdict", coalesce(*rule_verdicts, model_verdict))


def entropy(text: Column) -> Column:
    """Return the Shannon entropy of the character distribution of ``text``, in bits per character."""

    def compute_entropy(bound_text: Column) -> Column:
        def accumulate(acc: Column, character: Column) -> Column:
            probability = 1 - length(replace(bound_text, character)) / length(
                bound_text
            )
            return acc - let(probability, lambda p: p * log2(p))

        return aggregate(
            array_remove(array_distinct(split(bound_text, "")), ""),
            lit(0.0),
            accumulate,
        )

    return let(text, compute_entropy)


def _matches_rule(rule: str) -> Column:
    host, slash, path = rule.partition("/")
    return concat(lit("."), "host").endswith(f".{host.lower()}") & col(
        "path"
    ).startswith(slash + path)


def _extract_suffixes(url: Column) -> list[Column]:
    """Extract the top-level domain, formatted like ``.com``, and the file extension, formatted like ``/html``."""
    return [
        concat(
            lit("."),
            substring_index(substring_index(extract_host(url), ".", -1), ":", 1),
        ),
        concat(lit("/"), lower(regexp_extract(extract_path(url), r"\.(\w{1,8})$", 1))),
    ]


def _lexical_features(url: Column) -> Column:
    host, path, query = (
        extract_host(url),
        extract_path(url),
        regexp_extract(url, r"^[^?#]*+\?([^#]*)", 1),
    )
    lengths = [length(part) for part in (url, host, path, query)]
    count_patterns = (
        (path, "[^/]+"),
        (host, r"[^.]+"),
        (host, "-"),
        (query, "[^&]+"),
        (url, "%[0-9A-Fa-f]{2}"),
    )
    counts = [regexp_count(part, lit(pattern)) for part, pattern in count_patterns]
    digit_ratios = [
        regexp_count(part, lit("[0-9]")) / greatest(length(part), lit(1))
        for part in (url, host)
    ]
    return array(*lengths, *counts, *digit_ratios, entropy(url), entropy(host))


def _with_features(
    df: DataFrame,
    url: Column,
    suffix_stats: DataFrame,
    blocked_share: float,
    output_col: str,
) -> DataFrame:
    join_key = unique_column_name(df, "suffix")
    stats_col = unique_column_name(df, "statistics")
    df = df.withColumn(output_col, _lexical_features(url))
    for suffix in _extract_suffixes(url):
        df = lookup_join(
            df.withColumn(join_key, suffix),
            suffix_stats.toDF(join_key, stats_col),
            [join_key],
        )
        statistics = coalesce(stats_col, lit([blocked_share, 0.0]))
        df = df.withColumn(output_col, concat(output_col, statistics)).drop(
            join_key, stats_col
        )
    return df
