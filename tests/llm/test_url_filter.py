"""All URLs in these tests are synthetic."""

import math
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm import url_filter
from tallyhouse.llm.url_filter import entropy, filter_urls
from tests.llm.corpus import create_df, generate_text, with_extra_columns

URL_SCHEMA = pa.schema({"url": pa.string(), "blocked": pa.bool_()})
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
}


def generate_labelled_urls(count, seed):
    """Yield (url, blocked) pairs. Blocked URLs have a random hex host, many query parameters or a suspicious TLD."""
    rng = random.Random(seed)
    for _ in range(count):
        name, page = generate_text(2, rng.random()).split()
        block_reason = rng.choice([None, None, None, "host", "parameters", "suffix"])
        host = f"{rng.getrandbits(64):x}" if block_reason == "host" else name
        suffix = (
            "invalid" if block_reason == "suffix" else rng.choice(["example", "test"])
        )
        query = "&".join(
            f"p{n}=1"
            for n in range(
                rng.randint(5, 8) if block_reason == "parameters" else rng.randint(0, 2)
            )
        )
        yield f"https://{host}.{suffix}/{page}/{rng.randrange(999)}?{query}", block_reason is not None


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *generate_labelled_urls(1500, seed=0),
        (None, True),
        ("http://a.test/", None),
        ("", False),
        ("", False),
    ]
    return url_filter.train(create_df(spark, rows, URL_SCHEMA), max_examples=1200)


def test_held_out_accuracy(spark, model):
    rows = filter_urls(
        create_df(spark, list(generate_labelled_urls(500, seed=1)), URL_SCHEMA),
        model,
        {},
    ).collect()
    assert sum((row.verdict == "block") == row.blocked for row in rows) >= 490


def test_applies_longest_matching_rule_to_edge_case_urls(spark, model):
    cases = {
        "http://Blog.EXAMPLE.com/en/a?x=/b#c": (
            "blog.example.com",
            "/en/a",
            "example.com/en/",
        ),
        "https://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
        ),
        "http://notexample.com/en/a": ("notexample.com", "/en/a", "com/"),
        "http://example.com/EN/a": ("example.com", "/EN/a", "com/"),
        "://com/": ("com", "/", "com/"),
        "http://example.com?next=http://a.net/es/": ("example.com", "", None),
        "http://example.com:80/en/": ("example.com:80", "/en/", None),
        "http://É.net/es/\n"
        + "x" * 100_000: ("É.net", "/es/\n" + "x" * 100_000, "net/es/"),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    pages_df = create_df(spark, [(url, None) for url in cases] * 2, URL_SCHEMA)
    rows = filter_urls(
        with_extra_columns(pages_df, "host", "Rule", "_features", "suffix", "x"),
        model,
        RULES,
    ).collect()
    assert len(rows) == 2 * len(cases)
    for row in rows:
        assert (row.host, row.path, row.rule, row["_features"]) == (
            *cases[row.url],
            "_features",
        )
        assert row.verdict == RULES.get(
            row.rule, "block" if row.block_score > 0.5 else "allow"
        )
    assert filter_urls(create_df(spark, [], URL_SCHEMA), model, RULES).collect() == []


@pytest.mark.parametrize(
    ("rows", "verdict"), [([], "allow"), ([("http://a.test/", True)], "block")]
)
def test_handles_insufficient_training_data(spark, rows, verdict):
    fallback_model = url_filter.train(create_df(spark, rows, URL_SCHEMA))
    assert (
        filter_urls(
            create_df(spark, [("http://b.test/", None)], URL_SCHEMA),
            fallback_model,
            RULES,
        )
        .first()
        .verdict
        == verdict
    )


def test_entropy(spark):
    row = (
        spark.range(1)
        .select(*(entropy(lit(text)) for text in ("", "aaaa", "abab", "abc")))
        .first()
    )
    assert list(row) == pytest.approx([0, 0, 1, math.log2(3)])
