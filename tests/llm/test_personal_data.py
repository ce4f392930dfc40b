"""All addresses, numbers and accounts in these tests are synthetic."""

import hashlib
import random
import re

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.personal_data import (
    find_min_cost_threshold,
    find_personal_data,
    redact,
)
from tallyhouse.llm.span_candidates import find_candidate_spans
from tallyhouse.llm.span_examples import generate_synthetic_sentences
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_df,
    get_physical_plan,
    read_rows,
    with_extra_columns,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return 14 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


STRICT_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_strict_spans(text):
    spans = (
        (kind, *match.span())
        for kind, (pattern, is_valid) in STRICT_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    return sorted(spans, key=lambda span: span[1])


def redact_spans(text, spans):
    parts, last_end = [], 0
    for kind, start, end, *_ in spans:
        if start >= last_end:
            parts.append(f"{text[last_end:start]}[{kind.upper()}]")
        last_end = max(last_end, end)
    return "".join(parts) + text[last_end:] if spans else text


@pytest.fixture(scope="module")
def jumbled(spark, span_model):
    rng = random.Random(1)
    parts = (
        "a@b.c",
        "_",
        "x.y",
        "@",
        ".",
        "-",
        " ",
        " ",
        "\n",
        "😀",
        "1.2.3.4",
        "0255",
        "256",
        "4111111111111111",
        "+1",
    )
    parts += "+49 (30) 1234-5678", "4111-1111-1111-1111", "7", "(", "é", "z" * 700 + " "
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(500)]
    docs_df = with_extra_columns(
        create_df(spark, [*enumerate(texts), *EDGE_CASE_ROWS]), "spans", "x"
    )
    docs_df = docs_df.selectExpr("*", "text AS original")
    return redact(find_personal_data(docs_df, span_model), span_model).collect()


def test_certain_spans_match_strict_rules(jumbled):
    assert len(jumbled) == 500 + len(EDGE_CASE_ROWS)
    for row in jumbled:
        assert [span[:3] for span in row.spans if span.certain] == find_strict_spans(
            row.original
        ), row.original
        assert len({span[:3] for span in row.spans}) == len(row.spans)


def test_redaction_changes_only_detected_spans(jumbled):
    for row in jumbled:
        assert (row.text, row.x) == (redact_spans(row.original, row.spans), "x")


def test_model_uses_format_and_context(spark, span_model):
    cases = {
        "write to jane [at] example [dot] org today": "write to [EMAIL] today",
        "von rené.müller@example.de.": "von [EMAIL].",
        "ring (212) 555-0142 soon": "ring [PHONE] soon",
        "phone: 2125550142": "phone: [PHONE]",
        "from 2001:db8:85a3::8a2e:370 and": "from [IP] and",
        "two 4111111111111111 5500005555555559 cards": "two [CARD] [CARD] cards",
        "pay DE89 3704 0044 0532 0130 00 now": "pay [IBAN] now",
        "ssn 078-05-1120": "ssn [NATIONAL_ID]",
    }
    non_pii_texts = (
        "order 2125550142",
        "on 2024-03-15 10:30",
        "code 9807915762804490 here",
    )
    non_pii_texts += "1.250.000 people", "version 2.0."
    cases |= {text: text for text in non_pii_texts}
    redacted_df = redact(create_df(spark, list(enumerate(cases))), span_model)
    assert [row.text for row in sorted(redacted_df.collect())] == list(cases.values())


def test_redacts_obfuscated_emails_in_texts_without_digits_or_brackets(
    spark, span_model
):
    cases = {
        "contact jane at example.com": "contact [EMAIL]",
        "jane At example Dot com": "[EMAIL]",
        "we met at noon. Then we left": "we met at noon. Then we left",
    }
    redacted_df = redact(create_df(spark, list(enumerate(cases))), span_model)
    assert [row.text for row in sorted(redacted_df.collect())] == list(cases.values())


def test_unrelated_digit_does_not_change_candidate_spans(spark):
    rng = random.Random(2)
    words = ("jane", "é", "beef", "FACE", "-", "org")
    separators = (" at ", " aT ", " dot ", " Dot ", ".", ":", "::", " ")
    texts = [
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(5))
        for _ in range(400)
    ]
    docs_df = create_df(
        spark, list(enumerate(texts + [f"{text}\n7" for text in texts]))
    )
    rows = sorted(
        docs_df.select("doc_id", find_candidate_spans(docs_df.text)).collect()
    )
    candidates = [[span[:3] for span in spans] for _, spans in rows]
    assert (
        candidates[: len(texts)] == candidates[len(texts) :]
        and sum(map(bool, candidates)) > 100
    )


def test_accuracy_on_unseen_sentences(spark, span_model):
    labelled_df = generate_synthetic_sentences(spark, 1000, seed=7).withColumnRenamed(
        "spans", "truth"
    )
    rows = find_personal_data(labelled_df, span_model).collect()
    assert all(row.text for row in rows)
    positives = [row for row in rows if row.truth]
    negatives = [row for row in rows if not row.truth]
    assert sum(
        tuple(row.truth[0]) in {span[:3] for span in row.spans} for row in positives
    ) >= 0.95 * len(positives)
    assert sum(bool(row.spans) for row in negatives) <= 0.05 * len(negatives)


def test_handles_long_runs_and_many_spans(spark, span_model):
    texts = [
        "1" * 100_000,
        "a" * 200_000 + "@",
        "a@b" + ".c" * 50_000,
        "u@example.org and " * 5000,
    ]
    rows = find_personal_data(
        create_df(spark, list(enumerate(texts))), span_model
    ).collect()
    assert [sum(span.certain for span in row.spans) for row in sorted(rows)] == [
        0,
        0,
        1,
        5000,
    ]
    assert redact(create_df(spark, []), span_model).collect() == []


def test_threshold_balances_false_negatives_and_false_positives():
    counts = [(10, 0, 50), (40, 0, 3), (40, 1, 2), (90, 1, 50)]
    assert (
        0.10
        < find_min_cost_threshold(counts, miss_cost=2)
        <= 0.40
        < find_min_cost_threshold(counts, miss_cost=1)
        <= 0.90
    )
    assert find_min_cost_threshold([], miss_cost=2) == 0.5


def test_personal_data_spans_query_matches_reference(spark, corpus_dir):
    expected = []
    for doc_id, text in read_rows(corpus_dir, "documents", "doc_id", "text"):
        spans = find_strict_spans(text)
        digest = hashlib.sha256(
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *(sum(span[0] == kind for span in spans) for kind in STRICT_RULES),
                digest,
            )
        )
    result_df = queries.personal_data_spans(spark, corpus_dir)
    assert_rows_equal(result_df.drop("spans"), expected)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result_df))
