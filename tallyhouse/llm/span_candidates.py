"""Spans that may be personal data, with features of their format and context. Built-in functions only.

The patterns are for Java's engine. Their look-behinds and possessive repeats keep the time linear and the stack flat
on long runs of digits or letters.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    conv,
    flatten,
    left,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
)

from tallyhouse.llm.columns import let, prefix_scan

PII_KINDS = ("email", "ip", "card", "phone", "iban", "national_id")
CONTEXT_CHARS = 28

# Words that announce each kind, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "contact", "write to", "courriel", "correo"),
    "ip": ("ip", "host", "server", "client", "address", "adresse"),
    "card": ("card", "visa", "mastercard", "amex", "kreditkarte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "national_id": ("ssn", "social security", "taxpayer", "national id"),
}
# Words that announce other numbers, and units that follow them.
NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "version",
    "build",
    "isbn",
    "serial",
    "part",
    "ref",
    "tracking",
    "total",
    "page",
)
UNITS = ("%", "usd", "eur", "kg", "km", "ms", "bytes", "people", "views")

_AT = r"(?: ?[\[({]at[\])}] ?| at | ?@ ?)"
_DOT = r"(?: ?[\[({]dot[\])}] ?| dot |\.)"
_HOST_LABEL = rf"[\pL\d-]{{1,63}}+{_DOT}"
_IPV4_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_IPV6_HEXTET = r"[0-9A-Fa-f]{1,4}"
_IPV6 = rf"(?:{_IPV6_HEXTET}:){{7}}{_IPV6_HEXTET}|(?:{_IPV6_HEXTET}:){{1,6}}(?::{_IPV6_HEXTET}){{1,6}}"
# Every match of a generator holds one of these, so a text without any needs no search: a digit, an at sign or a
# bracket; "at" spelt out before a dotted host; or a hex group between colons.
_PREFILTER_PATTERNS = (
    r"[0-9@\[({]",
    rf"(?i) at {_HOST_LABEL}[\pL\d-]",
    rf":{_IPV6_HEXTET}:",
)


@dataclass(frozen=True)
class CandidateGenerator:
    """Proposes the leftmost matches of ``pattern`` that don't overlap each other.

    The matches of a ``strict`` one that pass the check of their kind are personal data whatever a model says.
    """

    kind: str
    pattern: str
    strict: bool = False


CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        True,
    ),
    CandidateGenerator(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", True
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", True),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", True),
    CandidateGenerator(
        "email",
        rf"(?i)(?<![\pL\d._%+-])[\pL\d._%+-]{{1,64}}+{_AT}(?:{_HOST_LABEL}){{1,4}}\pL{{2,24}}+",
    ),
    CandidateGenerator("ip", r"\d(?<!\d{2})\d{0,2}+(?:(?:\.|\[\.])\d{1,3}+){3}(?!\d)"),
    CandidateGenerator(
        "ip", rf"(?<![\w:]){_IPV6_HEXTET}+(?:::?{_IPV6_HEXTET}+){{2,7}}(?!\w)"
    ),
    CandidateGenerator(
        "card", r"\d(?<!\d{2})\d{3}([ .-]?)(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})(?!\d)"
    ),
    CandidateGenerator(
        "phone",
        r"[+(\d](?<![\d+].)\d{0,4}\)?(?:[ ./-]?\(?\d{1,4}\)?){1,4}[ .-]?\d{2,4}(?!\d)",
    ),
    CandidateGenerator(
        "iban", r"[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?\d[A-Z\d]{0,2})?(?![A-Z\d])"
    ),
    CandidateGenerator("national_id", r"\d(?<!\d{2})\d{2}([ -]?)\d{2}\1\d{4}(?!\d)"),
)


def find_candidate_spans(text: Column) -> Column:
    """What all generators propose: structs of ``start``, ``rank``, ``end``, ``strict``, ``valid`` and ``features``.

    ``rank`` is the kind's place in :data:`KINDS`. Positions count code points from 0, and ``end`` is exclusive.
    """

    def proposed(whole: Column) -> Column:
        has_sign = reduce(or_, map(whole.rlike, _PREFILTER_PATTERNS))
        matches = flatten(
            transform(
                array(
                    *(
                        _find_matches(whole, generator)
                        for generator in CANDIDATE_GENERATORS
                    )
                ),
                _compute_match_offsets,
            )
        )
        return when(has_sign, transform(matches, _build_candidate)).otherwise(array())

    return let(text, proposed)


def is_valid_for_kind(kind: Column, value: Column) -> Column:
    """Whether ``value`` has the ranges, length or check digits that its ``kind`` requires."""

    def check(digits: Column) -> Column:
        return (
            when(kind == "email", value.contains("@"))
            .when(
                kind == "ip",
                value.rlike(
                    rf"^(?:(?:{_IPV4_OCTET}(?:\.|\[\.])){{3}}{_IPV4_OCTET}|{_IPV6})$"
                ),
            )
            .when(kind == "card", length(digits).between(14, 19) & _passes_luhn(digits))
            .when(kind == "phone", length(digits).between(10, 15))
            .when(kind == "iban", _passes_mod_97(replace(value, lit(" "))))
            .otherwise(digits.rlike(r"^(?!000|666|9)\d{3}(?!00)\d{2}(?!0000)\d{4}$"))
        )

    return let(regexp_replace(value, r"\D", ""), check)


def _find_matches(text: Column, generator: CandidateGenerator) -> Column:
    """The ``values`` that a generator matches and, if there are any, the ``gaps`` around them."""

    def with_gaps(values: Column) -> Column:
        return struct(
            lit(PII_KINDS.index(generator.kind)).alias("rank"),
            lit(generator.strict).alias("strict"),
            values.alias("values"),
            when(size(values) > 0, split(text, generator.pattern)).alias("gaps"),
        )

    return let(regexp_extract_all(text, lit(generator.pattern), 0), with_gaps)


def _compute_match_offsets(search: Column) -> Column:
    """The text alternates between gaps and values, whose lengths add up to the positions."""
    values, gaps = search["values"], search["gaps"]

    def match(end: Column, at: Column) -> Column:
        return struct(
            (end - length(values[at])).alias("start"),
            search["rank"].alias("rank"),
            end.alias("end"),
            search["strict"].alias("strict"),
            values[at].alias("value"),
            lower(right(gaps[at], lit(CONTEXT_CHARS))).alias("before"),
            lower(left(gaps[at + 1], lit(CONTEXT_CHARS))).alias("after"),
        )

    steps = transform(values, lambda value, at: length(gaps[at]) + length(value))
    return transform(prefix_scan(steps, lambda earlier, step: earlier + step), match)


def _build_candidate(match: Column) -> Column:
    def described(valid: Column) -> Column:
        features = array(
            *(
                feature.cast("double")
                for feature in (
                    valid,
                    *_format_features(match),
                    *_context_features(match),
                )
            )
        )
        kept = (match[name].alias(name) for name in ("start", "rank", "end", "strict"))
        return struct(*kept, valid.alias("valid"), features.alias("features"))

    return let(
        is_valid_for_kind(lit(list(PII_KINDS))[match["rank"]], match["value"]),
        described,
    )


def _format_features(match: Column) -> list[Column]:
    value = match["value"]
    return [
        match["rank"],
        length(value),
        *(
            regexp_count(value, lit(pattern))
            for pattern in (r"\d", r"\d+", " ", "-", r"\.")
        ),
        value.startswith("+"),
        value.startswith("0"),
        value.rlike(r"[\[({]"),
        value.rlike(r"(?i)\bdot\b"),
        value.rlike(r"\d{3}\)?[ .-]\d{3}[.-]\d{4}$"),
        value.rlike(r"^(?:19|20)\d\d[./-]\d|\d[./-](?:19|20)\d\d\b"),
    ]


def _context_features(match: Column) -> list[Column]:
    before, after = match["before"], match["after"]
    cues = array(
        *(
            before.rlike(_build_keyword_pattern(CONTEXT_KEYWORDS[kind]))
            for kind in PII_KINDS
        )
    )
    return [
        cues[match["rank"]],
        before.rlike(_build_keyword_pattern(NON_PII_KEYWORDS)),
        after.rlike("^ ?" + _build_keyword_pattern(UNITS) + "(?!%)"),
        before.rlike(r"[\pL_][./-]?\z|\d[.,/-]?\z")
        | after.rlike(r"^(?:[\pL_]|[.,/-]?\d)"),
    ]


def _build_keyword_pattern(words: tuple[str, ...]) -> str:
    return rf"(?<!\pL)(?:{'|'.join(words)})(?!\pL)"


def _passes_luhn(digits: Column) -> Column:
    def weighted(digit: Column, at: Column) -> Column:
        return (
            when(at % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    terms = transform(regexp_extract_all(reverse(digits), lit("."), 0), weighted)
    return aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0


def _passes_mod_97(code: Column) -> Column:
    """With its first four characters moved to the end and letters read as 10 to 35, an IBAN leaves remainder 1."""
    rotated = regexp_extract_all(
        concat(substr(code, lit(5)), left(code, lit(4))), lit("[0-9A-Z]"), 0
    )
    numbers = transform(rotated, lambda character: conv(character, 36, 10).cast("int"))
    return (
        aggregate(
            numbers,
            lit(0),
            lambda rest, n: (rest * when(n < 10, 10).otherwise(100) + n) % 97,
        )
        == 1
    )
