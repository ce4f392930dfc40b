"""Synthetic training data for the PII model, for users without labelled data of their own.

Real labelled sentences would themselves contain PII, so these are generated from templates: a PII value or a hard
negative is placed between filler words, optionally preceded by a context keyword.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    get,
    length,
    lit,
    lpad,
    nullif,
    pmod,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    split_part,
    struct,
    substr,
    transform,
    translate,
    when,
    xxhash64,
)

from tallyhouse.llm.span_candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    UNITS,
    is_valid_for_kind,
)

# In a template, "#" is a digit, "^" a digit from 2 to 8, "%" a hex digit, "~" a letter and "?" the check digits.
PLACEHOLDER_ALPHABETS = {
    "#": "0123456789",
    "^": "2345678",
    "%": "0123456789abcdef",
    "~": "aeioubcdghlmnrsté",
}

# Formats that are PII in any context.
UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "~~~~.~~~##@~~~~~.com",
        "~~~~~@~~~.~~~~.org",
        "~~~~ @ ~~~~~.net",
        "~~~~~ [at] ~~~~ [dot] com",
        "~~~.~~~(at)~~~~~~.de",
        "~~~~~~ at ~~~~~ dot org",
        "~~~## AT ~~~~ DOT ~~~~ DOT edu",
    ),
    "ip": (
        "1##.^#.1##.#",
        "^#.#.20#.^#",
        "1##[.]^#[.]#[.]1##",
        "2001:%%%:%%%%::%%%%:%%%",
        "fe80::%%%:%%%%",
        "2a0%:%%%%:%%:%%%%:%%%%:%:%%%%:%%%%",
    ),
    "card": (
        "4##############?",
        "5### #### #### ###?",
        "4###-####-####-###?",
        "5###.####.####.###?",
        "37## ###### ####?",
    ),
    "phone": (
        "+1 (###) ###-####",
        "(^##) ###-####",
        "^##-###-####",
        "^##.###.####",
        "1-800-###-####",
        "+44 ## #### ####",
        "+49 ###/#######",
        "+33 # ## ## ## ##",
        "+^##########",
        "0^ ## ## ## ##",
    ),
    "iban": (
        "DE? #### #### #### #### ##",
        "GB?BANK##############",
        "FR? #### #### #### #### #### ###",
    ),
    "national_id": ("4##-^#-^###", "1##-#^-###^"),
}
# Formats that are PII only when preceded by a context keyword.
AMBIGUOUS_TEMPLATES = {
    "email": ("~~~~~ at ~~~~~~.com", "~~~ at ~~~~.~~~~"),
    "card": ("################", "#### #### #### ####"),
    "phone": ("^#########", "0### #######", "^## ### ###", "^##-####", "^## ### ####"),
    "national_id": ("4##^#^###", "2## ^# ^###"),
}
# Formats that resemble PII but never are: dates, versions, amounts, hashes and product codes.
HARD_NEGATIVE_TEMPLATES = (
    "20##-0^-1#",
    "1#.0^.19##",
    "0^/1#/20##",
    "20##-0^-1# 1#:3#:4#",
    "19##-20##",
    "^.#.####.###",
    "^##.9##.#.###",
    "^.#.#.#.#",
    "^ ### ### ###",
    "^#.###.###",
    "^###.##",
    "^.#########",
    "978-#-####-####-#",
    "1#########",
    "# ## ## # ### ##",
    "#####",
    "######",
    "####################",
    "%" * 32,
    "%" * 40,
    "%" * 64,
    "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
    "%%:%%:%%:%%:%%:%%",
    "AB##CDEF####GH##",
    "~~~###-###-####~",
    "%%%a4##############?f%%%",
)
PREFIX_TEMPLATES = (
    "",
    "~~~~ ~~ ",
    "~~~~~~~ ~~~, ~~~~ ",
    "~~~~~. ",
    "~~~~.\n",
    "~~~~~ (",
    '~~~~~ = "',
    "~~~~!! ",
)
SUFFIX_TEMPLATES = (
    "",
    ".",
    " ~~~~ ~~~",
    ", ~~~~~~",
    ".\n~~~~",
    ") ~~~",
    '" ~~~',
    "!! ~~~",
    "*** ~~",
)


def generate_synthetic_sentences(
    spark: SparkSession, count: int, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and its PII ``spans`` (structs of ``kind``, ``start`` and ``end``)."""
    sampled_cases = spark.range(count, numPartitions=4).withColumn(
        "case", _random_choice(_build_template_cases(), seed, "case")
    )
    case = col("case")
    bucket = pmod(xxhash64("id", lit(seed)), lit(4))
    separator = _random_choice(lit([" ", ": ", " is "]), seed, "gap")
    keyword = concat(
        nullif(_random_choice(case["cues"], seed, "cue"), lit("")), separator
    )
    unit = when(
        case["kind"].isNull() & (bucket == 0),
        concat(lit(" "), _random_choice(lit(list(UNITS)), seed, "unit")),
    )
    parts = sampled_cases.select(
        case["kind"].alias("kind"),
        concat_ws(
            "",
            _fill_template(
                _random_choice(lit(list(PREFIX_TEMPLATES)), seed, "filler"),
                seed,
                "before",
            ),
            keyword,
        ).alias("before"),
        _fill_template(case["shape"], seed, "value").alias("value"),
        concat_ws(
            "",
            unit,
            _fill_template(
                _random_choice(lit(list(SUFFIX_TEMPLATES)), seed, "ending"),
                seed,
                "after",
            ),
        ).alias("after"),
    ).withColumn(
        "value", _fill_check_digits(coalesce("kind", lit("card")), col("value"))
    )
    start = length("before")
    span = struct("kind", start.alias("start"), (start + length("value")).alias("end"))
    spans = when(col("kind").isNotNull(), array(span)).otherwise(array())
    return parts.select(
        concat("before", "value", "after").alias("text"), spans.alias("spans")
    )


def _build_template_cases() -> Column:
    """Build an array of templates, each with its PII kind (null for negatives) and the keywords that may precede it.

    An empty string stands for no keyword.
    """
    negative_keywords = ("",) * len(NON_PII_KEYWORDS) + NON_PII_KEYWORDS
    cases = [("", template, negative_keywords) for template in HARD_NEGATIVE_TEMPLATES]
    for kind, keywords in CONTEXT_KEYWORDS.items():
        cases += [
            (kind, template, ("",) * len(keywords) + keywords)
            for template in UNAMBIGUOUS_TEMPLATES[kind]
        ]
        cases += [
            case
            for template in AMBIGUOUS_TEMPLATES.get(kind, ())
            for case in ((kind, template, keywords), ("", template, negative_keywords))
        ]

    def parse_case(line: Column) -> Column:
        kind, template, keywords = (
            split_part(line, lit(";"), lit(position)) for position in (1, 2, 3)
        )
        return struct(
            nullif(kind, lit("")).alias("kind"),
            template.alias("shape"),
            split(keywords, ",").alias("cues"),
        )

    lines = "\n".join(
        f"{kind};{template};{','.join(keywords)}" for kind, template, keywords in cases
    )
    return transform(split(lit(lines), "\n"), parse_case)


def _random_choice(options: Column, seed: int, salt: str) -> Column:
    return options[pmod(xxhash64("id", lit(seed), lit(salt)), size(options))]


def _fill_template(template: Column, seed: int, salt: str) -> Column:
    alphabets = create_map(
        *(lit(text) for pair in PLACEHOLDER_ALPHABETS.items() for text in pair)
    )

    def fill_placeholder(character: Column, position: Column) -> Column:
        alphabet = coalesce(alphabets[character], character)
        random_index = pmod(
            xxhash64("id", lit(seed), lit(salt), position), length(alphabet)
        )
        return substr(alphabet, random_index + 1, lit(1))

    return array_join(
        transform(regexp_extract_all(template, lit("(?s)."), 0), fill_placeholder), ""
    )


def _fill_check_digits(kind: Column, value: Column) -> Column:
    width = when(kind == "iban", 2).otherwise(1)
    check_values = sequence(lit(0), F.pow(10, width).cast("int") - 1)
    candidates = transform(
        check_values,
        lambda n: replace(value, lit("?"), lpad(n.cast("string"), width, "0")),
    )
    valid_candidates = F.filter(
        candidates, lambda candidate: is_valid_for_kind(kind, candidate)
    )
    # A hard negative may have too many digits to pass validation with any check digit.
    return coalesce(
        when(value.contains("?"), get(valid_candidates, 0)), translate(value, "?", "0")
    )
