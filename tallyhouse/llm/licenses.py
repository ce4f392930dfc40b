"""Detect license notices using conditional compression.

A block containing license text compresses much better when that text is in the compression dictionary. The text
around each keyword is therefore compressed with zstandard, using each template as a raw dictionary, and templates
are ranked by bytes saved. Compression can't distinguish "version 2" from "version 3", so the candidates are then
verified with a word-level diff against the block.
"""

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_intersect, col, lit, try_element_at

from tallyhouse.llm.batches import slice_udf
from tallyhouse.llm.columns import sanitize_text
from tallyhouse.llm.license_templates import (
    DISTINGUISHING_WORDS,
    FAMILIES,
    TEMPLATES,
    Template,
)

# Only text near these keywords is scanned, so every part of a template must be within KEYWORD_CONTEXT_CHARS of one.
KEYWORD_PATTERN = r"(?i)licen[sc]|copyright|rights|permission|redistribut|domain|warrant|creative|gpl|\bcc\b"
KEYWORD_CONTEXT_CHARS = 300
# A template is a candidate if it saves at least this fraction of its own length.
MIN_COMPRESSION_GAIN = 0.15
# Maximum fraction of a template's words that may be missing or added.
MAX_DIFFERENCE = 0.2

_NOTICES_SCHEMA = """array<struct<license: string, family: string, start: int, end: int, saved_bytes: int,
    missing_words: array<string>, added_words: array<string>>>"""
_WORD = re.compile(r"[^\W_]+(?:(?<=\d)\.\d+)?")
_NEGATION = re.compile(r"(?i)(?:\b(?:not|never|no longer)|n['’]t) (?:\w+ )?$")
_JOINED_VERSION = re.compile(r"(?<=gpl)v?(?=\d)")
_TAG_LINE = re.compile(r"SPDX-License-Identifier:.*")
_TAG_WORDS = ("spdx", "license", "identifier")
_TAG_CONNECTIVE = re.compile(r"(?<= )(?:AND|OR|and|or)(?= )")


class _Token(NamedTuple):
    """A normalized word and its span in the source text."""

    word: str
    start: int
    end: int


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, text: str = "text"
) -> DataFrame:
    """Add each document's license ``notices`` in text order, and the most restrictive ``family`` among them.

    A notice has its ``license`` and ``family``, its ``start`` and exclusive ``end`` in code points, the
    ``saved_bytes`` of its template, and its ``missing_words`` and ``added_words`` relative to that template.
    Case, punctuation and line breaks are ignored. Overlapping matches are ranked by matching words minus differing
    words, with ties broken by bytes saved. Text without notices, including null or empty text, has a null family.
    An SPDX expression such as ``MIT OR Apache-2.0`` produces one notice per license.
    """
    if undetectable := [
        template.license
        for template in templates
        if not re.search(KEYWORD_PATTERN, template.wording)
    ]:
        raise ValueError(
            f"templates without a cue word can't be found: {', '.join(undetectable)}"
        )
    scanned = docs.withColumn(
        "notices",
        slice_udf(partial(_scan, tuple(templates)), _NOTICES_SCHEMA)(
            sanitize_text(text)
        ),
    )
    matched_families = array_intersect(lit(list(FAMILIES)), col("notices")["family"])
    return scanned.withColumn("family", try_element_at(matched_families, lit(-1)))


def _scan(templates: Sequence[Template], texts: pa.Array) -> list[list[dict]]:
    scanner = LicenseScanner(templates)
    has_keyword = pc.match_substring_regex(texts, KEYWORD_PATTERN).to_pylist()
    return [
        scanner.notices(text.as_py()) if is_candidate else []
        for text, is_candidate in zip(texts, has_keyword)
    ]


class LicenseScanner:
    """Matches text against tokenized license templates, using one dictionary compressor per template."""

    def __init__(self, templates: Sequence[Template]) -> None:
        self.templates = templates
        self.wordings = [
            [token.word for token in _tokenize(template.wording)]
            for template in templates
        ]
        self.dictionaries = [_encode_words(words) for words in self.wordings]
        self.compressors = [
            _make_compressor(dictionary) for dictionary in self.dictionaries
        ]
        self.unaided = _make_compressor(bytes(8))
        self.overlap = 2 * max(map(len, self.wordings), default=1)

    def notices(self, text: str) -> list[dict]:
        """Return verified notices. Long spans are scanned in blocks that overlap by more than the longest template."""
        notices = []
        for start, end in _find_candidate_spans(text):
            tokens = _tokenize(text[start:end], start)
            blocks = (
                tokens[i : i + 2 * self.overlap]
                for i in range(0, len(tokens), self.overlap)
            )
            covered = bytearray(end - start)
            for _, notice in sorted(
                (match for block in blocks for match in self._matches(block)),
                key=lambda m: -m[0],
            ):
                rel_start = notice["start"] - start
                rel_end = notice["end"] - start
                if not any(covered[rel_start:rel_end]):
                    covered[rel_start:rel_end] = b"\1" * (rel_end - rel_start)
                    notices.append(notice)
        non_negated = (
            n
            for n in notices
            if not _NEGATION.search(text, max(n["start"] - 24, 0), n["start"])
        )
        return sorted(non_negated, key=lambda notice: notice["start"])

    def ranking(self, words: list[str]) -> list[tuple[int, int]]:
        """Return (bytes saved, template index) for each candidate template, best first."""
        block = _encode_words(words)
        # Blocks that shrink by under 1/64 are stored raw, which would hide a short notice. Pad with compressible zeros.
        block += bytes(len(block) // 32 + 64)
        baseline_size = len(self.unaided.compress(block))
        savings = (
            baseline_size - len(compressor.compress(block))
            for compressor in self.compressors
        )
        candidates = (
            (saved, i)
            for i, saved in enumerate(savings)
            if saved >= MIN_COMPRESSION_GAIN * len(self.dictionaries[i])
        )
        return sorted(candidates, key=lambda candidate: -candidate[0])

    def _matches(self, tokens: list[_Token]) -> Iterator[tuple[int, dict]]:
        words = [token.word for token in tokens]
        for saved_bytes, template_idx in self.ranking(words):
            template = self.templates[template_idx]
            template_words = self.wordings[template_idx]
            for first, last, missing, added in _find_template_matches(
                words, template_words
            ):
                match_fields = {
                    "start": tokens[first].start,
                    "end": tokens[last].end,
                    "saved_bytes": saved_bytes,
                }
                notice = {
                    "license": template.license,
                    "family": template.family,
                } | match_fields
                score = len(template_words) - 2 * len(missing) - len(added)
                yield score, notice | {"missing_words": missing, "added_words": added}


def _find_template_matches(
    words: list[str], template_words: list[str]
) -> Iterator[tuple[int, int, list[str], list[str]]]:
    """Yield (first word index, last word index, missing words, added words) for each fuzzy match of the template."""
    max_diff = int(MAX_DIFFERENCE * len(template_words))
    vocabulary = set(words)
    if not _is_same_license(
        [word for word in template_words if word not in vocabulary], [], max_diff
    ):
        return
    # At most max_diff words may be missing, so a match must start with one of the first max_diff + 1.
    start_words = set(template_words[: max_diff + 1])
    next_start = 0
    for start, word in enumerate(words):
        if start < next_start or word not in start_words:
            continue
        window = words[start : start + len(template_words) + max_diff]
        runs = SequenceMatcher(
            None, window, template_words, autojunk=False
        ).get_matching_blocks()[:-1]
        window_indices = [run.a + offset for run in runs for offset in range(run.size)]
        template_indices = {
            run.b + offset for run in runs for offset in range(run.size)
        }
        missing = [
            word for i, word in enumerate(template_words) if i not in template_indices
        ]
        added = [
            window[i]
            for i in sorted(
                set(range(window_indices[0], window_indices[-1])) - set(window_indices)
            )
        ]
        if window_indices[0] == 0 and _is_same_license(missing, added, max_diff):
            next_start = start + window_indices[-1] + 1
            yield start, next_start - 1, missing, added


def _is_same_license(missing: list[str], added: list[str], max_diff: int) -> bool:
    lacks_version = any(word[0].isdigit() for word in missing)
    return (
        max(len(missing), len(added)) <= max_diff
        and not lacks_version
        and DISTINGUISHING_WORDS.isdisjoint(missing + added)
    )


def _find_candidate_spans(text: str) -> list[list[int]]:
    spans = []
    for match in re.finditer(KEYWORD_PATTERN, text):
        if not spans or match.start() - KEYWORD_CONTEXT_CHARS > spans[-1][1]:
            spans.append([max(match.start() - KEYWORD_CONTEXT_CHARS, 0), 0])
        spans[-1][1] = match.end() + KEYWORD_CONTEXT_CHARS
    return spans


def _tokenize(text: str, offset: int = 0) -> list[_Token]:
    """Tokenize a span that starts at ``offset``. Within an SPDX tag, "AND" and "OR" expand to the tag prefix."""
    tags = _TAG_LINE.finditer(text)
    operator_starts = {
        match.start()
        for tag in tags
        for match in _TAG_CONNECTIVE.finditer(text, *tag.span())
    }
    return [
        _Token(word, offset + match.start(), offset + match.end())
        for match in _WORD.finditer(text)
        for word in (
            _TAG_WORDS
            if match.start() in operator_starts
            else _normalize_word(match[0])
        )
    ]


def _normalize_word(word: str) -> list[str]:
    """Normalize case, spelling and versions: "Licence" to "license", "v3" and "3.0" to "3", "GPLv3" to "gpl", "3"."""
    word = word.lower().replace("licenc", "licens")
    return (
        _JOINED_VERSION.split(word.removeprefix("v").removesuffix(".0"))
        if word[-1].isdigit()
        else [word]
    )


def _encode_words(words: list[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


def _make_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    # The fast strategy with a target length disables literal compression, so only matches affect the output size.
    # Otherwise, the entropy coding tables would vary by as many bytes as a short notice saves.
    params = zstandard.ZstdCompressionParameters(
        window_log=13,
        hash_log=13,
        min_match=5,
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
    )
    return zstandard.ZstdCompressor(dict_data=zstd_dict, compression_params=params)
