"""Detect benchmark contamination in documents using Wu-Manber (1994) multi-pattern search.

Documents and benchmark items are both normalized to words delimited by single spaces, so that a word window (n-gram)
is a byte string. At each position, the search hashes the block that ends the first ``reach`` bytes of a candidate
window and looks up the skip distance in a shift table. On a zero shift, the hash selects a bucket of windows, and an
exact comparison verifies the match. The scan is vectorized over many cursors, each covering its own chunk of bytes.

Benchmarks are repetitive: thousands of items may share an instruction or a prefix. Windows are therefore deduplicated
and stored with a list of their items, and buckets are sorted so that binary search keeps even large ones fast.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tallyhouse.llm.batches import (
    unflatten_bytes,
    distinct_pairs,
    flatten_bytes,
    lists_by_row,
    concat_ranges,
    slice_udf,
    slices,
)
from tallyhouse.llm.columns import unique_column_name, sanitize_text, with_fields
from tallyhouse.scratch import materialize, release

WINDOW_WORDS = 10
# Benchmark text per pass. The search tables take about ten times this much memory.
MAX_PASS_BYTES = 16 << 20

_MATCH_SCHEMA = "struct<n_words: long, hit_words: array<int>, item_ids: array<string>>"
_SPACE, _TEXT_END = ord(" "), ord("\n")
# Byte normalization table: lowercase ASCII letters, keep digits and non-ASCII bytes, and map the rest to spaces.
_WORD_BYTES = np.array(
    [ord(chr(b).lower()) if chr(b).isalnum() else _SPACE for b in range(128)]
    + [*range(128, 256)]
)
# Windows are grouped by byte length at these boundaries, so that one short item doesn't limit every shift.
_LENGTH_CLASSES = (6, 12, 24)
_CHUNK_BYTES = 512
_PAIRS_AT_ONCE = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_pass_bytes: int = MAX_PASS_BYTES,
    text: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``hit_words``, ``item_ids`` and ``contaminated`` to each document.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A window is
    ``window_words`` consecutive words of a ``benchmark`` text, or all words of a shorter one. ``hit_words`` holds the
    zero-based indices of words in any matched window, and ``item_ids`` the distinct ids of the matching items as
    sorted strings. Items without words match nothing; items with a null id match but aren't listed.

    Items are deduplicated and sent to the executors in batches of about ``max_pass_bytes``. A larger benchmark takes
    several passes over the documents, with the same result. Each pass releases the documents materialized by the
    previous one. Documents are never shuffled.
    """
    items = benchmark.select(
        col("item_id").cast("string"), sanitize_text("text").alias("text")
    ).distinct()
    num_passes = max(
        1,
        math.ceil(
            (items.agg(F.sum(octet_length("text"))).first()[0] or 0) / max_pass_bytes
        ),
    )
    match_col = unique_column_name(docs, "found")
    to_release = ()
    for pass_idx in range(num_passes):
        batch = items.where(
            (col("text") != "")
            & (pmod(xxhash64("item_id", "text"), num_passes) == pass_idx)
        )
        matches = slice_udf(
            WindowSearch(batch.toArrow(), window_words).find, _MATCH_SCHEMA
        )(sanitize_text(text))
        if pass_idx:
            docs = materialize(docs, "searched")
            matches = _merge_matches(col(match_col), matches)
            release(*to_release)
            to_release = (docs,)
        docs = docs.withColumn(match_col, matches)
    return (
        with_fields(docs, col(match_col))
        .drop(match_col)
        .withColumn("contaminated", F.size("hit_words") > 0)
    )


def _merge_matches(left: Column, right: Column) -> Column:
    merged = (
        sort_array(array_union(left[name], right[name])).alias(name)
        for name in ("hit_words", "item_ids")
    )
    return struct(left["n_words"].alias("n_words"), *merged)


@dataclass(frozen=True)
class _Words:
    """Concatenated texts, normalized to space-delimited words. ``starts`` points to the space before each word."""

    data: bytes
    starts: np.ndarray
    stops: np.ndarray
    first_words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Words":
        raw, offsets = flatten_bytes(texts)
        separators = np.tile(np.uint8([_SPACE, _TEXT_END, _SPACE]), len(offsets))
        data = np.insert(
            _WORD_BYTES.astype(np.uint8)[raw], offsets.repeat(3), separators
        )
        is_space = data == _SPACE
        data = data[np.append(True, ~(is_space[1:] & is_space[:-1]))]
        boundaries = np.flatnonzero(np.diff(data > _SPACE))
        first_words = np.searchsorted(
            boundaries[::2], np.flatnonzero(data == _TEXT_END)
        )
        return cls(
            data.tobytes() + bytes(8),
            boundaries[::2],
            boundaries[1::2] + 2,
            first_words,
        )

    def block_hashes(self, positions: np.ndarray, size: int, bits: int) -> np.ndarray:
        """Hash the ``size`` bytes (at most 8) at each position to a ``bits``-bit value."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)[positions]
        return (
            (blocks & np.uint64(256**size - 1)) * _HASH_MULTIPLIER
            >> np.uint64(64 - bits)
        ).astype(np.int64)

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words, giving each distinct word a unique positive id."""
        boundaries = np.append(np.c_[self.starts, self.stops - 1], len(self.data))
        words_and_gaps = unflatten_bytes(np.frombuffer(self.data, np.uint8), boundaries)
        return words_and_gaps.dictionary_encode().indices.to_numpy()[::2] + 1


@dataclass(frozen=True)
class _Windows:
    """Distinct windows with their offsets in ``data`` and word counts. ``ranks`` holds their flattened item lists."""

    data: bytes
    starts: np.ndarray
    stops: np.ndarray
    sizes: np.ndarray
    ranks: np.ndarray
    first_ranks: np.ndarray

    @classmethod
    def of(cls, items: _Words, item_ranks: np.ndarray, window_words: int) -> "_Windows":
        """Build the distinct windows of ``items``. Items with a negative rank are omitted from the item lists."""
        item_sizes = np.diff(items.first_words)
        counts = np.where(item_sizes, np.maximum(item_sizes - window_words + 1, 1), 0)
        first_words = concat_ranges(items.first_words[:-1], counts)
        sizes = np.minimum(item_sizes, window_words).astype(np.int32).repeat(counts)
        ranks = item_ranks.repeat(counts)

        # After each iteration, two windows share an id if their words match up to this offset.
        word_ids = items.numbers()
        window_ids = np.zeros(len(first_words), np.int64)
        for offset in range(window_words):
            next_words = np.where(
                offset < sizes, word_ids.take(first_words + offset, mode="clip"), 0
            )
            window_ids, _ = pd.factorize(window_ids << 32 | next_words)
        _, unique_idx = np.unique(window_ids, return_index=True)
        pair_windows, ranks, _ = distinct_pairs(
            window_ids[ranks >= 0], ranks[ranks >= 0]
        )
        first_words = first_words[unique_idx]
        sizes = sizes[unique_idx]
        first_ranks = np.searchsorted(pair_windows, np.arange(len(unique_idx) + 1))
        spans = items.starts[first_words], items.stops[first_words + sizes - 1]
        return cls(
            items.data,
            *spans,
            sizes,
            ranks.astype(np.int32),
            first_ranks.astype(np.int32),
        )

    def spelling(self, window_id: int) -> bytes:
        """Return the bytes of one window."""
        return self.data[self.starts[window_id] : self.stops[window_id]]

    def items_by_row(
        self, rows: np.ndarray, window_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand (row, window) pairs into distinct (row, item rank) pairs, in ascending order."""
        rows, window_ids, _ = distinct_pairs(rows, window_ids)
        offsets = self.first_ranks[window_ids]
        counts = self.first_ranks[window_ids + 1] - offsets
        results, pairs = [], np.zeros((2, 0), np.int64)
        for batch in slices(counts, _PAIRS_AT_ONCE):
            new_pairs = (
                rows[batch].repeat(counts[batch]),
                self.ranks[concat_ranges(offsets[batch], counts[batch])],
            )
            pairs = np.array(distinct_pairs(*np.hstack([pairs, new_pairs]))[:2])
            # Only the last row can continue into the next batch.
            completed, pairs = np.hsplit(
                pairs, [np.searchsorted(pairs[0], rows[batch][-1])]
            )
            results.append(completed.copy())
        return tuple(np.hstack([*results, pairs]))


class _SkipTables:
    """Shift table and hash buckets for the windows in ``members``. ``reach`` is their minimum length in bytes."""

    def __init__(self, items: _Words, windows: _Windows, members: np.ndarray) -> None:
        starts = windows.starts[members]
        self.windows = windows
        self.sizes = np.unique(windows.sizes[members]).tolist()
        self.reach = int((windows.stops[members] - starts).min())
        self.block = min(8, self.reach // 2 + 1)
        self.last_block = self.reach - self.block
        self.bits = min(24, max(16, (64 * len(members)).bit_length()))
        max_shift = min(self.last_block + 1, 255)
        self.shifts = np.full(1 << self.bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self.shifts[
                items.block_hashes(
                    starts + self.last_block - shift, self.block, self.bits
                )
            ] = shift

        keys = self._bucket_keys(items, starts)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.members = members[order]
        has_collision = pd.Index(self.keys).duplicated(keep=False)
        colliding = self.members[has_collision].tolist()
        sorted_entries = sorted(
            zip(
                self.keys[has_collision].tolist(),
                map(windows.spelling, colliding),
                colliding,
            )
        )
        self.members[has_collision] = [window_id for _, _, window_id in sorted_entries]

    def occurrences(self, text: _Words) -> Iterator[tuple[int, int]]:
        """Yield (first word index, window id) for each verified match."""
        positions = self._stops(text)
        get_bytes = self.windows.spelling
        keys = self._bucket_keys(text, positions)
        lows = np.searchsorted(self.keys, keys)
        highs = np.searchsorted(self.keys, keys, "right")
        first_words = np.searchsorted(text.starts, positions)
        for size in self.sizes:
            idx = np.flatnonzero(
                (lows < highs) & (first_words + size <= len(text.starts))
            )
            candidates = (
                first_words[idx],
                positions[idx],
                text.stops[first_words[idx] + size - 1],
                lows[idx],
                highs[idx],
            )
            for word_idx, start, stop, low, high in zip(
                *(column.tolist() for column in candidates)
            ):
                passage = text.data[start:stop]
                window_id = self.members[
                    bisect_left(self.members, passage, low, high - 1, key=get_bytes)
                ]
                if get_bytes(window_id) == passage:
                    yield word_idx, window_id

    def _stops(self, text: _Words) -> np.ndarray:
        """Return the candidate match positions, where the shift is zero."""
        end = len(text.data) - 7 - self.reach
        cursors = np.arange(0, max(end, 0), _CHUNK_BYTES)
        limits = np.minimum(cursors + _CHUNK_BYTES, end)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                text.block_hashes(cursors + self.last_block, self.block, self.bits)
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[is_active := cursors < limits], limits[is_active]
        return np.concatenate(candidates)

    def _bucket_keys(self, text: _Words, starts: np.ndarray) -> np.ndarray:
        """Build composite keys: the suffix block hash selects the bucket, which is sorted by the prefix block hash."""
        suffix_hashes = text.block_hashes(
            starts + self.last_block, self.block, self.bits
        )
        return suffix_hashes << 32 | text.block_hashes(starts, self.block, 32)


class WindowSearch:
    """Search index over the windows of a batch of benchmark items."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        words = _Words.of(items["text"].combine_chunks())
        ids = items["item_id"].to_pylist()
        self.ids = pa.array(sorted(set(ids) - {None}), pa.string())
        ranks = {item_id: rank for rank, item_id in enumerate(self.ids.to_pylist())}
        self.windows = _Windows.of(
            words, np.int32([ranks.get(item_id, -1) for item_id in ids]), window_words
        )
        classes = np.digitize(self.windows.stops - self.windows.starts, _LENGTH_CLASSES)
        self.tables = [
            _SkipTables(words, self.windows, np.flatnonzero(classes == n))
            for n in np.unique(classes)
        ]

    def find(self, texts: pa.Array) -> pa.Array:
        """Return the word count, matched word indices and matching item ids for each text."""
        words = _Words.of(texts)
        matches = (
            match for tables in self.tables for match in tables.occurrences(words)
        )
        match_starts, window_ids = np.fromiter(matches, (np.int64, 2)).T
        item_rows, ranks = self.windows.items_by_row(
            np.searchsorted(words.first_words, match_starts, "right") - 1, window_ids
        )

        is_hit = np.zeros(len(words.starts), bool)
        is_hit[concat_ranges(match_starts, self.windows.sizes[window_ids])] = True
        hits = np.flatnonzero(is_hit)
        hit_rows = np.searchsorted(words.first_words, hits, "right") - 1
        fields = {
            "n_words": pa.array(np.diff(words.first_words)),
            "hit_words": lists_by_row(
                hit_rows, hits - words.first_words[hit_rows], len(texts)
            ),
            "item_ids": lists_by_row(item_rows, self.ids.take(ranks), len(texts)),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))
