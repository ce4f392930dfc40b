"""Sampled SentencePiece segmentations for subword regularisation (Kudo, 2018), and their lossless decoding.

All segmentations of a text into vocabulary pieces form a lattice, sampled by forward filtering and backward sampling.
The forward pass sums the weights of all segmentations ending at each position. The backward pass then samples pieces
from the end of the text using those sums, which selects a full segmentation in proportion to its weight.

A piece can't span a byte bigram that occurs nowhere in the vocabulary. The lattice splits at these boundaries into
roughly word-sized segments, so the forward pass runs once per distinct segment, vectorised across segments. Rare
long segments, such as a gene sequence or a page of whitespace, finish sequentially with the same sums and samples.
"""

import math
import os
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, xxhash64

from tallyhouse.llm.batches import unflatten_bytes, flatten_bytes, slice_udf

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
ALPHA = 0.5

_SPACE_MARK = "▁"
_NO_PIECE = -1
_IMPOSSIBLE = -1e30
_STEPS_TOGETHER = 128
_BYTES_AT_ONCE = 1 << 14


@dataclass(frozen=True)
class Vocabulary:
    """A SentencePiece model's pieces, stored both as bytes indexed by id and as a trie.

    Trie node ``n + 1`` is reached by ``edges[n]``, which is encoded as ``parent_node * 256 + byte``.
    """

    spellings: pa.Array
    log_weights: np.ndarray
    byte_ids: np.ndarray
    edges: pd.Index
    piece_at_node: np.ndarray
    are_neighbours: np.ndarray
    adds_space: bool


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load a model with byte fallback, by default ``piece_bpe_32k.model`` in the ``TOKENIZER_DIR`` directory.

    A unigram model's scores are log-probabilities and are used directly. A BPE model only has ranks, so its
    probabilities are derived from Zipf's law. The model's normalisation is skipped because it is lossy.
    """
    model_file = model_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE
    )
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = list(range(len(model)))
    byte_ids = np.int32(model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)]))
    if not all(model.is_byte(byte_ids.tolist())):
        raise ValueError(
            f"{model_file} has no byte pieces, so it can't encode every text"
        )

    piece_bytes = []
    nodes = {}
    piece_by_node = {}
    is_known_bigram = np.zeros((256, 256), bool)
    for piece_id, piece in enumerate(model.id_to_piece(ids)):
        if model.is_byte(piece_id):
            piece_bytes.append(bytes.fromhex(piece[3:5]))
        elif (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_unused(piece_id)
        ):
            piece_bytes.append(b"")
        else:
            piece_bytes.append(encoded := piece.replace(_SPACE_MARK, " ").encode())
            node = 0
            for byte in encoded:
                node = nodes.setdefault(node * 256 + byte, len(nodes) + 1)
            piece_by_node[node] = piece_id
            is_known_bigram[list(encoded[:-1]), list(encoded[1:])] = True

    log_weights = np.float64(model.get_score(ids))
    if (log_weights == log_weights.round()).all():
        zipf = 1 / np.arange(1, len(ids) + 1)
        log_weights = np.log(zipf / zipf.sum())
    return Vocabulary(
        spellings=pa.array(piece_bytes, pa.large_binary()),
        log_weights=log_weights,
        byte_ids=byte_ids,
        edges=pd.Index(list(nodes)),
        piece_at_node=np.int32(
            [piece_by_node.get(node, _NO_PIECE) for node in range(len(nodes) + 1)]
        ),
        are_neighbours=is_known_bigram,
        adds_space=model.encode("a", out_type=str)[0].startswith(_SPACE_MARK),
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    alpha: float = ALPHA,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``piece_ids``, a segmentation of each text sampled in proportion to its probability to the power ``alpha``.

    An ``alpha`` of 0 samples uniformly and a large one always picks the most likely segmentation. The sample depends
    only on the text, the row's ``key`` and the ``seed``, so task retries produce the same ids; change the seed to
    resample for another epoch. Null keys are valid. An empty text yields an empty array and a null text yields null.
    """
    sample_udf = slice_udf(partial(sample_pieces, vocabulary, alpha), "array<int>")
    return docs.withColumn(
        "piece_ids",
        sample_udf(make_valid_utf8(col(text).cast("string")), xxhash64(lit(seed), key)),
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids: str = "piece_ids", output: str = "text"
) -> DataFrame:
    """Losslessly decode ``ids`` into the text column ``output``. A null array decodes to null.

    Control, null and out-of-vocabulary ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    return df.withColumn(
        output,
        slice_udf(partial(spell, vocabulary), "string")(col(ids).cast("array<int>")),
    )


def sample_pieces(
    vocabulary: Vocabulary, alpha: float, texts: pa.Array, seeds: pa.Array
) -> pa.Array:
    """Sample one segmentation per text and return its piece ids."""
    data, offsets = flatten_bytes(texts)
    if vocabulary.adds_space:
        has_text = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][has_text], ord(" "))
        offsets = offsets + np.r_[0, np.cumsum(has_text)]

    is_boundary = np.ones(len(data) + 1, bool)
    bigrams = data[:-1].astype(np.uint16) << 8 | data[1:]
    is_boundary[1:-1] = ~vocabulary.are_neighbours.take(bigrams) & _is_utf8_start_byte(
        data[1:]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = unflatten_bytes(data, boundaries).dictionary_encode()
    distinct_data, distinct_offsets = flatten_bytes(segments.dictionary)
    lattice = _build_lattice(vocabulary, distinct_data, distinct_offsets)
    length_cdf = _filter_forward(
        lattice,
        distinct_offsets,
        np.append(alpha * vocabulary.log_weights, _IMPOSSIBLE),
    )

    # Random values are hashes of the row's seed and the position in its text, so they are independent of batching.
    salts = (seeds.to_numpy() - offsets[:-1]).repeat(
        np.diff(np.searchsorted(boundaries, offsets))
    )
    sampled = _sample_backward(
        lattice,
        length_cdf,
        boundaries,
        distinct_offsets[1:][segments.indices.to_numpy()],
        salts,
    )
    ends = np.flatnonzero(sampled != _NO_PIECE)
    return pa.ListArray.from_arrays(
        np.searchsorted(ends, offsets).astype(np.int32),
        sampled[ends],
        mask=texts.is_null(),
    )


def spell(vocabulary: Vocabulary, ids: pa.Array) -> list[str | None]:
    """Decode each list of piece ids to text."""
    flat_ids = ids.flatten().fill_null(_NO_PIECE).to_numpy()
    valid_ids = pa.array(
        flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(vocabulary.spellings))
    )
    data, piece_offsets = flatten_bytes(vocabulary.spellings.take(valid_ids))
    counts = pc.list_value_length(ids)
    texts = unflatten_bytes(
        data, piece_offsets[np.r_[0, np.cumsum(counts.fill_null(0).to_numpy())]]
    ).to_pylist()
    dummy_prefix = b" " if vocabulary.adds_space else b""
    return [
        (
            None
            if count is None
            else text.removeprefix(dummy_prefix).decode(errors="replace")
        )
        for text, count in zip(texts, counts.to_pylist())
    ]


def _is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def _build_lattice(
    vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Build the lattice, where ``[k, p]`` is the id of the piece of ``k + 1`` bytes ending at ``data[p]``."""
    is_segment_end = np.zeros(len(data), bool)
    is_segment_end[offsets[1:] - 1] = True
    positions = np.arange(len(data))
    nodes = np.zeros(len(data), np.int64)
    pieces_by_length = []
    while len(positions) or len(pieces_by_length) < 4:
        nodes = vocabulary.edges.get_indexer(nodes * 256 + data[positions]) + 1
        pieces_by_length.append(np.full(len(data), _NO_PIECE, np.int32))
        pieces_by_length[-1][positions] = vocabulary.piece_at_node[nodes]
        is_active = (nodes > 0) & ~is_segment_end[positions]
        positions = positions[is_active] + 1
        nodes = nodes[is_active]
    lattice = np.stack(pieces_by_length)

    # Byte fallback only applies to out-of-vocabulary characters.
    starts = np.flatnonzero(_is_utf8_start_byte(data))
    widths = np.diff(starts, append=len(data))
    is_oov = (lattice[widths - 1, starts + widths - 1] == _NO_PIECE).repeat(widths)
    lattice[0, is_oov] = vocabulary.byte_ids[data[is_oov]]
    return lattice


def _filter_forward(
    lattice: np.ndarray, offsets: np.ndarray, log_weights: np.ndarray
) -> np.ndarray:
    """Run the forward pass and return the CDF of the last piece's length at each position.

    Entry ``[p, k]`` is the probability that a segmentation ending at byte ``p`` has a last piece of at most
    ``k + 1`` bytes.
    """
    length_cdf = np.ones(lattice.shape[::-1], np.float32)
    # Log of the total weight of all segmentations from the segment start up to, but excluding, each byte.
    log_forward = np.zeros(lattice.shape[1])

    def forward_step(positions: np.ndarray, max_len: int) -> np.ndarray:
        """Fill in the CDF at these positions, and return the log total weight of the segmentations ending at each."""
        # Processing one piece length at a time keeps each array small enough for the CPU cache.
        terms = [
            log_weights.take(lattice[k].take(positions))
            + log_forward.take(positions - k)
            for k in range(max_len)
        ]
        max_term = reduce(np.maximum, terms)
        sums = np.array(
            list(
                accumulate(
                    np.exp((term - max_term).astype(np.float32)) for term in terms
                )
            )
        )
        length_cdf[positions, :max_len] = (sums / sums[-1]).T
        return max_term + np.log(sums[-1])

    positions, ends, steps = offsets[:-1], offsets[1:], 0
    while len(positions) and (steps := steps + 1) <= _STEPS_TOGETHER:
        log_totals = forward_step(positions, min(steps, len(lattice)))
        is_active = positions + 1 < ends
        positions, ends = positions[is_active] + 1, ends[is_active]
        log_forward[positions] = log_totals[is_active]
    for start, end in zip(positions.tolist(), ends.tolist()):
        for chunk_start in range(start, end, _BYTES_AT_ONCE):
            chunk = np.arange(chunk_start, min(chunk_start + _BYTES_AT_ONCE, end))
            _forward_sum_sequential(
                log_forward, lattice, log_weights, chunk[chunk + 1 < end]
            )
            forward_step(chunk, len(lattice))
    return length_cdf


def _forward_sum_sequential(
    before: np.ndarray,
    lattice: np.ndarray,
    log_weights: np.ndarray,
    positions: np.ndarray,
) -> None:
    """Extend the forward log weights ``before`` in place over consecutive positions, one piece at a time."""
    indices, extra_bytes = np.nonzero(lattice[:, positions].T != _NO_PIECE)
    piece_ends = positions[indices]
    before[positions + 1] = _IMPOSSIBLE
    sums = memoryview(before)
    arcs = (
        piece_ends - extra_bytes,
        piece_ends + 1,
        log_weights[lattice[extra_bytes, piece_ends]],
    )
    for start, stop, weight in zip(*map(memoryview, arcs)):
        acc, term = sums[stop], sums[start] + weight
        sums[stop] = max(acc, term) + math.log1p(math.exp(-abs(acc - term)))


def _sample_backward(
    lattice: np.ndarray,
    length_cdf: np.ndarray,
    boundaries: np.ndarray,
    lattice_ends: np.ndarray,
    salts: np.ndarray,
) -> np.ndarray:
    """Run the backward pass and return the id of the sampled piece ending at each byte, or ``_NO_PIECE``."""

    def sample_last_piece(
        nodes: np.ndarray, counters: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a piece ending at each node, and return the piece ids and lengths."""
        extra_bytes = (
            length_cdf.take(nodes, axis=0) > _uniform(counters)[:, None]
        ).argmax(axis=1)
        return lattice.take(extra_bytes * lattice.shape[1] + nodes), extra_bytes + 1

    sampled = np.full(boundaries[-1], _NO_PIECE, np.int32)
    starts = boundaries[:-1]
    positions = boundaries[1:] - 1
    shifts = lattice_ends - boundaries[1:]
    steps = 0
    while len(positions) and (steps := steps + 1) <= _STEPS_TOGETHER:
        sampled[positions], lengths = sample_last_piece(
            positions + shifts, positions + salts
        )
        positions = positions - lengths
        active = np.flatnonzero(positions >= starts)
        starts = starts[active]
        positions = positions[active]
        shifts = shifts[active]
        salts = salts[active]
    for start, position, shift, salt in zip(
        starts.tolist(), positions.tolist(), shifts, salts
    ):
        while position >= start:
            # Vectorised sampling at every byte is cheaper than sampling only the visited positions one by one.
            chunk_start = max(start, position - _BYTES_AT_ONCE)
            chunk = np.arange(chunk_start, position + 1)
            ids, lengths = map(
                memoryview, sample_last_piece(chunk + shift, chunk + salt)
            )
            while position >= chunk_start:
                sampled[position] = ids[position - chunk_start]
                position -= lengths[position - chunk_start]
    return sampled


def _uniform(counters: np.ndarray) -> np.ndarray:
    """Return a uniform pseudorandom value in [0, 1) for each counter, using SplitMix64."""
    state = counters.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    state = (state ^ state >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ state >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return (state >> np.uint64(40)).astype(np.float32) / 2**24
