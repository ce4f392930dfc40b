"""Helpers for Arrow UDFs that process text in slices of about 1 MB to bound memory usage."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_SIZE = 1 << 20


def slice_udf(
    func: Callable[..., pa.Array | list], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on slices of each batch, split by the first column's value sizes."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        length_func = (
            pc.list_value_length
            if pa.types.is_list(columns[0].type)
            else pc.binary_length
        )
        results = [pa.array([], arrow_type)]
        for row_slice in slices(
            length_func(columns[0]).fill_null(0).to_numpy(), SLICE_SIZE
        ):
            result = func(*(column[row_slice] for column in columns))
            results.append(
                result.cast(arrow_type)
                if isinstance(result, pa.Array)
                else pa.array(result, arrow_type)
            )
        return pa.concat_arrays(results)

    return arrow_udf(apply_in_slices, spark_type)


def value_udf(func: Callable[..., object], return_type: str) -> Callable[..., Column]:
    """Create a :func:`slice_udf` that calls ``func`` once per row, for logic that scans a text sequentially."""
    return slice_udf(
        lambda *columns: list(map(func, *(column.to_pylist() for column in columns))),
        return_type,
    )


def slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split all items into consecutive slices, each with a total size of at most ``limit`` plus one item."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each pair in ``starts`` and ``counts``."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``values`` and the offsets that delimit each value."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, values.offset + len(values) + 1)[
        values.offset :
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lists_by_row(
    row_indices: np.ndarray, values: np.ndarray | pa.Array, n_rows: int
) -> pa.Array:
    """Group ``values`` into ``n_rows`` lists by ``row_indices``, which must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32), values
    )


def distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct pairs in ascending order with their counts. Values must be below ``2**31``."""
    packed_pairs, counts = np.unique(
        first.astype(np.int64) << 32 | second, return_counts=True
    )
    return packed_pairs >> 32, packed_pairs & 0xFFFFFFFF, counts
