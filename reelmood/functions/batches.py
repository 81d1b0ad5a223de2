"""Conversions between Arrow list arrays and flat NumPy arrays, for executor-side code."""

from collections.abc import Callable, Iterator
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Spark batches 10,000 rows regardless of row size, and processing a batch takes many times its size in memory.
MAX_SLICE_TOKENS = 100_000
MAX_SLICE_TEXT_BYTES = 500_000


def iter_row_slices(column: pa.Array, limit: int | None = None) -> Iterator[slice]:
    """Split texts or token lists into row slices, each under ``limit`` bytes or tokens excluding its last row."""
    is_text = pa.types.is_string(column.type) or pa.types.is_large_string(column.type)
    sizes = (
        (pc.binary_length if is_text else pc.list_value_length)(column)
        .fill_null(0)
        .to_numpy()
    )
    slice_ids = (np.cumsum(sizes) - sizes) // (
        limit or (MAX_SLICE_TEXT_BYTES if is_text else MAX_SLICE_TOKENS)
    )
    return (
        slice(*bounds)
        for bounds in pairwise(
            [0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(column)]
        )
    )


def in_slices(
    function: Callable[[pa.Array], pa.Array],
) -> Callable[[pa.Array], pa.Array]:
    """Wrap a row-wise function of texts or token lists to process one slice from ``iter_row_slices`` at a time."""

    @wraps(function)
    def wrapper(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(column[row_slice]) for row_slice in iter_row_slices(column)]
        )

    return wrapper


def row_numbers(lists: pa.Array) -> np.ndarray:
    """Return the parent row index of each element in the flattened lists."""
    return np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )


def group_into_lists(
    values: pa.Array, row_indices: np.ndarray, row_count: int
) -> pa.Array:
    """Group values into one list per row. ``row_indices`` must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(row_count + 1)).astype(np.int32), values
    )


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list array with one list per row."""
    row_count, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(row_count + 1, dtype=np.int32) * width, matrix.ravel()
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build a struct array from one array per field."""
    return pa.StructArray.from_arrays(fields.values(), list(fields))


def count_codes(
    codes: pa.Array, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count each code per row, skipping nulls. Return row indices, codes and counts, sorted by row and code."""
    code_values = codes.fill_null(-1).to_numpy()
    width = int(code_values.max(initial=0)) + 1
    flat_indices, counts = np.unique(
        (row_indices * width + code_values)[code_values >= 0], return_counts=True
    )
    return flat_indices // width, flat_indices % width, counts
