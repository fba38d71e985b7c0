"""Hashing and ragged arrays, for the work inside a task.

A ragged array is a flat array of values with `offsets`: row i is `offsets[i]:offsets[i + 1]`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values. For hashes, sorting is much faster than `np.unique`."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def lengths_to_offsets(lengths) -> np.ndarray:
    """The offsets of rows with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """For each value of a ragged array, the row that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of `range(start, start + length)` for each pair, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_matching_indices(
    table: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The places in `wanted` and in the sorted `table` of every pair of equal values."""
    first = np.searchsorted(table, wanted)
    present = np.flatnonzero(table.take(first, mode="clip") == wanted)
    counts = np.searchsorted(table, wanted[present], "right") - first[present]
    return np.repeat(present, counts), concat_ranges(first[present], counts)


def iter_chunk_bounds(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of rows with at most `limit` values each; a larger row stands alone."""
    first = 0
    while first < len(offsets) - 1:
        last = max(
            int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1,
            first + 1,
        )
        yield first, last
        first = last


def ragged_to_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """A ragged array as an Arrow column of lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as an Arrow column of lists."""
    return ragged_to_list_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def list_array_to_ragged(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets of an Arrow column of lists. A null list is empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
