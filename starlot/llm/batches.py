"""Utilities for processing Arrow batches within a task using bounded memory."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_by_bytes(values: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Slice a string or binary array evenly, exceeding ``max_bytes`` by at most one value each."""
    if not len(values):
        return
    byte_offsets = offsets(pc.binary_length(values).fill_null(0).to_numpy())
    num_slices = byte_offsets[-1] // max_bytes + 1
    starts = np.searchsorted(
        byte_offsets[:-1], np.arange(num_slices) * (byte_offsets[-1] / num_slices)
    )
    yield from (
        slice(*bounds) for bounds in pairwise(sorted({*starts.tolist(), len(values)}))
    )


def each(values: pa.Array) -> Iterator:
    """Lazily convert Arrow values to Python objects."""
    return (value.as_py() for value in values)


def offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lists(
    values: pa.Array | np.ndarray, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)
