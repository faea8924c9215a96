"""Split texts at positions where the standard byte-level pre-tokenizer always starts a new word.

Finding these boundaries takes a few vectorised operations. Most of the resulting segments are
duplicates, and the slower regex split only has to process each distinct segment once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def cut(texts: pa.Array) -> pa.ListArray:
    """Split each text into segments without copying its bytes. ``texts`` must not contain nulls.

    The pre-tokenizer always splits before a space that is preceded or followed by a visible
    character in the same text, and between a letter and a following full stop or comma.
    """
    texts = texts.cast(pa.string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    text_starts = offsets - offsets[0]

    is_start = np.zeros(len(data) + 1, bool)
    is_start[text_starts] = True
    is_visible = (data > ord(" ")) & (data <= ord("~"))
    has_visible_neighbour = is_visible[:-2] | (is_visible[2:] & ~is_start[2:-1])
    is_start[1:-2] |= (data[1:-1] == ord(" ")) & has_visible_neighbour
    before_punct = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_start[before_punct + 1] |= (data[before_punct] >= ord("a")) & (
        data[before_punct] <= ord("z")
    )

    starts = np.flatnonzero(is_start).astype(np.int32)
    segments = pa.StringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(np.searchsorted(starts, text_starts), segments)


def whole(texts: pa.Array) -> pa.ListArray:
    """Return each text as a single segment, for pre-tokenizers with unknown split rules."""
    return pa.ListArray.from_arrays(np.arange(len(texts) + 1), texts.cast(pa.string()))
