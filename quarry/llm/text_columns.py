"""Arrow text columns as flat byte arrays, so that tasks handle whole batches with NumPy.

A task never holds more than one Arrow batch plus the working arrays of one slice of it;
a single text longer than a slice is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20

# The ASCII white space characters: tab, line feed, vertical tab, form feed, return, space.
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True

# Last bytes of the UTF-8 forms of all other Unicode white space.
_WIDE_WHITE_END = np.zeros(256, bool)
_WIDE_WHITE_END[[*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = True


def utf8_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array, with the offset of each (nulls: empty)."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, starts, data = column.buffers()
    offsets = np.frombuffer(starts, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of rows of about ``max_bytes`` of text, with their bytes and offsets."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, offsets = utf8_column(batch.column(batch.schema.get_field_index(column)))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield (batch.slice(first, last - first), data[offsets[first]:offsets[last]],
                   offsets[first:last + 1] - offsets[first])
            first = last
    # Workers are reused; what this task no longer needs goes back to the system.
    pa.default_memory_pool().release_unused()


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The stretches ``data[bounds[i]:bounds[i + 1]]`` as an Arrow array, without copying them."""
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1,
                                 [None, pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
                                  pa.py_buffer(np.ascontiguousarray(data))])


def spaced_cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Marks of the bytes that begin a piece: one word with the white space before it.

    A cut stands only where ASCII white space follows a character that is not white space
    in Unicode's sense, and at each text's start, so tokenizers that split on white space
    give the same tokens for the pieces as for the whole text.
    """
    white = WHITE[data]
    cut = np.empty(len(data), bool)
    if not len(data):
        return cut
    cut[0] = True
    np.greater(white[1:], white[:-1], out=cut[1:])
    if data.max() >= 0x80:
        at = np.flatnonzero(cut)
        doubtful = at[(at >= 2) & _WIDE_WHITE_END[data[at - 1]]]
        # Letters U+00C0 to U+07FF have a first byte from 0xC3 on and are never white space.
        doubtful = doubtful[(data[doubtful - 2] < 0xC3) | (data[doubtful - 2] > 0xDF)]
        cut[doubtful] = False
    cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return cut


def distinct(pieces: pa.Array) -> tuple[np.ndarray, list[bytes]]:
    """A code for each piece, and the piece of each code."""
    coded = pieces.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False), coded.dictionary.to_pylist()


def repeat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``starts[i] .. starts[i] + lengths[i] - 1`` for each i, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)
