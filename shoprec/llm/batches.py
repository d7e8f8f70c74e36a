"""Vectorized helpers for processing batches of texts within a task as flat NumPy arrays.

Kernels receive whole texts, one size-bounded slice of a batch at a time. Memory usage therefore
scales with the slice size or the longest text, whichever is greater, not with the partition size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from shoprec.llm.expressions import sanitize_text

SLICE_BYTES = 2**19
# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
ROW_BYTES = 64


def map_text_batches(
    kernel: Callable[[pa.Array], pa.Array],
    text_col: str | Column,
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `kernel` to slices of a text column as an Arrow UDF. Nulls become empty strings."""

    @F.arrow_udf(return_type)
    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[chunk]) for chunk in slice_texts(texts, slice_bytes)]
        )

    return apply_kernel(sanitize_text(text_col))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most `limit`. Oversized items get their own."""
    bounds, start = offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split an array of non-null texts into slices of about `limit` bytes."""
    return slice_by_size(pc.binary_length(texts).to_numpy() + ROW_BYTES, limit)


def rebatch_by_text_size(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch a task's rows so that each batch has about `limit` bytes in its `text` column."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        *full_chunks, remainder = slice_texts(batch["text"], limit)
        yield from (batch[chunk] for chunk in full_chunks)
        pending = [batch[remainder]]
    yield from pending


def offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end of the last."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=bounds[1:])
    return bounds


def segment_sums(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each consecutive segment of an integer array. Segments may be empty."""
    return np.diff(offsets(counts)[offsets(lengths)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    bounds = offsets(lengths)
    indices = np.repeat(starts - bounds[:-1], lengths)
    indices += np.arange(bounds[-1])
    return indices


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the `offsets` of the runs over which every column is constant."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    values = np.sort(values)
    bounds = run_offsets(values)
    return values[bounds[:-1]], np.diff(bounds)


def to_code_points(
    texts: pa.Array, before: str = "", after: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    """Return flat code points and text offsets, with each text wrapped in `before` and `after`."""
    padded = [before + text + after for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    return code_points, offsets([len(text) for text in padded])


def from_code_points(code_points: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Decode code points and offsets into a string array. Inverse of `to_code_points`."""
    joined = code_points.astype(np.uint32, copy=False).tobytes().decode("utf-32-le")
    return pa.array(
        [joined[start:end] for start, end in pairwise(bounds.tolist())], pa.string()
    )


def map_characters(
    code_points: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map each character through `func`, calling it only once per distinct character."""
    is_present = np.zeros(int(code_points.max(initial=0)) + 1, bool)
    is_present[code_points] = True
    lookup = np.zeros(len(is_present), dtype)
    lookup[is_present] = [
        func(chr(code)) for code in np.flatnonzero(is_present).tolist()
    ]
    return lookup[code_points]


def letter_or_space(character: str) -> int:
    """Lowercase a letter and map anything else to a space. For use with `map_characters`."""
    return ord(character.lower()[0] if character.isalpha() else " ")


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace. Return all words and the count per text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_word), segment_sums(
        is_word, pc.list_value_length(word_lists).to_numpy()
    )


def bit_counts(rows: np.ndarray) -> np.ndarray:
    """Count the rows of a byte matrix in which each bit is set, least significant bit first."""
    counts = np.zeros(8 * rows.shape[1], np.int64)
    # Up to 255 rows cannot overflow a byte, so eight counters are summed as one 64-bit integer.
    for start in range(0, len(rows), 255):
        bits = np.unpackbits(rows[start : start + 255], bitorder="little")
        counts += (
            bits.view(np.uint64).reshape(-1, rows.shape[1]).sum(axis=0).view(np.uint8)
        )
    return counts


def to_binaries(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each segment into one binary value, which Spark transfers much faster than a list."""
    byte_bounds = (np.asarray(bounds) * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_bounds),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def from_binaries(
    array: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack `to_binaries` output into values and offsets. Also reads the bytes of strings."""
    array = array.cast(pa.large_binary())
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    _, bounds, data = array.buffers()
    bounds = np.frombuffer(bounds, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize
