"""Conversions between Arrow columns of vectors and NumPy matrices, without per-row Python objects.

A vector is either a list of numbers or packed binary holding its float32 values. Spark shuffles and
stores a packed vector as a single value, which is many times faster than handling a list.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

FLOAT_BYTES = 4


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack list or packed vectors as matrix rows. They must be non-null and of equal length."""
    if len(vectors) == 0:
        return np.empty((0, 0), np.float32)
    is_list = pa.types.is_nested(vectors.type)
    lengths = pc.unique(
        (pc.list_value_length if is_list else pc.binary_length)(vectors)
    )
    if vectors.null_count or len(lengths) > 1:
        raise ValueError("vectors must be non-null and of one length")
    if is_list:
        return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)
    byte_width = lengths[0].as_py()
    packed = vectors.cast(pa.binary(byte_width))
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.combine_chunks()
    data = packed.buffers()[1].slice(
        packed.offset * byte_width, len(packed) * byte_width
    )
    return np.frombuffer(data, np.float32).reshape(len(packed), -1)


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the index of the parent list for each flattened value."""
    return np.repeat(
        np.arange(len(lists)), pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def distinct_values_by_group(group_ids: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Return the sorted, distinct 32-bit `values` for each group id, counting from 0."""
    pairs = np.sort(group_ids.astype(np.int64) << 32 | values)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return to_list_array(pairs.astype(np.int32), np.bincount(pairs >> 32))


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def pack(matrix: np.ndarray) -> pa.BinaryArray:
    """Pack each matrix row into a binary vector of float32 values."""
    values = np.ascontiguousarray(matrix, np.float32)
    row_type = pa.binary(FLOAT_BYTES * values.shape[1])
    buffers = [None, pa.py_buffer(values)]
    return pa.Array.from_buffers(row_type, len(values), buffers).cast(pa.binary())


def pack_vector(vector: str | Column) -> Column:
    """Convert a column of non-null arrays to packed vectors."""

    @F.arrow_udf("binary")
    def pack_lists(vectors: pa.Array) -> pa.Array:
        return pack(to_matrix(vectors))

    return pack_lists(vector)


def unpack_vector(vector: str | Column) -> Column:
    """Convert a column of non-null packed vectors to float arrays."""

    @F.arrow_udf("array<float>")
    def unpack(vectors: pa.Array) -> pa.Array:
        return from_matrix(to_matrix(vectors))

    return unpack(vector)
