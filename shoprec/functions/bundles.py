"""Lossless compression of the vectors sent to one block, so they are shuffled as a single row.

Spark's built-in compression is ineffective on floating-point values. Their high-order bytes are
similar, though, so values are split into byte planes, one per byte position, and each plane is
compressed separately.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoprec.functions.matrices import list_parent_indices, to_list_array, to_matrix

CODEC = "zstd"


def bundle_schema(key_type: str) -> str:
    """Return the DDL schema of a bundle. `width` is the vector dimension."""
    return f"block int, keys array<{key_type}>, width int, planes array<binary>"


def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each batch of (key, readers, vector) rows, yield one bundle per block in `readers`."""
    for batch in batches:
        block_ids = pc.list_flatten(batch["readers"]).to_numpy()
        row_indices = list_parent_indices(batch["readers"])
        vectors = to_matrix(batch["vector"])
        order = np.argsort(block_ids, kind="stable")
        blocks, starts = np.unique(block_ids[order], return_index=True)
        for block, block_rows in zip(blocks, np.split(row_indices[order], starts[1:])):
            planes = vectors[block_rows].view(np.uint8).reshape(-1, vectors.itemsize).T
            yield pa.record_batch(
                {
                    "block": pa.array([block], pa.int32()),
                    "keys": to_list_array(
                        batch["key"].take(block_rows), [len(block_rows)]
                    ),
                    "width": pa.array([vectors.shape[1]], pa.int32()),
                    "planes": [
                        [pa.compress(p.tobytes(), CODEC, asbytes=True) for p in planes]
                    ],
                }
            )


def unpack_bundles(bundles: pa.Table) -> tuple[pa.ChunkedArray, np.ndarray]:
    """Decompress one or more bundles into their keys and a matrix with one vector per row."""
    keys = pc.list_flatten(bundles["keys"])
    widths = pc.unique(bundles["width"]).to_pylist()
    if len(widths) != 1:
        raise ValueError("vectors must be non-null and of one length")
    n_planes = len(bundles["planes"][0])
    value_bytes = np.empty((len(keys) * widths[0], n_planes), np.uint8)
    ends = pc.list_value_length(bundles["keys"]).to_numpy().cumsum() * widths[0]
    for chunk, planes in zip(np.split(value_bytes, ends[:-1]), bundles["planes"]):
        for target, plane in zip(chunk.T, planes, strict=True):
            target[:] = np.frombuffer(
                pa.decompress(plane.as_buffer(), len(chunk), CODEC), np.uint8
            )
    return keys, value_bytes.view(f"f{n_planes}").reshape(len(keys), widths[0])
