"""Tests that vector bundling is lossless and reduces size. All vectors are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from shoprec.functions.bundles import bundle, unpack_bundles
from shoprec.functions.matrices import from_matrix, pack


def build_bundle_table(keys, target_blocks, vectors, batch_rows=10_000):
    table = pa.table({"key": keys, "readers": target_blocks, "vector": vectors})
    return pa.Table.from_batches(list(bundle(table.to_batches(batch_rows))))


@pytest.mark.parametrize(
    "encode, dtype", [(pack, "f4"), (from_matrix, "f4"), (from_matrix, "f8")]
)
def test_vectors_are_routed_losslessly_to_their_target_blocks(encode, dtype):
    vectors = np.random.default_rng(0).normal(size=(5, 3)).astype(dtype)
    vectors[0] = np.nan, -0.0, np.inf
    bundles = build_bundle_table(
        list("abcde"), [[7, 0], [7], [], [], [0]], encode(vectors), batch_rows=2
    )
    for block_id, expected_keys, row_indices in [(0, "ae", [0, 4]), (7, "ab", [0, 1])]:
        keys, unpacked = unpack_bundles(
            bundles.filter(bundles["block"].to_numpy() == block_id)
        )
        assert keys.to_pylist() == list(expected_keys)
        assert (unpacked.shape, unpacked.tobytes()) == (
            (2, 3),
            vectors[row_indices].tobytes(),
        )


def test_bundle_including_keys_is_smaller_than_raw_vectors():
    vectors = np.random.default_rng(0).uniform(0.1, 0.4, (1000, 50)).astype(np.float32)
    assert (
        build_bundle_table(range(1000), [[0]] * 1000, pack(vectors)).nbytes
        < 0.85 * vectors.nbytes
    )


def test_rejects_mismatched_vector_lengths():
    with pytest.raises(ValueError, match="one length"):
        unpack_bundles(
            build_bundle_table([1, 2], [[0], [0]], [[1.0], [1.0, 2.0]], batch_rows=1)
        )
