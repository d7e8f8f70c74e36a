"""Row-wise SentencePiece encoding and decoding for DataFrames, with no shuffle."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprec.llm import batches
from shoprec.llm.expressions import sanitize_text, with_struct_fields
from shoprec.llm.piece_model import PieceModel
from shoprec.llm.piece_viterbi import Encoder

DEFAULT_MODEL = "piece_bpe_32k.model"
# Words are deduplicated per slice, so larger slices re-encode fewer of them.
SLICE_BYTES = 2**21
ID_BATCH_SIZE = 2**18


def load_model(path: str | None = None) -> PieceModel:
    """Load a model file, by default from TOKENIZER_DIR. The file is only needed on the driver."""
    return _parse_model(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
    )


def encode_texts(
    documents: DataFrame, model: PieceModel, text: str = "text"
) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `round_trip` (whether the ids decode to the original text).

    Texts are encoded in full without BOS or EOS tokens, and duplicate rows are preserved. Null is
    treated as an empty string, which produces no ids. The round trip fails only where the format is
    lossy: U+2581 decodes to a space, and a model without byte fallback cannot represent
    out-of-vocabulary characters.
    """

    @F.arrow_udf("token_ids array<int>, n_tokens bigint, round_trip boolean")
    def encode(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(model)

        def encode_and_check(texts: pa.Array) -> pa.Array:
            ids = encoder.encode(texts)
            fields = {
                "token_ids": ids,
                "n_tokens": pc.list_value_length(ids).cast(pa.int64()),
                "round_trip": pc.equal(_decode(ids, model), texts.cast(pa.binary())),
            }
            return pa.record_batch(fields).to_struct_array()

        for texts in text_batches:
            for chunk in batches.slice_texts(texts, SLICE_BYTES):
                yield encode_and_check(texts[chunk])
                # Arrow's pool retains freed memory, so release it for NumPy to use.
                pa.default_memory_pool().release_unused()

    return with_struct_fields(
        documents, encode(sanitize_text(text)), "token_ids", "n_tokens", "round_trip"
    )


def decode_ids(
    df: DataFrame, model: PieceModel, ids: str = "token_ids", output: str = "text"
) -> DataFrame:
    """Decode each list of token ids into the `output` column. A null list yields null.

    Control ids decode to an empty string. Null and out-of-range ids are treated as the unknown
    piece, and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        chunks = batches.slice_by_size(
            pc.list_value_length(id_lists).to_numpy(), ID_BATCH_SIZE
        )
        return pa.concat_arrays([_decode(id_lists[chunk], model) for chunk in chunks])

    decoded_text = F.make_valid_utf8(decode(F.coalesce(ids, F.array())).cast("string"))
    return df.withColumn(output, F.when(F.isnotnull(ids), decoded_text))


@lru_cache(maxsize=2)
def _parse_model(content: bytes) -> PieceModel:
    return PieceModel.parse(content)


def _decode(id_lists: pa.ListArray, model: PieceModel) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown_id)
    text_bytes, piece_offsets = batches.from_binaries(
        model.surfaces.take(ids), np.uint8
    )
    offsets = piece_offsets[batches.offsets(pc.list_value_length(id_lists).to_numpy())]
    if model.dummy_prefix:
        starts = offsets[:-1][np.diff(offsets) > 0]
        first_piece = ids[np.searchsorted(piece_offsets, starts, "right") - 1]
        prefix_idx = starts[model.starts_word[first_piece]]
        text_bytes = np.delete(text_bytes, prefix_idx)
        offsets = offsets - np.searchsorted(prefix_idx, offsets)
    return batches.to_binaries(text_bytes, offsets)
