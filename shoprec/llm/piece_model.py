"""Parse a SentencePiece model file into NumPy arrays for vectorized lookups."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

SPACE_MARKER = "\u2581"
HASH_MULTIPLIER = 0x9E3779B97F4A7C15
PREFILTER_BITS = 20
UNKNOWN_PENALTY = 10.0
UNKNOWN_TEXT = " \u2047 "

# Field numbers and enum values from the SentencePiece protobuf schema.
MODEL_PIECE, MODEL_TRAINER, MODEL_NORMALIZER = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_TYPE = 1, 2, 3
TRAINER_MODEL_TYPE, TRAINER_SPACE_AS_SUFFIX = 3, 24
NORMALIZER_RULES, NORMALIZER_DUMMY_PREFIX, NORMALIZER_TRIMS_SPACES = 2, 3, 4
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BPE = 1, 2


@dataclass(frozen=True)
class Derivations:
    """The BPE merge sequence of each piece, with one row per piece and one column per merge step.

    `priority` is the score of the merge at that step, or -inf when no merges remain. `first` and
    `last` are the ids of the leftmost and rightmost symbols before the step. `own_priority` is the
    score of the piece itself.
    """

    own_priority: np.ndarray
    priority: np.ndarray
    first: np.ndarray
    last: np.ndarray


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary indexed by piece hash.

    `keys` holds the sorted hashes of the normal pieces and `key_ids` their ids. `sieve` is a bitmap
    prefilter on the top bits of the keys, and `inner_pairs` is the same for character bigrams that
    occur within a piece. `surfaces` holds the bytes that each id decodes to.
    """

    keys: np.ndarray
    key_ids: np.ndarray
    sieve: np.ndarray
    inner_pairs: np.ndarray
    hashes: np.ndarray
    lengths: np.ndarray
    scores: np.ndarray
    surfaces: pa.Array
    starts_word: np.ndarray
    unknown_id: int
    byte_ids: np.ndarray | None
    dummy_prefix: bool
    derivations: Derivations | None

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a unigram or BPE model. Models that normalize text are lossy and are rejected."""
        fields = list(_iter_protobuf_fields(content))
        trainer, normalizer = (
            dict(
                _iter_protobuf_fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (MODEL_TRAINER, MODEL_NORMALIZER)
        )
        entries = [
            dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number == MODEL_PIECE
        ]
        pieces = [entry[PIECE_TEXT].decode() for entry in entries]
        scores = [
            struct.unpack("<f", entry.get(PIECE_SCORE, bytes(4)))[0]
            for entry in entries
        ]
        types = [entry.get(PIECE_TYPE, NORMAL) for entry in entries]
        _require_supported(trainer, normalizer, set(types))

        piece_to_id = {piece: i for i, piece in enumerate(pieces) if types[i] == NORMAL}
        unknown_id = types.index(UNKNOWN)
        derivations = None
        scores[unknown_id] = (
            min(scores[i] for i in piece_to_id.values()) - UNKNOWN_PENALTY
        )
        if trainer.get(TRAINER_MODEL_TYPE) == BPE:
            derivations, is_reachable = _derive_merges(piece_to_id, scores, unknown_id)
            scores = np.where(is_reachable, 0.0, -np.inf)
        hashes = np.array([text_hash(piece) for piece in pieces], np.uint64)
        key_ids = np.array(
            sorted(piece_to_id.values(), key=hashes.__getitem__), np.int32
        )
        bigrams = {
            left + right for piece in piece_to_id for left, right in pairwise(piece)
        }
        byte_ids = [i for i in np.argsort(pieces) if types[i] == BYTE]
        return cls(
            keys=hashes[key_ids],
            key_ids=key_ids,
            sieve=_sieve(hashes[key_ids]),
            inner_pairs=_sieve(
                np.array([text_hash(bigram) for bigram in bigrams], np.uint64)
            ),
            hashes=hashes,
            lengths=np.array(
                [len(piece) if piece in piece_to_id else 1 for piece in pieces]
            ),
            scores=np.array(scores),
            surfaces=pa.array(map(_surface_bytes, pieces, types), pa.binary()),
            starts_word=np.array([piece.startswith(SPACE_MARKER) for piece in pieces]),
            unknown_id=unknown_id,
            byte_ids=np.array(byte_ids, np.int32) if byte_ids else None,
            dummy_prefix=bool(normalizer.get(NORMALIZER_DUMMY_PREFIX, True)),
            derivations=derivations,
        )

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the piece id for each hash, returning -1 where there is no match."""
        ids = np.full(hashes.size, -1, np.int32)
        flat_hashes = hashes.ravel()
        candidates = np.flatnonzero(self.sieve.take(prefilter_index(flat_hashes)))
        pos = np.searchsorted(self.keys, flat_hashes[candidates]).clip(
            max=len(self.keys) - 1
        )
        ids[candidates] = np.where(
            self.keys[pos] == flat_hashes[candidates], self.key_ids[pos], -1
        )
        return ids.reshape(hashes.shape)


def text_hash(text: str) -> int:
    """Compute a 64-bit polynomial hash, adding each character before multiplying."""
    value = 0
    for character in text:
        value = (value + ord(character) + 1) * HASH_MULTIPLIER % 2**64
    return value


def prefilter_index(hashes: np.ndarray) -> np.ndarray:
    """Return each hash's index in a prefilter bitmap, given by its top `PREFILTER_BITS` bits."""
    return (hashes >> (64 - PREFILTER_BITS)).view(np.int64)


def _sieve(hashes: np.ndarray) -> np.ndarray:
    return np.bincount(prefilter_index(hashes), minlength=2**PREFILTER_BITS) > 0


def _require_supported(trainer: dict, normalizer: dict, types: set[int]) -> None:
    if normalizer.get(NORMALIZER_RULES) or normalizer.get(
        NORMALIZER_TRIMS_SPACES, True
    ):
        raise ValueError("models that normalize text or trim spaces are not supported")
    if trainer.get(TRAINER_MODEL_TYPE, UNIGRAM) not in (UNIGRAM, BPE):
        raise ValueError("only unigram and BPE models are supported")
    if trainer.get(TRAINER_SPACE_AS_SUFFIX) or types - {NORMAL, UNKNOWN, CONTROL, BYTE}:
        raise ValueError(
            "trailing space marks, user-defined and unused pieces are not supported"
        )


def _surface_bytes(piece: str, kind: int) -> bytes:
    if kind == BYTE:
        return bytes([int(piece[1:-1], 16)])
    return (
        {UNKNOWN: UNKNOWN_TEXT, CONTROL: ""}
        .get(kind, piece.replace(SPACE_MARKER, " "))
        .encode()
    )


def _derive_merges(
    piece_to_id: dict[str, int], scores: list[float], unknown_id: int
) -> tuple[Derivations, np.ndarray]:
    """Run BPE on each piece's characters, merging the best pair first and the leftmost on ties.

    Returns the merge sequences and a mask of the pieces that are reachable by merging.
    """
    shape = len(scores), max(map(len, piece_to_id))
    priority = np.full(shape, -np.inf, np.float32)
    first = np.full(shape, unknown_id, np.int32)
    last = np.full(shape, unknown_id, np.int32)
    is_reachable = np.arange(len(scores)) == unknown_id
    piece_to_score = {piece: scores[i] for piece, i in piece_to_id.items()}
    for piece, i in piece_to_id.items():
        symbols = list(piece)
        for step in range(len(piece)):
            first[i, step] = piece_to_id.get(symbols[0], unknown_id)
            last[i, step] = piece_to_id.get(symbols[-1], unknown_id)
            merge_scores = [
                piece_to_score.get(left + right, -np.inf)
                for left, right in pairwise(symbols)
            ]
            priority[i, step] = best_score = max(merge_scores, default=-np.inf)
            if best_score == -np.inf:
                break
            pos = merge_scores.index(best_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        is_reachable[i] = len(symbols) == 1
    return (
        Derivations(np.array(scores, np.float32), priority, first, last),
        is_reachable,
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) for each field of a serialized protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += size
            yield field_number, message[offset - size : offset]
