"""Serialize SentencePiece models directly as protocol buffers, without training.

Field numbers follow the library's published ``sentencepiece_model.proto``.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable

_BPE_MODEL_TYPE = 2
_UNKNOWN_PIECE_TYPE = 2

# SentencePiece requires an unknown piece. This character does not occur in any byte-level alphabet.
_UNKNOWN_PIECE = "\N{DOUBLE QUESTION MARK}"


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _encode_message(fields: Iterable[tuple[int, int | float | str | bytes]]) -> bytes:
    parts = []
    for field_number, value in fields:
        if isinstance(value, int):
            parts += [_encode_varint(field_number << 3), _encode_varint(value)]
        elif isinstance(value, float):
            parts += [_encode_varint(field_number << 3 | 5), struct.pack("<f", value)]
        else:
            payload = value.encode() if isinstance(value, str) else value
            parts += [
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(payload)),
                payload,
            ]
    return b"".join(parts)


def _encode_normalizer_spec(**settings: bool | str) -> tuple[int, bytes]:
    field_numbers = {
        "name": 1,
        "add_dummy_prefix": 3,
        "remove_extra_whitespaces": 4,
        "escape_whitespaces": 5,
    }
    return 3, _encode_message(
        (field_numbers[name], value) for name, value in settings.items()
    )


def build_bpe_model(scored_pieces: Iterable[tuple[str, float]]) -> bytes:
    """Serialize a BPE model with no normalization. Piece ids follow input order; higher scores merge first."""
    pieces = [
        _encode_message([(1, piece), (2, float(score))])
        for piece, score in scored_pieces
    ]
    pieces.append(_encode_message([(1, _UNKNOWN_PIECE), (3, _UNKNOWN_PIECE_TYPE)]))
    normalizer = _encode_normalizer_spec(
        name="identity",
        add_dummy_prefix=False,
        remove_extra_whitespaces=False,
        escape_whitespaces=False,
    )
    return _encode_message(
        [
            *((1, piece) for piece in pieces),
            (2, _encode_message([(3, _BPE_MODEL_TYPE)])),
            normalizer,
        ]
    )


def disable_dummy_prefix(model: bytes) -> bytes:
    """Return a copy of the model that adds no leading space. An appended protobuf field overrides the earlier one."""
    return model + _encode_message([_encode_normalizer_spec(add_dummy_prefix=False)])
