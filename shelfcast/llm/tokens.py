"""Tokenization with a public byte-level BPE tokenizer, cached so each distinct word is encoded only once."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shelfcast.llm.strings import SPACE, StringBuffer, lengths_to_offsets

_REMEMBERED_BYTES = 4 << 20
_WORDS_PER_CALL = 500

_UNPRINTABLE = [
    code for code in range(256) if code == SPACE or not chr(code).isprintable()
]
BYTE_TO_UNICODE = "".join(
    chr(256 + _UNPRINTABLE.index(code) if code in _UNPRINTABLE else code)
    for code in range(256)
)
"""The standard byte-level alphabet: printable bytes map to themselves, and the rest to code points from U+0100."""
_UNICODE_TO_BYTE = {ord(char): code for code, char in enumerate(BYTE_TO_UNICODE)}


def bytes_to_unicode(data: bytes) -> str:
    """Convert bytes to a string in the byte-level alphabet."""
    return data.decode("latin-1").translate(BYTE_TO_UNICODE)


def from_letters(letters: str) -> bytes:
    """Convert a string in the byte-level alphabet back to bytes; the inverse of ``bytes_to_unicode``."""
    return letters.translate(_UNICODE_TO_BYTE).encode("latin-1")


def resolve_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise FileNotFoundError(
            f"pass the path of {name}, or set TOKENIZER_DIR to its folder"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pretokenize(texts: StringBuffer) -> StringBuffer:
    """Split texts where the byte-level pre-tokenizer always splits: before whitespace adjacent to visible ASCII."""
    data = texts.data
    is_visible = (data > SPACE) & (data < 0x7F)
    is_space = data == SPACE
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (is_space[1:] | (data[1:] == ord("\n")))
    is_boundary[:-2] |= is_space[:-1] & is_visible[1:]
    is_boundary[texts.offsets] = True
    return StringBuffer(data, np.flatnonzero(is_boundary))


def _supports_wordwise_encoding(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or not all("!" <= char <= "~" for char in token["content"])
            for token in definition["added_tokens"]
        )
    )


class WordCache:
    """A bounded LFU cache of token ids by word. ``encode_fn`` returns a list of ids for each uncached word."""

    def __init__(self, encode_fn: Callable[[pa.Array], pa.Array]):
        self._encode_new = encode_fn
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))
        self._uses = np.zeros(0, np.int64)

    def _places(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of these distinct words, encoding and inserting any cache misses."""
        match_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        self._words, self._ids, self._uses = (
            pa.concat_arrays([self._words, misses]),
            pa.concat_arrays([self._ids, self._encode_new(misses)]),
            np.append(
                self._uses + (match_indices >= 0), np.ones(len(misses), np.int64)
            ),
        )
        return cache_indices

    def _forget_rare_words(self) -> None:
        lengths = StringBuffer.of(self._words).lengths
        if lengths.sum() > 2 * _REMEMBERED_BYTES:
            order = np.argsort(-self._uses)
            retained = order[np.cumsum(lengths[order]) <= _REMEMBERED_BYTES]
            self._words, self._ids, self._uses = (
                self._words.take(retained),
                self._ids.take(retained),
                self._uses[retained],
            )

    def encode(
        self, words: StringBuffer, byte_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token offset at each of ``byte_offsets`` (word boundaries)."""
        self._forget_rare_words()
        distinct_words, word_ids = words.distinct()
        cache_indices = self._places(distinct_words.to_arrow())
        ids = self._ids.take(cache_indices).take(word_ids)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(words.offsets, byte_offsets)],
        )


class WordwiseEncoder:
    """Encodes texts word by word with a bounded cache, producing the same ids as tokenizing them whole.

    With ``plain_specials``, special token strings are treated as plain text.
    """

    def __init__(self, definition: str, *, plain_specials: bool = False):
        if not _supports_wordwise_encoding(json.loads(definition)):
            raise ValueError(
                "a byte-level BPE tokenizer without a normalizer or a prefix space is needed"
            )
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = plain_specials
        id_to_bytes = {
            token_id: from_letters(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        self.tokens = StringBuffer.of(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
        )
        self._memory = WordCache(self._encode_new)

    def _encode_new(self, words: pa.Array) -> pa.Array:
        strings = words.cast(pa.large_string()).to_pylist()
        batches = (
            [strings[start : start + _WORDS_PER_CALL]]
            for start in range(0, len(strings), _WORDS_PER_CALL)
        )
        encode = self._tokenizer.encode_batch_fast
        encoded = (
            encode(batch, is_pretokenized=True, add_special_tokens=False)[0].ids
            for batch in batches
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        word_starts = np.searchsorted(
            lengths_to_offsets(self.tokens.lengths[ids]), StringBuffer.of(words).offsets
        )
        return pa.LargeListArray.from_arrays(word_starts, ids)

    def encode(self, texts: StringBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        return self._memory.encode(pretokenize(texts), texts.offsets)


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> WordwiseEncoder:
    """Return the per-process encoder, so tasks on the same worker share its word cache."""
    return WordwiseEncoder(definition)
