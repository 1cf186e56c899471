"""Batch-encode texts into token ids with a serialized tokenizer from the `tokenizers` library."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from ledgerflow.llm.arrays import lengths_to_offsets, from_binary, to_binary

ID_TYPE = np.dtype("<u4")
_BYTES_PER_STRING = 1 << 12
_MAX_CACHE_BYTES = 1 << 22


class BatchEncoder:
    """Batch encoder that produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    If no token can span a word boundary, texts are split at those boundaries and each distinct piece
    is tokenized once. The earliest pieces seen, which include the frequent ones, are cached for later
    calls. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = (
            _token_bytes(self._tokenizer)
            if _can_split_at_word_boundaries(self._tokenizer)
            else None
        )
        self._known_pieces = self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Null texts produce no tokens."""
        data, offsets = from_binary(texts)
        if self._token_bytes is None:
            return self._encode_strings(data, offsets)
        is_boundary = _word_boundary_mask(data)
        is_boundary[offsets] = True
        split_offsets = np.flatnonzero(is_boundary)
        pieces = to_binary(data, split_offsets).dictionary_encode()
        ids, piece_offsets = from_binary(
            self._ids_of(pieces.dictionary).take(pieces.indices), ID_TYPE
        )
        return ids, piece_offsets[np.searchsorted(split_offsets, offsets)]

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        indices = pc.index_in(pieces, self._known_pieces).fill_null(-1).to_numpy()
        is_new = indices < 0
        new_pieces = pieces.filter(is_new)
        ids = pa.concat_arrays([self._known_ids, self._encode_pieces(new_pieces)])
        indices = np.where(
            is_new, len(self._known_ids) + np.cumsum(is_new) - 1, indices
        )
        if self._known_pieces.nbytes < _MAX_CACHE_BYTES:
            self._known_pieces, self._known_ids = (
                pa.concat_arrays([self._known_pieces, new_pieces]),
                ids,
            )
        return ids.take(indices)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Tokenize pieces that meet at a word boundary as one string, then split the ids by byte length."""
        data, offsets = from_binary(pieces)
        is_break = ~_word_boundary_mask(data)[offsets] | (
            np.diff(offsets // _BYTES_PER_STRING, prepend=0) > 0
        )
        is_break[-1] = True
        ids, _ = self._encode_strings(data, offsets[is_break])
        return to_binary(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode_strings(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        encoded = []
        for start, end in pairwise(offsets.tolist()):
            string = data[start:end].tobytes().decode()
            (encoding,) = self._tokenizer.encode_batch_fast(
                [string], add_special_tokens=False
            )
            encoded.append(np.array(encoding.ids, ID_TYPE))
        return np.concatenate([np.empty(0, ID_TYPE), *encoded]), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's byte length, indexed by id. A byte-level vocabulary uses one character per byte."""
    sizes = {token_id: len(token) for token, token_id in tokenizer.get_vocab().items()}
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        sizes[token_id] = len(token.content.encode())
    return np.bincount(list(sizes), list(sizes.values())).astype(np.int64)


def _can_split_at_word_boundaries(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
        and not any(
            token.lstrip or token.rstrip or " " in token.content
            for token in added_tokens
        )
    )


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Mark the spaces that follow visible ASCII or U+00C0 to U+07FF, none of which is whitespace."""
    mask = np.zeros(len(data) + 1, bool)
    mask[1:] = (data > 0x20) & (data < 0x7F)
    mask[2:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    mask[:-1] &= data == 0x20
    return mask
