"""Tokenize with the ``tokenizers`` library, caching token ids so each distinct word is encoded only once."""

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from loadloom.llm.kernels.ragged import (
    Ragged,
    to_binary_array,
    lengths_to_offsets,
    to_ragged_bytes,
    batch_slices,
)

_BYTES_PER_CALL = 1 << 18
_PIECES_PER_STRING = 64
_MAX_CACHE_BYTES = 48 << 20
# In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1, E2 or E3.
_TWO_BYTE_LEAD = 0xC2
_THREE_BYTE_LEADS = (0xE1, 0xE3)


class CachingTokenizer:
    """A tokenizer wrapper that returns the same ids as encoding whole texts without adding special tokens.

    A byte-level tokenizer never merges a visible character with the whitespace after it, so texts can be split
    there and the ids of each piece cached. Other tokenizer types bypass the cache and encode whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(tokenizer_json))
        self._pieces = pa.array([], pa.large_binary())
        self._id_type = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        self._ids = Ragged(np.zeros(0, self._id_type), np.zeros(1, np.int64))

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids of each UTF-8 text."""
        if self._token_bytes is None:
            return self._ask_library(texts)
        split_mask = _safe_split_mask(texts.values)
        split_mask[texts.bounds] = True
        bounds = np.flatnonzero(split_mask)
        pieces = to_binary_array(Ragged(texts.values, bounds)).dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices.to_numpy())
        return Ragged(ids.values, ids.bounds[np.searchsorted(bounds, texts.bounds)])

    def _ids_of(self, distinct_pieces: pa.Array) -> Ragged:
        piece_indices = (
            pc.index_in(self._pieces, distinct_pieces).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_hits = np.flatnonzero(piece_indices >= 0)
        cache_indices[piece_indices[cache_hits]] = cache_hits
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._pieces) + np.arange(len(cache_misses))

        new_pieces = distinct_pieces.take(cache_misses)
        cached_ids = self._ids
        new_ids = self._encode_pieces(to_ragged_bytes(new_pieces))
        ids = Ragged(
            np.append(cached_ids.values, new_ids.values),
            np.append(cached_ids.bounds, cached_ids.bounds[-1] + new_ids.bounds[1:]),
        )
        if self._pieces.nbytes < _MAX_CACHE_BYTES:
            self._pieces, self._ids = pa.concat_arrays([self._pieces, new_pieces]), ids
            # Release the old cache buffer: later allocations cannot reuse it, and Arrow's pool would retain it.
            pa.default_memory_pool().release_unused()
        return ids.take(cache_indices)

    def _encode_pieces(self, pieces: Ragged) -> Ragged:
        """Encode pieces, concatenating those that meet at a safe split point to reduce per-call overhead.

        The resulting ids are split back into pieces by token byte length.
        """
        is_string_boundary = ~_safe_split_mask(pieces.values)[pieces.bounds]
        is_string_boundary[::_PIECES_PER_STRING] = True
        ids = self._ask_library(
            Ragged(pieces.values, pieces.bounds[is_string_boundary])
        ).values
        return Ragged(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), pieces.bounds),
        )

    def _ask_library(self, texts: Ragged) -> Ragged:
        ids, lengths = [np.zeros(0, self._id_type)], []
        for batch in batch_slices(texts.lengths, _BYTES_PER_CALL):
            strings = (
                to_binary_array(texts.part(batch)).cast(pa.large_string()).to_pylist()
            )
            batch_ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(batch_ids), self._id_type))
            lengths.extend(map(len, batch_ids))
        return Ragged(
            np.concatenate(ids), lengths_to_offsets(np.array(lengths, np.int64))
        )


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Mark the offsets in ``0..len(data)`` where a space or newline follows a character known to be visible."""
    is_visible = data > 0x20
    is_visible[1:] &= data[:-1] != _TWO_BYTE_LEAD
    is_visible[2:] &= (data[:-2] < _THREE_BYTE_LEADS[0]) | (
        data[:-2] > _THREE_BYTE_LEADS[1]
    )
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = is_visible[:-1] & (
        (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    )
    return split_mask


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return the byte length of each token by id, or None unless this is a plain byte-level BPE tokenizer."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and model.get("type") == "BPE"
    )
    is_context_dependent = (
        config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        or any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in added_tokens
        )
    )
    if (
        not is_byte_level
        or is_context_dependent
        or sum(len(token) == 1 for token in model["vocab"]) < 256
    ):
        return None
    byte_lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    return np.array(
        [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
    )
