"""Split texts into words without allocating a Python object per word."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from loadloom.llm.kernels.ragged import Ragged, to_binary_array, lengths_to_offsets

_LETTERS_AND_DIGITS = (string.ascii_letters + string.digits).encode()
# Lookup tables that map each byte value to whether it is part of a word.
_NON_SPACE_TABLE = bytes(byte not in string.whitespace.encode() for byte in range(256))
_ALPHANUMERIC_TABLE = bytes(
    byte > 0x7F or byte in _LETTERS_AND_DIGITS for byte in range(256)
)


class Words(NamedTuple):
    """Word spans in a byte buffer. Word ``i`` is ``data[starts[i]:ends[i]]``; ``bounds`` holds per-text word offsets."""

    data: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def numbered(self) -> tuple[Ragged, pa.Array]:
        """Dictionary-encode the words and return each text's word ids along with the vocabulary they index."""
        encoded = to_binary_array(
            Ragged(self.data[self.inside], lengths_to_offsets(self.ends - self.starts))
        ).dictionary_encode()
        return Ragged(encoded.indices.to_numpy(), self.bounds), encoded.dictionary


def split_on_whitespace(texts: Ragged) -> Words:
    """Split texts on ASCII whitespace without normalizing the words."""
    return _split_words(texts.values.tobytes(), texts.bounds, _NON_SPACE_TABLE)


def split_normalized_words(texts: Ragged) -> Words:
    """Split texts into runs of ASCII letters, digits and non-ASCII characters, lowercasing only A to Z."""
    return _split_words(
        texts.values.tobytes().lower(), texts.bounds, _ALPHANUMERIC_TABLE
    )


def _split_words(data: bytes, bounds: np.ndarray, word_byte_table: bytes) -> Words:
    in_word = np.frombuffer(data.translate(word_byte_table), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(in_word[:-1], in_word[1:], out=continues_word[1:-1])
    continues_word[bounds] = False
    starts = np.flatnonzero(in_word > continues_word[:-1])
    ends = np.flatnonzero(in_word > continues_word[1:]) + 1
    return Words(
        np.frombuffer(data, np.uint8),
        in_word,
        starts,
        ends,
        np.searchsorted(starts, bounds),
    )
