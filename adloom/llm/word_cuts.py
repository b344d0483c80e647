"""Split texts into words that a byte-level BPE tokenizer encodes independently of each other.

The tokenizer pre-tokenizes a text with ``SPLIT_PATTERN`` and never merges across matches. A match always
ends before a space followed by a visible character, and between an ASCII letter and an ASCII non-letter.
Finding these boundaries takes two table lookups per byte. Words repeat, so the regex and the BPE merges
then only need to run on the distinct words.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from adloom.llm.batches import to_list_array, sizes_to_offsets

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BYTES = np.arange(256)
_IS_LETTER = np.isin(_BYTES, list(string.ascii_letters.encode()))
# In UTF-8, non-ASCII whitespace starts with one of the lead bytes C2, E1, E2 and E3.
_STARTS_VISIBLE = ((_BYTES > 0x20) & (_BYTES < 0x7F)) | (
    (_BYTES > 0xC2) & ~np.isin(_BYTES, [0xE1, 0xE2, 0xE3])
)
# One bit flag per boundary type. The lookup tables set it for bytes that can be first or second in such a pair.
_WORD_START, _LETTERS_END = 1, 2
_FIRST_BYTE_FLAGS = (
    (_WORD_START * (_BYTES == 0x20) + _LETTERS_END * _IS_LETTER)
    .astype(np.uint8)
    .tobytes()
)
_SECOND_BYTE_FLAGS = (
    (_WORD_START * _STARTS_VISIBLE + _LETTERS_END * ((_BYTES < 0x80) & ~_IS_LETTER))
    .astype(np.uint8)
    .tobytes()
)


class SegmentedTexts(NamedTuple):
    """Dictionary-encoded texts: ``codes`` is a flat array of indices into ``words``; text i starts at ``bounds[i]``."""

    words: pa.StringArray
    codes: np.ndarray
    bounds: np.ndarray

    def spell_out(self, encodings: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
        """Expand each code to its word's token ids, returning one list per pair of consecutive ``offsets``."""
        token_counts = encodings.value_lengths().to_numpy()[self.codes]
        return to_list_array(
            sizes_to_offsets(token_counts)[offsets],
            encodings.take(self.codes).flatten(),
        )


def segment_texts(texts: pa.Array) -> SegmentedTexts:
    """Split texts into dictionary-encoded words. The input must not contain nulls."""
    contents = texts.cast(pa.large_binary()).to_pylist()
    data = b"".join(contents)
    text_offsets = sizes_to_offsets([len(content) for content in contents])
    first_flags, second_flags = (
        np.frombuffer(data.translate(table), np.uint8)
        for table in (_FIRST_BYTE_FLAGS, _SECOND_BYTE_FLAGS)
    )
    pair_flags = first_flags[:-1] & second_flags[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = pair_flags == _WORD_START
    is_boundary[1:-1] |= pair_flags == _LETTERS_END
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1,
        pa.py_buffer(word_offsets.astype(np.int32)),
        pa.py_buffer(data),
    )
    encoded = words.dictionary_encode()
    return SegmentedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(word_offsets, text_offsets),
    )
