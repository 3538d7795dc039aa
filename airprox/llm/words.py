"""Task-local splitting of texts into words, and into chunks that a tokenizer can encode independently."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from airprox.llm.arrays import (
    split_bytes,
    flatten_bytes,
    dictionary_encode,
    chunk_slices,
)

SPACE = 32
WORD_MARK = "▁"
# Unicode has no whitespace beyond U+3000.
UNICODE_SPACES = [
    chr(code_point) for code_point in range(0x80, 0x3001) if chr(code_point).isspace()
] + [WORD_MARK]
UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(space.encode()[-2:]) for space in UNICODE_SPACES
]

# Number of bytes or chunks processed per batch, to keep temporary arrays small.
STEP = 1 << 18


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return word start and end offsets in flattened texts, splitting on spaces, newlines and other ASCII controls."""
    is_word_byte = data > SPACE
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    return (
        np.flatnonzero(is_word_byte & ~continues_word[:-1]),
        np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
    )


@dataclass(frozen=True)
class Chunks:
    """Dictionary-encoded text chunks, split before each run of spaces that follows a word.

    The chunks of text `i` are `distinct[at[bounds[i]:bounds[i + 1]]]`.
    """

    distinct: pa.Array
    at: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Chunks:
        """Split texts into chunks. A single trailing space stays in the same chunk as the text's last word."""
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        for start in range(1, len(data), STEP):
            spaces = start + np.flatnonzero(data[start : start + STEP] == SPACE)
            suffixes = data[spaces - 2].astype(np.uint16) << 8 | data[spaces - 1]
            is_boundary[spaces] = (data[spaces - 1] > SPACE) & ~np.isin(
                suffixes, UNICODE_SPACE_SUFFIXES, kind="table"
            )
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        dictionary, indices = dictionary_encode(split_bytes(data, chunk_offsets))
        return cls(
            dictionary.cast(pa.string()),
            indices,
            np.searchsorted(chunk_offsets, offsets),
        )

    def joined(self, values: pa.Array) -> Iterator[pa.Array]:
        """Given one binary value per distinct chunk, concatenate each text's values in order and yield in batches."""
        for text_slice in chunk_slices(np.diff(self.bounds), STEP):
            text_offsets = self.bounds[text_slice.start : text_slice.stop + 1]
            data, byte_offsets = flatten_bytes(
                values.take(self.at[text_offsets[0] : text_offsets[-1]])
            )
            yield split_bytes(data, byte_offsets[text_offsets - text_offsets[0]]).cast(
                pa.binary()
            )
