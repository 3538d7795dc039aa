"""Task-local byte-level BPE encoding of text chunks into token ids.

`tokenizers` is the reference implementation, but spends most of its time on offsets that packing never reads.
Latin-script words therefore use `tiktoken` with the same vocabulary wherever the output is guaranteed to be identical.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer, pre_tokenizers

from airprox.llm.arrays import sizes_to_offsets, split_bytes, flatten_bytes
from airprox.llm.token_ids import TOKEN_ID_DTYPE

# The byte-level pre-tokenization regex, and the bytes that map to themselves in a byte-level vocabulary.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Matching chunks split identically under any recent Unicode version, even when concatenated.
# Long chunks fall back to `tokenizers`, since `tiktoken` is slow on them or overflows its stack.
LATIN_CHUNK = r"^ [\x00-\x{24f}]{0,64}[!-~\x{a1}-\x{24f}]$"
CHUNKS_PER_CALL = 100


@dataclass(frozen=True)
class ByteBpe:
    definition: str
    token_bytes: np.ndarray
    added_tokens: tuple[str, ...]
    ranks: dict[bytes, int]

    @classmethod
    def load(cls, path: str | Path) -> ByteBpe:
        """Load a `tokenizers` file. Raise `ValueError` if the tokenizer cannot encode text word by word."""
        tokenizer = Tokenizer.from_file(str(path))
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        splits_on_words = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        added_tokens_supported = all(
            token.content.isascii()
            and not (" " in token.content or token.lstrip or token.rstrip)
            for token in added_tokens
        )
        if (
            not splits_on_words
            or not added_tokens_supported
            or tokenizer.normalizer is not None
        ):
            raise ValueError(
                f"{path} must be a byte-level tokenizer that splits at words and changes no text"
            )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        token_bytes = np.array(
            [
                len(tokenizer.id_to_token(token_id) or "")
                for token_id in range(tokenizer.get_vocab_size())
            ]
        )
        return cls(
            tokenizer.to_str(),
            token_bytes,
            tuple(token.content for token in added_tokens),
            _build_mergeable_ranks(tokenizer),
        )

    def encode(self, chunks: pa.Array) -> pa.Array:
        """Return the packed token ids of each chunk."""
        if not self.ranks:
            return self._packed(chunks, self._by_merges)
        is_latin = pc.match_substring_regex(chunks, LATIN_CHUNK)
        for token in self.added_tokens:
            is_latin = pc.and_not(is_latin, pc.match_substring(chunks, token))
        latin_indices = pc.indices_nonzero(is_latin)
        fallback_indices = pc.indices_nonzero(pc.invert(is_latin))
        ids = [
            self._packed(chunks.take(latin_indices), self._by_ranks),
            self._packed(chunks.take(fallback_indices), self._by_merges),
        ]
        return pa.concat_arrays(ids).take(
            np.argsort(np.concatenate([latin_indices, fallback_indices]), kind="stable")
        )

    def _packed(
        self, chunks: pa.Array, encode: Callable[[list[str]], Sequence[int]]
    ) -> pa.Array:
        """Encode chunks in batches, then recover the chunk boundaries from the tokens' byte lengths."""
        id_batches = [np.zeros(0, TOKEN_ID_DTYPE)]
        for start in range(0, len(chunks), CHUNKS_PER_CALL):
            words = (
                chunks[start : start + CHUNKS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            id_batches.append(np.array(encode(words), TOKEN_ID_DTYPE))
        ids = np.concatenate(id_batches)
        offsets = np.searchsorted(
            sizes_to_offsets(self.token_bytes[ids]), flatten_bytes(chunks)[1]
        )
        return split_bytes(ids.view(np.uint8), offsets * TOKEN_ID_DTYPE.itemsize)

    def _by_merges(self, words: list[str]) -> Sequence[int]:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [words], is_pretokenized=True, add_special_tokens=False
        )
        return encoding.ids

    def _by_ranks(self, words: list[str]) -> Sequence[int]:
        return self._ranked.encode_to_numpy("".join(words), disallowed_special=())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self.definition)

    @cached_property
    def _ranked(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranked",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )


def _build_mergeable_ranks(tokenizer: Tokenizer) -> dict[bytes, int]:
    """Map token bytes to ids, or return an empty dict if merging by lowest token id could change the encoding.

    The encoding is unchanged if the merge rules produce tokens in id order and every token encodes to itself. Any
    adjacent pair that concatenates to a token is then the pair in that token's merge rule.
    """
    model = json.loads(tokenizer.to_str())["model"]
    added_tokens = tokenizer.get_added_tokens_decoder()
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
        return {}
    unprintable_bytes = sorted(set(range(256)).difference(PRINTABLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
        chr(256 + i): byte for i, byte in enumerate(unprintable_bytes)
    }
    vocab = {
        token: token_id
        for token, token_id in model["vocab"].items()
        if token_id not in added_tokens
    }
    merged_ids = [vocab.get(left + right, -1) for left, right in model["merges"]]
    is_compatible = (
        {token for token in vocab if len(token) == 1} == char_to_byte.keys()
        and all(prev_id < next_id for prev_id, next_id in pairwise([-1, *merged_ids]))
        and all(len(tokenizer.model.tokenize(token)) == 1 for token in vocab)
    )
    return (
        {
            bytes(map(char_to_byte.get, token)): token_id
            for token, token_id in vocab.items()
        }
        if is_compatible
        else {}
    )
