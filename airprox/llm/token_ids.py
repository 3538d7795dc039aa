"""Token id serialization for training: each sequence is one binary value of little-endian unsigned 32-bit integers."""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa

from airprox.llm.arrays import sizes_to_offsets, split_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a file in `directory`, which defaults to $TOKENIZER_DIR. Executors do not need the file."""
    if not (directory := directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)):
        raise ValueError(f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}")
    return Path(directory, name)


def pack_ids(sequences: Sequence[Sequence[int]]) -> pa.Array:
    offsets = sizes_to_offsets(
        np.fromiter(map(len, sequences), np.int64, len(sequences))
    )
    ids = np.fromiter(chain.from_iterable(sequences), TOKEN_ID_DTYPE, offsets[-1])
    return split_bytes(ids.view(np.uint8), offsets * TOKEN_ID_DTYPE.itemsize).cast(
        pa.binary()
    )


def unpack_ids(packed_ids: bytes | None) -> list[int]:
    return np.frombuffer(packed_ids or b"", TOKEN_ID_DTYPE).tolist()
