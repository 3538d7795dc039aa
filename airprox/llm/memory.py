"""Release unused worker memory to the operating system.

Spark reuses Python workers across tasks, and their allocators retain the peak memory of the largest task. Unless it is
released, an executor that runs several operators in sequence carries that overhead in every idle worker.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa


def release_unused() -> None:
    """Release unused Arrow pool memory and, if libc supports it, trim the heap used by NumPy and the tokenizers."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def with_memory_release(
    func: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Wrap a batch iterator function to call `release_unused` after its last batch."""

    @wraps(func)
    def wrapper(batches: Iterator) -> Iterator:
        yield from func(batches)
        release_unused()

    return wrapper
