"""Python workers serve many tasks; this gives their memory back after each one."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa


def release() -> None:
    """Return freed memory to the system. Allocators would keep it for the next task, at its highest level."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:  # only the GNU C library has it
        trim(0)


def releasing(apply: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """A function for ``mapInArrow`` or ``mapInPandas`` that frees its memory when a partition is done."""

    @wraps(apply)
    def run(batches: Iterator) -> Iterator:
        try:
            yield from apply(batches)
        finally:
            release()

    return run
