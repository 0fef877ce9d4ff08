"""Limit Python worker memory usage. Spark reuses workers, so memory retained by one task affects all later tasks."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa


def release_freed_memory() -> None:
    """Return this process's freed memory to the operating system.

    Arrow and the C allocator (used by NumPy) each retain freed memory for reuse. It is not shared between them
    or with Python's object allocator, so a worker would otherwise grow to the sum of all three peaks.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


@contextmanager
def releasing_memory() -> Iterator[None]:
    """Release freed memory before and after a memory-intensive block."""
    release_freed_memory()
    try:
        yield
    finally:
        release_freed_memory()
