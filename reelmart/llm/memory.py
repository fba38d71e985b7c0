"""Reduce Python worker memory usage, which counts against the executor's memory limit."""

import ctypes
import sys

import pyarrow as pa


def release_freed_memory() -> None:
    """Release to the OS the freed pages that Arrow and the C allocator retain after a batch."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))
