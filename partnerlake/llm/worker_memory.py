"""Memory of the Python workers, which Spark keeps for later tasks."""

from __future__ import annotations

import ctypes

import pyarrow as pa


def return_freed_memory() -> None:
    """Give memory that this process has freed back to the system, where the C library can do that.

    A worker would otherwise keep what its last task took at its peak, idle or not.
    Arrow, which holds the batches, has a pool of its own.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)
