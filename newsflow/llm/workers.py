"""Memory of Python workers between tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


def frees_memory(function: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """``function``, which also gives freed memory back to the system once a partition is done.

    Spark keeps workers for later tasks. Allocators hold on to what a task has freed, about
    100 MB a worker after a partition of texts, which the executor then lacks."""

    @wraps(function)
    def run(batches: Batches) -> Batches:
        yield from function(batches)
        pa.default_memory_pool().release_unused()
        # Only the GNU C library has it.
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)

    return run
