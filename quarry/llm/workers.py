"""What tasks owe the Python worker processes they run in, which live on between tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa


def release_memory() -> None:
    """Give freed memory back to the system, where the C library can do that."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def releasing(task: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Let a generator release memory once it ends, so that an executor has it for its next tasks."""
    @wraps(task)
    def run(*args, **kwargs):
        try:
            yield from task(*args, **kwargs)
        finally:
            release_memory()
    return run
