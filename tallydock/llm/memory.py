"""Release freed memory to the operating system when a task finishes.

Spark keeps several idle Python workers per core for reuse. Their allocators would otherwise retain each
worker's peak memory, which over the stages of a long job adds up to more than the executor memory limit.
"""

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa


def release_memory() -> None:
    """Release unused memory from the Arrow memory pool and, where supported, the C allocator."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def with_memory_release(
    func: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Wrap a batch iterator function so that ``release_memory`` is called after its last batch."""

    def wrapper(batches: Iterator) -> Iterator:
        yield from func(batches)
        release_memory()

    return wrapper
