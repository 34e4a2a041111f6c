"""Keeps idle Python workers small."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


def gives_back_memory(work: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """``work`` on a partition's batches, with the memory that it has freed returned to the system at the end.

    Spark reuses its Python workers, and Arrow and the C library keep what was freed. Without this a worker would hold the
    memory of its largest batches through all later stages, also while the executor needs it for joins.
    """

    def run(batches: Batches) -> Batches:
        try:
            yield from work(batches)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
            if trim:
                trim(0)

    return run
