"""Multikey quicksort: pointers are split by one key at a time.

Pointers that agree in all keys so far form a partition.  Each further key
splits every partition into equal ones; what has become too small to matter is
left out before the next key is even looked at.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np


def split(
    pointers: np.ndarray,
    partitions: np.ndarray,
    keys: Iterable[Callable[[np.ndarray], np.ndarray]],
    least: int,
    weights: np.ndarray | None = None,
) -> Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Split ``partitions`` by each of ``keys`` in turn.

    After every key yields (pointers, their partition, size of each partition)
    of the partitions that hold at least ``least``; a pointer counts ``weights[pointer]``,
    or 1.  A key is a function from pointers to values.
    """
    order = np.argsort(partitions, kind="stable")
    pointers, partitions = pointers[order], partitions[order]
    partitions = np.cumsum(np.diff(partitions, prepend=partitions[:1]) != 0)
    for key in keys:
        values = key(pointers)
        new = np.ones(len(pointers), bool)
        # Partitions whose keys are all equal stay as they are; the others are sorted.
        mixed = np.zeros(len(pointers), bool)
        mixed[partitions[1:][(partitions[1:] == partitions[:-1]) & (values[1:] != values[:-1])]] = True
        places = np.flatnonzero(mixed[partitions])
        order = places[np.lexsort((values[places], partitions[places]))]
        pointers[places], values[places] = pointers[order], values[order]
        new[1:] = (partitions[1:] != partitions[:-1]) | (values[1:] != values[:-1])
        starts = np.flatnonzero(new)
        if weights is None:
            sizes = np.diff(starts, append=len(pointers))
        else:
            sizes = np.add.reduceat(weights[pointers], starts) if len(starts) else np.empty(0, "int64")
        partitions = np.cumsum(new) - 1
        large = sizes >= least
        kept = large[partitions]
        pointers, partitions = pointers[kept], (np.cumsum(large) - 1)[partitions[kept]]
        yield pointers, partitions, sizes[large]
