"""Small helpers for operators that work on Arrow batches in Python tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Rows worked on at a time: bounds a worker's memory when the texts are long.
ROWS = 500


#: Gives memory that the C library holds free back to the system; other libraries than glibc have no such function.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def release_memory() -> None:
    """Give freed memory back to the system.

    A Python worker lives on after its task.  What it keeps for itself is missing
    to the executor, also while later stages run without Python.
    """
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def slices(batches: Iterable[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``; memory freed in between is released."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            release_memory()
            yield batch.slice(start, rows)
    release_memory()


def split_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Words of the texts, cut at ASCII white space (0x09-0x0D and 0x20).

    Returns the distinct words, the place in them of every word in text order,
    and each text's first word (with the total at the end).  Null texts have no
    words.  Work on words can so be done once for each distinct word.
    """
    parts = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    starts = parts.offsets.to_numpy().astype(np.int64)
    words = parts.flatten().dictionary_encode()
    places, distinct = words.indices.to_numpy(), words.dictionary.to_pylist()
    starts -= starts[0]
    if "" in distinct:  # white space at the ends of a text gives empty parts
        full = places != distinct.index("")
        starts = np.concatenate([[0], np.cumsum(full)])[starts]
        places = places[full]
    return distinct, places, starts


def sums_by_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of the rows of ``values`` that belong to each text."""
    total = np.concatenate([np.zeros((1, values.shape[1])), np.cumsum(values, 0, dtype=np.float64)])
    return total[starts[1:]] - total[starts[:-1]]
