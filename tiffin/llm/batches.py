"""Columnar helpers for Arrow batches of texts.

The operators work on the distinct words of a batch and spread the results over
the texts, so that the cost of a common word is paid once for each batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that a task works on at once.
TEXT_BYTES = 4 << 20


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts at ASCII white space; a null text has no words.

    Returns the distinct words, a code into them for each word, and the bounds of
    each text's codes (one more than there are texts). The distinct words may
    include an empty one that no code points to.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    bounds = bounds_of(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    empty = pc.index(encoded.dictionary, "").as_py()
    if empty >= 0:
        kept = codes != empty
        bounds = bounds_of(kept)[bounds]
        codes = codes[kept]
    return encoded.dictionary, codes, bounds


def bounded(batches: Iterator[pa.RecordBatch], text_col: int | str = 0, most: int = TEXT_BYTES
            ) -> Iterator[pa.RecordBatch]:
    """Cut batches so that their texts take about ``most`` bytes, or are a single longer text.

    Spark bounds the rows of a batch, not their length. What an operator holds for a batch
    is a multiple of its texts, so this keeps a task's memory the same for long texts. Workers
    outlive their tasks, so what a batch took is given back to the system.
    """
    for batch in batches:
        for start, end in text_runs(batch.column(text_col), most):
            yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


def in_runs(function: Callable[[pa.Array], pa.Array], texts: pa.Array, most: int = TEXT_BYTES) -> pa.Array:
    """Apply a function of whole texts to runs of them, bounded as in :func:`bounded`."""
    found = [function(texts.slice(start, end - start)) for start, end in text_runs(texts, most)]
    pa.default_memory_pool().release_unused()
    return pa.concat_arrays(found or [function(texts)])


def text_runs(texts: pa.Array, most: int = TEXT_BYTES) -> Iterator[tuple[int, int]]:
    """Bounds of runs of texts that take about ``most`` bytes together; a text is never cut."""
    return runs(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64), most)


def bounds_of(lengths: np.ndarray) -> np.ndarray:
    """Start of each segment, and the end of the last."""
    bounds = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of each segment; an empty segment gives 0. Each sum depends on its segment alone."""
    sums = np.zeros((len(bounds) - 1,) + values.shape[1:], dtype=values.dtype)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        sums[full] = np.add.reduceat(values, bounds[full], axis=0)[: len(full)]
    return sums


def gather(values: np.ndarray, bounds: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lay the segments that ``codes`` name side by side; returns them with their new bounds."""
    starts = bounds[codes]
    placed = bounds_of(bounds[codes + 1] - starts)
    index = np.arange(placed[-1])
    index += np.repeat(starts - placed[:-1], np.diff(placed))
    return values[index], placed


def runs(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Cut a row of items into runs of about ``most`` in size; an item is never cut."""
    if not len(sizes):
        return
    group = (np.cumsum(sizes) - sizes) // most
    cuts = np.flatnonzero(np.diff(group)) + 1
    yield from zip([0, *cuts.tolist()], [*cuts.tolist(), len(sizes)])


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Binary values, one for each segment of ``data``; bounds count items, not bytes."""
    offsets = (bounds * data.itemsize).astype(np.int64)
    column = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1,
                                   [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])
    return column.cast(pa.binary())
