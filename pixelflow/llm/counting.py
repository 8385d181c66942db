"""Counts of 64-bit keys taken from texts, pre-aggregated in the tasks that read them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pixelflow.llm.words import TextSlice, text_slices

#: Distinct keys that a task holds before it passes them on.
HELD_KEYS = 1 << 19


def counted(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sum of their counts."""
    if counts is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def count_keys(
    docs: DataFrame,
    keys_of_slice: Callable[[TextSlice], np.ndarray],
    most_frequent: int | None = None,
    least: int = 1,
    prepare: Callable[[pa.Array], pa.Array] = lambda column: column,
    form: Callable[[np.ndarray, np.ndarray], pa.RecordBatch] | None = None,
    schema: str = "key long, n long",
) -> DataFrame:
    """(key, n): how often each key, a positive number, occurs, pre-aggregated in every task, in parts.

    `prepare` may change the column of texts before it is cut into slices.

    With `most_frequent` and `least`, a task passes on only so many of its most frequent keys,
    and none that it has seen less often. With `form`, which gets sorted keys and their counts, it
    passes them on as rows of another `schema`.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            return counted(*(np.concatenate(parts) for parts in zip(*held)))

        def batch_of(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            if most_frequent is not None:
                top = np.argsort(-counts, kind="stable")[:most_frequent]
                top = top[counts[top] >= least]
                keys, counts = keys[top], counts[top]
            if form:
                return form(keys, counts)
            return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["key", "n"])

        for batch in batches:
            for part in text_slices(prepare(batch.column(0))):
                held.append(counted(keys_of_slice(part)))
                if sum(len(keys) for keys, _ in held) > 2 * HELD_KEYS:
                    held = [merged()]
                    if len(held[0][0]) > HELD_KEYS:
                        yield batch_of(*held[0])
                        held = []
        if held:
            yield batch_of(*merged())

    return docs.select("text").mapInArrow(count, schema)
