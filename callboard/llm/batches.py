"""Helpers for operators that work on tables of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def plainly_named(frame: DataFrame, *own: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``frame`` with every column but ``own`` renamed to ``other_<place>``, and a function that undoes it.

    Operators add helper columns in between; so these never clash with the
    columns that came, whatever characters their names hold.
    """
    names = [c if c in own else f"other_{i}" for i, c in enumerate(frame.columns)]
    return frame.toDF(*names), lambda done: done.select(*names).toDF(*frame.columns)


class Memo(dict):
    """A function's results by argument, kept for up to ``limit`` arguments, then started afresh.

    Results of arguments longer than ``longest`` are not kept.
    """

    def __init__(self, function: Callable, limit: int = 400_000, longest: int = 200):
        super().__init__()
        self.function, self.limit, self.longest = function, limit, longest

    def __missing__(self, key):
        if len(key) > self.longest:
            return self.function(key)
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.function(key)
        return value


def slices(batches: Iterator[pa.RecordBatch], text: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut so that column ``text`` holds about ``max_bytes`` at most (a longer text stands alone).

    Workers live on between tasks: what Arrow keeps of past batches goes back to the system after each.
    """
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        start = size = 0
        for i, n in enumerate(pc.binary_length(column).fill_null(0).to_pylist()):
            if i > start and size + n > max_bytes:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n
        if start < batch.num_rows:
            yield batch.slice(start)
        pa.default_memory_pool().release_unused()
