"""Groups of consecutive rows in a partition that is sorted by its leading columns."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa


def runs(batches: Iterable[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, tuple[list, ...]]]:
    """The values of the first ``keys`` columns, and the other columns of their rows as lists.

    Groups may span batches; only one group is held at a time.
    """
    now, rest = None, ()
    for batch in batches:
        columns = [c.to_pylist() for c in batch.columns]
        for key, *row in zip(zip(*columns[:keys], strict=True), *columns[keys:], strict=True):
            if key != now:
                if now is not None:
                    yield now, rest
                now, rest = key, tuple([] for _ in row)
            for column, value in zip(rest, row, strict=True):
                column.append(value)
    if now is not None:
        yield now, rest
