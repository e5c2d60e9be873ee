"""Rows of small groups handled together inside a task, many groups per Arrow batch, with bounded group sizes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``rows`` is called that (Spark ignores case)."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """One table per key from batches sorted by it; a group may span batches."""
    held: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        keys = table.column(key).to_numpy()
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if held and len(keys) and held[0].column(key)[0].as_py() != keys[0]:
            yield pa.concat_tables(held)
            held = []
        for lo, hi in zip([0, *cuts], [*cuts, len(keys)]):
            if hi == len(keys):
                held.append(table.slice(lo, hi - lo))
            elif held:
                yield pa.concat_tables([*held, table.slice(lo, hi - lo)])
                held = []
            else:
                yield table.slice(lo, hi - lo)
    if held:
        yield pa.concat_tables(held)


def in_groups(rows: DataFrame, key: str, handle: Callable[[pa.Table], pa.RecordBatch | None], types: str) -> DataFrame:
    """Apply ``handle`` to all rows of each key. Keys must have bounded groups: callers split larger ones into several keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, key):
            found = handle(group)
            if found is not None and found.num_rows:
                yield found

    return rows.repartition(key).sortWithinPartitions(key).mapInArrow(run, types)
