"""Small helpers for operators that add results to a DataFrame of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it while the DataFrame has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_result(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an operator's result column; an input column of the same name gives way to it."""
    clash = [c for c in df.columns if c.lower() == name.lower()]
    return df.drop(*clash).withColumn(name, value) if clash else df.withColumn(name, value)


def evaluated_once(function):
    """Keep a Python function to one run per row and stage.

    Spark copies a deterministic column into each later filter and projection that uses
    it, and every copy runs in Python workers of its own.
    """
    return function.asNondeterministic()


def whole_groups(batches: Iterator[pa.RecordBatch], by: list[str], rows: int) -> Iterator[pa.Table]:
    """Batches that are sorted by the columns ``by``, joined to tables of at least ``rows`` rows.

    A group of equal values is never cut; only the last table may be smaller.
    """
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        if held.num_rows >= rows:
            border = int(group_borders(held, by)[-2])
            if border:
                yield held.slice(0, border)
                held = held.slice(border)
    if held is not None and held.num_rows:
        yield held


def group_borders(rows: pa.Table, by: list[str]) -> np.ndarray:
    """Where each group of equal neighbours begins, and the end of the last."""
    fresh = np.zeros(rows.num_rows + 1, bool)
    fresh[[0, -1]] = True
    for name in by:
        codes = rows[name].combine_chunks().dictionary_encode().indices.to_numpy()
        fresh[1:-1] |= codes[1:] != codes[:-1]
    return np.flatnonzero(fresh)
