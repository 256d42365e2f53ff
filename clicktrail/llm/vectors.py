"""Embedding vectors as rows of a matrix, for tasks that compute on whole batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Integer components stay below this, so that sums over a vector's squared differences fit 64 bits.
MOST_INTEGER = 1 << 27


def is_finite(vector: Column | str) -> Column:
    """Whether a vector is there and all its components are numbers; never NULL."""
    column = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(column, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is above infinity
    return F.coalesce(finite, F.lit(False))


def matrix(column: pa.Array, kind: str) -> np.ndarray:
    """Equally long binary vectors of numbers of `kind`, one row each."""
    if len(column) == 0:
        return np.empty((0, 0), kind)
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Vectors that lie one after the other, each as the bytes of its numbers."""
    offsets = np.concatenate(([0], np.cumsum(lengths, dtype="i8"))) * values.itemsize
    buffers = [None, pa.py_buffer(offsets.astype("<i4")), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def integer_vectors(vectors: DataFrame, scale: int, components: int, keep: str = "vec_id bigint") -> DataFrame:
    """The columns `keep` and `vector`, each component x as the integer floor(scale * x) in 32 bits.

    Rows stay if their `embedding` has so many components, all finite. Components whose
    integer would pass `MOST_INTEGER` count as not finite.
    """
    names = [column.split()[0] for column in keep.split(", ")]
    small = F.forall("embedding", lambda x: F.abs(x.cast("double")) < MOST_INTEGER / scale)
    usable = is_finite("embedding") & (F.size("embedding") == components) & small

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["embedding"].flatten().to_numpy(zero_copy_only=False).astype("f8")
            vector = binary(np.floor(scale * x).astype("<i4"), np.full(len(batch), components))
            yield pa.record_batch([*[batch[name] for name in names], vector], [*names, "vector"])

    typed = [F.col(name).cast(column.split()[1]).alias(name) for name, column in zip(names, keep.split(", "))]
    return vectors.filter(usable).select(*typed, "embedding").mapInArrow(scaled, f"{keep}, vector binary")


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Runs of rows that agree in the first `keys` columns, one at a time, from a sorted partition."""
    open_run, open_key = [], None
    for batch in batches:
        columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(keys)]
        changed = np.zeros(len(batch), bool)
        for column in columns:
            changed[1:] |= column[1:] != column[:-1]
        starts = [0, *np.flatnonzero(changed).tolist(), len(batch)]
        for start, end in zip(starts, starts[1:]):
            if start == end:
                continue
            key = tuple(column[start] for column in columns)
            if open_run and key != open_key:
                yield pa.Table.from_batches(open_run)
                open_run = []
            open_key = key
            open_run.append(batch.slice(start, end - start))
    if open_run:
        yield pa.Table.from_batches(open_run)
