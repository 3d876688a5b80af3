"""Shuffle numpy arrays as packets: one row carries many records bound for the same bucket.

A corpus has as many n-grams as words.  Sent as one row each they would cost
far more than the 8 to 20 bytes they hold, so tasks group them by bucket first.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

Columns = list[np.ndarray]

#: Bytes of text that a task reads before it sends packets; more merges more repeats.
GATHER_BYTES = 24 << 20


def schema(columns: int) -> str:
    return "bucket int, " + ", ".join(f"c{i} binary" for i in range(columns))


def free_memory() -> None:
    """Return what this process no longer uses to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it
    if trim:
        trim(0)


def lean(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``work``, after which the Python worker returns its free memory to the system.

    Spark keeps workers for later tasks, often more of them than run at a time,
    and each would hold on to what its largest arrays took.
    """

    def run(given: Iterator) -> Iterator:
        yield from work(given)
        free_memory()

    return run


def lean_column(work: Callable[..., pa.Array]) -> Callable[..., pa.Array]:
    """The same for a column function, after each batch: its worker waits with all it holds while others run."""

    @wraps(work)
    def run(*columns: pa.Array) -> pa.Array:
        found = work(*columns)
        free_memory()
        return found

    return run


def squeeze(data: np.ndarray) -> bytes:
    """Compressed numbers: bytes of equal weight lie together, as the higher ones are mostly alike.

    Numbers that never fall are kept as their differences, which are small.
    """
    rising = bool((data[1:] >= data[:-1]).all())
    if rising:
        data = np.diff(data, prepend=data.dtype.type(0))
    return (len(data) << 1 | rising).to_bytes(8, "little") + pa.compress(np.ascontiguousarray(data.view(np.uint8).reshape(len(data), data.itemsize).T), codec="zstd", asbytes=True)


def expand(data: bytes, kind: type) -> np.ndarray:
    head, size = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    n, rising = head >> 1, head & 1
    planes = np.frombuffer(pa.decompress(memoryview(data)[8:], n * size, codec="zstd"), np.uint8)
    numbers = np.ascontiguousarray(planes.reshape(size, n).T).view(kind).ravel()
    return np.cumsum(numbers, dtype=kind) if rising else numbers


def pack(bucket: np.ndarray, columns: Columns, squeezed: bool = False) -> pa.RecordBatch:
    """One row for each bucket that occurs; records keep their order within it."""
    order = np.argsort(bucket.astype(np.uint16 if bucket.max(initial=0) < 1 << 16 else np.int64), kind="stable")
    bucket = bucket[order]
    first = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(bucket) else np.zeros(0, np.int64)
    edges = np.append(first, len(bucket))
    packed = []
    for column in columns:
        data = np.ascontiguousarray(column[order])
        if squeezed:
            packed.append(pa.array([squeeze(data[a:b]) for a, b in zip(edges, edges[1:])], pa.binary()))
            continue
        offsets = (edges * data.itemsize).astype(np.int64)
        whole = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        packed.append(whole.cast(pa.binary()))
    return pa.RecordBatch.from_arrays([pa.array(bucket[first].astype(np.int32)), *packed], ["bucket", *[f"c{i}" for i in range(len(columns))]])


def by_bucket(packets: DataFrame, buckets: int, kinds: list[type], reduce: Callable[[int, Columns], Iterator[pa.RecordBatch]], result: str, squeezed: bool = False) -> DataFrame:
    """Call ``reduce`` with each bucket's number and all of its records; one task holds one bucket."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, list[list[bytes]]] = {}
        for batch in batches:
            columns = [c.to_pylist() for c in batch.columns[1:]]
            for i, bucket in enumerate(batch.column(0).to_pylist()):
                parts.setdefault(bucket, []).append([c[i] for c in columns])
        for bucket in sorted(parts):
            rows = parts.pop(bucket)
            if squeezed:
                yield from reduce(bucket, [np.concatenate([expand(r[i], kind) for r in rows]) for i, kind in enumerate(kinds)])
            else:
                yield from reduce(bucket, [np.frombuffer(b"".join(r[i] for r in rows), kind) for i, kind in enumerate(kinds)])

    return packets.repartitionById(buckets, "bucket").mapInArrow(lean(gather), result)


def bucket_count(packets_from: DataFrame) -> int:
    """As many buckets as the session deals shuffles out to."""
    return int(packets_from.sparkSession.conf.get("spark.sql.shuffle.partitions"))
