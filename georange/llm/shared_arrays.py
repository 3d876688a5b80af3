"""Sorted arrays in a folder that all workers share, memory-mapped where they are read."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np


def new_folder(folder: str) -> str:
    """Make ``folder`` and return its local path; it must lie on a mount that every worker has."""
    path = folder.removeprefix("file://").removeprefix("file:")
    if "://" in path:
        raise ValueError(f"memory-mapped arrays need a mounted folder, not {folder}")
    os.makedirs(path)
    return path


def save(folder: str, name: str, array: np.ndarray) -> None:
    """Write whole files only: a task that runs again replaces its own."""
    path = os.path.join(folder, f"{name}-{uuid.uuid4().hex}")
    with open(path, "wb") as f:
        np.save(f, array)
    os.replace(path, os.path.join(folder, f"{name}.npy"))


def narrow(counts: np.ndarray) -> np.ndarray:
    """The same counts in the smallest type that holds them all; most counts of a corpus are small."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


# Each array keeps a file open, and a process may often open only 1,024.
@lru_cache(maxsize=800)
def load(folder: str, name: str) -> np.ndarray | None:
    """The array, or None if no task wrote it (its bucket was empty)."""
    path = os.path.join(folder, f"{name}.npy")
    return np.load(path, mmap_mode="r") if os.path.exists(path) else None


def find(keys: np.ndarray | None, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which wanted keys exist in the sorted ``keys``, and where."""
    if keys is None or not len(keys):
        return np.zeros(len(wanted), bool), np.zeros(len(wanted), np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return keys[at] == wanted, at


def dealt(bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket that occurs, with the positions that hold it."""
    order = np.argsort(bucket.astype(np.uint32), kind="stable")
    edges = np.flatnonzero(np.diff(bucket[order])) + 1
    return ((int(bucket[rows[0]]), rows) for rows in np.split(order, edges) if len(rows))


def key_bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (keys >> np.uint64(33)) % np.uint64(buckets)


def look_up(folder: str, name: str, buckets: int, wanted: np.ndarray, columns: int) -> np.ndarray:
    """Rows of the table ``name`` for the wanted keys; zeros where a key is missing."""
    out = None
    for bucket, rows in dealt(key_bucket(wanted, buckets)):
        known, at = find(load(folder, f"{name}-{bucket}"), wanted[rows])
        if known.any():
            table = load(folder, f"{name}-values-{bucket}")
            if out is None:
                out = np.zeros((len(wanted), columns), table.dtype)
            elif table.dtype != out.dtype:
                out = out.astype(np.promote_types(out.dtype, table.dtype))
            out[rows[known]] = table[at[known]]
    return np.zeros((len(wanted), columns), np.int64) if out is None else out
