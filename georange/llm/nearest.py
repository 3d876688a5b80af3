"""Exact search for the vectors with the largest inner products.

A vector is cut into segments, each described by its mean and deviation.  From
these follows a lower bound of the distance of two vectors, and with it an upper
bound of their inner product.  Candidates are compared by few long segments
first, then by more short ones, and only those that may still reach a query's
best ``k`` are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_QUERY_ROWS = 512
_CANDIDATE_ROWS = 4_096


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of every segment, each scaled by the root of its length.

    The inner product of two rows of the result is at least that of the vectors.
    """
    edges = np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int)
    lengths = np.diff(edges)
    means = np.add.reduceat(vectors, edges[:-1], axis=1) / lengths
    squares = np.add.reduceat((vectors - np.repeat(means, lengths, axis=1)) ** 2, edges[:-1], axis=1)
    return np.hstack([means * np.sqrt(lengths), np.sqrt(squares)])


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows; beyond 64 bits the nearest representable value."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return a @ b.T
    whole = np.array([[int(x) for x in row] for row in a], object) @ np.array([[int(x) for x in row] for row in b], object).T
    return np.clip(whole, -(2**63) + 1024, 2**63 - 1024).astype(np.float64)


class _Best:
    """The best candidates so far for queries of one dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, levels: tuple[int, ...]):
        self.ids, self.vectors, self.k, self.levels = ids, vectors, k, levels
        self.bounds = [segment_statistics(vectors, n) for n in levels]
        self.found = [(np.zeros(0), np.zeros(0, np.int64)) for _ in ids]
        self.least = np.full(len(ids), -np.inf)

    def offer(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        levels = [segment_statistics(vectors, n) for n in self.levels]
        for a in range(0, len(self.ids), _QUERY_ROWS):
            part = slice(a, a + _QUERY_ROWS)
            rows, columns = np.arange(len(self.ids))[part], np.arange(len(ids))
            for own, other in zip(self.bounds, levels):
                most = own[rows] @ other[columns].T
                open_ = most * (1 + 1e-9) + 1e-6 >= self.least[rows, None]
                rows, columns = rows[open_.any(axis=1)], columns[open_.any(axis=0)]
            if len(rows) and len(columns):
                self._keep(rows, ids[columns], _products(self.vectors[rows], vectors[columns]))

    def _keep(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        scores = np.where(self.ids[rows, None] == ids, -np.inf, scores)
        least = self.least[rows]
        if scores.shape[1] > self.k:
            least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k])
        for i in np.flatnonzero((scores >= least[:, None]).any(axis=1)):
            new = np.flatnonzero((scores[i] >= least[i]) & (scores[i] > -np.inf))
            score, own = np.append(self.found[rows[i]][0], scores[i, new]), np.append(self.found[rows[i]][1], ids[new])
            best = np.lexsort((own, -score))[: self.k]
            self.found[rows[i]] = score[best], own[best]
            if len(best) == self.k:
                self.least[rows[i]] = score[best[-1]]


def _by_length(ids: pa.Array, vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    for n in np.unique(lengths[lengths > 0]).tolist():
        same = pa.array(lengths == n)
        flat = vectors.filter(same).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        yield ids.filter(same).to_numpy(zero_copy_only=False), flat.reshape(-1, n)


def largest_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int = 10, levels: tuple[int, ...] = (4, 16), block_rows: int = 20_000
) -> DataFrame:
    """Each query's ``k`` best vectors: query_id, rank from 1, vec_id and score.

    Both inputs have the columns id (long) and vector (array of whole numbers as
    double).  Rows with equal ids are not compared with each other; ties go to
    the smaller id.  Only vectors of a query's own length are compared with it;
    null ids and null or empty vectors take no part, repeated queries count
    once, and every copy of a repeated vector counts.

    Queries go to the tasks in blocks of about ``block_rows``, each of which
    reads all vectors once; tasks return ``k`` rows for each query.
    """
    spark = vectors.sparkSession
    queries = queries.where("id is not null and vector is not null").distinct()
    blocks = max(1, -(-queries.count() // block_rows))
    found = None
    for block in range(blocks):
        chosen = queries.where(F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)) == block).select("id", "vector").toArrow()
        shared = spark.sparkContext.broadcast(chosen)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            table = shared.value.combine_chunks()
            if not len(table):
                return
            best = {
                rows.shape[1]: _Best(ids, rows, k, levels)
                for ids, rows in _by_length(table["id"].combine_chunks(), table["vector"].combine_chunks())
            }
            for batch in batches:
                for a in range(0, len(batch), _CANDIDATE_ROWS):
                    part = batch.slice(a, _CANDIDATE_ROWS)
                    for ids, rows in _by_length(part.column(0), part.column(1)):
                        if rows.shape[1] in best:
                            best[rows.shape[1]].offer(ids, rows)
            for own in best.values():
                n = [len(ids) for _, ids in own.found]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(own.ids, n)),
                        pa.array(np.concatenate([ids for _, ids in own.found])),
                        pa.array(np.concatenate([score for score, _ in own.found]).astype(np.int64)),
                    ],
                    ["query_id", "vec_id", "score"],
                )

        part = vectors.where("id is not null and vector is not null").select("id", "vector").mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
