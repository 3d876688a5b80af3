"""Find benchmark text inside documents by winnowed fingerprints.

Both sides keep the smallest hash of every ``words - gram + 1`` consecutive
word grams, so a shared run of ``words`` words always shares a fingerprint.
Where a document's fingerprint is also one of the benchmark's, the hit is
extended to the full windows around it.

The benchmark is cut into blocks of bounded size that are broadcast one at a
time; documents are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from georange.llm.packets import lean_column
from georange.llm.words import ALPHANUMERIC, grams_at, ngrams, slices, split_words

RESULT = "struct<n_words: bigint, n_hit: bigint, items: array<string>, spans: array<struct<first: bigint, last: bigint>>>"


def fingerprints(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions that hold the smallest hash of some ``window`` consecutive ones; all, if there are fewer."""
    size = len(hashes) - window + 1
    if size <= 0:
        return np.arange(len(hashes))
    least = hashes[:size].copy()
    for i in range(1, window):
        np.minimum(least, hashes[i : i + size], out=least)
    kept = np.zeros(len(hashes), bool)
    for i in range(window):
        kept[i : i + size] |= hashes[i : i + size] == least
    return np.flatnonzero(kept)


def _among(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the values that are in the sorted array ``known``, and where they are in it."""
    if not len(known):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.searchsorted(known, values)
    at[at == len(known)] = 0
    found = np.flatnonzero(known[at] == values)
    return found, at[found]


@dataclass
class BenchmarkIndex:
    """Windows of benchmark items by length, with the items that each occurs in."""

    words: int
    gram: int
    prints: np.ndarray
    windows: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]
    names: list[str | None]

    @classmethod
    def build(cls, names: list[str | None], texts: pa.Array, words: int, gram: int) -> BenchmarkIndex:
        split = split_words(texts, ALPHANUMERIC)
        prints, windows = [], {}
        for n in np.unique(np.minimum(split.counts[split.counts > 0], words)).tolist():
            hashes, at = ngrams(split.hashes, split.offsets, n)
            item = np.searchsorted(split.offsets, at, "right") - 1
            if n < words:  # an item this short is one window
                whole = split.counts[item] == n
                hashes, item = hashes[whole], item[whole]
            pairs = np.unique(np.stack([hashes, item.astype(np.uint64)]), axis=1)
            known, first = np.unique(pairs[0], return_index=True)
            windows[n] = known, np.append(first, pairs.shape[1]), pairs[1].astype(np.int64)
        for a, b in zip(split.offsets, split.offsets[1:]):
            grams = ngrams(split.hashes[a:b], np.array([0, b - a]), gram)[0] if b - a >= words else np.zeros(0, np.uint64)
            prints.append(grams[fingerprints(grams, words - gram + 1)])
        return cls(words, gram, np.unique(np.concatenate(prints)) if prints else np.zeros(0, np.uint64), windows, names)

    def scan(self, texts: pa.Array) -> list[dict]:
        split = split_words(texts, ALPHANUMERIC)
        edges = np.zeros(len(split.hashes) + 1, np.int64)
        hits = []
        for n, (known, first, items) in self.windows.items():
            if n == self.words:
                grams, at = ngrams(split.hashes, split.offsets, self.gram)
                kept = fingerprints(grams, n - self.gram + 1)
                seeds = at[kept[_among(grams[kept], self.prints)[0]]]
                begin = np.unique(seeds[:, None] - np.arange(n - self.gram + 1))  # every window around a seed
                begin = begin[begin >= 0]
                row = np.searchsorted(split.offsets, begin, "right") - 1
                begin = begin[begin + n <= split.offsets[row + 1]]
                hashes = grams_at(split.hashes, begin, n)
            else:
                hashes, begin = ngrams(split.hashes, split.offsets, n)
            found, at = _among(hashes, known)
            np.add.at(edges, begin[found], 1)
            np.add.at(edges, begin[found] + n, -1)
            row = np.searchsorted(split.offsets, begin[found], "right") - 1
            each = np.unique(np.stack([row, at]), axis=1)
            hits += [(r, items[first[k] : first[k + 1]]) for r, k in each.T.tolist()]
        hit = np.cumsum(edges)[:-1] > 0
        out = [{"n_words": n, "n_hit": 0, "items": [], "spans": []} for n in split.counts.tolist()]
        by_row: dict[int, list[np.ndarray]] = {}
        for r, found in hits:
            by_row.setdefault(r, []).append(found)
        for r, found in by_row.items():
            own = np.concatenate([[False], hit[split.offsets[r] : split.offsets[r + 1]], [False]])
            turns = np.flatnonzero(own[1:] != own[:-1]).reshape(-1, 2)
            names = {self.names[i] for i in np.unique(np.concatenate(found)).tolist()}
            out[r] |= {
                "n_hit": int(own.sum()),
                "items": sorted(names - {None}),
                "spans": [{"first": a, "last": b - 1} for a, b in turns.tolist()],
            }
        return out


def _scan_column(text: Column, index) -> Column:
    @F.arrow_udf(RESULT)
    @lean_column
    def scan(texts: pa.Array) -> pa.Array:
        found = [x for a, b in slices(texts) for x in index.value.scan(texts.slice(a, b - a))]
        words = pa.struct([("first", pa.int64()), ("last", pa.int64())])
        kind = [("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("spans", pa.list_(words))]
        return pa.array(found, pa.struct(kind))

    return scan(text)


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    result: str = "benchmark_text",
    text: str = "text",
    words: int = 10,
    gram: int = 5,
    block_bytes: int = 64 << 20,
) -> DataFrame:
    """``docs`` with a struct column that tells which words benchmark items share.

    ``benchmark`` has the columns item_id and text.  Words are runs of letters
    and digits with A-Z lower-cased.  ``spans`` are the runs of document words
    (counted from 0) inside any occurrence of ``words`` consecutive item words;
    an item with fewer words counts as a whole.  ``items`` lists the item ids as
    sorted strings, without null.  Null or wordless texts on either side match
    nothing, and repeated rows are treated alike.

    A benchmark over ``block_bytes`` of text is searched in several blocks,
    with one pass over the documents for each.
    """
    size = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-size // block_bytes))
    parts = []
    items = benchmark.select(F.col("item_id").cast("string"), "text", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)).alias("block"))
    if blocks > 1:
        docs = docs.withColumn(result, F.monotonically_increasing_id()).checkpoint()
    for block in range(blocks):
        rows = items.where(F.col("block") == block).select("item_id", "text").toArrow()
        index = BenchmarkIndex.build(rows["item_id"].to_pylist(), rows["text"].combine_chunks(), words, gram)
        shared = docs.sparkSession.sparkContext.broadcast(index)
        if blocks == 1:
            return docs.withColumn(result, _scan_column(F.col(f"`{text}`"), shared))
        parts.append(docs.select(F.col(f"`{result}`").alias("row"), _scan_column(F.col(f"`{text}`"), shared).alias("found")))
    return docs.join(_merged(parts).withColumnRenamed("row", result), result).drop(result).withColumnRenamed("found", result)


def _merged(parts: list[DataFrame]) -> DataFrame:
    """One result per row out of those from several blocks."""

    @F.arrow_udf("array<struct<first: bigint, last: bigint>>")
    def union(spans: pa.Array) -> pa.Array:
        out = []
        for row in spans.to_pylist():
            merged: list[dict] = []
            for s in sorted(row, key=lambda s: s["first"]):
                if merged and s["first"] <= merged[-1]["last"] + 1:
                    merged[-1]["last"] = max(merged[-1]["last"], s["last"])
                else:
                    merged.append(dict(s))
            out.append(merged)
        return pa.array(out, spans.type)

    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    lists = rows.groupBy("row").agg(
        F.first("found.n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("found.items")))).alias("items"),
        union(F.flatten(F.collect_list("found.spans"))).alias("spans"),
    )
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.last - s.first + 1)
    return lists.select("row", F.struct("n_words", n_hit.alias("n_hit"), "items", "spans").alias("found"))
