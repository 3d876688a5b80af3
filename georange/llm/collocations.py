"""Phrases whose words stand together far more often than apart.

Counting every phrase of a corpus exactly would keep one counter for nearly
every word, though few phrases are frequent.  Phrases are therefore dealt out
to hash partitions, and each partition keeps a Misra-Gries summary: counts that
tasks took of their own texts are merged, and when there are too many counters
the smallest are dropped and all others lowered by as much.  The lowering is
bounded by the frequency asked for, so every frequent phrase keeps a counter.
A second pass over the texts counts the survivors exactly, by their words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from georange.llm import packets
from georange.llm.words import mix, ngrams, slices, split_words, text_bytes

#: Bytes of text whose phrases a task counts before it sends them.
_GATHER_BYTES = 8 << 20
_BREAKS = np.zeros(256, bool)
_BREAKS[list(b".,;:!?\n\x0b\x0c\r")] = True
_WORDS = ~_BREAKS
_WORDS[[0x20, 0x09]] = False
#: Bytes of a phrase as it is reported: A-Z in lower case, tabs as spaces.
_SHOWN = np.arange(256, dtype=np.uint8)
_SHOWN[0x41:0x5B] += 0x20
_SHOWN[0x09] = 0x20


class Summary:
    """Counters of phrase hashes that never lose a phrase with ``least`` occurrences.

    No counter is more than ``error`` below the true count, and ``error`` stays below ``least``.
    """

    def __init__(self, least: int, always_kept: int = 1 << 20):
        self.least, self.always_kept = least, always_kept
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.mass = self.error = self.waiting = 0
        self.added: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.added.append((keys, counts))
        self.waiting += len(keys)
        if self.waiting > max(len(self.keys), self.always_kept // 4):
            self.merge()

    def merge(self) -> None:
        self.mass += sum(int(c.sum()) for _, c in self.added)
        self.keys, self.counts = total(
            np.concatenate([self.keys, *[k for k, _ in self.added]]), np.concatenate([self.counts, *[c for _, c in self.added]])
        )
        self.added, self.waiting = [], 0
        capacity = max(self.always_kept, 2 * self.mass // self.least)
        if len(self.keys) > 2 * capacity:
            lower = int(np.partition(self.counts, -capacity - 1)[-capacity - 1])
            if self.error + lower < self.least:  # otherwise the summary has to grow
                left = self.counts > lower
                self.keys, self.counts = self.keys[left], self.counts[left] - lower
                self.error += lower

    def frequent(self) -> np.ndarray:
        """Hashes of all phrases with ``least`` occurrences, and perhaps of some with fewer."""
        self.merge()
        return self.keys[self.counts >= self.least - self.error]


def total(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, in order, with the sum of its counts."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(counts[order], first).astype(np.int64) if len(first) else counts[:0].astype(np.int64)


class _Phrases:
    """Hashes of all phrases of a batch of texts, with the first word of each, for one number of words after the other."""

    def __init__(self, texts: pa.Array, groups: np.ndarray, most_words: int):
        self.words = split_words(texts, _WORDS)
        self.data = text_bytes(texts)[0]
        row = self.words.rows
        piece = np.searchsorted(np.flatnonzero(_BREAKS[self.data]), self.words.starts)
        new = np.flatnonzero((piece[1:] != piece[:-1]) | (row[1:] != row[:-1])) + 1
        offsets = np.concatenate([[0], new, [len(row)]]) if len(row) else np.zeros(1, np.int64)
        self.found = []
        for n in range(1, most_words + 1):
            hashes, at = ngrams(self.words.hashes, offsets, n)
            self.found.append((mix(hashes ^ groups[row[at]]), at))

    def text(self, at: np.ndarray, n: int) -> pa.Array:
        """The ``n`` words from each position on, with one space between them."""
        word = (at[:, None] + np.arange(n)).ravel()
        begin, size = self.words.starts[word], self.words.ends[word] - self.words.starts[word]
        size[np.arange(len(word)) % n < n - 1] += 1  # within a piece, a space or tab follows
        ends = np.concatenate([[0], np.cumsum(size)])
        shown = _SHOWN[self.data[np.repeat(begin - ends[:-1], size) + np.arange(ends[-1])]]
        offsets = ends[::n].astype(np.int64)
        return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(shown))


def _partition(keys: np.ndarray, partitions: int) -> np.ndarray:
    return ((keys >> np.uint64(40)) % np.uint64(partitions)).astype(np.int64)


class _Filter:
    """A Bloom filter of bounded size, one slice for each hash partition."""

    def __init__(self, bits: list[bytes]):
        sizes = np.array([8 * len(b) for b in bits], np.int64)
        self.start, self.mask = np.cumsum(sizes) - sizes, (sizes - 1).astype(np.uint64)
        self.bits = np.frombuffer(b"".join(bits), np.uint8)

    @staticmethod
    def places(keys: np.ndarray, mask: np.ndarray | np.uint64) -> tuple[np.ndarray, np.ndarray]:
        return (keys & mask).astype(np.int64), (mix(keys) & mask).astype(np.int64)

    @classmethod
    def slice_of(cls, keys: np.ndarray, most_bytes: int) -> bytes:
        size = 8
        while size < 16 * len(keys) and size < 4 * most_bytes:
            size *= 2
        bits = np.zeros(size, bool)
        for place in cls.places(keys, np.uint64(size - 1)):
            bits[place] = True
        return np.packbits(bits, bitorder="little").tobytes()

    def holds(self, keys: np.ndarray) -> np.ndarray:
        part = _partition(keys, len(self.start))
        hit = np.ones(len(keys), bool)
        for place in self.places(keys, self.mask[part]):
            place += self.start[part]
            hit &= (self.bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 > 0
        return hit


def _frequent_phrases(texts: DataFrame, most_words: int, least_count: int, filter_bytes: int) -> _Filter:
    """First pass: which phrases may have ``least_count`` occurrences."""
    partitions = packets.bucket_count(texts)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            groups = batch.column(2).to_numpy(zero_copy_only=False).astype(np.uint64)
            for a, b in slices(batch.column(0)):
                found = _Phrases(batch.column(0).slice(a, b - a), groups[a:b], most_words)
                held += [keys for keys, _ in found.found]
                size += len(found.data)
                if size > _GATHER_BYTES:
                    yield pack(held)
                    held, size = [], 0
        if held:
            yield pack(held)

    def pack(held: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(held), return_counts=True)
        return packets.pack(_partition(keys, partitions), [keys, counts.astype(np.uint32)])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries: dict[int, Summary] = defaultdict(lambda: Summary(least_count))
        for batch in batches:
            for bucket, keys, counts in zip(*[c.to_pylist() for c in batch.columns]):
                summaries[bucket].add(np.frombuffer(keys, np.uint64), np.frombuffer(counts, np.uint32))
        for bucket in list(summaries):
            bits = _Filter.slice_of(summaries.pop(bucket).frequent(), filter_bytes // partitions)
            yield pa.RecordBatch.from_pylist([{"bucket": bucket, "bits": bits}])

    sent = texts.mapInArrow(send, packets.schema(2)).repartitionById(partitions, "bucket")
    bits = {r.bucket: bytes(r.bits) for r in sent.mapInArrow(merge, "bucket bigint, bits binary").toLocalIterator()}
    return _Filter([bits.get(i, b"\0") for i in range(partitions)])


def count_phrases(
    docs: DataFrame, text: str = "text", group: str = "lang", most_words: int = 3, least_count: int = 10, filter_bytes: int = 64 << 20
) -> DataFrame:
    """Exact counts of all phrases of up to ``most_words`` words that occur ``least_count`` times in their group.

    Columns: group, words (how many the phrase has), phrase and count.  One more
    row for each group has 0 words, no phrase, and the number of all words.

    Texts are split at ``. , ; : ! ?`` and line breaks, and phrases stay within
    the pieces; words stand between spaces and tabs, with A-Z lower-cased.  Null
    texts count as empty and null groups as ``und``.

    Tasks of the second pass know the survivors of the first by a filter of at
    most ``filter_bytes``.  What it lets pass by mistake is counted and then
    dropped, so a table too large for it takes longer but loses nothing.
    ``docs`` is read twice and must give the same rows each time.
    """
    name = F.coalesce(F.col(f"`{group}`").cast("string"), F.lit("und"))
    texts = docs.select(F.col(f"`{text}`").alias("text"), name.alias("name"), F.xxhash64(name).alias("code"))
    known = texts.sparkSession.sparkContext.broadcast(_frequent_phrases(texts, most_words, least_count, filter_bytes))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column(2).to_numpy(zero_copy_only=False).astype(np.uint64)
            for a, b in slices(batch.column(0)):
                found, names = _Phrases(batch.column(0).slice(a, b - a), groups[a:b], most_words), batch.column(1).slice(a, b - a)
                row = found.words.rows
                yield rows(names, pa.nulls(b - a, pa.large_string()), found.words.counts, 0)
                for n, (keys, at) in enumerate(found.found, 1):
                    hit = known.value.holds(keys)
                    _, first, counts = np.unique(keys[hit], return_index=True, return_counts=True)
                    own = at[hit][first]
                    for c in range(0, len(own), 100_000):
                        part = slice(c, c + 100_000)
                        yield rows(names.take(pa.array(row[own[part]])), found.text(own[part], n), counts[part], n)

    def rows(names: pa.Array, phrases: pa.Array, counts: np.ndarray, n: int) -> pa.RecordBatch:
        words = pa.array(np.full(len(names), n, np.int32))
        return pa.RecordBatch.from_arrays([names, words, phrases.cast(pa.string()), pa.array(counts.astype(np.int64))], ["group", "words", "phrase", "count"])

    counted = texts.mapInArrow(count, "group string, words int, phrase string, count bigint")
    exact = counted.groupBy("group", "words", "phrase").agg(F.sum("count").alias("count"))
    return exact.where((F.col("words") == 0) | (F.col("count") >= least_count))


def find_collocations(docs: DataFrame, most_words: int = 3, least_count: int = 10, absorbed_at: int = 50, top: int = 2000, **columns) -> DataFrame:
    """The ``top`` phrases of two words or more of each group, by how strongly their words belong together.

    A phrase's strength is its count squared over the product of its two parts'
    counts, in millionths and rounded down, for the cut that gives the least
    (the first such cut).  A phrase is left out if ``absorbed_at`` percent of its
    occurrences or more lie in one longer frequent phrase.  Ties go to the higher
    count, then to the phrase that comes first in byte order.

    Columns: group, rank (from 1), phrase, count, left and right (the parts'
    counts), words (all of the group) and score.  ``columns`` and the treatment
    of texts are those of :func:`count_phrases`.
    """
    counts = count_phrases(docs, most_words=most_words, least_count=least_count, **columns).checkpoint()
    phrases = counts.where("words > 1")
    known = counts.where("words > 0")
    part = lambda side: known.select("group", F.col("phrase").alias(f"{side}_part"), F.col("count").alias(side))
    exact = lambda c: F.col(c).cast("decimal(18,0)")
    cuts = (
        phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
        .withColumn("left_part", F.expr("substring_index(phrase, ' ', cut)"))
        .withColumn("right_part", F.expr("substring_index(phrase, ' ', cut - words)"))
        .join(part("left"), ["group", "left_part"])
        .join(part("right"), ["group", "right_part"])
        .withColumn("square", exact("count") * exact("count") * F.lit(1_000_000).cast("decimal(7,0)"))
        .withColumn("product", exact("left") * exact("right"))
        .withColumn("score", F.expr("square div product"))
    )
    scored = cuts.groupBy("group", "phrase", "count").agg(F.min(F.struct("score", "cut", "left", "right")).alias("least"))
    inner = (
        phrases.where("words > 2")
        .withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
        .withColumn("end", F.explode(F.sequence(F.col("size"), F.col("words"))))
        .groupBy("group", F.expr("substring_index(substring_index(phrase, ' ', end), ' ', -size)").alias("phrase"))
        .agg(F.max("count").alias("longer"))
    )
    absorbed = F.coalesce(F.col("longer"), F.lit(0)) * 100 >= F.col("count") * absorbed_at
    best = Window.partitionBy("group").orderBy(F.desc("least.score"), F.desc("count"), "phrase")
    kept = scored.join(inner, ["group", "phrase"], "left").where(~absorbed).withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    sizes = counts.where("words = 0").select("group", F.col("count").alias("words"))
    return kept.join(sizes, "group").select("group", "rank", "phrase", "count", "least.left", "least.right", "words", "least.score")
