"""Passages that several documents share, word for word or nearly so.

Documents keep two kinds of seeds: a run of ``SEED_WORDS`` words out of every
``WINDOW`` consecutive ones, and likewise runs nearly as long as the shortest
passage.  Each seed is matched with the first document that has it.  A
document's matches with one earlier document are put into the best chain of
matches that run in the same order in both, and the chain is aligned stretch by
stretch to tell where the two texts agree.

Most seeds occur once in a corpus.  A first pass sends four bytes of each to tell
which may occur again; only those travel with their places.

Short seeds find passages with changed words.  Long ones find every repeated
run, also where the first documents that have its short seeds are different ones.
For edited passages, pairs of short seeds do the same: a pair that spans a changed
word leads to the first document that has both of its runs, and the words of the two
texts are compared around it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from georange.llm import packets
from georange.llm.decontamination import fingerprints
from georange.llm.row_numbers import number_rows
from georange.llm.shared_arrays import dealt, find, key_bucket, load, look_up, new_folder, save
from georange.llm.words import Words, mix, ngrams, slices, split_words
from georange.session import scratch_path

SEED_WORDS = 5
WINDOW = 4
#: Words that a passage may lose at its ends, as it is measured between seeds.
SLACK = 2 * (WINDOW - 1)
#: Words without a match that a passage may contain in a row.
LONGEST_GAP = 20
#: Pairs join one run of SEED_WORDS out of every PAIR_WINDOW with the least of the next ones past a changed word, and of those after them.
PAIR_WINDOW = 6
PAIR_STEPS = SEED_WORDS + 1, SEED_WORDS + 1 + PAIR_WINDOW
#: Words on either side of a pair that are compared, also with those up to MOST_SHIFT words further on or back.
AROUND = 100
MOST_SHIFT = 3
#: What a word between two matches takes off a chain's score; each match adds its words.
GAP_COST = 0.25

PASSAGE = "row bigint, source_row bigint, first_word bigint, last_word bigint, source_first bigint, source_last bigint, similarity double"


def _long_runs(hashes: np.ndarray, at: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Every run of ``words`` words within one text, hashed from the runs of SEED_WORDS that it consists of."""
    span = words - SEED_WORDS
    size = max(0, len(at) - span)
    total = np.zeros(size, np.uint64)
    for step in (*range(0, span, SEED_WORDS), span):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[step : step + size]
    whole = at[span:] - at[:size] == span  # positions skip the last words of a text
    return mix(total + np.uint64(words))[whole], at[:size][whole]


def _pairs(short: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of pairs of runs of SEED_WORDS within one text, and the first run of each."""
    kept, pairs, first = fingerprints(short, PAIR_WINDOW), [], []
    for step in PAIR_STEPS:
        span = step + PAIR_WINDOW - 1
        size = max(0, len(short) - span)
        least = short[step : step + size].copy()
        for i in range(step + 1, span + 1):
            np.minimum(least, short[i : i + size], out=least)
        own = kept[kept < size]
        own = own[at[own + span] - at[own] == span]
        pairs.append(mix(short[own] * np.uint64(0x9E3779B97F4A7C15) + least[own]))
        first.append(own)
    return np.concatenate(pairs), np.concatenate(first)


def _seeds(words: Words, long_words: int) -> packets.Columns:
    """Seed, text, first word in the batch and number of words of all short and long seeds, and of pairs, which have 0."""
    short, at = ngrams(words.hashes, words.offsets, SEED_WORDS)
    long, long_at = _long_runs(short, at, long_words)
    kept, long_kept = fingerprints(short, WINDOW), fingerprints(long, SLACK + 1)
    pair, paired = _pairs(short, at)
    at = np.concatenate([at[kept], long_at[long_kept], at[paired]])
    length = np.repeat(np.array([SEED_WORDS, long_words, 0], np.uint16), [len(kept), len(long_kept), len(paired)])
    return [np.concatenate([short[kept], long[long_kept], pair]), np.searchsorted(words.offsets, at, "right") - 1, at, length]


def _codes(words: Words) -> np.ndarray:
    """Two bytes of each word's hash, enough to compare runs of words."""
    return (words.hashes >> np.uint64(48)).astype(np.uint16)


def _firsts(seed: np.ndarray, row: np.ndarray, at: np.ndarray, several: np.ndarray, part: np.ndarray) -> packets.Columns:
    """The first place of each seed, and whether several documents have it."""
    order = np.lexsort((at, row, seed))
    seed, row, at, several, part = (c[order] for c in (seed, row, at, several, part))
    first = np.flatnonzero(np.append(True, seed[1:] != seed[:-1])[: len(seed)])
    last = np.append(first, len(seed))[1:] - 1
    more = np.maximum.reduceat(several, first) if len(first) else several
    return [seed[first], row[first], at[first], more | (row[first] != row[last]), part[first]]


def _send_codes(buckets: int, long_words: int):
    """Four bytes of every seed: once if a packet has it once, otherwise twice."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for a, b in slices(batch.column(0)):
                seed = _seeds(split_words(batch.column(0).slice(a, b - a)), long_words)[0]
                held.append(key_bucket(seed, buckets) << np.uint64(32) | seed & np.uint64(0xFFFFFFFF))
                size += len(seed)
                if size > packets.GATHER_BYTES // 8:
                    yield pack(held)
                    held, size = [], 0
        if held:
            yield pack(held)

    def pack(held: list[np.ndarray]) -> pa.RecordBatch:
        codes = np.sort(np.concatenate(held))
        codes = codes[np.append([True, True], codes[2:] != codes[:-2])[: len(codes)]]
        return packets.pack(codes >> np.uint64(32), [codes.astype(np.uint32)])

    return send


def _save_repeated(folder: str):
    def keep(bucket: int, columns: packets.Columns) -> Iterator[pa.RecordBatch]:
        codes = np.sort(columns[0])
        codes = np.unique(codes[1:][codes[1:] == codes[:-1]])
        save(folder, f"repeated-{bucket}", codes)
        yield pa.RecordBatch.from_pylist([{"n": len(codes)}])

    return keep


def _may_repeat(folder: str, buckets: int, seed: np.ndarray) -> np.ndarray:
    """False only for seeds that occur once in all documents."""
    found = np.zeros(len(seed), bool)
    for bucket, at in dealt(key_bucket(seed, buckets)):
        found[at] = find(load(folder, f"repeated-{bucket}"), seed[at].astype(np.uint32))[0]
    return found


def _send_firsts(folder: str, buckets: int, long_words: int):
    """What each task saw first of the seeds that may occur again; a seed that very many documents have is sent once per task and packet.

    The words of each packet's documents are saved as one part.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, texts, size, part = [], [], 0, TaskContext.get().partitionId() << 12
        for batch in batches:
            rows = batch.column(1).to_numpy(zero_copy_only=False)
            for a, b in slices(batch.column(0)):
                words = split_words(batch.column(0).slice(a, b - a))
                seed, text, at, _ = _seeds(words, long_words)
                size += len(seed)
                again = _may_repeat(folder, buckets, seed)
                seed, text, at = seed[again], text[again], at[again]
                held.append([seed, rows[a:b][text], (at - words.offsets[text]).astype(np.uint32), np.zeros(len(seed), np.uint8)])
                texts.append([rows[a:b], words.counts, _codes(words)])
                if size > packets.GATHER_BYTES // 8:
                    yield pack(held, texts, part)
                    held, texts, size, part = [], [], 0, part + 1
        if held:
            yield pack(held, texts, part)

    def pack(held: list[packets.Columns], texts: list[packets.Columns], part: int) -> pa.RecordBatch:
        rows, counts, codes = (np.concatenate(x) for x in zip(*texts))
        order, ends = np.argsort(rows), np.cumsum(counts)
        save(folder, f"words-{part}", codes)
        save(folder, f"texts-{part}", np.stack([rows, ends - counts, ends])[:, order])
        columns = [np.concatenate(x) for x in zip(*held)]
        columns = _firsts(*columns, np.full(len(columns[0]), part, np.uint32))
        return packets.pack(key_bucket(columns[0], buckets), columns)

    return send


def _save_firsts(folder: str):
    def keep(bucket: int, columns: packets.Columns) -> Iterator[pa.RecordBatch]:
        seed, row, at, several, part = _firsts(*columns)
        some = several > 0
        place = part[some].astype(np.int64) << 32 | at[some].astype(np.int64) + 1  # 0 is for unknown seeds
        save(folder, f"seeds-values-{bucket}", np.stack([row[some], place], 1))
        save(folder, f"seeds-{bucket}", seed[some])
        yield pa.RecordBatch.from_pylist([{"n": int(some.sum())}])

    return keep


@lru_cache(maxsize=200)
def _part(folder: str, part: int) -> tuple[np.ndarray, np.ndarray]:
    """The saved words of a part, and row, first and last word of its texts; few stay open."""
    return tuple(np.load(os.path.join(folder, f"{name}-{part}.npy"), mmap_mode="r") for name in ("words", "texts"))


def _windows(codes: np.ndarray, at: np.ndarray, first: np.ndarray, end: np.ndarray, around: int, outside: int) -> np.ndarray:
    """The words around each place, and ``outside`` where its text has none."""
    place = at[:, None] + np.arange(-around, around)
    within = (place >= first[:, None]) & (place < end[:, None])
    return np.where(within, codes[np.where(within, place, at[:, None])], np.int32(outside))


def _runs_around(folder: str, words: Words, codes: np.ndarray, text: np.ndarray, at: np.ndarray, source_row: np.ndarray, source: np.ndarray, part: np.ndarray) -> packets.Columns:
    """Runs of equal words around places that pairs have matched: index of the place, first word in both documents, number of words."""
    found = []
    for a in range(0, len(at), 8192):
        own = slice(a, a + 8192)
        begin = words.offsets[text[own]]
        here = _windows(codes, at[own], begin, words.offsets[text[own] + 1], AROUND, -1)
        there = np.empty((len(here), 2 * (AROUND + MOST_SHIFT)), np.int32)
        for number, rows in dealt(part[own]):
            known, texts = _part(folder, number)
            first, end = texts[1:, np.searchsorted(texts[0], source_row[own][rows])]
            there[rows] = _windows(known, first + source[own][rows], first, end, AROUND + MOST_SHIFT, -2)
        for shift in range(-MOST_SHIFT, MOST_SHIFT + 1):
            same = np.zeros((len(here), 2 * AROUND + 2), bool)
            same[:, 1:-1] = here == there[:, MOST_SHIFT + shift :][:, : 2 * AROUND]
            i, turn = np.nonzero(same[:, 1:] != same[:, :-1])
            i, turn, size = i[::2], turn[::2] - AROUND, turn[1::2] - turn[::2]
            i, turn, size = (c[size >= SEED_WORDS] for c in (i, turn, size))
            found.append([i + a, (at[own] - begin)[i] + turn, source[own][i] + turn + shift, size])
    return [np.concatenate(x) for x in zip(*found)]


def _send_matches(folder: str, buckets: int, long_words: int):
    """Each document's seeds, wherever they stand in it, with the first place of each."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(1).to_numpy(zero_copy_only=False)
            for a, b in slices(batch.column(0)):
                words = split_words(batch.column(0).slice(a, b - a))
                seed, text, at, length = _seeds(words, long_words)
                source_row, place = look_up(folder, "seeds", buckets, seed, 2).T
                row, source, part = rows[a:b][text], (place & 0xFFFFFFFF) - 1, place >> 32
                some = np.flatnonzero((place > 0) & (source_row != row))
                pairs, some = some[length[some] == 0], some[length[some] > 0]
                if len(some):
                    yield pack(row[some], source_row[some], at[some] - words.offsets[text[some]], source[some], length[some])
                if len(pairs):  # one of those that lead to the same stretch is enough
                    own = at[pairs] - words.offsets[text[pairs]]
                    near = np.stack([text[pairs], source_row[pairs], own - source[pairs], own // (AROUND // 2)])
                    pairs = pairs[np.unique(near, axis=1, return_index=True)[1]]
                    i, first, source_first, size = _runs_around(folder, words, _codes(words), *(c[pairs] for c in (text, at, source_row, source, part)))
                    yield pack(row[pairs[i]], source_row[pairs[i]], first, source_first, size)

    def pack(row: np.ndarray, source_row: np.ndarray, at: np.ndarray, source: np.ndarray, size: np.ndarray) -> pa.RecordBatch:
        bucket = key_bucket(row.astype(np.uint64) << np.uint64(33), buckets)
        return packets.pack(bucket, [row, source_row, at.astype(np.uint32), source.astype(np.uint32), size.astype(np.uint16)])

    return send


def best_chains(at: np.ndarray, source: np.ndarray, words: np.ndarray) -> list[np.ndarray]:
    """Indices of the highest-scoring matches that rise in both texts; ``at`` is sorted.

    Chains that would come next without the matches of those before them follow,
    as far as one search tells.

    The score of a chain ending in a match depends on the best one that ends
    earlier in both texts.  A Fenwick tree over the source positions keeps the
    best so far of each prefix; gap costs grow with the distance, so they split
    into a term for each end.
    """
    ends = (at.astype(float) + source) * GAP_COST / 2
    if (np.diff(source) > 0).all() and (np.diff(at) > 0).all():  # the best stretch, found by sums alone
        total = np.cumsum(words) - ends
        last = int(np.argmax(total - np.minimum.accumulate(total - words)))
        return [np.arange(int(np.argmin((total - words)[: last + 1])), last + 1)]
    place = (np.unique(source, return_inverse=True)[1] + 1).tolist()
    size = max(place)
    tree = [(-np.inf, -1)] * (size + 1)
    score, before = [0.0] * len(at), [-1] * len(at)
    waiting: list[int] = []
    positions, gains, costs = at.tolist(), words.tolist(), ends.tolist()
    for i in range(len(at)):
        if i and positions[i] != positions[i - 1]:  # matches at one position do not follow each other
            for j in waiting:
                k, entry = place[j], (score[j] + costs[j], j)
                while k <= size:
                    if entry > tree[k]:
                        tree[k] = entry
                    k += k & -k
            waiting = []
        best, k = (-np.inf, -1), place[i] - 1
        while k:
            if tree[k] > best:
                best = tree[k]
            k -= k & -k
        score[i] = gains[i] + max(0.0, best[0] - costs[i])
        before[i] = best[1] if best[0] > costs[i] else -1
        waiting.append(i)
    chains, used = [], [False] * len(at)
    for i in np.argsort(-np.array(score), kind="stable").tolist():
        if used[i]:
            continue
        chain = []
        while i >= 0 and not used[i]:
            chain.append(i)
            i = before[i]
        if i >= 0:
            break  # it relied on a match that is taken: the matches left need a search of their own
        for j in chain:
            used[j] = True
        chains.append(np.array(chain[::-1]))
    return chains


def _agreement(at: np.ndarray, source: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words that surely agree from each match of a chain on, and those of them that lie before the next match."""
    shift = np.append(0, np.cumsum(np.diff(at) != np.diff(source))) << 40  # a match vouches for its own distance only
    reach = np.maximum.accumulate(shift + at + words) - shift - at
    return reach, np.append(np.minimum(reach[:-1], np.minimum(np.diff(at), np.diff(source))), reach[-1:])


def agreeing_parts(at: np.ndarray, reach: np.ndarray, agree: np.ndarray, least_words: int, least_share: float) -> list[tuple[int, int, float]]:
    """First and last match and share of agreeing words of each part of a chain that is long and alike enough, the longest first.

    A part's surplus is its agreeing words less the share of its words that have
    to agree.  As sums from the chain's start, surpluses at a part's two ends
    tell whether it is alike enough.
    """
    found, waiting = [], [(0, len(at))]
    before = np.append(0, np.cumsum(agree[:-1]))
    start = before - least_share * at
    end = before + reach - least_share * (at + reach)
    end[at + reach < np.maximum.accumulate(at + reach)] = -np.inf  # an earlier match reaches further
    while waiting:
        a, b = waiting.pop()
        if a >= b:
            continue
        best = np.maximum.accumulate(end[a:b][::-1])  # of the last one, two, ... matches
        last = b - 1 - np.searchsorted(best, start[a:b] - 1e-6)  # the last match that a part from each one can have
        size = np.where(last >= np.arange(a, b), at[last] + reach[last] - at[a:b], 0)
        i = int(np.argmax(size))
        if size[i] >= least_words:
            first, last = a + i, int(last[i])
            found.append((first, last, (before[last] + reach[last] - before[first]) / size[i]))
            waiting += [(a, first), (last + 1, b)]
    return found


def _chain(least_words: int, least_share: float):
    def chain(bucket: int, columns: packets.Columns) -> Iterator[pa.RecordBatch]:
        order = np.lexsort((-columns[4].astype(np.int64), columns[3], columns[2], columns[1], columns[0]))
        columns = [c[order].astype(np.int64) for c in columns]
        place = np.stack(columns[:4])
        new = np.append(True, (place[:, 1:] != place[:, :-1]).any(axis=0))[: len(order)]  # the longest match of each place
        row, source_row, at, source, words = (c[new] for c in columns)
        starts = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (source_row[1:] != source_row[:-1]))[: len(row)])
        enough = np.add.reduceat(words, starts) >= least_share * least_words if len(starts) else starts > 0
        found = []
        for a, b in zip(starts[enough].tolist(), np.append(starts[1:], len(row))[enough].tolist()):
            left = np.arange(a, b)
            while words[left].sum() >= least_share * least_words:
                paths = [left[c] for c in best_chains(at[left], source[left], words[left])]
                for path in paths:
                    if len(path) == 1 and words[path[0]] < least_words:
                        left = left[:0]  # no two of the matches left are worth chaining
                        break
                    gap = np.maximum(np.diff(at[path]), np.diff(source[path])) - _agreement(at[path], source[path], words[path])[1][:-1]
                    for part in np.split(path, np.flatnonzero(gap > LONGEST_GAP) + 1):
                        reach, agree = _agreement(at[part], source[part], words[part])
                        for i, j, share in agreeing_parts(at[part], reach, agree, least_words, least_share):
                            first, last = part[i], part[j]
                            ends = at[last] + reach[j] - 1, source[last] + reach[j] - 1
                            found.append((row[a], source_row[a], at[first], ends[0], source[first], ends[1], share))
                left = np.setdiff1d(left, np.concatenate(paths), assume_unique=True)
        names = [c.split()[0] for c in PASSAGE.split(", ")]
        columns = list(zip(*found)) or [[]] * len(names)
        kinds = [pa.int64()] * 6 + [pa.float64()]
        yield pa.RecordBatch.from_arrays([pa.array(np.array(c, float if k == pa.float64() else np.int64)) for c, k in zip(columns, kinds)], names)

    return chain


def find_passages(docs: DataFrame, row: str, text: str = "text", least_words: int = 50, least_share: float = 0.6) -> DataFrame:
    """Passages of documents that an earlier one (by the unique number ``row``) has too.

    One row per passage: row, source_row, the first and last word in both
    (counted from 0) and the share of words in agreement.  Words stand between
    white space, with A-Z lower-cased.  Every run of ``least_words`` words (11
    at least) that an earlier document has is found wherever it stands in the
    document, in one passage or several that overlap; up to six words at
    its ends may be missing, and runs that are up to six words shorter are found,
    too.  Null, empty and short texts have none.

    ``docs`` is read three times and must give the same rows each time.
    """
    if least_words < SEED_WORDS + SLACK:
        raise ValueError(f"passages have {SEED_WORDS + SLACK} words at least")
    buckets = packets.bucket_count(docs)
    folder = new_folder(scratch_path(docs.sparkSession, "passage-seeds"))
    long_words = least_words - SLACK
    texts = docs.select(F.col(f"`{text}`"), F.col(f"`{row}`").cast("bigint"))
    codes = texts.mapInArrow(packets.lean(_send_codes(buckets, long_words)), packets.schema(1))
    packets.by_bucket(codes, buckets, [np.uint32], _save_repeated(folder), "n bigint").agg(F.sum("n")).collect()
    sent = texts.mapInArrow(packets.lean(_send_firsts(folder, buckets, long_words)), packets.schema(5))
    packets.by_bucket(sent, buckets, [np.uint64, np.int64, np.uint32, np.uint8, np.uint32], _save_firsts(folder), "n bigint").agg(F.sum("n")).collect()
    matches = texts.mapInArrow(packets.lean(_send_matches(folder, buckets, long_words)), packets.schema(5))
    return packets.by_bucket(matches, buckets, [np.int64, np.int64, np.uint32, np.uint32, np.uint16], _chain(long_words, least_share), PASSAGE)


def remove_passages(docs: DataFrame, text: str = "text", **limits) -> DataFrame:
    """``docs`` without the passages that an earlier document has; the first copy of each stays.

    Texts without such passages are unchanged, null texts included.  ``docs`` is
    read several times and must give the same rows each time, in any partitions.
    """
    columns, docs = docs.columns, number_rows(docs, "_row")
    buckets = packets.bucket_count(docs)
    folder = new_folder(scratch_path(docs.sparkSession, "repeated-passages"))
    numbered = docs.select(F.col(f"`{text}`").alias("text"), F.col("_row").alias("row"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, first, last = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            yield packets.pack(key_bucket(row.astype(np.uint64) << np.uint64(33), buckets), [row, first, last])

    def keep(bucket: int, columns: packets.Columns) -> Iterator[pa.RecordBatch]:
        order = np.lexsort((columns[1], columns[0]))
        save(folder, f"spans-{bucket}", np.stack([c[order] for c in columns[1:]], 1))
        save(folder, f"rows-{bucket}", columns[0][order])
        yield pa.RecordBatch.from_pylist([{"n": len(order)}])

    spans = find_passages(numbered, "row", **limits).select("row", "first_word", "last_word").mapInArrow(packets.lean(send), packets.schema(3))
    packets.by_bucket(spans, buckets, [np.int64] * 3, keep, "n bigint").agg(F.sum("n")).collect()

    @F.arrow_udf("string")
    @packets.lean_column
    def cut(texts: pa.Array, rows: pa.Array) -> pa.Array:
        out = []
        for value, row in zip(texts, rows.to_pylist()):
            bucket = int(key_bucket(np.array([row], np.uint64) << np.uint64(33), buckets)[0])
            keys = load(folder, f"rows-{bucket}")
            if not find(keys, np.array([row]))[0][0]:
                out.append(value.as_py())
                continue
            own = load(folder, f"spans-{bucket}")[np.searchsorted(keys, row) : np.searchsorted(keys, row, "right")]
            data, words, at, kept = value.as_py().encode(), split_words(pa.array([value.as_py()])), 0, []
            for first, last in own.tolist():
                kept.append(data[at : max(at, words.starts[first])])
                at = max(at, int(words.ends[last]))
            out.append(b"".join([*kept, data[at:]]).decode())
        return pa.array(out, pa.string())

    return docs.withColumn(text, cut(F.col(f"`{text}`"), F.col("_row"))).select(*[F.col(f"`{c}`") for c in columns])
