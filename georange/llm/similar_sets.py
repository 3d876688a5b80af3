"""Groups of documents whose word-shingle sets have a Jaccard similarity of 3/4 or more.

Sets are joined by signatures of parts of their elements.  The 64-bit domain of
shingle hashes is cut into parts, as many as the set's size band asks for, and
what a set has in one part makes a signature.  Two sets of sizes r and s that
are similar enough differ in at most (r + s) / 7 elements and so agree in every
part but as many.  It follows, without exception, that

* a set that shares too few of its parts with others has no similar set;
* of the others, only as many of their rarest parts as elements may differ,
  and one more, need be compared.

The second point keeps very common passages from bringing unlike documents
together.  Candidates are then compared in full.  Equal sets are one from the
start, so large groups of copies cost no more than one document.

Every step holds one bucket of records at a time; sets and decisions lie in
memory-mapped arrays or packets, and no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from georange.llm import packets
from georange.llm.row_numbers import number_rows
from georange.llm.shared_arrays import key_bucket, look_up, new_folder, save
from georange.llm.words import grams_at, mix, ngrams, slices, split_words
from georange.session import scratch_path

SHINGLE_WORDS = 5
#: Elements in a part on average, at most.  More would leave no part in which similar sets must agree.
_PART_ELEMENTS = 1.8
_LEAST_PARTS = 128
#: Sets of candidates that one task compares with each other.
_BLOCK = 4_000


class Sets:
    """Distinct shingle hashes of each text, in order; texts shorter than a shingle have one for all their words."""

    def __init__(self, texts: pa.Array):
        words = split_words(texts)
        hashes, at = ngrams(words.hashes, words.offsets, SHINGLE_WORDS)
        rows = np.searchsorted(words.offsets, at, "right") - 1
        counts = words.counts
        for n in range(1, SHINGLE_WORDS):
            few = np.flatnonzero(counts == n)
            hashes = np.append(hashes, grams_at(words.hashes, words.offsets[few], n) + np.uint64(n) if len(few) else few.astype(np.uint64))
            rows = np.append(rows, few)
        order = np.lexsort((hashes, rows))
        hashes, rows = hashes[order], rows[order]
        new = np.append(True, (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1]))[: len(rows)]
        self.elements = hashes[new]
        self.offsets = np.searchsorted(rows[new], np.arange(len(texts) + 1))
        self.sizes = np.diff(self.offsets)
        # Equal sets get equal names; the last bit stays free.
        sums = np.append(np.zeros(1, np.uint64), np.cumsum(mix(self.elements), dtype=np.uint64))
        self.names = mix(sums[self.offsets[1:]] - sums[self.offsets[:-1]] + self.sizes.astype(np.uint64)) & ~np.uint64(1)

    def distinct(self) -> np.ndarray:
        """One text for each different set that is not empty."""
        names, first = np.unique(self.names, return_index=True)
        return np.sort(first[self.sizes[first] > 0])

    def chosen(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All elements of the chosen texts, and which of ``rows`` each belongs to."""
        sizes = self.sizes[rows]
        owner = np.repeat(np.arange(len(rows)), sizes)
        start = np.cumsum(sizes) - sizes
        return self.elements[np.arange(len(owner)) - start[owner] + self.offsets[rows][owner]], owner


def signatures(sets: Sets, rows: np.ndarray) -> list[np.ndarray]:
    """Signatures of the chosen sets: hash, set name with the band's parity, and slack.

    The slack says in how many of its parts a set agrees with each similar one at least.
    A set compares within its own band (sizes from a power of two to the next) and,
    if similar sets may be that small, within the one below.
    """
    sizes = sets.sizes[rows]
    band = np.floor(np.log2(np.maximum(sizes, 1))).astype(np.int64)
    lower = np.flatnonzero((-(-3 * sizes // 4) < 1 << band) & (band > 0))
    found = []
    for some, level in ((np.arange(len(rows)), band), (lower, band[lower] - 1)):
        parts = np.maximum(_LEAST_PARTS, np.ceil((2 << level) / _PART_ELEMENTS)).astype(np.uint64)
        elements, owner = sets.chosen(rows[some])
        part = (elements >> np.uint64(32)) * parts[owner] >> np.uint64(32)
        first = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (owner[1:] != owner[:-1]))[: len(part)])
        if not len(first):
            continue
        of, part = owner[first], part[first]
        content = np.add.reduceat(mix(elements), first)
        own = sizes[some]
        slack = np.bincount(of, minlength=len(some)) - (own + 4 * own // 3) // 7
        code = mix(content + mix((part << np.uint64(8)) + level[of].astype(np.uint64)))
        name = sets.names[rows[some]] | (level & 1).astype(np.uint64)
        found.append((code, name[of], slack[of]))
        weak = np.flatnonzero(slack <= 0)  # too few parts to rely on: such sets are all compared with each other
        found.append((mix(level[weak].astype(np.uint64) + np.uint64(1)), name[weak], slack[weak]))
    return [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.uint64)] * 2 + [np.zeros(0, np.int64)]


def _runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal rows begin, and their lengths."""
    if not len(columns[0]):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    new = np.append(True, np.logical_or.reduce([c[1:] != c[:-1] for c in columns]))
    first = np.flatnonzero(new)
    return first, np.diff(np.append(first, len(new)))


def _send_signatures(buckets: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.uint64)
        held, size = [], 0
        for batch in batches:
            for a, b in slices(batch.column(0)):
                sets = Sets(batch.column(0).slice(a, b - a))
                rows = sets.distinct()
                rows = rows[~np.isin(sets.names[rows], seen)]
                seen = np.append(seen, sets.names[rows])
                held.append(narrow(*signatures(sets, rows)))
                size += len(held[-1][0])
                if size > packets.GATHER_BYTES // 8:
                    yield pack(held)
                    held, size, seen = [], 0, seen[-100_000:]
        if held:
            yield pack(held)

    def narrow(code: np.ndarray, name: np.ndarray, slack: np.ndarray) -> packets.Columns:
        # 40 bits tell signatures of one bucket apart; the rare mix-up only adds a candidate.
        low, high = code.astype(np.uint32), (code >> np.uint64(32)).astype(np.uint8)
        return [((code >> np.uint64(40)) % np.uint64(buckets)).astype(np.uint32), low, high, name, np.clip(slack, -1, 30_000).astype(np.int16)]

    def pack(held: list[packets.Columns]) -> pa.RecordBatch:
        bucket, *columns = [np.concatenate(x) for x in zip(*held)]
        held.clear()  # packing needs the room
        return packets.pack(bucket, columns)

    return send


def _keep_shared(buckets: int):
    """Signatures that several sets have, sent to each set with how many do."""

    def keep(bucket: int, columns: packets.Columns) -> Iterator[pa.RecordBatch]:
        low, high, name, slack = columns
        code = (np.uint64(bucket) << np.uint64(40)) | (high.astype(np.uint64) << np.uint64(32)) | low
        order = np.lexsort((name, code))
        code, name, slack = code[order], name[order], slack[order]
        once, _ = _runs(code, name)
        code, name, slack = code[once], name[once], slack[once]
        first, n = _runs(code)
        shared = np.repeat(n, n)
        some = np.flatnonzero(shared > 1)
        if len(some):
            yield packets.pack(key_bucket(name[some], buckets), [code[some], name[some], slack[some], shared[some].astype(np.uint32)])

    return keep


def _keep_rarest(buckets: int):
    """Of each set, the rarest shared signatures that similar sets cannot all lack."""

    def keep(bucket: int, columns: packets.Columns) -> Iterator[pa.RecordBatch]:
        code, name, slack, shared = columns
        order = np.lexsort((code, shared, name))
        code, name, slack = code[order], name[order], slack[order].astype(np.int64)
        first, n = _runs(name)
        rank = np.arange(len(name)) - np.repeat(first, n)
        some = np.flatnonzero(rank <= np.repeat(n, n) - slack)
        if len(some):
            yield packets.pack((code[some] >> np.uint64(40)) % np.uint64(buckets), [code[some], name[some] & ~np.uint64(1)])

    return keep


def _link_candidates(bucket: int, columns: packets.Columns) -> Iterator[pa.RecordBatch]:
    order = np.lexsort((columns[1], columns[0]))
    code, name = (c[order] for c in columns)
    first, n = _runs(code)
    least = np.repeat(name[first], n)
    pairs = np.unique(np.stack([name, least])[:, name != least], axis=1)
    yield _edges(pairs[0], pairs[1])


def _edges(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])


def components(edges: DataFrame) -> DataFrame:
    """The smallest name that each name (columns a and b) is connected with: columns name and root.

    Every step links all neighbours of a name to the smallest among them, first
    the larger ones, then the smaller ones, until only stars are left.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("of"), F.least("a", "least").alias("least"))
        large = both.where("b > a").join(least, F.col("a") == F.col("of")).select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("least"))
        small = large.join(least, F.col("a") == F.col("of"))
        edges = small.select("a", F.col("least").alias("b")).unionByName(small.select(F.col("b").alias("a"), F.col("least").alias("b"))).where("a <> b").distinct().checkpoint()
        before, state = state, edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("name"), F.col("b").alias("root")).unionByName(edges.select("b").distinct().select(F.col("b").alias("name"), F.col("b").alias("root")))


def _table(rows: DataFrame, folder: str, name: str, buckets: int) -> None:
    """Save rows (a name, then numbers) as arrays to look up by name."""
    width = len(rows.columns) - 1

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, *values = (c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns)
            key = key.view(np.uint64)
            yield packets.pack(key_bucket(key, buckets), [key, *values])

    def keep(bucket: int, columns: packets.Columns) -> Iterator[pa.RecordBatch]:
        order = np.argsort(columns[0])
        save(folder, f"{name}-values-{bucket}", np.stack([c[order] for c in columns[1:]], 1))
        save(folder, f"{name}-{bucket}", columns[0][order])
        yield pa.RecordBatch.from_pylist([{"n": len(order)}])

    sent = rows.mapInArrow(packets.lean(send), packets.schema(width + 1))
    packets.by_bucket(sent, buckets, [np.uint64, *[np.int64] * width], keep, "n bigint").agg(F.sum("n")).collect()


def _send_sets(folder: str, buckets: int):
    """Sets that have candidates, sent to where their family is compared; a large family in pairs of blocks."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(0)):
                sets = Sets(batch.column(0).slice(a, b - a))
                rows = sets.distinct()
                family, size = look_up(folder, "families", buckets, sets.names[rows], 2).T
                rows, family, size = (x[size > 0] for x in (rows, family, size))
                blocks = -(-size // _BLOCK)
                own = (mix(sets.names[rows]) % np.maximum(blocks, 1).astype(np.uint64)).astype(np.int64)
                copy = np.repeat(np.arange(len(rows)), blocks)
                other = np.arange(len(copy)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
                low, high = np.minimum(own[copy], other), np.maximum(own[copy], other)
                group = mix(family[copy].view(np.uint64) + mix((low << 32 | high).astype(np.uint64)))
                elements, owner = sets.chosen(rows[copy])
                if len(elements):
                    yield packets.pack(key_bucket(group[owner], buckets), [group[owner], sets.names[rows[copy]][owner], elements])

    return send


def _link_similar(bucket: int, columns: packets.Columns) -> Iterator[pa.RecordBatch]:
    order = np.lexsort((columns[2], columns[1], columns[0]))
    group, name, element = (c[order] for c in columns)
    once, _ = _runs(group, name, element)  # copies of a set come from several tasks
    group, name, element = group[once], name[once], element[once]
    starts, n = _runs(group)
    links: list[tuple[int, int]] = []
    for a, b in zip(starts.tolist(), (starts + n).tolist()):
        first, sizes = _runs(name[a:b])
        links += _connected(name[a:b][first], element[a:b], sizes)
    pairs = np.array(links, np.uint64).reshape(-1, 2)
    yield _edges(np.ascontiguousarray(pairs[:, 0]), np.ascontiguousarray(pairs[:, 1]))


def _connected(names: np.ndarray, elements: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all sets which chains of similar sets connect.

    From each set reached, only sets not reached yet are compared.
    """
    starts = np.cumsum(sizes) - sizes
    own = lambda i: elements[starts[i] : starts[i] + sizes[i]]
    left, flat = np.arange(len(names)), elements
    links = []
    while len(left):
        queue, root = [int(left[0])], int(left[0])
        drop = np.zeros(len(left), bool)
        drop[0] = True
        while True:
            if drop.any():
                flat = flat[np.repeat(~drop, sizes[left])]
                left = left[~drop]
            if not queue or not len(left):
                break
            at = queue.pop()
            this = own(at)
            inside = np.minimum(np.searchsorted(this, flat), len(this) - 1)
            both = np.add.reduceat((this[inside] == flat).astype(np.int64), np.cumsum(sizes[left]) - sizes[left])
            drop = 100 * both >= 75 * (len(this) + sizes[left] - both)
            for i in left[drop].tolist():
                queue.append(i)
                links.append((int(names[i]), int(names[root])))
    return links


def _sizes_and_names(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Size and name of each text's set; the elements of one slice of texts at a time are in memory."""
    sizes, names = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.uint64)
    for a, b in slices(texts):
        sets = Sets(texts.slice(a, b - a))
        sizes[a:b], names[a:b] = sets.sizes, sets.names
        del sets  # before the next slice's are made
    return sizes, names


def _features(text: Column) -> Column:
    @F.arrow_udf("struct<size: bigint, name: bigint>")
    @packets.lean_column
    def features(texts: pa.Array) -> pa.Array:
        sizes, names = _sizes_and_names(texts)
        return pa.StructArray.from_arrays([pa.array(sizes), pa.array(names.view(np.int64))], ["size", "name"])

    return features(text)


def group_similar(docs: DataFrame, result: str = "similar", id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with a struct column: n_shingles, component_id and is_first.

    Words stand between white space, with A-Z lower-cased.  Documents are linked
    if their sets of five-word shingles share 3/4 of their union (a shorter text
    is one shingle), and a component is everything that links connect.
    ``component_id`` is its smallest id and ``is_first`` true for one row of it.
    Texts that are null or have no words are components of their own.  Null ids
    are larger than all others; repeated rows are members like any other.

    ``docs`` is read several times and must give the same rows each time, in any
    partitions.
    """
    columns, docs = docs.columns, number_rows(docs, "_row")
    buckets = packets.bucket_count(docs)
    folder = new_folder(scratch_path(docs.sparkSession, "similar-sets"))
    texts = docs.select(F.col(f"`{text}`"))
    code, name, slack = np.uint64, np.uint64, np.int16
    sent = texts.mapInArrow(packets.lean(_send_signatures(buckets)), packets.schema(4))
    shared = packets.by_bucket(sent, buckets, [np.uint32, np.uint8, name, slack], _keep_shared(buckets), packets.schema(4))
    rarest = packets.by_bucket(shared, buckets, [code, name, slack, np.uint32], _keep_rarest(buckets), packets.schema(2))
    families = components(packets.by_bucket(rarest, buckets, [code, name], _link_candidates, "a bigint, b bigint")).checkpoint()
    sizes = families.groupBy("root").count()
    _table(families.join(sizes, "root").select("name", "root", "count"), folder, "families", buckets)
    sets = texts.mapInArrow(packets.lean(_send_sets(folder, buckets)), packets.schema(3))
    roots = components(packets.by_bucket(sets, buckets, [np.uint64] * 3, _link_similar, "a bigint, b bigint"))

    members = docs.select(F.col(f"`{id}`").cast("bigint").alias("id"), F.col("_row").alias("row"), _features(F.col(f"`{text}`")).alias("f")).where("f.size > 0")
    first = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "row")).alias("first")
    by_set = members.groupBy("f.name").agg(first, F.count(F.lit(1)).alias("copies")).join(roots, "name", "left").where("copies > 1 or root is not null")
    by_set = by_set.select("name", "first", F.coalesce("root", "name").alias("root")).checkpoint()
    by_root = by_set.groupBy("root").agg(F.min("first").alias("least"))
    decided = by_set.join(by_root, "root").select("name", F.coalesce("least.id", F.lit(0)).alias("id"), "least.row", F.when(F.col("least.none"), 1).otherwise(2).alias("state"))
    _table(decided, folder, "first", buckets)

    @F.arrow_udf("struct<n_shingles: bigint, component_id: bigint, is_first: boolean>")
    @packets.lean_column
    def decide(texts: pa.Array, ids: pa.Array, rows: pa.Array) -> pa.Array:
        sizes, names = _sizes_and_names(texts)
        first, first_row, state = look_up(folder, "first", buckets, names, 3).T
        state = np.where(sizes > 0, state, 0)
        own = pa.compute.if_else(pa.array(state > 0), pa.array(first, mask=state == 1), ids)
        alone = pa.array((state == 0) | (first_row == rows.to_numpy(zero_copy_only=False)))
        return pa.StructArray.from_arrays([pa.array(sizes), own, alone], ["n_shingles", "component_id", "is_first"])

    found = decide(F.col(f"`{text}`"), F.col(f"`{id}`").cast("bigint"), F.col("_row"))
    return docs.select(*[F.col(f"`{c}`") for c in columns if c != result], found.alias(result))
