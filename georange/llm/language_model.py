"""Interpolated modified Kneser-Ney model of a corpus, of order two or three.

Spark counts the n-grams; the model is a set of sorted hash arrays in a folder
that all workers share, memory-mapped by the tasks that score texts.  A whole
corpus is better scored by ``score_corpus``, which takes texts to the counts.  Its size
follows the corpus, and no task or driver ever holds it whole.  Words are
numbered first, so that an n-gram travels as a few short numbers.

Tokens are words between white space with A-Z lower-cased, and an end token
after each text.  Null texts are empty and have the end token alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from georange.llm import packets
from georange.llm.row_numbers import number_rows
from georange.llm.shared_arrays import dealt, find, key_bucket, load, look_up, narrow, new_folder, save
from georange.llm.words import MULTIPLIERS, mix, slices, split_words

_BEGIN, _END, _FIRST_WORD = np.uint64(0), np.uint64(1), 2
#: Bigrams of one first word go to this many buckets, so a very common word does not fill one.
_SPREAD = 16
#: A task that scores texts takes its trigrams in so many parts, one after the other, which bounds its memory.
_FINER = 8
#: Logarithms travel as multiples of one part in so many.
_STEPS = 1 << 28


@dataclass
class Vocabulary:
    """The distinct words of a corpus with their counts.

    Common words have small numbers, which compress well.  In each bucket, three
    rows hold the sorted hashes of its words, their numbers and their counts.
    """

    folder: str
    buckets: int
    unknown: int  # the number of all other words, above all numbers
    words: int
    total: int

    @property
    def number(self) -> type:
        return np.uint32 if self.unknown < 1 << 32 else np.uint64

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number and the count of each word."""
        distinct, place = np.unique(words, return_inverse=True)
        found = np.zeros((2, len(distinct)), np.uint64)
        found[0] = self.unknown
        for bucket, at in dealt(key_bucket(distinct, self.buckets)):
            table = load(self.folder, f"vocabulary-{bucket}")
            if table is not None:
                known, where = find(table[0], distinct[at])
                found[:, at[known]] = table[1:, where[known]]
        return found[0][place], found[1][place]


def _number_words(texts: DataFrame, path: str, buckets: int) -> Vocabulary:
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def packed() -> pa.RecordBatch:
            words, (n,) = _summed(*[np.concatenate(x) if i == 0 else [np.concatenate(x)] for i, x in enumerate(zip(*held))])
            return packets.pack(key_bucket(words, buckets), [words, n], squeezed=True)

        for batch in batches:
            for a, b in slices(batch.column(0)):
                held.append(np.unique(split_words(batch.column(0).slice(a, b - a)).hashes, return_counts=True))
                size += len(held[-1][0])
                if size > packets.GATHER_BYTES // 24:
                    yield packed()
                    held, size = [], 0
        if size:
            yield packed()

    def keep(bucket: int, columns: packets.Columns) -> Iterator[pa.RecordBatch]:
        words, (n,) = _summed(columns[0], [columns[1]])
        rank = np.empty(len(words), np.uint64)
        rank[np.argsort(-n, kind="stable")] = np.arange(len(words), dtype=np.uint64)
        save(path, f"vocabulary-{bucket}", np.stack([words, rank * np.uint64(buckets) + np.uint64(bucket + _FIRST_WORD), n.astype(np.uint64)]))
        yield pa.RecordBatch.from_pylist([{"words": len(words), "total": int(n.sum())}])

    sizes = packets.by_bucket(texts.mapInArrow(packets.lean(send), packets.schema(2)), buckets, [np.uint64, np.int64], keep, "words bigint, total bigint", squeezed=True)
    most, words, total = (x or 0 for x in sizes.agg(F.max("words"), F.sum("words"), F.sum("total")).first())
    return Vocabulary(path, buckets, _FIRST_WORD + most * buckets, words, total)


def _tokens(texts: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of each token and of the one before it, and where each text's tokens begin."""
    words = split_words(texts)
    ends = words.offsets[1:] + np.arange(len(texts))
    tokens = np.full(len(words.hashes) + len(texts), _END)
    inner = np.ones(len(tokens), bool)
    inner[ends] = False
    tokens[inner] = vocabulary.look_up(words.hashes)[0]
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    starts = ends - words.counts
    before[starts] = _BEGIN
    return tokens, before, starts


def _earlier(before: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The token two before each one; texts begin with as many begin tokens as needed."""
    earlier = np.empty_like(before)
    earlier[1:] = before[:-1]
    earlier[starts] = _BEGIN
    return earlier


def _hash(*words: np.ndarray) -> np.ndarray:
    """A hash of each n-gram, given the numbers of its first words, its second ones and so on."""
    total = np.zeros(len(words[0]), np.uint64)
    for i, w in enumerate(words):  # an order-dependent sum
        part = mix(w.astype(np.uint64))
        part *= MULTIPLIERS[i]
        total += part
    return mix(total)


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One position of each distinct key, and for every key which of these it equals."""
    order = np.argsort(keys)
    keys = keys[order]
    new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    place = np.empty(len(keys), np.int32 if len(keys) < 1 << 31 else np.int64)
    place[order] = np.cumsum(new, dtype=place.dtype) - 1
    return order[new], place


def _gram_bucket(first: np.ndarray, second: np.ndarray, buckets: int) -> np.ndarray:
    first, second = _hash(first), _hash(second)
    spread = (second >> np.uint64(50)) % np.uint64(_SPREAD) * np.uint64(max(1, buckets // _SPREAD))
    return ((first >> np.uint64(33)) + spread) % np.uint64(buckets)


def _summed(keys: np.ndarray, values: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Distinct keys in order, with the sums of their values."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], [np.add.reduceat(v[order], first) if len(first) else v for v in values]


def discounts(once: int, twice: int, thrice: int, four: int) -> tuple[float, float, float]:
    """What to take off counts of 1, 2 and more, from how many counts are 1, 2, 3 and 4.

    Corpora too small to tell get half of each count's discountable part.
    """
    if min(once, twice, thrice, four) > 0:
        y = once / (once + 2 * twice)
        found = 1 - 2 * y * twice / once, 2 - 3 * y * thrice / twice, 3 - 4 * y * four / thrice
        if all(0 < d < i + 1 for i, d in enumerate(found)):
            return found
    return 0.5, 0.75, 0.9


@dataclass
class KneserNey:
    """A trained model: where its arrays lie, and its totals."""

    folder: str
    buckets: int
    vocabulary: Vocabulary
    tokens: int
    words: int
    bigrams: int
    bigram_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    word_rest: float
    trigram_discounts: tuple[float, float, float] | None = None

    def score(self, texts: pa.Array) -> list[np.ndarray]:
        """For each text: tokens, known tokens, add-0.1 unigram score and model score, both as log10."""
        tokens, before, starts = _tokens(texts, self.vocabulary)
        count, chance = self._after_one(tokens, before)
        base = np.log10((count + 0.1) / (self.tokens + 0.1 * (self.words + 1)))
        if self.trigram_discounts:
            earlier = _earlier(before, starts)
            pairs, place = np.unique(_hash(earlier, before), return_inverse=True)
            context = look_up(self.folder, "contexts", self.buckets, pairs, 4)[place]
            counts = self._counts("trigram", _hash(earlier, before, tokens), key_bucket(pairs, self.buckets)[place])
            rest = context[:, 1:] @ np.array(self.trigram_discounts)
            longer = (self._discounted(counts, self.trigram_discounts) + rest * chance) / np.maximum(context[:, 0], 1)
            chance = np.where(context[:, 0] > 0, longer, chance)
        total = lambda x: np.add.reduceat(x, starts) if len(starts) else np.zeros(0)
        return [np.diff(np.append(starts, len(tokens))), total((count > 0).astype(np.int64)), total(base), total(np.log10(chance))]

    def _after_one(self, tokens: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The count of each token, and its chance after the one before it."""
        words, place = np.unique(np.concatenate([tokens, before]), return_inverse=True)
        # count, distinct predecessors, successors that count once, twice and more, and the sum of their counts
        rows = look_up(self.folder, "words", self.buckets, _hash(words), 6).astype(np.float64)
        own, context = rows[place[: len(tokens)]], rows[place[len(tokens) :]]
        lower = self.word_rest / (self.words + 1)
        if self.bigrams:
            lower = lower + self._discounted(own[:, 1], self.word_discounts) / self.bigrams
        followed = context[:, 5]
        rest = context[:, 2:5] @ np.array(self.bigram_discounts)
        counts = self._counts("gram", _hash(before, tokens), _gram_bucket(before, tokens, self.buckets))
        seen = followed > 0
        return own[:, 0], np.where(seen, (self._discounted(counts, self.bigram_discounts) + rest * lower) / np.maximum(followed, 1), lower)

    def _counts(self, name: str, grams: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        grams, first, place = np.unique(grams, return_index=True, return_inverse=True)
        found = np.zeros(len(grams))
        for bucket, at in dealt(buckets[first]):
            known, where = find(load(self.folder, f"{name}s-{bucket}"), grams[at])
            if known.any():
                found[at[known]] = load(self.folder, f"{name}-counts-{bucket}")[where[known]]
        return found[place]

    @staticmethod
    def _discounted(counts: np.ndarray, off: tuple[float, float, float]) -> np.ndarray:
        return np.maximum(counts - np.array([0.0, *off])[np.minimum(counts, 3).astype(np.int64)], 0)

    def base(self, texts: pa.Array) -> pa.Array:
        """A struct of n_tokens, n_known and the add-0.1 unigram score for each text."""
        words = split_words(texts)
        score = lambda n: np.log10((n + 0.1) / (self.tokens + 0.1 * (self.words + 1)))
        ends = self.tokens - self.vocabulary.total
        count = np.append(self.vocabulary.look_up(words.hashes)[1], np.uint64(0)).astype(np.float64)
        sums = [np.append(0, np.cumsum(x[:-1])) for x in (count > 0, score(count))]
        known, total = (x[words.offsets[1:]] - x[words.offsets[:-1]] for x in sums)
        columns = [words.counts + 1, known + (ends > 0), total + score(ends)]
        return pa.StructArray.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1].astype(np.int64)), pa.array(columns[2])], ["n_tokens", "n_known", "base_score"])

    def score_column(self, text: Column) -> Column:
        """A struct of n_tokens, n_known, base_score and score for each text."""

        @F.arrow_udf("struct<n_tokens: bigint, n_known: bigint, base_score: double, score: double>")
        def score(texts: pa.Array) -> pa.Array:
            parts = [self.score(texts.slice(a, b - a)) for a, b in slices(texts)]
            kinds = {"n_tokens": pa.int64(), "n_known": pa.int64(), "base_score": pa.float64(), "score": pa.float64()}
            columns = [pa.array(np.concatenate([p[i] for p in parts]) if parts else [], kind) for i, kind in enumerate(kinds.values())]
            return pa.StructArray.from_arrays(columns, list(kinds))

        return score(text)


def train(docs: DataFrame, folder: str, text: str = "text", order: int = 2) -> KneserNey:
    """Count the texts of ``docs`` and write the model of order two or three to ``folder``.

    The folder must be one that the driver and all workers can open as a local
    path (a mount of shared storage).  It is made here and must not exist.
    """
    if order not in (2, 3):
        raise ValueError("the order is 2 or 3")
    path = new_folder(folder)
    buckets = packets.bucket_count(docs)
    vocabulary = _number_words(docs.select(F.col(f"`{text}`")), path, buckets)
    number = vocabulary.number

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            texts = batch.column(0)
            for a, b in slices(texts):
                tokens, before, starts = _tokens(texts.slice(a, b - a), vocabulary)
                words = [before, tokens] if order == 2 else [before, _earlier(before, starts), tokens]
                words, counts = _distinct([w.astype(number) for w in words], [np.ones(len(tokens), np.uint32)])
                held.append(words + counts)
                size += len(counts[0])
                if size > packets.GATHER_BYTES // 8:
                    yield send(held)
                    held, size = [], 0
        if held:
            yield send(held)

    def send(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        *words, n = (np.concatenate(x) for x in zip(*held))
        words, (n,) = _distinct(words, [n])
        bucket = _gram_bucket(*words, buckets) if order == 2 else key_bucket(_hash(words[1], words[0]), buckets)
        return packets.pack(bucket, [*words, n.astype(np.uint32)], squeezed=True)

    def keep_trigrams(bucket: int, columns: packets.Columns) -> Iterator[pa.RecordBatch]:
        (before, earlier, last), (n,) = _distinct(columns[:3], [columns[3].astype(np.int64)])
        keys = _hash(earlier, before, last)
        by_key = np.argsort(keys)
        save(path, f"trigrams-{bucket}", keys[by_key])
        save(path, f"trigram-counts-{bucket}", narrow(n[by_key]))
        _save_kinds(path, "trigram", bucket, n)
        one = np.ones(len(n), np.int64)
        contexts, sums = _summed(_hash(earlier, before), [n, (n == 1) * one, (n == 2) * one, (n > 2) * one])
        save(path, f"contexts-{bucket}", contexts)
        save(path, f"contexts-values-{bucket}", narrow(np.stack(sums, 1)))
        words, counts = _distinct([before, last], [n, one])
        yield packets.pack(_gram_bucket(*words, buckets), [*words, *(c.astype(np.uint32) for c in counts)], squeezed=True)

    sent, kinds = docs.select(F.col(f"`{text}`")).mapInArrow(packets.lean(count), packets.schema(order + 1)), [number, number, np.uint32]
    if order == 3:
        sent, kinds = packets.by_bucket(sent, buckets, [number, *kinds], keep_trigrams, packets.schema(4), squeezed=True), [*kinds, np.uint32]
    model = _keep_lower_orders(sent, kinds, vocabulary)
    if order == 3:
        model.trigram_discounts = _found_discounts(path, "trigram", buckets)
    return model


def _keep_lower_orders(sent: DataFrame, kinds: list[type], vocabulary: Vocabulary) -> KneserNey:
    """Write the counts of bigrams and words, given packets of bigrams with their counts."""
    path, buckets, number = vocabulary.folder, vocabulary.buckets, vocabulary.number

    def keep_grams(bucket: int, columns: packets.Columns) -> Iterator[pa.RecordBatch]:
        (first, second), (n, *kinds) = _distinct(columns[:2], [c.astype(np.int64) for c in columns[2:]])
        # Under trigrams, a bigram counts once for each word before it; none is before a text's first.
        value = np.where(first == _BEGIN, n, kinds[0]) if kinds else n
        keys = _hash(first, second)
        by_key = np.argsort(keys)
        save(path, f"grams-{bucket}", keys[by_key])
        save(path, f"gram-counts-{bucket}", narrow(value[by_key]))
        _save_kinds(path, "gram", bucket, value)
        one = np.ones(len(n), np.int64)
        after, (count, predecessors) = _summed(second, [n, one])
        leading, (texts, *successors) = _summed(first, [(first == _BEGIN) * n, (value == 1) * one, (value == 2) * one, (value > 2) * one, value])
        none = lambda k: np.zeros(len(k), np.int64)
        columns = [np.concatenate(x) for x in zip([after, count, predecessors, *[none(after)] * 4], [leading, texts, none(leading), *successors])]
        words, sums = _summed(columns[0], columns[1:])
        yield packets.pack(key_bucket(_hash(words), buckets), [words, *sums], squeezed=True)

    def keep_words(bucket: int, columns: packets.Columns) -> Iterator[pa.RecordBatch]:
        words, sums = _summed(columns[0], columns[1:])
        begin = words == _BEGIN  # precedes each text's first token and is none itself
        keys = _hash(words)
        by_key = np.argsort(keys)
        save(path, f"words-{bucket}", keys[by_key])
        save(path, f"words-values-{bucket}", narrow(np.stack(sums, 1)[by_key]))
        kinds = [int((sums[1] == i).sum()) for i in (1, 2, 3, 4)]
        yield pa.RecordBatch.from_pylist([dict(zip("abcdefg", [int(sums[0][~begin].sum()), int((~begin).sum()), int(sums[1].sum()), *kinds]))])

    grams = packets.by_bucket(sent, buckets, kinds, keep_grams, packets.schema(7), squeezed=True)
    totals = packets.by_bucket(grams, buckets, [number, *[np.int64] * 6], keep_words, ", ".join(f"{c} bigint" for c in "abcdefg"), squeezed=True)
    tokens, words, bigrams, *kinds = (x or 0 for x in totals.agg(*[F.sum(c) for c in "abcdefg"]).first())
    word_discounts = discounts(*kinds)
    more = words - kinds[0] - kinds[1]
    rest = (kinds[0] * word_discounts[0] + kinds[1] * word_discounts[1] + more * word_discounts[2]) / bigrams if bigrams else 1.0
    return KneserNey(path, buckets, vocabulary, tokens, words, bigrams, _found_discounts(path, "gram", buckets), word_discounts, rest)


def _save_kinds(path: str, name: str, bucket: int, counts: np.ndarray) -> None:
    """Keep how many of a bucket's n-grams occur once, twice and so on."""
    save(path, f"{name}-kinds-{bucket}", np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5])


def _found_discounts(path: str, name: str, buckets: int) -> tuple[float, float, float]:
    kinds = [load(path, f"{name}-kinds-{bucket}") for bucket in range(buckets)]
    return discounts(*(int(sum(k[i] for k in kinds if k is not None)) for i in range(4)))


def score_corpus(docs: DataFrame, learn: Column, folder: str, text: str = "text") -> tuple[DataFrame, KneserNey]:
    """Train a model of order three on the texts where ``learn`` holds, and score all texts.

    Scores equal those of ``train`` and ``score_column``, but nothing looks up
    trigrams: every text's go where equal ones are counted, and only sums for each
    text return.  ``docs`` get a struct column ``likelihood`` of n_tokens, n_known,
    base_score and score; the model that comes with them knows bigrams only.
    """
    path, spark, columns = new_folder(folder), docs.sparkSession, docs.columns
    buckets = packets.bucket_count(docs)
    docs = number_rows(docs, "_row")
    learn = F.coalesce(learn, F.lit(False))
    vocabulary = _number_words(docs.where(learn).select(F.col(f"`{text}`")), path, buckets)
    number = vocabulary.number
    kinds = [number, number, number, np.int64, np.uint8]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def packed() -> pa.RecordBatch:
            columns = [np.concatenate(x) for x in zip(*held)]
            return packets.pack(_gram_bucket(columns[1], columns[0], buckets * _FINER), columns, squeezed=True)

        for batch in batches:
            rows, learnt = batch.column(1).to_numpy(), batch.column(2).to_numpy(zero_copy_only=False)
            for a, b in slices(batch.column(0)):
                tokens, before, starts = _tokens(batch.column(0).slice(a, b - a), vocabulary)
                sizes = np.diff(np.append(starts, len(tokens)))
                words = [w.astype(number) for w in (_earlier(before, starts), before, tokens)]
                held.append([*words, np.repeat(rows[a:b], sizes), np.repeat(learnt[a:b].astype(np.uint8), sizes)])
                size += len(tokens)
                if size > packets.GATHER_BYTES // 28:  # nothing merges here
                    yield packed()
                    held, size = [], 0
        if held:
            yield packed()

    def gathered(rows: Iterator) -> Iterator[tuple[int, packets.Columns]]:
        parts: dict[int, list] = {}
        for row in rows:
            parts.setdefault(row[0], []).append(row[1:])
        for bucket in sorted(parts):
            held = parts.pop(bucket)
            yield bucket, [np.concatenate([packets.expand(r[i], kind) for r in held]) for i, kind in enumerate(kinds)]

    def rows_of(batch: pa.RecordBatch) -> Iterator[tuple]:
        return zip(*[c.to_pylist() for c in batch.columns])

    def count(rows: Iterator) -> Iterator[tuple]:
        for bucket, (earlier, before, last, _, learnt) in gathered(rows):
            at = np.flatnonzero(learnt)
            first, place = _groups(_hash(earlier[at], before[at], last[at]))
            n = np.bincount(place, minlength=len(first))
            _save_kinds(path, "trigram", bucket, n)
            words, counts = _distinct([before[at[first]], last[at[first]]], [n, np.ones(len(n), np.int64)])
            yield from rows_of(packets.pack(_gram_bucket(*words, buckets), [*words, *(c.astype(np.uint32) for c in counts)], squeezed=True))

    # Both passes read the same shuffled packets: discounts must be known before texts are scored.
    sent = docs.select(F.col(f"`{text}`"), "_row", learn).mapInArrow(packets.lean(send), packets.schema(5)).repartitionById(buckets, F.floor(F.col("bucket") / _FINER).cast("int")).rdd
    pairs = spark.createDataFrame(sent.mapPartitions(packets.lean(count)), packets.schema(4), verifySchema=False)
    model = _keep_lower_orders(pairs, [number, number, np.uint32, np.uint32], vocabulary)
    off = _found_discounts(path, "trigram", buckets * _FINER)

    def score(rows: Iterator) -> Iterator[tuple]:
        texts, totals = np.zeros(0, np.int64), np.zeros(0, np.int64)  # of all parts, as most texts have trigrams in several
        for _, (earlier, before, last, row, learnt) in gathered(rows):
            first, place = _groups(_hash(earlier, before, last))
            n = np.bincount(place, learnt, len(first))
            earlier, before, last = earlier[first], before[first], last[first]
            context = _groups(_hash(earlier, before))[1]
            total = np.bincount(context, n)[context]
            rest = np.bincount(context, np.array([0.0, *off])[np.minimum(n, 3).astype(np.int64)])[context]
            chance = model._after_one(last.astype(np.uint64), before.astype(np.uint64))[1]
            chance = np.where(total > 0, (model._discounted(n, off) + rest * chance) / np.maximum(total, 1), chance)
            row, text = np.unique(row, return_inverse=True)
            sums = np.rint(np.bincount(text, np.log10(chance)[place]) * -_STEPS).astype(np.int64)
            texts, (totals,) = _summed(np.concatenate([texts, row]), [np.concatenate([totals, sums])])
        yield from rows_of(packets.pack(key_bucket(mix(texts.astype(np.uint64)), buckets), [texts, totals], squeezed=True))

    def add_up(_: int, columns: packets.Columns) -> Iterator[pa.RecordBatch]:
        row, (sums,) = _summed(columns[0], [columns[1]])
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(sums / -_STEPS)], ["_row", "_score"])

    parts = spark.createDataFrame(sent.mapPartitions(packets.lean(score)), packets.schema(2), verifySchema=False)
    scores = packets.by_bucket(parts, buckets, [np.int64, np.int64], add_up, "_row bigint, _score double", squeezed=True)

    @F.arrow_udf("struct<n_tokens: bigint, n_known: bigint, base_score: double>")
    def base(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([model.base(texts.slice(a, b - a)) for a, b in slices(texts)])

    found = docs.withColumn("_base", base(F.col(f"`{text}`")))
    likelihood = F.struct("_base.n_tokens", "_base.n_known", "_base.base_score", F.col("_score").alias("score")).alias("likelihood")
    return found.join(scores, "_row").select(*[F.col(f"`{c}`") for c in columns], likelihood), model


def _distinct(words: list[np.ndarray], counts: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Distinct n-grams with their summed counts, ordered by the first of ``words``, which packs well."""
    order = np.lexsort(words[::-1])
    words, counts = [w[order] for w in words], [c[order] for c in counts]
    if not len(order):
        return words, counts
    new = np.flatnonzero(np.append(True, np.any([w[1:] != w[:-1] for w in words], axis=0)))
    return [w[new] for w in words], [np.add.reduceat(c, new) for c in counts]
