"""Score documents by co-training on their content and their metadata.

One logistic model sees the text alone (which words occur, and shares of
character classes and repeated words), the other the metadata columns alone.
Over some rounds each labels unlabelled documents that it is sure of for the
other one.  Held-back labels then calibrate and combine the two.

Fitting uses a bounded sample of documents, whose features Spark computes and
the driver fits; every document is scored, by the tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from georange.llm.packets import lean_column
from georange.llm.words import ALPHANUMERIC, mix, slices, split_words, text_bytes

WORD_FEATURES = 1 << 16
METADATA_FEATURES = 1 << 12

_BYTES = np.arange(256)
_LETTERS = (_BYTES >= 0x61) & (_BYTES <= 0x7A) | (_BYTES >= 0x80)
#: Character classes whose share of a text is a feature.
_CLASSES = [
    (_BYTES >= 0x41) & (_BYTES <= 0x5A),
    (_BYTES >= 0x30) & (_BYTES <= 0x39),
    np.isin(_BYTES, [0x20, *range(0x09, 0x0E)]),
    np.isin(_BYTES, [ord(c) for c in ".,;:?'\"()-"]),
    ~_LETTERS & np.isin(_BYTES, [ord(c) for c in "!#$%&*+/<=>@[]^_`{|}~\\"]),
]
CONTENT_FEATURES = WORD_FEATURES + len(_CLASSES) + 2

Entries = tuple[np.ndarray, np.ndarray, np.ndarray]


def content_features(texts: pa.Array) -> Entries:
    """Row, index and value of every feature that is not zero."""
    words = split_words(texts, ALPHANUMERIC)
    rows = words.rows
    pairs = np.unique(rows.astype(np.uint64) << np.uint64(16) | words.hashes % np.uint64(WORD_FEATURES))
    row, index = (pairs >> np.uint64(16)).astype(np.int64), (pairs % np.uint64(WORD_FEATURES)).astype(np.int64)
    data, bounds = text_bytes(texts)
    shares = []
    for kind in _CLASSES:
        total = np.append(0, np.cumsum(kind[data], dtype=np.int64))
        shares.append((total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(np.diff(bounds), 1))
    n = np.maximum(words.counts, 1)
    again = np.append(False, (words.hashes[1:] == words.hashes[:-1]) & (rows[1:] == rows[:-1]))[: len(rows)]
    shares += [np.bincount(rows, again, len(texts)) / n, np.bincount(row, minlength=len(texts)) / n]
    each = np.arange(len(texts))
    return (
        np.concatenate([row, *[each] * len(shares)]),
        np.concatenate([index, *[np.full(len(each), WORD_FEATURES + i) for i in range(len(shares))]]),
        np.concatenate([np.ones(len(row)), *shares]),
    )


def metadata_features(columns: list[pa.Array]) -> Entries:
    """One feature for each column's value; numbers count by their power of two."""
    index = []
    for i, column in enumerate(columns):
        if pa.types.is_integer(column.type) or pa.types.is_floating(column.type):
            x = pc.fill_null(column.cast(pa.float64(), safe=False), -1).to_numpy(zero_copy_only=False)
            level = np.where(x > 0, np.log2(np.maximum(np.nan_to_num(x), 1e-9)).round(), np.where(x == 0, -99, -100))
            column = pa.array(level.astype(np.int64)).cast(pa.string())
        whole = split_words(pc.fill_null(column.cast(pa.string()), "\x1f"), np.ones(256, bool))
        value = np.zeros(len(column), np.uint64)
        value[whole.rows] = whole.hashes
        index.append((mix(value + np.uint64(i + 1)) % np.uint64(METADATA_FEATURES)).astype(np.int64))
    rows = np.tile(np.arange(len(columns[0])), len(columns))
    return rows, np.concatenate(index), np.ones(len(rows))


@dataclass
class View:
    weights: np.ndarray
    intercept: float

    def margin(self, entries: Entries, rows: int) -> np.ndarray:
        row, index, value = entries
        return np.bincount(row, self.weights[index] * value, rows) + self.intercept


@dataclass
class QualityModel:
    """Two views and how much each counts."""

    content: View
    metadata: View
    columns: list[str]
    shares: tuple[float, float, float]

    def score_column(self, text: Column) -> Column:
        """A struct of content, metadata and quality: chances between 0 and 1 that a document is good."""

        @F.arrow_udf("struct<content: double, metadata: double, quality: double>")
        @lean_column
        def score(texts: pa.Array, *columns: pa.Array) -> pa.Array:
            own = [self.content.margin(content_features(texts.slice(a, b - a)), b - a) for a, b in slices(texts)]
            content = np.concatenate(own) if own else np.zeros(0)
            metadata = self.metadata.margin(metadata_features(list(columns)), len(texts)) if columns and len(texts) else np.zeros(len(texts))
            a, b, c = self.shares
            chance = lambda x: pa.array(1 / (1 + np.exp(-np.clip(x, -500, 500))))
            return pa.StructArray.from_arrays([chance(content), chance(metadata), chance(a * content + b * metadata + c)], ["content", "metadata", "quality"])

        return score(text, *[F.col(f"`{c}`") for c in self.columns])


def _lists(features, columns: list[Column], ranges=lambda column: [(0, len(column))]) -> Column:
    """Features of every row as lists; ``ranges`` tells from the first column which rows to take at a time."""

    def lists(arrays: list[pa.Array]) -> pa.Array:
        row, index, value = features(arrays)
        order = np.lexsort((index, row))
        row, index, value = row[order], index[order], value[order]
        new = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (index[1:] != index[:-1]))[: len(row)])
        value = np.add.reduceat(value, new) if len(new) else value
        offsets = pa.array(np.searchsorted(row[new], np.arange(len(arrays[0]) + 1)).astype(np.int32))
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(offsets, pa.array(index[new].astype(np.int32))), pa.ListArray.from_arrays(offsets, pa.array(value.astype(np.float32)))], ["index", "value"]
        )

    @F.arrow_udf("struct<index: array<int>, value: array<float>>")
    @lean_column
    def all_lists(*arrays: pa.Array) -> pa.Array:
        parts = [lists([x.slice(a, b - a) for x in arrays]) for a, b in ranges(arrays[0])]
        return pa.concat_arrays(parts) if parts else lists(list(arrays))

    return all_lists(*columns)


def fit(entries: Entries, labels: np.ndarray, size: int, penalty: float, steps: int = 300) -> View:
    """L1-penalised logistic regression on standardised features, by accelerated proximal steps.

    With labels of one kind only, or none, the result is a constant.
    """
    n, share = len(labels), labels.mean() if len(labels) else 0.5
    if share in (0.0, 0.5, 1.0) and (not n or share != 0.5):
        return View(np.zeros(size), {0.0: -5.0, 0.5: 0.0, 1.0: 5.0}[share])
    row, index, value = entries
    mean = np.bincount(index, value, size) / n
    deviation = np.sqrt(np.maximum(np.bincount(index, value**2, size) / n - mean**2, 0))
    pull = np.abs(np.bincount(index, value * (labels - share)[row], size)) / n
    used = np.flatnonzero((deviation > 1e-9) & (pull > penalty / 2 * deviation))  # others would stay at zero
    place = np.full(size, -1)
    place[used] = np.arange(len(used))
    some = place[index] >= 0
    row, index = row[some], place[index[some]]
    value, mean = value[some] / deviation[used][index], mean[used] / deviation[used]
    forward = lambda w: np.bincount(row, value * w[index], n) - mean @ w
    back = lambda r: (np.bincount(index, value * r[row], len(used)) - mean * r.sum()) / n
    top = np.random.default_rng(0).normal(size=len(used))
    for _ in range(12):
        top = back(forward(top / max(np.linalg.norm(top), 1e-12)))
    step = 1 / max(0.25 * 1.1 * np.linalg.norm(top), 0.25)
    w = ahead = np.zeros(len(used))
    b = ahead_b = np.log(share / (1 - share))
    t = 1.0
    for _ in range(steps):
        gap = 1 / (1 + np.exp(-np.clip(forward(ahead) + ahead_b, -500, 500))) - labels
        new = ahead - step * back(gap)
        new = np.sign(new) * np.maximum(np.abs(new) - step * penalty, 0)
        new_b = ahead_b - step * gap.mean()
        t, speed = (1 + np.sqrt(1 + 4 * t * t)) / 2, (t - 1) / ((1 + np.sqrt(1 + 4 * t * t)) / 2)
        ahead, ahead_b, w, b = new + speed * (new - w), new_b + speed * (new_b - b), new, new_b
    weights = np.zeros(size)
    weights[used] = w / deviation[used]
    return View(weights, float(b - mean @ w))


def _entries(lists: pa.ChunkedArray) -> Entries:
    lists = lists.combine_chunks()
    index = lists.field("index")
    row = np.repeat(np.arange(len(lists), dtype=np.int32), index.value_lengths().to_numpy(zero_copy_only=False))
    return row, index.flatten().to_numpy(), lists.field("value").flatten().to_numpy()


def _chosen(entries: Entries, rows: np.ndarray) -> Entries:
    """Entries of the rows that a mask chooses, numbered anew."""
    row, index, value = entries
    some = rows[row]
    return (np.cumsum(rows) - 1)[row[some]], index[some], value[some]


def co_train(
    docs: DataFrame,
    labels: DataFrame,
    metadata: list[str],
    id: str = "doc_id",
    text: str = "text",
    sample: int = 10_000,
    rounds: int = 2,
    sure: float = 0.98,
    penalty: float = 0.002,
) -> QualityModel:
    """Fit both views.  ``labels`` has the id and ``label`` (1.0 for good, 0.0 for bad).

    At most ``sample`` labelled and as many unlabelled documents are used,
    chosen by a hash of the id.  A fifth of the labelled ones only calibrates.
    Null ids and labels are ignored; of contradicting labels the lower counts.
    Without any labels every document gets the same even chance.
    """
    known = labels.where(F.col(id).isNotNull() & F.col("label").isNotNull()).groupBy(F.col(id).alias("key")).agg(F.min("label").cast("double").alias("label"))
    order = F.xxhash64("key")
    open_ = docs.select(F.col(f"`{id}`").alias("key")).where("key is not null").join(known.select("key"), "key", "left_anti")
    chosen = known.orderBy(order, "key").limit(sample).unionByName(open_.distinct().orderBy(order, "key").limit(sample).withColumn("label", F.lit(None).cast("double")))
    own = [F.col(f"m{i}") for i in range(len(metadata))]
    inputs = docs.select(F.col(f"`{id}`").alias("id"), F.col(f"`{text}`").alias("text"), *[F.col(f"`{c}`").alias(f"m{i}") for i, c in enumerate(metadata)])
    rows = (
        inputs.join(F.broadcast(chosen), F.col("id") == F.col("key"))  # both parts are limited
        .select("label", (F.pmod(F.xxhash64(F.lit("calibrate"), "key"), F.lit(5)) == 0).alias("held"), _lists(lambda a: content_features(a[0]), [F.col("text")], slices).alias("c"), _lists(metadata_features, own).alias("m"))
        .toArrow()
    )
    labels_, keys = rows["label"].to_numpy(), rows["held"].to_numpy()
    entries = {"content": _entries(rows["c"]), "metadata": _entries(rows["m"])}
    size = {"content": CONTENT_FEATURES, "metadata": METADATA_FEATURES}
    labelled = ~np.isnan(labels_)
    told = {name: np.where(labelled & ~keys, labels_, np.nan) for name in entries}
    for turn in range(rounds + 1):
        views = {}
        for name, own_labels in told.items():
            some = ~np.isnan(own_labels)
            views[name] = fit(_chosen(entries[name], some), own_labels[some], size[name], penalty)
        margins = {name: view.margin(entries[name], len(rows)) for name, view in views.items()}
        if turn < rounds:
            for name, other in (("content", "metadata"), ("metadata", "content")):
                certain = ~labelled & (np.abs(margins[other]) >= np.log(sure / (1 - sure)))
                told[name] = np.where(certain, margins[other] > 0, np.where(labelled & ~keys, labels_, np.nan))
    held = labelled & keys
    both = np.stack([margins["content"][held], margins["metadata"][held]], 1)
    grid = np.indices(both.shape).reshape(2, -1)
    combined = fit((grid[0], grid[1], np.clip(both, -20, 20).ravel()), labels_[held], 2, 0.0)
    shares = (*combined.weights.tolist(), combined.intercept) if combined.weights.any() else (1.0, 0.0, 0.0)
    return QualityModel(views["content"], views["metadata"], metadata, shares)
