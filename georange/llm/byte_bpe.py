"""Byte-level BPE encoding and decoding of whole texts.

Texts up to ``chunk_chars`` are encoded where they lie.  Longer ones are cut
into overlapping chunks that are pre-tokenised in parallel; neighbouring chunks
are stitched at the first pre-token boundary that both see in their overlap,
and the pieces between such boundaries are encoded by separate tasks.  The ids
equal those of encoding the text in one go.

Null texts count as empty.  All other columns are kept as they are.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from georange.llm.packets import lean_column

#: How texts are split before merging; every rank file of the vocabulary family uses it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A contraction has at most this many characters; boundaries closer to a cut may be artefacts of it.
_CONTEXT = 3


def read_ranks(path: str) -> bytes:
    """The rank file's content, read once on the driver and shipped with the tasks (under 1 MB)."""
    with open(path, "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def _vocabulary(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


@lru_cache(maxsize=2)
def _encoder(ranks: bytes):
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=_vocabulary(ranks), special_tokens={})


@lru_cache(maxsize=2)
def _token_bytes(ranks: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens' bytes end to end, with each id's start and length."""
    vocabulary = _vocabulary(ranks)
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    for token, rank in vocabulary.items():
        lengths[rank] = len(token)
    flat = np.frombuffer(b"".join(sorted(vocabulary, key=vocabulary.get)), np.uint8)
    return flat, np.cumsum(lengths) - lengths, lengths


def encode_column(text: Column, ranks: bytes) -> Column:
    """Token ids of each text, encoded as one piece."""

    @F.arrow_udf("array<int>")
    @lean_column
    def encode(texts: pa.Array) -> pa.Array:
        encoder = _encoder(ranks)
        ids = [np.array(encoder.encode_ordinary(t.as_py() or ""), np.int32) for t in texts]
        offsets = np.zeros(len(ids) + 1, np.int32)
        np.cumsum([len(x) for x in ids], out=offsets[1:])
        flat = np.concatenate(ids) if ids else np.zeros(0, np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))

    return encode(text)


def decode_column(ids: Column, ranks: bytes) -> Column:
    """The bytes of each list of ids: its tokens' bytes end to end."""

    @F.arrow_udf("binary")
    @lean_column
    def decode(lists: pa.Array) -> pa.Array:
        flat, starts, lengths = _token_bytes(ranks)
        out = []
        for a in range(0, len(lists), 256):
            part = lists.slice(a, 256)
            tokens = part.flatten().to_numpy(zero_copy_only=False)
            sizes = lengths[tokens]
            ends = np.concatenate([[0], np.cumsum(sizes)])
            data = flat[np.repeat(starts[tokens] - ends[:-1], sizes) + np.arange(ends[-1])]
            counts = np.array([0 if n is None else n for n in pa.compute.list_value_length(part).to_pylist()])
            offsets = ends[np.concatenate([[0], np.cumsum(counts)])].astype(np.int64)
            column = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(part), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
            )
            out.append(column.cast(pa.binary()))
        return pa.concat_arrays(out) if out else pa.array([], pa.binary())

    return decode(ids)


def encode_texts(
    docs: DataFrame, ranks: bytes, text: str = "text", ids: str = "ids", chunk_chars: int = 32_768, overlap: int = 1_024
) -> DataFrame:
    """``docs`` with the text column replaced by its token ids.

    Row order is not kept.  A text whose overlap holds no common boundary (one
    very long word, say) stays whole across that cut.
    """
    others = [c for c in docs.columns if c != text]
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in others], F.lit(0).alias("_")).alias("other"),
        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"),
    )
    is_long = F.length("text") > chunk_chars
    short = rows.where(~is_long).select("other", encode_column(F.col("text"), ranks).alias("ids"))
    chunks = (
        rows.where(is_long)
        .withColumn("row", F.monotonically_increasing_id())
        .select("row", "other", F.posexplode(_chunks(F.col("text"), chunk_chars, overlap)).alias("k", "text"))
        .withColumn("other", F.when(F.col("k") == 0, F.col("other")))
        .repartition("row", "k")
        .withColumn("ends", _boundaries(F.col("text")))
        .withColumn("start", F.col("k").cast("long") * chunk_chars)
    )
    in_order = Window.partitionBy("row").orderBy("k")
    shared = F.array_intersect(
        F.transform(F.lag("ends").over(in_order), lambda e: (e - chunk_chars).cast("int")), F.col("ends")
    )
    pieces = (
        chunks.withColumn("cut", F.array_min(F.filter(shared, lambda e: e <= overlap)))
        .withColumn("piece", F.count("cut").over(in_order))
        .withColumn("from", F.coalesce("cut", F.lit(0)))
        .withColumn("to", F.lead("from").over(in_order) + chunk_chars)
        .withColumn("part", F.substring("text", F.col("from") + 1, F.coalesce("to", F.length("text")) - F.col("from")))
        .groupBy("row", "piece")
        .agg(
            F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("k", "part"))), lambda p: p.part), "").alias("text"),
            F.first("other", ignorenulls=True).alias("other"),
        )
    )
    long = (
        pieces.select("row", "piece", "other", encode_column(F.col("text"), ranks).alias("ids"))
        .groupBy("row")
        .agg(
            F.first("other", ignorenulls=True).alias("other"),
            F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("piece", "ids"))), lambda p: p.ids)).alias("ids"),
        )
        .select("other", "ids")
    )
    return short.unionByName(long).select(*[F.col(f"other.`{c}`") for c in others], F.col("ids").alias(ids))


def _chunks(text: Column, size: int, overlap: int) -> Column:
    @F.arrow_udf("array<string>")
    def cut(texts: pa.Array) -> pa.Array:
        found = [[t[a : a + size + overlap] for a in range(0, len(t), size)] for t in texts.to_pylist()]
        return pa.array(found, pa.list_(pa.string()))

    return cut(text)


def _boundaries(text: Column) -> Column:
    """Ends of pre-tokens in a chunk that hold in the whole text too.

    An end after white space depends on what follows, and ends next to the
    chunk's borders on what was cut off; these are left out.
    """

    @F.arrow_udf("array<int>")
    def find(texts: pa.Array) -> pa.Array:
        import regex

        pattern = regex.compile(SPLIT_PATTERN)
        found = []
        for t in texts.to_pylist():
            spans = (m.span() for m in pattern.finditer(t))
            found.append([e for s, e in spans if e > _CONTEXT and s + _CONTEXT <= len(t) and e < len(t) and not t[e - 1].isspace()])
        return pa.array(found, pa.list_(pa.int32()))

    return find(text)
