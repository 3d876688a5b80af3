"""Token ids as length-delimited binary records, with an index for reads in any order.

A record is one document's sequence of ids, framed so that damage cannot pass
unnoticed (all numbers are little-endian and unsigned):

    length of the data, 8 bytes | masked checksum of the length, 4 bytes
    data: the ids, 2 bytes each for vocabularies up to 65,536 and else 4
    masked checksum of the data, 4 bytes

Checksums are CRC-32, rotated right by 15 bits plus a constant, so that data
which holds checksums itself does not weaken them.  The index is a Parquet table
with one row for each record.  It is what counts: files that a failed or repeated
task left behind are not listed there.  To read in random order, sort the index.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from georange.llm.words import slices

#: Words that a worker remembers with their ids before it starts anew.
_KNOWN_WORDS = 300_000
_ENCODED_WORDS = 10_000
_TEXT_BYTES = 2 << 20
_READ_BYTES = 8 << 20

INDEX = "part int, file string, offset bigint, bytes bigint, width int, key bigint, n_tokens bigint, start bigint"


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, each different word once.

    Such a tokenizer treats words between white space separately, and also what
    stands before and after a punctuation mark that follows an ASCII letter or digit.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and how many each text has; null counts as empty."""
        if len(self.known) > _KNOWN_WORDS:
            self._forget()
        texts = pc.replace_substring_regex(pc.fill_null(texts, ""), r"([0-9A-Za-z])([!,.:;?])", r"\1 \2")
        lists = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
        words = lists.flatten().dictionary_encode()
        names = words.dictionary.to_pylist()
        unknown = [w for w in names if w not in self.known]
        for a in range(0, len(unknown), _ENCODED_WORDS):  # the tokenizer's own result takes far more memory than the ids
            new = unknown[a : a + _ENCODED_WORDS]
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            found = self.tokenizer.encode(new, is_pretokenized=True, add_special_tokens=False)
            sizes = np.bincount(np.array(found.word_ids, np.int64), minlength=len(new))
            self.ids = np.append(self.ids, np.array(found.ids, np.uint32))
            self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(sizes))
        word = np.array([self.known[w] for w in names], np.int64)[words.indices.to_numpy()]
        sizes = self.ends[word + 1] - self.ends[word]
        ends = np.append(0, np.cumsum(sizes))
        ids = self.ids[np.repeat(self.ends[word] - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, np.diff(ends[np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy()))])


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> WordEncoder:
    return WordEncoder(tokenizer)


def _masked(data: bytes | memoryview) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    length = struct.pack("<Q", len(data))
    return b"".join([length, struct.pack("<I", _masked(length)), data, struct.pack("<I", _masked(data))])


def unframe(record: memoryview) -> memoryview:
    """The data of a record; raises an error if anything of it has changed."""
    length, check = struct.unpack_from("<QI", record)
    if check != _masked(record[:8]) or length != len(record) - 16:
        raise ValueError("damaged length of a record")
    data = record[12:-4]
    if struct.unpack_from("<I", record, len(record) - 4)[0] != _masked(data):
        raise ValueError("damaged data of a record")
    return data


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path within it; a path without a scheme is on a mount that every worker has."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def write_records(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Write every text's ids, each followed by ``end_id``, in ascending order of ``key`` (nulls first).

    ``tokenizer`` is the content of a tokenizer file as for :class:`WordEncoder`.
    Null texts count as empty.  Of rows with equal keys, the order depends on
    their texts only.  ``path`` must be new; it gets the record files and the index.
    """
    target = path.rstrip("/")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(tokenizer), TaskContext.get().partitionId()
        system, folder = _open(target)
        kind, out, offset, start = np.dtype(f"<u{encoder.width}"), None, 0, 0
        name = f"{part:06}-{uuid.uuid4().hex}.records"
        for batch in batches:
            for a, b in slices(batch.column(1), _TEXT_BYTES):
                if out is None:
                    system.create_dir(folder, recursive=True)
                    out = system.open_output_stream(f"{folder}/{name}")
                ids, counts = encoder.encode(batch.column(1).slice(a, b - a))
                ends = np.cumsum(counts)
                ids = np.insert(ids, ends, end_id).astype(kind)
                edges = np.append(0, ends + np.arange(1, len(ends) + 1))
                for i, j in zip(edges[:-1].tolist(), edges[1:].tolist()):
                    out.write(frame(ids[i:j].tobytes()))
                n = np.diff(edges)
                size = n * encoder.width + 16
                same = lambda value, kind: pa.array([value] * (b - a), kind)
                yield pa.RecordBatch.from_arrays(
                    [
                        same(part, pa.int32()), same(name, pa.string()), pa.array(offset + np.cumsum(size) - size), pa.array(size),
                        same(encoder.width, pa.int32()), batch.column(0).slice(a, b - a), pa.array(n), pa.array(start + edges[:-1]),
                    ],
                    [c.split()[0] for c in INDEX.split(", ")],
                )
                offset, start = offset + int(size.sum()), start + int(edges[-1])
        if out is not None:
            out.close()

    texts = docs.select(F.col(f"`{key}`").cast("bigint").alias("key"), F.col(f"`{text}`").alias("text"))
    # The last column lets Spark deal rows out that are alike in all others.
    ordered = texts.orderBy("key", F.xxhash64("text"), F.monotonically_increasing_id())
    ordered.mapInArrow(write, INDEX).write.parquet(f"{target}/index")


def record_index(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record: its key, place, n_tokens, and start, the number of ids before it in all files."""
    target = path.rstrip("/")
    index = spark.read.schema(INDEX).parquet(f"{target}/index")
    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row a file
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    placed = index.join(F.broadcast(parts), "part")
    return placed.select("key", (F.col("start") + F.col("before")).alias("start"), "n_tokens", F.concat(F.lit(f"{target}/"), "file").alias("file"), "offset", "bytes", "width")


def read_records(index: DataFrame, packed: bool = False) -> DataFrame:
    """Key, start and ids of the records that ``index`` lists, in its order; neighbours are read in one go.

    With ``packed``, ids come as bytes, four for each and little-endian, as tensors are built from.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = source = None
        for batch in batches:
            files = batch.column(2).dictionary_encode()
            file = files.indices.to_numpy()
            offset, size, width = (c.to_numpy() for c in batch.columns[3:])
            follows = (file[1:] == file[:-1]) & (offset[1:] == offset[:-1] + size[:-1])
            block = (np.cumsum(size) - size) // _READ_BYTES
            cuts = np.flatnonzero(~follows | (block[1:] != block[:-1])) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(file)]):
                if b <= a:
                    continue
                if name != (name := files.dictionary[int(file[a])].as_py()):
                    system, place = _open(name)
                    source = system.open_input_file(place)
                data = memoryview(source.read_at(int(size[a:b].sum()), int(offset[a])))
                ends = np.cumsum(size[a:b]).tolist()
                ids = [np.frombuffer(unframe(data[e - n : e]), f"<u{w}") for e, n, w in zip(ends, size[a:b].tolist(), width[a:b].tolist())]
                if packed:
                    lists = pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary())
                else:
                    offsets = np.append(0, np.cumsum([len(i) for i in ids]))
                    lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(np.concatenate(ids).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), batch.column(1).slice(a, b - a), lists], ["key", "start", "ids"])

    return index.select("key", "start", "file", "offset", "bytes", "width").mapInArrow(read, f"key bigint, start bigint, ids {'binary' if packed else 'array<int>'}")
