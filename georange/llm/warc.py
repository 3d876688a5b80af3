"""Write web captures as WARC archives and read them back as nested rows.

Every capture is a transaction of three records: the request, the response (or
a revisit of an earlier response with the same payload) and metadata.  Request
and metadata name the response's record in WARC-Concurrent-To; reading joins the
three on that identifier again.

Archives are written and read by Spark alone, so any store that Spark reaches
will do.  A record ends with two line breaks, which is how Spark's text writer
can separate records without changing them.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_END = "\r\n\r\n"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = (
    "record_id string, type string, concurrent_to string, refers_to string, target_uri string, date string, "
    "payload_bytes bigint, payload_digest string, fields map<string,string>, payload binary"
)


def sha1_base32(data: Column) -> Column:
    """Upper-case base32 of the SHA-1, five hexadecimal digits (20 bits) at a time."""
    groups = [
        F.lpad(F.conv(F.substring(F.sha1(data), i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)
    ]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)


def _record(kind: str, record_id: Column, headers: list[tuple[str, Column]], content_type: str, block: Column, date: str) -> Column:
    lines = [F.lit(f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <"), record_id, F.lit(f">\r\nWARC-Date: {date}\r\n")]
    for name, value in headers:
        lines += [F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))]
    lines += [F.lit(f"Content-Type: {content_type}\r\nContent-Length: "), F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block]
    return F.concat(*lines)


def _one_line(text: Column) -> Column:
    return F.regexp_replace(text, r"[\x00-\x20\x7F]+", "%20")


def write_archives(
    captures: DataFrame, path: str, key: str, url: str, payload: str, date: str = "2000-01-01T00:00:00Z", least_bytes: int = 0
) -> None:
    """Write all rows of ``captures`` to gzipped archives under ``path``.

    Among rows with equal payloads of at least ``least_bytes`` bytes, those with
    the largest ``key`` are responses and the others revisit it without storing
    the payload again.  Null payloads are written as empty ones, null keys and
    addresses are left out of the records.  Repeated rows are written repeatedly.
    """
    rows = captures.select(
        F.col(f"`{key}`").cast("bigint").alias("key"),
        _one_line(F.col(f"`{url}`")).alias("url"),
        F.coalesce(F.col(f"`{payload}`"), F.lit("")).alias("payload"),
        F.monotonically_increasing_id().alias("n"),
    ).withColumn("digest", sha1_base32(F.col("payload")))
    large = F.octet_length("payload") >= least_bytes
    # Grouping keeps one row for each repeated payload; a written copy lets Spark split a crowded digest in the join.
    originals = (
        rows.where(large)
        .groupBy(F.col("digest").alias("same"))
        .agg(F.max(F.struct("key", "n")).alias("original"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .select("same", "original")
        .checkpoint()
    )
    rows = rows.join(originals, large & (F.col("digest") == F.col("same")), "left")

    def identifier(part: str, key: Column, n: Column) -> Column:
        return F.concat(F.lit("urn:capture:"), F.coalesce(key.cast("string"), F.lit("")), F.lit(":"), n.cast("string"), F.lit(f":{part}"))

    response_id = identifier("response", F.col("key"), F.col("n"))
    address = ("WARC-Target-URI", F.col("url"))
    digest = ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest")))
    concurrent = ("WARC-Concurrent-To", F.concat(F.lit("<"), response_id, F.lit(">")))
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("payload").cast("string"), F.lit("\r\n\r\n"))
    host = F.coalesce(F.regexp_extract("url", r"^[^:/]+://([^/?#]+)", 1), F.lit(""))
    target = F.coalesce(F.regexp_extract("url", r"^[^:/]+://[^/?#]+(/[^#]*)", 1), F.lit(""))
    request = F.concat(F.lit("GET "), F.when(target == "", "/").otherwise(target), F.lit(" HTTP/1.1\r\nHost: "), host, F.lit("\r\n\r\n"))
    fields = F.coalesce(F.concat(F.lit("key: "), F.col("key").cast("string"), F.lit("\r\n")), F.lit(""))
    refers = F.concat(F.lit("<"), identifier("response", F.col("original.key"), F.col("original.n")), F.lit(">"))
    records = F.array(
        _record("request", identifier("request", F.col("key"), F.col("n")), [address, concurrent], "application/http; msgtype=request", request, date),
        F.when(
            F.col("original").isNull() | F.col("key").eqNullSafe(F.col("original.key")),
            _record("response", response_id, [address, digest], "application/http; msgtype=response", F.concat(head, "payload"), date),
        ).otherwise(
            _record("revisit", response_id, [address, digest, ("WARC-Refers-To", refers), ("WARC-Profile", F.lit(REVISIT_PROFILE))], "application/http; msgtype=response", head, date)
        ),
        _record("metadata", identifier("metadata", F.col("key"), F.col("n")), [address, concurrent], "application/warc-fields", fields, date),
    )
    rows.select(F.explode(records)).write.option("lineSep", _END).option("compression", "gzip").text(path)


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record.  Digests of stored payloads are computed anew; a damaged record raises an error."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for record in _parse(content.as_py(), payloads):
                    rows.append(record)
                    size += len(record["payload"] or b"")
                    if size > 16 << 20 or len(rows) == 5_000:
                        yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, _SCHEMA)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD)


_SCHEMA = pa.schema(
    [(n, pa.string()) for n in ("record_id", "type", "concurrent_to", "refers_to", "target_uri", "date")]
    + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("fields", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())]
)


class _Stream:
    """Reads a gzipped or plain archive piece by piece."""

    def __init__(self, content: bytes):
        self.content, self.at, self.buffer = memoryview(content), 0, bytearray()
        self.unzip = zlib.decompressobj(31) if content[:2] == b"\x1f\x8b" else None

    def _more(self) -> bool:
        if self.at >= len(self.content):
            return False
        part = self.content[self.at : self.at + (1 << 18)]
        self.at += len(part)
        while self.unzip and len(part):  # an archive may hold several gzip members
            self.buffer += self.unzip.decompress(part)
            part = self.unzip.unused_data
            if self.unzip.eof:
                self.unzip = zlib.decompressobj(31)
        if not self.unzip:
            self.buffer += part
        return True

    def take(self, n: int) -> bytes:
        while len(self.buffer) < n:
            if not self._more():
                raise ValueError(f"archive ends {n - len(self.buffer)} bytes too early")
        out = bytes(self.buffer[:n])
        del self.buffer[:n]
        return out

    def header(self) -> bytes | None:
        """Everything up to the next empty line, or None at the end."""
        seen = 0
        while (end := self.buffer.find(_END.encode(), max(0, seen - 3))) < 0:
            seen = len(self.buffer)
            if not self._more():
                if self.buffer.strip():
                    raise ValueError("archive ends inside a header")
                return None
        return self.take(end + 4)[:-4]


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in lines.decode().split("\r\n")[1:] if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


def _parse(content: bytes, payloads: bool) -> Iterator[dict]:
    stream = _Stream(content)
    while (head := stream.header()) is not None:
        headers = _headers(head)
        block = stream.take(int(headers["content-length"]))
        stream.take(len(_END))
        bare = lambda name: headers[name].strip("<>") if name in headers else None
        record = {
            "record_id": bare("warc-record-id"), "type": headers["warc-type"], "concurrent_to": bare("warc-concurrent-to"),
            "refers_to": bare("warc-refers-to"), "target_uri": headers.get("warc-target-uri"), "date": headers.get("warc-date"),
            "payload_bytes": None, "payload_digest": None, "fields": {}, "payload": None,
        }
        if record["type"] == "metadata":
            record["fields"] = _headers(b"\r\n" + block)
        elif record["type"] in ("response", "revisit"):
            http, _, payload = block.partition(_END.encode())
            digest = headers["warc-payload-digest"].removeprefix("sha1:")
            if record["type"] == "response":
                own = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                if own != digest:
                    raise ValueError(f"payload of {record['record_id']} does not match its digest")
            record |= {"payload_bytes": int(_headers(http)["content-length"]), "payload_digest": digest}
            record["payload"] = payload if payloads and record["type"] == "response" else None
        yield record


def read_captures(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One nested row per capture: its key, and its request, response and metadata records.

    The response of a capture is of type response or revisit.  A capture without
    request or metadata has null there; records that name an absent response
    come as a capture without response.
    """
    records = read_records(spark, path, payloads)
    each = [F.struct(*records.columns).alias("record"), F.coalesce("concurrent_to", "record_id").alias("capture")]
    of = lambda *kinds: F.first(F.when(F.col("record.type").isin(*kinds), F.col("record")), ignorenulls=True)
    captures = records.select(*each).groupBy("capture").agg(
        of("request").alias("request"), of("response", "revisit").alias("response"), of("metadata").alias("metadata")
    )
    return captures.select(F.expr("try_element_at(metadata.fields, 'key')").cast("bigint").alias("key"), "request", "response", "metadata")
