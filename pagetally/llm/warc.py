"""WARC archives of web pages: one gzip member per record, written and read in sequence.

Pages with equal payloads are stored once. The page with the smallest id is a
``response`` record with the payload; every other one is a ``revisit`` record that
names the response and keeps only the HTTP header, whose Content-Length tells the
payload's size. The reader inflates a file piece by piece, takes each record's block
by its Content-Length and compares payload and block with their SHA-1 digests.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.llm.files import open_new, open_stored, shared_uri

REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_bytes long, payload_digest string, valid boolean, payload binary"
)
_ARROW = pa.schema(
    [(n, pa.string()) for n in ("record_id", "record_type", "target_uri", "refers_to")]
    + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("valid", pa.bool_()), ("payload", pa.binary())]
)


def digest(data: bytes) -> str:
    """SHA-1 in base 32."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _head(first: str, fields: dict[str, object]) -> bytes:
    """A start line and header fields; line breaks inside values become blanks."""
    lines = [first, *(f"{k}: {' '.join(str(v).split())}" for k, v in fields.items() if v is not None)]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def record(record_id: str, url: str | None, payload: bytes | None, full: tuple[int, str], response: str | None, date: str) -> bytes:
    """One gzip member; ``payload`` is None and ``response`` an id for revisits. ``full``: payload size and digest."""
    block = _head("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": full[0]})
    if response is None:
        block += payload
    head = {
        "WARC-Type": "response" if response is None else "revisit",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Profile": None if response is None else REVISIT,
        "WARC-Refers-To": None if response is None else f"<{response}>",
        "WARC-Payload-Digest": f"sha1:{full[1]}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(_head("WARC/1.1", head) + block + b"\r\n\r\n") + packer.flush()


class MemberReader:
    """Inflates the gzip members of a stream one after another, a piece at a time."""

    def __init__(self, stream, piece: int = 1 << 16):
        self.stream, self.piece = stream, piece
        self.packed = self.plain = b""
        self.inflater = None

    def next_member(self) -> bool:
        """Go to the next member; False at the end of the stream."""
        self.packed = self.packed or self.stream.read(self.piece)
        self.inflater, self.plain = zlib.decompressobj(31), b""
        return bool(self.packed)

    def more(self) -> bool:
        """Inflate the next piece; False when the member has ended."""
        if self.inflater.eof:
            return False
        self.packed = self.packed or self.stream.read(self.piece)
        if not self.packed:
            raise EOFError("the archive ends inside a record")
        self.plain += self.inflater.decompress(self.packed, self.piece)
        self.packed = self.inflater.unused_data if self.inflater.eof else self.inflater.unconsumed_tail
        return True

    def until(self, mark: bytes) -> bytes:
        """Bytes before the next ``mark``, which is passed over."""
        while mark not in self.plain:
            if not self.more():
                raise ValueError("a record has no complete header")
        out, _, self.plain = self.plain.partition(mark)
        return out

    def pieces(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes, in pieces."""
        while size:
            if not self.plain and not self.more():
                raise ValueError("a record is shorter than its Content-Length")
            part, self.plain = self.plain[:size], self.plain[size:]
            size -= len(part)
            yield part

    def finish(self) -> bytes:
        """What is left of the member."""
        while self.more():
            pass
        return self.plain


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode().split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_stream(stream, keep_payload: bool = True) -> Iterator[dict]:
    """The records of an archive in order, as ``RECORD``'s columns."""
    reader = MemberReader(stream)
    while reader.next_member():
        head = _fields(reader.until(b"\r\n\r\n"))
        size = int(head["content-length"])
        http_head = reader.until(b"\r\n\r\n") + b"\r\n\r\n"
        of_block, of_payload, length, kept = hashlib.sha1(http_head), hashlib.sha1(), 0, []
        for part in reader.pieces(size - len(http_head)):
            of_block.update(part)
            of_payload.update(part)
            length += len(part)
            if keep_payload:
                kept.append(part)
        framed = reader.finish() == b"\r\n\r\n"
        said = {k: head[f"warc-{k}-digest"].removeprefix("sha1:") for k in ("block", "payload")}
        revisit = head["warc-type"] == "revisit"
        full = int(_fields(http_head[:-4])["content-length"])
        whole = revisit or (full == length and base64.b32encode(of_payload.digest()).decode() == said["payload"])
        yield {
            "record_id": head["warc-record-id"].strip("<>"),
            "record_type": head["warc-type"],
            "target_uri": head.get("warc-target-uri"),
            "refers_to": head["warc-refers-to"].strip("<>") if revisit else None,
            "payload_bytes": full,
            "payload_digest": said["payload"],
            "valid": framed and whole and base64.b32encode(of_block.digest()).decode() == said["block"],
            "payload": b"".join(kept) if keep_payload and not revisit else None,
        }


def write_archives(
    pages: DataFrame,
    folder: str,
    key: str = "page_id",
    url: str = "url",
    body: str = "html",
    date: str = "1970-01-01T00:00:00Z",
    smallest: int = 0,
) -> DataFrame:
    """Write a record per page and return the committed list of files.

    The payload is the body in UTF-8, empty for NULL. Payloads of fewer than
    ``smallest`` bytes are never revisits. Repeated rows of the page that holds the
    payload are responses too; a page without an id is a response unless a page with
    an id has the same payload. Record ids are ``urn:page:<key>``.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.encode(F.col(body), "UTF-8"), F.lit(b""))
    rows = pages.select(
        F.col(key).cast("string").alias("page"), F.col(key).alias("order"), F.col(url).alias("url"), payload.alias("body")
    ).withColumn("sha1", F.sha1("body"))
    copies = rows.where(F.length("body") >= smallest).groupBy("sha1").agg(F.min("order").alias("kept"), F.count("*").alias("n"))
    joined = rows.join(copies.where("n > 1").drop("n"), "sha1", "left")
    again = F.col("kept").isNotNull() & ~F.col("kept").eqNullSafe(F.col("order"))
    ready = joined.select(
        "page",
        "url",
        F.when(~again, F.col("body")).alias("body"),
        F.length("body").cast("long").alias("size"),
        "sha1",
        F.when(again, F.col("kept").cast("string")).alias("kept"),
    )
    data = shared_uri(f"{folder}/archives")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, stream, records = None, None, 0
        for batch in batches:
            if stream is None:
                name, stream = open_new(data, ".warc.gz")
            for page, link, content, size, sha1, kept in zip(*(c.to_pylist() for c in batch.columns)):
                full = size, base64.b32encode(bytes.fromhex(sha1)).decode()
                response = None if kept is None else f"urn:page:{kept}"
                stream.write(record(f"urn:page:{page or ''}", link, content, full, response, date))
                records += 1
        if stream is not None:
            stream.close()
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([records])], names=["file", "records"])

    ready.mapInArrow(write, "file string, records long").write.parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")


def read_archives(spark: SparkSession, files: DataFrame, keep_payload: bool = True) -> DataFrame:
    """All records of the listed archives (column ``file``), as ``RECORD``'s columns.

    Files are dealt over the cluster; a task reads one file at a time in sequence.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, held = [], 0
                with open_stored(name) as stream:
                    for row in read_stream(stream, keep_payload):
                        rows.append(row)
                        held += len(row["payload"] or b"") + 200
                        if held > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, _ARROW)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, _ARROW)

    tasks = max(1, files.count())
    return files.select("file").repartition(tasks, "file").mapInArrow(read, RECORD)
