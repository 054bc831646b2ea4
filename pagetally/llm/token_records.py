"""Token ids as length-delimited binary records with an offset index.

A file is a sequence of frames: the payload's length (8 bytes, little endian), the
masked CRC-32C of that length, the payload, and the payload's masked CRC-32C. A
payload holds the ids of one document, 2 bytes each if the vocabulary allows it and
4 otherwise. The index is a Parquet table with a row per record (file, offset, size),
so a training job can read records in any order without scanning files.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetally.llm.checksums import masked_crc32c
from pagetally.llm.files import open_new, open_stored, shared_uri

NOT_ALONE = -1
INDEX = "part int, file string, offset long, size long, width int, before long, n_tokens long"


class CachedTokenizer:
    """A byte-level BPE tokenizer that encodes each distinct piece between blanks once.

    Its split pattern begins a new token at every blank before a visible character, so the
    ids of a text are those of its pieces, each with its blank. Where a blank stands before
    white space, or a special token occurs, the text goes to the tokenizer whole.
    """

    def __init__(self, path: str, remembered: int = 350_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        if any(" " in s for s in self.special):
            raise ValueError("special tokens with blanks are not supported")
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.remembered = remembered
        # Ids by piece, which stands without its blank; a first piece, which has none, stands with
        # one. NOT_ALONE marks pieces whose ids depend on the text around them.
        self.known: dict[str, bytes | int] = {}
        self.older: dict[str, bytes | int] = {}
        self.sizes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)  # a character stands for a byte
        for token, i in self.tokenizer.get_vocab().items():
            self.sizes[i] = len(token)

    def pack(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, f"<u{self.width}").tobytes() for e in encoded]

    def learn(self, pieces: list[str]) -> None:
        """Remember the ids of new pieces.

        Pieces keep their borders when joined, so hundreds are encoded as one text and
        cut apart where their bytes end.
        """
        every = " ".join(pieces)
        special = [s for s in self.special if s in every]
        rest = {p for p in pieces if not p or p[0].isspace() or special and any(s in p for s in special)}
        joined = [p for p in pieces if p not in rest] if rest else pieces
        groups = [joined[i : i + 500] for i in range(0, len(joined), 500)]
        for group, packed in zip(groups, self.pack([f" {' '.join(g)}" for g in groups])):
            ends = np.cumsum(self.sizes[np.frombuffer(packed, f"<u{self.width}")])
            lengths = np.fromiter(map(len, map(str.encode, group)), np.int64, len(group)) + 1
            cuts = [0, *((np.searchsorted(ends, np.cumsum(lengths), side="left") + 1) * self.width).tolist()]
            self.known.update(zip(group, map(packed.__getitem__, map(slice, cuts, cuts[1:]))))
        first = [p for p in rest if p[:1] == " " and not p[1:2].isspace() and not any(s in p for s in special)]
        self.known.update(dict.fromkeys(rest, NOT_ALONE))
        self.known.update(zip(first, self.pack([p[1:] for p in first])))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text."""
        pieces = [t.split(" ") for t in texts]
        for own in pieces:
            own[0] = f" {own[0]}"
        if len(self.known) > self.remembered:
            self.older, self.known = self.known, {}
        parts = [list(map(self.known.get, own)) for own in pieces]
        gaps = [[i for i, ids in enumerate(part) if ids is None] for part in parts]
        new = {own[i] for own, gap in zip(pieces, gaps) for i in gap}
        self.known.update((p, self.older[p]) for p in new if p in self.older)
        self.learn([p for p in new if p not in self.known])
        out, whole = [], []
        for own, part, gap in zip(pieces, parts, gaps):
            for i in gap:
                part[i] = self.known[own[i]]
            try:
                out.append(b"".join(part))
            except TypeError:  # a piece is NOT_ALONE
                whole.append(len(out))
                out.append(b"")
        for i, ids in zip(whole, self.pack([texts[i] for i in whole])):
            out[i] = ids
        return out


_tokenizers: dict[str, CachedTokenizer] = {}


def load_tokenizer(path: str) -> CachedTokenizer:
    """One tokenizer per file and Python worker, on the one core that a task has."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if path not in _tokenizers:
        _tokenizers[path] = CachedTokenizer(path)
    return _tokenizers[path]


def frames(payloads: list[bytes]) -> list[bytes]:
    """Payloads with lengths and checksums around them."""
    lengths = [len(p).to_bytes(8, "little") for p in payloads]
    of_length, of_payload = (masked_crc32c(x).astype("<u4") for x in (lengths, payloads))
    return [b"".join((n, a.tobytes(), p, b.tobytes())) for n, a, p, b in zip(lengths, of_length, payloads, of_payload)]


def payloads(framed: list[bytes]) -> list[bytes]:
    """Payloads of whole frames; a wrong length or checksum is an error."""
    out = [f[12:-4] for f in framed]
    if frames(out) != framed:
        raise ValueError("a record's length or checksum does not match its content")
    return out


def write_token_records(
    docs: DataFrame, folder: str, tokenizer_path: str, key: str = "doc_id", text: str = "text", end_id: int = 2
) -> DataFrame:
    """Encode every text, append ``end_id`` and write records in ascending key order.

    Returns the committed offset index (the key and ``INDEX``'s columns). NULL texts
    are empty and have the end id alone; NULL keys come first; rows with equal keys
    each keep a record, ordered by text. A task holds one batch at a time.
    """
    spark = docs.sparkSession
    data = shared_uri(f"{folder}/records")
    fields = [docs.schema[key], *T._parse_datatype_string(INDEX).fields]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        end = np.array([end_id], f"<u{tokenizer.width}").tobytes()
        part, name, stream, offset, before = TaskContext.get().partitionId(), None, None, 0, 0
        for batch in batches:
            if stream is None:
                name, stream = open_new(data, ".records")
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                ids = [x + end for x in tokenizer.encode([t or "" for t in rows.column(1).to_pylist()])]
                framed = frames(ids)
                for frame in framed:
                    stream.write(frame)
                sizes = np.array([len(f) for f in framed])
                tokens = np.array([len(x) // tokenizer.width for x in ids])
                n = len(ids)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column(0),
                        pa.array(np.full(n, part, np.int32)),
                        pa.array([name] * n, pa.string()),
                        pa.array(offset + np.cumsum(sizes) - sizes),
                        pa.array(sizes),
                        pa.array(np.full(n, tokenizer.width, np.int32)),
                        pa.array(before + np.cumsum(tokens) - tokens),
                        pa.array(tokens),
                    ],
                    names=[f.name for f in fields],
                )
                offset += int(sizes.sum())
                before += int(tokens.sum())
        if stream is not None:
            stream.close()

    ordered = docs.select(F.col(key), F.col(text)).repartitionByRange(key).sortWithinPartitions(key, text)
    ordered.mapInArrow(write, T.StructType(fields)).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records found through the index: its key column, ``start`` and ``tokens``.

    ``tokens`` are little-endian unsigned 32-bit ids; ``start`` counts the ids of all
    records before. Each task reads the records of its part of the index. The first
    position of each file is broadcast: one row per file, of which the writer makes no
    more than there are shuffle partitions.
    """
    index = spark.read.parquet(f"{folder}/index")
    key = index.schema[0]
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    until = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("part", F.coalesce(F.sum("total").over(until), F.lit(0)).alias("base"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, stream = None, None
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                framed = []
                places = (rows.column(i).to_pylist() for i in range(2, 5))
                for file, offset, size in zip(*places):
                    if file != name:
                        name, stream = file, open_stored(file, seekable=True)
                    stream.seek(offset)
                    framed.append(stream.read(size))
                widths = rows.column(5).to_pylist()
                tokens = [np.frombuffer(p, f"<u{w}").astype("<u4").tobytes() for p, w in zip(payloads(framed), widths)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), rows.column(6), pa.array(tokens, pa.binary())],
                    names=[key.name, "part", "before", "tokens"],
                )

    out = T.StructType([key, *T._parse_datatype_string("part int, before long, tokens binary").fields])
    found = index.mapInArrow(read, out).join(F.broadcast(starts), "part")
    return found.select(key.name, (F.col("base") + F.col("before")).alias("start"), "tokens")
