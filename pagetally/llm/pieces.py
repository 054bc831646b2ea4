"""SentencePiece encoding and decoding for merge-type (BPE) models.

The encoder finds the same pieces as the library without replaying every merge of
a text. An Aho-Corasick automaton gives the longest piece at each position. The
encoder takes it if merging the previous piece's and this piece's characters anew
leaves the border between them in place; otherwise it tries the next shorter piece,
and when none fits it steps back and marks the position as failed in a bitfield, so
no position is tried twice from the same state. A sequence of pieces in which all
neighbours are compatible is the one that merging produces.

No piece of a supported model holds a space mark after another character, so each
run "space marks, then other characters" is encoded on its own and remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetally.llm.frames import evaluated_once, with_result

MARK = "▁"
_RUN = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
ROWS = 500  # texts in memory at once, with their ids
RESULT = "struct<ids:array<int>,decoded:string>"


class PieceEncoder(dict):
    """Maps a run of characters to its ids, as the bytes of 32-bit integers."""

    def __init__(self, processor, remembered: int = 400_000):
        super().__init__()
        self.remembered = remembered
        self.older: dict[str, bytes] = {}
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.bytes = np.zeros(256, np.int32)
        for i in range(processor.vocab_size()):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
            elif not (processor.is_control(i) or processor.is_unknown(i)):
                self.ids[piece], self.scores[piece] = i, processor.get_score(i)
        if not self.bytes.all():
            raise ValueError("the model has no pieces for single bytes")
        if any(re.search(f"[^{MARK}]{MARK}", p) or any(c not in self.ids for c in p) for p in self.ids):
            raise ValueError("the model has pieces over word borders or characters without a piece")
        self.pairs: dict[tuple[str, str], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()

    def __missing__(self, run: str) -> bytes:
        ids = self.older.get(run)
        if ids is None:
            ids = np.array(self.encode_run(run), np.int32).tobytes()
        if len(self) >= self.remembered:
            self.older = dict(self)
            self.clear()
        if len(run) <= 64:
            self[run] = ids
        return ids

    def merge(self, text: str) -> list[str]:
        """Merge characters by the model's own rule: best score first, then leftmost."""
        parts, score = list(text), self.scores.get
        gains = [score(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
        while gains and (best := max(gains)) > -np.inf:
            i = gains.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del gains[i]
            if i:
                gains[i - 1] = score(parts[i - 1] + parts[i], -np.inf)
            if i < len(gains):
                gains[i] = score(parts[i] + parts[i + 1], -np.inf)
        return parts

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging both pieces' characters gives the two pieces again."""
        key = (left, right)
        known = self.pairs.get(key)
        if known is None:
            if len(self.pairs) >= self.remembered:
                self.pairs.clear()
            known = self.pairs[key] = self.merge(left + right) == ([left, right] if left else [right])
        return known

    def shorter(self, piece: str) -> str:
        """The longest piece that is a proper prefix of ``piece``, or nothing."""
        piece = piece[:-1]
        while piece and piece not in self.ids:
            piece = piece[:-1]
        return piece

    def encode_run(self, text: str) -> list[int]:
        """Ids of a text; characters without a piece become byte pieces."""
        if text in self.ids and self.compatible("", text):
            return [self.ids[text]]
        longest = [0] * len(text)
        for end, size in self.automaton.iter(text):
            longest[end - size + 1] = size  # matches from one start come in order of their ends
        out: list[int] = []
        at = 0
        while at < len(text):
            if longest[at]:
                to = at
                while to < len(text) and longest[to]:
                    to += 1
                out += map(self.ids.__getitem__, self.backtrack(text, longest, at, to))
                at = to
            else:
                out += self.bytes[list(text[at].encode())].tolist()
                at += 1
        return out

    def backtrack(self, text: str, longest: list[int], begin: int, end: int) -> list[str]:
        """The one sequence of pieces over text[begin:end] whose neighbours are all compatible."""
        failed = bytearray((end - begin) // 8 + 1)
        pieces: list[str] = []
        known = self.pairs.get
        at, piece = begin, text[begin : begin + longest[begin]]
        while at < end:
            last = pieces[-1] if pieces else ""
            while piece:
                to = at + len(piece) - begin
                if not failed[to >> 3] >> (to & 7) & 1:
                    fits = known((last, piece))
                    if fits or fits is None and self.compatible(last, piece):
                        break
                piece = self.shorter(piece)
            if piece:
                pieces.append(piece)
                at += len(piece)
                piece = text[at : at + longest[at]] if at < end else ""
            else:
                failed[(at - begin) >> 3] |= 1 << ((at - begin) & 7)
                piece = pieces.pop()
                at -= len(piece)
        return pieces

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text, as the library's ``encode`` gives them."""
        if not text:
            return np.zeros(0, np.int32)
        runs = _RUN.findall(MARK + text.replace(" ", MARK))
        return np.frombuffer(b"".join([self[r] for r in runs]), np.int32)


_encoders: dict[tuple[str, int], tuple] = {}


def load_encoder(model_path: str, remembered: int = 400_000) -> tuple:
    """(library's processor, encoder) of a model file, one of each per Python worker."""
    key = model_path, remembered
    if key not in _encoders:
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_file=model_path)
        _encoders[key] = processor, PieceEncoder(processor, remembered)
    return _encoders[key]


def piece_ids(text: Column | str, model_path: str, remembered: int = 400_000) -> Column:
    """struct(ids, decoded): the ids of each whole text, and the text these ids decode to.

    NULL and empty texts have no ids and decode to an empty text.
    """

    @F.arrow_udf(RESULT)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor, encoder = load_encoder(model_path, remembered)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                ids = [encoder.encode(t or "") for t in batch.slice(at, ROWS).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)])
                flat = np.concatenate([*ids, np.zeros(0, np.int32)])
                yield pa.StructArray.from_arrays(
                    [
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)),
                        pa.array([processor.decode(i.tolist()) if len(i) else "" for i in ids], pa.string()),
                    ],
                    ["ids", "decoded"],
                )

    return evaluated_once(encode)(text)


def encode_pieces(
    docs: DataFrame, model_path: str, text: str = "text", result: str = "pieces", remembered: int = 400_000
) -> DataFrame:
    """Add ``piece_ids`` of a text column to every row; repeated rows stay repeated.

    Each Python worker keeps the ids of up to twice ``remembered`` runs, also for later
    tasks: about 200 bytes each. Fewer cost time only.
    """
    return with_result(docs, result, piece_ids(F.col(text), model_path, remembered))
