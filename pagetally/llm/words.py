"""Word splitting and hashing over whole Arrow text columns, without a Python loop per word.

A block of rows is one byte buffer. Tables with one entry per byte say which bytes
separate words and how letters fold; every word gets a 64-bit hash, so later steps
compare integers instead of strings. Words never reach across two rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.ones(1, np.uint64)


def byte_table(separators: str, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """(folded byte, is part of a word) for each of the 256 byte values."""
    fold = np.arange(256, dtype=np.uint8)
    if lower:
        fold[65:91] += 32
    inside = np.ones(256, bool)
    inside[[ord(c) for c in separators]] = False
    return fold, inside


BLANKS = " \t\n\v\f\r"
#: Words between ASCII blanks, as written and with A-Z in lower case.
PLAIN = byte_table(BLANKS, lower=False)
LOWER = byte_table(BLANKS, lower=True)
#: Runs of ASCII letters, digits and all non-ASCII characters, with A-Z in lower case.
LETTERS = byte_table("".join(chr(c) for c in range(128) if not chr(c).isalnum()), lower=True)


def powers(n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    global _POWERS
    while len(_POWERS) < n:
        step = np.uint64(pow(_BASE, len(_POWERS), 2**64))
        _POWERS = np.concatenate([_POWERS, _POWERS * step])
    return _POWERS[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def ranges(counts: np.ndarray) -> np.ndarray:
    """0..c-1 for each count c, one after another."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)


@dataclass
class Words:
    """The words of a block of rows; word i lies at text[start[i]:end[i]]."""

    text: np.ndarray
    rows: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """Words of each row."""
        return np.diff(self.first)

    @property
    def row(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bytes, row offsets) of consecutive rows, about ``size`` bytes at a time; NULL is empty.

    A row longer than that is a block of its own, never cut.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        yield raw[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def split_words(raw: np.ndarray, rows: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> Words:
    """Split the rows of one block into words and hash them."""
    fold, inside = table
    part = inside[raw]
    before = np.zeros(len(raw) + 1, bool)
    before[1:] = part
    before[rows] = False
    start = np.flatnonzero(part & ~before[:-1])
    after = np.zeros(len(raw) + 1, bool)
    after[:-1] = part
    after[rows] = False
    end = np.flatnonzero(part & ~after[1:]) + 1
    size = end - start
    text = fold[raw]
    if len(start):
        letters = text[part]
        at = np.cumsum(size) - size
        value = _BYTE[letters] * powers(int(size.max()))[ranges(size)]
        hashes = mix(np.add.reduceat(value, at) + size.astype(np.uint64))
    else:
        hashes = np.zeros(0, np.uint64)
    return Words(text, rows, start, end, np.searchsorted(start, rows), hashes)


def word_blocks(column: pa.Array, table: tuple[np.ndarray, np.ndarray], size: int = BLOCK_BYTES) -> Iterator[Words]:
    """The words of a text column, block by block."""
    for raw, rows in text_blocks(column, size):
        yield split_words(raw, rows, table)


def hash_words(words: list[bytes]) -> np.ndarray:
    """Hashes of single words, equal to those that ``split_words`` gives them."""
    rows = np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int64)
    raw = np.frombuffer(b"".join(words), np.uint8)
    return split_words(raw, rows, (np.arange(256, dtype=np.uint8), np.ones(256, bool))).hash


def windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and the index of each row's first run.

    A row with fewer words, but not none, has one run of all its words.
    """
    factors = powers(width + 1)[1:]
    n = len(words.hash)
    total = words.hash * factors[0]
    for k in range(1, width):
        total[: n - k] += words.hash[k:] * factors[k]
    counts = words.counts
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    out = total[np.repeat(words.first[:-1], runs) + ranges(runs)]
    for row in np.flatnonzero((counts > 0) & (counts < width)):
        own = words.hash[words.first[row] : words.first[row + 1]]
        out[first[row]] = (own * factors[: len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    return mix(out), first
