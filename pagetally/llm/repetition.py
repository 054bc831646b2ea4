"""Quality rules on text that repeats itself, found with suffix arrays.

The words of a block of documents are sorted by their suffixes with prefix doubling;
later rounds sort only suffixes that still share a prefix with another one. Words
carry their document in their key and a unique mark ends each document, so no repeat
reaches into another document. Neighbours in the array with a common prefix form the
intervals of the maximal repeated substrings. The union of their spans and the longest
one decide, beside limits on length and on words in repeated short windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetally.llm.frames import evaluated_once, with_result
from pagetally.llm.words import PLAIN, Words, byte_table, mix, split_words, text_blocks

FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered", "longest_repeat")
RESULT = f"struct<{','.join(f'{f}:long' for f in FIELDS)}>"

SYMBOLS = "#*$%&|<>"
_LINES = byte_table("\n", lower=False)
_IS_SYMBOL = np.isin(np.arange(256), [ord(c) for c in SYMBOLS])


def longest_matches(keys: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest run starting there that also starts elsewhere.

    The last key must be unique.
    """
    n = len(keys)
    order = np.argsort(keys, kind="stable")
    slots = np.arange(n)
    ordered = keys[order]
    ranks, width, rank = [], 1, np.zeros(n, np.int64)
    while True:
        fresh = np.ones(len(slots), bool)
        fresh[1:] = ordered[1:] != ordered[:-1]
        rank = rank.copy()
        rank[order[slots]] = slots[np.maximum.accumulate(np.where(fresh, np.arange(len(slots)), 0))]
        ranks.append(rank)
        shared = ~fresh
        shared[:-1] |= ~fresh[1:]
        slots = slots[shared]
        if not len(slots):
            break
        place = order[slots]
        pair = rank[place] * n + rank[place + width]
        by_pair = np.argsort(pair, kind="stable")
        order[slots], ordered = place[by_pair], pair[by_pair]
        width *= 2
    common = np.zeros(n + 1, np.int64)  # of the suffixes in slots i - 1 and i
    pairs = 1 + np.flatnonzero(ranks[0][order[1:]] == ranks[0][order[:-1]])
    left, right = order[pairs - 1], order[pairs]
    for level in range(len(ranks) - 1, -1, -1):
        same = np.flatnonzero(ranks[level][left] == ranks[level][right])
        common[pairs[same]] += 1 << level
        left[same] += 1 << level
        right[same] += 1 << level
    out = np.empty(n, np.int64)
    out[order] = np.maximum(common[:-1], common[1:])
    return out


def covered(matches: np.ndarray, least: int) -> np.ndarray:
    """Whether each position lies in a repeated run of at least ``least`` words."""
    begin = np.flatnonzero(matches >= least)
    change = np.zeros(len(matches) + 1, np.int64)
    np.add.at(change, begin, 1)
    np.subtract.at(change, begin + matches[begin], 1)
    return np.cumsum(change[:-1]) > 0


def _per_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


def _repeated_lines(raw: np.ndarray, words: Words) -> np.ndarray:
    """Lines of each row that hold a word and equal an earlier line of the row."""
    lines = split_words(raw, words.rows, _LINES)
    filled = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    row = lines.row[filled]
    keys = mix(lines.hash[filled] + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first = np.unique(keys, return_index=True)
    rows = len(words.first) - 1
    return np.bincount(row, minlength=rows) - np.bincount(row[first], minlength=rows)


def measure(raw: np.ndarray, rows: np.ndarray, least: int) -> list[np.ndarray]:
    """``FIELDS`` for each row of a block."""
    words = split_words(raw, rows, PLAIN)
    row, n_rows = words.row, len(rows) - 1
    keys = np.empty(len(words.hash) + n_rows, np.uint64)
    ends = words.first[1:] + np.arange(n_rows)
    own = np.ones(len(keys), bool)
    own[ends] = False
    keys[own] = mix(words.hash + (row.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93))
    keys[ends] = mix(np.arange(n_rows, dtype=np.uint64))
    matches = longest_matches(keys) if n_rows else np.zeros(0, np.int64)
    bounds = words.first + np.arange(n_rows + 1)
    inside = PLAIN[1][raw] & ((raw & 0xC0) != 0x80)
    return [
        words.counts,
        _per_row(inside, rows),
        _per_row(_IS_SYMBOL[raw], rows),
        _repeated_lines(raw, words),
        _per_row(covered(matches, 3), bounds),
        _per_row(covered(matches, least), bounds),
        np.maximum.reduceat(matches, bounds[:-1]) if n_rows else matches,
    ]


def repetition(text: Column | str, least: int = 10) -> Column:
    """struct of counts for each whole text; NULL and texts without words have zeros.

    ``n_repeat_words`` counts words in three-word windows that occur twice or more,
    ``n_covered`` words in repeated runs of at least ``least`` words, first
    occurrences included, and ``longest_repeat`` the words of the longest repeated run.
    """

    @F.arrow_udf(RESULT)
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            blocks = [measure(raw, rows, least) for raw, rows in text_blocks(column)]
            parts = [np.concatenate([np.zeros(0, np.int64), *p]) for p in zip(*blocks)] or [[]] * len(FIELDS)
            yield pa.StructArray.from_arrays([pa.array(p, pa.int64()) for p in parts], list(FIELDS))

    return evaluated_once(count)(text)


def judge_repetition(
    docs: DataFrame,
    text: str = "text",
    result: str = "rules",
    least: int = 10,
    most_covered: float = 0.3,
    longest: int = 100,
    fewest_words: int = 50,
) -> DataFrame:
    """Add struct(counts, base_failed, kept) to every document.

    ``base_failed``: fewer than ``fewest_words`` words, or over half of the words in
    repeated three-word windows. ``kept``: not failed, at most ``most_covered`` of the
    words inside repeated runs of ``least`` words or more, and no repeated run over
    ``longest`` words. Words in such runs are also in repeated three-word windows, so
    ``most_covered`` only decides below one half.
    """
    out = with_result(docs, result, repetition(F.col(text), least))
    value = lambda f: F.col(result)[f]
    failed = (value("n_words") < fewest_words) | (100 * value("n_repeat_words") > 50 * value("n_words"))
    repeats = (value("n_covered") > most_covered * value("n_words")) | (value("longest_repeat") > longest)
    return out.withColumn(
        result,
        F.struct(*[value(f).alias(f) for f in FIELDS], failed.alias("base_failed"), (~failed & ~repeats).alias("kept")),
    )
