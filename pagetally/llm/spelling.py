"""Groups of words that differ by one inserted, deleted or replaced character.

Two words that are one edit apart agree before and behind the edit. So words meet in
groups that share what lies outside a window of positions: at first the two halves of
the word; the windows of large groups are halved again until the groups are small.

Within a group, every word is compared with the sorted list of the others, going down
one banded row of the edit matrix per character. Rows of the prefix that a word shares
with its predecessor are kept, and once a row exceeds one edit, all words with the same
prefix are skipped. A row has three cells, each 0, 1 or "more", so it is stored as one
small number, and the rows of many words advance together.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetally.llm.components import stored
from pagetally.llm.frames import group_borders, whole_groups

#: Latin letters with A-Z in lower case, as Latin-1 bytes.
_WORD = re.compile(b"[a-z\xc0-\xff]+")
DISTINCT_HELD = 200_000
LARGEST_GROUP = 1000
BLOCK_ROWS = 20_000


def count_words(docs: DataFrame, text: str = "text", shortest: int = 6, fewest: int = 5) -> DataFrame:
    """(word, n) of all words with at least ``shortest`` characters and ``fewest`` occurrences.

    Words are maximal runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower
    case. NULL texts have none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            words = pa.array([w.decode("latin-1") for w in counts], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for value in batch.column(0):
                own = (value.as_py() or "").encode("latin-1", "replace").lower()
                counts.update(w for w in _WORD.findall(own) if len(w) >= shortest)
                if len(counts) > DISTINCT_HELD:
                    yield flush()
                    counts.clear()
        yield flush()

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


def _next_rows() -> np.ndarray:
    """The row after each row, for each set of matching characters under its three cells.

    Cell k of row d is the edit distance between the first d characters of one word and the
    first d - 1 + k of the other, where 2 stands for 2 or more.
    """
    out = np.zeros((27, 8), np.uint8)
    for row in product(range(3), repeat=3):
        for match in range(8):
            new: list[int] = []
            for k in range(3):
                ways = [row[k] + (not match >> k & 1), 2]
                ways += [row[k + 1] + 1] if k < 2 else []
                ways += [new[k - 1] + 1] if k else []
                new.append(min(ways))
            out[row[0] * 9 + row[1] * 3 + row[2], match] = new[0] * 9 + new[1] * 3 + new[2]
    return out


NEXT_ROW = _next_rows()
FIRST_ROW = 2 * 9 + 0 * 3 + 1
BEYOND = 26  # all three cells are 2


def near_pairs(words: list[str], group: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(i, j, characters in common before the edit) of near words in the same group.

    ``words`` are distinct within a group, sorted by group and then by characters, and have
    ``size`` or ``size`` + 1 characters. Pairs of two longer words are left out; of the
    others, pairs of equal length come in both orders and else with the shorter word first.
    """
    n = len(words)
    chars = np.frombuffer("".join(w.ljust(size + 1, "\0") for w in words).encode("utf-32-le"), np.uint32).reshape(n, size + 1)
    lengths = np.fromiter(map(len, words), np.int64, n)
    fresh = np.ones(n + 1, bool)
    fresh[1:n] = group[1:] != group[:-1]
    shared = np.zeros(n + 1, np.int64)
    shared[1:n] = (chars[1:] != chars[:-1]).argmax(1)
    shared[fresh] = 0
    # After each word, the first that does not share its first d characters.
    skip = np.empty((size + 2, n), np.int64)
    for d in range(size + 2):
        borders = np.flatnonzero(fresh | (shared < d))
        skip[d] = borders[np.searchsorted(borders, np.arange(n), side="right")]
    asked = np.flatnonzero(lengths == size)
    padded = np.full((len(asked), size + 3), np.iinfo(np.uint32).max)
    padded[:, 1 : size + 1] = chars[asked, :size]
    rows = np.full((len(asked), size + 2), FIRST_ROW, np.uint8)
    borders = np.flatnonzero(fresh)
    place = np.searchsorted(borders, asked, side="right")
    at, end = borders[place - 1], borders[place]
    q, depth = np.arange(len(asked)), np.zeros(len(asked), np.int64)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    while len(q):
        char = chars[at, depth]
        match = (padded[q, depth] == char) + 2 * (padded[q, depth + 1] == char) + 4 * (padded[q, depth + 2] == char)
        row = NEXT_ROW[rows[q, depth], match]
        depth += 1
        rows[q, depth] = row
        done, dead = depth == lengths[at], row == BEYOND
        last = np.where(depth == size, row // 3 % 3, row // 9)
        hit = done & (last < 2) & (at != asked[q])
        found.append((asked[q[hit]], at[hit]))
        moved = done | dead
        at = np.where(dead, skip[depth, at], at + done)
        depth = np.where(moved, shared[at], depth)
        open_ = at < end
        if not open_.all():
            q, at, end, depth = q[open_], at[open_], end[open_], depth[open_]
    i, j = (np.concatenate(x) for x in zip(*found))
    return i, j, (chars[i] != chars[j]).argmax(1)


#: What the words of a group share: all characters before and behind the window [low, high).
_SHARED = "concat_ws('|', low, high, left(word, low), right(word, size - high))"


def _halved(words: DataFrame) -> DataFrame:
    """Each row twice, with the lower and the upper half of its window."""
    middle = "(low + high) div 2"
    halves = F.expr(f"array(struct(low, {middle} as high), struct({middle} as low, high))")
    return words.withColumn("half", F.explode(halves)).select("word", "n", "size", F.col("half.low").cast("int").alias("low"), F.col("half.high").cast("int").alias("high"))


def _grouped(words: DataFrame, largest: int) -> DataFrame:
    """(word, n, size, low, high, part) so that near words share a part.

    A word is in the parts of its own size and, as the longer one of a pair, of one less.
    Windows of a single position are not halved: their parts hold at most a few words per
    character of the alphabet.
    """
    sizes = F.explode(F.expr("array(length(word), length(word) - 1)")).alias("size")
    open_ = _halved(words.select("word", "n", sizes).where("size > 0").selectExpr("*", "0 as low", "size as high"))
    closed = None
    while True:
        open_ = open_.withColumn("part", F.expr(_SHARED))
        held = stored(open_.groupBy("size", "part").count().where("count > 1"), "word-groups")
        small = open_.join(held.where(f"count <= {largest}").drop("count"), ["size", "part"], "left_semi")
        large = open_.join(held.where(f"count > {largest}").drop("count"), ["size", "part"], "left_semi")
        small = small.union(large.where("high - low < 2"))
        closed = small if closed is None else closed.union(small)
        if held.where(f"count > {largest}").isEmpty():
            return closed
        open_ = stored(_halved(large.where("high - low >= 2").drop("part")), "large-word-groups")


def near_words(words: DataFrame, largest: int = LARGEST_GROUP) -> DataFrame:
    """(word, n_near, best) of (word, n): how many words are one edit away, and the most frequent of them.

    ``best`` is a struct (n, word), with ``n`` negative; of equally frequent words it has the
    first in code-point order. Words without near words have no row.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, ["size", "part"], BLOCK_ROWS):
            borders = group_borders(rows, ["size"])
            for a, b in zip(borders, borders[1:]):
                yield compare_sizes(rows.slice(a, b - a))

    def compare_sizes(rows: pa.Table) -> pa.RecordBatch:
        size = rows["size"][0].as_py()
        words, n = rows["word"].to_pylist(), rows["n"].to_numpy()
        borders = group_borders(rows, ["part"])
        i, j, edit = near_pairs(words, np.repeat(np.arange(len(borders) - 1), np.diff(borders)), size)
        low, high = rows["low"].to_numpy()[i], rows["high"].to_numpy()[i]
        here = (edit >= low) & ((edit < high) | (high == size))  # other windows have it too
        i, j = i[here], j[here]
        longer = np.fromiter((len(words[k]) > size for k in j), bool, len(j))
        i, j = np.concatenate([i, j[longer]]), np.concatenate([j, i[longer]])
        order = np.lexsort((j, -n[j], i))
        i, j = i[order], j[order]
        word, first, count = np.unique(i, return_index=True, return_counts=True)
        best = j[first]
        names = [pa.array([words[k] for k in x], pa.string()) for x in (word, best)]
        return pa.RecordBatch.from_arrays([*names, pa.array(-n[best]), pa.array(count)], names=["word", "near", "near_n", "n_near"])

    parts = _grouped(words, largest).repartition("size", "part").sortWithinPartitions("size", "part", "word")
    found = parts.mapInArrow(compare, "word string, near string, near_n long, n_near long")
    best = F.min(F.struct(F.col("near_n").alias("n"), F.col("near").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))


def variant_forms(words: DataFrame, ratio: int = 5, largest: int = LARGEST_GROUP) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of distinct words with their counts (word, n).

    A word's form is its most frequent near word (ties: the first in code-point order), if
    that one has at least ``ratio`` (2 or more) times its count; else NULL. ``root`` follows
    the forms to the last one. ``n_near`` counts all words that are one edit away.
    """
    words = stored(words.select("word", "n"), "vocabulary")
    near = near_words(words, largest)
    fits = F.col("n") * ratio <= -F.col("best.n")
    known = words.join(near, "word", "left").select(
        "word",
        F.when(fits, F.col("best.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(fits, -F.col("best.n")).alias("form_n"),
    )
    known = stored(known, "forms")
    most, least = known.agg(F.max("n"), F.min("n")).first()
    steps = math.log(most / max(least, 1), ratio) if most else 0  # no chain of forms is longer
    roots = known.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(steps, 1)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    found = known.join(roots, "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
