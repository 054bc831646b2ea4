"""Find benchmark passages in documents with one Aho-Corasick automaton.

Benchmark questions and answers and the documents are normalised in the same way:
A-Z becomes lower case, and words are runs of letters, digits and non-ASCII
characters. Each distinct benchmark word is one symbol, every window of consecutive
benchmark words is a pattern over these symbols, and a document is scanned once as a
string of symbols. Words that no benchmark text has share one symbol that no pattern
has. Hits are mapped back to character offsets of the original text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetally.llm.frames import evaluated_once, unused_name, with_result
from pagetally.llm.words import LETTERS, Words, ranges, word_blocks
from pagetally.session import run_folder

RESULT = "struct<n_words:long,n_hit:long,items:array<string>,spans:array<struct<begin:int,end:int>>>"


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching [begin, end) spans as one."""
    out: list[tuple[int, int]] = []
    for begin, end in sorted(spans):
        if out and begin <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((begin, end))
    return out


def _text(codes: np.ndarray) -> str:
    return codes.astype("<u4").tobytes().decode("utf-32-le")


class PassageFinder:
    """An automaton over all word windows of a set of items."""

    def __init__(self, items: list[tuple[str | None, str]], width: int):
        self.automaton = ahocorasick.Automaton()
        owners: dict[str, set[str]] = defaultdict(set)
        blocks = list(word_blocks(pa.array([t for _, t in items], pa.string()), LETTERS))
        hashes = np.concatenate([np.zeros(0, np.uint64), *(b.hash for b in blocks)])
        self.vocabulary = np.unique(hashes)
        names = iter(name for name, _ in items)
        for block in blocks:
            text = _text(self.codes(block.hash))
            for begin, end in zip(block.first, block.first[1:]):
                name = next(names)
                own = set() if name is None else {name}
                for at in range(begin, max(end - width + 1, min(begin + 1, end))):
                    owners[text[at : min(at + width, end)]] |= own
        for pattern, own in owners.items():
            self.automaton.add_word(pattern, (len(pattern), own))
        self.automaton.make_automaton()
        self.shortest = min(map(len, owners), default=1)

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """One code point per word; 0 for words that no item has."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        place = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        code = np.where(self.vocabulary[place] == hashes, place + 1, 0)
        return code + (code >= 0xD800) * 0x800  # surrogates are no characters

    def find(self, words: Words) -> tuple[dict, dict]:
        """Word spans and item names by row, for rows with hits.

        A word that no item has ends every match, so stretches between such words that
        are shorter than all patterns need no scan.
        """
        spans: dict[int, list] = defaultdict(list)
        names: dict[int, set] = defaultdict(set)
        spaced = np.zeros(len(words.hash) + len(words.first), np.int64)  # a gap after each row
        spaced[np.arange(len(words.hash)) + words.row] = self.codes(words.hash)
        change = np.diff((spaced > 0).astype(np.int8), prepend=0)
        begin, end = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
        long = end - begin >= self.shortest
        size = end[long] - begin[long] + 1  # with the word or gap that ends the stretch
        place = np.repeat(begin[long], size) + ranges(size)
        if not len(self.automaton) or not len(place):
            return spans, names
        ends = words.first[1:] + np.arange(1, len(words.first))
        for at, (length, own) in self.automaton.iter(_text(spaced[place])):
            row = int(np.searchsorted(ends, place[at], side="right"))
            last = int(place[at]) - row
            spans[row].append((last - length + 1, last + 1))
            names[row] |= own
        return spans, names


def passage_hits(text: Column, items: list[tuple[str | None, str]], width: int, spark, earlier: Column | None = None) -> Column:
    """struct(n_words, n_hit, items, spans) of each whole text for one block of items.

    ``earlier`` is the result for other blocks of the same benchmark, which is added.
    """
    shared = spark.sparkContext.broadcast(items)
    cache: dict[int, PassageFinder] = {}

    def scan(column: pa.Array, before: list) -> pa.Array:
        if 0 not in cache:
            cache[0] = PassageFinder(shared.value, width)
        out = []
        for words in word_blocks(column, LETTERS):
            spans, names = cache[0].find(words)
            for row, count in enumerate(words.counts):
                old = before[len(out)] if before else None
                if row not in spans:
                    out.append(old or {"n_words": count, "n_hit": 0, "items": [], "spans": []})
                    continue
                begin = words.rows[row]
                raw = words.text[begin : words.rows[row + 1]]
                letters = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
                runs = [
                    (int(letters[words.start[a] - begin]), int(letters[words.end[b - 1] - begin]))
                    for a, b in _merge(spans[row])
                ]
                if old:
                    runs = _merge(runs + [(s["begin"], s["end"]) for s in old["spans"]])
                starts = letters[words.start[words.first[row] : words.first[row + 1]] - begin]
                hit = sum(int(np.searchsorted(starts, b) - np.searchsorted(starts, a)) for a, b in runs)
                found = names[row].union(old["items"] if old else ())
                out.append(
                    {
                        "n_words": count,
                        "n_hit": hit,
                        "items": sorted(found),
                        "spans": [{"begin": a, "end": b} for a, b in runs],
                    }
                )
        return pa.array(out, _ARROW)

    if earlier is None:

        @F.arrow_udf(RESULT)
        def first(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for column in batches:
                yield scan(column, [])

        return evaluated_once(first)(text)

    @F.arrow_udf(RESULT)
    def further(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for column, before in batches:
            yield scan(column, before.to_pylist())

    return evaluated_once(further)(text, earlier)


_SPAN = pa.struct([("begin", pa.int32()), ("end", pa.int32())])
_ARROW = pa.struct(
    [("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("spans", pa.list_(_SPAN))]
)


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    result: str = "passages",
    block_chars: int = 20_000_000,
) -> DataFrame:
    """Add struct(n_words, n_hit, items, spans) to every document.

    A window is ``width`` consecutive words of an item; an item with fewer words, but
    not none, is one window. ``n_hit`` counts document words inside any occurrence,
    ``items`` are the ids (as sorted strings) of items with an occurring window, and
    ``spans`` the hit passages as character offsets. NULL and empty texts have no words;
    items without words are left out; equal items all count. Passages of items without
    an id are hits as well, only ``items`` does not name them.

    The benchmark's size is measured first. An automaton holds ``block_chars``
    characters of items at most (and one item at least); a larger benchmark is
    scanned for in as many passes, with the results so far written in between.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item).cast("string").alias("name"), F.col(item_text).alias("words")).dropna(subset=["words"])
    total = items.agg(F.coalesce(F.sum(F.length("words")), F.lit(0))).first()[0]
    blocks = 1 + total // block_chars
    place = F.pmod(F.xxhash64("name", "words"), F.lit(blocks))
    result_name, columns = unused_name(docs, "found"), docs.columns
    for block in range(blocks):
        own = [tuple(r) for r in items.where(place == block).collect()]
        earlier = F.col(result_name) if block else None
        docs = docs.withColumn(result_name, passage_hits(F.col(text), own, width, spark, earlier))
        if block < blocks - 1:
            folder = run_folder(spark, "passages")
            docs.write.parquet(folder)
            docs = spark.read.parquet(folder)
    kept = docs.select(*[F.col(f"`{c}`") for c in columns], F.col(result_name))
    return with_result(kept, result, F.col(result_name)).drop(*([result_name] if result_name != result else []))
