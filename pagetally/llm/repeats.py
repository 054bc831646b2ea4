"""Text that a corpus repeats word for word, found by prefix-free parsing.

A rolling hash over a few bytes sets triggers, on average one in ``PHRASE`` positions, and
the text between triggers is a phrase. Equal text has equal triggers, so all windows of a
given size that begin in one phrase and end in one other are a segment, known by its core:
the whole phrases that all of them contain. Only cores that occur again matter. Where they
stand in equal segments, all windows are repeated. Other segments with a common core are
brought into corpus order: a suffix array of the dictionary ranks what stands before the
core, the order of the parse ranks the core with what follows, and both ranks together
sort the windows. A window is repeated if it agrees with a neighbour in its whole length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetally.llm.components import stored
from pagetally.llm.frames import evaluated_once, group_borders, unused_name, whole_groups, with_result
from pagetally.llm.words import mix, ranges, text_blocks

TRIGGER = 12
PHRASE = 64
#: Cores with more different segments than this compare single windows, which need no common task.
LARGEST_GROUP = 2000
BLOCK_ROWS = 5000
SEGMENTS = "text_id long, start int, n int, lead int, core long, whole long"
RESULT = "struct<n_bytes:long,n_removed:long,n_spans:long,kept:binary>"

_BYTES = np.random.default_rng(12).integers(1, 2**63, (2, 256), dtype=np.uint64)
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; short tables are kept for the next block."""
    out = _powers.get(base, np.ones(1, np.uint64))
    while len(out) < n:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), 2**64))])
    if len(out) <= 1 << 22:
        _powers[base] = out
    return out[:n]


class RollingHash:
    """64-bit hashes of any stretch of a block of bytes."""

    def __init__(self, raw: np.ndarray, number: int):
        base = _BASES[number]
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_BYTES[number][raw] * powers(base, len(raw)), out=self.sums[1:])
        self.back = powers(pow(base, -1, 2**64), len(raw) + 1)

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start])


def segments(raw: np.ndarray, rows: np.ndarray, size: int) -> dict[str, np.ndarray]:
    """The segments of the windows of ``size`` bytes in each row of a block.

    A segment has ``n`` windows, the first at ``start``; its core begins ``lead`` bytes later.
    A window without a trigger is a segment and a core of its own.
    """
    lengths = np.diff(rows)
    at = np.flatnonzero(np.arange(len(raw)) + size <= np.repeat(rows[1:], lengths))
    if not len(at):
        none = np.zeros(0, np.int64)
        return dict.fromkeys(("row", "start", "n", "lead", "core", "whole"), none)
    first, second = RollingHash(raw, 0), RollingHash(raw, 1)
    last = len(raw) - TRIGGER + 1
    trigger = np.zeros(len(raw), bool)
    trigger[:last] = (first.sums[TRIGGER:] - first.sums[:-TRIGGER]) * first.back[:last] < np.uint64(2**64 // PHRASE)
    before = np.concatenate([[0], np.cumsum(trigger)])
    low, high = before[at], before[at + size - TRIGGER + 1]
    bald = low == high
    fresh = np.ones(len(at), bool)
    fresh[1:] = (np.diff(low) != 0) | (np.diff(high) != 0) | (np.diff(at) != 1) | bald[1:]
    begin = np.flatnonzero(fresh)
    n, start, bald = np.diff(begin, append=len(at)), at[begin], bald[begin]
    places = np.append(np.flatnonzero(trigger), 0)
    core = np.where(bald, start, places[low[begin] - bald])
    end = np.where(bald, start + size, places[high[begin] - 1] + TRIGGER)
    row = np.searchsorted(rows, start, side="right") - 1
    lead = core - start
    return {
        "row": row,
        "start": start - rows[row],
        "n": n,
        "lead": lead,
        "core": (first.of(core, end) + (end - core).astype(np.uint64)).view(np.int64),
        "whole": (second.of(start, start + n - 1 + size) + (lead * 1024 + n).astype(np.uint64)).view(np.int64),
    }


def suffix_ranks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(rank of every suffix among all suffixes of all texts, first suffix of each text).

    Equal suffixes have equal ranks; each text also has an empty suffix, with rank 0.
    """
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    first = np.concatenate([[0], np.cumsum(lengths + 1)])
    rank = np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(np.int64) + 1
    ends = first[1:] - 1
    rank[ends] = 0
    end, place, width = np.repeat(ends, lengths + 1), np.arange(len(rank)), 1
    while width <= lengths.max(initial=0):
        pair = rank * (rank.max() + 1) + rank[np.minimum(place + width, end)]
        rank = np.unique(pair, return_inverse=True)[1]
        width *= 2
    return rank, first[:-1]


def common_prefixes(texts: list[bytes]) -> np.ndarray:
    """Bytes that each text has in common with the one before it; 0 for the first."""
    longest = max(map(len, texts))
    chars = np.frombuffer(b"".join(t.ljust(longest, b"\0") for t in texts), np.uint8).reshape(len(texts), longest)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    differ = chars[1:] != chars[:-1]
    found = np.where(differ.any(1), differ.argmax(1), longest)
    return np.concatenate([[0], np.minimum(found, np.minimum(lengths[1:], lengths[:-1]))])


def repeated_windows(group: np.ndarray, lead: np.ndarray, n: np.ndarray, spans: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, window) of all windows that also occur in another row of the same group.

    A row's span holds its ``n`` windows; the group's core begins ``lead`` bytes into it.
    """
    ranks, first = suffix_ranks([s[:a] for s, a in zip(spans, lead)])
    parse = [s[a:] for s, a in zip(spans, lead)]
    order = np.array(sorted(range(len(spans)), key=lambda r: (group[r], parse[r])))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    least = [common_prefixes([parse[r] for r in order])]  # least[k][i]: over 2**k neighbours up to i
    while 1 << len(least) <= len(order):
        half = 1 << (len(least) - 1)
        least.append(np.minimum(least[-1], np.concatenate([np.zeros(half, np.int64), least[-1][:-half]])))
    table = np.stack(least)
    row, window = np.repeat(np.arange(len(n)), n), ranges(n)
    before = ranks[first[row] + window]
    by = np.lexsort((place[row], before, group[row]))
    row, window, before = row[by], window[by], before[by]
    pair = np.flatnonzero((before[1:] == before[:-1]) & (group[row[1:]] == group[row[:-1]]))
    low, high = place[row[pair]], place[row[pair + 1]]
    level = np.frexp((high - low).astype(float))[1] - 1
    common = np.minimum(table[level, high], table[level, low + (1 << level)])
    pair = pair[common >= size - (lead[row[pair]] - window[pair])]
    hit = np.zeros(len(row), bool)
    hit[pair] = hit[pair + 1] = True
    return row[hit], window[hit]


def _segments(texts: DataFrame, size: int) -> DataFrame:
    """``SEGMENTS`` of every row of (text_id, text)."""
    names = [f.split()[0] for f in SEGMENTS.split(", ")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, at = batch.column(0).to_numpy(), 0
            for raw, rows in text_blocks(batch.column(1)):
                found = segments(raw, rows, size)
                found["text_id"] = ids[at + found.pop("row")]
                at += len(rows) - 1
                yield pa.RecordBatch.from_arrays([pa.array(found[c], pa.int64() if c in ("text_id", "core", "whole") else pa.int32()) for c in names], names=names)

    return texts.mapInArrow(parse, SEGMENTS)


def _in_order(parts: DataFrame, size: int) -> DataFrame:
    """(text_id, start, n) of repeated windows, from different segments with common cores."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, ["core"], BLOCK_ROWS):
            borders = group_borders(rows, ["core"])
            group = np.repeat(np.arange(len(borders) - 1), np.diff(borders))
            row, window = repeated_windows(group, rows["lead"].to_numpy(), rows["n"].to_numpy(), rows["span"].to_pylist(), size)
            own = rows["copies"].to_numpy()[row] == 1  # segments with copies are repeated anyway
            order = np.lexsort((window[own], row[own]))
            row, window = row[own][order], window[own][order]
            fresh = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(window, prepend=-2) != 1))
            start = rows["start"].to_numpy()[row[fresh]] + window[fresh]
            columns = [rows["text_id"].to_numpy()[row[fresh]], start.astype(np.int32), np.diff(fresh, append=len(row)).astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["text_id", "start", "n"])

    return parts.repartition("core").sortWithinPartitions("core").mapInArrow(compare, "text_id long, start int, n int")


def repeated_spans(texts: DataFrame, size: int, largest: int = LARGEST_GROUP) -> DataFrame:
    """(text_id, start, n): runs of n windows of ``size`` bytes that start elsewhere too.

    ``texts`` has (text_id, text); rows with equal text share a text_id.
    """
    found = _segments(texts, size)
    cores = found.groupBy("core").agg(F.count("*").alias("n"), F.min("whole").alias("a"), F.max("whole").alias("b"))
    # Joined from a table of its own, so that Spark can split a very common core.
    cores = stored(cores.where("n > 1").select("core", F.expr("a <> b").alias("mixed")), "cores")
    met = stored(found.join(cores, "core"), "repeated-phrases")

    one = F.min(F.struct("text_id", "start", "n", "lead")).alias("one")
    kinds = stored(met.where("mixed").groupBy("core", "whole").agg(F.count("*").alias("copies"), one), "segments")
    copied = met.join(kinds.where("copies > 1").select("core", "whole"), ["core", "whole"], "left_semi")
    equal = met.where("not mixed").union(copied.select(met.columns)).select("text_id", "start", "n")

    # The text of one segment of each kind.
    wanted = kinds.select("core", "copies", "one.*").groupBy("text_id").agg(F.collect_list(F.struct("core", "copies", "start", "n", "lead")).alias("parts"))
    sources = texts.join(wanted.select("text_id"), "text_id", "left_semi").groupBy("text_id").agg(F.first("text").alias("text"))
    cut = F.expr(f"transform(parts, p -> struct(p.*, substring(encode(text, 'UTF-8'), p.start + 1, p.n + {size - 1}) as span))".replace("p.*", "p.core, p.copies, p.start, p.n, p.lead"))
    parts = stored(wanted.join(sources, "text_id").select("text_id", F.explode(cut).alias("p")).select("text_id", "p.*"), "segment-texts")

    large = parts.groupBy("core").count().where(f"count > {largest}").select("core")
    ordered = _in_order(parts.join(large, "core", "left_anti"), size)
    single = parts.join(large, "core", "left_semi").withColumn("at", F.explode(F.expr("sequence(0, n - 1)")))
    window = F.expr(f"substring(span, at + 1, {size})")
    single = single.select("text_id", (F.col("start") + F.col("at")).alias("start"), "copies", F.xxhash64("core", window).alias("window"))
    again = single.groupBy("window").count().where("count > 1").select("window")
    single = single.where("copies = 1").join(again, "window", "left_semi").select("text_id", "start", F.lit(1).alias("n"))
    return equal.union(ordered).union(single)


def merged(runs: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, start, end) of the stretches that each row's runs of windows cover together."""
    flat, lengths = runs.flatten(), runs.value_lengths().fill_null(0).to_numpy()
    row, start = np.repeat(np.arange(len(runs)), lengths), flat.field("start").to_numpy().astype(np.int64)
    end = start + flat.field("n").to_numpy() - 1 + size
    order = np.lexsort((start, row))
    row, start, end = row[order], start[order], end[order]
    reached = np.maximum.accumulate((row << 40) + end)  # a later row always lies beyond
    fresh = np.ones(len(row), bool)
    fresh[1:] = (row[1:] << 40) + start[1:] > reached[:-1]
    begin = np.flatnonzero(fresh)
    return row[begin], start[begin], (reached[np.append(begin[1:], len(row)) - 1] if len(row) else reached) & ((1 << 40) - 1)


def _without(text: Column, spans: Column, size: int) -> Column:
    """``RESULT`` of each text without the windows that start in the spans."""

    @F.arrow_udf(RESULT)
    def remove(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, runs in batches:
            row, start, end = merged(runs, size)
            first = np.searchsorted(row, np.arange(len(texts) + 1))
            out = []
            for i, raw in enumerate(texts.cast(pa.binary()).to_pylist()):
                raw, own = raw or b"", slice(first[i], first[i + 1])
                cuts = list(zip(start[own].tolist(), end[own].tolist()))
                kept = [raw[a:b] for a, b in zip([0, *(c[1] for c in cuts)], [*(c[0] for c in cuts), len(raw)])]
                out.append((len(raw), sum(b - a for a, b in cuts), len(cuts), b"".join(kept)))
            fields = zip(*out) if out else [[]] * 4
            kinds = [pa.int64()] * 3 + [pa.binary()]
            yield pa.StructArray.from_arrays([pa.array(f, k) for f, k in zip(fields, kinds)], ["n_bytes", "n_removed", "n_spans", "kept"])

    return evaluated_once(remove)(text, spans)


def remove_repeats(docs: DataFrame, size: int = 400, text: str = "text", result: str = "repeats") -> DataFrame:
    """Add ``RESULT``: each text without what the corpus repeats.

    Texts are UTF-8 bytes, NULL is empty. A byte goes if it lies in a string of ``size``
    bytes that also starts anywhere else, in the same row or another; no occurrence stays.
    ``kept`` joins the other bytes, ``n_spans`` counts the stretches removed. So a repeated
    row of at least ``size`` bytes becomes empty, and shorter texts never change. Phrases
    are compared by 128 bits of hashes, single windows of very common passages by 64.
    """
    own, runs = unused_name(docs, "text_id"), unused_name(docs, "runs")
    texts = docs.select(F.xxhash64(text).alias("text_id"), F.col(text).alias("text")).where(f"octet_length(text) >= {size}")
    found = repeated_spans(texts, size).groupBy(F.col("text_id").alias(own))
    spans = stored(found.agg(F.collect_set(F.struct("start", "n")).alias(runs)), "repeated-spans")
    joined = docs.withColumn(own, F.xxhash64(text)).join(spans, own, "left")
    return with_result(joined, result, _without(F.col(text), F.col(runs), size)).drop(own, runs)
