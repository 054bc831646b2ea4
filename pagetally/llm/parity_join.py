"""Exact Jaccard join of word-shingle sets with parity sketches.

Sets that link differ in few shingles: at most d = (a + b)(1 - s)/(1 + s) for sizes a
and b and similarity s. Hash ranges cut a set into more than d segments, and each
segment keeps the XOR of its shingles' hashes, so every differing shingle can change
one segment only and at least one segment of two linked sets is equal. Documents meet
where band of sizes, segment and parity agree. A sketch of one parity bit per hash
bucket drops most false pairs: its Hamming distance is never larger than the number of
differing shingles. Pairs that remain are compared shingle by shingle.

Equal sets are one node from the start. Nodes are first compared with the smallest
node they meet in a bucket, and only nodes that this leaves in different components
are compared with each other, so large groups of near copies do not yield all pairs.
Linked sets agree in several segments, so for that comparison each set can leave out its
most frequent ones; texts that merely share a common passage then hardly ever meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetally.llm.components import components, stored
from pagetally.llm.frames import evaluated_once, unused_name
from pagetally.llm.words import LOWER, mix, ranges, windows, word_blocks

SKETCH_LONGS, WIDE_LONGS = 16, 256
#: Larger buckets are also cut by the runs of keys that their nodes have in common.
SMALL_BUCKET = 16
PROFILE = "struct<size:long,node:long,keys:array<long>,surplus:array<long>,sketch:array<long>>"


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(hashes, index of each row's first) of the distinct shingles of each row, in ascending order."""
    for words in word_blocks(column, LOWER):
        hashes, first = windows(words, width)
        for a, b in zip(first, first[1:]):
            hashes[a:b].sort()
        fresh = np.ones(len(hashes), bool)
        fresh[1:] = hashes[1:] != hashes[:-1]
        fresh[first[:-1][np.diff(first) > 0]] = True
        yield hashes[fresh], np.concatenate([[0], np.cumsum(fresh)])[first]


class SizeBands:
    """Which bands of set sizes a set belongs to, and the segments of each band."""

    def __init__(self, percent: int, largest: int):
        s = percent / 100
        ratio, edges = s**-1.5, [1]
        while edges[-1] <= largest / s + 1:
            edges.append(max(edges[-1] + 1, int(edges[-1] * ratio)))
        self.edges = np.array(edges)
        most = (2 * (self.edges[1:] - 1) * (1 - s) / (1 + s) + 1e-6).astype(np.int64)
        self.spare = 1 + most // 3
        self.segments = np.where(most, most + 1 + self.spare, 0)
        self.reach = s

    def of(self, sizes: np.ndarray) -> list[np.ndarray]:
        """Each set's own band, and the next one where larger partners may lie there (else -1)."""
        own = np.searchsorted(self.edges, sizes, side="right") - 1
        above = np.searchsorted(self.edges, (sizes / self.reach + 1e-6).astype(np.int64), side="right") - 1
        return [np.where(sizes > 0, own, -1), np.where((sizes > 0) & (above > own), own + 1, -1)]


def segment_keys(hashes: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, key) of all segments with shingles, for each band of each row, and each row's surplus.

    Each band has a few segments more than pigeonholes are needed; a row with at most
    that many empty segments leaves them out, any other one has keys for them too. The
    lowest bit of a key is that of its band's number. ``surplus[row, bit]`` says how many
    keys beyond the first a row has in common with every set it links with in that band.
    """
    sizes = np.diff(first)
    surplus = np.zeros((len(sizes), 2), np.int64)
    bands = SizeBands(percent, int(sizes.max(initial=1)))
    rows, keys = [], []
    for band in bands.of(sizes):
        count = np.where(band >= 0, bands.segments[band], 0)
        own = np.flatnonzero(count)
        at = np.repeat(first[own], sizes[own]) + ranges(sizes[own])
        row = np.repeat(own, sizes[own])
        if not len(at):
            continue
        segment = (hashes[at] >> np.uint64(32)) * count[row].astype(np.uint64) >> np.uint64(32)
        fresh = np.ones(len(at), bool)
        fresh[1:] = (segment[1:] != segment[:-1]) | (row[1:] != row[:-1])
        begin = np.flatnonzero(fresh)
        parity = np.bitwise_xor.reduceat(mix(hashes[at]), begin)
        row, segment = row[begin], segment[begin]
        empty = count - np.bincount(row, minlength=len(sizes))
        surplus[own, band[own] & 1] = np.maximum(bands.spare[band[own]] - empty[own], 0)
        for r in np.flatnonzero((count > 0) & (empty > bands.spare[band])):
            gaps = np.setdiff1d(np.arange(count[r], dtype=np.uint64), segment[row == r])
            row = np.concatenate([row, np.full(len(gaps), r)])
            segment, parity = np.concatenate([segment, gaps]), np.concatenate([parity, np.zeros(len(gaps), np.uint64)])
        place = segment + (band[row].astype(np.uint64) << np.uint64(40))
        rows.append(row)
        keys.append(mix(parity ^ mix(place + np.uint64(1))) & ~np.uint64(1) | band[row].astype(np.uint64) & np.uint64(1))
    rows, keys = np.concatenate([np.zeros(0, np.int64), *rows]), np.concatenate([np.zeros(0, np.uint64), *keys])
    order = np.argsort(rows, kind="stable")
    return rows[order], keys[order], surplus


def parity_bits(hashes: np.ndarray, first: np.ndarray, longs: int = SKETCH_LONGS) -> np.ndarray:
    """``longs`` * 64 bits per row; each shingle flips one."""
    bits, n = longs * 64, len(first) - 1
    place = np.repeat(np.arange(n), np.diff(first)) * bits + (hashes & np.uint64(bits - 1)).astype(np.int64)
    odd = (np.bincount(place, minlength=n * bits) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.int64)


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])[first])


def nodes(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One 64-bit value per set."""
    return mix(_sums(mix(hashes), first) + np.diff(first).astype(np.uint64)).view(np.int64)


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum(counts)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.view(np.int64)))


def profile(text: Column, width: int, percent: int) -> Column:
    """struct(size, node, keys, surplus, sketch) of each text's shingle set."""

    @F.arrow_udf(PROFILE)
    def profiles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            for hashes, first in shingle_sets(column, width):
                rows, keys, surplus = segment_keys(hashes, first, percent)
                n = len(first) - 1
                fields = [
                    pa.array(np.diff(first)),
                    pa.array(nodes(hashes, first)),
                    _lists(keys, np.bincount(rows, minlength=n)),
                    _lists(surplus.ravel(), np.full(n, 2)),
                    _lists(parity_bits(hashes, first), np.full(n, SKETCH_LONGS)),
                ]
                yield pa.StructArray.from_arrays(fields, ["size", "node", "keys", "surplus", "sketch"])

    return evaluated_once(profiles)(text)


def _identity(text: Column, width: int) -> Column:
    """struct(size, node) of each text."""

    @F.arrow_udf("struct<size:long,node:long>")
    def sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            parts = [(np.diff(f), nodes(h, f)) for h, f in shingle_sets(column, width)]
            size, node = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*parts)) if parts else ([], [])
            yield pa.StructArray.from_arrays([pa.array(size, pa.int64()), pa.array(node, pa.int64())], ["size", "node"])

    return evaluated_once(sets)(text)


def _shingles(text: Column, width: int) -> Column:
    """struct(node, shingles, wide) of each text; ``wide`` is a sketch that long texts do not fill."""

    @F.arrow_udf("struct<node:long,shingles:array<long>,wide:array<long>>")
    def sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            for hashes, first in shingle_sets(column, width):
                wide = _lists(parity_bits(hashes, first, WIDE_LONGS), np.full(len(first) - 1, WIDE_LONGS))
                fields = [pa.array(nodes(hashes, first)), _lists(hashes, np.diff(first)), wide]
                yield pa.StructArray.from_arrays(fields, ["node", "shingles", "wide"])

    return evaluated_once(sets)(text)


def _may_link(a: str, b: str, percent: int) -> str:
    """SQL: the sketches of two nodes differ in no more bits than linked sets have differing shingles."""
    bits = " + ".join(f"bit_count({a}.sketch[{i}] ^ {b}.sketch[{i}])" for i in range(SKETCH_LONGS))
    return f"({100 + percent}) * ({bits}) <= ({100 - percent}) * ({a}.size + {b}.size)"


def similar_groups(
    docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(key, n_shingles, component) per document.

    Words lie between ASCII blanks, with A-Z in lower case; a set holds the distinct
    runs of ``width`` words, or all words as one run if there are fewer. Documents link
    when the intersection of their sets is at least ``percent`` / 100 of the union. The
    component is the smallest key reachable by links. Texts without words link with
    nothing and keep their own key; so do rows without a key whose group has none.
    Repeated rows stay repeated. Shingles are compared by 64-bit hashes.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    named = _grouped_nodes(rows, width, percent)
    smallest = named.groupBy("root").agg(F.min("id").alias("component"))
    by_node = named.join(smallest, "root").select("node", "component")
    found = rows.withColumn("s", _identity(F.col("text"), width)).select("id", "s.*").join(by_node, "node", "left")
    component = F.when(F.col("size") > 0, F.col("component")).otherwise(F.col("id"))
    return found.select(F.col("id").alias(key), F.col("size").alias("n_shingles"), component.alias("component"))


def _grouped_nodes(rows: DataFrame, width: int, percent: int) -> DataFrame:
    """(node, id, root) per distinct shingle set of (id, text): its smallest id and its component's root."""
    profiled = rows.withColumn("p", profile(F.col("text"), width, percent)).select("id", "p.*").where("size > 0")
    grouped = profiled.groupBy("node").agg(F.min("id").alias("id"), *[F.first(c).alias(c) for c in ("size", "keys", "surplus", "sketch")])
    sets = stored(grouped, "nodes")

    shared = stored(_with_leader(sets.select("node", F.explode("keys").alias("key"))), "buckets")
    own = shared.where(f"held > {SMALL_BUCKET}").groupBy("node").agg(F.array_sort(F.collect_list("key")).alias("keys"))
    runs = F.expr(
        "flatten(transform(array(2, 3), w -> transform(sequence(1, greatest(size(keys) - w + 1, 1)),"
        " i -> xxhash64(w, slice(keys, i, w)))))"
    )
    finer = _with_leader(own.select("node", F.explode(runs).alias("key")))
    pairs = shared.select("node", "leader").union(finer.select("node", "leader")).where("node <> leader").distinct()
    links = _verify(pairs.toDF("a", "b"), sets, rows, width, percent)
    labels = components(links)

    parts = shared.join(labels, "node", "left").select("key", "held", "node", F.coalesce("root", "node").alias("part"))
    rare = stored(_without_surplus(_undecided(parts).join(sets.select("node", "surplus"), "node")), "rare-keys")
    left = stored(_undecided(rare).join(sets.select("node", "size", "sketch"), "node"), "open-buckets")
    condition = F.expr(f"x.key = y.key and x.part < y.part and {_may_link('x', 'y', percent)}")
    crossing = left.alias("x").join(left.alias("y"), condition).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    more = _verify(crossing.distinct(), sets, rows, width, percent)
    labels = components(labels.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))

    return sets.select("node", "id").join(labels, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _with_leader(met: DataFrame) -> DataFrame:
    """Rows of (node, key) whose key has several nodes, with the smallest of them and their number."""
    same = Window.partitionBy("key")  # all keys are exchanged once; an aggregate joined back would take two
    led = met.select("key", "node", F.min("node").over(same).alias("leader"), F.count("*").over(same).alias("held"))
    return led.where("held > 1")


def _undecided(met: DataFrame) -> DataFrame:
    """The rows of keys whose nodes are in several components."""
    keys = met.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    return met.join(keys.select("key"), "key", "left_semi")


def _without_surplus(met: DataFrame) -> DataFrame:
    """Each node's keys but its most frequent ones, as many as its surplus of each band.

    Two linked nodes have more keys in common than either one's surplus. In the order of
    frequency the rarest of these stands before all that is left out, so they still meet there.
    """
    band = F.col("key").bitwiseAND(1)
    place = F.row_number().over(Window.partitionBy("node", band).orderBy(F.desc("held"), "key"))
    ranked = met.withColumn("place", place).where(F.col("place") > F.get("surplus", band.cast("int")))
    return ranked.select("key", "node", "part")


def _verify(pairs: DataFrame, sets: DataFrame, rows: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose shingle sets link."""
    short = sets.select("node", "size", "sketch")
    x, y = (short.select(F.col("node").alias(n), F.struct("size", "sketch").alias(s)) for n, s in (("a", "x"), ("b", "y")))
    likely = stored(
        pairs.join(x, "a").join(y, "b").where(_may_link("x", "y", percent))
        .select("a", "b", F.col("x.size").alias("m"), F.col("y.size").alias("n")),
        "pairs",
    )
    involved = likely.select("a").union(likely.select("b")).distinct().toDF("node")
    holders = sets.join(involved, "node", "left_semi").select(F.xxhash64("id").alias("holder")).distinct()
    texts = rows.withColumn("holder", F.xxhash64("id")).join(holders, "holder", "left_semi")
    full = texts.withColumn("s", _shingles(F.col("text"), width)).select("s.*").dropDuplicates(["node"])
    full = stored(full.join(involved, "node", "left_semi"), "shingles")
    # Whole sets travel only for pairs that the wide sketches leave.
    side = lambda column, node, name: full.select(F.col("node").alias(node), F.col(column).alias(name))
    differ = F.expr("aggregate(zip_with(p, q, (s, t) -> bit_count(s ^ t)), 0, (n, c) -> n + c)")
    near = likely.join(side("wide", "a", "p"), "a").join(side("wide", "b", "q"), "b")
    near = near.where((100 + percent) * differ <= (100 - percent) * (F.col("m") + F.col("n"))).select("a", "b", "m", "n")
    both = near.join(side("shingles", "a", "u"), "a").join(side("shingles", "b", "v"), "b")
    common = both.withColumn("c", F.size(F.array_intersect("u", "v")))
    return common.where(f"100 * c >= {percent} * (m + n - c)").select("a", "b")


def without_copies(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near copies: the one with the smallest key.

    Texts decide, not keys: different texts that share a key, or have none, all stay. A
    row without a key stays only if its whole group has none. Of several texts of a group
    with the smallest key one stays, and one of its repeated rows. Texts without words all stay.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    groups = _grouped_nodes(rows, width, percent).groupBy("root")
    first = groups.agg(F.min(F.struct(F.isnull("id").alias("unnamed"), "id", "node")).alias("first"))
    own, mark, again = (unused_name(docs, name) for name in ("own", "mark", "again"))
    # Marks hold the key too, so many exact copies of one text do not meet in one task.
    chosen = first.select(F.xxhash64("first.node", "first.id").alias(mark), F.lit(True).alias(again))
    marked = docs.withColumn(own, _identity(F.col(text), width)).withColumn(mark, F.xxhash64(f"{own}.node", key))
    left = marked.join(chosen, mark, "left").where((F.col(f"{own}.size") == 0) | F.col(again))
    number = F.when(F.col(f"{own}.size") == 0, F.monotonically_increasing_id())
    once = left.withColumn(again, number).dropDuplicates([mark, again])
    return once.select(*[F.col(f"`{c}`") for c in docs.columns])
