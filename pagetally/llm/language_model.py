"""Language-model scores of whole documents, learned from the corpus itself.

Words are counted over all training documents. The most frequent words are symbols of
a gated recurrent network; every other word belongs to a bucket named by its ending,
which is a symbol too, and has a share of the bucket by its count. So the model gives
every word a probability, also unseen ones. The number of symbols grows with the square
root of the number of tokens, so a larger corpus has more words of its own in the network.

The network learns in rounds. Each training document is read in one round, by tasks
that start from the same weights and train on what they read; the mean of their
weights, by tokens read, starts the next round.

Counts of frequent words travel with the tasks in a table of fixed size. Words outside
it are looked up with a join, so the vocabulary may grow without limit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetally.llm.components import stored
from pagetally.llm.frames import evaluated_once
from pagetally.llm.recurrent import RecurrentModel, Trainer, score_documents
from pagetally.llm.words import LOWER, Words, word_blocks

BUCKETS = 256
FEWEST_SYMBOLS = 1024
END = 0  # symbol, and word value, of the end of a document
SLOTS = 1 << 21
MOST_FREQUENT = 1 << 20
STREAM = 1 << 20  # symbols that are dealt over the lanes at once
BLOCK = 1 << 16  # weights that tasks exchange as one value


def endings(words: Words) -> np.ndarray:
    """The bucket of each word, from its last two bytes."""
    last = words.text[words.end - 1].astype(np.int64)
    return (last * 31 + words.text[np.maximum(words.end - 2, words.start)] * np.int64(17)) % BUCKETS


def with_ends(words: Words, values: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Values of the words with ``end`` after each document, and where each document begins."""
    first = words.first + np.arange(len(words.first))
    out = np.full(first[-1], end, values.dtype)
    place = np.ones(len(out), bool)
    place[first[1:] - 1] = False
    out[place] = values
    return out, first


def symbols_for(tokens: int) -> int:
    """Symbols of a network that learns from so many tokens: the power of two near twice their square root.

    No more than there are words that can have one.
    """
    return min(MOST_FREQUENT, max(FEWEST_SYMBOLS, 2 << round(math.log2(max(tokens, 1)) / 2)))


def count_words(docs: DataFrame, text: str) -> DataFrame:
    """(word, bucket, n) over whole texts; a word is its hash, the end of a text is ``END``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, kinds = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for words in word_blocks(batch.column(0), LOWER):
                hashes.append(words.hash)
                kinds.append(endings(words))
            found, first, n = np.unique(np.concatenate(hashes), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.append(found, np.uint64(END)).view(np.int64)),
                    pa.array(np.append(np.concatenate(kinds)[first], -1)),
                    pa.array(np.append(n, batch.num_rows)),
                ],
                names=["word", "bucket", "n"],
            )

    counts = docs.select(text).mapInArrow(count, "word long, bucket long, n long")
    return counts.groupBy("word", "bucket").agg(F.sum("n").alias("n"))


@dataclass
class Lexicon:
    """Counts and symbols of frequent words in a table with one slot per hash remainder."""

    words: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    symbol_counts: np.ndarray
    bucket_totals: np.ndarray
    total: int
    distinct: int

    @property
    def first_bucket(self) -> int:
        """The symbol of the first bucket; smaller ones are the document end and single words."""
        return len(self.symbol_counts) - BUCKETS

    @property
    def class_width(self) -> int:
        """Symbols of a class: about the square root of all, which makes the output layer cheapest."""
        return 1 << (len(self.symbol_counts).bit_length() - 1) // 2

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(is in the table, count, symbol or -1) of each word."""
        slot = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
        known = self.words[slot] == hashes
        return known, np.where(known, self.counts[slot], 0), np.where(known, self.symbols[slot], -1)

    @property
    def denominator(self) -> float:
        return self.total + 0.5 * (self.distinct + 1)


def build_lexicon(counts: DataFrame) -> Lexicon:
    """Take the frequent words out of the counts.

    Counts are binned by size first, and the driver receives the words of the upper
    bins that together hold at most ``MOST_FREQUENT`` words.
    """
    level = F.floor(F.log2("n") * 16)
    words = counts.where("bucket >= 0")
    bins = words.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    lowest, held = math.inf, 0
    for row in bins:
        held += row["count"]
        if held > MOST_FREQUENT:
            break
        lowest = row["level"]
    top = words.where(level >= F.lit(float(lowest))).toArrow()
    word, n, bucket = (top[c].to_numpy() for c in ("word", "n", "bucket"))
    order = np.lexsort((word, -n))
    word, n, bucket = word[order].view(np.uint64), n[order], bucket[order]
    sums = counts.groupBy("bucket").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()
    tokens, kinds = np.zeros(BUCKETS), np.zeros(BUCKETS)
    ends = 0
    for row in sums:
        if row["bucket"] < 0:
            ends = row["n"]
        else:
            tokens[row["bucket"]], kinds[row["bucket"]] = row["n"], row["v"]
    total, distinct = int(tokens.sum()) + ends, int(kinds.sum()) + (ends > 0)
    single = symbols_for(total) - BUCKETS
    slot, first = np.unique((word & np.uint64(SLOTS - 1)).astype(np.int64), return_index=True)
    table, size = np.zeros(SLOTS, np.uint64), np.zeros(SLOTS, np.int64)
    symbol = np.full(SLOTS, -1, np.int32)
    table[slot], size[slot] = word[first], n[first]
    named = np.sort(first)[: single - 1]  # the most frequent of the words that have a slot
    symbol[(word[named] & np.uint64(SLOTS - 1)).astype(np.int64)] = 1 + np.arange(len(named))
    tokens -= np.bincount(bucket[named], n[named], BUCKETS)
    kinds -= np.bincount(bucket[named], minlength=BUCKETS)
    symbol_counts = np.zeros(single + BUCKETS)
    symbol_counts[END], symbol_counts[1 : 1 + len(named)], symbol_counts[single:] = ends, n[named], tokens
    return Lexicon(table, size, symbol, symbol_counts, tokens + 0.5 * (kinds + 1), total, distinct)


_WEIGHTS = "block int, w binary, n double"


def _mean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block of weights: their mean over all rows, by n."""
    sums: dict[int, np.ndarray] = {}
    read: dict[int, float] = {}
    for batch in batches:
        for block, w, n in zip(*(c.to_pylist() for c in batch.columns)):
            sums[block] = sums.get(block, 0) + np.frombuffer(w, np.float32).astype(float) * n
            read[block] = read.get(block, 0) + n
    means = [(total / read[block]).astype(np.float32).tobytes() for block, total in sums.items()]
    columns = [pa.array(sums, pa.int32()), pa.array(means, pa.binary()), pa.array(read.values(), pa.float64())]
    yield pa.RecordBatch.from_arrays(columns, names=["block", "w", "n"])


def train_network(docs: DataFrame, lexicon: Lexicon, key: str, text: str, rounds: int = 4, rate: float = 0.01) -> RecurrentModel:
    """Learn from every document of ``docs`` once.

    A task learns from about as many tokens as the network has weights, or more, so the
    weights that tasks exchange never outgrow the text.
    """
    model = RecurrentModel(lexicon.symbol_counts, lexicon.class_width)
    context = docs.sparkSession.sparkContext
    lookup = context.broadcast(lexicon)
    turn = F.pmod(F.xxhash64(key), F.lit(rounds))
    tasks = max(1, lexicon.total // rounds // model.flat().size)
    for number in range(rounds):
        start = context.broadcast(model)

        def train(batches: Iterator[pa.RecordBatch], start=start, number=number) -> Iterator[pa.RecordBatch]:
            own = RecurrentModel(lookup.value.symbol_counts, lookup.value.class_width)
            own.load(start.value.flat())
            trainer, read = Trainer(own, rate / (1 + number), lanes=512), 0
            for batch in batches:
                waiting, held = [], 0
                for words in word_blocks(batch.column(0), LOWER):
                    _, _, symbols = lookup.value.find(words.hash)
                    symbols = np.where(symbols < 0, lookup.value.first_bucket + endings(words), symbols)
                    waiting.append(with_ends(words, symbols, END)[0])
                    held += len(waiting[-1])
                    if held >= STREAM:
                        trainer.learn(np.concatenate(waiting), END)
                        read, waiting, held = read + held, [], 0
                if held:
                    trainer.learn(np.concatenate(waiting), END)
                    read += held
            if read:
                flat = own.flat()
                blocks = [flat[i : i + BLOCK].tobytes() for i in range(0, len(flat), BLOCK)]
                columns = [pa.array(range(len(blocks)), pa.int32()), pa.array(blocks), pa.array([float(read)] * len(blocks))]
                yield pa.RecordBatch.from_arrays(columns, names=["block", "w", "n"])

        parts = docs.where(turn == number).select(text).coalesce(tasks).mapInArrow(train, _WEIGHTS)
        blocks = {r["block"]: np.frombuffer(r["w"], np.float32) for r in parts.repartition("block").mapInArrow(_mean, _WEIGHTS).collect()}
        if blocks:
            model.load(np.concatenate([blocks[i] for i in sorted(blocks)]))
    return model


_SCORED = "struct<n_tokens:long,n_known:long,count_log:double,model_log:double,rare:array<long>>"


def score_texts(docs: DataFrame, learn_from, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_tokens, n_known, train_tokens, base_score, score) per document.

    The model learns from the rows that the condition ``learn_from`` selects. Tokens are
    words between ASCII blanks with A-Z in lower case, and one end per text; NULL and
    empty texts have the end alone. ``score`` is the log10 probability of the whole text,
    ``base_score`` the one by word counts alone (add-half smoothing), and ``n_known``
    counts tokens that training texts have. Repeated rows are scored, and count, each.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), learn_from.alias("learn"))
    training = rows.where("learn")
    counts = stored(count_words(training, "text"), "word-counts")
    lexicon = build_lexicon(counts)
    model = train_network(training, lexicon, "id", "text")
    shared = spark.sparkContext.broadcast((lexicon, model))

    @F.arrow_udf(_SCORED)
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon, model = shared.value
        share = np.log10(lexicon.bucket_totals)
        end_log = math.log10(lexicon.symbol_counts[END] + 0.5)
        for column in batches:
            counted, streams, rare_words = [], [np.zeros(0, np.int32)], [np.zeros(0, np.uint64)]
            for words in word_blocks(column, LOWER):
                known, counts, symbols = lexicon.find(words.hash)
                logs = np.where(known, np.log10(counts + 0.5), 0)
                bucket = endings(words)
                tail = symbols < 0
                inside = np.where(tail, logs - share[bucket], 0)
                streams.append(with_ends(words, np.where(tail, lexicon.first_bucket + bucket, symbols).astype(np.int32), END)[0])
                rare_words.append(words.hash[~known])
                per_row = lambda v: np.diff(np.concatenate([[0], np.cumsum(v)])[words.first])
                counted.append([words.counts + 1, per_row(known), per_row(logs), per_row(inside), per_row(~known)])
            if not counted:
                yield pa.array([], _ARROW)
                continue
            size, known, logs, inside, rare = (np.concatenate(c) for c in zip(*counted))
            first = np.concatenate([[0], np.cumsum(size)])
            natural = score_documents(model, np.concatenate(streams), first, END)
            places = pa.array(np.concatenate([[0], np.cumsum(rare)]), pa.int32())
            yield pa.StructArray.from_arrays(
                [
                    pa.array(size),
                    pa.array(known + (lexicon.symbol_counts[END] > 0)),
                    pa.array(logs + end_log),
                    pa.array(inside + natural / math.log(10)),
                    pa.ListArray.from_arrays(places, pa.array(np.concatenate(rare_words).view(np.int64))),
                ],
                ["n_tokens", "n_known", "count_log", "model_log", "rare"],
            )

    scored = rows.withColumn("s", evaluated_once(score)("text")).select("id", F.monotonically_increasing_id().alias("row"), "s.*")
    scored = stored(scored, "scored")
    seen = scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
    rare = seen.groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_log"), F.count("n").alias("rare_known")
    )
    rare_log, rare_known = F.coalesce("rare_log", F.lit(0.0)), F.coalesce("rare_known", F.lit(0))
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(key),
        "n_tokens",
        (F.col("n_known") + rare_known).alias("n_known"),
        F.lit(lexicon.total).cast("long").alias("train_tokens"),
        (F.col("count_log") + rare_log - F.col("n_tokens") * math.log10(lexicon.denominator)).alias("base_score"),
        (F.col("model_log") + rare_log).alias("score"),
    )


_ARROW = pa.struct(
    [("n_tokens", pa.int64()), ("n_known", pa.int64()), ("count_log", pa.float64()), ("model_log", pa.float64())]
    + [("rare", pa.list_(pa.int64()))]
)
