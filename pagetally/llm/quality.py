"""Document quality by attention over passages (multiple-instance learning).

A document is a bag of passages and only the bag has a label. Every passage gets a
vector of word-form and repetition features and is encoded by one layer; gated
attention weighs the encoded passages, and the weighted sum is scored. One bad passage
can so decide over a long document, and the weights tell which one it was.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetally.llm.frames import evaluated_once, with_result
from pagetally.llm.words import PLAIN, Words, mix, ranges, word_blocks

_CHARS = np.arange(256)
_UPPER = (_CHARS >= 65) & (_CHARS <= 90)
_OTHER = np.isin(_CHARS, [ord(c) for c in "#*$%&|<>@^~=_+\\/{}[]"])
#: Kind of a word's last character: letter, digit, stop, mark of emphasis, symbol.
_ENDING = np.zeros(256, np.int64)
_ENDING[48:58] = 1
_ENDING[[ord(c) for c in ".,;:)'\""]] = 2
_ENDING[[ord(c) for c in "!?"]] = 3
_ENDING[_OTHER] = 4
FORMS = 5 * 4 * 2
FEATURES = FORMS + 6


def passages(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(features per passage, passages per row) for runs of ``length`` words; no words make one empty passage."""
    counts = words.counts
    bags = np.maximum(1, -(-counts // length))
    n = int(bags.sum())
    place = np.repeat(np.cumsum(bags) - bags, counts) + ranges(counts) // length
    size = words.end - words.start
    sums = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags[words.text])])[np.stack([words.start, words.end])], axis=0)[0]
    upper, other = sums(_UPPER), sums(_OTHER)
    form = (_ENDING[words.text[words.end - 1]] * 4 + np.minimum(size // 3, 3)) * 2 + (2 * upper > size)
    total = np.maximum(1, np.bincount(place, minlength=n))
    out = np.zeros((n, FEATURES), np.float32)
    out[:, :FORMS] = np.bincount(place * FORMS + form, minlength=n * FORMS).reshape(n, FORMS) / total[:, None]
    again = np.zeros(len(place), bool)
    again[1:] = (words.hash[1:] == words.hash[:-1]) & (place[1:] == place[:-1])
    _, first = np.unique(mix(words.hash + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
    chars = np.maximum(1, np.bincount(place, size, n))
    out[:, FORMS] = np.bincount(place, again, n) / total
    out[:, FORMS + 1] = np.bincount(place[first], minlength=n) / total
    out[:, FORMS + 2] = np.bincount(place, upper, n) / chars
    out[:, FORMS + 3] = np.bincount(place, other, n) / chars
    out[:, FORMS + 4] = np.log1p(chars / total)
    out[:, FORMS + 5] = total / length
    return out, bags


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Passage encoder, gated attention and scoring layer, trained with Adam."""

    def __init__(self, hidden: int = 16, gate: int = 8, seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.mean, self.scale = np.zeros(FEATURES, np.float32), np.ones(FEATURES, np.float32)
        self.weights = {
            "encode": draw(FEATURES, hidden), "encode_bias": np.zeros(hidden, np.float32),
            "look": draw(hidden, gate), "open": draw(hidden, gate), "attend": draw(gate, 1),
            "score": draw(hidden, 1), "score_bias": np.zeros(1, np.float32),
        }

    def forward(self, x: np.ndarray, bags: np.ndarray) -> dict[str, np.ndarray]:
        """Scores per bag and the values that training needs."""
        w = self.weights
        begin = np.cumsum(bags) - bags
        x = np.clip((x - self.mean) / self.scale, -8, 8)
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        look, gate = np.tanh(h @ w["look"]), _sigmoid(h @ w["open"])
        raw = (look * gate @ w["attend"])[:, 0]
        e = np.exp(raw - np.repeat(np.maximum.reduceat(raw, begin), bags))
        a = e / np.repeat(np.add.reduceat(e, begin), bags)
        z = np.add.reduceat(a[:, None] * h, begin)
        score = _sigmoid((z @ w["score"])[:, 0] + w["score_bias"])
        return {"x": x, "h": h, "look": look, "gate": gate, "a": a, "z": z, "score": score}

    def gradients(self, x: np.ndarray, bags: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy."""
        w, f = self.weights, self.forward(x, bags)
        d = ((f["score"] - labels) / len(labels)).astype(np.float32)[:, None]
        dz = np.repeat(d @ w["score"].T, bags, axis=0)
        da = (dz * f["h"]).sum(1)
        mean = np.repeat(np.add.reduceat(f["a"] * da, np.cumsum(bags) - bags), bags)
        draw = (f["a"] * (da - mean))[:, None]
        both = draw @ w["attend"].T
        dlook = both * f["gate"] * (1 - f["look"] ** 2)
        dgate = both * f["look"] * f["gate"] * (1 - f["gate"])
        dh = f["a"][:, None] * dz + dlook @ w["look"].T + dgate @ w["open"].T
        dh *= 1 - f["h"] ** 2
        return {
            "encode": f["x"].T @ dh, "encode_bias": dh.sum(0), "look": f["h"].T @ dlook, "open": f["h"].T @ dgate,
            "attend": (f["look"] * f["gate"]).T @ draw, "score": f["z"].T @ d, "score_bias": d.sum(0),
        }

    def fit(self, x: np.ndarray, bags: np.ndarray, labels: np.ndarray, epochs: int = 30, batch: int = 128, rate: float = 0.01):
        """Learn from bags of passages; the order of batches is fixed by the seed."""
        self.mean, self.scale = x.mean(0), x.std(0) + 0.05
        begin, rng = np.cumsum(bags) - bags, np.random.default_rng(11)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for epoch in range(epochs):
            order = rng.permutation(len(bags))
            for at in range(0, len(order), batch):
                own = order[at : at + batch]
                rows = np.repeat(begin[own], bags[own]) + ranges(bags[own])
                step += 1
                for k, g in self.gradients(x[rows], bags[own], labels[own]).items():
                    g = g + 1e-4 * self.weights[k]
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    move = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
                    self.weights[k] = (self.weights[k] - rate * (1 - epoch / epochs) * move).astype(np.float32)
        return self


def _features(text: Column, length: int) -> Column:
    """All passage features of a text, one after another."""

    @F.arrow_udf("array<float>")
    def flat(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            parts = [passages(w, length) for w in word_blocks(column, PLAIN)]
            values = np.concatenate([np.zeros(0, np.float32), *(x.ravel() for x, _ in parts)])
            ends = np.cumsum(np.concatenate([[0], *(b for _, b in parts)])) * FEATURES
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))

    return evaluated_once(flat)(text)


def held_out(key: str) -> Column:
    """True for the fifth of the keys that no model learns from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    most_docs: int = 8000,
    length: int = 64,
) -> AttentionModel:
    """Fit a model on at most ``most_docs`` labelled documents that are not held out.

    Labels without a key or value are left out. The sample is the same for the same
    labels; the driver receives passage features alone.
    """
    known = labels.select(key, label).dropna().where(~held_out(key)).distinct()
    sample = known.orderBy(F.xxhash64(key), label).limit(most_docs)
    rows = docs.select(key, text).join(F.broadcast(sample), key).select(_features(F.col(text), length).alias("x"), label)
    table = rows.toArrow()
    if not table.num_rows:
        return AttentionModel()
    column = table["x"].combine_chunks()
    bags = np.diff(column.offsets.to_numpy()) // FEATURES
    x = column.flatten().to_numpy().reshape(-1, FEATURES)
    y = table[label].to_numpy().astype(np.float32)
    order = np.lexsort((x[np.cumsum(bags) - bags].sum(1), bags, y))  # the same for any order of arrival
    begin = (np.cumsum(bags) - bags)[order]
    rows_of = np.repeat(begin, bags[order]) + ranges(bags[order])
    return AttentionModel().fit(x[rows_of], bags[order], y[order])


def score_quality(docs: DataFrame, model: AttentionModel, text: str = "text", result: str = "quality_score", length: int = 64) -> DataFrame:
    """Add the model's score (0 to 1, higher is better) of each whole text; NULL counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            parts = [shared.value.forward(*passages(w, length))["score"] for w in word_blocks(column, PLAIN)]
            yield pa.array(np.concatenate([np.zeros(0), *parts]), pa.float64())

    return with_result(docs, result, evaluated_once(score)(F.col(text)))
