"""Vector clusters, repeated passages and spelling variants against brute-force versions."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from pagetally.llm import repeats, shallot, spelling


def clusters(vectors, centroids, rounds):
    """Plain assignment of integer vectors, from the first centroids on."""
    for left in range(rounds, -1, -1):
        square = ((vectors[:, None] - centroids[None]) ** 2).sum(-1)
        own = square.argmin(1)
        if left:
            means = [vectors[own == j].sum(0) // max(1, (own == j).sum()) for j in range(len(centroids))]
            centroids = np.array([m if (own == j).any() else centroids[j] for j, m in enumerate(means)])
    return own.tolist(), square.min(1).tolist(), centroids.tolist()


@pytest.mark.parametrize("wanted", [1, 2, 7])
def test_clusters_equal_plain_assignment(spark, wanted):
    rng = np.random.default_rng(wanted)
    values = (rng.integers(-8, 8, (120, 3)) / 4).tolist()
    values[5:9] = [values[4]] * 4  # repeated vectors and many ties
    odd = [None, [], [1.0, 2.0], [1.0, None, 2.0], [1.0, float("nan"), 0.0], [0.0, float("inf"), 0.0], [1e30, 0.0, 0.0]]
    rows = [(i, v, "x", 9) for i, v in enumerate(values + odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster string, id int").repartition(3)
    found, centroids = shallot.cluster_vectors(df, clusters=wanted, rounds=4, dimensions=3, scale=4)
    whole = np.floor(np.array(values) * 4).astype(np.int64)
    first = sorted(range(len(values)), key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:wanted]
    own, square, places = clusters(whole, whole[first], 4)
    assert sorted(map(tuple, found.collect())) == list(zip(range(len(values)), own, square))
    assert centroids.tolist() == places


def test_search_finds_nearest_two_among_many_centroids():
    rng = np.random.default_rng(1)
    places, vectors = rng.integers(-50, 50, (40, 4)), rng.integers(-60, 60, (300, 4))
    start = rng.permuted(np.tile(np.arange(40), (300, 1)), axis=1)
    best, square, second, _ = shallot.Centroids(places).search(vectors, start[:, 0], start[:, 1])
    all_squares = ((vectors[:, None] - places[None]) ** 2).sum(-1)
    assert (best == all_squares.argmin(1)).all() and (square == all_squares.min(1)).all()
    assert (all_squares[np.arange(300), second] == np.sort(all_squares, 1)[:, 1]).all()


def test_clusters_of_no_vectors(spark):
    found, centroids = shallot.cluster_vectors(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>"))
    assert found.columns == ["vec_id", "cluster", "distance"] and found.isEmpty() and not len(centroids)


def without_repeats(texts, size):
    """(removed bytes, stretches, what is left) of each text, comparing all windows."""
    seen = Counter(t[i : i + size] for t in texts for i in range(len(t) - size + 1))
    out = []
    for t in texts:
        gone = [any(seen[t[i : i + size]] > 1 for i in range(max(0, k - size + 1), min(k, len(t) - size) + 1)) for k in range(len(t))]
        starts = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((sum(gone), starts, bytes(c for c, g in zip(t, gone) if not g)))
    return out


@pytest.mark.parametrize("largest", [0, 2000])
def test_repeats_equal_comparison_of_all_windows(spark, largest, monkeypatch):
    monkeypatch.setattr(repeats.repeated_spans, "__defaults__", (largest,))
    rng = random.Random(3)
    prose = lambda n: "".join(rng.choice(["ab", "c", "de ", "é", "\n", "漢"]) for _ in range(n))
    shared = prose(150)
    values = [None, "", "short", prose(300), "a" * 400, "xy" * 150]  # made-up texts, also periodic ones
    values += [prose(rng.randint(0, 90)) + shared[rng.randint(0, 60) : rng.randint(90, 150)] + prose(rng.randint(0, 90)) for _ in range(25)]
    values += [values[10], values[10], values[11][:120] + "!" + values[11][120:]]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(values)], "doc_id long, text string, text_id string").repartition(3)
    found = repeats.remove_repeats(df, size=100).orderBy("doc_id").collect()
    texts = [(t or "").encode() for t in values]
    assert [(r.repeats.n_removed, r.repeats.n_spans, bytes(r.repeats.kept)) for r in found] == without_repeats(texts, 100)
    assert [r.repeats.n_bytes for r in found] == list(map(len, texts)) and {r.text_id for r in found} == {"x"}


def test_repeats_of_an_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


def one_edit(a, b):
    """Whether one inserted, deleted or replaced character turns a into b."""
    a, b = sorted((a, b), key=len)
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


@pytest.mark.parametrize("largest", [1, 5, 1000])
def test_variants_equal_comparison_of_all_words(spark, largest):
    rng = random.Random(largest)
    counts = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 7))): int(5 ** rng.uniform(0, 7)) for _ in range(250)}
    counts["a" * 300], counts["a" * 299 + "b"] = 1, 70  # made-up words, also very long ones
    words = spark.createDataFrame([(w, n, 0) for w, n in counts.items()], "word string, n long, part int")
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= 5 * counts[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    expected = {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    found = [tuple(r) for r in spelling.variant_forms(words, largest=largest).collect()]
    assert len(found) == len(counts) and set(found) == expected


def test_word_counts(spark):
    values = [None, "", "Straße STRASSE straße", "naïve-naïve x×y 漢naïve", "Éa éa"]  # made-up texts
    docs = spark.createDataFrame([(t,) for t in values], "text string")
    found = {tuple(r) for r in spelling.count_words(docs, shortest=2, fewest=2).collect()}
    assert found == {("straße", 2), ("naïve", 3)}
    assert spelling.variant_forms(spelling.count_words(docs.limit(0))).isEmpty()
