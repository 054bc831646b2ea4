"""Operators that look at all documents together, and the pipeline over them."""

import collections
import math
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagetally.llm import language_model, parity_join, quality, queries, recurrent


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def lower_words(text):
    return (text or "").encode().translate(bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))).split()


def brute_groups(rows, width, percent):
    """{id: (shingles, smallest id reachable)} by comparing all pairs."""
    sets = [(i, frozenset(tuple(w[k : k + width]) for k in range(max(len(w) - width + 1, min(1, len(w)))))) for i, t in rows for w in [lower_words(t)]]
    root = list(range(len(sets)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, (_, x) in enumerate(sets):
        for b, (_, y) in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                root[find(a)] = find(b)
    least = collections.defaultdict(list)
    for n, (i, _) in enumerate(sets):
        least[find(n)].append(i)
    return {i: (len(s), min(least[find(n)])) for n, (i, s) in enumerate(sets)}


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_similar_groups_equal_all_pairs(spark, width, percent):
    rng = random.Random(width)
    # Made-up texts: chains of near copies, exact copies, very short and empty ones.
    values = [None, "", " ", "one", "One", "two words", "a b c d e f"]
    for _ in range(8):
        text = [f"w{rng.randrange(300)}" for _ in range(rng.randint(5, 160))]
        for _ in range(9):
            values.append(" ".join(text))
            if rng.random() < 0.8:
                text = list(text)
                text[rng.randrange(len(text))] = f"n{rng.randrange(10**6)}"
    rows = list(enumerate(values))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("size", F.lit("x")).withColumn("node", F.lit(1))
    got = {r.doc_id: (r.n_shingles, r.component) for r in parity_join.similar_groups(docs, width, percent).collect()}
    assert got == brute_groups(rows, width, percent)
    assert parity_join.similar_groups(docs.where("false"), width, percent).count() == 0


def test_groups_among_texts_of_one_template(spark):
    rng = random.Random(5)
    # Made-up pages: all share half of their words, every fourth is a near copy of the one before.
    frame, rows = [f"frame{n}" for n in range(120)], []
    for n in range(80):
        if n % 4 != 3:
            own = [f"own{rng.randrange(10**6)}" for _ in range(120)]
        else:
            own[rng.randrange(120)] = "changed"
        rows.append((n, " ".join(own[:60] + frame + own[60:])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component) for r in parity_join.similar_groups(docs).collect()}
    assert got == brute_groups(rows, 5, 80)
    assert len({component for _, component in got.values()}) == 60


def test_linked_sets_share_more_segments_than_their_surplus():
    rng = np.random.default_rng(3)
    for percent in (80, 90):
        for size in (12, 60, 500):
            for _ in range(40):
                a = rng.integers(0, 2**63, size).astype(np.uint64)
                changed = int(size * (100 - percent) / (100 + percent))
                b = np.concatenate([a[changed:], rng.integers(0, 2**63, changed).astype(np.uint64)])
                sets = [np.sort(a), np.sort(b)]
                rows, keys, surplus = parity_join.segment_keys(np.concatenate(sets), np.array([0, size, 2 * size]), percent)
                common = np.intersect1d(keys[rows == 0], keys[rows == 1])
                bands = [bit for bit in (0, 1) if (keys & np.uint64(1) == bit).any()]
                assert all(((common & np.uint64(1)) == bit).sum() > surplus[:, bit].max() for bit in bands)


def test_keys_travel_once_to_find_their_leader(spark):
    met = spark.createDataFrame([(5, 1), (3, 1), (4, 1), (3, 2), (7, 3), (6, 3)], "node long, key long")
    led = parity_join._with_leader(met)
    assert sorted(tuple(r) for r in led.select("key", "node", "leader", "held").collect()) == [(1, 3, 3, 3), (1, 4, 3, 3), (1, 5, 3, 3), (3, 6, 6, 2), (3, 7, 6, 2)]
    plan = parity_join._with_leader(met)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_one_copy_stays_whatever_the_keys(spark):
    # Made-up texts: a and b are near copies, the others have nothing in common.
    a, c, d, e = (" ".join(f"{name}{n}" for n in range(60)) for name in "acde")
    b = f"{a} more"
    rows = [(None, c), (None, d), (None, d), (None, a), (1, a), (2, b), (2, e), (3, e), (4, c), (4, d), (5, ""), (5, ""), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("own", F.lit(1))
    left = parity_join.without_copies(docs)
    assert left.columns == docs.columns
    order = lambda rows: sorted(rows, key=str)
    assert order((r.doc_id, r.text) for r in left.collect()) == order([(1, a), (2, e), (4, c), (4, d), (5, ""), (5, ""), (None, None)])
    unnamed = parity_join.without_copies(docs.where("doc_id is null and text is not null"))
    assert order(r.text for r in unnamed.collect()) == order([a, c, d])


def test_quality_on_held_out_documents(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scores = queries.quality_scores(spark, tables)
    labels = queries.table(spark, tables, "labels")
    judged = scores.where("held_out").join(labels, "doc_id").select((F.col("predicted") == F.col("quality")).alias("right"))
    right = [r.right for r in judged.collect()]
    assert len(right) > 50 and sum(right) / len(right) > 0.95


def test_quality_scores_every_text(spark, folder):
    rows = queries.quality_scores(spark, folder).collect()
    assert len(rows) == queries.table(spark, folder, "documents").count()
    assert all(0 <= r.score <= 1 for r in rows)


def test_attention_gradients():
    rng = np.random.default_rng(3)
    model = quality.AttentionModel(hidden=4, gate=3)
    model.weights = {k: w.astype(float) for k, w in model.weights.items()}
    x, bags, labels = rng.random((7, quality.FEATURES)), np.array([3, 1, 3]), np.array([1.0, 0.0, 1.0])
    loss = lambda: -np.mean(np.log(np.where(labels, s := model.forward(x, bags)["score"], 1 - s)))
    for name, grad in model.gradients(x, bags, labels).items():
        place = tuple(rng.integers(0, n) for n in grad.shape)
        model.weights[name][place] += 1e-5
        up = loss()
        model.weights[name][place] -= 2e-5
        assert grad[place] == pytest.approx((up - loss()) / 2e-5, abs=1e-5)
        model.weights[name][place] += 1e-5


def test_recurrent_gradients_and_probabilities():
    rng = np.random.default_rng(4)
    model = recurrent.RecurrentModel(rng.integers(1, 50, 12).astype(float), width=4, hidden=5)
    model.weights = {k: w + 0.3 * rng.standard_normal(w.shape) for k, w in model.weights.items()}
    given, goals, state = rng.integers(0, 12, (6, 3)), rng.integers(0, 12, (6, 3)), np.zeros((3, 5))

    def loss():
        s, total = state, 0.0
        for t in range(6):
            s, _ = model.step(s * (given[t] != 0)[:, None], given[t])
            total -= model.log_probability(s, goals[t]).sum()
        return total / 18

    grads, (read, rows), after = model.gradients(state.astype(np.float32), given, goals, 0)
    grads["input"] = np.zeros_like(model.weights["input"])
    grads["input"][read] = rows
    for name, grad in grads.items():
        place = (given[2, 1], 3) if name == "input" else tuple(rng.integers(0, n) for n in grad.shape)
        model.weights[name][place] += 1e-5
        up = loss()
        model.weights[name][place] -= 2e-5
        assert grad[place] == pytest.approx((up - loss()) / 2e-5, abs=1e-3)
        model.weights[name][place] += 1e-5
    every = sum(np.exp(model.log_probability(after, np.full(3, s))) for s in range(12))
    assert every == pytest.approx(np.ones(3), abs=1e-4)


def test_language_model_scores(spark, folder):
    docs = queries.table(spark, folder, "documents").collect()
    rows = queries.language_model_scores(spark, folder).collect()
    apart = lambda i: i is not None and zlib.crc32(str(i).encode()) % 5 == 1
    tokens = [(d.doc_id, [*lower_words(d.text), None]) for d in docs]
    counts = collections.Counter(w for i, own in tokens if not apart(i) for w in own)
    total = sum(counts.values())
    base = lambda own: sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
    order = lambda r: (r[0] is None, r[0] or 0, r[1], r[4])
    want = sorted(((i, len(own), sum(counts[w] > 0 for w in own), total, base(own)) for i, own in tokens), key=order)
    got = sorted(((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows), key=order)
    assert [g[:4] for g in got] == [w[:4] for w in want]
    assert [g[4] for g in got] == pytest.approx([w[4] for w in want], abs=1e-4)
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_a_larger_corpus_names_more_words(spark):
    words = np.arange(1, 2001, dtype=np.uint64)
    for count, named in ((100, 767), (5000, 2000)):
        counts = spark.range(1, 2001).select(F.col("id").alias("word"), (F.col("id") % 256).alias("bucket"), F.lit(count).cast("long").alias("n"))
        lexicon = language_model.build_lexicon(counts)
        _, _, symbols = lexicon.find(words)
        assert len(set(symbols[symbols >= 0].tolist())) == named and symbols.max() < lexicon.first_bucket


def test_language_model_over_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert language_model.score_texts(empty, F.lit(True)).count() == 0


def test_pipeline(spark, folder):
    import corpus_pipeline

    docs = queries.table(spark, folder, "documents")
    left = corpus_pipeline.run(spark, folder)
    kept = {r.doc_id for r in left.select("doc_id").collect()}
    assert 0 < len(kept) < docs.count()
    hits = {r.doc_id for r in queries.benchmark_passages(spark, folder).where("contaminated").collect()}
    assert not kept & hits
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.where("false"), folder).columns == docs.columns, name
