"""Licence notices and whole licence texts in documents, found by word-bigram similarity.

Documents and templates are normalised to lower-case words of letters and digits, and
each pair of neighbouring words is a 64-bit hash. A passage may begin and end anywhere
in a document. Two texts with a and b bigrams have a Dice coefficient of at most
2 min(a, b) / (a + b), so a passage has at least a certain share of its template's
bigrams. Only documents that hold as many of them are looked at closely.
"""

from __future__ import annotations

import json
import math
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Short notices by which documents name their licence: (SPDX identifier, text).
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright to this work."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Released under the MIT License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]

#: Whole licence texts without their copyright lines.
TEXTS = [
    (name, files("pagetally.llm").joinpath("licence_texts", f"{name}.txt").read_text("utf-8"))
    for name in ("Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "MIT", "MPL-2.0")
]
#: Passages of templates up to this many bigrams may also begin and end with any line.
SHORT = 50
TEMPLATE = "struct<licence:string,pattern:array<bigint>,m:int,least:int,most:int>"


def normal_words(text: Column) -> Column:
    """Lower-case words of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def bigrams(words: str, width: int = 2) -> Column:
    """Hashes of neighbouring pairs in a column of words, or of single words for a width of 1."""
    if width == 1:
        return F.expr(f"transform({words}, own -> xxhash64(own))")
    return F.expr(f"slice(transform({words}, (own, i) -> xxhash64(own, get({words}, i + 1))), 1, greatest(size({words}) - 1, 0))")


def _with(df: DataFrame, name: str, value: Column | str) -> DataFrame:
    """Add a column behind a generator, which keeps later steps from computing it once more."""
    return df.select("*", F.explode(F.array(F.expr(value) if isinstance(value, str) else value)).alias(name))


def find_notices(
    docs: DataFrame,
    templates: list[tuple[str, str]] = NOTICES + TEXTS,
    key: str = "doc_id",
    text: str = "text",
    threshold: float = 0.8,
) -> DataFrame:
    """(key, line, notice, licence, similarity) for every passage that matches a template.

    The similarity is 2 c / (a + b) for texts of a and b different bigrams that have c in
    common. ``templates`` are (licence, text) pairs, a list in memory that travels to all tasks.
    ``notice`` holds the whole lines that the passage touches, and ``line`` is the first of
    them, from 0. Of overlapping passages the one stays that exceeds the threshold by the
    most bigrams, then the first licence by name. A licence found more than once in the same
    lines counts once, and so do repeated rows. Texts and templates without words match nothing.
    """
    known = docs.sparkSession.createDataFrame(templates, "licence string, template string")
    known = known.withColumn("w", normal_words(F.col("template"))).where("size(w) > 0")
    pattern = F.when(F.size("w") > 1, bigrams("w")).otherwise(bigrams("w", 1))
    rows = known.select("licence", F.array_distinct(pattern).alias("pattern"), F.size("w").alias("size")).collect()
    reach = threshold / (2 - threshold)
    own = {1: [], 2: []}
    for licence, grams, size in rows:
        most = math.floor(max(size - 1, 1) / reach + 1e-9)
        least = math.ceil(len(grams) * reach - 1e-9)
        own[min(size, 2)].append({"licence": licence, "pattern": grams, "m": len(grams), "least": least, "most": most})
    found = _passages(docs, own[2], 2, key, text, threshold)
    if own[1]:
        found = found.union(_passages(docs, own[1], 1, key, text, threshold))
    return found.groupBy(key, "line", "notice", "licence").agg(F.max("similarity").alias("similarity"))


def _passages(docs: DataFrame, templates: list[dict], width: int, key: str, text: str, threshold: float) -> DataFrame:
    """The best passages of templates that all have bigrams (width 2) or one word (width 1)."""
    every = json.dumps(sorted({gram for t in templates for gram in t["pattern"]}))
    all_grams, known = F.from_json(F.lit(every), "array<bigint>"), F.from_json(F.lit(json.dumps(templates)), f"array<{TEMPLATE}>")
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).where("text is not null")
    grams = _with(_with(rows, "w", normal_words(F.col("text"))), "h", bigrams("w", width)).drop("w")
    shared = _with(grams, "u", F.array_intersect("h", all_grams)).where("size(u) > 0")
    enough = lambda t: (F.size("u") >= t["least"]) & (F.size(F.array_intersect("u", t["pattern"])) >= t["least"])
    likely = _with(shared, "near", F.filter(known, enough)).where("size(near) > 0").withColumn("row", F.monotonically_increasing_id())

    # The line of each word, then the places where a passage can begin or end.
    likely = _with(likely, "lines", F.split("text", "\n")).drop("text", "u")
    counts = F.transform("lines", lambda line, n: F.array_repeat(n, F.size(normal_words(line))))
    placed = _with(likely, "at", F.flatten(counts)).select("*", F.explode("near").alias("t")).drop("near")
    placed = _with(placed, "hit", "transform(h, x -> array_contains(t.pattern, x))")
    edge = f"(t.m <= {SHORT} and get(at, {{}}) <> get(at, {{}}))"
    begins = f"filter(sequence(0, size(h) - 1), i -> hit[i] and (i = 0 or not get(hit, i - 1) or {edge.format('i', 'i - 1')}))"
    last = f"i + {width - 1}"
    ends = f"filter(sequence(0, size(h) - 1), i -> hit[i] and (i = size(h) - 1 or not get(hit, i + 1) or {edge.format(last, last + ' + 1')}))"
    spans = "flatten(transform(begins, b -> transform(filter(ends, e -> e - b + 1 between t.least and t.most), e -> struct(b, e))))"
    tried = _with(_with(placed, "begins", begins), "ends", ends).select("row", "id", "lines", "at", "h", "t", F.explode(F.expr(spans)).alias("s"))
    tried = _with(tried, "part", "array_distinct(slice(h, s.b + 1, s.e - s.b + 1))")
    tried = _with(tried, "c", "size(array_intersect(part, t.pattern))").withColumn("n", F.size("part") + F.col("t.m"))
    fits = tried.withColumn("similarity", 2 * F.col("c") / F.col("n")).where(F.col("similarity") >= threshold)

    rank = (threshold * F.col("n") - 2 * F.col("c")).alias("rank")
    passage = F.struct(rank, "t.licence", "s.b", (F.col("s.e") + width - 1).alias("e"), "similarity")
    ranked = fits.groupBy("row").agg(F.first("id").alias("id"), F.first("lines").alias("lines"), F.first("at").alias("at"), F.sort_array(F.collect_list(passage)).alias("p"))
    best = F.expr("aggregate(p, slice(p, 1, 0), (kept, x) -> if(exists(kept, k -> k.b <= x.e and x.b <= k.e), kept, concat(kept, array(x))))")
    chosen = ranked.select("id", "lines", "at", F.explode(best).alias("p"))
    notice = F.expr("array_join(slice(lines, at[p.b] + 1, at[p.e] - at[p.b] + 1), '\n')")
    return chosen.select(F.col("id").alias(key), F.expr("at[p.b]").alias("line"), notice.alias("notice"), "p.licence", "p.similarity")
