"""Operators on single documents against the libraries or brute-force versions."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pagetally.llm import checksums, decontaminate, licences, pieces, repetition, token_records, transcripts, warc
from pagetally.llm.words import LOWER, PLAIN, hash_words, text_blocks, word_blocks

# Made-up texts: NULL, empty, blank, repeated, without blanks, with odd characters.
ODD = [None, "", " \n\t", "a", "the the the the", "x" * 3000, "tab\there  two\n\nlines é😀 ▁ \x00<s>", "a", "Nul\x1c\x85   end "]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts(seed, alphabet, n=200, most=30):
    rng = random.Random(seed)
    return ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, most))) for _ in range(n)]


def frame(spark, values):
    """Texts with a key, and columns that clash with the operators' own names."""
    rows = [(i, t, "x", 1.5) for i, t in enumerate(values)]
    return spark.createDataFrame(rows, "doc_id long, text string, pieces string, passages double")


def test_words_are_those_between_blanks():
    column = pa.array([t for t in ODD])
    found = []
    for words in word_blocks(column, PLAIN, 64):
        for a, b in zip(words.first, words.first[1:]):
            found.append([bytes(words.text[s:e]) for s, e in zip(words.start[a:b], words.end[a:b])])
            assert (words.hash[a:b] == hash_words(found[-1])).all() if b > a else True
    assert found == [(t or "").encode().split() for t in ODD]
    assert [len(w.counts) for w in word_blocks(pa.array([], pa.string()), LOWER)] == []


def test_piece_ids_equal_the_library(spark):
    import sentencepiece

    path = tokenizer("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    values = ODD + texts(1, [" ", "▁", "the", "ing", "on", "a", "b", "é", "\n", "漢", "😀", "<s>", ".", "ñ"])
    got = pieces.encode_pieces(frame(spark, values), path).orderBy("doc_id").collect()
    assert [r.pieces["ids"] for r in got] == [library.encode(t or "") for t in values]
    assert [r.pieces["decoded"] for r in got] == [library.decode(library.encode(t)) if t else "" for t in values]


def test_checksums_of_known_strings():
    assert checksums.crc32c([b"123456789", b"\0" * 32, b""]).tolist() == [0xE3069283, 0x8A9136AA, 0]
    long = random.Random(2).randbytes(5000)
    assert checksums.crc32c([long])[0] == checksums.crc32c([b"abc", long, b"z" * 70])[1]


def test_token_records_read_back(spark, scratch):
    from tokenizers import Tokenizer

    path = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    values = ODD + ["x <|endoftext|>\n\n<|endoftext|> y"] + texts(3, " \n\tab's12.,é😀\x85")
    docs = frame(spark, values).orderBy(F.desc("doc_id"))
    token_records.write_token_records(docs, f"{scratch}/out", path)
    rows = token_records.read_token_records(spark, f"{scratch}/out").orderBy("doc_id").collect()
    want = [library.encode(t or "", add_special_tokens=False).ids + [2] for t in values]
    assert [np.frombuffer(r.tokens, "<u4").tolist() for r in rows] == want
    assert [r.start for r in rows] == [0, *np.cumsum([len(w) for w in want])[:-1].tolist()]


def test_damaged_record_is_an_error():
    good = token_records.frames([b"\x01\x00\x02\x00", b""])
    assert token_records.payloads(good) == [b"\x01\x00\x02\x00", b""]
    with pytest.raises(ValueError):
        token_records.payloads([good[0][:12] + b"\x07" + good[0][13:]])


def normal_words(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


@pytest.mark.parametrize("block_chars", [10**6, 40])
def test_passages_equal_brute_force(spark, block_chars):
    alphabet = ["A ", "b, ", "c-", "É ", "d\n"]
    values, items = ODD + texts(4, alphabet), [*texts(5, alphabet, 12, 9), "", None, "a"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = decontaminate.find_passages(frame(spark, values), benchmark, width=4, block_chars=block_chars).collect()
    for row in rows:
        words, hit, names = normal_words(row.text), set(), set()
        for name, item in enumerate(items):
            own = normal_words(item)
            for i in range(max(1, len(own) - 3)) if own else ():
                window = own[i : i + 4]
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        names.add(str(name))
        got = row.passages
        assert (got.n_words, got.n_hit, got["items"]) == (len(words), len(hit), sorted(names))
        assert sum(len(normal_words(row.text[s.begin : s.end])) for s in got.spans) == len(hit)


def test_passages_of_items_without_an_id(spark):
    benchmark = spark.createDataFrame([(None, "a b c d e"), (7, "x y z w"), (8, None)], "item_id long, text string")
    rows = decontaminate.find_passages(frame(spark, ["q a b c d", "a b c d x y z w", "q"]), benchmark, width=4).orderBy("doc_id").collect()
    assert [(r.passages.n_hit, r.passages["items"]) for r in rows] == [(4, []), (8, ["7"]), (0, [])]


def brute_repetition(text, least):
    words = (text or "").encode().split()
    n, longest = len(words), [0] * len(words)
    for i in range(n):
        for j in range(n):
            k = 0
            while i != j and max(i, j) + k < n and words[i + k] == words[j + k]:
                k += 1
            longest[i] = max(longest[i], k)
    inside = lambda size: sum(any(longest[q] >= size and q <= p < q + longest[q] for q in range(n)) for p in range(n))
    seen, again = set(), 0
    for line in (text or "").split("\n"):
        if line.encode().split():
            again += line in seen
            seen.add(line)
    chars = sum(len(w.decode()) for w in words)
    symbols = sum((text or "").count(c) for c in repetition.SYMBOLS)
    return [n, chars, symbols, again, inside(3), inside(least), max(longest, default=0)]


def test_repetition_equals_brute_force():
    values = ODD + texts(6, ["a ", "é ", "b# ", "c\n", "a b\n", "a b\n"])
    blocks = [repetition.measure(raw, rows, 4) for raw, rows in text_blocks(pa.array(values), 200)]
    got = np.array([np.concatenate(p) for p in zip(*blocks)]).T
    assert got.tolist() == [brute_repetition(t, 4) for t in values]


def test_repetition_verdicts(spark):
    rng = random.Random(7)
    clean = " ".join(f"w{rng.randrange(10**6)}" for _ in range(400))
    passage = " ".join(clean.split()[:110])
    rows = repetition.judge_repetition(frame(spark, [clean, f"{clean} {passage}", "spam " * 90, "short", None])).orderBy("doc_id").collect()
    assert [r.rules.kept for r in rows] == [True, False, False, False, False]
    assert [r.rules.base_failed for r in rows] == [False, False, True, True, True]


def test_many_repeats_of_middle_length_are_rejected(spark):
    # Made-up text: a fifth of the words comes twice, in runs of 20, so 40 % lie in repeated runs.
    words = [f"w{n}" for n in range(400)]
    runs = [" ".join(words[n : n + 20]) + f" x{n}" for n in range(0, 100, 20)]
    few, many = (" ".join([*words, *runs[:n]]) for n in (1, 5))
    rows = repetition.judge_repetition(frame(spark, [few, many])).orderBy("doc_id").collect()
    assert [r.rules.kept for r in rows] == [True, False]
    assert not rows[1].rules.base_failed and rows[1].rules.longest_repeat == 20


def test_archives_read_back(spark, scratch):
    # Made-up pages: equal payloads, an empty one, NULLs and a repeated row.
    pages = [(5, "u5", "<p>é</p>"), (3, "u3", "<p>é</p>"), (4, None, ""), (6, "u\n6", None), (7, "u7", "z" * 200_000), (7, "u7", "z" * 200_000), (None, "n", "q")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    files = warc.write_archives(df, f"{scratch}/warc")
    rows = sorted(tuple(r) for r in warc.read_archives(spark, files).select("record_id", "record_type", "refers_to", "payload_bytes", "valid").collect())
    assert rows == sorted(
        [
            ("urn:page:3", "response", None, 9, True), ("urn:page:5", "revisit", "urn:page:3", 9, True),
            ("urn:page:4", "response", None, 0, True), ("urn:page:6", "revisit", "urn:page:4", 0, True),
            ("urn:page:7", "response", None, 200_000, True), ("urn:page:7", "response", None, 200_000, True),
            ("urn:page:", "response", None, 1, True),
        ]
    )


def test_archive_reader_detects_damage():
    import io

    full = 3, warc.digest(b"abc")
    good = warc.record("urn:page:1", "u", b"abc", full, None, "1970-01-01T00:00:00Z")
    wrong = warc.record("urn:page:2", "u", b"abd", full, None, "1970-01-01T00:00:00Z")
    rows = list(warc.read_stream(io.BytesIO(good + wrong)))
    assert [(r["payload"], r["valid"]) for r in rows] == [(b"abc", True), (b"abd", False)]
    with pytest.raises(EOFError):
        list(warc.read_stream(io.BytesIO(good[:-12])))


def test_licence_notices(spark):
    docs = frame(spark, [*ODD, "intro\nLicensed under the apache license version 2.0\nend", "Released under the MIT License.\n" + "word " * 50, "released under the license"])
    found = licences.find_notices(docs).orderBy("doc_id").collect()
    assert [(r.doc_id, r.line, r.licence) for r in found] == [(9, 1, "Apache-2.0"), (10, 0, "MIT")]
    assert found[1].similarity == 1.0 and 0.8 <= found[0].similarity <= 1.0


def test_licences_in_prose_over_lines_and_as_whole_texts(spark):
    # Made-up documents around real licence texts.
    mit = dict(licences.TEXTS)["MIT"]
    values = [
        "We say that it is released under the MIT License. and so on " + "word " * 40,
        "intro\nThis work is licensed under the GNU General\nPublic License, version 3.\nend",
        f"Copyright A. Nobody\n\n{mit}\nend",
        f"x = 1\n{dict(licences.TEXTS)['BSD-2-Clause']}",
        "All rights reserved.\nAll rights reserved.",
    ]
    found = licences.find_notices(frame(spark, values)).orderBy("doc_id", "line").collect()
    every = "LicenseRef-All-Rights-Reserved"
    assert [(r.doc_id, r.line, r.licence) for r in found] == [(0, 0, "MIT"), (1, 1, "GPL-3.0"), (2, 2, "MIT"), (3, 1, "BSD-2-Clause"), (4, 0, every), (4, 1, every)]
    assert all(r.similarity == 1 for r in found) and found[2].notice == mit.strip("\n")
    one = licences.find_notices(frame(spark, ["a\nSecret!\nb"]), [("own", "secret")]).collect()
    assert [(r.line, r.notice, r.similarity) for r in one] == [(1, "Secret!", 1.0)]


def test_transcript_roles_without_markers(spark):
    # A made-up chat in which the second question has no marker.
    chat = "System: be kind\n\nUser: hello?\nmore\n\nAssistant: hi\n\nand then what?\n\nAssistant: done"
    rows = transcripts.parse_transcripts(spark.createDataFrame([(chat,), (None,), (" \n",)], "transcript string")).collect()
    assert [(t.role, t.text) for t in rows[0].chat.turns] == [
        ("system", "be kind"), ("user", "hello?\nmore"), ("assistant", "hi"), ("user", "and then what?"), ("assistant", "done"),
    ]
    assert rows[0].chat.rendered.startswith("<|im_start|>system\nbe kind<|im_end|>\n")
    assert rows[1].chat.turns == rows[2].chat.turns == []


def test_viterbi_equals_all_paths():
    import itertools

    rng = np.random.default_rng(1)
    seen = np.log(rng.random((4, 6)))
    score = lambda path: transcripts._FIRST[path[0]] + seen[0, path[0]] + sum(
        transcripts._MOVES[a, b] + seen[t + 1, b] for t, (a, b) in enumerate(zip(path, path[1:]))
    )
    best = max(itertools.product(range(6), repeat=4), key=score)
    assert tuple(transcripts.viterbi(seen)) == best
