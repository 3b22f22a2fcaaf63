"""Packing into training windows and periodic runs of words, on small texts made up for the tests."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm import packing, queries, repeats


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


def test_windows_are_full_and_hold_every_token_once():
    rng = random.Random(2)
    for _ in range(100):
        sizes = [rng.choice([rng.randint(1, 50), rng.randint(1, 3000), 1024, 512]) for _ in range(rng.randint(0, 200))]
        seen = [np.zeros(n, int) for n in sizes]
        for size, pieces in packing.arrange(sizes):
            assert size in (1 << b for b in range(11)) and sum(n for _, _, n in pieces) == size
            for doc, start, n in pieces:
                assert n > 0
                seen[doc][start : start + n] += 1
        assert all((s == 1).all() for s in seen)


def test_documents_that_fit_stay_whole():
    assert packing.arrange([700, 324, 300, 212, 256, 2048]) == [(1024, [(5, 0, 1024)]), (1024, [(5, 1024, 1024)]), (1024, [(0, 0, 700), (1, 0, 324)]), (512, [(2, 0, 300), (3, 0, 212)]), (256, [(4, 0, 256)])]


def test_steps_get_like_windows():
    windows = packing.arrange([100 + 7 * i % 900 for i in range(2000)])
    step = packing.deal(windows, 7)
    tokens = [sum(w[0] for w, s in zip(windows, step) if s == k) for k in range(7)]
    assert max(tokens) - min(tokens) <= 1024


def test_ids_are_those_of_the_tokenizer(tokenizer_file):
    model, own, rng = open(tokenizer_file).read(), Tokenizer.from_file(tokenizer_file), random.Random(1)
    parts = ["a", "B", "é", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "\u2003", "'s", "12", "<|endoftext|>", "<|endof", "!", "你好", "\0", "🙂"]
    for text in ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(2000)] + [" " * 1_200_000 + "x"]:
        assert packing.token_ids(model, text).tolist() == own.encode(text, add_special_tokens=False).ids


def test_pieces_join_to_the_documents(spark, tokenizer_file, monkeypatch):
    texts = [None, "", "Some words. " * 3000, "short", "short", *[f"word {i} " * (i % 90) for i in range(300)]]
    rows = [(None if i == 3 else i // 2, t, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, offset int").repartition(3)
    pieces = packing.pack(docs, tokenizer_file).collect()
    own = Tokenizer.from_file(tokenizer_file)
    want = sorted((i or -1, [*own.encode(t or "", add_special_tokens=False).ids, 0]) for i, t, _ in rows)
    windows = {}
    for p in pieces:
        windows.setdefault(p.sequence_id, []).append(p)
    for window in windows.values():
        at = 0
        for p in sorted(window, key=lambda p: p.offset):
            assert p.offset == at
            at += len(p.ids) // 4
        assert at == window[0].context and at & (at - 1) == 0
    assert sum(len(ids) for _, ids in want) == sum(len(p.ids) // 4 for p in pieces)
    once = [(i, ids) for i, ids in want if sum(j == i for j, _ in want) == 1]
    for i, ids in once:
        parts = sorted((p.start, np.frombuffer(p.ids, "<u4").tolist()) for p in pieces if (p.doc_id or -1) == i)
        assert [x for _, part in parts for x in part] == ids
    assert packing.pack(docs.where("false"), tokenizer_file).count() == 0


def brute_force_runs(words, exponent, least):
    found = []
    for q in range(1, len(words) // exponent + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            size, stretch = i + q - start, words[start : i + q]
            smaller = any(stretch[d:] == stretch[:-d] for d in range(1, q))
            if i > start and size >= max(least, exponent * q) and not smaller:
                found.append((start, size, q))
            i += i == start
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    rng = random.Random(1)
    for _ in range(2000):
        exponent, least, n = rng.choice([2, 3, 4]), rng.choice([2, 6, 8]), rng.randint(0, 40)
        words = rng.choices(["a", "b", "c"], k=n)
        for i in range(rng.randint(0, n), n if rng.random() < 0.6 else 0):
            words[i] = words[i - min(i, 3)] if i else words[i]
        want = brute_force_runs(words, exponent, least)
        for row in repeats.text_runs([b"x y", " ".join(words).encode(), " ".join(words).encode()], exponent, least)[1:]:
            assert [tuple(r.values()) for r in row["runs"]] == want
            dropped = {i for start, size, q in want for i in range(start + q, start + size)}
            assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_runs_of_odd_and_long_texts(spark):
    texts = [None, "", " \t ", "a\u00a0b " * 9, "x " + "one two three " * 30_000 + "y", "a a a a a", "a a a a a a"]
    docs = spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], "doc_id int, text string, runs string")
    found = {r.doc_id: r for r in docs.select("doc_id", repeats.runs("text").alias("r")).select("doc_id", "r.*").collect()}
    assert [[tuple(r) for r in found[i].runs] for i in range(7)] == [[], [], [], [(0, 9, 1)], [(1, 90_000, 3)], [], [(0, 6, 1)]]
    assert [found[i].collapsed for i in range(7)] == ["", "", "", "a\u00a0b", "x one two three y", "a a a a a", "a"]
    digests = queries.repeated_runs(docs).orderBy("doc_id").collect()
    assert (digests[4].n_runs, digests[4].start, digests[4].length, digests[4].period, digests[4].exponent_milli) == (1, 1, 90_000, 3, 30_000_000)
    assert digests[0].start is None and len(digests[0].runs_sha256) == 64
    assert queries.repeated_runs(docs.where("false")).count() == 0
