"""Periodic runs against a search of every period."""

import random

import numpy as np

from corvid.llm.periodic_runs import collapse_runs, find_runs


def plain_runs(words):
    """(start, length, period) of all runs, by trying every period at every place."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(12, 2 * period):
                found.setdefault((start, at + period), period)
            at += 1
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def sequences(count, seed):
    draw = random.Random(seed)
    for _ in range(count):
        size, letters, out = draw.randint(0, 150), draw.choice([1, 2, 2, 3, 5]), []
        while len(out) < size:
            piece = [draw.randrange(letters) for _ in range(draw.randint(1, 30))]
            out += (piece * draw.randint(1, 5))[: draw.randint(1, 90)]
        yield out[:size]


def test_runs_equal_brute_force():
    total = 0
    for words in sequences(1500, 5):
        expected = plain_runs(words)
        assert [tuple(map(int, r)) for r in zip(*find_runs(np.array(words, np.int64)))] == expected, words
        total += len(expected)
    assert total > 1000


def test_touching_repetitions_give_a_run_for_each_period():
    words = [0, 1] * 9 + [0] + [0, 1] * 9
    expected = plain_runs(words)
    assert len(expected) > 5
    assert [tuple(map(int, r)) for r in zip(*find_runs(np.array(words)))] == expected


def test_documents_are_searched_whole_and_apart(spark):
    draw = random.Random(2)
    texts = [" ".join(f"w{n}" for n in words) for words in sequences(120, 8)]
    texts += [None, "", " \n", "a", "one two three four " * 12, "x " * 50_000, texts[0], texts[0]]
    # A run must not go on in the next document.
    texts += ["a b c d e f", "a b c d e f"]
    rows = [(i if i else None, t, draw.random(), "c") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs double, collapsed string").repartition(2)
    found = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").replace("\n", " ").split(" ")
        words = [w for w in words if w]
        runs = plain_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        r = found[i or None]
        assert [tuple(x) for x in r.runs] == runs
        assert r.collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert collapse_runs(docs.limit(0)).count() == 0
