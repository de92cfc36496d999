"""Runs of repeated words against a direct search, with texts made up for the test."""

from __future__ import annotations

import random

import numpy as np
from dockwatch.llm.periodic import COVER, CYCLE, collapsed_runs, find_runs

SCHEMA = "doc_id long, text string, runs string, collapsed string"


def direct_search(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, by trying every period at every place."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(6, 4 * period) and end > at:
                found.setdefault((at, end + period), period)
            at = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def made_up_words(draw: random.Random) -> list[int]:
    words = []
    for _ in range(draw.randrange(6)):
        block = [draw.randrange(4) for _ in range(draw.randrange(1, 9))]
        words += (block * 60)[: draw.randrange(1, 60)] if draw.random() < 0.5 else block
    return words


def test_every_difference_is_covered():
    assert {(a - b) % CYCLE for a in COVER for b in COVER} == set(range(CYCLE))


def test_runs_match_a_direct_search():
    draw = random.Random(3)
    for _ in range(150):
        texts = [made_up_words(draw) for _ in range(draw.randrange(1, 8))]
        text, start, length, period = find_runs([np.array(t, np.int64) for t in texts])
        expected = [(nth, *run) for nth, words in enumerate(texts) for run in direct_search(words)]
        assert list(zip(text.tolist(), start.tolist(), length.tolist(), period.tolist())) == sorted(expected, key=lambda r: (r[0], r[1], r[3]))


def test_collapsed_texts(spark):
    draw = random.Random(4)
    texts = [None, "", " \n", "a", "a a a a a", "a a a a a a", "x a b a b\ta b a b  a y", "é é " * 9, "w " * 100_000]
    texts += [" ".join("abcd"[w] for w in made_up_words(draw)) for _ in range(80)]
    rows = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)] + [(None, "a " * 7, "", "")] * 2, SCHEMA).repartition(3)
    found = collapsed_runs(rows).collect()
    assert len(found) == len(texts) + 2
    for row in found:
        words = ("a " * 7 if row.doc_id is None else texts[row.doc_id] or "").encode().split()
        runs = direct_search(words) if len(words) < 1000 else [(0, len(words), 1)]
        assert row.n_words == len(words) and sorted(map(tuple, row.runs)) == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in dropped)
    assert collapsed_runs(rows.limit(0)).count() == 0
