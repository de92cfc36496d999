"""Removal of repeated windows of words against a direct search, with texts made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest
from dockwatch.llm import recompression
from dockwatch.llm.recompression import WINDOW, by_name, symbols_of, without_repeated_windows

SCHEMA = "doc_id long, text string, kept string, bucket string"


def made_up_texts() -> list[str | None]:
    draw = random.Random(7)
    prose = lambda n: " ".join(draw.choices(["a", "b", "c", "dé", "e\x1cf", "g\xa0h"], k=n))
    passages = [prose(n) for n in (12, 13, 14, 30, 80)] + ["a " * 20, "a b " * 12]
    texts = [None, "", " \n\t", "a", "a " * 12, "a " * 13, "a " * 40, "a b " * 30, "b a " * 30]
    for _ in range(80):
        parts = [draw.choice(passages) if draw.random() < 0.4 else prose(draw.randrange(1, 25)) for _ in range(draw.randrange(1, 6))]
        texts.append(draw.choice([" ", "\n", " \t "]).join(parts))
    return texts + [texts[20]] * 10 + [" ".join(passages) * 4] * 2


def expected(texts: list[str | None]) -> dict[int, tuple[str, int, int]]:
    """What stays of each text, by a set of all windows of smaller documents."""
    seen, out = set(), {}
    for nth, text in enumerate(texts):
        words = (text or "").encode().split()
        windows = [tuple(words[i : i + WINDOW]) for i in range(len(words) - WINDOW + 1)]
        gone = {i + k for i, w in enumerate(windows) if w in seen for k in range(WINDOW)}
        seen.update(windows)
        out[nth] = (b" ".join(w for i, w in enumerate(words) if i not in gone).decode(), len(words), len(gone))
    return out


@pytest.mark.parametrize("bucket_bytes", [700, 1 << 20])
def test_matches_a_direct_search(spark, bucket_bytes):
    texts = made_up_texts()
    rows = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], SCHEMA).repartition(5)
    found = {r.record.doc_id: (r.kept, r.n_words, r.n_removed) for r in without_repeated_windows(rows, bucket_bytes).collect()}
    assert found == expected(texts)


def test_names_tell_windows_apart_wherever_texts_are_cut(monkeypatch):
    texts = [(t or "").encode() for t in made_up_texts()]
    for block in (1 << 16, 50, 1):
        monkeypatch.setattr(recompression, "BLOCK", block)
        contents, windows = {}, []
        for symbols, start, where in symbols_of(texts):
            for at, half in zip(where.tolist(), map(bytes, np.ascontiguousarray(symbols.names(start).T))):
                words = tuple(texts[at >> 32].split()[at & 0xFFFFFFFF :][:WINDOW])
                assert contents.setdefault(half, words) == words
                windows.append(at)
        assert len(contents) == len(set(contents.values()))
        assert len(windows) == len(set(windows)) == sum(max(len(t.split()) - WINDOW + 1, 0) for t in texts)


def test_first_place_of_each_name():
    names = np.array([[1, 1, 1], [1, 1, 2], [1, 1, 1], [0, 1, 1], [1, 1, 2], [1, 1, 1]], np.uint32)
    first, later = by_name(names, np.array([5, 3, 4, 9, 3, 4]))
    assert first.tolist() == [2, 1, 2, 3, 1, 2] and later.tolist() == [True, False, False, False, False, False]


def test_rows_without_or_with_one_id(spark):
    text = " ".join(map(str, range(30)))
    rows = spark.createDataFrame([(None, text, "", ""), (None, None, "", ""), (7, text, "", ""), (7, text, "", ""), (8, text, "", "")], SCHEMA)
    found = sorted((r.record.doc_id or 0, r.n_words, r.n_removed) for r in without_repeated_windows(rows).collect())
    assert found == [(0, 0, 0), (0, 30, 30), (7, 30, 0), (7, 30, 0), (8, 30, 30)]
    assert without_repeated_windows(rows.limit(0)).count() == 0
