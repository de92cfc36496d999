"""Alignment of two vocabularies against a direct comparison of all byte ranges, with texts made up for the test."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
from dockwatch.llm.alignment import ByteTokens, PieceTokens, aligned, lockstep
from tokenizers import Tokenizer

SCHEMA = "doc_id long, text string, bucket string, a string"


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def made_up_texts() -> list[str | None]:
    draw = random.Random(5)
    words = ["tokens", "Überraschung", "don't", "1234567", "naïve", "<|endoftext|>", "</s>", "日本語", "🙂", "\n\n", "  ", "=====", "a\tb", "unbelievable"]
    texts = [None, "", " ", "x", "a▁b", "\0", "é" * 700, "antidisestablishmentarianism " * 300]
    return texts + [" ".join(draw.choices(words, k=draw.randrange(1, 30))) for _ in range(60)] + ["tokens don't"] * 3


def expected(texts: list[str | None], vocabularies: tuple[str, bytes]) -> dict[int, tuple]:
    """Rows found by comparing the byte ranges of all tokens of a text."""
    byte_level, pieces = Tokenizer.from_str(vocabularies[0]), sentencepiece.SentencePieceProcessor(model_proto=vocabularies[1])
    byte_level.encode_special_tokens = True
    contents = ByteTokens(vocabularies[0]).content, PieceTokens(vocabularies[1]).content
    links, rows, count = {}, {}, Counter()
    for nth, text in enumerate(texts):
        ids = (byte_level.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)) if text else ([], [])
        spelled = [b"".join(content[i] for i in side) for side, content in zip(ids, contents)]
        if not text or any(s != (" " + text).encode() for s in spelled):
            ids = [], []
        ends = [list(accumulate(len(content[i]) for i in side)) for side, content in zip(ids, contents)]
        spans = [list(zip([0, *e], e)) for e in ends]
        links[nth] = [(x, y) for x, (s, e) in zip(ids[0], spans[0]) for y, (f, g) in zip(ids[1], spans[1]) if s < g and f < e]
        count.update(set(links[nth]))
        cuts = [0, *sorted(set(ends[0]) & set(ends[1]))]
        inside = lambda side, s, e: ",".join(str(i) for i, end in zip(ids[side], ends[side]) if s < end <= e)
        rows[nth] = len(ids[0]), len(ids[1]), len(cuts) - 1, ";".join(f"{inside(0, s, e)}|{inside(1, s, e)}" for s, e in zip(cuts, cuts[1:]))
    highest = Counter()
    for (x, _), n in count.items():
        highest[x] = max(highest[x], n)
    return {
        nth: (a, b, groups, len(links[nth]), sum(count[p] == highest[p[0]] for p in links[nth]), sum(count[p] for p in links[nth]), text)
        for nth, (a, b, groups, text) in rows.items()
    }


@pytest.mark.parametrize("bucket_bytes", [800, 1 << 22])
def test_matches_a_direct_comparison(spark, vocabularies, bucket_bytes):
    texts = made_up_texts()
    rows = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], SCHEMA).repartition(4)
    found = {r[0]: tuple(r[1:]) for r in aligned(rows, *vocabularies, bucket_bytes).collect()}
    assert found == expected(texts, vocabularies)
    assert found[4][:4] == (0, 0, 0, 0)  # the second vocabulary reads its mark for spaces as a space


def test_repeated_rows_and_empty_tables(spark, vocabularies):
    rows = spark.createDataFrame([(None, "tokens", "", "")] * 2 + [(1, "tokens", "", "")], SCHEMA)
    found = aligned(rows, *vocabularies).collect()
    assert len(found) == 3 and {r.count_sum for r in found} == {3 * found[0].n_links}
    assert aligned(rows.limit(0), *vocabularies).count() == 0


def test_lanes_cover_every_link():
    draw = np.random.default_rng(1)
    for size in (1, 2, 63, 64, 65, 700):
        ends = [np.append(np.sort(draw.choice(np.arange(1, 3 * size), size - 1, replace=False)), 3 * size) for _ in range(2)]
        a, b, cut_a, cut_b = lockstep(*ends)
        starts = [np.append(0, e[:-1]) for e in ends]
        overlap = (starts[0][:, None] < ends[1]) & (starts[1] < ends[0][:, None])
        assert sorted(zip(a.tolist(), b.tolist())) == [tuple(x) for x in np.argwhere(overlap).tolist()]
        assert ends[0][cut_a].tolist() == ends[1][cut_b].tolist() == sorted(set(ends[0].tolist()) & set(ends[1].tolist()))
