"""Removal of repeated passages against a direct search, and the parts it is made of."""

from __future__ import annotations

import random

import pytest
from dockwatch.llm.repeats import COMMON, LENGTH, front_coded, in_buckets, merged, read_run, sent_runs, without_repeats
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, kept string, bucket string"


def kept_bytes(texts: list[bytes]) -> list[tuple[bytes, int]]:
    """(what stays, removed spans) of each text by a set of all strings seen so far."""
    seen, out = set(), []
    for text in texts:
        gone = [False] * len(text)
        for i in range(len(text) - LENGTH + 1):
            if text[i : i + LENGTH] in seen:
                gone[i : i + LENGTH] = [True] * LENGTH
            seen.add(text[i : i + LENGTH])
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out.append((bytes(c for c, g in zip(text, gone) if not g), spans))
    return out


def made_up_texts() -> list[str | None]:
    draw = random.Random(11)
    prose = lambda n: "".join(draw.choice("abcdé \n") for _ in range(n))
    passages = [prose(n) for n in (99, 100, 101, 150, 400)]
    texts = [None, "", "x" * 99, "x" * 100, "x" * 350, "ab" * 200, "\0" * 150, "a\0" * 90]
    for _ in range(60):
        parts = [draw.choice(passages) if draw.random() < 0.4 else prose(draw.randrange(1, 250)) for _ in range(draw.randrange(1, 6))]
        text = "".join(parts)
        texts.append(text[draw.randrange(0, 60) :] if draw.random() < 0.3 else text)
    texts += [texts[20]] * 10 + [texts[30][:300] + "z" + texts[30][300:]] * 3 + ["".join(passages) * 5]
    return texts


@pytest.mark.parametrize("bucket_bytes, common", [(3_000, COMMON), (1 << 20, COMMON), (3_000, 3), (3_000, 12)])
def test_matches_a_direct_search(spark, bucket_bytes, common):
    texts = made_up_texts()
    rows = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], SCHEMA).repartition(5)
    found = {r.record.doc_id: (bytes(r.kept), r.n_spans) for r in without_repeats(rows, bucket_bytes, common).collect()}
    assert found == dict(enumerate(kept_bytes([(t or "").encode() for t in texts])))


def test_a_common_phrase_is_dealt_out(spark):
    draw = random.Random(5)
    prose = lambda n: "".join(draw.choices("abcdefgh ", k=n))
    phrase = prose(60)
    docs = spark.createDataFrame([(i, prose(90) + phrase + prose(90), "", "") for i in range(3000)], SCHEMA)
    rows, ranges = in_buckets(docs, 100_000)
    loads = sent_runs(rows, ranges, common=500).where("range >= 0").groupBy("range").agg(F.sum(F.length("places") / 8).alias("n")).collect()
    sizes = [r.n for r in loads]
    assert max(sizes) < 2 * sum(sizes) / ranges


def test_rows_without_or_with_one_id(spark):
    text = "".join(random.Random(1).choices("abcdef", k=300))
    rows = spark.createDataFrame([(None, text, "", ""), (7, text, "", ""), (7, text, "", ""), (None, None, "", "")], SCHEMA)
    found = sorted((r.record.doc_id or 0, r.n_bytes, r.n_removed) for r in without_repeats(rows).collect())
    assert found == [(0, 0, 0), (0, 300, 300), (7, 300, 0), (7, 300, 300)]
    assert without_repeats(rows.limit(0)).count() == 0


def test_merge_of_front_coded_runs():
    draw = random.Random(2)
    for runs in (1, 2, 3, 7):
        texts = [sorted(bytes(draw.choice(b"ab") for _ in range(draw.randrange(9))) for _ in range(draw.randrange(30))) for _ in range(runs)]
        coded = [front_coded(t) for t in texts]
        assert [[s for _, s in read_run(*c)] for c in coded] == texts
        heads, before = [iter(t) for t in texts], b""
        for run, shared in merged([read_run(*c) for c in coded]):
            text = next(heads[run])
            assert text >= before and text[:shared] == before[:shared] and text[shared : shared + 1] != before[shared : shared + 1] or text == before
            before = text
        assert not any(list(h) for h in heads)
