"""Fingerprints against a plain count of votes, and links against all pairs."""

from __future__ import annotations

import random

import xxhash
from dockwatch.llm.simhash import components, links, near_duplicates, simhash


def test_fingerprint():
    text = "One two\tTHREE four  five É É"
    words = "one two three four five É É".split()
    votes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(5)]
    expected = sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in votes) > 5)
    assert simhash(text.encode()) == expected
    assert simhash(b"") == simhash(None) == 0
    assert simhash(b"A b") == xxhash.xxh64_intdigest("a b", 42)


def test_links_connect_what_is_two_bits_apart(spark):
    draw = random.Random(9)
    fps = {draw.getrandbits(64) for _ in range(150)}
    for start in list(fps)[:40]:
        for _ in range(draw.randrange(6)):
            start ^= (1 << draw.randrange(64)) | (1 << draw.randrange(64))
            fps.add(start)
    crowd = draw.getrandbits(64)
    fps |= {crowd ^ 1 << a ^ 1 << b for a in range(12) for b in range(a)}
    parent = {f: f for f in fps}

    def find(f):
        while parent[f] != f:
            f = parent[f]
        return f

    for a in fps:
        for b in fps:
            if a < b and (a ^ b).bit_count() <= 2:
                parent[find(a)] = find(b)
    signed = lambda f: f - (1 << 64) if f >> 63 else f
    nodes = spark.createDataFrame([(signed(f),) for f in fps], "fp long")
    root = {r.node: r.root for r in components(links(nodes)).collect()}
    groups = lambda of: {frozenset(f for f in fps if of(f) == g) for g in map(of, fps)}
    assert groups(find) == groups(lambda f: root.get(signed(f), signed(f)))


def test_keys_are_never_broadcast(spark, capsys):
    links(spark.range(4).withColumnRenamed("id", "fp")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_rows(spark):
    rows = [(5, "a b c d", 1), (3, "A B c d", 1), (3, "a b c d", 1), (8, None, 1), (None, "", 1), (9, "other words stand here", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp int")
    found = sorted(((r.doc_id, r.component_id) for r in near_duplicates(docs).collect()), key=str)
    assert found == sorted([(5, 3), (3, 3), (3, 3), (8, 8), (None, 8), (9, 9)], key=str)
    assert near_duplicates(docs.limit(0)).count() == 0
