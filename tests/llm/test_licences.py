"""Licence notices in small texts, and the search against a comparison of every passage."""

from __future__ import annotations

import random
import time

from dockwatch.llm.licences import licence_notices, licence_templates

SCHEMA = "doc_id long, text string, licence string"


def naive_notices(text: str, templates: dict[str, list[str]]) -> list[tuple[int, int, str]]:
    """(first word, words, licence) by looking at the passage from every word on."""
    words, passages = text.split(), []
    own = list(zip(words, words[1:]))
    for licence, texts in templates.items():
        for template in texts:
            known = list(zip(template.split(), template.split()[1:]))
            for i in range(len(own)):
                reach = own[i : i + len(known)]
                while reach and reach[-1] not in known:
                    reach.pop()
                if reach and reach[0] in known:
                    shared = len(set(reach) & set(known))
                    dice = 2 * shared / (len(set(reach)) + len(set(known)))
                    if dice >= 0.8:
                        passages.append((i, (shared, dice, licence), i + len(reach)))
    found: list[tuple[int, tuple, int]] = []
    for passage in sorted(passages):
        if not found or passage[0] > found[-1][2]:
            found.append(passage)
        elif passage[1] > found[-1][1]:
            found[-1] = passage
    return [(first, last - first + 1, rank[2]) for first, rank, last in found]


def test_notices(spark):
    rows = [
        (1, "First line.\nIt was released  under\nthe MIT\r\nlicense, as we said. More text", None),
        (2, "RELEASED UNDER THE MIT LICENSE", None),
        (2, "RELEASED UNDER THE MIT LICENSE", None),
        (3, None, None),
        (4, "", None),
        (5, "words\n\nLicensed under the Apache License, Version 2.0.\nLicensed under CC BY-NC 4.0.", None),
        (None, "Some notes. All rights reserved. Some more.", "clash"),
        (6, "license " * 5000, None),
        (7, "All", None),
        (8, "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", None),
    ]
    found = [(r.doc_id, r.first_word, r.licence) for r in licence_notices(spark.createDataFrame(rows, SCHEMA)).collect()]
    expected = [(1, 4, "MIT"), (2, 0, "MIT"), (2, 0, "MIT"), (5, 1, "Apache-2.0"), (5, 8, "CC-BY-NC-4.0"), (None, 2, "all-rights-reserved"), (8, 0, "CC-BY-SA-4.0")]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_full_texts_in_other_lines_with_changed_words(spark):
    draw, rows = random.Random(5), []
    full = {licence: texts[-1] for licence, texts in licence_templates().items() if len(texts[-1].split()) > 100}
    assert {"MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0"} == set(full)
    for i, text in enumerate(full.values()):
        words = text.split()
        for at in draw.sample(range(len(words)), len(words) // 40):
            words[at] = "changed"
        rows.append((i, "before it\n" + "".join(w + draw.choice("  \n") for w in words) + "after it", None))
    found = licence_notices(spark.createDataFrame(rows, SCHEMA)).where("n_words > 100").collect()
    assert sorted((r.doc_id, r.licence) for r in found) == list(enumerate(full))


def test_same_as_comparing_every_passage(spark):
    draw = random.Random(3)
    templates = {"one": ["alpha beta gamma delta epsilon zeta eta"], "two": ["beta gamma delta"], "three": ["eta theta iota kappa lambda eta theta mu"]}
    vocabulary = sorted({w for texts in templates.values() for t in texts for w in t.split()})
    texts = []
    for _ in range(300):
        words = []
        for _ in range(draw.randrange(8)):
            part = draw.choice(list(templates.values()))[0].split()
            for _ in range(draw.randrange(3)):
                part[draw.randrange(len(part))] = draw.choice(vocabulary)
            words += part + ["other"] * draw.randrange(3)
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(i, text, "") for i, text in enumerate(texts)], SCHEMA)
    found = [(r.doc_id, r.first_word, r.n_words, r.licence) for r in licence_notices(docs, templates).collect()]
    expected = [(i, *notice) for i, text in enumerate(texts) for notice in naive_notices(text, templates)]
    assert len(expected) > 300 and sorted(found) == sorted(expected)


def test_long_text_full_of_notices(spark):
    text = "Released under the MIT License. Nothing else. " * 20_000
    started = time.monotonic()
    assert licence_notices(spark.createDataFrame([(1, text, None)], SCHEMA)).count() == 20_000
    assert time.monotonic() - started < 60


def test_no_documents(spark):
    assert licence_notices(spark.createDataFrame([], SCHEMA)).count() == 0
