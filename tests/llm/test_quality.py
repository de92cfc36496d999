"""Quality measures against a plain count, and the cascade's verdicts."""

from __future__ import annotations

import random
import re
from collections import Counter

from dockwatch.llm.quality import judge_quality, measured

SCHEMA = "doc_id long, text string, words string"


def plain_measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    count = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text),
        len(lines) - len(set(lines)),
        len(inside),
    )


def test_measures_match_a_plain_count(spark):
    draw = random.Random(5)
    texts = [None, "", " \t\n ", "a", "a b c d e", "a b c d e a b c d e", "x x x x x x", "\x0ba\x0c\x0db c   d", "é ü\né ü\n\n\né ü"]
    texts += ["".join(draw.choice(["a", "b", "é", " ", " ", "\n", "|", "#"]) for _ in range(n)) for n in (30, 200, 3000) for _ in range(15)]
    texts += [" ".join(draw.choice("abc") for _ in range(n)) for n in (9, 40, 5000)]
    # "words" is a column that the measures also use as a name
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    found = {r[0]: tuple(r)[1:] for r in measured(rows).drop("text").select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()}
    assert found == {i: plain_measures(t) for i, t in enumerate(texts)}


def test_verdicts(spark):
    draw = random.Random(6)
    prose = " ".join("".join(draw.choice("abcdefgh") for _ in range(5)) for _ in range(60))
    rows = [(1, prose, ""), (1, prose, ""), (2, prose.upper(), ""), (3, "too short", ""), (4, "over and over again it " * 9, ""), (5, prose.replace(" ", " || "), ""), (None, None, "")]
    # the symbols are few enough against letters that only one rule rejects the text
    found = [(r.doc_id, r.base_failed, r.kept, r.failed_rule) for r in judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(found, key=str) == sorted(
        [(1, False, True, None), (1, False, True, None), (2, False, False, "capitals"), (3, True, False, None), (4, True, False, None), (5, False, False, "symbols"), (None, True, False, None)],
        key=str,
    )


def test_no_documents(spark):
    assert judge_quality(spark.createDataFrame([], SCHEMA)).count() == 0
