"""Tell the language of a text by how well labelled text of each language describes it.

A text is cut into phrases: each is the longest string from its start on that
occurs in the language's labelled text. A suffix automaton of that text finds it
by following one transition per character. The better the language fits, the
longer the phrases, so the language that needs the fewest bits for them wins.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.llm.common import held_out, table

EXCERPTS = 64  # learned from per language, at most
EXCERPT_CHARS = 300
LETTERS = 60  # different characters kept, at most; others match nothing
LANE = 1024  # characters after which a phrase ends in any case, so that the parts of a text can be parsed side by side
BLOCK = 4 << 20  # characters parsed at a time
UNKNOWN = "und"


def excerpts(docs: DataFrame) -> dict[str, str]:
    """Labelled text of every language, a bounded sample of ``docs`` (text, lang).

    Texts fall into ``EXCERPTS`` groups by a hash, and the one with the smallest
    hash in each gives an excerpt from its middle.
    """
    digest = F.xxhash64("text")
    middle = F.substring(F.col("text"), F.greatest(F.lit(1), F.length("text") / 2 - EXCERPT_CHARS / 2).cast("int"), F.lit(EXCERPT_CHARS))
    candidates = docs.where("text is not null and lang is not null").select(
        "lang", F.pmod(digest, F.lit(EXCERPTS)).alias("group"), digest.alias("digest"), middle.alias("excerpt")
    )
    chosen = candidates.groupBy("lang", "group").agg(F.min(F.struct("digest", "excerpt")).alias("least"))
    found: dict[str, str] = {}
    for row in chosen.select("lang", "least.excerpt").orderBy("lang", "group").collect():
        found[row[0]] = found.get(row[0], "") + row[1] + "\n"
    return found


def plain(text: str) -> str:
    return text.lower()


def suffix_automaton(text: np.ndarray, letters: int) -> np.ndarray:
    """Transitions [state, letter] of the automaton of all strings in ``text``; 0 is the start and stands for none."""
    following: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in text.tolist():
        state = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in following[p]:
            following[p][c] = state
            p = link[p]
        if p >= 0:
            q = following[p][c]
            if length[p] + 1 == length[q]:
                link[state] = q
            else:
                clone = len(following)
                following.append(dict(following[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and following[p].get(c) == q:
                    following[p][c] = clone
                    p = link[p]
                link[q] = link[state] = clone
        last = state
    table_ = np.zeros((len(following), letters), np.int32)
    for state, row in enumerate(following):
        table_[state, list(row)] = list(row.values())
    return table_


class LanguageModel:
    """One suffix automaton per language, over a common alphabet."""

    def __init__(self, labelled: dict[str, str]):
        labelled = {lang: plain(text) for lang, text in sorted(labelled.items())}
        common = Counter(c for text in labelled.values() for c in text if c.isalpha()).most_common(LETTERS)
        # 0: letters that no language has; 1: everything but letters
        self.codes = np.zeros(0x110000, np.uint8)
        self.codes[[c for c in range(0x110000) if not chr(c).isalpha()]] = 1
        for i, (c, _) in enumerate(common):
            self.codes[ord(c)] = i + 2
        self.letters = len(common) + 2
        self.languages = list(labelled)
        self.automata = [suffix_automaton(self.coded(text), self.letters) for text in labelled.values()]
        self.bits = np.array([math.log2(len(text) + 2) for text in labelled.values()])
        for automaton in self.automata:
            automaton[:, 0] = 0

    def coded(self, text: str) -> np.ndarray:
        return self.codes[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]

    def phrases(self, texts: list[str]) -> np.ndarray:
        """[text, language] numbers of phrases."""
        sizes = [len(t) for t in texts]
        codes = np.concatenate((self.coded("".join(texts)), np.zeros(LANE, np.uint8)))
        starts = np.cumsum([0, *sizes[:-1]])
        lanes = [-(-n // LANE) for n in sizes]
        owner = np.repeat(np.arange(len(texts)), lanes)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum([0, *lanes[:-1]]), lanes)
        width = np.minimum(np.array(sizes)[owner] - nth * LANE, LANE)
        order = np.argsort(-width, kind="stable")
        owner, width, at = owner[order], width[order], (starts[owner] + nth * LANE)[order]
        running = np.searchsorted(-width, -np.arange(width[0] if len(width) else 0), side="left")
        out = np.zeros((len(texts), len(self.languages)), np.int64)
        columns = [codes[at[:n] + k].astype(np.int64) for k, n in enumerate(running.tolist())]
        for language, automaton in enumerate(self.automata):
            follow, first = automaton.ravel(), automaton[0]
            state, count = np.zeros(len(owner), np.int64), np.ones(len(owner), np.int64)
            for letter in columns:
                n = len(letter)
                moved = follow[state[:n] * self.letters + letter]
                over = np.flatnonzero(moved == 0)
                count[over] += 1
                moved[over] = first[letter[over]]
                state[:n] = moved
            out[:, language] = np.bincount(owner, count, len(texts))
        return out

    def best(self, texts: list[str]) -> list[tuple[str, float]]:
        """(language, score) of each text; the score is how few bits it needs, as a share of its and the runner-up's."""
        if not self.languages or not texts:
            return [(UNKNOWN, 0.0)] * len(texts)
        bits = self.phrases(texts) * self.bits
        ranked = np.argsort(bits, axis=1, kind="stable")
        least = np.take_along_axis(bits, ranked, axis=1)
        second = least[:, min(1, least.shape[1] - 1)]
        score = np.where(second > 0, second / np.maximum(second + least[:, 0], 1e-9), 0.5) if least.shape[1] > 1 else np.ones(len(texts))
        return [(self.languages[i], float(s)) for i, s in zip(ranked[:, 0].tolist(), score.tolist())]


def languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) of every row, from the whole text.

    A text that is null or has no letter is ``und`` with score 0. Of languages
    that need equally many bits the first in alphabetical order counts. Repeated
    rows stay repeated.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [plain(t) if letters else "" for t, letters in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            found, at = [], 0
            while at < len(texts):
                end, size = at, 0
                while end < len(texts) and (end == at or size + len(texts[end]) <= BLOCK):
                    size += len(texts[end])
                    end += 1
                found += [pair if text else (UNKNOWN, 0.0) for pair, text in zip(model.best(texts[at:end]), texts[at:end])]
                at = end
            names, scores = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    needed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", letters.alias("letters"))
    return needed.mapInArrow(rows, "doc_id long, lang_pred string, score double")


def languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of all documents, learned from the labelled ones that are not held out."""
    docs = table(spark, tables_dir, "documents")
    model = LanguageModel(excerpts(docs.where(~held_out(F.col("doc_id")))))
    found = languages(docs, model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
