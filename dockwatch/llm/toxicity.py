"""Score documents for toxicity, and find the sentences that make them toxic.

Only whole documents are labelled. A document counts as toxic when any of its
sentences is: the chance is one minus the product of the chances that each
sentence is not (noisy-or). Fitting that to the labels gives a model of
sentences, which then points at the offending ones.
"""

from __future__ import annotations

import math
import re
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.llm.common import held_out, table

DOCS_PER_CLASS = 2_500  # labelled documents to learn from, at most
LONGEST = 20_000  # characters of a document to learn from; longer ones are left out of the sample
VOCABULARY = 4_000
CLEAR = 3.0  # log-likelihood by which a word must tell the labels apart
BASE = -12.0  # log-odds of a sentence without telling words: even thousands of them don't make a document toxic
STEPS, RATE, DECAY = 300, 0.3, 1e-4
TOXIC = 0.7
STEMS = range(4, 8)  # letters
CACHED_WORDS = 500_000  # words whose features a task remembers; it starts anew when there are more
SENTENCE = re.compile(r"[.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")


def sentences(text: str) -> list[str]:
    return SENTENCE.split(text)


def features(word: str) -> list[str]:
    """A word and its beginnings, which stand for the forms of a word that were never seen."""
    return [word, *(word[:n] + "-" for n in STEMS if len(word) > n)]


class ToxicityModel:
    """Log-odds that words add to a sentence, learned from (text, toxic) documents."""

    def __init__(self, labelled: list[tuple[str, int]]):
        label = np.array([toxic for _, toxic in labelled], bool)
        self.weights: dict[str, float] = {}
        self.known: dict[str, list[str]] = {}
        if not label.any():
            return
        seen = [Counter(), Counter()]
        for text, toxic in labelled:
            seen[toxic].update({f for w in set(WORD.findall(text.lower())) for f in features(w)})
        totals = max((~label).sum(), 1), label.sum()
        # words that are clearly more common among toxic documents, by the likelihood ratio of the two counts
        shares = totals[1] / sum(totals), totals[0] / sum(totals)
        lift = {w: n * np.log(n / (n + seen[0][w]) / shares[0]) + seen[0][w] * np.log(max(seen[0][w], 1) / (n + seen[0][w]) / shares[1]) for w, n in seen[1].items() if n * totals[0] > 2 * seen[0][w] * totals[1]}
        words = sorted((w for w in lift if lift[w] > CLEAR), key=lambda w: (-lift[w], w))[:VOCABULARY]
        number = {w: i for i, w in enumerate(words)}
        # one entry for each telling word of a sentence; the other words are never kept
        sentence, word, doc = array("i"), array("i"), array("i")
        for nth, (text, _) in enumerate(labelled):
            for worded in sentences(text.lower()):
                telling = sorted({number[f] for w in set(WORD.findall(worded)) for f in features(w) if f in number})
                if telling:
                    sentence.extend([len(doc)] * len(telling))
                    word.extend(telling)
                    doc.append(nth)
        if not doc:
            return
        weights = self._fit(*(np.array(x) for x in (sentence, word, doc)), label, len(words))
        self.weights = {w: float(x) for w, x in zip(words, weights) if x > 0.05}

    @staticmethod
    def _fit(sentence: np.ndarray, word: np.ndarray, doc: np.ndarray, label: np.ndarray, words: int) -> np.ndarray:
        """Word weights that make the noisy-or of each document's sentences likely, by gradient ascent."""
        weights, mean, square = np.full(words, 1.0), np.zeros(words), np.zeros(words)
        balance = np.where(label, 0.5 / max(label.sum(), 1), 0.5 / max((~label).sum(), 1)) * len(label)
        for step in range(1, STEPS + 1):
            odds = BASE + np.bincount(sentence, weights[word], len(doc))
            chance = 1 / (1 + np.exp(-odds))
            # log of the chance that no sentence is toxic
            clean = -np.bincount(doc, np.logaddexp(0, odds), len(label)) - 1e-9
            toxic = -np.expm1(clean)
            slope = np.where(label, (1 - toxic) / toxic, -1.0) * balance
            gradient = np.bincount(word, (slope[doc] * chance)[sentence], words) / len(label) - DECAY * weights
            mean = 0.9 * mean + 0.1 * gradient
            square = 0.99 * square + 0.01 * gradient**2
            weights = np.maximum(weights + RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8), 0)
        return weights

    def judge(self, text: str | None) -> tuple[float, list[str]]:
        """(chance that the text is toxic, its sentences that are rather toxic than not)."""
        clean, offending, telling = 1.0, [], {}
        weights, known = self.weights, self.known
        if len(known) > CACHED_WORDS:
            known.clear()
        text = text or ""
        for word in set(WORD.findall(text.lower())):
            if word not in known:
                known[word] = [f for f in features(word) if f in weights]
            if known[word]:
                telling[word] = known[word]
        for sentence in sentences(text) if telling else ():
            odds = sum(weights[f] for f in {f for w in WORD.findall(sentence.lower()) if w in telling for f in telling[w]})
            if odds:
                chance = 1 / (1 + math.exp(-BASE - odds))
                clean *= 1 - chance
                if chance > 0.5:
                    offending.append(sentence.strip())
        return 1 - clean, offending


def labelled_sample(docs: DataFrame, labels: DataFrame) -> list[tuple[str, int]]:
    """(text, toxic) of up to ``DOCS_PER_CLASS`` documents of each label, chosen by a hash of their id."""
    usable = docs.where(F.length("text") <= LONGEST).select("doc_id", "text")
    marked = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    found = []
    for toxic in (0, 1):
        chosen = marked.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(DOCS_PER_CLASS)
        found += [(r[0], toxic) for r in usable.join(F.broadcast(chosen), "doc_id").select("text").limit(2 * DOCS_PER_CLASS).collect()]
    return sorted(found)


def toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, offending) of every row, from the whole text.

    ``score`` goes from 0 to 1; ``offending`` lists the sentences that are rather
    toxic than not. A null or empty text scores 0. Repeated rows stay repeated.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, offending = zip(*(model.judge(t.as_py()) for t in batch.column(1))) if len(batch) else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array(offending, pa.list_(pa.string()))], ["doc_id", "score", "offending"]
            )

    needed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return needed.mapInArrow(rows, "doc_id long, score double, offending array<string>")


def learned(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """The model of the labelled documents that are not held out."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    return ToxicityModel(labelled_sample(docs, labels.where(~held_out(F.col("doc_id")))))


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents."""
    found = toxicity(table(spark, tables_dir, "documents"), learned(spark, tables_dir))
    return found.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "offending"
    )
