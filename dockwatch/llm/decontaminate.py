"""Find benchmark questions in documents, also when their numbers, names or units were changed.

Texts become templates: numbers, units and names are replaced by typed
placeholders, all other words are lower-cased without punctuation. Windows of
eight template words, or of all words of a shorter question, are hashed and looked
up among those of the benchmark. A capitalised word at the start of a sentence may
be a name or not, and a sentence may start without a mark before it. So each text
has two templates, one with all capitalised words as names, and either may match.
Where they match, the words behind the placeholders must correspond one to one,
so that a changed question is found, and a chance run of placeholders is not.

Windows made mostly of placeholders say little: in a table of numbers each would match
every other. They are compared with the words themselves, and of equal ones in
a text or question only the first is looked up. Questions made mostly of numbers are thus found
by their exact text, and the others by their other windows.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.llm.common import table

WINDOW = 8  # words
MIN_WORDS = 13  # matching words that make a leak, or all words of a shorter question
MIN_LITERAL = 0.5  # share of matching words that are the same in both texts
BLOCK_BYTES = 4 << 20  # benchmark text looked up at a time
CACHED_WORDS = 500_000  # words a task remembers; it starts anew when there are more
UNITS = frozenset((
    "%", "$", "€", "£", "cent", "cents", "dollar", "dollars", "euro", "euros", "mm", "cm", "m", "km", "inch", "inches",
    "foot", "feet", "yard", "yards", "mile", "miles", "mg", "g", "kg", "gram", "grams", "ounce", "ounces", "pound", "pounds",
    "ml", "l", "litre", "litres", "liter", "liters", "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days",
    "week", "weeks", "month", "months", "year", "years", "metre", "metres", "meter", "meters",
))
NUMBER, UNIT, NAME, OTHER = 1, 2, 3, 4
EXACT = 32
DIGIT = re.compile(r"\d")
PUNCTUATION = ".,;:!?\"'()[]{}*#&|<>`“”„«»…"


class Words(dict):
    """Word -> its template code. The last two bits mark capitals and sentence ends, those from ``EXACT`` on the word itself.

    Codes 1 to 3 are placeholders. Words of the ``vocabulary`` have codes of their
    own, which are handed out to new words while it is ``open``; all others share one.
    """

    def __init__(self, vocabulary: dict[str, int], open: bool = False):
        super().__init__()
        self.vocabulary, self.open = vocabulary, open

    def code(self, lowered: str) -> int:
        if self.open:
            return self.vocabulary.setdefault(lowered, len(self.vocabulary) + OTHER + 1)
        return self.vocabulary.get(lowered, OTHER)

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        if word.isalpha() and word.islower():
            exact = self.code(word)
            value = (UNIT if word in UNITS else exact) << 2 | exact << EXACT
        else:
            bare = word.strip(PUNCTUATION)
            lowered = bare.lower()
            exact = self.code(lowered)
            if not bare.isalpha() and DIGIT.search(bare):
                code = NUMBER
            elif lowered in UNITS or word in UNITS:
                code = UNIT
            else:
                code = exact
            value = code << 2 | bare[:1].isupper() << 1 | (word.rstrip("\"')”»")[-1:] in (".", "!", "?", ":")) | exact << EXACT
        self[word] = value
        return value


def templates(text: str, words: Words) -> tuple[list[str], tuple[np.ndarray, np.ndarray], np.ndarray]:
    """(words, two templates, exact words) of a text: capitalised words are names unless they start a sentence, or always."""
    split = text.split()
    coded = np.array(list(map(words.__getitem__, split)), np.int64)
    code, exact = (coded & (1 << EXACT) - 1) >> 2, coded >> EXACT
    capital = (coded & 2 > 0) & (code > NAME)
    name = capital.copy()
    name[1:] &= coded[:-1] & 1 == 0
    name[:1] = False
    return split, (np.where(name, NAME, code), np.where(capital, NAME, code)), exact


def window_hashes(codes: np.ndarray, exact: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, hash) of the windows of ``width`` words: of their template codes, or of the words where most are placeholders."""
    count = len(codes) - width + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)

    def hashed(words: Iterable[np.ndarray], out: np.ndarray) -> np.ndarray:
        for word in words:
            out = (out ^ word.view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            out ^= out >> np.uint64(32)
        return out

    out, place = hashed((codes[i : i + count] for i in range(width)), np.zeros(count, np.uint64)), np.arange(count)
    slots = np.flatnonzero(codes <= NAME)
    if 2 * len(slots) <= width:
        return place, out
    # a window has more than half slots where the slot half a width further on still lies in it
    near = slots[width // 2 :] - slots[: len(slots) - width // 2]
    crowded = np.flatnonzero(near < width)
    if not len(crowded):
        return place, out
    edges = np.zeros(len(codes) + 1, np.int64)
    np.add.at(edges, np.maximum(slots[crowded + width // 2] - width + 1, 0), 1)
    np.add.at(edges, slots[crowded] + 1, -1)
    few = np.cumsum(edges)[:count] > 0
    own = np.flatnonzero(few)
    # words that no question has can't match
    own = own[(exact[own] != OTHER) & (exact[own + width - 1] != OTHER)]
    if not len(own):
        return place[~few], out[~few]
    by_words, first = np.unique(hashed((exact[own + i] for i in range(width)), np.ones(len(own), np.uint64)), return_index=True)
    return np.concatenate((place[~few], own[first])), np.concatenate((out[~few], by_words))


class Windows:
    """An index of the windows of one width in templates, given as (item, codes, exact words)."""

    def __init__(self, width: int, coded: list[tuple[int, np.ndarray, np.ndarray]]):
        self.width = width
        self.codes = {item: codes for item, codes, _ in coded}
        places, hashes = zip(*(window_hashes(codes, exact, width) for _, codes, exact in coded))
        every = np.concatenate(hashes)
        order = np.argsort(every, kind="stable")
        self.hashes = every[order]
        self.item = np.repeat([item for item, _, _ in coded], [len(h) for h in hashes])[order]
        self.at = np.concatenate(places)[order]
        self.present = np.zeros(1 << 20, bool)
        self.present[(self.hashes & np.uint64((1 << 20) - 1)).astype(np.int64)] = True

    def aligned(self, codes: np.ndarray, exact: np.ndarray) -> Iterator[tuple[int, int, list[int]]]:
        """(item, shift, places): places in the item whose windows match the given codes, ``shift`` words further on."""
        place, hashes = window_hashes(codes, exact, self.width)
        maybe = np.flatnonzero(self.present[(hashes & np.uint64((1 << 20) - 1)).astype(np.int64)])
        low = np.searchsorted(self.hashes, hashes[maybe], side="left")
        high = np.searchsorted(self.hashes, hashes[maybe], side="right")
        size = high - low
        own = np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())
        for item, shift in set(zip(self.item[own].tolist(), (np.repeat(place[maybe], size) - self.at[own]).tolist())):
            question = self.codes[item]
            begin, end = max(0, -shift), min(len(question), len(codes) - shift)
            same = question[begin:end] == codes[begin + shift : end + shift]
            edges = np.flatnonzero(np.diff(same, prepend=False, append=False)) + begin
            yield item, shift, [i for a, b in edges.reshape(-1, 2).tolist() if b - a >= self.width for i in range(a, b)]


class Questions:
    """Benchmark questions as templates, with indexes of their windows."""

    def __init__(self, items: list[tuple[int, str]]):
        self.vocabulary: dict[str, int] = {}
        known = Words(self.vocabulary, open=True)
        self.ids = [item for item, _ in items]
        self.templates = [templates(text or "", known) for _, text in items]
        by_width = defaultdict(list)
        for item, (split, *_) in enumerate(self.templates):
            by_width[min(WINDOW, len(split))].append(item)
        self.windows = [
            (kind, Windows(width, [(item, self.templates[item][1][kind], self.templates[item][2]) for item in own]))
            for width, own in by_width.items() if width for kind in (0, 1)
        ]

    def leaks(self, text: str, words: Words) -> list[tuple[int, int, int, int, bool]]:
        """(item id, matching words, first word, last word + 1, changed) of every question found in a text."""
        split, coded, exact = templates(text, words)
        best: dict[int, tuple] = {}
        for kind, windows in self.windows:
            for item, shift, places in windows.aligned(coded[kind], exact):
                question, question_codes, _ = self.templates[item]
                kept, changed = self.consistent(question, question_codes[kind], split, shift, places)
                if len(kept) >= min(MIN_WORDS, len(question)) and len(kept) - changed >= MIN_LITERAL * len(kept):
                    found = (self.ids[item], len(kept), kept[0] + shift, kept[-1] + shift + 1, changed > 0)
                    best[item] = max(best.get(item, found), found, key=lambda f: (f[1], -f[2]))
        return [best[item] for item in sorted(best)]

    @staticmethod
    def consistent(question: list[str], codes: np.ndarray, text: list[str], shift: int, places: list[int]) -> tuple[list[int], int]:
        """Places whose slots correspond one to one, and how many of them have another value."""
        there: dict[str, str] = {}
        back: dict[str, str] = {}
        kept, changed = [], 0
        for i in places:
            if codes[i] <= NAME:
                own, other = question[i].strip(PUNCTUATION), text[i + shift].strip(PUNCTUATION)
                if there.setdefault(own, other) != other or back.setdefault(other, own) != own:
                    continue
                changed += own != other
            kept.append(i)
        return kept, changed


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, n_words, first_word, end_word, changed): each question found in each document.

    The benchmark is a given set of questions; it is looked up in blocks of
    bounded size against all documents. ``n_words`` of its words match from
    ``first_word`` on; ``changed`` tells that numbers, names or units differ.
    Null and empty texts have no leaks, and repeated rows give repeated leaks.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    numbered = benchmark.select("item_id", "text", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)).alias("block"))
    needed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = None
    for block in range(blocks):
        questions = Questions([tuple(r) for r in numbered.where(F.col("block") == block).distinct().select("item_id", "text").collect()])

        def rows(batches: Iterator[pa.RecordBatch], questions: Questions = questions) -> Iterator[pa.RecordBatch]:
            words = Words(questions.vocabulary)
            for batch in batches:
                out = [(d.as_py(), *leak) for d, t in zip(*batch.columns) for leak in questions.leaks(t.as_py() or "", words)]
                columns = zip(*out) if out else [[]] * 6
                kinds = [pa.int64()] * 5 + [pa.bool_()]
                names = ["doc_id", "item_id", "n_words", "first_word", "end_word", "changed"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        part = needed.mapInArrow(rows, "doc_id long, item_id long, n_words long, first_word long, end_word long, changed boolean")
        found = part if found is None else found.unionByName(part)
    return found


def leaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark questions found in all documents."""
    return leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
