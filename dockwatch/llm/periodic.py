"""Find stretches of a text that repeat themselves, and collapse them.

A run is a stretch of words that repeats with its smallest period ``q`` at least
``REPEATS`` times, and that no neighbouring word extends. Runs are found on a
harmonic grid: a run of period ``q`` is so long that the grid with step
``(REPEATS - 1) * q`` has a place in it. For all periods together there are about
n log n / 3 places. From each one whose word recurs ``q`` words later, the match is
extended to both sides.

How far it goes is answered in constant time. Only suffixes at the places of a
difference cover are sorted. Any two places reach such places together after fewer
than ``CYCLE`` words; these are compared one by one, and the rest is the smallest shared
length between the two suffixes in sorted order, read from a sparse table.

The texts of a batch lie in one array, each followed by a mark of its own, so that no
match leaves its text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPEATS = 4
LEAST_WORDS = 6
CYCLE = 13
COVER = np.array([0, 1, 3, 9])  # each number modulo CYCLE is a difference of two of these
BLOCK_BYTES = 1 << 20  # texts searched together; a longer one is searched alone
PLACES = 1 << 20  # places of the grid looked at together


class SharedLengths:
    """How many words two places of an array have in common from there on."""

    def __init__(self, words: np.ndarray):
        """``words`` are numbers from 0 on; negative ones are marks, each different from all others."""
        count = len(words)
        self.words = np.concatenate((words, -count - 1 - np.arange(3 * CYCLE)))
        self.nth = np.full(CYCLE, -1)
        self.nth[COVER] = np.arange(len(COVER))
        places = np.arange(CYCLE)
        together = np.isin((places[:, None, None] + places) % CYCLE, COVER)  # (residue, shift)
        self.shift = (together[:, None, 0] & together[None, :, 0]).argmax(axis=2)
        samples = (np.arange(0, count + CYCLE, CYCLE)[:, None] + COVER).ravel()
        order, ranks = self.sorted_samples(samples)
        self.slot = np.empty(len(samples), np.int64)
        self.slot[order] = np.arange(len(samples))
        self.table = [self.neighbours(samples, order, ranks)]
        width = 1
        while 2 * width <= len(samples):
            last = self.table[-1]
            self.table.append(np.minimum(last[:-width], last[width:]))
            width *= 2

    def sorted_samples(self, samples: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The samples in the order of their suffixes, and their ranks by the first CYCLE, 2 * CYCLE, ... words."""
        letters = self.words - self.words.min()
        bits = max(int(letters.max()).bit_length(), 1)
        packed, per_key = [], 63 // bits
        for at in range(0, CYCLE, per_key):
            key = np.zeros(len(samples), np.int64)
            for k in range(at, min(at + per_key, CYCLE)):
                key = key << bits | letters[samples + k]
            packed.append(key)
        order = np.lexsort(packed[::-1])
        starts = np.ones(len(order), bool)
        starts[1:] = np.any([key[order[1:]] != key[order[:-1]] for key in packed], axis=0)
        rank = np.empty(len(samples), np.int64)
        rank[order] = np.maximum.accumulate(np.where(starts, np.arange(len(order)), 0))
        ranks, step = [rank], len(COVER)
        while True:
            head = rank[order]
            tied = np.zeros(len(order), bool)
            tied[1:] = head[1:] == head[:-1]
            tied[:-1] |= tied[1:]
            slots = np.flatnonzero(tied)
            if not len(slots):
                return order, ranks
            # tied suffixes go on with the suffix that begins where their known words end
            own = order[slots]
            following = np.where(own + step < len(samples), rank[np.minimum(own + step, len(samples) - 1)], -1)
            by = np.lexsort((following, rank[own]))
            own, following = own[by], following[by]
            starts = np.ones(len(own), bool)
            starts[1:] = (rank[own[1:]] != rank[own[:-1]]) | (following[1:] != following[:-1])
            order[slots] = own
            rank = rank.copy()
            rank[own] = slots[np.maximum.accumulate(np.where(starts, np.arange(len(own)), 0))]
            ranks.append(rank)
            step *= 2

    def neighbours(self, samples: np.ndarray, order: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
        """How many words each sample shares with the one before it in the sorted order."""
        a, b = order[:-1].copy(), order[1:].copy()
        shared = np.zeros(len(a), np.int64)
        for level in range(len(ranks) - 1, -1, -1):
            inside = np.flatnonzero(np.maximum(a, b) < len(samples))
            same = inside[ranks[level][a[inside]] == ranks[level][b[inside]]]
            a[same] += len(COVER) << level
            b[same] += len(COVER) << level
            shared[same] += CYCLE << level
        first, second = samples[order[:-1]] + shared, samples[order[1:]] + shared
        return np.concatenate(([0], shared + self.compared(first, second, np.full(len(a), CYCLE))))

    def compared(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many of the next words are equal, up to ``most``, which is CYCLE at most."""
        equal, going = np.zeros(len(a), np.int64), np.arange(len(a))
        for k in range(CYCLE):
            going = going[most[going] > k]
            going = going[self.words[a[going] + k] == self.words[b[going] + k]]
            equal[going] += 1
        return equal

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The shared lengths of places ``a`` and ``b``, which differ."""
        shift = self.shift[a % CYCLE, b % CYCLE]
        shared = self.compared(a, b, shift)
        on = np.flatnonzero(shared == shift)
        x, y = (self.slot[p // CYCLE * len(COVER) + self.nth[p % CYCLE]] for p in (a[on] + shift[on], b[on] + shift[on]))
        low, high = np.minimum(x, y) + 1, np.maximum(x, y)
        level = np.frexp((high - low + 1).astype(float))[1] - 1
        for k in np.unique(level).tolist():
            at = level == k
            shared[on[at]] += np.minimum(self.table[k][low[at]], self.table[k][high[at] - (1 << k) + 1])
        return shared


def grid(starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, period) of all places at which a run may lie, for texts that start at ``starts`` and have ``sizes`` words."""
    periods = np.where(sizes >= LEAST_WORDS, sizes // REPEATS, 0)
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    step = (REPEATS - 1) * period
    count = (sizes[text] - period - 1) // step + 1
    ends = np.cumsum(count)
    at = 0
    while at < len(text):
        end = max(int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PLACES, side="right")), at + 1)
        own = np.repeat(np.arange(at, end), count[at:end])
        nth = np.arange(len(own)) - np.repeat(ends[at:end] - count[at:end] - (ends[at - 1] if at else 0), count[at:end])
        yield starts[text[own]] + nth * step[own], period[own]
        at = end


def find_runs(texts: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """All runs of numbered words as arrays (text, start, length, period), by text, start and period."""
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1
    marks = [np.array([-1 - nth]) for nth in range(len(texts))]
    words = np.concatenate([part for pair in zip(texts, marks) for part in pair] or [np.zeros(0, np.int64)])
    found = [(p[same], q[same]) for p, q in grid(starts, sizes) for same in [words[p] == words[p + q]]]
    place, period = map(np.concatenate, zip(*found)) if found else (np.zeros(0, np.int64),) * 2
    if not len(place):
        return (np.zeros(0, np.int64),) * 4
    end = place + period + SharedLengths(words)(place, place + period)
    # the words before a place are those after it in the reversed array
    turned = len(words) - place
    before = np.zeros(len(place), np.int64)
    inner = np.flatnonzero(place > 0)
    before[inner] = SharedLengths(words[::-1])(turned[inner], turned[inner] - period[inner])
    start = place - before
    long = end - start >= np.maximum(LEAST_WORDS, REPEATS * period)
    start, end, period = start[long], end[long], period[long]
    # a stretch is found at several places, and also with multiples of its smallest period
    by = np.lexsort((period, end, start))
    start, end, period = start[by], end[by], period[by]
    first = np.ones(len(start), bool)
    first[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, length, period = start[first], (end - start)[first], period[first]
    by = np.lexsort((period, start))
    start, length, period = start[by], length[by], period[by]
    text = np.searchsorted(starts, start, side="right") - 1
    return text, start - starts[text], length, period


def collapse(texts: list[bytes]) -> tuple[list[int], tuple[np.ndarray, ...], list[bytes]]:
    """(number of words, runs as ``find_runs`` has them, kept words) of each text."""
    split = [text.split() for text in texts]
    number = {word: i for i, word in enumerate({word for words in split for word in words})}
    runs = find_runs([np.fromiter(map(number.__getitem__, words), np.int64, len(words)) for words in split])
    dropped: dict[int, list[tuple[int, int]]] = {}
    for text, start, length, period in zip(*(x.tolist() for x in runs)):
        dropped.setdefault(text, []).append((start + period, start + length))
    kept = []
    for nth, words in enumerate(split):
        if nth in dropped:
            stay = np.zeros(len(words) + 1, np.int64)
            begin, end = np.array(dropped[nth]).T
            np.add.at(stay, begin, 1)
            np.add.at(stay, end, -1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(stay[:-1]) == 0).tolist()]
        kept.append(b" ".join(words))
    return [len(words) for words in split], runs, kept


def collapsed_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) of every row.

    Words are what ASCII white space separates, and are numbered from 0. ``runs`` has
    (start, length, period) of each run, by start and period. ``collapsed`` has the
    words that stay, with one space between them: of each run its first period. A null
    text counts as empty. Repeated rows stay repeated.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            at = 0
            while at < len(batch):
                end = max(int(np.searchsorted(ends, (ends[at - 1] if at else 0) + BLOCK_BYTES, side="right")), at + 1)
                part = batch.slice(at, end - at)
                sizes, (text, *run), kept = collapse([t or b"" for t in part.column(1).to_pylist()])
                offsets = pa.array(np.searchsorted(text, np.arange(len(part) + 1)), pa.int32())
                runs = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in run], ["start", "length", "period"]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int64()), runs, pa.array(kept, pa.binary())], ["doc_id", "n_words", "runs", "collapsed"]
                )
                at = end

    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(
        rows, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed binary"
    )
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))
