"""Remove long repeats of words that an earlier document has too.

A word goes when it lies in a window of ``WINDOW`` words that also starts in a document
with a smaller id. Equal windows are recognised by recompression. Words are symbols. A
run of the same word becomes one symbol first. Then, round by round, neighbours are
joined to a new symbol wherever the left one belongs to one half of all symbols and the
right one to the other half, which their names decide. A symbol's name is a digest of
what it stands for, so that all tasks give it the same name without asking each other.

Equal windows get the same symbols inside, whatever surrounds them. Only symbols at the
edges may join one outside, so they are taken off before each round. The high-level
symbols that are left after ``CORE_ROUNDS`` rounds are the window's core. They stand for some
eight words, and neighbouring windows often share them. All that was taken off, and
in the end the core too, names the window.

Documents lie in buckets of bounded size, and names in ranges. Spark exchanges names
twice:

* Each bucket sends its cores once, and learns which ones another bucket has too. All
  other windows occur in no other bucket.
* Of windows with a shared core, each bucket sends the full name with the smallest
  document that has it, and learns which ones occur in a smaller document elsewhere.

A bucket sends a name once, however many copies it holds, so that no range gets more of
one passage than there are buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from dockwatch.llm.common import table
from dockwatch.llm.repeats import as_table, in_buckets, in_order, numbers, range_of, split_by

WINDOW = 13
BUCKET_BYTES = 4 << 20
BLOCK = 1 << 16  # words named at a time
CORE_ROUNDS = 3
FACTORS = np.array([[0x9E3779B97F4A7C15], [0xC2B2AE3D27D4EB4F]], np.uint64)  # one for each half of a name


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Names of what two symbols make up together; the arrays have a row for each half of a name, or only the first."""
    factors = FACTORS[: len(left)]
    name = left * factors
    name ^= right
    name ^= name >> np.uint64(32)
    name *= factors
    name ^= name >> np.uint64(29)
    return name


class Symbols:
    """The symbols of some texts, round by round."""

    def __init__(self, names: np.ndarray, text: np.ndarray):
        """``names`` has the names of the words in two rows, ``text`` the number of each word's text."""
        self.words, self.text = names, text
        new = np.ones(len(text), bool)
        new[1:] = (names[0, 1:] != names[0, :-1]) | (names[1, 1:] != names[1, :-1]) | (text[1:] != text[:-1])
        self.run, self.begin = np.cumsum(new, dtype=np.int32) - np.int32(1), np.flatnonzero(new)
        self.length = np.diff(np.append(self.begin, len(text)))
        symbols, long = names[:, self.begin], np.flatnonzero(self.length > 1)
        symbols[:, long] = joined(symbols[:, long], self.length[long].astype(np.uint64))
        self.rounds = [self.halved(symbols, text[self.begin], 0)]

    def halved(self, symbols: np.ndarray, text: np.ndarray, level: int) -> tuple[np.ndarray, ...]:
        """Symbols with what the next round needs: their texts, their half, which ones join the one before, and where they go."""
        second = (symbols[0] >> np.uint64(level % 64)) & np.uint64(1) == 1
        joins = np.zeros(len(second), bool)
        joins[1:] = ~second[:-1] & second[1:] & (text[1:] == text[:-1])
        return symbols, text, second, joins, np.cumsum(~joins, dtype=np.int32) - np.int32(1)

    def at(self, level: int) -> tuple[np.ndarray, ...]:
        while level >= len(self.rounds):
            symbols, text, _, joins, _ = self.rounds[-1]
            stay, second = np.flatnonzero(~joins), np.flatnonzero(joins)
            grown = symbols[:, stay]
            grown[:, second - np.arange(1, len(second) + 1)] = joined(symbols[:, second - 1], symbols[:, second])
            self.rounds.append(self.halved(grown, text[stay], len(self.rounds)))
        return self.rounds[level]

    def windows(self) -> np.ndarray:
        """First words of all windows that lie in one text."""
        return np.flatnonzero(self.text[: max(len(self.text) - WINDOW + 1, 0)] == self.text[WINDOW - 1 :]).astype(np.int32)

    def inner(self, start: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """What is left of windows in each round: (symbols, window, first, last, is the first taken off, is the last).

        Windows of which nothing is left don't come again.
        """
        going, left, right = np.arange(len(start), dtype=np.int32), self.run[start] + np.int32(1), self.run[start + (WINDOW - 1)] - np.int32(1)
        level = 0
        while True:
            inside = left <= right
            if not inside.all():
                going, left, right = going[inside], left[inside], right[inside]
            if not len(going):
                return
            symbols, _, second, _, place = self.at(level)
            off_left = second[left]
            off_right = ~second[right] & (left + off_left <= right)
            yield symbols, going, left, right, off_left, off_right
            left, right = left + off_left, right - off_right
            # a window with nothing left keeps its first place behind its last
            left, right = place[np.minimum(left, len(place) - 1)] + np.int32(2) * (left > right), place[right]
            level += 1

    def cores(self, start: np.ndarray) -> np.ndarray:
        """Half a name of what is left of each window after ``CORE_ROUNDS`` rounds, or else of the last symbol that was left before."""
        core = self.words[:1, start]
        for level, (symbols, going, left, right, off_left, off_right) in enumerate(self.inner(start)):
            if level < CORE_ROUNDS:
                core[0, going] = symbols[0, left]
                continue
            known = core[:, going] if level > CORE_ROUNDS else np.zeros((1, len(going)), np.uint64)
            core[:, going] = joined(joined(known, symbols[:1, left] * off_left), symbols[:1, right] * off_right)
        return core[0]

    def names(self, start: np.ndarray) -> np.ndarray:
        """The names of windows, in two rows."""
        # the runs at both edges may go on outside: they count as far as the window has them
        last = start + (WINDOW - 1)
        left, right = self.run[start], self.run[last]
        leading = np.minimum(self.begin[left] + self.length[left] - start, WINDOW).astype(np.uint64)
        trailing = np.where(left < right, last + 1 - self.begin[right], 0).astype(np.uint64)
        name = joined(joined(self.words[:, start], leading), joined(self.words[:, last], trailing))
        for symbols, going, left, right, off_left, off_right in self.inner(start):
            taken = joined(name[:, going], symbols[:, left] * off_left)
            name[:, going] = joined(taken, symbols[:, right] * off_right)
        return name


def symbols_of(texts: list[bytes]) -> Iterator[tuple[Symbols, np.ndarray, np.ndarray]]:
    """(symbols, windows, where they are) of a block at a time: a window's text is in the upper half of a number, its first word in the lower."""
    split = [text.split() for text in texts]
    names = np.frombuffer(b"".join(map(xxh3_128_digest, chain.from_iterable(split))), np.uint64).reshape(-1, 2)
    sizes = np.array([len(words) for words in split], np.int64)
    del split
    text = np.repeat(np.arange(len(sizes)), sizes)
    first = np.cumsum(sizes) - sizes
    for at in range(0, len(text), BLOCK):
        # names don't depend on what surrounds a window, so a text may be cut anywhere
        part = slice(at, at + BLOCK + WINDOW - 1)
        symbols = Symbols(np.ascontiguousarray(names[part].T), text[part])
        start = symbols.windows()
        own = text[part][start]
        yield symbols, start, own << 32 | start + at - first[own]


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are among sorted known ones."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


CORES = "range long, bucket long, cores binary, twice binary"
NAMES = "range long, bucket long, names binary, places binary, sizes binary, windows binary"
REPEATED = "bucket long, windows binary, same_as binary"


def packed(parts: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *parts])


def by_name(names: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each name the first position with the smallest place, and whether its own place is larger.

    ``names`` has three 32-bit parts in each row: enough to tell all windows of a corpus apart.
    """
    if not len(names):
        return np.zeros(0, np.int64), np.zeros(0, bool)
    half, rest = names[:, 0].astype(np.uint64) << np.uint64(32) | names[:, 1], names[:, 2]
    order = np.argsort(half)
    same = half[order[1:]] == half[order[:-1]]
    if (rest[order[1:]] != rest[order[:-1]])[same].any():
        order = np.lexsort((rest, half))
        same = (half[order[1:]] == half[order[:-1]]) & (rest[order[1:]] == rest[order[:-1]])
    starts = np.flatnonzero(np.append(True, ~same))
    sizes = np.diff(np.append(starts, len(order)))
    later = place[order] > np.repeat(np.minimum.reduceat(place[order], starts), sizes)
    first = np.minimum.reduceat(np.where(later, len(order), order), starts)
    out = np.empty(len(order), np.int64), np.empty(len(order), bool)
    out[0][order], out[1][order] = np.repeat(first, sizes), later
    return out


def without_repeated_windows(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``docs`` without words of repeated windows: (record, kept, n_words, n_removed) for every row.

    Words are what ASCII white space separates. ``record`` holds the row as it was,
    ``kept`` the words that stay with one space between them. A null text counts as
    empty. Rows without an id count as later than all others, in the order of a hash of
    their text. Rows with one id, and equal texts without one, don't remove each other's words.
    """
    rows, ranges = in_buckets(docs, bucket_bytes)
    by_bucket = rows.groupBy("bucket")

    def keys(core: np.ndarray) -> np.ndarray:
        """The range of each core in the upper half, and 32 bits of its name: different cores of a range rarely share them."""
        return range_of(core, ranges).astype(np.uint64) << np.uint64(32) | core & np.uint64(0xFFFFFFFF)

    def send_cores(key: tuple, documents: pa.Table) -> pa.Table:
        found = np.sort(packed([keys(symbols.cores(start)) for symbols, start, _ in symbols_of(in_order(documents)[0])], np.uint64))
        first = np.flatnonzero(np.diff(found, prepend=~found[:1]) != 0)
        found, twice = found[first], np.diff(np.append(first, len(found))) > 1
        return as_table([(r, key[0].as_py(), found[at].astype(np.uint32).tobytes(), twice[at].tobytes()) for r, at in split_by(found >> np.uint64(32))], CORES)

    def find_shared(key: tuple, sent: pa.Table) -> pa.Table:
        """Cores that other buckets have too, and those that only their bucket has, but twice."""
        parts = numbers(sent.column("cores"), np.uint32)
        found = np.sort(np.concatenate(parts))
        shared = found[1:][found[1:] == found[:-1]]
        out = []
        for bucket, part, twice in zip(sent.column("bucket").to_pylist(), parts, numbers(sent.column("twice"), bool)):
            elsewhere = among(part, shared)
            out.append((key[0].as_py(), bucket, part[elsewhere].tobytes(), part[twice & ~elsewhere].tobytes()))
        return as_table(out, CORES)

    def send_names(key: tuple, documents: pa.Table, sent: pa.Table) -> pa.Table:
        """The smallest document of each name goes to a range; what the bucket knows itself goes to range -1 - bucket."""
        texts, places, _ = in_order(documents)
        from_range = [np.uint64(r << 32) for r in sent.column("range").to_pylist()]
        shared, own = (
            np.sort(packed([r | part for r, part in zip(from_range, numbers(sent.column(name), np.uint32))], np.uint64)) for name in ("cores", "twice")
        )
        found = []
        for symbols, start, where in symbols_of(texts):
            core = keys(symbols.cores(start))
            elsewhere = among(core, shared)
            chosen = np.flatnonzero(elsewhere | among(core, own))
            name = symbols.names(start[chosen]).T.copy().view(np.uint32)[:, :3]
            found.append((where[chosen], name, elsewhere[chosen]))
        if not found:
            return as_table([], NAMES)
        window, name, elsewhere = map(np.concatenate, zip(*found))
        del texts, found
        first, later = by_name(name, places[window >> 32])
        again = np.flatnonzero((first != np.arange(len(first))) & ~later & elsewhere)
        settled = np.concatenate((window[later], window[again]))
        out = [(-1 - key[0].as_py(), key[0].as_py(), window[first[again]].tobytes(), b"", b"", settled.tobytes())]
        chosen = np.flatnonzero((first == np.arange(len(first))) & elsewhere)
        for r, at in split_by(range_of(name[chosen, 0].astype(np.uint64), ranges)):
            at = chosen[at]
            # windows are in the order of their documents, so each document is named once
            text, size = np.unique(window[at] >> 32, return_counts=True)
            sizes = np.stack((text, size), axis=1).astype(np.uint32)
            out.append((r, key[0].as_py(), name[at].tobytes(), places[text].tobytes(), sizes.tobytes(), window[at].astype(np.uint32).tobytes()))
        return as_table(out, NAMES)

    def find_repeated(key: tuple, sent: pa.Table) -> pa.Table:
        buckets = sent.column("bucket").to_pylist()
        if key[0].as_py() < 0:
            return as_table(list(zip(buckets, sent.column("windows").to_pylist(), sent.column("names").to_pylist())), REPEATED)
        name = np.concatenate(numbers(sent.column("names"), np.uint32)).reshape(-1, 3)
        texts = [sizes.reshape(-1, 2).astype(np.int64) for sizes in numbers(sent.column("sizes"), np.uint32)]
        place = np.concatenate([np.repeat(p, size[:, 1]) for p, size in zip(numbers(sent.column("places"), np.int64), texts)])
        windows = [np.repeat(size[:, 0], size[:, 1]) << 32 | start for size, start in zip(texts, numbers(sent.column("windows"), np.uint32))]
        _, repeated = by_name(name, place)
        ends = np.cumsum([len(w) for w in windows])
        found = [(b, w[r]) for b, w, r in zip(buckets, windows, np.split(repeated, ends[:-1]))]
        return as_table([(b, w.tobytes(), b"") for b, w in found if len(w)], REPEATED)

    def cut(key: tuple, documents: pa.Table, found: pa.Table) -> pa.Table:
        texts, _, order = in_order(documents)
        repeated, same_as = [], []
        for windows, first in zip(numbers(found.column("windows"), np.int64), numbers(found.column("same_as"), np.int64)):
            alone = len(windows) - len(first)
            repeated.append(windows[:alone])
            same_as.append((windows[alone:], first))
        gone = packed(repeated, np.int64)
        known = np.sort(gone)
        gone = np.concatenate([gone, *(windows[among(first, known)] for windows, first in same_as)])
        starts = dict(split_by(gone >> 32))
        out = []
        for nth, text in enumerate(texts):
            words = text.split()
            count = len(words)
            if nth in starts:
                begin = gone[starts[nth]] & 0xFFFFFFFF
                edges = np.bincount(begin, minlength=count + 1) - np.bincount(begin + WINDOW, minlength=count + 1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
            out.append((b" ".join(words), count, count - len(words)))
        return as_table(out, "kept binary, n_words long, n_removed long").add_column(
            0, "record", documents.column("record").take(pa.array(order))
        )

    shared = by_bucket.applyInArrow(send_cores, CORES).groupBy("range").applyInArrow(find_shared, CORES)
    named = by_bucket.cogroup(shared.groupBy("bucket")).applyInArrow(send_names, NAMES)
    repeated = named.groupBy("range").applyInArrow(find_repeated, REPEATED)
    record = rows.schema["record"].dataType.simpleString()
    found = rows.groupBy("bucket").cogroup(repeated.groupBy("bucket")).applyInArrow(
        cut, f"record {record}, kept binary, n_words long, n_removed long"
    )
    return found.withColumn("kept", F.col("kept").cast("string"))


def without_repeated_windows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document has and loses, and a digest of those that stay."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return without_repeated_windows(docs).select(
        "record.doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    )
