"""Remove passages that already occur earlier in the corpus.

A byte goes when it lies in a string of ``LENGTH`` bytes that also starts at an
earlier place. Repeated strings are found in a sparse suffix array:

* Every window of ``LENGTH`` bytes names one anchor, the place in it where the
  hash of the next ``GRAM`` bytes is smallest. Equal windows have their anchors
  at the same distance from their start, and some forty neighbouring windows
  share one. Only suffixes at anchors are sorted.
* Documents lie in buckets of bounded size, and hashes in ranges. A first
  exchange finds the hashes that occur in two buckets or more. All other anchors
  occur once, so no window of theirs repeats.
* Each bucket sorts its remaining suffixes and settles copies of its own. It
  sends one sorted, front-coded run to each range: what a suffix shares with
  the one before is sent as a length.
* Each range merges its runs with a loser tree that keeps, for every competitor,
  the length of the prefix it shares with the last winner. Strings are compared
  from there on only, and the merge yields the shared lengths of all neighbours.
  With the texts left of the anchors sorted likewise, two windows are equal
  exactly when both their halves are in the same class, and all but the first
  of each class are removed.

Anchors in a common phrase or at the edge of a common passage share their hash,
but have other surroundings in every document, so that none settles another. Of
hashes with more than ``COMMON`` anchors, the windows are compared instead of the
suffixes: by a cryptographic digest of their bytes, which also deals them out. Each
bucket sends a digest once, so no range gets more of one phrase than of the rest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.llm.common import table

LENGTH = 100
GRAM = 24
REACH = LENGTH - GRAM  # furthest that an anchor can lie from the start of its window
BUCKET_BYTES = 4 << 20
COMMON = 4096  # anchors with the same hash that are sorted in one range
BLOCK_BYTES = 1 << 20  # texts whose hashes are computed at a time
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``GRAM`` bytes from each place on."""
    base = int(MULTIPLIER)
    one = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    one ^= one >> np.uint64(29)
    power, width, hashes = base, 1, one
    parts = {1: one}
    while width < 16:
        hashes = hashes[:-width] * np.uint64(power) + hashes[width:]
        power, width = power * power % (1 << 64), 2 * width
        parts[width] = hashes
    eight = parts[8]
    whole = parts[16][: len(data) - GRAM + 1] * np.uint64(pow(base, 8, 1 << 64)) + eight[16 : 16 + len(data) - GRAM + 1]
    whole ^= whole >> np.uint64(32)
    whole *= MULTIPLIER
    return whole ^ (whole >> np.uint64(31))


def anchors(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Anchors of all windows: arrays (text, place, first window, last window, hash); places count within their text."""
    found = [[np.zeros(0, np.int64)] * 4 + [np.zeros(0, np.uint64)]]
    at = 0
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and (end == at or size + len(texts[end]) <= BLOCK_BYTES):
            size += len(texts[end])
            end += 1
        starts = np.cumsum([0, *map(len, texts[at:end])])
        if size >= LENGTH:
            hashes = gram_hashes(np.frombuffer(b"".join(texts[at:end]), np.uint8))
            low = np.uint64((1 << size.bit_length()) - 1)
            # the place in the lower bits makes the leftmost of equal hashes the smallest
            least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
            width = 1
            while 2 * width <= REACH + 1:
                least = np.minimum(least[:-width], least[width:])
                width *= 2
            rest = REACH + 1 - width
            least = np.minimum(least[: len(least) - rest], least[rest:])
            inside = np.zeros(len(least) + 1, np.int8)
            long = np.flatnonzero(np.diff(starts) >= LENGTH)
            np.add.at(inside, starts[long], 1)
            np.add.at(inside, starts[long + 1] - LENGTH + 1, -1)
            window = np.flatnonzero(np.cumsum(inside[:-1], dtype=np.int8))
            place = (least[window] & low).astype(np.int64)
            first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
            last = np.concatenate((first[1:], [len(place)])) - 1
            anchor = place[first]
            text = np.searchsorted(starts, anchor, side="right") - 1
            own = starts[text]
            found.append([text + at, anchor - own, window[first] - own, window[last] - own, hashes[anchor]])
        at = end
    return tuple(np.concatenate(x) for x in zip(*found))


def shared_length(a: bytes, b: bytes) -> int:
    """How many bytes two strings have in common from their start."""
    size = min(len(a), len(b))
    differ = int.from_bytes(a[:size], "big") ^ int.from_bytes(b[:size], "big")
    return size - (differ.bit_length() + 7) // 8


def front_coded(suffixes: list[bytes]) -> tuple[bytes, bytes, bytes]:
    """Sorted strings as (lengths shared with the one before, lengths of the rests, rests)."""
    shared, rests, before = bytearray(), [], b""
    for suffix in suffixes:
        common = shared_length(before, suffix)
        shared.append(common)
        rests.append(suffix[common:])
        before = suffix
    return bytes(shared), bytes(map(len, rests)), b"".join(rests)


def read_run(shared: bytes, sizes: bytes, rests: bytes) -> Iterator[tuple[int, bytes]]:
    """The strings of a front-coded run, each with the length it shares with the one before."""
    before, at = b"", 0
    for common, size in zip(shared, sizes):
        before = before[:common] + rests[at : at + size]
        at += size
        yield common, before


def merged(runs: list[Iterable[tuple[int, bytes]]]) -> Iterator[tuple[int, int]]:
    """Merge sorted runs: (run, length shared with the string before) for every string in order.

    Each competitor's known prefix is shared with the last winner. The longer it
    is, the smaller the string; only equally long ones are compared, from there on.
    """
    size = 1 << max(len(runs) - 1, 0).bit_length()
    streams = [iter(run) for run in runs] + [iter(())] * (size - len(runs))
    over = (-1, b"")
    known, texts = map(list, zip(*(next(s, over) for s in streams)))
    losers = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """(winner, loser); the loser's known prefix becomes the one it shares with the winner."""
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        if known[a] < 0:
            return a, b
        x, y = texts[a][known[a] :], texts[b][known[a] :]
        winner, loser = (a, b) if (x, a) <= (y, b) else (b, a)
        known[loser] += shared_length(x, y)
        return winner, loser

    round_winners = list(range(size))
    node = size
    while len(round_winners) > 1:
        node //= 2
        played = [play(*round_winners[i : i + 2]) for i in range(0, len(round_winners), 2)]
        round_winners = [w for w, _ in played]
        losers[node : 2 * node] = [x for _, x in played]
    winner = round_winners[0]
    while known[winner] >= 0:
        yield winner, known[winner]
        known[winner], texts[winner] = next(streams[winner], over)
        node = (winner + size) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def repeated_windows(shared: np.ndarray, lefts: np.ndarray, near: np.ndarray, far: np.ndarray, order: np.ndarray) -> np.ndarray:
    """(anchor, distance) matrix that marks the windows with an equal one earlier.

    The anchors come in the order of their suffixes. ``shared`` has the length each
    suffix shares with the one before, ``lefts`` the reversed texts before the
    anchors, ``near`` to ``far`` are the distances from anchor to window start, and
    ``order`` says which anchors come earlier in the corpus.
    """
    count = len(shared)
    by_left = np.argsort(lefts, kind="stable")
    letters = lefts[by_left].view(np.uint8).reshape(count, -1)
    differ = letters[1:] != letters[:-1]
    left_shared = np.concatenate(([0], np.where(differ.any(axis=1), differ.argmax(axis=1), letters.shape[1])))
    place = np.empty(count, np.int64)
    place[by_left] = np.arange(count)
    earliest_first = np.argsort(order, kind="stable")
    repeated = np.zeros((count, REACH + 1), bool)
    for distance in range(REACH + 1):
        own = earliest_first[(near[earliest_first] <= distance) & (distance <= far[earliest_first])]
        right = np.cumsum(shared < LENGTH - distance)
        left = np.cumsum(left_shared < distance)[place] if distance else np.zeros(count, np.int64)
        both = right[own] * (count + 1) + left[own]
        ranked = np.argsort(both, kind="stable")
        later = both[ranked[1:]] == both[ranked[:-1]]
        repeated[own[ranked[1:][later]], distance] = True
    return repeated


def union(spans: np.ndarray) -> np.ndarray:
    """Spans (start, end) merged where they touch or overlap, in order."""
    if not len(spans):
        return spans.reshape(0, 2)
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    ends = np.maximum.accumulate(spans[:, 1])
    first = np.flatnonzero(np.concatenate(([True], spans[1:, 0] > ends[:-1])))
    return np.stack((spans[first, 0], ends[np.concatenate((first[1:], [len(spans)])) - 1]), axis=1)


def in_order(documents: pa.Table) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """A bucket's texts in corpus order, their places in the corpus, and the row of each.

    Rows arrive in any order, so that only their place and text can tell them apart.
    """
    text = pc.struct_field(documents.column("record"), "text")
    texts = [t or b"" for t in text.cast(pa.binary()).to_pylist()]
    places = documents.column("place").to_pylist()
    rows = sorted(range(len(texts)), key=lambda i: (places[i], texts[i]))
    return [texts[i] for i in rows], np.array([places[i] for i in rows], np.int64), np.array(rows, np.int64)


def range_of(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """The range of each hash. Anchors have the smallest hashes around, so their upper bits alone would fill the first ranges."""
    hashes = hashes * MULTIPLIER
    return ((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def split_by(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(key, positions) for each distinct key; positions keep their order."""
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.concatenate((np.ones(min(len(keys), 1), bool), keys[order][1:] != keys[order][:-1])))
    for at, end in zip(starts, [*starts[1:], len(keys)]):
        yield int(keys[order[at]]), order[at:end]


def window_digests(texts: list[bytes], text: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
    """Arrays (digest as two numbers, text, start) of the windows from ``first`` to ``last`` of each given anchor."""
    digests = bytearray()
    for nth, a, b in zip(text.tolist(), first.tolist(), last.tolist()):
        whole = texts[nth]
        for start in range(a, b + 1):
            digests += blake2b(whole[start : start + LENGTH], digest_size=16).digest()
    sizes = last - first + 1
    starts = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - first, sizes)
    return np.frombuffer(bytes(digests), np.uint64).reshape(-1, 2), np.repeat(text, sizes), starts


def later_copies(digests: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Positions of all digests but the first of each value in the given order."""
    ranked = np.lexsort((order, digests[:, 1], digests[:, 0]))
    return ranked[1:][(digests[ranked[1:]] == digests[ranked[:-1]]).all(axis=1)]


HASHES = "range long, bucket long, hashes binary, counts binary"
RUNS = (
    "range long, bucket long, shared binary, sizes binary, rests binary, lefts binary,"
    " near binary, far binary, places binary, anchors binary, texts binary"
)
SPANS = "bucket long, texts binary, spans binary"


def as_table(rows: list[tuple], schema: str) -> pa.Table:
    fields = [field.split() for field in schema.split(",")]
    kinds = {"long": pa.int64(), "binary": pa.binary()}
    columns = zip(*rows) if rows else [[] for _ in fields]
    pa.default_memory_pool().release_unused()  # of the groups before this one
    return pa.table({name: pa.array(c, kinds[kind]) for (name, kind), c in zip(fields, columns)})


def numbers(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x, kind) for x in column.to_pylist()]


def in_buckets(docs: DataFrame, bucket_bytes: int) -> tuple[DataFrame, int]:
    """The rows (place, record, bucket) of ``docs``, and the number of buckets."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // bucket_bytes + 1
    text_hash = F.xxhash64("text")
    place = F.coalesce(F.col("doc_id").cast("long"), F.shiftrightunsigned(text_hash, 2) + (1 << 62))
    rows = docs.select(place.alias("place"), F.struct("*").alias("record"))
    return rows.withColumn("bucket", F.pmod(F.xxhash64("place"), F.lit(buckets))), buckets


def sent_runs(rows: DataFrame, ranges: int, common: int = COMMON) -> DataFrame:
    """What the buckets send to each range.

    Ranges from 0 on get suffixes, those from ``ranges`` on digests of windows (in
    ``rests``), and negative ones what a bucket settled itself.
    """
    by_bucket = rows.groupBy("bucket")

    def send_hashes(key: tuple, documents: pa.Table) -> pa.Table:
        hashes, counts = np.unique(anchors(in_order(documents)[0])[4], return_counts=True)
        counts = counts.astype(np.uint32)
        return as_table([(r, key[0].as_py(), hashes[at].tobytes(), counts[at].tobytes()) for r, at in split_by(range_of(hashes, ranges))], HASHES)

    def find_shared(key: tuple, sent: pa.Table) -> pa.Table:
        parts = numbers(sent.column("hashes"), np.uint64)
        _, number = np.unique(np.concatenate(parts), return_inverse=True)
        twice = np.bincount(number) > 1
        total = np.bincount(number, np.concatenate(numbers(sent.column("counts"), np.uint32)))
        total = np.minimum(total, common + 1).astype(np.uint32)
        out, at = [], 0
        for b, part in zip(sent.column("bucket").to_pylist(), parts):
            own = number[at : at + len(part)]
            at += len(part)
            if twice[own].any():
                out.append((key[0].as_py(), b, part[twice[own]].tobytes(), total[own[twice[own]]].tobytes()))
        return as_table(out, HASHES)

    def send_runs(key: tuple, documents: pa.Table, shared: pa.Table) -> pa.Table:
        texts, places, _ = in_order(documents)
        text, anchor, first, last, hashes = anchors(texts)
        _, number, count = np.unique(hashes, return_inverse=True, return_counts=True)
        elsewhere = np.concatenate([np.zeros(0, np.uint64), *numbers(shared.column("hashes"), np.uint64)])
        total = np.concatenate([np.zeros(0, np.uint32), *numbers(shared.column("counts"), np.uint32)])
        frequent = np.isin(hashes, elsewhere[total > common])
        candidates = np.flatnonzero(((count[number] > 1) | np.isin(hashes, elsewhere)) & ~frequent)
        out, settled = [], []
        # one range at a time, so that few suffixes are held as strings
        for r, at in split_by(range_of(hashes[candidates], ranges)):
            found = []
            for i in candidates[at].tolist():
                whole, a = texts[text[i]], anchor[i]
                found.append((whole[a : last[i] + LENGTH], whole[first[i] : a][::-1], i))
            found.sort()
            again = [k > 0 and found[k - 1][:2] == f[:2] for k, f in enumerate(found)]
            settled += [f[2] for f, copy in zip(found, again) if copy]
            found = [f for f, copy in zip(found, again) if not copy]
            own = np.array([f[2] for f in found], np.int64)
            out.append((
                r, key[0].as_py(), *front_coded([f[0] for f in found]), np.array([f[1] for f in found], f"S{REACH}").tobytes(),
                (anchor[own] - last[own]).astype(np.uint8).tobytes(), (anchor[own] - first[own]).astype(np.uint8).tobytes(),
                places[text[own]].tobytes(), anchor[own].tobytes(), text[own].tobytes(),
            ))
        seen, distinct = set(), []
        for i in np.flatnonzero(frequent).tolist():
            around = texts[text[i]][first[i] : last[i] + LENGTH]
            (settled if around in seen else distinct).append(i)
            seen.add(around)
        del seen
        own = np.array(distinct, np.int64)
        digests, owner, start = window_digests(texts, text[own], first[own], last[own])
        again = later_copies(digests, np.arange(len(digests)))
        sent = np.setdiff1d(np.arange(len(digests)), again, assume_unique=True)
        for r, at in split_by(range_of(digests[sent, 0], ranges)):
            at = sent[at]
            out.append((
                ranges + r, key[0].as_py(), b"", b"", digests[at].tobytes(), b"", b"", b"",
                places[owner[at]].tobytes(), start[at].tobytes(), owner[at].tobytes(),
            ))
        # what the bucket settled itself goes to no range in particular: range -1 - bucket only passes it on
        if settled or len(again):
            own = np.array(settled, np.int64)
            begin, end = np.concatenate((first[own], start[again])), np.concatenate((last[own], start[again])) + LENGTH
            spans = np.stack((begin, end), axis=1)
            out.append((-1 - key[0].as_py(), key[0].as_py(), *[b""] * 6, spans.tobytes(), b"", np.concatenate((text[own], owner[again])).tobytes()))
        return as_table(out, RUNS)

    shared = by_bucket.applyInArrow(send_hashes, HASHES).groupBy("range").applyInArrow(find_shared, HASHES)
    return by_bucket.cogroup(shared.groupBy("bucket")).applyInArrow(send_runs, RUNS)


def without_repeats(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES, common: int = COMMON) -> DataFrame:
    """``docs`` without repeated passages: (record, kept, n_bytes, n_removed, n_spans) for every row.

    ``record`` holds the row as it was, ``kept`` the bytes that remain; a null
    text counts as empty. Documents come earlier in the order of doc_id, then of
    their text; those without an id come last, by a hash of their text.
    """
    rows, ranges = in_buckets(docs, bucket_bytes)

    def merge_runs(key: tuple, sent: pa.Table) -> pa.Table:
        buckets = sent.column("bucket").to_pylist()
        if key[0].as_py() < 0:
            return as_table([(b, r, s) for b, r, s in zip(buckets, sent.column("texts").to_pylist(), sent.column("places").to_pylist())], SPANS)
        if key[0].as_py() >= ranges:
            take = lambda name, kind: np.concatenate(numbers(sent.column(name), kind))
            start, texts = take("anchors", np.int64), take("texts", np.int64)
            sender = np.repeat(np.arange(len(buckets)), [len(p) for p in numbers(sent.column("places"), np.int64)])
            again = later_copies(take("rests", np.uint64).reshape(-1, 2), take("places", np.int64))
            spans = np.stack((start, start + LENGTH), axis=1)
            return as_table([(buckets[b], texts[again[own]].tobytes(), spans[again[own]].tobytes()) for b, own in split_by(sender[again])], SPANS)
        runs = [read_run(*run) for run in zip(*(sent.column(c).to_pylist() for c in ("shared", "sizes", "rests")))]
        order = np.fromiter(merged(runs), [("run", np.int64), ("shared", np.int64)])
        run, shared = order["run"], order["shared"]
        at = np.argsort(np.argsort(run, kind="stable"), kind="stable")  # each output's place in the runs put end to end
        take = lambda name, kind: np.concatenate(numbers(sent.column(name), kind))[at]
        near, far = take("near", np.uint8).astype(np.int64), take("far", np.uint8).astype(np.int64)
        anchor, texts = take("anchors", np.int64), take("texts", np.int64)
        order = np.empty(len(at), np.int64)
        order[np.lexsort((anchor, texts, take("places", np.int64)))] = np.arange(len(at))
        repeated = repeated_windows(shared, take("lefts", f"S{REACH}"), near, far, order)
        edges = np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        owner, nearest = np.nonzero(edges == 1)
        furthest = np.nonzero(edges == -1)[1] - 1
        spans = np.stack((anchor[owner] - furthest, anchor[owner] - nearest + LENGTH), axis=1)
        return as_table([(buckets[b], texts[owner[own]].tobytes(), spans[own].tobytes()) for b, own in split_by(run[owner])], SPANS)

    def cut(key: tuple, documents: pa.Table, removed: pa.Table) -> pa.Table:
        owner = np.concatenate([np.zeros(0, np.int64), *numbers(removed.column("texts"), np.int64)])
        spans = np.concatenate([np.zeros(0, np.int64), *numbers(removed.column("spans"), np.int64)]).reshape(-1, 2)
        texts, _, rows = in_order(documents)
        of = {nth: union(spans[own]).tolist() for nth, own in split_by(owner)}
        out = []
        for nth, text in enumerate(texts):
            gone = of.get(nth, [])
            kept = b"".join(text[a:b] for a, b in zip([0, *(b for _, b in gone)], [*(a for a, _ in gone), len(text)]))
            out.append((kept, len(text), len(text) - len(kept), len(gone)))
        numbers_ = as_table(out, "kept binary, n_bytes long, n_removed long, n_spans long")
        return numbers_.add_column(0, "record", documents.column("record").take(pa.array(rows)))

    spans = sent_runs(rows, ranges, common).groupBy("range").applyInArrow(merge_runs, SPANS)
    record = rows.schema["record"].dataType.simpleString()
    return rows.groupBy("bucket").cogroup(spans.groupBy("bucket")).applyInArrow(
        cut, f"record {record}, kept binary, n_bytes long, n_removed long, n_spans long"
    )


def without_repeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is removed from each document, and a digest of what stays."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return without_repeats(docs).select(
        "record.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
