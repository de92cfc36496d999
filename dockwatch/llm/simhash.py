"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, one majority vote per bit over the hashes of a
text's word shingles. Fingerprints that differ in few bits are linked, and a
document belongs to the component that its links reach.

Linked pairs are found by fuzzy hashing. A fingerprint is cut into three
segments. Two fingerprints that differ in two bits at most agree on one segment
and differ in one bit at most on the next one (the segments follow each other
in a circle). The first gives an exact part of the key; the second is decoded
to all codewords of the binary Golay code within four bits, one or six of them.
Segments that differ in one bit always have such a codeword in common, so the
pair meets under at least one key. Pairs that meet are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.llm.common import checkpointed, table

MAX_BITS = 2
SEED = 42
SEGMENTS = ((42, 22), (21, 21), (0, 21))  # (shift, bits) of the three parts of a fingerprint
GOLAY = 0b101011100011  # generator polynomial of the (23, 12) code
CROWDED = 32  # fingerprints under one key beyond which pairs are no longer compared one by one
BLOCK = 255 * 256  # shingles voted on at a time


def simhash(text: bytes | None, shingle_words: int = 3) -> int:
    """The fingerprint of a UTF-8 text, as an unsigned number.

    Words are what ASCII white space separates, with A-Z lower-cased. A text
    with fewer words than a shingle has one shingle, all of them; a text
    without words, or null, has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
        total = 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        total = len(words) - shingle_words + 1
    digest = xxhash.xxh64_digest
    digests = np.frombuffer(b"".join([digest(s, SEED) for s in shingles]), np.uint8).reshape(total, 8)
    votes = np.zeros(64, np.int64)
    for at in range(0, total, BLOCK):
        bits = np.unpackbits(digests[at : at + BLOCK], axis=1)
        whole = len(bits) // 255 * 255
        # sums of 255 bits fit one byte each, which is much faster than wide sums
        votes += bits[:whole].reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
        votes += bits[whole:].sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > total).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fp) of every row; ``fp`` holds the 64 bits as a signed long."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((simhash(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    needed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return needed.mapInArrow(rows, "doc_id long, fp long")


def golay_remainder(words: np.ndarray) -> np.ndarray:
    """The remainder of 23-bit words by the generator polynomial; zero for codewords."""
    left = words.astype(np.int64)
    for bit in range(22, 10, -1):
        left ^= ((left >> bit) & 1) * (GOLAY << (bit - 11))
    return left


def golay_errors() -> tuple[np.ndarray, np.ndarray]:
    """For each remainder, the error patterns of up to four bits that leave it, and how many they are."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(23), n)], np.int64)
    errors, count = np.zeros((2048, 6), np.int64), np.zeros(2048, np.int64)
    for pattern, rest in zip(patterns.tolist(), golay_remainder(patterns).tolist()):
        errors[rest, count[rest]] = pattern
        count[rest] += 1
    return errors, count


def fuzzy_keys(fps: np.ndarray, errors: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of unsigned fingerprints: (position in ``fps``, key), several for each."""
    segments = [((fps >> np.uint64(shift)) & np.uint64((1 << bits) - 1)).astype(np.int64) for shift, bits in SEGMENTS]
    owners, keys = [], []
    for i, exact in enumerate(segments):
        fuzzy = segments[(i + 1) % 3]
        rest = golay_remainder(fuzzy)
        for nth in range(6):
            has = np.flatnonzero(count[rest] > nth)
            codeword = fuzzy[has] ^ errors[rest[has], nth]
            owners.append(has)
            keys.append((i << 40) | (exact[has] << 12) | (codeword >> 11))
    return np.concatenate(owners), np.concatenate(keys)


def keyed(nodes: DataFrame) -> DataFrame:
    """(key, fp): every distinct fingerprint under each of its fuzzy keys."""
    errors, count = golay_errors()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = batch.column(0).to_numpy(zero_copy_only=False)
            owner, key = fuzzy_keys(fps.view(np.uint64), errors, count)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(fps[owner])], ["key", "fp"])

    return nodes.select("fp").mapInArrow(rows, "key long, fp long")


def links(nodes: DataFrame) -> DataFrame:
    """(low, high): fingerprints that differ in at most two bits, enough of them to connect all such pairs.

    Under a key that few fingerprints share, each pair is compared. Under a
    crowded key no pairs are built: every fingerprint visits itself and its 64
    neighbours at one bit. Two fingerprints are at most two bits apart exactly
    when they visit a common place, and a place has at most 65 visitors.

    Spark expects as many keys as fingerprints, though there are some fifteen
    times more, and would broadcast them. The hints keep these joins distributed.
    """
    keys = keyed(nodes).hint("merge")
    sizes = keys.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    shared = keys.join(sizes, "key")
    few = shared.where(F.col("members") <= CROWDED).hint("merge")
    pairs = (
        few.select("key", F.col("fp").alias("low"))
        .join(few.select("key", F.col("fp").alias("high")), "key")
        .where((F.col("low") < F.col("high")) & (F.bit_count(F.col("low").bitwiseXOR(F.col("high"))) <= MAX_BITS))
        .select("low", "high")
    )
    places = F.expr("concat(array(fp), transform(sequence(0, 63), b -> fp ^ shiftleft(1L, b)))")
    visited = (
        shared.where(F.col("members") > CROWDED)
        .select("fp")
        .distinct()
        .select("fp", F.explode(places).alias("place"))
        .groupBy("place")
        .agg(F.min("fp").alias("low"), F.collect_list("fp").alias("visitors"))
        .where(F.size("visitors") > 1)
        .select("low", F.explode("visitors").alias("high"))
        .where("low < high")
    )
    return pairs.unionByName(visited).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root): the smallest node that each linked node reaches, for edges (low, high).

    Every node's larger neighbours move to its smallest one, then every node's
    smaller neighbours do, until all that remains are stars. Each pass is
    stored, so a lost executor costs one pass at most.
    """
    edges = checkpointed(edges)
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("high").alias("low"), F.col("low").alias("high")))
        least = both.groupBy("low").agg(F.min("high").alias("near"))
        wide = (
            both.where("high > low")
            .join(least, "low")
            .select(F.least("low", "near").alias("low"), "high")
            .distinct()
        )
        least = wide.groupBy("high").agg(F.min("low").alias("near"))
        joined = wide.join(least, "high")
        edges = checkpointed(
            joined.select(F.col("near").alias("low"), "high")
            .unionByName(joined.select(F.col("near").alias("low"), F.col("low").alias("high")))
            .where("low < high")
            .distinct()
        )
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if seen == state:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        state = seen


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    ``fingerprint`` has 16 lower-case hexadecimal digits; ``component_id`` is the
    smallest doc_id of the documents that links reach. Repeated rows stay
    repeated. Rows without an id get a component like any other, and a
    component whose rows all lack one has none.
    """
    marked = checkpointed(fingerprints(docs, shingle_words))
    nodes = marked.groupBy("fp").agg(F.min("doc_id").alias("first"))
    roots = components(links(nodes))
    placed = nodes.join(roots, nodes["fp"] == roots["node"], "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root")
    )
    names = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    named = placed.join(names, "root").select("fp", "component_id")
    return marked.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash components of all documents."""
    return near_duplicates(table(spark, tables_dir, "documents"))
