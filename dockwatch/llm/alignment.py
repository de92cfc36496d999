"""Align the tokens that two vocabularies cut the same texts into.

One vocabulary is byte-level BPE, the other a SentencePiece model. Their tokens are
byte ranges of the same text. Tokens whose ranges overlap are linked, and the text is cut
where tokens of both end. How many documents link two ids tells which token of one
vocabulary stands for which of the other.

All documents of a block are merged in lockstep. A state vector has a pointer to a token
on either side for each of them. Each step links the tokens pointed to, cuts where both
end together, and moves on the pointer whose token ends first, or both. Finished documents
leave the vector. Long ones take several places in it, so that no document
keeps the others waiting.

Documents are encoded once and dealt to buckets of bounded size. A bucket sends its
linked ids to ranges of first ids, with the number of its documents that have them, and
gets the corpus-wide numbers back.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.llm.common import table
from dockwatch.llm.repeats import as_table, numbers, range_of, split_by

BUCKET_BYTES = 4 << 20
BLOCK_TOKENS = 1 << 18  # tokens of the first side that are aligned together, but for longer texts
LANE = 64  # tokens of the first side that one place of the state vector passes over
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"  # words of byte-level BPE


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if visible, else one from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}


class ByteTokens:
    """A byte-level BPE vocabulary in the JSON format of the tokenizers library, without its special tokens."""

    def __init__(self, definition: str):
        model = json.loads(definition)["model"]
        letters = byte_letters()
        special = {t["content"] for t in json.loads(definition)["added_tokens"]}
        ids = {bytes(map(letters.__getitem__, token)): i for token, i in model["vocab"].items() if token not in special}
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        if [model["vocab"][m] for m in merged] != sorted(model["vocab"][m] for m in merged):
            raise ValueError("only vocabularies whose ids follow the order of merges are supported")
        self.content = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            self.content[i] = token
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ids, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(text), np.uint32)


class PieceTokens:
    """A SentencePiece model that puts a space before each text."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        self.content = [
            bytes([int(p[3:5], 16)]) if self.processor.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text; none if they spell anything but a space and the text."""
        ids = self.processor.encode(text)
        spelled = b"".join(map(self.content.__getitem__, ids)) == b" " + text.encode()
        return np.array(ids if spelled else [], np.uint32)


def lockstep(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links (a, b) in no order, and cuts (a, b) in order, as positions of tokens, for the ends of two divisions of the same bytes."""
    first = np.arange(0, len(ends_a), LANE)
    last = np.minimum(first + LANE, len(ends_a))
    a = first
    b = np.searchsorted(ends_b, np.concatenate(([0], ends_a[first[1:] - 1])) if len(first) else first, side="right")
    links = [(a[:0], b[:0])]
    cut_a, cut_b = np.zeros(len(ends_a), bool), np.zeros(len(ends_b), bool)
    while len(a):
        end_a, end_b = ends_a[a], ends_b[b]
        links.append((a, b))
        both = end_a == end_b
        cut_a[a[both]] = cut_b[b[both]] = True
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        going = a < last
        if not going.all():
            a, b, last = a[going], b[going], last[going]
    link_a, link_b = map(np.concatenate, zip(*links))
    return link_a, link_b, np.flatnonzero(cut_a), np.flatnonzero(cut_b)


class Block:
    """Documents next to each other with their tokens, links and cuts."""

    def __init__(self, a: list[np.ndarray], b: list[np.ndarray], lengths_a: np.ndarray, lengths_b: np.ndarray):
        self.sizes_a, self.sizes_b = np.array(list(map(len, a)), np.int64), np.array(list(map(len, b)), np.int64)
        self.a, self.b = np.concatenate(a).astype(np.int64), np.concatenate(b).astype(np.int64)
        self.link_a, self.link_b, self.cut_a, self.cut_b = lockstep(np.cumsum(lengths_a[self.a]), np.cumsum(lengths_b[self.b]))
        document = np.repeat(np.arange(len(a)), self.sizes_a)
        self.document = document[self.link_a]
        self.groups = np.bincount(document[self.cut_a], minlength=len(a))
        self.pairs = self.a[self.link_a] << 32 | self.b[self.link_b]

    def document_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """(pair, number of documents with it) for all distinct pairs of linked ids."""
        ids, documents = int(self.b.max(initial=0)) + 1, len(self.sizes_a)
        found = np.sort((self.a[self.link_a] * ids + self.b[self.link_b]) * documents + self.document)
        pairs = found[np.diff(found, prepend=-1) != 0] // documents
        first = np.flatnonzero(np.diff(pairs, prepend=-1))
        pairs, counts = pairs[first], np.diff(np.append(first, len(pairs)))
        return pairs // ids << 32 | pairs % ids, counts

    def written(self, texts_a: np.ndarray, texts_b: np.ndarray) -> list[bytes]:
        """The groups of each document. ``texts_a`` and ``texts_b`` have each id in two rows: within a group, and at its end."""
        out = np.empty(len(self.a) + len(self.b), object)
        ends_a, ends_b = np.zeros(len(self.a), np.int64), np.zeros(len(self.b), np.int64)
        ends_a[self.cut_a], ends_b[self.cut_b] = 1, 1
        group_a, group_b = np.cumsum(ends_a) - ends_a, np.cumsum(ends_b) - ends_b
        out[np.arange(len(self.a)) + np.concatenate(([0], self.cut_b + 1))[group_a]] = texts_a[ends_a, self.a]
        out[np.arange(len(self.b)) + np.append(self.cut_a, 0)[group_b] + 1] = texts_b[ends_b, self.b]
        ends = np.cumsum(self.sizes_a + self.sizes_b)
        return [b"".join(out[end - size : end].tolist())[:-1] for end, size in zip(ends.tolist(), (self.sizes_a + self.sizes_b).tolist())]


ENCODED = "doc_id long, bucket long, a binary, b binary"
COUNTS = "range long, bucket long, pairs binary, counts binary, best binary"
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def aligned(docs: DataFrame, byte_vocabulary: str, piece_model: bytes, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """How the tokens of two vocabularies align in each text.

    ``byte_vocabulary`` is the JSON text of a byte-level BPE tokenizer (A), ``piece_model``
    the content of a SentencePiece model (B). Both encode the text with a space before it,
    and strings of special tokens count as text.

    Each row has the numbers of tokens, groups and links. ``n_best`` says how many links join
    an A token to one of the B tokens that it is linked with in most documents,
    ``count_sum`` adds up the documents with the same link over all links, and ``groups`` lists
    the ids of each group, such as ``5,6|7;8|9,10``. A text has no tokens if it is null, empty, or not
    what its tokens spell. Repeated rows stay repeated and count each.
    """
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    buckets = size // bucket_bytes + 1
    a_content, b_content = ByteTokens(byte_vocabulary).content, PieceTokens(piece_model).content
    lengths_a, lengths_b = (np.array(list(map(len, content)), np.int64) for content in (a_content, b_content))
    kind_a, kind_b = (np.uint16 if len(content) <= 1 << 16 else np.uint32 for content in (a_content, b_content))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = ByteTokens(byte_vocabulary), PieceTokens(piece_model)
        for batch in batches:
            a, b = [], []
            for text in batch.column(2):
                text = text.as_py() or ""
                ids = second.encode(text)
                b.append(ids.astype(kind_b).tobytes())
                # byte-level tokens spell every text
                a.append(first.encode(" " + text).astype(kind_a).tobytes() if len(ids) else b"")
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(a, pa.binary()), pa.array(b, pa.binary())], ["doc_id", "bucket", "a", "b"])

    def blocks(documents: pa.Table) -> Iterator[tuple[int, int, Block]]:
        a, b = numbers(documents.column("a"), kind_a), numbers(documents.column("b"), kind_b)
        ends = np.cumsum(list(map(len, a)))
        at = 0
        while at < len(a):
            end = max(int(np.searchsorted(ends, (ends[at - 1] if at else 0) + BLOCK_TOKENS, side="right")), at + 1)
            yield at, end, Block(a[at:end], b[at:end], lengths_a, lengths_b)
            at = end

    def send_counts(key: tuple, documents: pa.Table) -> pa.Table:
        found = [block.document_counts() for _, _, block in blocks(documents)]
        pairs, number = np.unique(np.concatenate([p for p, _ in found]), return_inverse=True)
        counts = np.bincount(number, np.concatenate([c for _, c in found]), len(pairs)).astype(np.int64)
        ranges = range_of((pairs >> 32).astype(np.uint64), buckets)
        return as_table([(r, key[0].as_py(), pairs[at].tobytes(), counts[at].tobytes(), b"") for r, at in split_by(ranges)], COUNTS)

    def add_up(key: tuple, sent: pa.Table) -> pa.Table:
        parts = numbers(sent.column("pairs"), np.int64)
        pairs, number = np.unique(np.concatenate(parts), return_inverse=True)
        counts = np.zeros(len(pairs), np.int64)
        np.add.at(counts, number, np.concatenate(numbers(sent.column("counts"), np.int64)))
        starts = np.flatnonzero(np.concatenate(([True], pairs[1:] >> 32 != pairs[:-1] >> 32)))
        best = counts == np.repeat(np.maximum.reduceat(counts, starts), np.diff(np.append(starts, len(pairs))))
        ends = np.cumsum(list(map(len, parts)))[:-1]
        rows = zip(sent.column("bucket").to_pylist(), parts, np.split(counts[number], ends), np.split(best[number], ends))
        return as_table([(key[0].as_py(), b, p.tobytes(), c.tobytes(), t.tobytes()) for b, p, c, t in rows], COUNTS)

    def align(key: tuple, documents: pa.Table, sent: pa.Table) -> pa.Table:
        pairs, counts, best = (
            np.concatenate([np.zeros(0, kind), *numbers(sent.column(name), kind)])
            for name, kind in (("pairs", np.int64), ("counts", np.int64), ("best", bool))
        )
        order = np.argsort(pairs)
        pairs, counts, best = pairs[order], counts[order], best[order]
        texts_a, texts_b = (
            np.array([[b"%d%s" % (i, mark) for i in range(len(content))] for mark in marks], object)
            for content, marks in ((a_content, (b",", b"|")), (b_content, (b",", b";")))
        )
        found = []
        for at, end, block in blocks(documents):
            place = np.searchsorted(pairs, block.pairs)
            links = np.bincount(block.document, minlength=end - at)
            liked = np.bincount(block.document[best[place]], minlength=end - at)
            total = np.zeros(end - at, np.int64)
            np.add.at(total, block.document, counts[place])
            columns = [block.sizes_a, block.sizes_b, block.groups, links, liked, total]
            found.append(pa.table([
                documents.column("doc_id").slice(at, end - at),
                *(pa.array(c, pa.int64()) for c in columns), pa.array(block.written(texts_a, texts_b), pa.binary()).cast(pa.string()),
            ], [field.split()[0] for field in ALIGNED.split(", ")]))
        return pa.concat_tables(found) if found else as_table([], ALIGNED.replace("string", "binary"))

    bucket = F.pmod(F.xxhash64("doc_id", "text"), F.lit(buckets))
    encoded = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    encoded = encoded.select("doc_id", bucket.alias("bucket"), "text").mapInArrow(encode, ENCODED)
    by_bucket = encoded.repartition("bucket").groupBy("bucket")
    known = by_bucket.applyInArrow(send_counts, COUNTS).groupBy("range").applyInArrow(add_up, COUNTS)
    return by_bucket.cogroup(known.groupBy("bucket")).applyInArrow(align, ALIGNED)


def aligned_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of all documents, with a digest of the groups.

    ``tokenizer_dir`` has ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``. It defaults to the
    folder that the environment variable TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as vocabulary, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as model:
        found = aligned(table(spark, tables_dir, "documents"), vocabulary.read(), model.read())
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    return found.withColumn("groups_sha256", digest).drop("groups")
