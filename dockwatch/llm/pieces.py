"""Encode texts with a SentencePiece BPE vocabulary, and decode them again.

All distinct words of a batch are encoded together. Their symbols lie in one
flat array. In each round every word finds the lowest rank among its neighbouring
pairs and merges the leftmost ones, until no word has a pair left that the
vocabulary knows. Words do not influence each other, as no piece has a space
after another character.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.llm.common import table

SPACE = "▁"
NONE = np.iinfo(np.int32).max
CACHED_WORDS = 200_000  # words whose ids a task keeps; it starts anew when there are more
WORDS_AT_A_TIME = 1 << 12  # so that their symbols fit the processor's cache
WORD = re.compile(" *[^ ]+| +")


class PieceModel:
    """The vocabulary of a SentencePiece BPE model with byte fallback and unchanged text."""

    def __init__(self, path: str):
        library = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = library.get_piece_size()
        self.end_id = library.eos_id()
        pieces = [library.id_to_piece(i) for i in range(self.size)]
        plain = [i for i in range(self.size) if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        ids = {pieces[i]: i for i in plain}
        self.first_byte = ids_of_bytes = pieces.index("<0x00>")
        if any(SPACE in pieces[i].lstrip(SPACE) for i in plain) or pieces[ids_of_bytes + 255] != "<0xFF>":
            raise ValueError("only vocabularies with spaces at the start of pieces and with byte fallback are supported")
        if any(c not in ids for piece in ids for c in piece):
            raise ValueError("a character of a piece is no piece itself")
        self.content = [b""] * self.size
        for i in plain:
            self.content[i] = pieces[i].replace(SPACE, " ").encode()
        for b in range(256):
            self.content[ids_of_bytes + b] = bytes([b])
        # characters outside the vocabulary are numbered from ``size`` on by their code point
        self.characters = np.arange(0x110000, dtype=np.int32) + self.size
        self.characters[:128] = ids_of_bytes + np.arange(128)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i
        self.characters[ord(" ")] = ids[SPACE]
        # pairs of pieces that make up another one: equal scores share a rank
        ranks = np.unique([-library.get_score(i) for i in range(self.size)], return_inverse=True)[1]
        pairs = {ids[p[:k]] * self.size + ids[p[k:]]: i for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids}
        self.keys = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.keys.tolist()], np.int32)
        self.ranks = ranks[self.merged].astype(np.int32)
        # A merge that opens no pair of an equal or lower rank can be made at all its places at once.
        next_rank = np.full(self.size, NONE, np.int64)
        np.minimum.at(next_rank, self.keys // self.size, self.ranks)
        np.minimum.at(next_rank, self.keys % self.size, self.ranks)
        lasting = np.ones(ranks.max() + 1, bool)
        np.logical_and.at(lasting, self.ranks, next_rank[self.merged] > self.ranks)
        self.at_once = lasting
        self.widest = max((len(p) for p in ids if not p.strip(SPACE)), default=1)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(rank, merged piece) of neighbouring symbols; rank ``NONE`` where they don't merge."""
        keys = np.where((left < self.size) & (right < self.size), left.astype(np.int64) * self.size + right, -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = self.keys[at] == keys
        return np.where(known, self.ranks[at], NONE), self.merged[at]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word as 32-bit numbers; a word may start with spaces and has none elsewhere."""
        finished = []
        symbols = self.characters[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        word = np.repeat(np.arange(len(words), dtype=np.int32), list(map(len, words)))

        def ranked(at: np.ndarray) -> None:
            """Rank the pairs that start at these places."""
            inner = at[at + 1 < len(symbols)]
            inner = inner[word[inner] == word[inner + 1]]
            rank[at] = NONE
            rank[inner], merged[inner] = self.pair_ranks(symbols[inner], symbols[inner + 1])

        rank, merged = np.empty(len(symbols), np.int32), np.zeros(len(symbols), np.int32)
        ranked(np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            sizes = np.diff(np.append(starts, len(word)))
            lowest = np.minimum.reduceat(rank, starts)
            done = lowest == NONE
            if done.any():
                stay = np.repeat(~done, sizes)
                finished.append((word[~stay], symbols[~stay]))
                symbols, word, rank, merged = symbols[stay], word[stay], rank[stay], merged[stay]
                sizes, lowest = sizes[~done], lowest[~done]
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == np.repeat(lowest, sizes))
            # of places in a row, every other one can merge; where a merge may open a lower pair, only a word's first one does
            run = np.concatenate(([True], np.diff(at) > 1))
            first = np.concatenate(([True], word[at[1:]] != word[at[:-1]]))
            nth = np.arange(len(at)) - np.maximum.accumulate(np.where(run | first, np.arange(len(at)), 0))
            at = at[np.where(self.at_once[rank[at]], nth % 2 == 0, first)]
            symbols[at] = merged[at]
            stay = np.ones(len(symbols), bool)
            stay[at + 1] = False
            moved = at - np.arange(len(at))
            symbols, word, rank, merged = symbols[stay], word[stay], rank[stay], merged[stay]
            ranked(np.concatenate((moved, moved[moved > 0] - 1)))
        word, symbols = map(np.concatenate, zip(*finished))
        order = np.argsort(word, kind="stable")
        word, symbols = word[order], symbols[order]
        ends = np.searchsorted(word, np.arange(len(words) + 1)).tolist()
        ids = symbols.tobytes()
        out = [ids[4 * a : 4 * b] for a, b in zip(ends, ends[1:])]
        for w in set(word[symbols >= self.size].tolist()):
            out[w] = self.with_bytes(np.frombuffer(out[w], np.int32)).tobytes()
        return out

    def with_bytes(self, ids: np.ndarray) -> np.ndarray:
        """Ids in which characters outside the vocabulary are replaced by their UTF-8 bytes."""
        spelled = ([i] if i < self.size else [self.first_byte + b for b in chr(i - self.size).encode()] for i in ids.tolist())
        return np.array([i for part in spelled for i in part], np.int32)

    def encode(self, texts: list[str], cache: dict[str, bytes]) -> list[np.ndarray]:
        """Ids of each text with the end id. ``cache`` keeps the ids of words between calls."""
        split = []
        for text in texts:
            text = " " + text.replace(SPACE, " ")
            words = text.split(" ")
            if "" in words[1:]:
                split.append([part for word in WORD.findall(text) for part in self.short_runs(word)] if len(text) > 1 else [])
            else:
                split.append([" " + word for word in words[1:]])
        if len(cache) > CACHED_WORDS:
            cache.clear()
        new = list({word for words in split for word in words if word not in cache})
        for at in range(0, len(new), WORDS_AT_A_TIME):
            part = new[at : at + WORDS_AT_A_TIME]
            cache.update(zip(part, self.encode_words(part)))
        end = np.array([self.end_id], np.int32).tobytes()
        return [np.frombuffer(b"".join([*map(cache.__getitem__, words), end]), np.int32) for words in split]

    def short_runs(self, word: str) -> Iterator[str]:
        """A word whose long run of spaces is cut into the widest pieces of spaces, which merge from the left."""
        spaces = len(word) - len(word.lstrip(" "))
        wide = max(spaces // self.widest - 3, 0)
        yield from [" " * self.widest] * wide
        yield word[wide * self.widest :]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; bytes that are no UTF-8 become replacement characters."""
        content = self.content
        return b"".join([content[i] for i in ids.tolist()]).removeprefix(b" ").decode(errors="replace")


def encoded(docs: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, ids, decoded) of every row: the token ids with an end id, and the text they decode to.

    A null text counts as empty: it has the end id only. Repeated rows stay
    repeated. The model file is read where the job starts, not on the executors.
    """
    model = PieceModel(model_path)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache: dict[str, bytes] = {}
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids = model.encode([t or "" for t in part.column(1).to_pylist()], cache)
                offsets = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
                lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([part.column(0), lists, pa.array(map(model.decode, ids), pa.string())], ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(rows, "doc_id long, ids array<int>, decoded string")


def encoded_job(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of all documents.

    ``model_path`` defaults to ``piece_bpe_32k.model`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encoded(table(spark, tables_dir, "documents"), model_path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
