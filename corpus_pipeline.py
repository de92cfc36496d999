"""Prepare a text corpus for training: drop toxic documents and near copies, cut repeated
passages, drop documents with benchmark questions, and encode what is left.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. All but the
last return the columns of ``docs``. The caller may store each stage's rows and read
them again for the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.llm import decontaminate, pieces, repeats, simhash, toxicity
from dockwatch.llm.common import checkpointed, table


def row_key(docs: DataFrame) -> Column:
    """A number for each row's id and text, so that decisions hold for rows without an id, and only for one of two rows with the same."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def by_key(docs: DataFrame) -> DataFrame:
    """Ids and texts as the operators read them, with ``row_key`` as the id."""
    return docs.select(row_key(docs).alias("doc_id"), "text")


def all_but(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose key is not in ``rejected`` (doc_id)."""
    rejected = rejected.select(F.col("doc_id").alias("_rejected"))
    return docs.join(rejected, row_key(docs) == rejected["_rejected"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    scored = toxicity.toxicity(by_key(docs), toxicity.learned(spark, tables_dir))
    return all_but(docs, scored.where(F.col("score") >= toxicity.TOXIC))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each SimHash component, one without an id only where all lack one."""
    found = simhash.near_duplicates(by_key(docs)).select(F.col("doc_id").alias("_key"), "component_id").distinct()
    members = docs.select(row_key(docs).alias("_key"), F.struct(docs["doc_id"].isNull(), docs["doc_id"]).alias("_id")).join(found, "_key")
    kept = members.groupBy("component_id").agg(F.min(F.struct("_id", "_key")).alias("first")).select(F.col("first._key").alias("_kept"))
    return docs.join(kept, row_key(docs) == kept["_kept"], "left_semi").dropDuplicates(["doc_id", "text"])


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that occur earlier; those of which nothing is left go."""
    cut = repeats.without_repeats(docs).where("n_bytes = 0 or n_removed < n_bytes")
    # a passage may begin or end inside a character, whose other bytes then go too
    kept = F.col("kept").cast("string")
    whole = F.when(F.is_valid_utf8(kept), kept).otherwise(F.translate(F.make_valid_utf8(kept), "\ufffd", ""))
    text = F.when(F.col("n_removed") > 0, whole).otherwise(F.col("record.text"))
    return cut.select(*(text.alias(c) if c == "text" else F.col(f"record.`{c}`").alias(c) for c in docs.columns))


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark questions."""
    found = decontaminate.leaks(by_key(docs), table(spark, tables_dir, "benchmark"))
    return all_but(docs, found)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, with the text they decode to."""
    return pieces.encoded(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark questions", drop_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each one's rows are stored before the next begins."""
    docs = table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = checkpointed(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
