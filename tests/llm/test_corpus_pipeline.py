"""Every stage of the corpus pipeline on a few documents, some without an id and some that share one."""

from __future__ import annotations

import os

import corpus_pipeline
import pytest
from corpus_pipeline import cut_repeats, drop_leaks, drop_near_duplicates, drop_toxic, encode

SCHEMA = "doc_id long, text string, lang string, _kept string"
CLEAN = "The harbour was quiet while small boats drifted slowly past the old stone lighthouse this morning"


def documents(spark, *rows: tuple):
    return spark.createDataFrame([(*row, "en", "x") for row in rows], SCHEMA)


def left(docs) -> list[tuple]:
    assert docs.columns == ["doc_id", "text", "lang", "_kept"]
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


@pytest.fixture(scope="module")
def toxic(spark, sf001) -> str:
    """A text that is labelled as toxic."""
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    return docs.join(labels, "doc_id").where("toxic = 1").orderBy("doc_id").first().text


def test_toxic_documents_go(spark, sf001, toxic):
    docs = documents(spark, (None, toxic), (1, toxic), (1, CLEAN), (None, CLEAN), (2, None), (3, ""))
    assert left(drop_toxic(spark, docs, sf001)) == sorted([(1, CLEAN), (None, CLEAN), (2, None), (3, "")], key=str)


def test_one_of_each_group_stays(spark, sf001):
    other = "A completely different text about railways and their timetables in winter"
    docs = documents(spark, (None, CLEAN), (5, CLEAN), (5, CLEAN), (9, CLEAN.upper()), (5, other), (None, "lonely words here"), (None, "lonely words here"))
    assert left(drop_near_duplicates(spark, docs, sf001)) == sorted([(5, CLEAN), (5, other), (None, "lonely words here")], key=str)


def test_repeated_passages_are_cut(spark, sf001):
    passage = " ".join(f"word{i}" for i in range(40))
    docs = documents(spark, (1, f"One. {passage}"), (2, f"Two.{passage}"), (3, passage), (None, "é"))
    assert left(cut_repeats(spark, docs, sf001)) == sorted([(1, f"One. {passage}"), (2, "Two."), (None, "é")], key=str)


def test_documents_with_benchmark_questions_go(spark, sf001):
    question = max((r.text for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()), key=len)
    docs = documents(spark, (1, f"See: {question}"), (None, question), (1, CLEAN), (None, CLEAN), (4, None))
    assert left(drop_leaks(spark, docs, sf001)) == sorted([(1, CLEAN), (None, CLEAN), (4, None)], key=str)


def test_token_ids(spark, sf001):
    found = encode(spark, documents(spark, (1, CLEAN), (None, None)), sf001).collect()
    assert {r.decoded for r in found} == {CLEAN, ""} and all(len(r.ids) for r in found)


def test_stages_follow_each_other(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = corpus_pipeline.run(spark, folder)
    total = spark.read.parquet(f"{folder}/documents.parquet").count()
    assert 0 < docs.count() < total and len(corpus_pipeline.STAGES) == 5
