"""Encoding and decoding against the SentencePiece library itself."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
from dockwatch.llm.pieces import PieceModel, encoded

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=PATH)


def made_up_texts() -> list[str]:
    draw = random.Random(4)
    alphabets = ["ab ", "the quick brown fox ", "aaaa  \n\t", "éèü ñ漢字かな🙂", "01<>/x ▁", "\0\x7f 　 z", "=-_*# "]
    texts = ["", " ", "  ", "▁", "a  b", " a", "a ", "<s> </s> <0x0A> <unk>", "�"]
    texts += [" " * n + tail for n in (15, 16, 17, 31, 47, 63, 64, 65, 100, 301) for tail in ("", "x", "\n", "the  end")]
    texts += ["".join(draw.choice(a) for _ in range(n)) for a in alphabets for n in (3, 20, 300, 3000)]
    return texts + ["a" * 5000, "=" * 999, "tionation" * 300]


def test_ids_and_texts_match_the_library(library):
    model, cache = PieceModel(PATH), {}
    texts = made_up_texts()
    for text, ids in zip(texts, model.encode(texts, cache)):
        assert ids.tolist() == library.encode(text, add_eos=True), repr(text[:80])
        assert model.decode(ids) == library.decode(ids.tolist())


def test_rows(spark, library):
    rows = [(1, "Two words", 0), (1, "Two words", 0), (2, None, 0), (None, "", 0)]
    found = encoded(spark.createDataFrame(rows, "doc_id long, text string, ids int"), PATH).collect()
    end = [library.eos_id()]
    assert sorted(map(tuple, found), key=str) == sorted([(1, library.encode("Two words") + end, "Two words")] * 2 + [(2, end, ""), (None, end, "")], key=str)
    assert encoded(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0
