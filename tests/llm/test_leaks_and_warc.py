"""Benchmark questions found with changed slots, and records derived from a capture."""

from __future__ import annotations

import gzip
import hashlib
import random
import time
import zlib

import pytest
from dockwatch.llm.decontaminate import Questions, Words, leaks
from dockwatch.llm.warc import derive, derived_records, format_record, parse_record, readable_text

QUESTION = "A farmer named Anna has 12 apples and gives 5 apples to Bert before noon, so how many apples does Anna keep?"


def test_leaks(spark):
    changed = QUESTION.replace("Anna", "Clara").replace("12", "31")
    mixed = QUESTION.replace("Anna", "Clara", 1).replace("12", "31")
    rows = [(1, f"Intro. {QUESTION} More."), (1, f"Intro. {QUESTION} More."), (2, "x. " + changed), (3, "nothing of it here"), (4, None), (5, ""), (None, QUESTION)]
    docs = spark.createDataFrame([(*r, 0) for r in [*rows, (6, mixed)]], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(7, QUESTION), (8, None), (7, QUESTION)], "item_id long, text string")
    found = leaks(docs, benchmark).collect()
    assert sorted(((r.doc_id, r.item_id, r.changed) for r in found if r.doc_id != 6), key=str) == sorted(
        [(1, 7, False), (1, 7, False), (2, 7, True), (None, 7, False)], key=str
    )
    whole, partly = (next(r.n_words for r in found if r.doc_id == d) for d in (2, 6))
    assert partly < whole  # the name is changed in one place only
    assert leaks(docs, benchmark.limit(0)).count() == 0


TOM = "Tom has 5 apples. Tom buys 3 more. Tom eats 2 apples. How many apples does Tom have?"


@pytest.mark.parametrize(
    "question, text, changed",
    [
        (TOM, TOM.replace("Tom", "Ann").replace("5", "8"), True),
        ("What do bees make?", "He asked: What do bees make? Honey.", False),
        ("How many legs does a common spider have?", "Question 5 How many legs does a common spider have?", False),
        ("Add 5 kg, 7 kg, 9 kg, 12 kg and 15 kg.", "Now: Add 5 kg, 7 kg, 9 kg, 12 kg and 15 kg.", False),
    ],
)
def test_names_at_sentence_starts_and_short_questions(question, text, changed):
    questions = Questions([(1, question)])
    found = questions.leaks(text, Words(questions.vocabulary))
    assert [(f[0], f[1], f[4]) for f in found] == [(1, len(question.split()), changed)]
    assert not questions.leaks("Nothing of it is here, and Tom has none.", Words(questions.vocabulary))


def chunked(data: bytes) -> bytes:
    return b"".join(b"%x;a=b\r\n%s\r\n" % (len(data[i : i + 30]), data[i : i + 30]) for i in range(0, len(data), 30)) + b"0\r\n\r\n"


PAGE = b"<title>Bees</title><body><p>Bees make honey.<p>" + b"They fly. " * 20 + b"</body>"
BARE = zlib.compress(PAGE)[2:-4]


@pytest.mark.parametrize(
    "coding, payload",
    [
        (b"Transfer-Encoding: chunked", chunked(PAGE)),
        (b"Transfer-Encoding: chunked", PAGE),
        (b"Content-Encoding: gzip", gzip.compress(PAGE[:50]) + gzip.compress(PAGE[50:])),
        (b"Content-Encoding: gzip", PAGE),
        (b"Content-Encoding: deflate", zlib.compress(PAGE)),
        (b"Content-Encoding: deflate", BARE),
        (b"Content-Encoding: gzip\r\nTransfer-Encoding: chunked", chunked(gzip.compress(PAGE))),
        (b"Content-Encoding: br", b"\x8b\xff\x00"),
    ],
)
def test_payloads_as_the_server_sent_them(coding, payload):
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n" + coding + b"\r\n\r\n" + payload
    headers = [("WARC-Type", "response"), ("WARC-Record-ID", "<urn:uuid:1>"), ("WARC-Payload-Digest", "sha1:" + hashlib.sha1(payload).hexdigest())]
    rows = {row[1]: row for row in derive(1, format_record(headers, http))}
    assert rows["metadata"][7] is True
    if coding.endswith(b"br"):
        assert set(rows) == {"metadata"}
    else:
        assert rows["conversion"][8].startswith("Bees\nBees make honey.\nThey fly.") and b"title: Bees" in rows["metadata"][9]


def test_derived_records(spark):
    page = "<html><head><title>A &amp; B</title></head><body><script>x()</script><p>One<p>Two&nbsp;é</body></html>".encode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nX-Own: 1\r\n\r\n" + page
    headers = [("WARC-Type", "response"), ("WARC-Record-ID", "<urn:uuid:1>"), ("WARC-Target-URI", "http://a.example/"), ("WARC-Payload-Digest", "sha1:" + hashlib.sha1(page).hexdigest())]
    record = format_record(headers, http)
    other = record.replace(b"WARC-Type: response", b"WARC-Type: request")
    rows = spark.createDataFrame([(1, record), (2, None), (3, b"broken"), (4, other)], "page_id long, warc binary")
    found = {r.record_type: r for r in derived_records(rows).collect()}
    assert set(found) == {"metadata", "conversion"} and found["conversion"].text == "One\nTwo é"
    for row in found.values():
        _, own, block = parse_record(bytes(row.warc))
        assert (own["warc-refers-to"], own["warc-target-uri"], row.digest_holds) == ("<urn:uuid:1>", "http://a.example/", True)
        assert len(block) == int(own["content-length"]) + 4
    assert b"http-x-own: 1" in bytes(found["metadata"].warc) and b"title: A & B" in bytes(found["metadata"].warc)


@pytest.mark.parametrize("part", ["<a", "<a <p>", "<script", "<script>", "<!--", "<head><title>", "</script ", "<svg></sv", "&amp", "a < b > c "])
def test_broken_pages_take_seconds(part):
    started = time.monotonic()
    text = "<p>Bees</p>" + part * (5_000_000 // len(part))
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + text.encode()
    rows = derive(1, format_record([("WARC-Type", "response"), ("WARC-Record-ID", "<urn:uuid:1>")], http))
    assert rows[1][8].startswith("Bees") and time.monotonic() - started < 20


def test_hidden_parts_of_pages():
    page = "<HEAD ><title>T</title>x</head>A<!-- <p> -->B<Script a='>'>c</script >D<style>e</style>F<p>G<b>H</b> < I<br/>J <!-- K"
    assert readable_text(page) == "A B D F\nGH < I\nJ <!-- K"


def test_tables_of_numbers_take_seconds():
    # made-up numbers
    draw = random.Random(1)
    numbers = lambda n, top: " ".join(str(draw.randrange(top)) for _ in range(n))
    tables = [numbers(40, 10**6) for _ in range(50)]
    questions = Questions([(i, t) for i, t in enumerate(tables)] + [(99, "0 " * 40)])
    words = Words(questions.vocabulary)
    started = time.monotonic()
    for text in (numbers(1_500_000, 10**6), "0 " * 2_000_000, "7 8 " * 1_000_000):
        found = {leak[0]: leak for leak in questions.leaks(f"{text} {tables[3]} {text[:100]}", words)}
        assert found[3][1] == 40 and not found[3][4] and set(found) <= {3, 99}
    assert time.monotonic() - started < 60
