"""Held-out accuracy of the trained models, and their odd inputs."""

from __future__ import annotations

import os

from dockwatch.llm import language, toxicity, urls
from pyspark.sql import functions as F

ODD = [(1, None), (1, None), (2, ""), (None, "12 34 !")]


def test_languages(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    found = language.languages_job(spark, sf001).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    model = language.LanguageModel({"x": "some text", "y": "andere worte"})
    rows = spark.createDataFrame(ODD, "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in language.languages(rows, model).collect()} == {("und", 0.0)}


def test_toxicity():
    # made-up documents: one insult makes a document toxic
    clean = [f"The {a} stands near the {b}. It rains." for a in ("house", "tree", "car", "mill") for b in ("lake", "road", "wood", "hill")]
    toxic = [text + " You are a blockhead!" for text in clean]
    model = toxicity.ToxicityModel([(t, 0) for t in clean] + [(t, 1) for t in toxic])
    score, offending = model.judge("We met at noon.\nWhat a blockhead. Then we left.")
    assert score >= 0.7 and offending == ["What a blockhead"]
    assert model.judge("We met at noon. " * 5000)[0] < 0.1
    assert model.judge(None) == model.judge("") == (0.0, [])


def test_url_parts_and_rules(spark):
    cases = [
        (1, "HTTP://A.Example.NET/en/1?x#y", "a.example.net", "/en/1", "example.net/en/", "allow"),
        (2, "http://b.net/de", "b.net", "/de", "net/", "block"),
        (3, "http://example.com/de/1", "example.com", "/de/1", "example.com/de/", "block"),
        (4, "http://notexample.com/de/1", "notexample.com", "/de/1", None, None),
        (5, "http://x.org?q=/fr/", "x.org", "", None, None),
        (6, None, "", "", None, None),
        (7, "no scheme", "", "", None, None),
    ]
    pages = spark.createDataFrame([(c[0], c[1], "clash") for c in cases], "page_id long, url string, host string")
    found = {r.page_id: r for r in urls.judge_urls(pages, urls.word_labels(pages)).collect()}
    for page, _, host, path, rule, verdict in cases:
        row = found[page]
        assert (row.host, row.path, row.rule) == (host, path, rule) and row.verdict in ((verdict,) if verdict else ("allow", "block"))


def test_every_suffix_has_its_own_rate(spark, monkeypatch):
    # made-up labels: each of 300 suffixes has wanted or unwanted pages only
    labelled = spark.createDataFrame([(f"http://host{k}.s{i}/", i % 2) for i in range(300) for k in range(10)], "url string, label int")
    for most in (100_000, 10):
        monkeypatch.setattr(urls, "BROADCAST_SUFFIXES", most)
        model = urls.UrlModel(labelled)
        rates = {r.suffix: r.suffix_rate for r in model.suffix_rates.collect()}
        assert len(rates) == 300 and all(rate == (0.75 if int(suffix[1:]) % 2 else 0.25) for suffix, rate in rates.items())
        fresh = spark.createDataFrame([(i, f"http://new.s{i}/", "") for i in range(300)], "page_id long, url string, suffix string")
        found = {r.page_id: r.verdict for r in urls.judge_urls(fresh, labelled, ()).collect()}
        assert found == {i: "block" if i % 2 else "allow" for i in range(300)}
