"""Quality rules for documents, applied as a short-circuit cascade.

Every document gets a few base measures. The other rules run in the order that
rejects most documents per second of work: each rule's cost and the share that
it rejects are estimated on a sample, and a document leaves the cascade at the
first rule it fails. The order changes the work, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.llm.common import checkpointed, table, with_computed

SYMBOLS = "#*$%&|<>"
WINDOW = 5  # words
MIN_WORDS, MAX_REPEAT_PERCENT = 10, 20
SAMPLE = 2_000  # documents that costs and selectivities are measured on, about
#: name -> condition under which a document is rejected, over ``text`` and the measures
RULES = {
    "symbols": "n_symbols > 0.1 * n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "repeated_lines": "n_dup_lines > 0.3 * size(split(text, '\n'))",
    "capitals": "text = upper(text) and text <> lower(text)",
    "few_letters": "length(regexp_replace(text, '[^\\\\p{L}]', '')) < 0.5 * length(text)",
}
WHITE_SPACE = ("\t", "\n", "\x0b", "\x0c", "\r")


def measured(docs: DataFrame) -> DataFrame:
    """(doc_id, text, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) of every row.

    Words are what ASCII white space separates. ``n_repeat_words`` counts the
    words that lie in five-word windows found twice or more in the text. A null
    text counts as empty and has zeros throughout.
    """
    text = F.coalesce("text", F.lit(""))
    spaced, plain = text, text
    for c in WHITE_SPACE:
        spaced = F.replace(spaced, F.lit(c), F.lit(" "))
    for c in SYMBOLS:
        plain = F.replace(plain, F.lit(c), F.lit(""))
    rows = with_computed(
        docs.select("doc_id", text.alias("text")),
        spaced=spaced,
        n_symbols=F.octet_length(text) - F.octet_length(plain),
        lines=F.expr(r"filter(split(text, '\n'), line -> line rlike '[^\\x20\\x09-\\x0D]')"),
    )
    # words of a document are compared by their 64-bit hashes from here on
    rows = with_computed(rows, words=F.expr("transform(array_remove(split(spaced, ' '), ''), w -> xxhash64(w))"))
    starts = ", ".join(f"slice(words, {i + 1}, size(words) - {WINDOW - 1})" for i in range(WINDOW))
    rows = with_computed(
        rows,
        windows=F.expr(
            f"case when size(words) > {WINDOW} then transform(arrays_zip({starts}), w -> xxhash64(w)) else array() end"
        ),
    )
    # where a window repeats: the windows' hashes in order, each with its position
    rows = with_computed(rows, repeats=F.size(F.array_distinct("windows")) < F.size("windows"))
    rows = with_computed(
        rows,
        ordered=F.expr("sort_array(transform(if(repeats, windows, array()), (w, i) -> struct(w as hash, i as at)))"),
    )
    # positions of windows that equal a neighbour in that order, then the words from each to the next one, five at most
    places = with_computed(
        rows,
        places=F.expr(
            "sort_array(transform(filter(ordered, (o, k) ->"
            " o.hash <=> get(ordered, k - 1).hash or o.hash <=> get(ordered, k + 1).hash), o -> o.at))"
        ),
    )
    covered = F.expr(
        f"aggregate(transform(places, (p, k) -> least({WINDOW}, coalesce(get(places, k + 1) - p, {WINDOW}))), 0L, (sum, n) -> sum + n)"
    )
    return places.select(
        "doc_id",
        "text",
        F.size("words").cast("long").alias("n_words"),
        (F.length("spaced") - F.octet_length("spaced") + F.octet_length(F.replace("spaced", F.lit(" "), F.lit(""))))
        .cast("long")
        .alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"),
    )


def rule_order(docs: DataFrame, rules: Mapping[str, str]) -> list[str]:
    """Names of ``rules``, from the most rejected documents per second on a sample to the fewest."""
    rows = docs.count()
    sample = checkpointed(measured(docs.sample(min(1.0, SAMPLE / max(rows, 1)), seed=1)))
    gain = {}
    for name, rule in rules.items():
        rejected = sample.agg(F.count_if(F.expr(rule)))
        began = time.perf_counter()
        gain[name] = rejected.first()[0] / (time.perf_counter() - began)
    return sorted(rules, key=lambda name: -gain[name])


def judge_quality(docs: DataFrame, rules: Mapping[str, str] = RULES) -> DataFrame:
    """The measures of every document with ``base_failed``, ``kept`` and ``failed_rule``.

    ``base_failed`` marks documents of under ten words, or with over a fifth of
    their words in repeated windows. The others are kept unless a rule rejects
    them; ``failed_rule`` is the first one in the cascade's order that did. A
    null text is a document without words. Repeated rows stay repeated.
    """
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    failed = F.lit(None).cast("string")
    for name in reversed(rule_order(docs, rules)):
        failed = F.when(F.expr(rules[name]), name).otherwise(failed)
    judged = measured(docs).withColumn("base_failed", base)
    judged = judged.withColumn("failed_rule", F.when(~F.col("base_failed"), failed))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("failed_rule").isNull()).alias("kept"), "failed_rule",
    )


def judge_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdicts on all documents."""
    return judge_quality(table(spark, tables_dir, "documents"))
