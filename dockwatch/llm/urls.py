"""Block or allow web pages by their URL.

A short list of rules decides the hosts it names. All other URLs are judged by
gradient-boosted trees over lexical features (lengths, depth, digit share,
entropy, parameters, and how often URLs with the same last host label are
blocked). The trees learn from labelled URLs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.llm.common import checkpointed, table

#: (host, path prefix, verdict)
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
#: Words in host names that mark a URL as unwanted when no other labels are at hand.
UNWANTED_WORDS = ("ads", "adult", "bets", "casino", "pills", "spam")
SAMPLE = 20_000  # labelled URLs to learn from, at most
BROADCAST_SUFFIXES = 100_000  # last host labels whose statistics are sent to all tasks, at most; more are joined by a shuffle
TREES, DEPTH = 10, 3
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = (
    "url_length", "host_length", "path_length", "depth", "host_labels", "hyphens", "digit_share",
    "parameters", "host_entropy", "suffix_rate",
)


def url_host(url: Column) -> Column:
    """Lower-case host: what lies between the first ``://`` and the next ``/``, ``?`` or ``#``; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path after the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """struct(rule, verdict) of the longest rule that fits, or null. A rule covers its host's subdomains."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def lexical_features(urls: DataFrame) -> DataFrame:
    """``urls`` (url, host, path) with the numbers that the trees look at, but for the suffix statistics."""
    url, host, path = F.coalesce("url", F.lit("")), F.col("host"), F.col("path")
    length = F.greatest(F.length(url), F.lit(1))
    count = lambda text, of: F.length(text) - F.length(F.translate(text, of, ""))
    entropy = F.expr(
        "aggregate(transform(array_distinct(split(host, '')), c -> length(host) - length(replace(host, c, ''))),"
        " 0D, (bits, n) -> bits - if(n > 0, n / length(host) * log2(n / length(host)), 0D))"
    )
    return urls.select(
        "*",
        F.length(url).cast("double").alias("url_length"),
        F.length(host).cast("double").alias("host_length"),
        F.length(path).cast("double").alias("path_length"),
        count(path, "/").cast("double").alias("depth"),
        count(host, ".").cast("double").alias("host_labels"),
        count(host, "-").cast("double").alias("hyphens"),
        (count(url, "0123456789") / length).alias("digit_share"),
        count(url, "?&").cast("double").alias("parameters"),
        F.coalesce(entropy, F.lit(0.0)).alias("host_entropy"),
        F.substring_index(host, ".", -1).alias("suffix"),
    )


class UrlModel:
    """Trees and suffix statistics learned from labelled URLs (url, label: 1 for unwanted).

    The trees learn from ``SAMPLE`` URLs at most, those with the smallest hashes;
    the statistics of suffixes, the last labels of hosts, are those of all
    labelled URLs. With labels of one kind only, or none, every URL gets the share
    of unwanted ones.
    """

    def __init__(self, labelled: DataFrame):
        named = labelled.where("url is not null and label is not null").select(
            "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), F.col("label").cast("double").alias("label")
        )
        by_suffix = checkpointed(
            named.groupBy(F.substring_index("host", ".", -1).alias("suffix")).agg(F.count("*").alias("n"), F.sum("label").alias("bad"))
        )
        total = by_suffix.agg(F.count("*").alias("suffixes"), F.coalesce(F.sum("bad") / F.sum("n"), F.lit(0.0)).alias("rate")).first()
        self.rate, self.trees = total["rate"], None
        # ten URLs of the overall kind are added to each suffix, so that rare ones stay near the average
        self.suffix_rates = by_suffix.select("suffix", ((F.col("bad") + 10 * self.rate) / (F.col("n") + 10)).alias("suffix_rate"))
        if total["suffixes"] <= BROADCAST_SUFFIXES:
            self.suffix_rates = F.broadcast(self.suffix_rates)
        if 0 < self.rate < 1:
            sample = lexical_features(named.orderBy(F.xxhash64("url"), "url", "label").limit(SAMPLE)).cache()
            if sample.agg(F.count_distinct("label")).first()[0] == 2:
                learner = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1, checkpointInterval=-1)
                self.trees = learner.fit(self._vectors(sample).select("features", "label"))
            sample.unpersist()

    def _vectors(self, featured: DataFrame) -> DataFrame:
        rated = featured.join(self.suffix_rates, "suffix", "left").fillna(self.rate, ["suffix_rate"])
        return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rated)

    def score(self, urls: DataFrame) -> DataFrame:
        """``urls`` (url, host, path and others) with ``unwanted``, the chance from 0 to 1 that a URL is."""
        if self.trees is None:
            return urls.withColumn("unwanted", F.lit(float(self.rate)))
        scored = self.trees.transform(self._vectors(lexical_features(urls)))
        return scored.select(*urls.columns, vector_to_array("probability")[1].alias("unwanted"))


def word_labels(pages: DataFrame, words: Sequence[str] = UNWANTED_WORDS) -> DataFrame:
    """(url, label) by whether a host name has one of ``words`` between dots and hyphens."""
    marked = url_host(F.col("url")).rlike(rf"(^|[.-])({'|'.join(words)})([.-]|$)")
    return pages.where("url is not null").select("url", marked.cast("int").alias("label"))


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, unwanted) of every page.

    ``verdict`` is the rule's where one fits and else ``block`` when ``unwanted``
    is over a half. A null url, or one without ``://``, has empty host and path
    and is judged by the trees. Repeated rows stay repeated.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    scored = UrlModel(labelled).score(parts)
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    by_trees = F.when(F.col("unwanted") > 0.5, "block").otherwise("allow")
    return scored.withColumn("found", rule).select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", by_trees).alias("verdict"), "unwanted",
    )


def judge_urls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on all pages, with trees that learn from the words in host names."""
    pages = table(spark, tables_dir, "pages")
    return judge_urls(pages, word_labels(pages))
