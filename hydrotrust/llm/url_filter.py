"""Verdicts on web addresses: rules first, then boosted trees on lexical features.

A rule names a host and the start of a path; it holds for the host's subdomains
too, and the longest rule that fits decides.  Addresses that rules decide are the
labelled examples from which gradient-boosted trees learn to judge the others by
their form alone.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrotrust.session import materialise

#: Most labelled addresses the trees are fitted on, those with the smallest hashes.
SAMPLE_ROWS = 20_000
FEATURES = ["n_chars", "depth", "digits", "entropy", "parameters", "host_labels", "suffix_urls", "suffix_blocked"]
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z) and path of an address; both empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, ADDRESS, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(url, ADDRESS, 2)


def matching_rule(rules: Mapping[str, str], host: Column, path: Column) -> Column:
    """The longest rule (``host/path start``) that fits, ties to the longer host; null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r.index("/"))):
        name, _, start = rule.partition("/")
        fits = (F.concat(F.lit("."), host).endswith(f".{name}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Shannon entropy in bits of the characters of a text."""
    size = F.length(text)
    share = F.transform(F.array_distinct(F.split(text, "")), lambda c: (size - F.length(F.replace(text, c, F.lit("")))) / size)
    return F.aggregate(share, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0))


def lexical_features(urls: DataFrame) -> DataFrame:
    """Features of the form of each ``url``, from it and its ``host`` and ``path``.

    ``suffix_urls`` and ``suffix_blocked`` describe the host's last label: how many
    addresses have it, and the share of its labelled ones that are blocked.
    """
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    rows = urls.select(
        "*",
        F.length(url).cast("double").alias("n_chars"),
        F.size(F.filter(F.split("path", "/"), lambda x: x != "")).cast("double").alias("depth"),
        (F.length(F.regexp_replace(url, "[^0-9]", "")) / size).alias("digits"),
        F.when(F.length(url) > 0, _entropy(url)).otherwise(0.0).alias("entropy"),
        F.regexp_count(url, F.lit(r"[?&][^=&#]+=")).cast("double").alias("parameters"),
        F.size(F.split("host", r"\.")).cast("double").alias("host_labels"),
        F.substring_index("host", ".", -1).alias("suffix"),
    )
    blocked = F.sum(F.when(F.col("label") == 1, 1).otherwise(0))
    suffixes = rows.groupBy("suffix").agg(
        F.log1p(F.count(F.lit(1))).alias("suffix_urls"), ((blocked + 1) / (F.count("label") + 2)).alias("suffix_blocked")
    )
    return rows.join(suffixes, "suffix").drop("suffix")


def judge_urls(pages: DataFrame, rules: Mapping[str, str], sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row's ``url``.

    ``rules`` maps each rule to ``allow`` or ``block``.  Without a fitting rule
    ``rule`` is null, and the trees decide; ``blocked`` is their probability.  If
    the rules label addresses of one kind only, the others are allowed.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rows = rows.withColumn("rule", matching_rule(rules, F.col("host"), F.col("path")))
    barred = [r for r, verdict in rules.items() if verdict == "block"]
    label = F.when(F.col("rule").isNotNull(), F.col("rule").isin(barred).cast("double"))
    rows = materialise(lexical_features(rows.withColumn("label", label)), "url_features")
    sample = rows.where("label is not null").orderBy(F.xxhash64("url"), "page_id").limit(sample_rows)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    sample = materialise(vectors.transform(sample).select("label", "features"), "labelled_urls")
    blocked = F.lit(0.0)
    judged = rows
    if sample.select("label").distinct().count() == 2:
        model = GBTClassifier(maxIter=10, maxDepth=4, seed=1).fit(sample)
        judged = model.transform(vectors.transform(rows))
        blocked = vector_to_array("probability")[1]
    verdict = F.when(F.col("label") == 1, "block").when(F.col("label") == 0, "allow")
    verdict = verdict.otherwise(F.when(blocked >= 0.5, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), blocked.alias("blocked"))
