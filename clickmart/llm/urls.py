"""Filter URLs: a rule list decides where it applies, gradient-boosted trees decide the rest.

The trees see only the URL's text: its length, path depth, share of digits, character entropy
and number of parameters, and how often labelled URLs under the same host suffixes were blocked.

Defined cases: a null URL, or one without ``://``, has an empty host and path and fits no rule;
the trees judge it like any other. Without labelled URLs of both kinds every URL gets the
verdict of the kind there is, or is allowed. Repeated rows and extra columns are kept; columns
named like a result are replaced. An empty table gives an empty result.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.llm.text import kept

FEATURES = ["url_length", "depth", "digit_ratio", "entropy", "parameters", "top_level_blocked", "domain_blocked"]
# A suffix counts like this many URLs of the overall share on top of its own.
PRIOR_WEIGHT = 20.0


@dataclass(frozen=True)
class Rule:
    """``verdict`` for every URL of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass
class UrlModel:
    """Trees, the blocked share of each host suffix, and the share of all labelled URLs."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    blocked: float


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """(rule, verdict) of the longest rule that fits, null if none does."""
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r.host + r.path), r.host)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        named = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found.append(F.when(fits, named))
    return F.coalesce(*found, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _lexical(urls: DataFrame) -> DataFrame:
    """The URL's own features, and the two host suffixes that statistics are kept for."""
    url, host = F.coalesce("url", F.lit("")), host_of(F.col("url"))
    length = F.length(url)
    share = lambda c: (length - F.length(F.replace(url, c, F.lit("")))) / length
    entropy = F.aggregate(F.array_remove(F.array_distinct(F.split(url, "")), ""), F.lit(0.0),
                          lambda total, c: total - share(c) * F.log2(share(c)))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    return urls.withColumns({
        "url_length": length.cast("double"),
        "depth": F.regexp_count(path_of(F.col("url")), F.lit("/[^/]")).cast("double"),
        "digit_ratio": F.coalesce(F.try_divide(F.regexp_count(url, F.lit("[0-9]")), length), F.lit(0.0)),
        "entropy": entropy,
        "parameters": F.regexp_count(query, F.lit("[^&]+")).cast("double"),
        "top_level": F.substring_index(host, ".", -1),
        "domain": F.substring_index(host, ".", -2),
    })


def _features(urls: DataFrame, suffixes: DataFrame, blocked: float) -> DataFrame:
    """``urls`` with a vector of all features; suffixes not seen in training count as average."""
    urls = _lexical(urls)
    for level in ("top_level", "domain"):
        # No more suffixes than sampled URLs.
        known = suffixes.where(F.col("level") == level).select(F.col("suffix").alias(level), F.col("share").alias(f"{level}_blocked"))
        urls = urls.join(F.broadcast(known), level, "left").fillna(blocked, [f"{level}_blocked"])
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(urls)


def train(labelled: DataFrame, max_urls: int = 20_000, trees: int = 20, depth: int = 4, seed: int = 11) -> UrlModel:
    """Learn from (url, blocked); a URL labelled both ways counts as blocked.

    At most about ``max_urls`` different URLs are used, drawn by hash. Half of them give the
    suffix statistics and the other half the trees, so that trees don't trust statistics of the
    URLs they learn from.
    """
    distinct = labelled.where("url is not null and blocked is not null").groupBy("url").agg(F.max("blocked").alias("blocked"))
    distinct = kept(distinct, "urls-labelled")
    drawn = F.pmod(F.xxhash64(F.lit(seed), "url"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, max_urls / max(distinct.count(), 1)))
    sample = distinct.where(drawn).withColumn("half", F.pmod(F.xxhash64("url"), F.lit(2)))
    sample = kept(sample.coalesce(1), "urls-sample")
    counts = sample.agg(F.count_if("blocked").alias("blocked"), F.count(F.lit(1)).alias("n")).first()
    blocked = counts["blocked"] / max(counts["n"], 1)

    levels = F.explode(F.create_map(F.lit("top_level"), "top_level", F.lit("domain"), "domain")).alias("level", "suffix")
    suffixes = _lexical(sample.where("half = 0")).select("blocked", levels).groupBy("level", "suffix").agg(
        ((F.count_if("blocked") + PRIOR_WEIGHT * blocked) / (F.count(F.lit(1)) + PRIOR_WEIGHT)).alias("share"))
    suffixes = kept(suffixes, "urls-suffixes")
    if blocked in (0.0, 1.0):
        return UrlModel(None, suffixes, blocked)
    rows = _features(sample.where("half = 1"), suffixes, blocked).select("features", F.col("blocked").cast("double").alias("label"))
    fitted = GBTClassifier(maxIter=trees, maxDepth=depth, seed=seed).fit(rows) if rows.count() else None
    return UrlModel(fitted, suffixes, blocked)


def judge_urls(pages: DataFrame, rules: Sequence[Rule], model: UrlModel) -> DataFrame:
    """``pages`` with host, path, rule, verdict and the trees' own verdict as ``blocked``."""
    added = ["host", "path", "rule", "verdict", "blocked"]
    names = [F.col(f"page.`{c}`") for c in pages.columns if c not in added]
    urls = pages.select(F.struct(*pages.columns).alias("page"), "url")
    if model.trees is None:
        judged = urls.withColumn("blocked", F.lit(model.blocked > 0.5))
    else:
        judged = model.trees.transform(_features(urls, model.suffixes, model.blocked))
        judged = judged.withColumn("blocked", F.col("prediction") == 1)
    judged = judged.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    found = rule_for(F.col("host"), F.col("path"), rules)
    verdict = F.coalesce(found["verdict"], F.when(F.col("blocked"), "block").otherwise("allow"))
    return judged.select(*names, "host", "path", found["rule"].alias("rule"), verdict.alias("verdict"), "blocked")
