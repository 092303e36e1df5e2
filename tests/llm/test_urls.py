"""URL rules against a plain version, and what the trees learn from made-up URLs."""

from urllib.parse import quote

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickmart.llm.urls import Rule, host_of, judge_urls, path_of, train

RANDOM = np.random.default_rng(7)
SCHEMA = "page_id long, url string, host int, features string"
RULES = [Rule("allow", "org"), Rule("block", "a.org", "/x/"), Rule("allow", "a.org", "/x/y"), Rule("block", "com", "/de/")]


def made_up(bad):
    """Made-up URLs: bad ones are long, full of digits and parameters."""
    word = lambda n: "".join(chr(97 + int(c)) for c in RANDOM.integers(0, 26, n))
    if bad:
        return f"http://{word(9)}{RANDOM.integers(10**6)}.net/{RANDOM.integers(10**9)}?a={RANDOM.integers(10**6)}&b={word(3)}&c={RANDOM.integers(99)}"
    return f"http://{word(7)}.net/{word(5)}/{word(8)}"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(made_up(i % 3 == 0), i % 3 == 0) for i in range(1500)]
    return train(spark.createDataFrame(rows + rows[:9] + [(None, True), ("x", None)], "url string, blocked boolean"), trees=5)


def test_rules_and_parts(spark, model):
    urls = {
        None: ("", "", None), "": ("", "", None), "no scheme.org/x/": ("", "", None), "http://": ("", "", None),
        "http://A.ORG/x/y?q": ("a.org", "/x/y", "a.org/x/y"), "https://b.a.org/x/": ("b.a.org", "/x/", "a.org/x/"),
        "https://ba.org/x/": ("ba.org", "/x/", "org/"), "ftp://É.com/de/1#/": ("É.com", "/de/1", "com/de/"),
        "http://com/fr/": ("com", "/fr/", None), "http://a.org": ("a.org", "", None), "http://a.org?x=http://c.com/de/": ("a.org", "", None),
        "http://x.net/" + quote("é" * 3000): ("x.net", "/" + quote("é" * 3000), None),
    }
    rows = [(i, url, 5, "x") for i, url in enumerate([*urls, *urls])]
    found = judge_urls(spark.createDataFrame(rows, SCHEMA), RULES, model)
    assert found.columns == ["page_id", "url", "features", "host", "path", "rule", "verdict", "blocked"]
    verdicts = {"a.org/x/y": "allow", "org/": "allow", "a.org/x/": "block", "com/de/": "block"}
    rows = found.collect()
    assert len(rows) == 2 * len(urls)
    for r in rows:
        assert (r.host, r.path, r.rule) == urls[r.url]
        assert r.verdict == (verdicts[r.rule] if r.rule else "block" if r.blocked else "allow")


def test_trees_judge_unseen_urls(spark, model):
    rows = [(i, made_up(i % 2 == 0), 0, "") for i in range(400)]
    found = judge_urls(spark.createDataFrame(rows, SCHEMA), [], model).select("page_id", "verdict").collect()
    assert sum((r.verdict == "block") == (r.page_id % 2 == 0) for r in found) >= 390


@pytest.mark.parametrize("labels, verdict", [([], "allow"), ([False], "allow"), ([True], "block")])
def test_labels_of_one_kind(spark, labels, verdict):
    fitted = train(spark.createDataFrame([("http://a.net/", x) for x in labels], "url string, blocked boolean"))
    found = judge_urls(spark.createDataFrame([(1, None, 0, ""), (2, "http://b.net/", 0, "")], SCHEMA), [], fitted)
    assert {r.verdict for r in found.collect()} == {verdict}
    assert judge_urls(spark.createDataFrame([], SCHEMA), [], fitted).count() == 0


def test_host_ends_before_query(spark):
    row = spark.createDataFrame([("x://H:1?a/b",)], "url string").select(host_of(F.col("url")), path_of(F.col("url"))).first()
    assert tuple(row) == ("h:1", "")
