"""URL parts, rules and host reputation on small hand-made pages."""

import pytest
from pyspark.sql import functions as F

from farebox.llm import url_reputation as urls

SCHEMA = "page_id long, url string, verdict string"


def _judge(spark, pages, outcomes=(), **options):
    pages = spark.createDataFrame([(i, u, "?") for i, u in enumerate(pages)], SCHEMA)
    outcomes = spark.createDataFrame(list(outcomes), "page_id long, good int")
    return {r["page_id"]: r for r in urls.judge_urls(pages, outcomes, **options).collect()}


@pytest.mark.parametrize("url, host, path", [
    ("https://A.Example.ORG/En/1?x=/y#z", "a.example.org", "/En/1"),
    ("http://host?q=a://b/c", "host", ""), ("x://h#f/g", "h", ""), ("//h/p", "", ""), (None, "", ""), ("", "", ""),
    ("http://İ.com/a\nb", "İ.com", "/a\nb"), ("://", "", ""), ("a://b://c/d", "b:", "//c/d")])
def test_parts(spark, url, host, path):
    got = _judge(spark, [url])[0]
    assert (got["host"], got["path"]) == (host, path)


def test_rules(spark):
    got = _judge(spark, ["http://example.org/es/1", "http://m.example.org/en/12", "http://example.org/de",
                         "http://badexample.org/es/", "http://org", "http://a.com/de/x", "http://a.com/DE/x", None])
    assert [got[i]["rule"] for i in range(8)] == [
        "example.org/es/", "example.org/en/1", "org/", "org/", None, "com/de/", None, None]
    assert [got[i]["verdict"] for i in range(8)] == [
        "block", "block", "allow", "allow", "allow", "block", "allow", "allow"]


def test_reputation_needs_evidence_and_borrows_from_the_domain(spark):
    pages = ([f"http://spam.bad.net/{i}" for i in range(40)] + [f"http://fine.net/{i}" for i in range(60)]
             + ["http://new.bad.net/1", "http://new.fine.net/1"])
    got = _judge(spark, pages, [(i, int(i >= 40)) for i in range(100)], rules=())
    assert got[0]["verdict"] == "block" and got[50]["verdict"] == "allow" and got[101]["verdict"] == "allow"
    assert got[100]["good_share"] < got[101]["good_share"]
    few = _judge(spark, pages, [(0, 0), *((i, 1) for i in range(40, 100))], rules=())
    assert few[0]["verdict"] == "allow"


def test_empty(spark):
    assert _judge(spark, []) == {}
    assert urls.longest_rule(F.lit("a"), F.lit("b"), ()) is not None
