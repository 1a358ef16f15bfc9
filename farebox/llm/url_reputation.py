"""URL filtering: explicit rules first, then the reputation of the page's host.

A host's reputation is the posterior share of good pages on it. Most hosts
have few labelled pages, so each level borrows from the one above: the
suffix from the whole crawl, the registered domain from its suffix, the host
from its domain. How much is borrowed is itself estimated from how far the
groups of a level differ (an empirical-Bayes beta-binomial model).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.corpus import read_table

#: Rules as (host and path, verdict); a rule holds for the host and its subdomains.
CRAWL_RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
#: Suffixes of two labels under which registered domains have three.
TWO_LABEL_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "com.br", "co.jp", "co.nz", "co.za")
LEVELS = ("suffix", "domain", "host")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or null. The rules are a short policy list."""
    fits = []
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        rule_host, slash, rest = rule.partition("/")
        on_host = (host == rule_host) | F.endswith(host, F.lit(f".{rule_host}"))
        fits.append(F.when(on_host & F.startswith(path, F.lit(slash + rest)),
                           F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def _levels(host: Column) -> dict[str, Column]:
    two = F.substring_index(host, ".", -2)
    wide = two.isin(*TWO_LABEL_SUFFIXES)
    return {"suffix": F.when(wide, two).otherwise(F.substring_index(host, ".", -1)),
            "domain": F.when(wide, F.substring_index(host, ".", -3)).otherwise(two),
            "host": host}


def host_reputation(pages: DataFrame, outcomes: DataFrame, bound_z: float = 1.645) -> DataFrame:
    """Posterior share of good pages for every host.

    ``pages`` has page_id and host; ``outcomes`` has page_id and good (0/1,
    null: unknown). Returns host, labelled, good_share (posterior mean) and
    good_at_most (its upper bound, ``bound_z`` standard deviations up). A host
    without labelled pages has its domain's mean and a wide bound. Without any
    outcome at all every host has share 0.5 and bound 1.
    """
    known = (outcomes.filter(F.col("good").isin(0, 1) & F.col("page_id").isNotNull())
             .groupBy("page_id").agg(F.min("good").alias("good")))
    hosts = (pages.join(known, "page_id", "left").groupBy("host")
             .agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("k")))
    hosts = hosts.select("n", "k", *[c.alias(name) for name, c in _levels(F.col("host")).items()])
    strength, base = _prior_strengths(hosts)
    mean = F.lit(base)
    table = hosts
    for level in LEVELS[:-1]:
        totals = hosts.groupBy(level).agg(F.sum("n").alias(f"{level}_n"), F.sum("k").alias(f"{level}_k"))
        table = table.join(totals, level)
    for level in LEVELS:
        n, k = (F.col("n"), F.col("k")) if level == "host" else (F.col(f"{level}_n"), F.col(f"{level}_k"))
        mean = (k + strength[level] * mean) / (n + strength[level])
    spread = F.sqrt(mean * (1 - mean) / (F.col("n") + strength["host"] + 1))
    return table.select("host", F.col("n").alias("labelled"), mean.alias("good_share"),
                        F.least(mean + bound_z * spread, F.lit(1.0)).alias("good_at_most"))


def _prior_strengths(hosts: DataFrame) -> tuple[dict[str, float], float]:
    """Prior weight in pages at each level, by the method of moments, and the overall share of good pages.

    Groups that differ no more than chance allows give a strong prior, groups
    that differ widely a weak one. Only one row of sums per level is collected.
    """
    total = hosts.agg(F.sum("n").alias("n"), F.sum("k").alias("k")).first()
    if not total["n"]:
        return dict.fromkeys(LEVELS, 1.0), 0.5
    base = total["k"] / total["n"]
    noise = max(base * (1 - base), 1e-9)
    strength = {}
    for level in LEVELS:
        groups = hosts.groupBy(level).agg(F.sum("n").alias("n"), F.sum("k").alias("k")).filter("n > 0")
        s = groups.agg(F.count("*").alias("groups"), F.sum(F.col("n") * F.col("n")).alias("squares"),
                       F.sum(F.col("n") * F.pow(F.col("k") / F.col("n") - base, 2)).alias("between")).first()
        free = s["groups"] - 1
        room = total["n"] - s["squares"] / total["n"] - free
        share = (s["between"] / noise - free) / room if room > 0 else 0.0
        share = min(max(share, 1e-3), 0.5)
        strength[level] = (1 - share) / share
    return strength, base


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]] = CRAWL_RULES,
               least_good: float = 0.5) -> DataFrame:
    """A verdict for every page url.

    The longest fitting rule decides. Without one, a page is blocked when even
    the upper bound of its host's share of good pages is under ``least_good``.

    Returns one row per input row: page_id, host, path, rule, verdict, and the
    host's good_share and good_at_most. A null url, or one without ``://``,
    has an empty host and path, and is judged like any other host. Repeated
    rows repeat; other columns are ignored; empty tables give an empty result.
    """
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    reputation = host_reputation(urls, outcomes)
    fit = longest_rule(F.col("host"), F.col("path"), rules)
    by_host = F.when(F.col("good_at_most") < least_good, "block").otherwise("allow")
    return (urls.withColumn("fit", fit).join(reputation, "host", "left")
            .select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                    F.coalesce("fit.verdict", by_host).alias("verdict"), "good_share", "good_at_most"))


def verdicts_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every crawled page with its verdict. A page's outcome is the quality label filed under its id."""
    labels = read_table(spark, folder, "labels")
    outcomes = labels.select(F.col("doc_id").alias("page_id"), F.col("quality").alias("good"))
    return judge_urls(read_table(spark, folder, "pages"), outcomes)
