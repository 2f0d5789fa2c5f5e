"""Judge page urls by rules for hosts and paths, and by their hosts' reputation where no rule fits.

The reputation of a host comes from the outcomes of its pages. Its prior is the rate of its registered
domain, whose prior is that of its suffix, so new hosts start where their relatives stand. A host is
blocked when even the lower bound of its failure rate is far above the usual rate, or above one half.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .reputation import posterior, prior_strength
from .store import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Words of trades that fill the web with worthless pages: gambling, pills, adult content, advertising.
_TRADES = (r"(?i)(?<![a-z])(?:casinos?|poker|jackpots?|betting|bets|slots|pills|viagra|cialis|porno?|xxx|adult|escorts?"
           r"|spam|ads|adserver|payday|warez)(?![a-z])")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The path with its leading slash; empty where the url has none."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule (``host/path``) and its verdict, null where none fits.

    A rule holds for its host and all subdomains, on paths that begin with the rule's own.
    """
    rule = verdict = F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: len(r[0])):
        name, slash, rest = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def host_reputation(outcomes: DataFrame, times: float = 2.0, bound: float = 2.0) -> DataFrame:
    """``host, rate, lowest, blocked`` of every host in ``outcomes`` (``host, failed`` boolean, null: unknown).

    ``lowest`` lies ``bound`` standard deviations below the shrunk rate. A host is blocked where that is more
    than ``times`` the rate of all pages, or more than one half. Unknown outcomes count for nothing.
    """
    counts = outcomes.groupBy("host").agg(F.count("failed").alias("n"), F.coalesce(F.sum(F.col("failed").cast("long")), F.lit(0)).alias("failed"))
    hosts = stored(counts.withColumn("domain", F.substring_index("host", ".", -2)).withColumn("suffix", F.substring_index("host", ".", -1)))
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("failed").alias("failed"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("failed").alias("failed"))
    total = suffixes.agg(F.sum("failed") / F.nullif(F.sum("n"), F.lit(0))).first()[0]

    def shrunk(level: DataFrame, mean: Column) -> tuple[Column, Column]:
        return posterior(F.col("failed"), F.col("n"), mean, prior_strength(level.where("n > 0")))

    suffixes = suffixes.select("suffix", shrunk(suffixes, F.lit(float(total or 0)))[0].alias("prior"))
    domains = domains.join(suffixes, "suffix").select("domain", shrunk(domains, F.col("prior"))[0].alias("prior"))
    rate, deviation = shrunk(hosts, F.col("prior"))
    return (hosts.join(domains, "domain").select("host", rate.alias("rate"), (rate - bound * deviation).alias("lowest"))
            .withColumn("blocked", F.col("lowest") > min(0.5, times * float(total or 0))))


def page_failed(url: Column, html: Column, junk: float = 0.05) -> Column:
    """Whether a page is worthless; null where it has no text and its url says nothing.

    It is when its url names one of the trades, when its text names them three times and at least once in 200
    characters, or when more than ``junk`` of the text is symbols. Bars don't count, as tables are full of them.
    """
    text = F.regexp_replace(html, r"(?s)<(script|style)\b.*?</\1>|<[^>]*>|&\w+;", " ")
    size, named = F.nullif(F.length(text), F.lit(0)), F.regexp_count(text, F.lit(_TRADES))
    symbols = F.length(text) - F.length(F.translate(text, "#*$%!", ""))
    return F.coalesce(url.rlike(_TRADES), F.lit(False)) | ((named >= 3) & (200 * named >= size)) | (symbols > junk * size)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], labelled: DataFrame | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every page; ``verdict`` is ``allow`` or ``block``.

    ``labelled`` holds known outcomes of pages (``url, failed`` boolean), which need not be among ``pages``; hosts
    without any take the rate of their domain or suffix. Without it, outcomes are those of ``page_failed``. Null urls
    have an empty host, which gets a reputation like any other. Repeated rows are all returned.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    failed = page_failed(F.concat(host, path), F.col("html")) if labelled is None else F.lit(None).cast("boolean")
    seen = stored(pages.select("page_id", host.alias("host"), path.alias("path"), failed.alias("failed")))
    outcomes = seen.select("host", "failed")
    if labelled is not None:  # hosts of all pages take part, so that those without outcomes get their relatives' rate
        outcomes = outcomes.unionByName(labelled.select(host.alias("host"), "failed"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    return (seen.join(host_reputation(outcomes).select("host", "blocked"), "host", "left")
            .select("page_id", "host", "path", rule.alias("rule"),
                    F.coalesce(verdict, F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict")))
