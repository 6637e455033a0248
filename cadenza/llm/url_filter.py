"""Judge URLs by rules for hosts and paths, and by a list of unwanted URLs.

The list is compared by canonical form.  A blocked Bloom filter lets possible
hits pass to an exact join, so only few rows are shuffled and no false
positive stays.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.bloom import blocks_for, build_filter, probe


class UrlRule(NamedTuple):
    """Applies to ``host`` with its subdomains where a path starts with ``path``."""

    verdict: str  # allow or block
    host: str
    path: str


UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, in lower case (A-Z); else empty."""
    return F.translate(_after(url, r"^([^/?#]*)"), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to the next ? or #."""
    return _after(url, r"^[^/?#]*([^?#]*)")


def _after(url: Column, pattern: str) -> Column:
    at = F.instr(url, "://")
    return F.coalesce(F.when(at > 0, F.regexp_extract(url.substr(at + 3, F.length(url)), pattern, 1)), F.lit(""))


#: Names of query parameters that tell where a visitor came from, not which page it is.
TRACKING = r"^(utm_[^=]*|gclid|dclid|gbraid|wbraid|fbclid|msclkid|yclid|igshid|mc_cid|mc_eid)(=|$)"


def url_query(url: Column) -> Column:
    """What stands between the first ? after the host and the next #."""
    return _after(url, r"^[^?#]*\?([^#]*)")


def canonical_url(url: Column) -> Column:
    """Host, path and query: without scheme, www. or m., port, fragment, index page and closing slash.

    The query's parameters are sorted, and those for tracking left out.
    """
    host = F.regexp_replace(F.regexp_replace(url_host(url), r":\d*$", ""), r"^(www|m)\.", "")
    path = F.regexp_replace(url_path(url), r"(/index)?(\.html?)?/*$", "")
    told = F.array_sort(F.filter(F.split(url_query(url), "&"), lambda part: (part != "") & ~part.rlike(TRACKING)))
    query = F.when(F.size(told) > 0, F.concat(F.lit("?"), F.array_join(told, "&"))).otherwise("")
    return F.when(host != "", F.concat(host, path, query))


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest rule (host and path together) that fits, as a struct of rule and verdict; else NULL.

    Of equally long rules the first counts.
    """
    longest = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(reversed(rules), key=lambda r: len(r.host) + len(r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        longest = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(longest)
    return longest


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url).

    A rule's verdict comes first; where none fits, a URL is blocked if its
    canonical form is that of a ``listed`` one (url), and allowed otherwise.
    Returns page_id, host, path, rule (NULL where none fits) and verdict.  A
    NULL url or one without :// has an empty host and path, fits no rule and is
    allowed.  Repeated rows are judged each.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), canonical_url(F.col("url")).alias("canonical"))
    ruled = parts.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    blocks = blocks_for(listed.count())
    listed = listed.select(canonical_url(F.col("url")).alias("canonical")).where("canonical is not null").distinct()
    keys = build_filter(listed.select(F.xxhash64("canonical").alias("key")), "key", blocks)
    open_ = ruled.withColumn("key", F.when(F.col("match").isNull(), F.xxhash64("canonical")))
    probed = probe(open_, F.col("key"), keys, "maybe", blocks)
    settled = probed.where(~F.col("maybe")).withColumn("hit", F.lit(False))
    confirmed = (probed.where("maybe").join(listed.withColumn("hit", F.lit(True)), "canonical", "left")
                 .select(*probed.columns, F.coalesce("hit", F.lit(False)).alias("hit")))
    return settled.unionByName(confirmed).select(
        "page_id", "host", "path", "match.rule",
        F.coalesce("match.verdict", F.when(F.col("hit"), "block").otherwise("allow")).alias("verdict"))
