"""Judge web pages by their address: site rules, then the reputation of hosts.

A rule names a host and the start of a path; it holds for the host and all its
subdomains, and the longest rule that fits wins.  Pages that no rule fits are
judged by what rules said of other pages nearby.  That evidence is shrunk: a
host's share of blocked pages starts from its registered domain's, that from
its suffix's, and that from the share over all pages, as in a chain of
beta-binomial models.  A host with few judged pages thus stays close to its
domain.  A page is blocked if the host's share exceeds the limit even at the
lower bound of its posterior.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.workspace import materialize

#: Common suffixes of two labels under which domains are registered; judge_pages takes fuller lists.
SECOND_LEVEL = ("ac.uk", "co.jp", "co.nz", "co.uk", "co.za", "com.au", "com.br", "gov.uk", "org.au", "org.uk")


@dataclass(frozen=True)
class Rule:
    """``target`` is a host and the start of a path, such as ``example.com/en/``."""

    verdict: str
    target: str


def host_of(url: Column) -> Column:
    """The host as written in the url, A to Z in lower case; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matched_rule(rules: list[Rule]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.target), r.target)):
        host, slash, path = rule.target.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        found = F.when(fits, F.struct(F.lit(rule.target).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _suffix(host: Column, suffixes: Iterable[str]) -> Column:
    """The longest of ``suffixes`` that ends the host, or else its last label.

    As in the public suffix list, ``*.ck`` stands for every name right under ck,
    and ``!www.ck`` excepts one from that.
    """
    listed = set(suffixes)
    excepted = {s[1:] for s in listed if s.startswith("!")}
    found = F.substring_index(host, ".", -1)

    def last(labels: int) -> Column:
        return F.substring_index(host, ".", -labels)

    def of_size(names: set[str], labels: int) -> list[str]:
        return sorted(s for s in names if s.count(".") == labels - 1)

    most = max((s.count(".") + 1 for s in listed), default=1)
    for labels in range(2, most + 1):
        parents = [s[2:] for s in of_size(listed, labels) if s.startswith("*.")]
        fits = last(labels).isin(of_size(listed, labels)) | (last(labels - 1).isin(parents) & (last(labels) != last(labels - 1)))
        found = F.when(fits, last(labels)).otherwise(found)
    for labels in range(2, most + 1):
        found = F.when(last(labels).isin(of_size(excepted, labels)), last(labels - 1)).otherwise(found)
    return found


def _domain(host: Column, suffix: Column) -> Column:
    labels = F.size(F.split(suffix, r"\.")) + 1
    return F.array_join(F.slice(F.reverse(F.split(host, r"\.")), 1, labels), ".")


def _strength(groups: DataFrame, blocked: str, judged: str, default: float) -> float:
    """How many pages a parent's share counts for, by the method of moments.

    The more the children's shares differ beyond chance, the less their parent
    tells of them.  Without enough children to tell, the default holds.
    """
    row = groups.filter(F.col(judged) > 1).agg(
        F.count("*").alias("n"), F.sum(judged).alias("pages"), F.sum(blocked).alias("blocked"),
        F.sum(F.col(blocked) * F.col(blocked) / F.col(judged)).alias("squares"),
        F.sum(F.col(judged) * F.col(judged)).alias("sizes"),
    ).first()
    if not row["n"] or row["n"] < 3 or row["blocked"] in (0, row["pages"]):
        return default
    share = row["blocked"] / row["pages"]
    between = row["squares"] - row["pages"] * share * share
    spread = (row["pages"] - row["sizes"] / row["pages"]) * share * (1 - share)
    correlation = (between - (row["n"] - 1) * share * (1 - share)) / (spread - (row["n"] - 1) * share * (1 - share))
    return min(1000.0, max(0.5, 1 / min(0.99, max(0.001, correlation)) - 1))


def host_reputation(
    pages: DataFrame, limit: float, z: float, prior_strength: float, suffixes: Iterable[str] = SECOND_LEVEL
) -> DataFrame:
    """Per host of ``pages`` (host, verdict): its posterior share of blocked pages and a verdict."""
    hosts = pages.groupBy("host").agg(
        F.count("verdict").alias("judged"), F.count(F.when(F.col("verdict") == "block", 1)).alias("blocked")
    )
    suffix = _suffix(F.col("host"), suffixes)
    hosts = materialize(hosts.withColumn("suffix", suffix).withColumn("domain", _domain(F.col("host"), suffix)), "hosts")

    def level(table: DataFrame, name: str, keys: list[str]) -> DataFrame:
        return table.groupBy(*keys).agg(F.sum("judged").alias(f"{name}_judged"), F.sum("blocked").alias(f"{name}_blocked"))

    domains = materialize(level(hosts, "domain", ["suffix", "domain"]), "domains")
    suffixes = materialize(
        domains.groupBy("suffix").agg(F.sum("domain_judged").alias("suffix_judged"), F.sum("domain_blocked").alias("suffix_blocked")),
        "suffixes",
    )
    total = suffixes.agg(F.sum("suffix_judged").alias("judged"), F.sum("suffix_blocked").alias("blocked")).first()
    # One page of either kind is added, so that the share is never 0 or 1.
    overall = ((total["blocked"] or 0) + 1) / ((total["judged"] or 0) + 2)

    def posterior(name: str, groups: DataFrame, mean: Column, variance: Column) -> list[Column]:
        """Share and variance of a group whose parent has the given mean and variance."""
        weight = F.lit(_strength(groups, f"{name}blocked", f"{name}judged", prior_strength))
        size = F.col(f"{name}judged") + weight
        share = (F.col(f"{name}blocked") + weight * mean) / size
        own = share * (1 - share) / (size + 1)
        return [share.alias(f"{name}share"), (own + (weight / size) ** 2 * variance).alias(f"{name}variance")]

    suffixes = suffixes.select("suffix", *posterior("suffix_", suffixes, F.lit(overall), F.lit(0.0)))
    domains = domains.join(suffixes, "suffix").select(
        "suffix", "domain", *posterior("domain_", domains, F.col("suffix_share"), F.col("suffix_variance")))
    return (
        hosts.join(domains, ["suffix", "domain"])
        .select("host", "judged", "blocked", *posterior("", hosts, F.col("domain_share"), F.col("domain_variance")))
        .withColumn("lowest_share", F.col("share") - z * F.sqrt("variance"))
        .withColumn("host_verdict", F.when(F.col("lowest_share") > limit, "block").otherwise("allow"))
    )


def judge_pages(
    pages: DataFrame, rules: list[Rule], limit: float = 0.5, z: float = 1.645, prior_strength: float = 10.0,
    suffixes: Iterable[str] = SECOND_LEVEL,
) -> DataFrame:
    """Add host, path, rule, verdict and the host's reputation to every page.

    ``limit`` is the highest tolerated share of blocked pages and ``z`` the width
    of the bound in standard deviations.  Sites under one of ``suffixes``, written as
    in the public suffix list, are domains of their own.  Urls that are null or have no ``://``
    have an empty host and path and are judged as one host.  Only the columns
    page_id and url are read.
    """
    rule = matched_rule(rules)
    judged = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = judged.withColumn("found", rule).select("page_id", "host", "path", "found.rule", "found.verdict")
    reputation = materialize(host_reputation(judged, limit, z, prior_strength, suffixes), "host-reputation")
    return judged.join(reputation, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "host_verdict").alias("verdict"),
        "share", "lowest_share",
    )
