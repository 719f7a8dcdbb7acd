"""Allows or blocks web pages by rules for hosts and paths, else by the reputation of their host.

A host's share of bad pages is estimated from labelled pages. Few labels say little, so each estimate
is shrunk towards the next larger group: the host towards its registered domain, that towards its
public suffix, that towards all pages. Each step is a beta-binomial posterior whose prior is centred on
the larger group; how strongly it pulls is estimated from how much the groups differ. A host is blocked
only if even the lower bound of its share is high. Everything is built from SQL functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BAD_SHARE = 0.5
DEVIATIONS = 1.645  # of the posterior between its mean and the bound: 95 % one-sided
#: Public suffixes of two labels; any other suffix is the last label.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "com.br", "com.mx", "co.in", "co.za")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

Rule = tuple[str, str]  # verdict (allow or block) and host with path, such as ("block", "example.com/en/")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both are empty without ``://`` or for null."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def first_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule (struct of rule and verdict) whose host is ``host`` or a parent domain of it and
    whose path begins ``path``; null if none does."""
    found: Column = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        own, slash, start = rule.partition("/")
        fits = ((host == own) | host.endswith("." + own)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _groups(host: Column) -> tuple[Column, Column]:
    """Registered domain and public suffix."""
    name = F.regexp_replace(host, r":[0-9]*$", "")
    suffix = F.when(F.substring_index(name, ".", -2).isin(*LONG_SUFFIXES), F.substring_index(name, ".", -2)).otherwise(F.substring_index(name, ".", -1))
    return F.when(F.substring_index(name, ".", -2) == suffix, F.substring_index(name, ".", -3)).otherwise(F.substring_index(name, ".", -2)), suffix


def _pull(groups: DataFrame) -> float:
    """Strength of the prior, as a number of pages, from groups with ``n`` pages, ``bad`` ones and the
    ``parent`` share: the less the groups differ beyond chance, the stronger."""
    spread, chance, pages = (
        F.sum(F.col("n") * (F.col("bad") / F.col("n") - F.col("parent")) ** 2),
        F.sum(F.col("parent") * (1 - F.col("parent"))),
        F.sum((F.col("n") - 1) * F.col("parent") * (1 - F.col("parent"))),
    )
    row = groups.where("n > 0").agg(spread.alias("spread"), chance.alias("chance"), pages.alias("pages")).first()
    if not row.pages or row.spread <= row.chance:
        return 1e4
    alike = min(1.0, (row.spread - row.chance) / row.pages)
    return min(max((1 - alike) / alike, 1.0), 1e4)


def host_shares(pages: DataFrame) -> DataFrame:
    """``host``, ``n`` labelled pages, posterior ``share`` of bad pages and its lower ``bound``.

    ``pages`` has ``host`` and ``bad`` (true, false or null for pages without a label)."""
    domain, suffix = _groups(F.col("host"))
    hosts = pages.groupBy("host").agg(F.count("bad").alias("n"), F.count(F.when(F.col("bad"), 1)).alias("bad"))
    hosts = hosts.withColumns({"domain": domain, "suffix": suffix})
    total = hosts.agg(F.sum("n"), F.sum("bad")).first()
    level = hosts.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    level = level.withColumn("parent", F.lit((total[1] or 0) / total[0] if total[0] else 0.0))

    def shrunk(groups: DataFrame) -> DataFrame:
        pull = _pull(groups)
        return groups.withColumn("pages", F.col("n") + pull).withColumn("share", (F.col("bad") + pull * F.col("parent")) / F.col("pages"))

    above = shrunk(level).select("suffix", F.col("share").alias("parent"))
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    above = shrunk(domains.join(above, "suffix")).select("domain", F.col("share").alias("parent"))
    rated = shrunk(hosts.join(above, "domain"))
    error = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("pages") + 1))
    return rated.select("host", "n", "share", (F.col("share") - DEVIATIONS * error).alias("bound"))


def judged_pages(pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` (or null), ``verdict`` (allow or block), ``share``.

    ``outcomes`` has ``page_id`` and ``bad``; null or unknown ids and null outcomes say nothing, and of
    repeated ids one bad outcome makes the page bad. Pages without a host share one reputation.
    Repeated pages and null page ids keep their rows; other columns are ignored.
    """
    host, path = url_parts(F.col("url").cast("string"))
    seen = pages.select("page_id", host.alias("host"), path.alias("path"))
    known = outcomes.where("page_id is not null").groupBy("page_id").agg(F.max("bad").alias("bad"))
    shares = host_shares(seen.join(known, "page_id", "left"))
    rule = first_rule(F.col("host"), F.col("path"), rules)
    own = F.when(F.col("bound") > BAD_SHARE, "block").otherwise("allow")
    judged = seen.join(shares, "host", "left").withColumn("first", rule)
    return judged.select("page_id", "host", "path", F.col("first.rule").alias("rule"), F.coalesce("first.verdict", own).alias("verdict"), "share")
