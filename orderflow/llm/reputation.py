"""URL filters: written rules first, then the reputation of the page's host.

A host's reputation is the share of its labelled pages that turned out bad, shrunk by empirical
Bayes: a beta prior fitted to the suffixes of all hosts, then to the registered domains below each
suffix, then to the hosts below each domain. Hosts with few labels stay near their domain's share,
and a host is blocked only if even the lower end of its posterior is above the limit. Everything
here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.storage import stored

#: (host, path, verdict) of rules that hold for a host and its subdomains.
Rule = tuple[str, str, str]
#: Share of bad pages above which a host is blocked, and the posterior's lower end in standard deviations.
BAD_SHARE, DEVIATIONS = 0.5, 1.645
#: Prior weights in pages; without any spread between groups the upper one holds.
LEAST_WEIGHT, MOST_WEIGHT = 2.0, 1000.0

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, _ADDRESS, 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for null and for addresses without ``://``."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """``struct<rule, verdict>`` of the longest rule that fits, or null. Equal lengths: the longer host wins."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: (len(r[0] + r[1]), len(r[0]))):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _shrunk(counts: DataFrame, prior: Column) -> DataFrame:
    """Add ``mean`` and ``weight`` of each group's posterior, given the share its parent expects.

    The prior's weight in pages comes from the spread of the groups' shares around their parents'
    (method of moments): the less they differ, the more it weighs.
    """
    counts = counts.withColumn("prior", prior)
    share = F.col("bad") / F.col("pages")
    inner = F.col("prior") * (1 - F.col("prior"))
    spread = counts.agg(
        F.sum(F.col("pages") * F.pow(share - F.col("prior"), 2)).alias("between"),
        F.sum(inner).alias("chance"), F.sum(F.col("pages") * inner).alias("within")).first()
    between, chance, within = (x or 0.0 for x in spread)
    # Of the groups' spread, binomial chance explains `chance`; the rest is real difference.
    differs = (between - chance) / within if within else 0.0
    weight = min(MOST_WEIGHT, max(LEAST_WEIGHT, 1 / differs - 1)) if differs > 0 else MOST_WEIGHT
    return (counts.withColumn("weight", F.col("pages") + F.lit(weight))
            .withColumn("mean", (F.col("bad") + F.lit(weight) * F.col("prior")) / F.col("weight")))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior of every labelled host: ``host``, ``bad_share``, ``bad_share_low`` and ``labelled``.

    ``outcomes`` has ``host`` and ``bad`` (0 or 1) per labelled page; rows with a null in either are
    left out. The registered domain is taken to be the last two labels of the host and the suffix
    the last one. The driver gets three sums per level. Without outcomes the result is empty.
    """
    hosts = (outcomes.filter("host is not null and bad is not null").groupBy("host")
             .agg(F.count("*").alias("pages"), F.sum(F.col("bad").cast("double")).alias("bad"))
             .withColumn("domain", F.substring_index("host", ".", -2)).withColumn("suffix", F.substring_index("host", ".", -1)))
    hosts = stored(hosts, "hosts")
    total = hosts.agg(F.sum("bad"), F.sum("pages")).first()
    if not total[1]:
        return hosts.select("host", F.lit(0.0).alias("bad_share"), F.lit(0.0).alias("bad_share_low"), F.lit(0).alias("labelled"))
    sums = (F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))
    suffixes = _shrunk(hosts.groupBy("suffix").agg(*sums), F.lit(total[0] / total[1]))
    domains = hosts.groupBy("suffix", "domain").agg(*sums).join(suffixes.select("suffix", F.col("mean").alias("above")), "suffix")
    domains = _shrunk(domains, F.col("above"))
    found = _shrunk(hosts.join(domains.select("domain", F.col("mean").alias("above")), "domain"), F.col("above"))
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    return found.select("host", F.col("mean").alias("bad_share"), (F.col("mean") - DEVIATIONS * deviation).alias("bad_share_low"),
                        F.col("pages").alias("labelled"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[Rule], limit: float = BAD_SHARE) -> DataFrame:
    """Per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``bad_share_low``.

    The longest fitting rule decides; else a host whose ``bad_share_low`` exceeds ``limit`` is
    blocked. Hosts without labelled pages, and empty hosts, are allowed. Other columns are ignored.
    """
    url = F.col("url")
    judged = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    judged = judged.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    known = host_reputation(outcomes).select("host", "bad_share_low")
    return judged.join(known, "host", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("bad_share_low") > limit, "block").otherwise("allow")).alias("verdict"), "bad_share_low")
