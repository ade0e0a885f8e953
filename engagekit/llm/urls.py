"""Allow or block pages by address rules, and else by what is known of their hosts.

A host's record is the share of its labelled pages that turned out bad. Small records
say little, so they are shrunk: the host's rate towards that of its registered domain,
the domain's towards that of its suffix and the suffix's towards the overall rate. At
each level a beta prior has the parent's rate as mean, and a strength that is estimated
from how much the groups of that level differ (empirical Bayes). A host without labelled
pages has the record of its domain, else of its suffix, else of all pages. A host is
blocked if its rate is above the limit with high probability.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagekit.session import reliable_checkpoint

MAX_BAD = 0.5
#: Standard deviations that the rate's lower bound lies below its mean.
MARGIN = 1.645
#: Bounds of a prior's strength, in pages.
WEAKEST, STRONGEST = 1.0, 10_000.0
#: Second-level labels under which names are registered, as in example.co.uk.
SHARED_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def name_of(host: Column) -> Column:
    """The host without user and port."""
    return F.regexp_replace(host, r"^.*@|:[0-9]*$", "")


def is_numeric(name: Column) -> Column:
    """Whether a name is an IPv4 address, whose last parts are no domain."""
    return name.rlike(r"^[0-9]+(\.[0-9]+){3}$")


def suffix_of(host: Column) -> Column:
    """What names are registered under; empty for numeric addresses."""
    name = name_of(host)
    return F.when(is_numeric(name), "").otherwise(
        F.regexp_extract(name, rf"(?:^|\.)((?:(?:{'|'.join(SHARED_LABELS)})\.[a-z]{{2}}|[^.]*))$", 1))


def domain_of(host: Column) -> Column:
    """The suffix and one label more; the whole of a numeric address."""
    name = name_of(host)
    return F.when(is_numeric(name), name).otherwise(F.regexp_extract(
        name, rf"(?:^|\.)((?:[^.]+\.)?(?:(?:{'|'.join(SHARED_LABELS)})\.[a-z]{{2}}|[^.]*))$", 1))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, or null. Rules are a short list."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def strength(groups: DataFrame) -> float:
    """Strength of the beta prior that explains how (pages, bad, prior) vary, by moments."""
    variance = F.col("prior") * (1 - F.col("prior"))
    excess = F.pow(F.col("bad") - F.col("pages") * F.col("prior"), 2) / F.col("pages") / variance
    spread, pages, count = groups.where("prior > 0 and prior < 1").agg(
        F.sum(excess), F.sum("pages"), F.count("*")).first()
    if not count or pages == count:
        return STRONGEST
    correlation = (spread - count) / (pages - count)
    return min(STRONGEST, max(WEAKEST, 1 / correlation - 1)) if correlation > 0 else STRONGEST


def lower_bound(rate: Column, pages: Column) -> Column:
    return rate - MARGIN * F.sqrt(rate * (1 - rate) / (pages + 1))


def reputations(outcomes: DataFrame, hosts: DataFrame) -> DataFrame:
    """(host, rate, bound) of ``hosts`` from (url, bad): the shrunk share of bad pages and its lower bound.

    Hosts without outcomes have the values of the next level that has some.
    """
    wanted = hosts.select("host", domain_of(F.col("host")).alias("domain"), suffix_of(F.col("host")).alias("suffix"))
    known = (outcomes.select(host_of(F.col("url")).alias("host"), F.col("bad").cast("long").alias("bad"))
             .where("host <> '' and bad is not null").groupBy("host").agg(F.count("*").alias("pages"), F.sum("bad").alias("bad"))
             .select("*", domain_of(F.col("host")).alias("domain"), suffix_of(F.col("host")).alias("suffix")))
    known = reliable_checkpoint(known, "hosts")  # each level reads it several times
    pages, bad = known.agg(F.sum("pages"), F.sum("bad")).first()
    overall = F.lit(bad / pages if pages else None).cast("double")
    record = F.struct(overall.alias("rate"), lower_bound(overall, F.lit(pages)).alias("bound"))
    parents = known.select("suffix").distinct().withColumn("prior", F.lit((bad or 0) / (pages or 1)))
    for level, parent in (("suffix", "suffix"), ("domain", "suffix"), ("host", "domain")):
        names = [level] if level == parent else [level, parent]
        groups = (known.groupBy(*names).agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))
                  .join(parents, parent))
        weight = strength(groups)
        total = F.col("pages") + F.lit(weight)
        rate = (F.col("bad") + weight * F.col("prior")) / total
        rated = groups.select(level, F.struct(rate.alias("rate"), lower_bound(rate, total).alias("bound"))
                              .alias(f"of_{level}"))
        parents = rated.select(level, F.col(f"of_{level}.rate").alias("prior"))
        wanted = wanted.join(rated, level, "left")
        record = F.coalesce(f"of_{level}", record)
    return wanted.select("host", record.alias("record")).select("host", "record.*")


def judge(pages: DataFrame, outcomes: DataFrame, rules: list[tuple[str, str]], url: str = "url") -> DataFrame:
    """``pages`` with host, path, rule, verdict, and the host's ``rate`` and ``bound``.

    Null addresses and those without ``://`` have an empty host and path. They
    have no record and are allowed. Columns of these names are replaced.
    """
    added = ("host", "path", "rule", "verdict", "rate", "bound")
    parts = pages.select(*[f"`{c}`" for c in pages.columns if c not in added],
                         host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    fit = matching_rule(F.col("host"), F.col("path"), rules)
    record = F.when(F.col("bound") > MAX_BAD, "block").otherwise("allow")
    hosts = parts.select("host").where("host <> ''").distinct()
    return (parts.join(reputations(outcomes, hosts), "host", "left").withColumn("fit", fit)
            .select(*parts.columns, F.col("fit.rule").alias("rule"),
                    F.coalesce("fit.verdict", record).alias("verdict"), "rate", "bound"))
