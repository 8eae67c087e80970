"""Page filter by url rules and, where none fits, by the reputation of the host.

A host's share of good pages is estimated from its labelled pages and shrunk
towards its registered domain, the domain towards its suffix and the suffix
towards all pages (beta-binomial priors whose strengths are fitted to the data).
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Verdict, host, path. A rule holds for the host, its subdomains and all paths that start so.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
# Suffixes of two labels under which domains are registered.
DOUBLE_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.uk", "com.au", "com.br", "org.uk")
LEAST_GOOD = 0.5  # share of good pages that a host must reach
DEVIATIONS = 1.645  # the bound lies so many standard deviations below the mean
STRENGTHS = (1.0, 1000.0)  # least and greatest weight of a prior, in pages


@dataclass(frozen=True)
class UrlParts:
    """Host and path of a url; both empty for a null url or one without ``://``."""

    host: Column
    path: Column


def url_parts(url: Column) -> UrlParts:
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return UrlParts(F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit("")))


def _by_rule(host: Column, path: Column, rules, value) -> Column:
    """``value(rule)`` of the longest rule that fits, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule[1]) | host.endswith("." + rule[1])) & path.startswith(rule[2])
        found = F.when(fits, F.lit(value(rule))).otherwise(found)
    return found


def _domain(host: Column) -> tuple[Column, Column]:
    """Registered domain and suffix of a host."""
    double = F.substring_index(host, ".", -2).isin(*DOUBLE_SUFFIXES)
    return (F.when(double, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2)),
            F.when(double, F.substring_index(host, ".", -2)).otherwise(F.substring_index(host, ".", -1)))


def _strength(groups: DataFrame, above: Column) -> Column:
    """Pages that the prior is worth: the less the groups' shares spread beyond
    chance around the level above, the more."""
    share = F.col("good") / F.col("n")
    spread = F.sum(F.col("n") * (share - above) * (share - above))
    chance = F.sum(above * (1 - above))
    total, squares, count = F.sum("n"), F.sum(F.col("n") * F.col("n")), F.count(F.lit(1))
    between = (spread - chance) / F.greatest(total - squares / total, F.lit(1.0))
    middle = chance / F.greatest(count, F.lit(1))
    return F.when((count > 1) & (between > 0), middle / between - 1).otherwise(F.lit(STRENGTHS[1]))


def _shrunk(groups: DataFrame) -> DataFrame:
    """Adds ``mean`` and ``weight`` of each group's posterior; ``above`` is the mean one level up."""
    fitted = groups.where("n > 0").agg(_strength(groups, F.col("above")).alias("s")).first()["s"]
    strength = F.lit(min(max(fitted or STRENGTHS[0], STRENGTHS[0]), STRENGTHS[1]))
    weight = strength + F.col("n")
    return groups.withColumn("mean", (strength * F.col("above") + F.col("good")) / weight).withColumn("weight", weight)


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """``(host, n, mean, bound)`` from rows of ``host`` and ``good`` (1, 0 or null
    if the page has no label): labelled pages, posterior mean and lower bound of
    the share of good pages. A host without labels has its domain's mean."""
    domain, suffix = _domain(F.col("host"))
    hosts = (outcomes.groupBy("host").agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"))
             .withColumn("domain", domain).withColumn("suffix", suffix))
    sums = [F.sum("n").alias("n"), F.sum("good").alias("good")]
    total = hosts.agg(*sums).first()
    overall = ((total["good"] or 0) + 1) / ((total["n"] or 0) + 2)
    suffixes = _shrunk(hosts.groupBy("suffix").agg(*sums).withColumn("above", F.lit(overall)))
    domains = _shrunk(hosts.groupBy("domain", "suffix").agg(*sums)
                      .join(suffixes.select("suffix", F.col("mean").alias("above")), "suffix"))
    found = _shrunk(hosts.join(domains.select("domain", "suffix", F.col("mean").alias("above")), ["domain", "suffix"]))
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    return found.select("host", "n", "mean", (F.col("mean") - DEVIATIONS * deviation).alias("bound"))


def judge_pages(pages: DataFrame, labels: DataFrame, rules=RULES, least_good: float = LEAST_GOOD) -> DataFrame:
    """Verdict on every page: that of the longest rule that fits its url, else
    ``allow`` if its host's bound reaches ``least_good`` and ``block`` if not.

    Returns page_id, host, path, rule (null if none fits), verdict and bound.
    A page is labelled by the quality of the document that was made from it, whose
    id ends the url's path; a document with both labels counts as bad."""
    parts = url_parts(F.col("url"))
    rows = pages.select("page_id", parts.host.alias("host"), parts.path.alias("path"))
    document = F.regexp_extract("path", r"/([0-9]{1,18})(?:\.html)?/?$", 1)
    marks = (labels.where(F.col("quality").isin(0, 1)).groupBy(F.col("doc_id").cast("string").alias("document"))
             .agg(F.min("quality").alias("good")))
    hosts = host_reputation(rows.withColumn("document", document).join(marks, "document", "left").select("host", "good"))
    by_host = F.when(F.col("bound") >= least_good, "allow").otherwise("block")
    ruled = lambda value: _by_rule(F.col("host"), F.col("path"), rules, value)
    return rows.join(hosts.select("host", "bound"), "host").select(
        "page_id", "host", "path", ruled(lambda r: r[1] + r[2]).alias("rule"),
        F.coalesce(ruled(lambda r: r[0]), by_host).alias("verdict"), "bound")
