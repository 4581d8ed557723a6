"""URL filter by host reputation, with empirical-Bayes shrinkage.

Labelled pages say how often a host's pages are good. Few labels say little, so
each host's share is drawn towards its registered domain's, that towards its
public suffix's, and that towards the share of all pages. How strongly is
learnt from the data at each level, by how much the shares there differ beyond
chance. A host is blocked only when even the upper bound of its posterior share
of good pages is too low. All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.decontamination import LOWER, UPPER
from shelfwise.llm.tables import set_aside, table

# Second-level names under which countries register domains, as in example.co.uk.
REGISTRY_NAMES = ["ac", "co", "com", "edu", "gov", "net", "org"]

# (verdict, host, start of the path): rules of the house, which go before reputation.
RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def public_suffix(host: Column) -> Column:
    """The last label of a host, or the last two where a country's registry uses both."""
    labels = F.split(host, r"\.")
    two = (F.size(labels) > 2) & (F.length(F.element_at(labels, -1)) == 2)
    two = two & F.coalesce(F.try_element_at(labels, F.lit(-2)), F.lit("")).isin(REGISTRY_NAMES)
    return F.when(two, F.substring_index(host, ".", -2)).otherwise(F.substring_index(host, ".", -1))


def registered_domain(host: Column) -> Column:
    """The public suffix and the label before it."""
    labels = -1 - F.size(F.split(public_suffix(host), r"\."))
    return F.call_function("substring_index", host, F.lit("."), labels)


def _shrunk(groups: DataFrame, parent: str, own: str) -> DataFrame:
    """Adds ``own``, the posterior mean share of each group, and ``<own>_k``, the weight of its prior.

    ``n`` and ``good`` count a group's labels, ``parent`` is its prior mean. The
    beta-binomial's overdispersion is matched to the observed squared errors.
    """
    p = F.least(F.greatest(F.col(parent), F.lit(1e-6)), F.lit(1 - 1e-6))
    chance = F.col("n") * p * (1 - p)
    # NULL where no group has two labels: nothing can differ beyond chance then.
    excess = F.try_divide(F.sum(F.pow(F.col("good") - F.col("n") * p, 2) - chance), F.sum(chance * (F.col("n") - 1)))
    # Between 1 and 999 labels' worth of prior; a level that tells nothing gets the strongest.
    rho = F.least(F.greatest(F.coalesce(excess, F.lit(0.0)), F.lit(0.001)), F.lit(0.5))
    weight = groups.agg((1 / rho - 1).alias(f"{own}_k"))
    k = F.col(f"{own}_k")
    return groups.crossJoin(F.broadcast(weight)).withColumn(own, (F.col("good") + k * p) / (F.col("n") + k))


def host_reputation(pages: DataFrame, outcomes: DataFrame, z: float = 1.645) -> DataFrame:
    """One row per host of ``pages``: ``host``, ``n``, ``good``, ``share``, ``low``, ``high``.

    ``pages`` has ``page_id`` and ``host``; ``outcomes`` has ``page_id`` and
    ``good`` (1 or 0; NULL is no label). Each outcome row counts once for each
    row of its page. ``share`` is the posterior mean, ``low`` and ``high`` lie z
    standard deviations from it. Without any label every share is 0.5.
    """
    seen = pages.select("page_id", "host").join(outcomes.where("good IS NOT NULL"), "page_id", "left")
    hosts = seen.groupBy("host").agg(
        F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).cast("long").alias("good")
    )
    hosts = hosts.withColumns({"domain": registered_domain(F.col("host")), "suffix": public_suffix(F.col("host"))})
    counts = [F.sum("n").alias("n"), F.sum("good").alias("good")]
    domains = hosts.groupBy("suffix", "domain").agg(*counts)
    suffixes = domains.groupBy("suffix").agg(*counts)
    everything = suffixes.agg(((F.sum("good") + 1) / (F.sum("n") + 2)).alias("all_share"))

    suffixes = _shrunk(suffixes.crossJoin(F.broadcast(everything)), "all_share", "suffix_share")
    domains = _shrunk(domains.join(suffixes.select("suffix", "suffix_share"), "suffix"), "suffix_share", "domain_share")
    hosts = _shrunk(hosts.join(domains.select("domain", "domain_share"), "domain"), "domain_share", "share")
    spread = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("n") + F.col("share_k") + 1))
    return hosts.select(
        "host", "n", "good", "share",
        F.greatest(F.lit(0.0), F.col("share") - z * spread).alias("low"),
        F.least(F.lit(1.0), F.col("share") + z * spread).alias("high"),
    )


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """``(rule, verdict)`` of the longest rule for a host or its parent domains and a path; else NULL."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, of, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == of) | host.endswith("." + of)) & path.startswith(start)
        out = F.when(fits, F.struct(F.lit(of + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def judge_urls(
    pages: DataFrame, outcomes: DataFrame, rules: list[tuple[str, str, str]], least_share: float = 0.6
) -> DataFrame:
    """Adds ``host``, ``path``, ``rule``, ``verdict`` and ``good_share`` to every page.

    The longest matching rule decides; without one, a page is blocked if the
    upper posterior bound of its host's share of good pages is below
    ``least_share``. A NULL url, or one without ``://``, has an empty host,
    which is judged like any other. Repeated pages are judged each; input
    columns of the added names are replaced.
    """
    url = F.col("url")
    pages, held = set_aside(pages)
    pages = pages.withColumns({"host": url_host(url), "path": url_path(url)})
    reputation = host_reputation(pages, outcomes).select("host", F.col("share").alias("good_share"), F.col("high").alias("_high"))
    judged = pages.drop("rule", "verdict", "good_share").join(reputation, "host", "left")
    found = matching_rule(F.col("host"), F.col("path"), rules)
    earned = F.when(F.col("_high") < least_share, F.lit("block")).otherwise(F.lit("allow"))
    judged = judged.withColumns({"rule": found["rule"], "verdict": F.coalesce(found["verdict"], earned)})
    return judged.drop("_high").withColumnsRenamed(held)


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, matching rule and verdict.

    A page is good if its label (of the same id) says quality and not toxic.
    """
    labels = table(spark, folder, "labels")
    good = ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int")
    outcomes = labels.select(F.col("doc_id").alias("page_id"), good.alias("good"))
    pages = table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, outcomes, RULES).select("page_id", "host", "path", "rule", "verdict", "good_share")
