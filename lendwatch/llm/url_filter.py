"""Web pages judged by the rules for their address, else by the reputation of their host.

Labelled pages give each host a number of bad outcomes.  Few outcomes say little, so a host's rate is
drawn towards that of its registered domain, which in turn is drawn towards that of its public suffix,
and that towards the rate of all pages.  At each level the beta prior's weight comes from the data: the
less the rates differ beyond chance, the heavier the prior.  A host without outcomes is judged by its
domain, else by its suffix, else by all pages.  It is blocked if the bad rate is above the limit even at
the posterior's lower bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch.llm.tables import left_join_small, read_corpus, stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"

#: Labels that end a public suffix together with the two letters of a country, as in co.uk.
_SECOND_LEVEL = ["ac", "co", "com", "edu", "gob", "gov", "gv", "ne", "net", "or", "org"]

#: (verdict, host, start of the path)
Rule = tuple[str, str, str]


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``; empty without ``://`` or for null."""
    return F.translate(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest of ``rules`` that fits, as a struct of rule and verdict; null if none does.

    A rule fits its host and all of its subdomains, for paths that start as the rule's does.
    """
    ordered = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))
    listed = [F.struct(*[F.lit(x).alias(c) for x, c in zip((h + p, v, h, p), ("rule", "verdict", "host", "path"))]) for v, h, p in ordered]
    if not listed:
        return F.lit(None).cast("struct<rule:string,verdict:string>")
    fits = F.filter(F.array(*listed), lambda r: ((host == r["host"]) | host.endswith(F.concat(F.lit("."), r["host"]))) & path.startswith(r["path"]))
    first = F.get(fits, 0)
    return F.when(first.isNotNull(), F.struct(first["rule"].alias("rule"), first["verdict"].alias("verdict")))


def _drawn(groups: DataFrame, key: str, parent: str | None, parents: DataFrame | None, overall: float) -> DataFrame:
    """(key, a, b): beta posteriors of the bad rates of ``groups`` (key, parent, n, bad), with priors from ``parents``.

    The prior's weight w follows from the spread of the rates around their priors: their squared
    distance beyond what chance gives, m(1-m)/n, is m(1-m)/(w+1) on average.
    """
    if parents is None:
        rows = groups.withColumn("m", F.lit(overall))
    else:
        means = parents.select(F.col(parents.columns[0]).alias("_parent"), (F.col("a") / (F.col("a") + F.col("b"))).alias("m"))
        rows = groups.join(means, F.col(parent) == F.col("_parent")).drop("_parent")
    spread = F.col("m") * (1 - F.col("m"))
    rate = F.col("bad") / F.col("n")
    several = F.col("n") > 1
    excess, most = rows.agg(
        F.sum(F.when(several, F.col("n") * F.pow(rate - F.col("m"), 2) - spread)), F.sum(F.when(several, (F.col("n") - 1) * spread))
    ).first()
    share = min(max((excess or 0) / most, 0.001), 0.5) if most else 0.1
    weight = 1 / share - 1
    return stored(rows.select(key, (weight * F.col("m") + F.col("bad")).alias("a"), (weight * (1 - F.col("m")) + F.col("n") - F.col("bad")).alias("b")), "reputation")


def _levels(host: str = "host") -> dict[str, Column]:
    """The registered domain and the public suffix of a host."""
    parts = F.split(host, r"\.")
    country = (F.length(F.get(parts, F.size(parts) - 1)) == 2) & F.get(parts, F.size(parts) - 2).isin(_SECOND_LEVEL)
    own = F.when(F.coalesce(country, F.lit(False)), 2).otherwise(1)
    last = lambda n: F.array_join(F.slice(parts, F.greatest(F.size(parts) - n + 1, F.lit(1)), n), ".")
    return {"domain": last(own + 1), "suffix": last(own)}


def host_reputation(outcomes: DataFrame, asked: DataFrame) -> DataFrame:
    """(host, a, b): the beta posterior of the bad rate of each host of ``asked`` from ``outcomes`` (host, bad as 0 or 1).

    A host without outcomes has the posterior of its domain, else of its suffix, else of all pages.
    """
    hosts = outcomes.filter("host <> '' AND bad IS NOT NULL").groupBy("host").agg(F.count("bad").alias("n"), F.sum("bad").alias("bad"))
    hosts = stored(hosts.withColumns(_levels()), "hosts")
    n, bad = hosts.agg(F.sum("n"), F.sum("bad")).first()
    overall = ((bad or 0) + 0.5) / ((n or 0) + 1)
    total = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    suffixes = _drawn(hosts.groupBy("suffix").agg(*total), "suffix", None, None, overall)
    domains = _drawn(hosts.groupBy("domain", "suffix").agg(*total), "domain", "suffix", suffixes, overall)
    found = asked.select("host").distinct().withColumns(_levels())
    for level, known in (("host", _drawn(hosts, "host", "domain", domains, overall)), ("domain", domains), ("suffix", suffixes)):
        found = found.join(known.select(level, F.struct("a", "b").alias(f"_{level}")), level, "left")
    everything = F.struct(F.lit((bad or 0) + 0.5).alias("a"), F.lit((n or 0) - (bad or 0) + 0.5).alias("b"))
    return found.select("host", F.coalesce("_host", "_domain", "_suffix", everything).alias("p")).select("host", "p.a", "p.b")


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[Rule], limit: float = 0.5, deviations: float = 1.64) -> DataFrame:
    """One row per row of ``pages`` (page_id, url): page_id, host, path, rule, verdict, and the host's bad_rate and bound.

    The verdict is that of the longest rule that fits; else ``block`` if the host's bad rate less
    ``deviations`` posterior standard deviations is above ``limit``, else ``allow``.  ``outcomes`` are
    labelled pages (url, bad as 0 or 1).  Null urls and those without ``://`` are allowed; their host and
    path are empty.  Repeated pages are judged alike, no pages give no rows, and other columns are ignored.
    """
    asked = pages.select(host_of(F.col("url")).alias("host")).filter("host <> ''")
    known = host_reputation(outcomes.select(host_of(F.col("url")).alias("host"), F.col("bad").cast("long").alias("bad")), asked)
    a, b = F.col("a"), F.col("b")
    rate = a / (a + b)
    bound = rate - deviations * F.sqrt(a * b / ((a + b) * (a + b) * (a + b + 1)))
    rows = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rows = rows.withColumn("_fit", longest_rule(F.col("host"), F.col("path"), rules))
    judged = left_join_small(rows, known.select("host", rate.alias("bad_rate"), bound.alias("bound")), "host", "bounds")
    verdict = F.coalesce(F.col("_fit.verdict"), F.when(F.col("bound") > limit, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", F.col("_fit.rule").alias("rule"), verdict.alias("verdict"), "bad_rate", "bound")


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page judged; a page's outcome is bad if the document that its path ends in is labelled so."""
    pages = read_corpus(spark, sf_dir, "pages").select("page_id", "url")
    labels = read_corpus(spark, sf_dir, "labels").filter("quality IS NOT NULL").groupBy("doc_id").agg((1 - F.min("quality")).alias("bad"))
    number = F.regexp_extract(path_of(F.col("url")), r"/([0-9]{1,18})(?:\.html|/)?$", 1)
    named = pages.select("url", F.when(number != "", number).cast("long").alias("doc_id"))
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/"), ("block", "net", "/fr/")]
    return judge_urls(pages, named.join(labels, "doc_id"), rules)
