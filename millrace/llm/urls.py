"""URL filters: explicit rules first, then the reputation of the host.

A host's share of bad pages is estimated from labelled pages. Few hosts have many labels, so each estimate is shrunk: the
host's outcomes are added to a beta prior around the mean of its registered domain, which is shrunk in the same way
towards its public suffix, and this towards the whole. Where the pages of a host or domain are alike, they say little about its
neighbours, and count for less there. How strong a prior is follows from the data, by how much the
members of a level differ beyond chance. A host is blocked if its share is bad with high posterior probability, so one
without labels is blocked only if its domain or suffix is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.session import stored, table

#: Without a list of public suffixes, these labels before a country's two letters are part of the suffix, as in co.uk.
SECOND_LEVELS = ("ac", "co", "com", "edu", "go", "gob", "gov", "gouv", "mil", "ne", "net", "nom", "or", "org")
#: A host is blocked if its share of bad pages lies above this limit ...
BAD_SHARE = 0.5
#: ... by so many posterior standard deviations (1.645: with 95 % probability).
SURE = 1.645
PRIOR_PAGES = (1.0, 10_000.0)

LEVELS = ("suffix", "domain", "host")

#: Rules of the crawl: verdict, host and start of the path.
CRAWL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
               ("block", "net", "/es/"), ("block", "net", "/fr/")]


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def public_suffixes(spark: SparkSession, path: str) -> DataFrame:
    """``(of, labels, first)`` from a file in the format of the Public Suffix List.

    Hosts that end in ``of`` have a suffix of ``labels`` labels: one more than the rule says for a wildcard (``*.ck``), one less for
    an exception (``!www.ck``), which comes first.
    """
    rule = F.regexp_extract("value", r"^\s*(?!//)(\S+)", 1)
    of = F.regexp_replace("rule", r"^([*][.]|!)", "")
    extra = F.when(F.startswith("rule", F.lit("*.")), 1).when(F.startswith("rule", F.lit("!")), -1).otherwise(0)
    lines = spark.read.text(path).select(rule.alias("rule")).where("rule != ''")
    return lines.select(of.alias("of"), (F.size(F.split(of, "[.]")) + extra).alias("labels"), (extra < 0).alias("first")).distinct()


def ends_of(hosts: DataFrame) -> DataFrame:
    """``(host, of)``: every host with itself and all domains above it."""
    return hosts.selectExpr("host", """explode(transform(
        sequence(1, size(split(host, '[.]'))), n -> substring_index(host, '.', -n))) AS of""")


def with_levels(hosts: DataFrame, suffixes: DataFrame | None = None) -> DataFrame:
    """``hosts(host)`` with its public ``suffix`` and registered ``domain``; a bare suffix is its own domain.

    ``suffixes`` is what :func:`public_suffixes` reads. Ports and user names don't count. An address of numbers is its own domain;
    all of these have an empty suffix.
    """
    name = F.regexp_replace(F.regexp_replace("host", "^.*@", ""), "(:[0-9]*|[.])$", "")
    named = hosts.withColumn("name", name)
    if suffixes is None:
        second = F.element_at(F.split("name", "[.]"), -2)
        long = F.col("name").rlike("[.][^.]+[.][a-z]{2}$|^[^.]+[.][a-z]{2}$") & second.isin(*SECOND_LEVELS)
        named = named.withColumn("labels", F.when(long, 2).otherwise(1))
    else:
        fits = ends_of(named.select(F.col("name").alias("host")).distinct()).join(suffixes, "of")
        fits = fits.groupBy("host").agg(F.max(F.struct("first", "labels")).alias("fit"))
        fits = fits.select(F.col("host").alias("name"), F.col("fit.labels").alias("labels"))
        named = named.join(fits, "name", "left").fillna(1, ["labels"])
    address = F.col("name").rlike(r"^([0-9]+[.]){3}[0-9]+$|^\[")
    cut = lambda more: F.expr(f"substring_index(name, '.', -labels - {more})")
    return named.withColumns({"suffix": F.when(address, "").otherwise(cut(0)), "domain": F.when(address, F.col("name")).otherwise(cut(1))}).drop(
        "name", "labels")


def likeness(lost: int | Column = 0) -> Column:
    """How much outcomes within a member are alike, from 0 to 1, over rows ``(bad, n, mean)``: the beta-binomial moment estimate.

    It is zero if members differ no more than chance explains. ``lost`` is how many of the means were estimated from these rows.
    """
    chance = F.greatest(F.col("mean") * (1 - F.col("mean")), F.lit(1e-6))
    count, pages = F.count("*") - lost, F.sum("n")
    excess = F.sum(F.pow(F.col("bad") - F.col("n") * F.col("mean"), 2) / F.col("n") / chance) - count
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(F.try_divide(excess, pages - count), F.lit(0.0))))


def prior_pages() -> Column:
    """How many pages the prior of a level weighs; if its members are all alike, it is as strong as allowed."""
    low, high = PRIOR_PAGES
    strength = F.try_divide(1 - likeness(), likeness())
    return F.coalesce(F.greatest(F.lit(low), F.least(F.lit(high), strength)), F.lit(high))


def summed_up(members: DataFrame, level: list[str]) -> DataFrame:
    """``members`` with ``(bad, n)`` summed by ``level``; the more the pages of a member are alike, the less each counts."""
    seen = members.where("n > 0")
    means = seen.groupBy(level).agg((F.sum("bad") / F.sum("n")).alias("mean"))
    alike = seen.join(means, level).agg(likeness(F.count_distinct(*level)).alias("alike"))  # one row
    weight = F.when(F.col("n") > 0, 1 / F.greatest(F.lit(1e-6), 1 + (F.col("n") - 1) * F.col("alike"))).otherwise(0)
    return members.crossJoin(alike).groupBy(level).agg(
        F.sum(F.col("bad") * weight).alias("bad"), F.sum(F.col("n") * weight).alias("n"))


def reputations(hosts: DataFrame, outcomes: DataFrame, suffixes: DataFrame | None = None) -> DataFrame:
    """``(host, mean, bound)`` for every row of ``hosts(host)``: the posterior mean share of bad pages and its lower bound.

    ``outcomes(url, bad)`` are the labelled pages. Those without a label or host are left out.
    """
    seen = outcomes.select(host_of(F.col("url")).alias("host"), F.col("bad").cast("double").alias("bad"))
    counts = seen.where("bad IS NOT NULL AND host != ''").groupBy("host").agg(F.sum("bad").alias("bad"), F.count("*").alias("n"))
    every = hosts.select("host").union(counts.select("host")).distinct()
    counts = stored(with_levels(every, suffixes).join(counts, "host", "left").fillna(0, ["bad", "n"]), "hosts")
    domains = stored(summed_up(counts, ["suffix", "domain"]), "domains")
    suffixes = stored(summed_up(domains, ["suffix"]), "suffixes")
    above = suffixes.agg(((F.sum("bad") + 1) / (F.sum("n") + 2)).alias("mean"))
    known: list[str] = []
    for level, members in zip(LEVELS, (suffixes, domains, counts)):
        members = members.join(above, known) if known else members.crossJoin(above)  # one row above the suffixes
        strength = members.where("n > 0").agg(prior_pages().alias("prior"))  # one row
        members = members.crossJoin(strength).withColumns({
            "a": F.col("bad") + F.col("prior") * F.col("mean"),
            "b": F.col("n") - F.col("bad") + F.col("prior") * (1 - F.col("mean"))})
        known = [*known, level]
        above = stored(members.select(*known, (F.col("a") / (F.col("a") + F.col("b"))).alias("mean"), "a", "b"), level)
        above, last = above.drop("a", "b"), above
    total = F.col("a") + F.col("b")
    deviation = F.sqrt(F.col("a") * F.col("b") / (total * total * (total + 1)))
    return last.select("host", "mean", (F.col("mean") - SURE * deviation).alias("bound"))


def rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``(host, rules)``: the rules of the host and of all domains above it, the longest first."""
    named = rules.select(F.col("host").alias("of"), F.struct(
        (-F.length(F.concat("host", "path"))).alias("order"), (-F.length("host")).alias("then"), "path", "verdict",
        F.concat("host", "path").alias("rule")).alias("rule"))
    return ends_of(hosts.distinct()).join(named, "of").groupBy("host").agg(F.sort_array(F.collect_list("rule")).alias("rules"))


def judge_urls(pages: DataFrame, rules: DataFrame, outcomes: DataFrame, key: str = "page_id",
               suffixes: DataFrame | None = None) -> DataFrame:
    """``host``, ``path``, the deciding ``rule`` and the ``verdict`` (allow or block) for every page.

    ``rules(verdict, host, path)`` hold for a host and its subdomains where the url's path starts with the rule's; the
    longest rule wins, and of equally long ones that with the longer host. Where none fits, ``rule`` is null and the
    host's reputation decides. ``suffixes`` are the public suffixes, as read by :func:`public_suffixes`. Urls that are null or have no ``://`` have an empty host, which is allowed.
    """
    urls = pages.select(key, host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    hosts = stored(urls.where("host != ''").select("host").distinct(), "url-hosts")
    known = stored(reputations(hosts, outcomes, suffixes).join(rules_by_host(hosts, rules), "host", "left"), "known-hosts")
    rule = F.get(F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"])), F.lit(0))
    by_host = F.when(F.col("bound") > BAD_SHARE, "block").otherwise("allow")
    return (urls.join(known, "host", "left").withColumn("fits", rule)
            .select(key, "host", "path", F.col("fits.rule").alias("rule"),
                    F.coalesce("fits.verdict", by_host).alias("verdict"), F.col("mean").alias("bad_share")))


def page_url_verdicts(spark: SparkSession, base: str, suffix_list: str | None = None) -> DataFrame:
    """Verdict on every page's url by the rules of the crawl and by the reputation of its host.

    A page is bad if the document that it holds, whose number ends the url's path, is labelled as of low quality or toxic.
    """
    pages, labels = table(spark, base, "pages"), table(spark, base, "labels")
    number = F.regexp_extract(path_of(F.col("url")), r"/([0-9]+)(?:[.][a-z]+)?/?$", 1).try_cast("long")
    outcomes = pages.select("url", number.alias("doc_id")).join(labels, "doc_id").selectExpr(
        "url", "quality = 0 OR toxic = 1 AS bad")
    suffixes = public_suffixes(spark, suffix_list) if suffix_list else None
    return judge_urls(pages, spark.createDataFrame(CRAWL_RULES, "verdict string, host string, path string"), outcomes, suffixes=suffixes)
