"""Judge web addresses by rules, and else by what is known of their host.

Labelled pages tell how often a host's pages are bad.  Few labels prove
little, so each share is drawn towards what is known of the level above: a
host's towards its registered domain's, a domain's towards its suffix's, a
suffix's towards that of all pages.  The level above gives the mean of a beta
distribution; how far groups really differ from it sets its weight, estimated
from the spread of all groups of the level beyond what chance explains.  A
host is blocked only if the lower bound of its posterior share is above a limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelens.session import checkpoint_table

MOST_BAD = 0.5
# The bound lies so many standard deviations of the posterior below its mean: 95 percent are above.
DEVIATIONS = 1.645
# Suffixes of two labels under which names are registered; others have one label.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "or.jp", "ne.jp", "com.br", "com.cn", "co.in", "co.za", "com.mx", "com.ar", "com.tr", "co.kr")
# A prior weighs between these numbers of labelled pages.
LEAST_WEIGHT, MOST_WEIGHT = 1.0, 10_000.0

LEVELS = ("suffix", "domain", "host")


def url_host(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What stands after the host, up to ``?``, ``#`` or the end; empty without a host's place."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest of ``rules`` that fits, and its verdict; both null if none does.

    A rule is (``name/path``, verdict).  It fits that host and all hosts below
    it, where the path begins with the rule's.  Among rules of one length the
    first counts.  Meant for lists kept by hand: each page is tested against
    every rule.
    """
    rule = verdict = F.lit(None).cast("string")
    for text, says in sorted(reversed(list(rules)), key=lambda r: len(r[0])):
        name, slash, rest = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(says)).otherwise(verdict)
    return rule, verdict


def registered_domain(host: Column, long_suffixes: Sequence[str] = LONG_SUFFIXES) -> tuple[Column, Column]:
    """The suffix of a host and the name registered below it, both without a port.

    An address in numbers has itself as both.
    """
    name = F.regexp_replace(host, r"^.*@|:\d*$", "")
    numeric = name.rlike(r"^[\d.]+$|^\[")
    two = F.substring_index(name, ".", -2)
    long = two.isin(*long_suffixes) if long_suffixes else F.lit(False)
    suffix = F.when(numeric, name).when(long, two).otherwise(F.substring_index(name, ".", -1))
    return suffix, F.when(numeric, name).when(long, F.substring_index(name, ".", -3)).otherwise(two)


def host_reputation(pages: DataFrame, labels: DataFrame, long_suffixes: Sequence[str] = LONG_SUFFIXES) -> DataFrame:
    """What is known of each host of ``pages`` (page, host), given ``labels`` (page, bad).

    Returns host, domain, suffix, ``n_pages``, ``n_labelled``, ``n_bad`` and
    the beta posterior's ``bad`` and ``good`` weights.  A page with several
    labels is bad if any says so; labels of unknown pages and null labels
    count for nothing.
    """
    labelled = labels.where("page is not null and bad is not null").groupBy("page").agg(F.max(F.col("bad").cast("int")).alias("bad"))
    # Pages are counted before they are shuffled by host, so that a host with many is no more work than another.
    counts = pages.select("page", "host").join(labelled, "page", "left").groupBy("host")
    hosts = counts.agg(F.count("*").alias("n_pages"), F.count("bad").alias("n_labelled"), F.coalesce(F.sum("bad"), F.lit(0)).alias("n_bad"))
    suffix, domain = registered_domain(F.col("host"), long_suffixes)
    hosts = checkpoint_table(pages.sparkSession, hosts.withColumns({"suffix": suffix, "domain": domain}), "hosts")
    above = hosts.agg(((F.sum("n_bad") + 1) / (F.sum("n_labelled") + 2)).alias("_prior"))
    for depth, level in enumerate(LEVELS):
        keys = list(LEVELS[: depth + 1])
        group = hosts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("n_pages", "n_labelled", "n_bad")])
        # Both of these cross joins are with a single row.
        group = group.join(above, keys[:-1]) if depth else group.crossJoin(F.broadcast(above))
        group = group.crossJoin(F.broadcast(group.agg(_prior_weight().alias("_weight"))))
        bad = F.col("n_bad") + F.col("_weight") * F.col("_prior")
        good = F.col("n_labelled") - F.col("n_bad") + F.col("_weight") * (1 - F.col("_prior"))
        group = group.withColumns({"bad": bad, "good": good})
        above = group.select(*keys, (F.col("bad") / (F.col("bad") + F.col("good"))).alias("_prior"))
    return group.drop("_prior", "_weight")


def _prior_weight() -> Column:
    """The weight of a level's priors in pages, by the spread of the groups around them.

    Of ``n`` pages with a bad share of ``p``, the squared error of the bad
    ones is ``n * p * (1 - p) * (1 + (n - 1) * r)`` on average, if the groups'
    own shares vary with a correlation ``r``; the weight is ``1 / r - 1``.
    """
    n, p = F.col("n_labelled"), F.col("_prior")
    error = F.pow(F.col("n_bad") - n * p, 2) / (p * (1 - p))
    correlation = F.try_divide(F.sum(error) - F.sum(n), F.sum(n * (n - 1)))
    correlation = F.greatest(F.coalesce(correlation, F.lit(0.0)), F.lit(1 / (MOST_WEIGHT + 1)))
    return F.greatest(1 / correlation - 1, F.lit(LEAST_WEIGHT))


def bad_share_bound(deviations: float = DEVIATIONS) -> Column:
    """The lower bound of the bad share, from the posterior's ``bad`` and ``good``."""
    total = F.col("bad") + F.col("good")
    mean = F.col("bad") / total
    return mean - deviations * F.sqrt(mean * (1 - mean) / (total + 1))


def judge_pages(
    pages: DataFrame, labels: DataFrame, rules: Sequence[tuple[str, str]] = (), *, id_col: str = "page_id", url_col: str = "url",
    label_id_col: str = "page_id", bad_col: str = "bad", most_bad: float = MOST_BAD, long_suffixes: Sequence[str] = LONG_SUFFIXES,
) -> DataFrame:
    """Each page's ``host``, ``path``, the ``rule`` that fits it, and its ``verdict``, allow or block.

    Pages without a rule are judged by their host: blocked if the lower bound
    of its share of bad pages is above ``most_bad``.  ``labels`` has the id of
    a page and whether it is bad.  Addresses that are null or have no ``://``
    are one host with an empty name.  Returns one row per input row; other
    columns are left out.
    """
    spark, url = pages.sparkSession, F.col(url_col)
    own = pages.select(F.col(id_col).alias("page"), url_host(url).alias("host"), url_path(url).alias("path"))
    known = host_reputation(own, labels.select(F.col(label_id_col).alias("page"), F.col(bad_col).alias("bad")), long_suffixes)
    hosts = checkpoint_table(spark, known.select("host", "n_pages", (bad_share_bound() > most_bad).alias("blocked")), "host-verdicts")
    # Fewer than a thousand hosts can have more than a thousandth of all pages each; these are sent to all tasks.
    is_common = F.col("n_pages") * 1000 > (hosts.agg(F.sum("n_pages")).first()[0] or 0)
    common = hosts.where(is_common).select("host", F.col("blocked").alias("_common"))
    others = hosts.where(~is_common & F.col("blocked")).select(F.col("host").alias("_host"), F.col("blocked").alias("_other"))
    rule, says = matching_rule(F.col("host"), F.col("path"), rules)
    judged = own.withColumns({"rule": rule, "_says": says}).join(F.broadcast(common), "host", "left")
    # Pages that are settled already get a key that no host has, to spread them.
    settled = F.col("_says").isNotNull() | F.col("_common").isNotNull()
    judged = judged.withColumn("_key", F.when(settled, F.concat(F.lit("/"), F.xxhash64("page", "path"))).otherwise(F.col("host")))
    judged = judged.join(others, F.col("_key") == F.col("_host"), "left")
    verdict = F.when(F.coalesce("_common", "_other", F.lit(False)), F.lit("block")).otherwise(F.lit("allow"))
    return judged.select(F.col("page").alias(id_col), "host", "path", "rule", F.coalesce("_says", verdict).alias("verdict"))
