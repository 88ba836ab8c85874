"""URL filter by rules and by the reputation of hosts, with Spark's own functions only.

Reputation is an empirical-Bayes estimate of the share of bad pages.  A host
with few labelled pages leans on its registered domain, a domain on its suffix
and a suffix on all pages.  How much it leans is estimated from how far the
shares at that level really differ (a beta-binomial model fitted by moments).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# A host is blocked if its share of bad pages exceeds this even at the lower
# end of what its pages leave open (so many standard deviations below the mean).
MOST_BAD = 0.5
DEVIATIONS = 1.645


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with all subdomains, for paths that start with ``path``."""

    allow: bool
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def url_host(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?`` or ``#``; else empty text."""
    return F.translate(_part(url, 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty text."""
    return _part(url, 2)


def _part(url: Column, group: int) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.regexp_extract(F.substring(url, at + 3, F.length(url)), r"^([^/?#]*)([^?#]*)", group)).otherwise("")


def domain_of(host: Column) -> Column:
    """The last two labels of a host, without port; a bare number address stays whole."""
    name = F.regexp_replace(host, r":\d*$", "")
    return F.when(name.rlike(r"^[\d.]+$|^\["), name).otherwise(F.substring_index(name, ".", -2))


def leaning(groups: DataFrame, n: str, bad: str) -> float:
    """Pages' worth of evidence that a level's prior counts for.

    From the spread of the groups' shares beyond what chance alone gives: the
    less they differ, the more a group is judged by the level above.
    """
    sums = groups.agg(*[F.sum(F.expr(e)).alias(k) for k, e in {"g": "1D", "n": f"double({n})", "b": f"double({bad})", "nn": f"double({n}) * {n}", "bb": f"double({bad}) * {bad} / {n}"}.items()]).first()
    if not sums.n or sums.g < 2 or not 0 < sums.b < sums.n:
        return 10.0
    share = sums.b / sums.n
    spread = (sums.bb - sums.b * share) / (share * (1 - share)) - (sums.g - 1)
    room = sums.n - sums.nn / sums.n - (sums.g - 1)
    alike = min(max(spread / room if room > 0 else 0.0, 0.001), 0.9)
    return 1 / alike - 1


def host_reputation(outcomes: DataFrame, hosts: DataFrame) -> DataFrame:
    """``(host, bad_share, bad_share_low)`` for every different ``host`` of ``hosts``.

    ``outcomes`` has a row ``(host, bad)`` for each labelled page, ``bad`` being
    0 or 1; rows with NULL are ignored.  Without any outcome the share is 0.5,
    and nothing is blocked.
    """
    suffix = F.substring_index("domain", ".", -1)
    known = outcomes.where("host is not null and bad is not null").groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.sum("bad").alias("bad"))
    known = known.withColumn("domain", domain_of(F.col("host"))).withColumn("suffix", suffix)
    domains = known.groupBy("suffix", "domain").agg(F.sum("n").alias("n_domain"), F.sum("bad").alias("bad_domain"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n_domain").alias("n_suffix"), F.sum("bad_domain").alias("bad_suffix"))
    whole = suffixes.agg(F.sum("n_suffix").alias("n"), F.sum("bad_suffix").alias("bad")).first()
    share = whole.bad / whole.n if whole.n else 0.5
    shrunk = lambda level, prior, weight: (F.coalesce(f"bad_{level}", F.lit(0)) + prior * weight) / (F.coalesce(f"n_{level}", F.lit(0)) + weight)
    weights = leaning(suffixes, "n_suffix", "bad_suffix"), leaning(domains, "n_domain", "bad_domain"), leaning(known, "n", "bad")

    named = hosts.select("host").distinct().withColumn("domain", domain_of(F.col("host"))).withColumn("suffix", suffix)
    named = named.join(suffixes, "suffix", "left").join(domains.drop("suffix"), "domain", "left").join(known.select("host", "n", "bad"), "host", "left")
    prior = shrunk("domain", shrunk("suffix", F.lit(share), weights[0]), weights[1])
    counts = named.select("host", prior.alias("prior"), F.coalesce("n", F.lit(0)).alias("n_host"), F.coalesce("bad", F.lit(0)).alias("bad_host"))
    mean = shrunk("host", F.col("prior"), weights[2])
    judged = counts.select("host", mean.alias("bad_share"), (F.col("n_host") + weights[2]).alias("evidence"))
    deviation = F.sqrt(F.col("bad_share") * (1 - F.col("bad_share")) / (F.col("evidence") + 1))
    return judged.select("host", "bad_share", F.greatest(F.lit(0.0), F.col("bad_share") - DEVIATIONS * deviation).alias("bad_share_low"))


def filter_urls(pages: DataFrame, outcomes: DataFrame, rules: list[Rule], most_bad: float = MOST_BAD) -> DataFrame:
    """``(page_id, host, path, rule, verdict, bad_share)`` for every page.

    The longest fitting rule decides; without one the host's reputation does.
    ``bad_share`` is the estimate for the host.  A NULL url, or one without
    ``://``, has an empty host, which is judged like any other.
    """
    parts = pages.select("page_id", F.coalesce(url_host(F.col("url")), F.lit("")).alias("host"), F.coalesce(url_path(F.col("url")), F.lit("")).alias("path"))
    host, path = F.col("host"), F.col("path")
    fitting = sorted(rules, key=lambda r: -len(r.text))
    rule = F.coalesce(*[F.when(r.fits(host, path), r.text) for r in fitting], F.lit(None).cast("string"))
    says = F.coalesce(*[F.when(r.fits(host, path), "allow" if r.allow else "block") for r in fitting], F.lit(None).cast("string"))
    by_host = F.when(F.col("bad_share_low") > most_bad, "block").otherwise("allow")
    judged = parts.join(host_reputation(outcomes, parts), "host", "left")
    return judged.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(says, by_host).alias("verdict"), "bad_share")
