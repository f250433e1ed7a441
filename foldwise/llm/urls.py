"""URL filtering with explicit allow/block rules, falling back to host reputation.

A host's reputation is the posterior of its bad-page rate in a hierarchical beta-binomial model. Its
prior comes from the other hosts in its registered domain, the domain's from the other domains under
its suffix, and the suffix's from all other suffixes. Dispersion among siblings is estimated from
the data at each level, so a single bad page does not block a host, and an unseen host inherits the
estimate of its parent levels.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.checks import require_choice
from foldwise.functions.values import column
from foldwise.llm.expressions import build_alternation_regex
from foldwise.operators.joins import LookupTable
from foldwise.session import materialize
from foldwise.sources.saved import Saveable

HOST_LEVELS = ("suffix", "domain", "site")
# Common second-level labels under country-code TLDs, and hosts that assign subdomains to users.
SECOND_LEVEL_DOMAINS = ("ac", "co", "com", "edu", "go", "gov", "ne", "net", "or", "org")
SHARED_HOSTS = (
    "blogspot.com",
    "github.io",
    "herokuapp.com",
    "netlify.app",
    "wordpress.com",
)
DEFAULT_DISPERSION = 0.1
MIN_DISPERSION = 0.001
MAX_DISPERSION = 0.5
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """An ``allow`` or ``block`` rule for a ``path`` prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str = ""


def extract_host(url: Column) -> Column:
    """Extract the host between the first ``://`` and the next ``/``, ``?`` or ``#``.

    A-Z are lowercased. Returns an empty string if there is no match.
    """
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, _UPPER, _UPPER.lower())


def extract_path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def _extract_host_levels(host: Column, shared_hosts: Sequence[str]) -> list[Column]:
    """Split a host into ``HOST_LEVELS``. The site omits user and port; an IP is its own domain."""
    site = F.regexp_replace(host, r"(?s)^.*@|\.?(?::[0-9]*)?\z", "")
    shared_pattern = "".join(
        f"{build_alternation_regex([shared])}|" for shared in shared_hosts
    )
    suffix_pattern = rf"(?:{shared_pattern}(?:{build_alternation_regex(SECOND_LEVEL_DOMAINS)})\.[a-z]{{2}}|[^.]*+)\z"
    is_ip = site.rlike(r"^[0-9.]++\z|^\[")
    level_exprs = {
        "suffix": (
            F.lit("ip"),
            F.regexp_extract(site, rf"(?:^|\.)({suffix_pattern})", 1),
        ),
        "domain": (
            site,
            F.regexp_extract(site, rf"(?:^|\.)((?:[^.]*+\.)?{suffix_pattern})", 1),
        ),
    }
    levels = [
        F.when(is_ip, a).otherwise(b).alias(name)
        for name, (a, b) in level_exprs.items()
    ]
    return [*levels, site.alias("site")]


def _estimate_dispersion(counts: DataFrame, parent_columns: Sequence[str]) -> float:
    """Estimate the beta-binomial intraclass correlation, 1 / (prior strength + 1).

    Uses the method of moments (Kleinman 1973). Weights saturate with sample size so that one very
    large host cannot dominate the estimate.
    """
    weighted = counts.withColumn("w", _effective_count("n", DEFAULT_DISPERSION))
    parent_stats = (
        weighted.withColumn("rate", F.expr("bad / n"))
        .groupBy(*parent_columns)
        .agg(
            F.expr("sum(w * rate) / sum(w) * (1 - sum(w * rate) / sum(w)) AS variance"),
            F.expr("sum(w * rate * rate) - pow(sum(w * rate), 2) / sum(w) AS spread"),
            F.expr("sum(w / n) - sum(w * w / n) / sum(w) AS by_chance"),
            F.expr("sum(w) - sum(w * w) / sum(w) AS at_most"),
        )
    )
    excess_variance, scale = parent_stats.selectExpr(
        "sum(spread - variance * by_chance)", "sum(variance * (at_most - by_chance))"
    ).first()
    if scale is None or scale < 1:
        return DEFAULT_DISPERSION
    return min(max(excess_variance / scale, MIN_DISPERSION), MAX_DISPERSION)


def _effective_count(count_column: str, dispersion: float) -> Column:
    """Divide a count by the design effect, which bounds a large child's influence on its parent."""
    return F.col(count_column) / (1 + (F.col("n") - 1) * dispersion)


def _child_prior(
    alpha: Column, beta: Column, dispersion: float
) -> tuple[Column, Column]:
    """Return the beta prior for an unseen child, accounting for uncertainty in the parent's rate."""
    strength = 1 / (dispersion + (1 - dispersion) / (alpha + beta + 1)) - 1
    return strength * alpha / (alpha + beta), strength * beta / (alpha + beta)


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Approximate a beta distribution's one-sided lower bound at ``confidence`` (Paulson 1942)."""
    if not 0.5 < confidence < 1:
        raise ValueError(f"confidence must lie between 0.5 and 1, not {confidence}")
    z = NormalDist().inv_cdf(confidence)
    a, b = (F.least(1 / (9 * shape), F.lit(1.0)) for shape in (alpha, beta))
    radicand = (1 - a) ** 2 * b + (1 - b) ** 2 * a - z * z * a * b
    root = ((1 - a) ** 2 - z * z * a) / ((1 - a) * (1 - b) + z * F.sqrt(radicand))
    return F.when((1 - a) ** 2 > z * z * a, 1 - 1 / (1 + root**3 * b / a)).otherwise(
        0.0
    )


@dataclass(frozen=True)
class HostReputation(Saveable):
    """Beta posteriors of the bad-page rate: one overall, plus a table for each of ``HOST_LEVELS``."""

    overall: tuple[float, float]
    dispersions: dict[str, float]
    posteriors: dict[str, LookupTable]
    shared_hosts: Sequence[str]

    @classmethod
    def fit(
        cls,
        labelled_pages: DataFrame,
        url_column: str = "url",
        bad_column: str = "bad",
        shared_hosts: Sequence[str] = SHARED_HOSTS,
    ) -> Self:
        """Fit the model on all labelled pages, where ``bad_column`` is true or 1 for a bad page.

        Rows without a label or a host are ignored, and duplicate rows are each counted.
        ``shared_hosts`` are public suffixes whose subdomains have different owners.
        """
        label = column(bad_column).cast("boolean").cast("double")
        by_host = labelled_pages.filter(label.isNotNull()).groupBy(
            extract_host(column(url_column)).alias("host")
        )
        host_counts = by_host.agg(
            F.count("*").cast("double").alias("n"), F.sum(label).alias("bad")
        )
        rollup = host_counts.select(
            *_extract_host_levels(F.col("host"), shared_hosts), "n", "bad"
        )
        rollup, dispersion, level_counts, dispersions = (
            rollup.filter("site != ''"),
            0.0,
            {},
            {},
        )
        for depth in range(len(HOST_LEVELS), -1, -1):
            sums = [
                F.sum(_effective_count(name, dispersion)).alias(name)
                for name in ("n", "bad")
            ]
            rollup = rollup.groupBy(*HOST_LEVELS[:depth]).agg(*sums)
            if depth:
                rollup = level_counts[HOST_LEVELS[depth - 1]] = materialize(rollup)
                dispersion = _estimate_dispersion(rollup, HOST_LEVELS[: depth - 1])
                dispersions[HOST_LEVELS[depth - 1]] = dispersion
        n, n_bad = rollup.fillna(0).first()
        model = cls((1 + n_bad, 1 + n - n_bad), dispersions, {}, shared_hosts)
        for parent, level in zip((None, *HOST_LEVELS), HOST_LEVELS):
            model.posteriors[level] = model._posteriors(
                level_counts[level], level, parent
            )
        return model

    def _with_overall(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {"alpha": F.lit(self.overall[0]), "beta": F.lit(self.overall[1])}
        )

    def _posteriors(
        self, counts: DataFrame, level: str, parent: str | None
    ) -> LookupTable:
        """Compute a level's posteriors, using leave-one-out priors to avoid counting a child twice."""
        df = (
            self.posteriors[parent].attach(counts)
            if parent
            else self._with_overall(counts)
        )
        df = df.withColumn("good", F.expr("n - bad"))
        dispersion = self.dispersions[level]
        alpha, beta = _child_prior(
            F.col("alpha") - _effective_count("bad", dispersion),
            F.col("beta") - _effective_count("good", dispersion),
            dispersion,
        )
        posteriors = df.select(level, alpha + F.col("bad"), beta + F.col("good"))
        return LookupTable.of(
            materialize(posteriors.toDF(level, "alpha", "beta")), [level]
        )

    def rate(self, hosts: DataFrame, confidence: float = 0.95) -> DataFrame:
        """Return the posterior mean ``bad_rate`` and lower bound ``bad_rate_at_least`` per ``host``."""
        df = self._with_overall(
            hosts.select("host", *_extract_host_levels(hosts.host, self.shared_hosts))
        )
        for level in HOST_LEVELS:
            priors = _child_prior(
                F.col("alpha"), F.col("beta"), self.dispersions[level]
            )
            df = df.select("host", *HOST_LEVELS, F.array(*priors).alias("prior"))
            df = (
                self.posteriors[level]
                .attach(df)
                .withColumns(
                    {
                        "alpha": F.expr("nvl(alpha, prior[0])"),
                        "beta": F.expr("nvl(beta, prior[1])"),
                    }
                )
            )
        return df.select(
            "host",
            F.expr("alpha / (alpha + beta) AS bad_rate"),
            beta_lower_bound(F.col("alpha"), F.col("beta"), confidence).alias(
                "bad_rate_at_least"
            ),
        )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return the matching rule with the longest combined host and path. Ties go to ``block``."""
    host, path = F.col("host"), F.col("path")
    cases = []
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r), reverse=True):
        require_choice(rule.verdict, ("allow", "block"), "a rule's verdict")
        rule_host = rule.host.lower()
        matches = (
            (host == rule_host) | host.endswith(f".{rule_host}")
        ) & path.startswith(rule.path)
        cases.append(
            F.when(matches, F.array(F.lit(rule_host + rule.path), F.lit(rule.verdict)))
        )
    return F.coalesce(*cases, F.lit(None).cast("array<string>"))


def classify_urls(
    pages: DataFrame,
    reputation: HostReputation,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = 0.3,
    confidence: float = 0.95,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Assign each row of ``pages`` a ``verdict`` of ``allow`` or ``block``.

    A matching rule takes precedence and is reported in ``rule``. Otherwise a page is blocked if its
    host's bad-page rate exceeds ``max_bad_rate`` at the given ``confidence``. A null or malformed
    URL gets an empty ``host`` and ``path`` and is scored as a host with an unknown suffix.
    Reputations are computed once per distinct host and joined back with skew handling for hot keys.
    """
    url = column(url_column)
    parsed = pages.select(
        column(id_column).alias("page_id"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )
    host_rates = materialize(
        reputation.rate(parsed.select("host").distinct(), confidence)
    )
    scored = (
        LookupTable.of(host_rates, ["host"])
        .attach(parsed)
        .withColumn("rule", _match_longest_rule(rules))
    )
    reputation_verdict = F.when(
        F.col("bad_rate_at_least") > max_bad_rate, "block"
    ).otherwise("allow")
    return scored.select(
        *parsed.columns,
        F.col("rule")[0].alias("rule"),
        F.coalesce(F.col("rule")[1], reputation_verdict).alias("verdict"),
        "bad_rate",
        "bad_rate_at_least",
    )
